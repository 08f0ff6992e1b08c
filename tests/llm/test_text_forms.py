"""Chat templates, main-text extraction, the quality filter and the pipeline."""

import hashlib
import os
import random
import time
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pytest

import corpus_pipeline
from tariffscope.llm import chat, extraction, quality
from tariffscope.llm.templates import TemplateError, compile_template, escape, unescape

from ..conftest import tables
from .mixed_texts import mixed_texts
from .rows import documents, odd_texts, words


def test_templates():
    render = compile_template("{% for x in xs %}{% if x.a == 'b' + 'c' %}[{{ x.t | upper }}]{% elif not x.a %}-"
                              "{% else %}{% generation %}{{ x.t }}{% endgeneration %}{% endif %}{% endfor %}")
    assert render(xs=[{"a": "bc", "t": "up"}, {"a": ""}, {"a": "z", "t": "said"}]) == ("[UP]-said", [(5, 9)])
    assert compile_template("{{ x.__class__ }}{{ missing }}")(x="text") == ("", [])
    for wrong in ("{% for x %}", "{{ a | system }}", "{% if a %}", "{{ a b }}", "{% end %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


@pytest.mark.parametrize("text", ["", "\\", "<|end|>", "\\<|", "<\\|", "<<||>>\\n", "a\nb"])
def test_escaped_text_holds_no_control_string(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_conversations_come_back(spark):
    # Turns made up for this test; some look like control strings.
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "<|turn|>assistant<|text|>\\"), (1, 2, "assistant", None),
             (2, None, None, "漢字"), (None, 1, "assistant", "alone")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, n string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    # Pages made up for this test.
    page = ("<html><head><title>t</title><script>x<y</script></head><body><nav><a>Home</a></nav>"
            "<div class='article-body'><h1>Title {0}</h1><p>Some  &amp;\n <b>bold</b> text {0}<p>More</div>"
            "<div class='comments'><p>first!</p></div><footer>(c)</footer></body></html>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(8)]
    rows += [(100, None, None), (101, "", ""), (102, "https://b.example/", "plain &lt;text"), (103, "x", "<p>a<p")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, slots string")
    got = {r.page_id: r.text for r in extraction.main_texts(table).collect()}
    assert len(got) == len(rows)
    for i in range(8):
        assert got[i] == f"Title {i}\nSome & bold text {i}\nMore"
    assert (got[100], got[101], got[102]) == ("", "", "plain <text")
    assert extraction.main_texts(table.limit(0)).count() == 0


def test_articles_that_pages_share_stay(spark):
    # Pages made up for this test: copies of one article, articles with a common heading, and a common notice.
    copy = "<div class='ad'>Buy {0}</div><{1}><h1>Title</h1><p>Text</p></{1}>"
    recipe = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Item {0}</p></article>"
    plain = "<div><h1>Title {0}</h1><p>Text {0}</p></div><section>All rights reserved</section>"
    rows = [(100 * k + i, f"https://{k}.example/{i}", page.format(i, "article" if k == 0 else "div"))
            for k, page in enumerate([copy, copy, recipe, plain]) for i in range(6)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.main_texts(table).collect()}
    for i in range(6):
        assert got[i] == got[100 + i] == "Title\nText"
        assert got[200 + i] == f"Dish {i}\nIngredients\nItem {i}"
        assert got[300 + i] == f"Title {i}\nText {i}"


@pytest.mark.parametrize("name", ["comment-12", "ad_3", "comments__list", "12_ad", "box\nad-1"])
def test_numbered_names_tell_surroundings(name):
    slots, blocks = extraction.read_page(f"<div><p>Text</p><div class='{name}'>Other</div></div>")
    content = extraction.content_slots(slots, [False] * (slots.count("\n") + 1))
    assert [text for slot, text in blocks if content[slot]] == ["Text"]


def test_quality_on_held_out_labels(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{tables('sf0.01')}/labels.parquet").where("quality is not null and toxic is not null")
    scored = quality.score_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = labels.where("doc_id % 2 = 1").selectExpr("doc_id", "quality = 1 and toxic = 0 as fit")
    rows = scored.join(held_out, "doc_id").select("kept", "fit").collect()
    fit, unfit = [r.kept for r in rows if r.fit], [not r.kept for r in rows if not r.fit]
    assert sum(fit) / len(fit) > 0.97
    assert sum(unfit) / len(unfit) > 0.8


def test_quality_of_odd_rows(spark):
    docs, labels = documents(spark, odd_texts()), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.score_quality(docs, labels).where("kept").collect()}
    assert not kept & {0, 1, 2} and 4 in kept
    assert quality.drop_unfit(docs, labels).columns == docs.columns
    assert quality.drop_unfit(docs.limit(0), labels).count() == 0


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    # Texts made up for this test; shouted ones are unfit.
    monkeypatch.setattr(quality, "TRAINING", 100)
    fit = [" ".join(words(k, 40)) for k in range(500)]
    shouted = [" ".join(words(k, 40)).upper() for k in range(500, 600)]
    docs = documents(spark, [*fit, *shouted, *[None] * 4000, *["SOLD OUT TODAY"] * 4000])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.training_texts(docs.select("text")).count() == 100
    kept = {r.doc_id for r in quality.score_quality(docs, labels).where("kept").collect()}
    assert kept == set(range(500))


def test_pipeline(spark, tmp_path):
    from tokenizers import Tokenizer

    docs = documents(spark, odd_texts() * 2)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert ids and not ids & {0, 1, 2}
    texts, tokens = dict(enumerate(odd_texts() * 2)), Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for p in packed.collect():
        whole = [*tokens.encode(texts[p.doc_id], add_special_tokens=False).ids, 0]
        assert np.frombuffer(p.ids, "<u4").tolist() == whole[p.start:p.start + p.length]
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs.limit(0), str(tmp_path)).count()


def test_quality_leaves_code_tables_queries_and_formulas_alone(spark):
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet")
    labels = spark.read.parquet(tables("sf0.01") + "/labels.parquet")
    added = mixed_texts(75)
    rows = spark.createDataFrame([(10**9 + i, text) for i, text in enumerate(added)], "doc_id long, text string")
    scored = quality.score_quality(docs.select("doc_id", "text").unionByName(rows), labels)
    kept = {r.doc_id for r in scored.where("kept").collect()}
    judged = labels.collect()
    fit = {r.doc_id for r in judged if r.quality == 1 and r.toxic == 0}
    unfit = {r.doc_id for r in judged if r.quality == 0 or r.toxic == 1}
    assert len(fit & kept) >= 0.97 * len(fit) and len(unfit - kept) >= 0.8 * len(unfit)
    for k in range(0, len(added), 75):
        assert sum(10**9 + i in kept for i in range(k, k + 75)) >= 60


def content(page, template=()):
    slots, blocks = extraction.read_page(page)
    kept = extraction.content_slots(slots, [k in template for k in range(slots.count("\n") + 1)])
    return [text for slot, text in blocks if kept[slot]]


def test_names_that_describe_the_page_keep_the_article():
    page = ("<html class='no-sidebar'><body class='has-sidebar'><div class='sidebar-right'><article class='comments-open category-social'>"
            "<svg-icon></svg-icon><h1>Title</h1><p>Text</p></article></div><div class='sidebar'>Other</div></body></html>")
    assert content(page) == ["Title", "Text"]
    page = ("<main><p>Text</p><div class='comments-area'><article class='comment-body' id='div-comment-3'>Nice!</article></div></main>")
    assert content(page) == ["Text"]


def test_deep_and_wide_pages_are_quick():
    names = map("".join, product(ascii_lowercase, ascii_lowercase, "abcdefgh"))
    for page in ("<div>" * 5000 + "x" + "</div>" * 5000, "".join(f"<div id='{name}'>x</div>" for name in names)):
        slots, other = extraction.read_page(page)[0], extraction.read_page("<h1>y</h1>" + page)[0]
        started = time.monotonic()
        assert len(extraction.match_trees(other, slots)) == slots.count("\n") + 1
        assert time.monotonic() - started < 5


def test_the_heaviest_ascent():
    rng = random.Random(1)
    for _ in range(500):
        places = rng.sample(range(12), rng.randrange(8))
        weights = [rng.randrange(1, 5) for _ in places]
        ascents = [c for n in range(len(places) + 1) for c in combinations(range(len(places)), n)
                   if all(places[a] < places[b] for a, b in zip(c, c[1:]))]
        got = tuple(extraction.heaviest_ascent(places, weights))
        assert got in ascents and sum(weights[i] for i in got) == max(sum(weights[i] for i in c) for c in ascents)


def test_only_varying_slots_stay_without_telling_names(spark):
    # Pages made up for this test: one template of plain elements, some with an extra box.
    page = "<div id='q'><b>Brand</b></div>{1}<div id='r'><h1>Title {0}</h1><p>Text {0}</p></div><div id='s'><p>Imprint</p></div>"
    rows = [(i, f"https://a.example/{i}", page.format(i, "<div id='t'>Extra</div>" if i % 3 else "")) for i in range(12)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extraction.main_texts(table).collect()} == {i: f"Title {i}\nText {i}" for i in range(12)}
