"""Reports over the monthly trade fact.

Every function takes the fact (``schemas.MONTHLY_FACT``) and returns a
DataFrame; nothing is collected.  Anchors (latest months) are scalar
subqueries that Spark evaluates once and inlines, never driver loops.
Reports aggregate the fact first (partial aggregation absorbs a dominant
partner or product), then rank or window over the small aggregate.

Direct broadcasts are of top-N results (at most N rows); dimensions go
through ``bounded_broadcast``.

Window anchors differ on purpose: the product scorecard anchors on the last
import month, the finished-goods export ranking on the last export month of
finished goods, and the headline figures on the last month of any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import code_label
from ..functions.text import utrim
from ..operators.joins import bounded_broadcast
from ..operators.measures import SUM_TYPE, band, pct, scaled, total
from ..operators.ranking import bucket_others, rank_within, top_keys, top_overall

# Finished cells and packs, and lithium-ion packs alone.  Parts of
# accumulators (850790) count both as finished goods and as raw material.
FINISHED_GOODS = ["850760", "850790"]
LI_ION_PACKS = "850760"

IMPORT, EXPORT = "I", "E"


def _imports(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("direction") == IMPORT)


def finished_exports(fact: DataFrame, codes=FINISHED_GOODS) -> DataFrame:
    return fact.where((F.col("direction") == EXPORT) & F.col("hs6").isin(list(codes)))


def latest_date(df: DataFrame):
    """The latest ``date`` of ``df`` as a scalar subquery column."""
    return df.select(F.max("date")).scalar()


def trailing(df: DataFrame, anchor, months: int = 12) -> DataFrame:
    """Rows dated from ``anchor`` minus ``months - 1`` months on (no upper bound).

    The implied ``year`` bound lets a year-partitioned fact skip older
    partitions (the scalar anchor is evaluated before the scan).
    """
    start = F.add_months(anchor, -(months - 1))
    return df.where((F.col("year") >= F.year(start)) & (F.col("date") >= start))


# ---------------------------------------------------------------- selection

def extract_period(fact: DataFrame, as_of, start=None, end=None,
                   directions=(IMPORT, EXPORT)) -> DataFrame:
    """Fact rows of a month range and directions.

    Defaults: from the month 24 months before ``as_of``'s month through the
    month before it.
    """
    month0 = F.trunc(F.lit(as_of).cast("date"), "month")
    lo = F.lit(start).cast("date") if start is not None else F.add_months(month0, -24)
    hi = F.lit(end).cast("date") if end is not None else F.add_months(month0, -1)
    return fact.where(F.col("year").between(F.year(lo), F.year(hi))
                      & F.col("date").between(lo, hi) & F.col("direction").isin(list(directions)))


def trade_slice(fact: DataFrame, direction: str = EXPORT, codes=FINISHED_GOODS,
                mode: str = "include") -> DataFrame:
    """Rows of one direction whose code is in (or not in) ``codes``."""
    inside = F.col("hs6").isin(list(codes))
    cond = inside if mode == "include" else ~inside
    return fact.where((F.col("direction") == direction) & cond)


# ---------------------------------------------------------------- scorecards

def product_scorecard(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trailing-twelve-month imports, exports and focus share per product.

    One grouped pass: the window and the ever-imported test are conditional
    sums, so the fact is scanned once.
    """
    anchor = latest_date(_imports(fact))
    in_win = F.col("date") >= F.add_months(anchor, -11)
    is_i = F.col("direction") == IMPORT
    agg = fact.groupBy("hs6").agg(
        F.count_if(is_i).alias("n_imports"),
        total("value_kusd", is_i & in_win).alias("imp"),
        total("value_kusd", (F.col("direction") == EXPORT) & in_win).alias("exp"),
        total("value_kusd", is_i & in_win & F.col("is_focus")).alias("foc"),
    ).where(F.col("n_imports") > 0)
    cat = bounded_broadcast(catalog.select("hs6", "ordinal", "en_name", "category"))
    share = F.when(F.col("imp") > 0, pct("foc", "imp")).otherwise(F.lit(0.0))
    out = agg.join(cat, "hs6", "inner").select(
        F.col("ordinal").cast("int").alias("ordinal"), "hs6", "en_name", "category",
        scaled("imp", 1000).alias("imports_musd"),
        scaled("exp", 1000).alias("exports_musd"),
        share.alias("share_pct"))
    out = out.withColumn("share_1dp", F.round("share_pct", 1))
    return out.withColumn("band", band("share_1dp"))


def labelled_scorecard(scorecard: DataFrame) -> DataFrame:
    """Display labels for the scorecard: dotted code, short category, text."""
    def fmt(c):
        return F.format_number(F.round(c, 1), 1)

    return scorecard.select(
        "hs6",
        code_label("hs6").alias("code_label"),
        "en_name",
        utrim(F.substring_index("category", "(", 1)).alias("category_label"),
        fmt("imports_musd").alias("imports_text"),
        fmt("exports_musd").alias("exports_text"),
        F.when(F.col("imports_musd") == 0, F.lit("—"))
        .otherwise(F.concat(F.format_number("share_1dp", 1), F.lit("%"))).alias("share_text"),
        "band")


def category_scorecard(fact: DataFrame) -> DataFrame:
    """Trailing-twelve-month imports per category and the focus share."""
    imp = _imports(fact)
    win = trailing(imp, latest_date(imp))
    agg = win.groupBy("category").agg(
        total("value_kusd").alias("imports_kusd"),
        total("value_kusd", F.col("is_focus")).alias("focus_kusd"))
    return agg.withColumn("share_pct", pct("focus_kusd", "imports_kusd"))


# ---------------------------------------------------------------- KPIs

def material_import_kpis(fact: DataFrame) -> DataFrame:
    """Trailing-twelve-month imports of all codes but lithium-ion packs, the
    focus partner's share of them, and their share of all imports."""
    anchor = latest_date(fact)
    win = trailing(fact, anchor)
    is_i = F.col("direction") == IMPORT
    material = is_i & (F.col("hs6") != LI_ION_PACKS)
    agg = win.agg(
        total("value_kusd", material).alias("material_kusd"),
        total("value_kusd", material & F.col("is_focus")).alias("focus_kusd"),
        total("value_kusd", is_i).alias("total_kusd"))
    return agg.select(
        anchor.alias("anchor"), "material_kusd", "focus_kusd", "total_kusd",
        scaled("material_kusd", 1e6).alias("material_busd"),
        pct("focus_kusd", "material_kusd").alias("share_pct"),
        pct("material_kusd", "total_kusd").alias("of_imports_pct"))


def material_focus_share(fact: DataFrame) -> DataFrame:
    """The focus partner's share of trailing-twelve-month material imports
    (every tracked code but lithium-ion packs); null when there are none."""
    anchor = latest_date(fact)
    win = trailing(fact, anchor).where(
        (F.col("direction") == IMPORT) & (F.col("hs6") != LI_ION_PACKS))
    agg = win.agg(total("value_kusd").alias("material_kusd"),
                  total("value_kusd", F.col("is_focus")).alias("focus_kusd"))
    return agg.select(anchor.alias("anchor"), "material_kusd", "focus_kusd",
                      pct("focus_kusd", "material_kusd").alias("share_pct"))


def product_flow_kpis(fact: DataFrame, code: str = LI_ION_PACKS) -> DataFrame:
    """Trailing-twelve-month imports and exports of one code, in billions."""
    anchor = latest_date(fact)
    win = trailing(fact, anchor).where(F.col("hs6") == code)
    agg = win.agg(
        total("value_kusd", F.col("direction") == IMPORT).alias("imp"),
        total("value_kusd", F.col("direction") == EXPORT).alias("exp"))
    return agg.select(anchor.alias("anchor"),
                      scaled("imp", 1e6).alias("imports_busd"),
                      scaled("exp", 1e6).alias("exports_busd"))


def quarter_growth_leader(fact: DataFrame) -> DataFrame:
    """Destination with the largest absolute change between the latest three
    months and the three before (rolling months, not calendar quarters)."""
    anchor = latest_date(fact)
    fin = finished_exports(fact).where(
        F.col("country").isNotNull() & (F.col("year") >= F.year(F.add_months(anchor, -5)))
        & (F.col("date") >= F.add_months(anchor, -5)) & (F.col("date") <= anchor))
    recent = F.col("date") >= F.add_months(anchor, -2)
    agg = fin.groupBy("country").agg(
        total("value_kusd", recent).alias("recent_kusd"),
        total("value_kusd", ~recent).alias("prior_kusd"))
    agg = agg.withColumn("change_kusd", (F.col("recent_kusd") - F.col("prior_kusd")).cast(SUM_TYPE))
    return agg.orderBy(F.col("change_kusd").desc(), F.col("country").asc()).limit(1)


def top_destination_kpi(fact: DataFrame) -> DataFrame:
    """Largest finished-goods destination over the trailing twelve months."""
    win = trailing(finished_exports(fact), latest_date(fact))
    agg = (win.where(F.col("country").isNotNull()).groupBy("country")
           .agg(total("value_kusd").alias("value_kusd")))
    return agg.orderBy(F.col("value_kusd").desc(), F.col("country").asc()).limit(1)


def _headline(fact: DataFrame) -> DataFrame:
    """The headline figures and ``top_kusd``, from one pass over the last twelve months."""
    anchor = latest_date(fact)

    def since(months):
        return F.col("date") >= F.add_months(anchor, -(months - 1))

    imports, packs = F.col("direction") == IMPORT, F.col("hs6") == LI_ION_PACKS
    exports = F.col("direction") == EXPORT
    sold = exports & F.col("hs6").isin(FINISHED_GOODS) & F.col("country").isNotNull()
    per_country = trailing(fact, anchor).groupBy("country").agg(
        F.count_if(sold & since(6)).alias("n"),
        total("value_kusd", sold & since(3)).alias("recent"),
        total("value_kusd", sold & since(6) & ~since(3)).alias("prior"),
        total("value_kusd", sold).alias("sold"),
        total("value_kusd", imports & ~packs).alias("material"),
        total("value_kusd", imports & ~packs & F.col("is_focus")).alias("focus"),
        total("value_kusd", imports & packs).alias("packs_in"),
        total("value_kusd", exports & packs).alias("packs_out"),
    ).withColumn("change", (F.col("recent") - F.col("prior")).cast(SUM_TYPE))
    by_change = F.when(F.col("n") > 0, F.struct(-F.col("change"), F.col("country")))
    by_sold = F.when(F.col("sold") != 0, F.struct(-F.col("sold"), F.col("country")))

    def summed(c):
        return F.sum(c).cast(SUM_TYPE).alias(c)

    one = per_country.agg(
        F.min_by("country", by_change).alias("growth_country"),
        F.min_by("change", by_change).alias("growth_kusd"),
        F.min_by("country", by_sold).alias("top_country"),
        F.min_by("sold", by_sold).alias("top_kusd"),
        *[summed(c) for c in ("material", "focus", "packs_in", "packs_out")])

    def billions(c):
        return F.when(F.col(c) != 0, scaled(c, 1e6))

    return one.select(
        "growth_country", "growth_kusd", billions("material").alias("material_busd"),
        pct("focus", "material").alias("material_share_pct"),
        billions("packs_in").alias("pack_imports_busd"), billions("packs_out").alias("pack_exports_busd"),
        "top_country", billions("top_kusd").alias("top_busd"), "top_kusd")


def headline_kpis(fact: DataFrame) -> DataFrame:
    """One headline record, also for an empty fact; every figure is null where
    its source has no row or a zero total."""
    return _headline(fact).drop("top_kusd")


def labelled_headline_kpis(fact: DataFrame) -> DataFrame:
    """The headline record as display text: signed change in millions
    (``+1.2M USD``), the top destination in truncated thousands
    (``12,345K``), billions with 2 decimals, shares with 1, and ``—``
    where there is no figure."""
    k = _headline(fact)
    dash = F.lit("—")

    def text(c):
        return F.coalesce(c, dash)

    g = F.col("growth_kusd").cast("double") / 1000.0
    growth = F.when(F.col("growth_kusd") >= 0, F.concat(F.lit("+"), F.format_number(g, 1))
                    ).otherwise(F.format_number(g, 1))
    top_k = F.format_number(F.col("top_kusd").cast("long"), 0)
    return k.select(
        text(F.col("growth_country")).alias("growth_country"),
        text(F.concat(growth, F.lit("M USD"))).alias("growth_text"),
        text(F.col("top_country")).alias("top_country"),
        text(F.concat(top_k, F.lit("K"))).alias("top_text"),
        text(F.format_number("material_busd", 2)).alias("material_text"),
        text(F.format_number("material_share_pct", 1)).alias("material_focus_text"),
        text(F.format_number("pack_imports_busd", 2)).alias("pack_imports_text"),
        text(F.format_number("pack_exports_busd", 2)).alias("pack_exports_text"))


# ---------------------------------------------------------------- time series

def monthly_by_category(fact: DataFrame, direction: str) -> DataFrame:
    """Monthly value in US dollars per category for one direction."""
    return (fact.where(F.col("direction") == direction)
            .groupBy("date", "category")
            .agg((F.sum("value_kusd") * 1000).cast(SUM_TYPE).alias("value_usd")))


def _monthly(fact: DataFrame) -> DataFrame:
    return fact.groupBy("direction", "hs6", "date").agg(total("value_kusd").alias("value_kusd"))


def rolling_12m_by_product(fact: DataFrame) -> DataFrame:
    """Trailing-twelve-month value per product and direction, every month.

    Months are densified per (direction, product) from its first month to
    the fact's last month; the running window then spans 12 rows.
    """
    monthly = _monthly(fact)
    last = latest_date(fact)
    spans = monthly.groupBy("direction", "hs6").agg(F.min("date").alias("first"))
    dense = spans.select(
        "direction", "hs6",
        F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("date"))
    filled = dense.join(monthly, ["direction", "hs6", "date"], "left").fillna(
        0, subset=["value_kusd"])
    w = Window.partitionBy("direction", "hs6").orderBy("date").rowsBetween(-11, 0)
    return filled.select("direction", "hs6", "date",
                         F.sum("value_kusd").over(w).cast(SUM_TYPE).alias("t12m_kusd"))


def yoy_monthly_change(fact: DataFrame) -> DataFrame:
    """Month value against the same month a year earlier."""
    cur = _monthly(fact)
    prior = cur.select("direction", "hs6",
                       F.add_months("date", 12).alias("date"),
                       F.col("value_kusd").alias("prior_kusd"))
    out = cur.join(prior, ["direction", "hs6", "date"], "left")
    chg = F.when(F.col("prior_kusd") != 0,
                 F.lit(100.0) * (F.col("value_kusd") - F.col("prior_kusd")).cast("double")
                 / F.col("prior_kusd").cast("double"))
    return out.select("direction", "hs6", "date", "value_kusd", "prior_kusd",
                      chg.alias("change_pct"))


def unit_value_monthly(fact: DataFrame) -> DataFrame:
    """Monthly dollars per tonne as a ratio of sums (weighed rows only)."""
    agg = (fact.where(F.col("net_weight_mt").isNotNull())
           .groupBy("direction", "hs6", "date")
           .agg(total("value_kusd").alias("value_kusd"),
                total("net_weight_mt").alias("weight_t")))
    uv = F.when(F.col("weight_t") != 0,
                F.col("value_kusd").cast("double") * 1000.0 / F.col("weight_t").cast("double"))
    return agg.withColumn("usd_per_t", uv)


def category_unit_value_monthly(fact: DataFrame) -> DataFrame:
    """Monthly dollars per tonne per category and direction (weighed rows),
    as a ratio of sums."""
    agg = (fact.where(F.col("net_weight_mt").isNotNull())
           .groupBy("direction", "category", "date")
           .agg(total("value_kusd").alias("value_kusd"),
                total("net_weight_mt").alias("weight_t")))
    uv = F.when(F.col("weight_t") != 0,
                F.col("value_kusd").cast("double") * 1000.0 / F.col("weight_t").cast("double"))
    return agg.withColumn("usd_per_t", uv)


def fact_year_summary(fact: DataFrame) -> DataFrame:
    """Per year of the fact: rows, months with data, import and export value
    and distinct partners, to verify a load before reports run."""
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("month").alias("months"),
        total("value_kusd", F.col("direction") == IMPORT).alias("imports_kusd"),
        total("value_kusd", F.col("direction") == EXPORT).alias("exports_kusd"),
        F.count_distinct("country").alias("partners"))


def ytd_by_product(fact: DataFrame) -> DataFrame:
    """Year-to-date running value per product and direction."""
    m = _monthly(fact).withColumnRenamed("value_kusd", "month_kusd").withColumn(
        "year", F.year("date"))
    w = (Window.partitionBy("direction", "hs6", "year").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.select("direction", "hs6", "date", F.col("year").cast("int").alias("year"),
                    "month_kusd", F.sum("month_kusd").over(w).cast(SUM_TYPE).alias("ytd_kusd"))


def trade_balance_by_product(fact: DataFrame) -> DataFrame:
    """Monthly exports minus imports per product."""
    agg = (fact.where(F.col("direction").isin(IMPORT, EXPORT))
           .groupBy("date", "hs6")
           .agg(total("value_kusd", F.col("direction") == IMPORT).alias("imports_kusd"),
                total("value_kusd", F.col("direction") == EXPORT).alias("exports_kusd")))
    return agg.withColumn(
        "balance_kusd", (F.col("exports_kusd") - F.col("imports_kusd")).cast(SUM_TYPE))


# ---------------------------------------------------------------- products

def top_products_monthly(fact: DataFrame, n: int = 8) -> DataFrame:
    """Monthly imports of the ``n`` largest imported products of all time."""
    imp = _imports(fact)
    top = top_overall(imp, "hs6", "value_kusd", n).select("hs6", "rank")
    names = imp.groupBy("hs6").agg(F.max("en_name").alias("en_name"))
    monthly = (imp.join(F.broadcast(top), "hs6", "inner")
               .groupBy("date", "hs6", "rank")
               .agg((F.sum("value_kusd") * 1000).cast(SUM_TYPE).alias("value_usd")))
    return monthly.join(names, "hs6", "left").select(
        "date", "hs6", F.col("rank").cast("int").alias("rank"),
        F.concat(code_label("hs6"), F.lit(" "), F.col("en_name")).alias("label"),
        "value_usd")


def _focus_shares(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        total("value_kusd").alias("total_kusd"),
        total("value_kusd", F.col("is_focus")).alias("focus_kusd"))
    agg = agg.where(F.col("total_kusd") != 0)
    return agg.withColumn("share_pct", pct("focus_kusd", "total_kusd"))


def focus_share_by_product(fact: DataFrame) -> DataFrame:
    """All-time import total, focus value and share per product."""
    imp = _imports(fact)
    agg = imp.groupBy("hs6").agg(
        F.max("en_name").alias("en_name"), F.max("category").alias("category"),
        total("value_kusd").alias("total_kusd"),
        total("value_kusd", F.col("is_focus")).alias("focus_kusd"))
    agg = agg.where(F.col("total_kusd") != 0)
    return agg.withColumn("share_pct", pct("focus_kusd", "total_kusd"))


def focus_share_trend(fact: DataFrame, n: int = 4) -> DataFrame:
    """Monthly focus share of imports for the ``n`` largest imported products."""
    imp = _imports(fact)
    top = top_overall(imp, "hs6", "value_kusd", n).select("hs6")
    return _focus_shares(imp.join(F.broadcast(top), "hs6", "left_semi"), ["date", "hs6"])


def category_focus_share_trend(fact: DataFrame) -> DataFrame:
    return _focus_shares(_imports(fact), ["date", "category"])


def focus_share_by_product_year(fact: DataFrame) -> DataFrame:
    return _focus_shares(_imports(fact), ["year", "hs6"]).select(
        "year", "hs6", "total_kusd", "focus_kusd", "share_pct")


def dependency_band_changes(shares: DataFrame) -> DataFrame:
    """Band of each (product, year) focus share beside the previous year's."""
    s = shares.select("hs6", "year", "share_pct").withColumn(
        "share_1dp", F.round("share_pct", 1)).withColumn("band", band("share_1dp"))
    prev = s.select("hs6", (F.col("year") + 1).alias("year"), F.col("band").alias("prev_band"))
    out = s.join(prev, ["hs6", "year"], "left")
    changed = F.coalesce(F.col("prev_band").isNotNull() & (F.col("prev_band") != F.col("band")),
                         F.lit(False))
    return out.select("hs6", "year", "share_pct", "share_1dp", "band", "prev_band",
                      changed.alias("changed"))


# ---------------------------------------------------------------- partners

def top_partners_per_group(fact: DataFrame, group: str, n: int = 5) -> DataFrame:
    """Annual imports per group from its own ``n`` largest partners, the rest
    (null partners included) as Others."""
    imp = _imports(fact)
    yearly = imp.groupBy(group, "year", "country").agg(F.sum("value_kusd").alias("v"))
    top = top_keys(yearly, [group], "country", "v", n)
    labelled = bucket_others(yearly, top.select(group, "country"), [group], "country")
    return (labelled.groupBy(group, "year", "partner")
            .agg(total("v").alias("value_kusd")))


def supplier_concentration(fact: DataFrame) -> DataFrame:
    """Partner count, largest partner, its share and the HHI per product and year."""
    imp = _imports(fact).where(F.col("country").isNotNull())
    v = imp.groupBy("hs6", "year", "country").agg(F.sum("value_kusd").alias("v"))
    return concentration(v.where(F.col("v") > 0), ["hs6", "year"])


def concentration(v: DataFrame, keys: list[str]) -> DataFrame:
    """Concentration of positive per-partner sums ``v`` within ``keys``."""
    w = Window.partitionBy(*keys)
    ranked = rank_within(v, keys, "v", "country").withColumn("t", F.sum("v").over(w))
    sh = F.lit(100.0) * F.col("v").cast("double") / F.col("t").cast("double")
    agg = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("partners"),
        F.max(F.when(F.col("rank") == 1, F.col("country"))).alias("top_country"),
        F.max(F.when(F.col("rank") == 1, sh)).alias("top_share_pct"),
        F.sum(sh * sh).alias("hhi"))
    return agg.where(F.col("partners") > 0)


def new_and_lost_partners(fact: DataFrame) -> DataFrame:
    """Partners gained and lost per product, direction and year."""
    active = (fact.where(F.col("country").isNotNull())
              .groupBy("direction", "hs6", "year", "country")
              .agg(F.sum("value_kusd").alias("v"))
              .where(F.col("v") > 0))
    first_year = fact.select(F.min("year")).scalar()
    last_year = fact.select(F.max("year")).scalar()
    prev = active.select("direction", "hs6", (F.col("year") + 1).alias("year"), "country",
                         F.col("v").alias("pv"))
    both = active.join(prev, ["direction", "hs6", "year", "country"], "full_outer")
    status = F.when(F.col("pv").isNull(), "new").when(F.col("v").isNull(), "lost")
    out = both.withColumn("status", status).where(
        F.col("status").isNotNull() & (F.col("year") > first_year) & (F.col("year") <= last_year))
    return out.select("direction", "hs6", F.col("year").cast("int").alias("year"), "country",
                      "status",
                      F.when(F.col("status") == "new", F.col("v")).otherwise(F.col("pv"))
                      .cast(SUM_TYPE).alias("value_kusd"))


# ---------------------------------------------------------------- destinations

def top_destinations(fact: DataFrame, n: int = 15, trailing_months: int | None = None) -> DataFrame:
    """Largest finished-goods destinations, all time or over a trailing window
    anchored on the last finished-goods export month."""
    fin = finished_exports(fact)
    if trailing_months:
        fin = trailing(fin, latest_date(fin), trailing_months)
    top = top_overall(fin, "country", "value_kusd", n)
    return top.select(F.col("rank").cast("int").alias("rank"), "country",
                      F.col("value_kusd").cast(SUM_TYPE).alias("value_kusd"),
                      scaled("value_kusd", 1e6).alias("value_busd"))


def destination_series(fact: DataFrame, period: str = "date", n: int = 6,
                       with_others: bool = True) -> DataFrame:
    """Finished-goods exports per period to the ``n`` largest all-time
    destinations, the rest summed as Others (or left out)."""
    fin = finished_exports(fact)
    top = top_overall(fin, "country", "value_kusd", n).select("country")
    per = fin.groupBy(period, "country").agg(F.sum("value_kusd").alias("v"))
    if not with_others:
        kept = per.join(F.broadcast(top), "country", "left_semi")
        return kept.select(period, "country", F.col("v").cast(SUM_TYPE).alias("value_kusd"))
    labelled = bucket_others(per, F.broadcast(top), [], "country")
    return labelled.groupBy(period, "partner").agg(total("v").alias("value_kusd"))


def destination_rank_by_year(fact: DataFrame) -> DataFrame:
    fin = finished_exports(fact).where(F.col("country").isNotNull())
    agg = fin.groupBy("year", "country").agg(total("value_kusd").alias("value_kusd"))
    return rank_within(agg, ["year"], "value_kusd", "country").withColumn(
        "rank", F.col("rank").cast("int"))


def export_destination_share(fact: DataFrame) -> DataFrame:
    """Each destination's share of a year's finished-goods exports; the year
    total includes exports without a partner."""
    agg = finished_exports(fact).groupBy("year", "country").agg(
        total("value_kusd").alias("value_kusd"))
    yt = agg.withColumn("yt", F.sum("value_kusd").over(Window.partitionBy("year")))
    return yt.where(F.col("country").isNotNull()).select(
        "year", "country", "value_kusd", pct("value_kusd", "yt").alias("share_pct"))


# ---------------------------------------------------------------- profile

def dataset_profile(fact: DataFrame) -> DataFrame:
    d = F.col("date")
    is_i = F.col("direction") == IMPORT
    is_e = F.col("direction") == EXPORT
    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count_distinct("hs6").alias("codes"),
        F.count_distinct("country").alias("partners"),
        F.min(F.when(is_i, d)).alias("import_start"),
        F.max(d).alias("report_end"),
        F.min(F.when(is_e, d)).alias("export_start"),
        F.max(F.when(is_e, d)).alias("export_end"))


def approx_partner_counts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct partners per product, direction and year (HLL++)."""
    return fact.groupBy("direction", "hs6", "year").agg(
        F.approx_count_distinct("country", rsd).alias("partners"))


def approx_unit_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-row import unit values.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most ``n / accuracy``.
    """
    rows = _imports(fact).where((F.col("net_weight_mt") > 0) & (F.col("value_kusd") > 0))
    u = F.col("value_kusd").cast("double") * 1000.0 / F.col("net_weight_mt").cast("double")
    q = F.percentile_approx(u, [0.5, 0.9], accuracy)
    agg = rows.groupBy("hs6").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("hs6", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def conflicting_figures(fact: DataFrame) -> DataFrame:
    """Cells (month, direction, product, partner) reported with more than one
    (value, weight) pair.  Two grouped passes, both partial-aggregated."""
    keys = ["date", "direction", "hs6", "country"]
    pairs = fact.groupBy(*keys, "value_kusd", "net_weight_mt").agg(
        F.sum("value_kusd").alias("s"))
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("value_kusd").cast(SUM_TYPE).alias("min_value_kusd"),
        F.max("value_kusd").cast(SUM_TYPE).alias("max_value_kusd"),
        total("s").alias("sum_value_kusd"))
    return agg.where(F.col("versions") >= 2)


def monthly_dashboard_tables(fact: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Every chart table and the KPI record of the monthly page."""
    return {
        "imports_by_category": monthly_by_category(fact, IMPORT),
        "top_products_monthly": top_products_monthly(fact),
        "focus_share_by_product": focus_share_by_product(fact),
        "focus_share_trend": focus_share_trend(fact),
        "top_partners_per_product": top_partners_per_group(fact, "hs6"),
        "top_destinations": top_destinations(fact),
        "top_destinations_12m": top_destinations(fact, trailing_months=12),
        "monthly_by_destination": destination_series(fact, "date"),
        "annual_by_destination": destination_series(
            fact.withColumn("year", F.year("date")), "year"),
        "top_destination_trend": destination_series(fact, "date", with_others=False),
        "scorecard": labelled_scorecard(product_scorecard(fact, catalog)),
        "headline_kpis": headline_kpis(fact),
    }

