"""Partner labels of the monthly fact: display labels, and one name per country.

Files write partners in Chinese or English, in more than one spelling, and
sometimes padded.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import utrim
from ..schemas import DISTINCT_BY

# Flags shown before a partner's name in charts.
FLAGS = {
    "中國大陸": "🇨🇳", "香港": "🇭🇰", "美國": "🇺🇸", "日本": "🇯🇵", "南韓": "🇰🇷", "新加坡": "🇸🇬",
    "德國": "🇩🇪", "荷蘭": "🇳🇱", "英國": "🇬🇧", "法國": "🇫🇷", "加拿大": "🇨🇦", "墨西哥": "🇲🇽",
    "越南": "🇻🇳", "泰國": "🇹🇭", "馬來西亞": "🇲🇾", "印度": "🇮🇳", "澳大利亞": "🇦🇺", "印尼": "🇮🇩",
    "菲律賓": "🇵🇭", "義大利": "🇮🇹", "西班牙": "🇪🇸", "比利時": "🇧🇪", "奧地利": "🇦🇹", "瑞士": "🇨🇭",
    "瑞典": "🇸🇪", "挪威": "🇳🇴", "芬蘭": "🇫🇮", "丹麥": "🇩🇰", "愛爾蘭": "🇮🇪", "葡萄牙": "🇵🇹",
    "波蘭": "🇵🇱", "捷克": "🇨🇿", "匈牙利": "🇭🇺", "羅馬尼亞": "🇷🇴", "土耳其": "🇹🇷",
    "沙烏地阿拉伯": "🇸🇦", "阿拉伯聯合大公國": "🇦🇪", "巴西": "🇧🇷",
}

FOCUS_NAME = "中國大陸"

# Each country's name and the other labels that files use for it.
OTHER_LABELS = {
    FOCUS_NAME: ["中国大陆", "China", "CHN"], "韓國": ["南韓", "Korea, Rep."], "日本": ["Japan"],
    "美國": ["United States"], "德國": ["Germany"], "越南": ["Viet Nam"], "香港": ["Hong Kong"],
    "新加坡": ["Singapore"], "馬來西亞": ["Malaysia"], "泰國": ["Thailand"], "印尼": ["Indonesia"],
    "菲律賓": ["Philippines"], "印度": ["India"], "澳大利亞": ["Australia"], "荷蘭": ["Netherlands"],
    "比利時": ["Belgium"], "法國": ["France"], "英國": ["United Kingdom"], "義大利": ["Italy"],
    "西班牙": ["Spain"], "波蘭": ["Poland"], "捷克": ["Czechia"], "匈牙利": ["Hungary"],
    "瑞典": ["Sweden"], "芬蘭": ["Finland"], "加拿大": ["Canada"], "墨西哥": ["Mexico"],
    "巴西": ["Brazil"], "智利": ["Chile"], "阿根廷": ["Argentina"], "南非": ["South Africa"],
    "土耳其": ["Turkiye"], "以色列": ["Israel"], "阿拉伯聯合大公國": ["United Arab Emirates"],
    "沙烏地阿拉伯": ["Saudi Arabia"], "烏克蘭": ["Ukraine"], "哈薩克": ["Kazakhstan"],
    "紐西蘭": ["New Zealand"], "奧地利": ["Austria"], "瑞士": ["Switzerland"], "丹麥": ["Denmark"],
    "挪威": ["Norway"], "葡萄牙": ["Portugal"], "斯洛伐克": ["Slovakia"], "羅馬尼亞": ["Romania"],
    "柬埔寨": ["Cambodia"], "孟加拉": ["Bangladesh"], "斯洛維尼亞": ["Slovenia"],
    "保加利亞": ["Bulgaria"], "立陶宛": ["Lithuania"],
}


def _lookup(entries: dict[str, str], key: Column) -> Column:
    found = F.create_map(*[F.lit(x) for x in chain.from_iterable(entries.items())])
    return F.try_element_at(found, key)


def _countries(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("country").isNotNull()).select("country").distinct()


def partner_display_labels(fact: DataFrame) -> DataFrame:
    """Each partner's chart label: its flag, if its exact name has one, and its trimmed name."""
    flagged = F.concat(_lookup(FLAGS, F.col("country")), F.lit(" "), F.col("country"))
    return _countries(fact).select("country", utrim(F.coalesce(flagged, "country")).alias("label"))


def country_name(label: Column) -> Column:
    """One name per country for any of its labels; padding is dropped, and an empty label is null."""
    trimmed = F.nullif(utrim(label), F.lit(""))
    names = {other: name for name, others in OTHER_LABELS.items() for other in others}
    return F.coalesce(_lookup(names, trimmed), trimmed)


def partner_names(fact: DataFrame) -> DataFrame:
    """The one name of each partner label in the fact."""
    return _countries(fact).select("country", country_name(F.col("country")).alias("name"))


def reconciled_fact(current: DataFrame) -> DataFrame:
    """The current fact with one name per partner and without doubles from overlapping downloads.

    A month can be downloaded again in another language or in a layout without
    weights.  Rows that are equal once partners have one name count once, and a
    row without a weight is left out where one with a weight says the same.
    """
    named = current.withColumn("country", country_name(F.col("country"))).withColumn(
        "is_focus", F.coalesce(F.col("country") == FOCUS_NAME, F.lit(False)))
    rows = named.dropDuplicates(DISTINCT_BY)
    weighed = F.col("net_weight_mt").isNotNull()
    figures = [c for c in DISTINCT_BY if c != "net_weight_mt"]
    known = rows.where(weighed).select(*[F.col(c).alias(f"_{c}") for c in figures]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in figures]
    return rows.where(weighed).unionByName(rows.where(~weighed).join(known, same, "left_anti"))


def exports_before_after(fact: DataFrame, event, prefix: str = "8507") -> DataFrame:
    """Average monthly exports of a goods heading to each destination before and from a month on.

    The months run from the first export to the last, the same for all
    countries, so months without trade count.
    """
    event = F.lit(event).cast("date")
    exports = fact.where((F.col("direction") == "E") & F.col("hs6").startswith(prefix))
    first, last = (exports.select(f("date")).scalar() for f in (F.min, F.max))
    sums = exports.where(F.col("country").isNotNull()).groupBy("country").agg(*[
        F.coalesce(F.sum(F.when(period, F.col("value_kusd"))), F.lit(0)).cast("decimal(38,6)").alias(f"{name}_kusd")
        for name, period in (("before", F.col("date") < event), ("after", F.col("date") >= event))])
    spans = {"before": F.months_between(event, first), "after": F.months_between(F.add_months(last, 1), event)}
    for name, months in spans.items():
        sums = sums.withColumn(f"{name}_monthly_kusd",
                               F.when(months > 0, F.col(f"{name}_kusd").cast("double") / months))
    before, after = F.col("before_monthly_kusd"), F.col("after_monthly_kusd")
    return sums.withColumn("change_pct", F.when(before != 0, 100 * (after - before) / before))
