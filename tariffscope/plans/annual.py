"""The annual pipeline: partner workbooks to the annual import fact, and
the reports over it (pivots, rankings, featured series, unit values).

The annual fact (``schemas.ANNUAL_FACT``) holds one row per workbook row of
the goods heading with a positive value or weight.  Two files of one year
both count; the partner extract keeps them apart by period.

The name dictionary is broadcast through ``bounded_broadcast``.

Years, partners and products are bounded dimensions (a few dozen partners,
one row per year), so the zero-filled matrices below are built by exploding
the bounded year list, obtained as a scalar subquery, against each partner.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import parse_decimal, utrim
from ..operators.joins import bounded_broadcast
from ..operators.measures import SUM_TYPE, pct, scale_decimal, total
from ..operators.ranking import OTHERS, rank_within
from ..sources.landing import Landing
from ..sources.workbooks import file_periods, grid_scan
from .monthly_reports import concentration

HEADING = "8507"
FOCUS_COUNTRY = "Taiwan"
PARTNER_KEYWORD = "Тайвань"
# Commas and ASCII spaces are thousands separators in workbook amounts.
_AMOUNT_SEPARATORS = "[, ]"


def name_dictionary(name_map: DataFrame) -> DataFrame:
    """``(kind, raw) -> name`` with one name per key: the smallest by code
    point when a key repeats.  Keys are used as stored (a padded key never
    matches a trimmed name)."""
    return name_map.groupBy("kind", "raw").agg(F.min("name").alias("name"))


def translate(df: DataFrame, names: DataFrame, col: str, kind: str, out: str) -> DataFrame:
    """Trim ``col`` and look it up among ``kind`` names; a miss keeps the
    trimmed text."""
    d = (names.where(F.col("kind") == kind)
         .select(F.col("raw").alias(f"_raw_{out}"), F.col("name").alias(f"_name_{out}")))
    t = df.withColumn(f"_raw_{out}", utrim(F.col(col)))
    joined = t.join(bounded_broadcast(d), f"_raw_{out}", "left")
    return joined.withColumn(out, F.coalesce(f"_name_{out}", f"_raw_{out}")).drop(
        f"_raw_{out}", f"_name_{out}")


def amount(col, keep_null: bool) -> F.Column:
    v = parse_decimal(F.col(col), _AMOUNT_SEPARATORS)
    return v if keep_null else F.coalesce(v, F.lit(0).cast("decimal(24,6)"))


class AnnualBuild:
    """Lazy plans of the annual pipeline over a landing."""

    def __init__(self, landing: Landing, prefix: str = HEADING, stored_grid: DataFrame | None = None):
        self.landing = landing
        self.prefix = prefix
        self.stored_grid = stored_grid

    @cached_property
    def periods(self) -> DataFrame:
        return file_periods(self.landing.files)

    @cached_property
    def grid(self) -> DataFrame:
        """Workbook rows with their partner, from the stored grid if there is one."""
        if self.stored_grid is not None:
            return self.stored_grid
        return grid_scan(self.landing.workbook_rows, self.periods)

    @cached_property
    def names(self) -> DataFrame:
        return bounded_broadcast(name_dictionary(self.landing.name_map))

    @cached_property
    def heading_rows(self) -> DataFrame:
        """Grid rows whose untrimmed code starts with the heading."""
        return self.grid.where(F.col("code").startswith(self.prefix))

    @cached_property
    def fact(self) -> DataFrame:
        return annual_fact(self.heading_rows, self.periods, self.names)

    def partner_detail(self, keyword: str = PARTNER_KEYWORD) -> DataFrame:
        return partner_detail(self.heading_rows, self.periods, self.names, keyword)


def annual_fact(heading_rows: DataFrame, periods: DataFrame, names: DataFrame) -> DataFrame:
    rows = heading_rows.join(periods.select("file_id", "year", "months"), "file_id", "inner")
    rows = translate(rows, names, "country_cell", "country", "country")
    out = rows.select(
        "year", "months",
        utrim(F.col("country_cell")).alias("country_raw"),
        "country",
        utrim(F.col("code")).alias("hs_code"),
        amount("value", False).alias("value_kusd"),
        amount("weight", False).alias("net_weight_mt"))
    return out.where((F.col("value_kusd") > 0) | (F.col("net_weight_mt") > 0))


# Latin letters and apostrophes that misspelt names have in place of the Cyrillic ones they look like.
_LOOKALIKES = ("ABCEHIKMOPTXaceiopxy’‘ʼ`", "АВСЕНІКМОРТХасеіорху''''")


def merged_partners(fact: DataFrame, name_map: DataFrame) -> DataFrame:
    """The annual fact with misspelt partner names translated too.

    A name that the dictionary does not hold takes the translation of an entry
    that looks the same: equal but for padding, Latin letters and kinds of
    apostrophe.  If such entries disagree, the smallest translation counts.
    """
    def spelling(name):
        return F.translate(utrim(name), *_LOOKALIKES)

    entries = name_map.where(F.col("kind") == "country")
    known = entries.select(F.col("raw").alias("_raw")).distinct().withColumn("_known", F.lit(True))
    alike = entries.groupBy(spelling(F.col("raw")).alias("_spelling")).agg(F.min("name").alias("_name"))
    return (fact.join(bounded_broadcast(known), F.col("country_raw") == F.col("_raw"), "left")
            .join(bounded_broadcast(alike), spelling(F.col("country_raw")) == F.col("_spelling"), "left")
            .withColumn("country", F.when(F.col("_known").isNull() & F.col("_name").isNotNull(), F.col("_name"))
                        .otherwise(F.col("country")))
            .select(*fact.columns))


def partner_detail(heading_rows: DataFrame, periods: DataFrame, names: DataFrame,
                   keyword: str = PARTNER_KEYWORD) -> DataFrame:
    """One partner's heading rows from all workbooks; measures stay null when
    missing and zero rows are kept."""
    rows = heading_rows.where(F.col("country_cell").contains(keyword))
    rows = rows.join(periods.select("file_id", "year", "label"), "file_id", "inner")
    rows = translate(rows, names, "country_cell", "country", "country")
    rows = translate(rows, names, "description", "description", "description_en")
    return rows.select(
        "year", F.col("label").alias("period"), "country",
        utrim(F.col("code")).alias("hs_code"),
        F.col("description_en").alias("description"),
        amount("value", True).alias("value_kusd"),
        amount("weight", True).alias("net_weight_mt"))


def partner_annual_summary(detail: DataFrame) -> DataFrame:
    """Per year and period: totals, the sorted code list, value in millions."""
    agg = detail.groupBy("year", "period").agg(
        total("value_kusd").alias("value_kusd"),
        total("net_weight_mt").alias("net_weight_mt"),
        F.array_join(F.array_sort(F.collect_set("hs_code")), ", ").alias("codes"))
    return agg.withColumn("value_musd", scale_decimal("value_kusd", 3, 3))


# ---------------------------------------------------------------- matrices

def _years(fact: DataFrame):
    return fact.select(F.array_sort(F.collect_set("year"))).scalar()


def country_year_matrix(fact: DataFrame, measure: str = "value_kusd",
                        out: str = "value_kusd") -> DataFrame:
    """Country by year sums of ``measure``, zero-filled, in long form."""
    sums = fact.groupBy("country", "year").agg(total(measure).alias(out))
    grid = fact.select("country").distinct().select(
        "country", F.explode(_years(fact)).alias("year"))
    sums = sums.toDF("_country", "_year", out)
    same = F.col("country").eqNullSafe(F.col("_country")) & (F.col("year") == F.col("_year"))
    return (grid.join(sums, same, "left")
            .select("country", F.col("year").cast("int").alias("year"),
                    F.coalesce(out, F.lit(0)).cast(SUM_TYPE).alias(out)))


def wide_matrix(long: DataFrame, years: list[int], measure: str) -> DataFrame:
    """The presentation form: one column per year, countries sorted."""
    return (long.groupBy("country").pivot("year", years).agg(F.first(measure))
            .orderBy("country"))


def year_coverage(fact: DataFrame) -> DataFrame:
    """Partial years (any row covering under 12 months) and the latest full year."""
    per = fact.groupBy("year").agg(F.bool_or(F.col("months") < 12).alias("partial"))
    latest = per.where(~F.col("partial")).select(F.max("year")).scalar()
    return per.select(
        F.col("year").cast("int").alias("year"), "partial",
        F.concat(F.col("year").cast("string"),
                 F.when(F.col("partial"), F.lit("*")).otherwise(F.lit(""))).alias("label"),
        latest.cast("int").alias("latest_full_year"))


def _full_years(fact: DataFrame) -> DataFrame:
    return year_coverage(fact).where(~F.col("partial")).select("year")


# ---------------------------------------------------------------- rankings

def rank_by_year(fact: DataFrame, measure: str = "value_kusd") -> DataFrame:
    sums = fact.groupBy("year", "country").agg(total(measure).alias(measure))
    return rank_within(sums, ["year"], measure, "country").withColumn(
        "rank", F.col("rank").cast("int"))


def ranking_table(fact: DataFrame, measure: str = "value_kusd",
                  focus: str = FOCUS_COUNTRY, k: int = 3) -> DataFrame:
    """One row per year: the ``k`` largest countries and the focus rank.

    Rows without a country take no place in the ranking.
    """
    named = F.col("country").isNotNull()
    sums = fact.groupBy("year", "country").agg(total(measure).alias(measure))
    order = Window.partitionBy("year").orderBy(named.desc(), F.col(measure).desc(), F.col("country").asc())
    r = sums.withColumn("rank", F.when(named, F.row_number().over(order)))
    cols = []
    for i in range(1, k + 1):
        cols.append(F.max(F.when(F.col("rank") == i, F.col("country"))).alias(f"top{i}_country"))
        cols.append(F.max(F.when(F.col("rank") == i, F.col(measure))).cast(SUM_TYPE)
                    .alias(f"top{i}_amount"))
    is_focus = F.col("country") == focus
    cols.append(F.max(F.when(is_focus, F.col("rank"))).cast("int").alias("focus_rank"))
    cols.append(total(measure, is_focus).alias("focus_amount"))
    return r.groupBy(F.col("year").cast("int").alias("year")).agg(*cols)


def supplier_years(fact: DataFrame) -> DataFrame:
    """Value and weight per country and year, with what the reports ask about the years.

    ``partial`` marks years with rows that cover under 12 months, ``latest`` is
    the last full year, and ``full_years`` lists all full ones with their total
    value.  The fact is read once: the windows run over its sums, of which
    there are as many as suppliers times years.
    """
    everywhere, in_year = Window.partitionBy(F.lit(0)), Window.partitionBy("year")
    sums = fact.groupBy("country", "year").agg(
        total("value_kusd").alias("value_kusd"), total("net_weight_mt").alias("net_weight_mt"),
        F.bool_or(F.col("months") < 12).alias("partial"))
    sums = sums.select("country", "year", "value_kusd", "net_weight_mt",
                       F.bool_or("partial").over(in_year).alias("partial"),
                       F.struct("year", F.sum("value_kusd").over(in_year).cast(SUM_TYPE).alias("total_kusd")).alias("of_year"))
    return sums.select(
        "*", F.collect_set("of_year").over(everywhere).alias("all_years"),
        F.collect_set(F.when(~F.col("partial"), F.col("of_year"))).over(everywhere).alias("full_years"),
        F.max(F.when(~F.col("partial"), F.col("year"))).over(everywhere).alias("latest"))


def _rank_latest(suppliers: DataFrame, measure: str, out: str, absent: bool) -> DataFrame:
    """Add each country's rank by its trade in the latest full year.

    Countries without rows that year count as 0 if ``absent``, else they have
    no rank.  Rows without a country never have one.
    """
    traded = F.sum(F.when(F.col("year") == F.col("latest"), F.col(measure))).over(Window.partitionBy("country"))
    ranked = suppliers.withColumn("_traded", F.coalesce(traded, F.lit(0)) if absent else traded)
    order = Window.partitionBy(F.lit(0)).orderBy(
        F.col("country").isNull(), F.col("_traded").desc_nulls_last(), F.col("country"))
    known = F.col("country").isNotNull() & F.col("_traded").isNotNull() & F.col("latest").isNotNull()
    return ranked.withColumn(out, F.when(known, F.dense_rank().over(order))).drop("_traded")


def _filled_series(rows: DataFrame, keys: list[str], years: str) -> DataFrame:
    """``value_kusd`` per key and each of ``years`` with the year's total; 0 where a key has none."""
    series = rows.groupBy(*keys).agg(
        F.first(years).alias("_years"),
        F.map_from_entries(F.collect_list(F.struct("year", "value_kusd"))).alias("_values"))
    value = F.try_element_at("_values", F.col("_year.year"))
    return series.select(*keys, "_values", F.explode("_years").alias("_year")).select(
        *keys, F.col("_year.year").cast("int").alias("year"), F.col("_year.total_kusd").alias("total_kusd"),
        F.coalesce(value, F.lit(0)).cast(SUM_TYPE).alias("value_kusd"))


def featured_with_others(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries leading the latest full year over all years, the rest summed as Others.

    Countries without trade that year count as 0, so they can be featured.
    """
    suppliers = _rank_latest(supplier_years(fact), "value_kusd", "rank", absent=True)
    featured = F.coalesce(F.col("rank") <= n, F.lit(False))
    labelled = suppliers.where(F.col("latest").isNotNull()).groupBy(
        "year", F.when(featured, F.col("country")).otherwise(F.lit(OTHERS)).alias("series"),
        F.when(featured, F.col("rank")).otherwise(F.lit(n + 1)).cast("int").alias("position")).agg(
        total("value_kusd").alias("value_kusd"), F.first("all_years").alias("all_years"))
    return _filled_series(labelled, ["series", "position"], "all_years").select(
        "year", "series", "position", "value_kusd")


def _featured_full_years(fact: DataFrame, n: int) -> DataFrame:
    suppliers = _rank_latest(supplier_years(fact), "value_kusd", "rank", absent=True)
    return _filled_series(suppliers.where(F.col("rank") <= n), ["country"], "full_years")


def stacked_totals(featured: DataFrame) -> DataFrame:
    """Each band's lower and upper bound within its year, in position order."""
    w = Window.partitionBy("year").orderBy("position")
    upper = F.sum("value_kusd").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return featured.select(
        "year", "series", "position",
        (upper - F.col("value_kusd")).cast(SUM_TYPE).alias("lower"),
        upper.cast(SUM_TYPE).alias("upper"))


def partner_share_trend(fact: DataFrame, n: int = 10) -> DataFrame:
    """Each featured country's share of the heading's imports over the full years.

    The total holds all countries, those without a name too.
    """
    series = _featured_full_years(fact, n)
    return series.select("year", "country", "value_kusd", "total_kusd", pct("value_kusd", "total_kusd").alias("share_pct"))


def featured_trend(fact: DataFrame, n: int = 10) -> DataFrame:
    """Featured countries over full years only, with a floor of one."""
    return _featured_full_years(fact, n).select(
        "year", "country", "value_kusd",
        F.greatest("value_kusd", F.lit(1).cast(SUM_TYPE)).cast(SUM_TYPE).alias("value_floor1"))


def unit_value(fact: DataFrame, n: int = 10) -> DataFrame:
    """Dollars per tonne by country and full year, plus an overall ratio of
    sums (``year`` null), for the leaders by value or weight.

    Only countries with rows in the latest full year can lead.
    """
    suppliers = _rank_latest(supplier_years(fact), "value_kusd", "by_value", absent=False)
    suppliers = _rank_latest(suppliers, "net_weight_mt", "by_weight", absent=False)
    rows = suppliers.where(~F.col("partial") & (F.least("by_value", "by_weight") <= n))
    per = rows.rollup("country", "year").agg(
        F.grouping_id().alias("_level"), F.sum("value_kusd").alias("v"), F.sum("net_weight_mt").alias("w"))
    ratio = F.when(F.col("w") != 0, F.bround(
        F.col("v").cast("decimal(30,6)") * 1000 / F.col("w").cast("decimal(30,6)"), 0))
    return per.where(F.col("_level") < 3).select(
        "country", F.col("year").cast("int").alias("year"), ratio.cast("bigint").alias("usd_per_t"))


def annual_focus_share(fact: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    agg = fact.groupBy(F.col("year").cast("int").alias("year")).agg(
        total("value_kusd").alias("total_kusd"),
        total("value_kusd", F.col("country") == focus).alias("focus_kusd"))
    return agg.withColumn("share_pct", pct("focus_kusd", "total_kusd"))


def annual_country_growth(fact: DataFrame) -> DataFrame:
    cur = fact.groupBy("country", "year").agg(total("value_kusd").alias("value_kusd"))
    prev = cur.select(F.col("country").alias("_country"), (F.col("year") + 1).alias("_year"),
                      F.col("value_kusd").alias("prior_kusd"))
    out = cur.join(prev, F.col("country").eqNullSafe(F.col("_country"))
                   & (F.col("year") == F.col("_year")), "left")
    return out.select("country", F.col("year").cast("int").alias("year"), "value_kusd",
                      "prior_kusd",
                      (F.col("value_kusd") - F.col("prior_kusd")).cast(SUM_TYPE)
                      .alias("change_kusd"))


def annual_supplier_concentration(fact: DataFrame) -> DataFrame:
    v = fact.groupBy("year", "country").agg(F.sum("value_kusd").alias("v")).where(
        F.col("country").isNotNull() & (F.col("v") > 0))
    return concentration(v, ["year"]).withColumn("year", F.col("year").cast("int"))


def mirror_comparison(fact: DataFrame, detail: DataFrame, monthly_fact: DataFrame,
                      destinations: dict[str, str] | None = None,
                      heading: str = HEADING) -> DataFrame:
    """Importer-reported heading imports from the partner beside the
    partner's own reported exports to three destinations, per full year."""
    dests = destinations or {"ua": "烏克蘭", "pl": "波蘭", "cz": "捷克"}
    full = _full_years(fact)
    imp = detail.groupBy("year").agg(
        total("value_kusd").alias("importer_kusd"),
        total("net_weight_mt").alias("importer_t"))
    exp = monthly_fact.where(
        (F.col("direction") == "E") & F.col("hs6").startswith(heading)
        & F.col("country").isin(list(dests.values())))
    cols = []
    for key, label in dests.items():
        hit = F.col("country") == label
        cols.append(total("value_kusd", hit).alias(f"{key}_kusd"))
        cols.append(total("net_weight_mt", hit).alias(f"{key}_t"))
    ex = exp.groupBy(F.year("date").alias("year")).agg(*cols)
    out = full.join(imp, "year", "left").join(ex, "year", "left")
    measures = ["importer_kusd", "importer_t"] + [f"{k}_{m}" for k in dests for m in ("kusd", "t")]
    return out.select(F.col("year").cast("int").alias("year"), *[
        F.coalesce(c, F.lit(0)).cast(SUM_TYPE).alias(c) for c in measures])


def mirror_gap(comparison: DataFrame, destination: str = "ua") -> DataFrame:
    """Per full year, the importer's figure against the exporter's own
    figure for that importer: the gap and the ratio (null when the exporter
    reports nothing)."""
    imp, exp = F.col("importer_kusd"), F.col(f"{destination}_kusd")
    return comparison.select(
        "year", imp.alias("importer_kusd"), exp.alias("exporter_kusd"),
        (imp - exp).cast(SUM_TYPE).alias("gap_kusd"),
        F.when(exp != 0, imp.cast("double") / exp.cast("double")).alias("ratio"))


# ---------------------------------------------------------------- audits

def untranslated_names(heading_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Partner and description names the dictionary does not translate."""
    pairs = heading_rows.select(
        "file_id",
        F.explode(F.array(
            F.struct(F.lit("country").alias("kind"), utrim(F.col("country_cell")).alias("name")),
            F.struct(F.lit("description").alias("kind"),
                     utrim(F.col("description")).alias("name")))).alias("p"))
    pairs = pairs.select("file_id", "p.kind", "p.name").where(
        F.col("name").isNotNull() & (F.col("name") != ""))
    known = names.select("kind", F.col("raw").alias("name"))
    missing = pairs.join(bounded_broadcast(known), ["kind", "name"], "left_anti")
    return missing.groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("files"))


def annual_year_files(grid: DataFrame, periods: DataFrame, prefix: str = HEADING) -> DataFrame:
    """Per workbook: its heading rows with a positive amount, their value,
    and how many files and months its year has in total."""
    v = parse_decimal(F.col("value"), _AMOUNT_SEPARATORS)
    w = parse_decimal(F.col("weight"), _AMOUNT_SEPARATORS)
    useful = grid.where(F.col("code").startswith(prefix) & ((v > 0) | (w > 0)))
    per = useful.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        total(F.coalesce(v, F.lit(0))).alias("value_kusd"))
    years = periods.groupBy(F.col("year").alias("_year")).agg(
        F.count(F.lit(1)).alias("files_in_year"), F.sum("months").cast("long").alias("months_in_year"))
    return (periods.join(per, "file_id", "left")
            .join(years, F.col("year").eqNullSafe(F.col("_year")))
            .select("file_id", "path", "year", "months", "label",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("value_kusd", F.lit(0)).cast(SUM_TYPE).alias("value_kusd"),
                    "files_in_year", "months_in_year"))
