"""The monthly ETL: landed CSV extracts to the clean monthly trade fact.

``MonthlyBuild`` holds the lazy plans of one build so that the fact, the
per-file ingest report and the quarantine of rejected records share the
same scan.  Nothing here runs an action except the catalogue size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import direction_from_cell, direction_from_name, normalize_hs6
from ..functions.periods import has_period, month_start, year_month
from ..functions.text import parse_decimal
from ..operators.joins import bounded_broadcast
from ..schemas import DISTINCT_BY, MONTHLY_FACT_COLUMNS
from ..sources.extracts import ROUTE_HEADERS, file_layouts, scan_monthly, spread
from ..sources.landing import Landing

# Partner labels that mean the focus partner (mainland China) in the
# extracts; Hong Kong is not one of them.
FOCUS_LABELS = ["中國大陸", "中国大陆", "China", "CHN"]


def parse_periods(scan: DataFrame) -> DataFrame:
    """Add ``year, month, date`` to scanned records, by the file's layout."""
    y, m = year_month("present", "date_raw", "ym", "year", "month")
    return (scan.withColumn("p_year", y).withColumn("p_month", m)
            .withColumn("date", month_start("p_year", "p_month")))


def _has(name: str):
    return F.array_contains("present", name)


class MonthlyBuild:
    """Lazy plans of one monthly build over a landing.

    ``batch`` tells that the landing's files are a small part of those in its lines.
    """

    def __init__(self, landing: Landing, focus_labels=None, batch: bool = False):
        self.landing = landing
        self.batch = batch
        self.focus_labels = list(focus_labels or FOCUS_LABELS)

    @classmethod
    def from_stored(cls, landing: Landing, layouts: DataFrame, tagged: DataFrame | None = None,
                    focus_labels=None) -> "MonthlyBuild":
        """A build whose per-file layouts (and tagged records) were stored by
        an earlier step; later steps then skip that decoding."""
        build = cls(landing, focus_labels)
        build.__dict__["layouts"] = layouts
        if tagged is not None:
            build.__dict__["tagged"] = tagged
        return build

    @cached_property
    def csv_files(self) -> DataFrame:
        return self.landing.monthly_files().select("file_id", "path")

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Lines of the monthly files, spread over the cores once and shared
        by the layout and record stages (one scan, one exchange)."""
        lines, scan = self.landing.lines, self.landing.line_scan
        return spread(lines.join(self.csv_files.select("file_id"), "file_id", "left_semi"),
                      lines if scan is None else scan, self.batch)

    @cached_property
    def layouts(self) -> DataFrame:
        return file_layouts(self.csv_lines, self.csv_files)

    @cached_property
    def records(self) -> DataFrame:
        return scan_monthly(self.csv_lines, self.csv_files, self.layouts, prepared=True)

    @cached_property
    def scan(self) -> DataFrame:
        """The decoded records with their canonical columns."""
        return self.records.drop(*ROUTE_HEADERS)

    @cached_property
    def periods(self) -> DataFrame:
        """Scanned records with their parsed period."""
        return parse_periods(self.scan)

    @cached_property
    def catalog(self) -> DataFrame:
        cat = self.landing.catalog.select("hs6", "local_name", "en_name", "category")
        return bounded_broadcast(cat)

    @cached_property
    def tagged(self) -> DataFrame:
        """Every record with its normalised code, catalogue attributes (null
        when untracked), parsed period and the file's error flag.

        The catalogue join comes before the period columns are derived, which
        keeps the optimizer's constraint inference small.
        """
        cat = self.catalog.withColumnRenamed("hs6", "hs6_norm").withColumn("tracked", F.lit(True))
        scan = self.records.withColumn("hs6_norm", normalize_hs6(F.col("hs6")))
        joined = scan.join(cat, "hs6_norm", "left")
        p = parse_periods(joined)
        file_error = ~_has("hs6") | ~has_period("present")
        return p.withColumn("file_error", file_error)

    @cached_property
    def candidates(self) -> DataFrame:
        """Fact rows before repeats are removed, tagged with ``file_id``."""
        rows = self.tagged.where(_has("hs6") & F.col("date").isNotNull()
                                 & F.col("tracked").isNotNull())
        name = F.substring_index("path", "/", -1)
        direction = F.when(_has("direction_raw"), direction_from_cell(F.col("direction_raw"))
                           ).otherwise(direction_from_name(name))
        country = F.when(_has("country"), F.col("country")).otherwise(F.lit("Unknown"))
        value = F.coalesce(parse_decimal(F.col("value_kusd"), ","), F.lit(0).cast("decimal(24,6)"))
        weight = F.when(
            _has("net_weight_mt"),
            F.coalesce(parse_decimal(F.col("net_weight_mt"), ","), F.lit(0).cast("decimal(24,6)")))
        return rows.select(
            "file_id", "row_no",
            F.col("date"),
            F.col("p_year").alias("year"),
            F.col("p_month").alias("month"),
            direction.alias("direction"),
            F.col("hs6_norm").alias("hs6"),
            "local_name", "en_name", "category",
            country.alias("country"),
            F.coalesce(country.isin(self.focus_labels), F.lit(False)).alias("is_focus"),
            value.cast("decimal(24,6)").alias("value_kusd"),
            weight.cast("decimal(24,6)").alias("net_weight_mt"),
            *ROUTE_HEADERS,
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The monthly fact: candidate rows, each distinct row once.

        Repeats are whole-row repeats (nulls equal), as from overlapping
        downloads.  Two tariff lines that collapse to one code with equal
        figures therefore count once, and a redelivery with revised figures
        counts both versions.  Partial aggregation removes copies on the map
        side, so a hot group of copies never reaches one reducer whole.
        """
        return self.completed(self.candidates.select(*DISTINCT_BY).distinct())

    @cached_property
    def fact_by_route(self) -> DataFrame:
        """The fact with customs office and transport mode, so lines that differ only there all count."""
        return self.completed(self.candidates.select(*DISTINCT_BY, *ROUTE_HEADERS).distinct())

    def completed(self, rows: DataFrame) -> DataFrame:
        """Add to rows with the columns ``DISTINCT_BY`` the fact's other columns, which follow from these."""
        return (rows.join(self.catalog, "hs6")
                .withColumn("year", F.year("date")).withColumn("month", F.month("date"))
                .withColumn("is_focus", F.coalesce(F.col("country").isin(self.focus_labels), F.lit(False)))
                .select(*MONTHLY_FACT_COLUMNS, *[c for c in rows.columns if c not in DISTINCT_BY]))

    @cached_property
    def ingest_report(self) -> DataFrame:
        """Per landed CSV file: how it was read and whether it loaded."""
        per_file = self.tagged.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("date").isNull()).alias("bad_period"))
        kept = self.candidates.groupBy("file_id").agg(F.count(F.lit(1)).alias("kept"))
        lay = self.layouts.select(
            "file_id", "path", "encoding", "header_line",
            (~F.array_contains("present", "hs6") | ~has_period("present")).alias("is_error"),
            (~F.array_contains("present", "value_kusd")).alias("no_value"))
        rep = (lay.join(per_file, "file_id", "left").join(kept, "file_id", "left")
               .select("file_id", "path", "encoding", "header_line",
                       F.coalesce("records", F.lit(0)).alias("records"),
                       F.when(F.col("is_error"), F.lit(0))
                       .otherwise(F.coalesce("kept", F.lit(0))).cast("long").alias("kept"),
                       F.coalesce("bad_period", F.lit(0)).alias("bad_period"),
                       "is_error", "no_value"))
        status = (F.when(F.col("is_error"), "error")
                  .when((F.col("kept") == 0) | F.col("no_value"), "warning")
                  .otherwise("ok"))
        return rep.select("file_id", "path", "encoding",
                          F.col("header_line").cast("int").alias("header_line"),
                          F.col("records").cast("long").alias("records"),
                          "kept", F.col("bad_period").cast("long").alias("bad_period"),
                          status.alias("status"))

    @cached_property
    def rejected(self) -> DataFrame:
        """Records that reach no fact row, with the first reason."""
        t = self.tagged
        reason = (F.when(F.col("file_error"), "file_error")
                  .when(F.col("date").isNull(), "bad_period")
                  .when(F.col("tracked").isNull(), "untracked_code"))
        return (t.withColumn("reason", reason).where(F.col("reason").isNotNull())
                .select("file_id", "row_no", "path", "reason",
                        F.col("hs6").alias("hs6_raw"), "country"))
