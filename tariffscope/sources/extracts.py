"""Scan of landed monthly CSV extracts into canonical string records.

The scan runs in three steps, none of which gathers a file into one task:

1. One pass over the raw lines gives, per file and batch, a bit mask of the
   encodings that decode its lines strictly, and the few lines that can be the
   header.  One grouped aggregate per file combines them.
2. The per-file table (one small row per file) is joined back to the lines;
   adaptive execution broadcasts it when small and splits skewed files when
   not.  Header names are trimmed and mapped to canonical columns by alias;
   the leftmost header wins when two map to one name.
3. Data lines after the header are decoded and split, and only the cells at
   the positions of those columns leave the decoding step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import decoding
from ..functions.text import utrim
from ..schemas import SCAN_COLUMNS

# Header aliases of each canonical column, as written in the extracts.
HEADER_ALIASES = {
    "direction_raw": ["進出口別"],
    "date_raw": ["日期"],
    "ym": ["年月"],
    "year": ["年份"],
    "month": ["月份"],
    "hs6": ["貨品號列", "稅則號別", "商品代號", "HS CODE"],
    "country": ["國家", "國別", "貿易夥伴", "出口至", "進口自"],
    "value_kusd": ["美元(千元)", "進口值(千美元)", "出口值(千美元)",
                   "美元（千元）", "進口值（千美元）", "出口值（千美元）",
                   "進出口值（千美元）"],
    "net_weight_mt": ["淨重", "淨重(公噸)", "淨重（公噸）"],
}

# Headers of the columns that tell by which customs office and transport mode goods moved.
ROUTE_HEADERS = {"customs_office": "關別", "transport_mode": "運輸方式"}

# Lines of a file that stay together when lines are spread over tasks.
STRETCH = 4096

_CHOICES = [("cp950", 1, 1), ("big5hkscs", 2, 2), ("utf-8-sig", 4, 4)]


def _bit(col: Column, bit: int) -> Column:
    return (col.bitwiseAND(F.lit(bit))) != 0


def file_layouts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per monthly file: encoding, header line and header cells.

    ``lines`` holds ``file_id, line_no, line``; ``files`` the monthly
    ``landing_files`` rows.  A file with no lines decodes as cp950 and has an
    empty header.

    One pass over the lines gives a few small rows per file (see
    ``decoding.file_traits``), which one aggregate per file combines.
    """
    aggs = [F.bit_and("strict_mask").alias("strict_mask"),
            F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("line0")]
    for name, bit in decoding._HEADER_BITS.items():
        if name == "utf-8":
            continue
        cond = _bit(F.col("header_mask"), bit)
        aggs.append(F.min(F.when(cond, F.col("line_no"))).alias(f"hl_{bit}"))
        aggs.append(F.min_by("line", F.when(cond, F.col("line_no"))).alias(f"hb_{bit}"))
    per_file = (lines.select("file_id", "line_no", "line")
                .mapInArrow(decoding.file_traits, decoding.TRAITS_TYPE).groupBy("file_id").agg(*aggs))

    mask = F.coalesce(F.col("strict_mask"), F.lit(7))
    encoding = F.lit(decoding.LOSSY)
    header_line = F.col("hl_8")
    chosen_bytes = F.col("hb_8")
    for name, bit, hbit in reversed(_CHOICES):
        encoding = F.when(_bit(mask, bit), F.lit(name)).otherwise(encoding)
        header_line = F.when(_bit(mask, bit), F.col(f"hl_{hbit}")).otherwise(header_line)
        chosen_bytes = F.when(_bit(mask, bit), F.col(f"hb_{hbit}")).otherwise(chosen_bytes)
    chosen = per_file.select(
        "file_id", encoding.alias("encoding"),
        F.coalesce(header_line, F.lit(0)).alias("header_line"),
        F.when(header_line.isNull(), F.col("line0")).otherwise(chosen_bytes).alias("header_bytes"))
    layouts = (
        files.select("file_id", "path")
        .join(chosen, "file_id", "left")
        .select("file_id", "path",
                F.coalesce("encoding", F.lit("cp950")).alias("encoding"),
                F.coalesce("header_line", F.lit(0)).cast("int").alias("header_line"),
                "header_bytes")
    )
    header = F.transform(
        F.coalesce(
            decoding.decode_record(F.col("header_bytes"), F.col("encoding"),
                                   F.col("header_line")),
            F.array().cast("array<string>")),
        lambda x: utrim(x))
    layouts = layouts.withColumn("header", header)
    return _map_header(layouts).drop("header_bytes")


def _map_header(layouts: DataFrame) -> DataFrame:
    """Positions of the canonical columns and the sorted ``present`` list."""
    pos_cols = []
    for name, aliases in HEADER_ALIASES.items():
        hits = [F.nullif(F.array_position("header", a), F.lit(0)) for a in aliases]
        pos = F.least(*hits) if len(hits) > 1 else hits[0]
        pos_cols.append(pos.cast("int").alias(f"pos_{name}"))
    pos_cols += [F.nullif(F.array_position("header", h), F.lit(0)).cast("int").alias(f"pos_{name}")
                 for name, h in ROUTE_HEADERS.items()]
    out = layouts.select("*", *pos_cols)
    present = F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(f"pos_{n}").isNotNull(), F.lit(n)) for n in HEADER_ALIASES])))
    return out.withColumn("present", present)


def spread(lines: DataFrame, scanned: DataFrame, batch: bool = False) -> DataFrame:
    """Spread an under-partitioned line scan over all cores before the
    Python decoding, in stretches of a file, so that a large file is split.

    When ``scanned``, the table that ``lines`` come from, is read in at least
    as many partitions as there are cores, nothing is moved, which is the case
    for large inputs.  A ``batch`` of newly landed files is always spread, since
    their lines may lie together in few partitions of the table.  Counting the
    partitions of a plain scan runs no job.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    parts = scanned.rdd.getNumPartitions()
    if batch or parts < cores:
        return lines.repartition(max(parts, cores), "file_id", F.floor(F.col("line_no") / STRETCH))
    return lines


def scan_monthly(lines: DataFrame, files: DataFrame, layouts: DataFrame | None = None,
                 prepared: bool = False) -> DataFrame:
    """Every data record of every landed monthly file, as canonical strings.

    Output: ``file_id, path, row_no, <canonical columns>, present`` and the
    columns of ``ROUTE_HEADERS``; one row per non-blank line after the header,
    ``row_no`` being its line number.
    With ``prepared``, ``lines`` are already the monthly files' spread lines.
    """
    monthly = files.where(F.col("path").endswith(".csv"))
    csv_lines = lines if prepared else spread(
        lines.join(monthly.select("file_id"), "file_id", "left_semi"), lines)
    if layouts is None:
        layouts = file_layouts(csv_lines, monthly)
    names = [*SCAN_COLUMNS, *ROUTE_HEADERS]
    form = F.concat_ws(" ", "encoding", *[F.coalesce(f"pos_{n}", F.lit(0)).cast("string") for n in names])
    kept = ["file_id", "path", "row_no", "present"]
    records = (csv_lines.join(layouts.select("file_id", "path", "header_line", "present", form.alias("form")), "file_id")
               .where(F.col("line_no") > F.col("header_line"))
               .select("file_id", "path", F.col("line_no").alias("row_no"), "present", "line", "form"))
    schema = T.StructType([records.schema[c] for c in kept] + [T.StructField(n, T.StringType()) for n in names])
    return records.mapInArrow(decoding.record_decoder(kept, len(names)), schema).select(
        "file_id", "path", "row_no", *SCAN_COLUMNS, "present", *ROUTE_HEADERS)
