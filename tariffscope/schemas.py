"""Fixed schemas of the facts and of the landed tables."""

from pyspark.sql import types as T

MEASURE = T.DecimalType(24, 6)

MONTHLY_FACT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("direction", T.StringType()),
    T.StructField("hs6", T.StringType()),
    T.StructField("local_name", T.StringType()),
    T.StructField("en_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("is_focus", T.BooleanType()),
    T.StructField("value_kusd", MEASURE),
    T.StructField("net_weight_mt", MEASURE),
])

MONTHLY_FACT_COLUMNS = [f.name for f in MONTHLY_FACT.fields]
# Columns that tell rows of the monthly fact apart; the others follow from them.
DISTINCT_BY = ["date", "direction", "hs6", "country", "value_kusd", "net_weight_mt"]

ANNUAL_FACT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("months", T.IntegerType()),
    T.StructField("country_raw", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("hs_code", T.StringType()),
    T.StructField("value_kusd", MEASURE),
    T.StructField("net_weight_mt", MEASURE),
])

ANNUAL_FACT_COLUMNS = [f.name for f in ANNUAL_FACT.fields]

PARTNER_DETAIL = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("period", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("hs_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("value_kusd", MEASURE),
    T.StructField("net_weight_mt", MEASURE),
])

LANDING_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("n_bytes", T.LongType()),
])

# Canonical string columns of a scanned monthly extract, in output order.
SCAN_COLUMNS = ["direction_raw", "date_raw", "ym", "year", "month", "hs6",
                "country", "value_kusd", "net_weight_mt"]
