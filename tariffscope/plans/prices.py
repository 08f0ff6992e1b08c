"""Prices in the monthly fact: rows far from the usual price, and what prices
and volumes each did to a product's trade.

A price is dollars per tonne.  Rows without a weight have none, and a value or
weight of 0 stands for a figure that could not be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.measures import as_double, total
from ..operators.medians import group_medians
from ..schemas import DISTINCT_BY

PRODUCT_MONTH = ["direction", "hs6", "date"]


def price_outliers(fact: DataFrame, factor: float = 3.0) -> DataFrame:
    """Fact rows priced above ``factor`` times the median of their product, month and direction, or below its inverse."""
    priced = fact.where((F.col("value_kusd") > 0) & (F.col("net_weight_mt") > 0)).select(
        *DISTINCT_BY, (as_double("value_kusd") * 1000 / as_double("net_weight_mt")).alias("usd_per_t"))
    medians = group_medians(priced, PRODUCT_MONTH, "usd_per_t", "median_usd_per_t")
    ratio = F.col("usd_per_t") / F.col("median_usd_per_t")
    return (priced.join(medians, PRODUCT_MONTH).withColumn("ratio", ratio)
            .where((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor))
            .select("date", "direction", "hs6", "country", "value_kusd", "net_weight_mt",
                    "usd_per_t", "median_usd_per_t", "ratio"))


def price_volume_effects(fact: DataFrame, months: int = 12) -> DataFrame:
    """Change of each product's value between the last ``months`` months and those before, split in two.

    ``volume_kusd`` is the change at the earlier prices and ``price_kusd`` the
    rest, so both add up to the whole change.  Values without a weight count at
    their period's average price.  Both are null where a period has no price.
    """
    anchor = fact.select(F.max("date")).scalar()
    recent = F.col("date") > F.add_months(anchor, -months)
    weighed = F.col("net_weight_mt") > 0
    sums = []
    for name, period in (("prior", ~recent), ("recent", recent)):
        price = (as_double(total("value_kusd", period & weighed)) * 1000
                 / F.nullif(as_double(total("net_weight_mt", period & weighed)), F.lit(0.0)))
        sums += [total("value_kusd", period).alias(f"{name}_kusd"), price.alias(f"{name}_usd_per_t")]
    both = fact.where(F.col("date") > F.add_months(anchor, -2 * months)).groupBy("direction", "hs6").agg(*sums)
    prior, now = as_double("prior_kusd"), as_double("recent_kusd")
    volume = F.when((F.col("prior_usd_per_t") != 0) & (F.col("recent_usd_per_t") != 0),
                    now * F.col("prior_usd_per_t") / F.col("recent_usd_per_t") - prior)
    return both.withColumn("volume_kusd", volume).select(
        "direction", "hs6", "prior_kusd", "recent_kusd", "prior_usd_per_t", "recent_usd_per_t",
        "volume_kusd", (now - prior - F.col("volume_kusd")).alias("price_kusd"))
