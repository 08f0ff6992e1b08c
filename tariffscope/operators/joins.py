"""Joins against dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions at or below this many rows are broadcast; larger ones are left
# to the planner (sort-merge join, or a runtime broadcast chosen by adaptive
# execution from measured sizes).
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``dim`` only after checking that it has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    dimension is returned unchanged, so the join shuffles instead.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
