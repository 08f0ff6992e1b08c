"""Aggregate and ratio helpers with the fact's null and zero rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,6)"


def total(col, cond: Column | None = None) -> Column:
    """Sum as ``decimal(38,6)``; a sum of nothing is 0, not null."""
    c = F.col(col) if isinstance(col, str) else col
    if cond is not None:
        c = F.when(cond, c)
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def as_double(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def pct(part, whole) -> Column:
    """``100 * part / whole`` as a double, null when ``whole`` is 0 or null."""
    w = as_double(whole)
    return F.when(w != 0, F.lit(100.0) * as_double(part) / w)


def scaled(col, divisor: float) -> Column:
    """A measure divided by ``divisor``, as a double (units to millions...)."""
    return as_double(col) / F.lit(float(divisor))


def scale_decimal(col, power: int, scale: int) -> Column:
    """Exact decimal division by ``10**power``, rounded half to even."""
    c = F.col(col) if isinstance(col, str) else col
    shifted = c.cast("decimal(30,6)") * F.lit(10 ** -power).cast(f"decimal({power + 1},{power})")
    return F.bround(shifted, scale).cast(f"decimal(38,{scale})")


def band(share_1dp) -> Column:
    """Dependency band of a share already rounded to 1 decimal."""
    s = F.col(share_1dp) if isinstance(share_1dp, str) else share_1dp
    return F.when(s >= 70, "high").when(s >= 40, "medium").otherwise("low")

