"""Text expressions that are Unicode-aware.

Spark's ``trim`` removes only ASCII spaces and ``\\s`` is ASCII-only unless
the ``(?U)`` flag is set, so trimming here uses Unicode white space
(full-width and no-break spaces included).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNICODE_TRIM = r"(?U)^\s+|\s+$"


def utrim(col) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(col, _UNICODE_TRIM, "")


def parse_decimal(col, strip_pattern: str, dtype: str = "decimal(24,6)") -> Column:
    """Remove ``strip_pattern`` matches, trim, and cast; unparseable is null.

    Commas are always thousands separators, so ``1,5`` reads as 15.
    """
    return _trimmed_cast(F.regexp_replace(col, strip_pattern, ""), dtype)


def parse_int(col) -> Column:
    """Trim and cast to an integer; unparseable is null."""
    return _trimmed_cast(col, "int")


def _trimmed_cast(col, dtype: str) -> Column:
    """Trim only what doesn't cast as it is, which is rare; the value is the same."""
    return F.coalesce(col.try_cast(dtype), utrim(col).try_cast(dtype))
