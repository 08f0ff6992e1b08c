"""Period parsing for monthly extracts.

A file carries its period in one of three layouts, chosen per file by the
columns its header has (never per row):

* ``date_raw`` -- ``112年7月`` (ROC year), ``2023年7月``, ``202307``,
  ``2023-07``; the first ``<digits>年<digits>月`` wins and a year below 1000
  is an ROC year (add 1911); otherwise the digits are read as ``YYYYMM``.
* ``ym``       -- ``YYYYMM`` by position.
* ``year`` and ``month`` columns, as integers (no ROC conversion).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import parse_int

ROC_OFFSET = 1911
MIN_YEAR, MAX_YEAR = 1678, 2261


def _has(present: Column, name: str) -> Column:
    return F.array_contains(present, name)


def year_month(present, date_raw, ym, year, month) -> tuple[Column, Column]:
    """Year and month columns for a scanned record."""
    present = F.col(present) if isinstance(present, str) else present
    dr = F.col(date_raw)
    pat = r"([0-9]+)年([0-9]+)月"
    matched = dr.rlike(pat)
    y1 = F.regexp_extract(dr, pat, 1).try_cast("int")
    m1 = F.regexp_extract(dr, pat, 2).try_cast("int")
    y1 = F.when(y1 < 1000, y1 + ROC_OFFSET).otherwise(y1)
    digits = F.regexp_replace(dr, r"[^0-9]", "")
    long_enough = F.length(digits) >= 6
    y2 = F.when(long_enough, F.substring(digits, 1, 4).try_cast("int"))
    m2 = F.when(long_enough, F.substring(digits, 5, 2).try_cast("int"))
    y_dr = F.when(matched, y1).otherwise(y2)
    m_dr = F.when(matched, m1).otherwise(m2)

    ymc = F.col(ym)
    y3 = F.substring(ymc, 1, 4).try_cast("int")
    m3 = F.substring(ymc, 5, 2).try_cast("int")
    both = y3.isNotNull() & m3.isNotNull()
    y_ym = F.when(both, y3)
    m_ym = F.when(both, m3)

    y_col, m_col = parse_int(F.col(year)), parse_int(F.col(month))
    has_pair = _has(present, "year") & _has(present, "month")

    y = (F.when(_has(present, "date_raw"), y_dr)
         .when(_has(present, "ym"), y_ym)
         .when(has_pair, y_col))
    m = (F.when(_has(present, "date_raw"), m_dr)
         .when(_has(present, "ym"), m_ym)
         .when(has_pair, m_col))
    return y.cast("int"), m.cast("int")


def month_start(year, month) -> Column:
    """First day of the month; null when out of range (month 13, year 1130)."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    ok = m.between(1, 12) & y.between(MIN_YEAR, MAX_YEAR)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def has_period(present) -> Column:
    """Whether a file's header carries any period layout."""
    present = F.col(present) if isinstance(present, str) else present
    return (_has(present, "date_raw") | _has(present, "ym")
            | (_has(present, "year") & _has(present, "month")))
