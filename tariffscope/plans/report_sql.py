"""DuckDB SQL over the landed tables stating what reports return, keyed by
report name (reports over the monthly fact are stated over the fact in
``monthly_sql`` instead)."""

from .annual_sql import ANNUAL_SQL

REPORT_SQL: dict[str, str] = dict(ANNUAL_SQL)
