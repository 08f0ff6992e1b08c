"""DuckDB SQL stating what the monthly reports return, over the monthly fact
registered as the view ``fact`` (and ``hs_catalog``).  Used to test the
Spark plans; building the fact itself needs the cp950 decoder, which has no
SQL form."""

_FIN = "direction = 'E' AND hs6 IN ('850760', '850790')"

PRODUCT_SCORECARD_SQL = """
WITH a AS (SELECT max(date) AS d FROM fact WHERE direction = 'I'),
w AS (SELECT * FROM fact WHERE date >= (SELECT d FROM a) - INTERVAL 11 MONTH),
p AS (SELECT DISTINCT hs6 FROM fact WHERE direction = 'I'),
s AS (
  SELECT p.hs6,
    coalesce(sum(CASE WHEN w.direction = 'I' THEN w.value_kusd END), 0) AS imp,
    coalesce(sum(CASE WHEN w.direction = 'E' THEN w.value_kusd END), 0) AS exp,
    coalesce(sum(CASE WHEN w.direction = 'I' AND w.is_focus THEN w.value_kusd END), 0) AS foc
  FROM p LEFT JOIN w ON w.hs6 = p.hs6 GROUP BY p.hs6
),
t AS (
  SELECT c.ordinal, s.hs6, c.en_name, c.category,
    CAST(s.imp AS DOUBLE) / 1000 AS imports_musd, CAST(s.exp AS DOUBLE) / 1000 AS exports_musd,
    CASE WHEN s.imp > 0 THEN 100.0 * CAST(s.foc AS DOUBLE) / CAST(s.imp AS DOUBLE) ELSE 0 END AS share_pct
  FROM s JOIN hs_catalog c ON c.hs6 = s.hs6
)
SELECT *, round(share_pct, 1) AS share_1dp,
  CASE WHEN round(share_pct, 1) >= 70 THEN 'high' WHEN round(share_pct, 1) >= 40 THEN 'medium'
       ELSE 'low' END AS band
FROM t"""

MATERIAL_IMPORT_KPIS_SQL = """
WITH a AS (SELECT max(date) AS d FROM fact),
w AS (SELECT * FROM fact WHERE direction = 'I' AND date >= (SELECT d FROM a) - INTERVAL 11 MONTH),
t AS (SELECT
    coalesce(sum(value_kusd) FILTER (WHERE hs6 <> '850760'), 0) AS material_kusd,
    coalesce(sum(value_kusd) FILTER (WHERE hs6 <> '850760' AND is_focus), 0) AS focus_kusd,
    coalesce(sum(value_kusd), 0) AS total_kusd
  FROM w)
SELECT CAST((SELECT d FROM a) AS DATE) AS anchor, material_kusd, focus_kusd, total_kusd,
  CAST(material_kusd AS DOUBLE) / 1e6 AS material_busd,
  100.0 * CAST(focus_kusd AS DOUBLE) / nullif(CAST(material_kusd AS DOUBLE), 0) AS share_pct,
  100.0 * CAST(material_kusd AS DOUBLE) / nullif(CAST(total_kusd AS DOUBLE), 0) AS of_imports_pct
FROM t"""

PRODUCT_FLOW_KPIS_SQL = """
WITH a AS (SELECT max(date) AS d FROM fact),
w AS (SELECT * FROM fact WHERE date >= (SELECT d FROM a) - INTERVAL 11 MONTH AND hs6 = '850760')
SELECT CAST((SELECT d FROM a) AS DATE) AS anchor,
  CAST(coalesce(sum(CASE WHEN direction = 'I' THEN value_kusd END), 0) AS DOUBLE) / 1e6 AS imports_busd,
  CAST(coalesce(sum(CASE WHEN direction = 'E' THEN value_kusd END), 0) AS DOUBLE) / 1e6 AS exports_busd
FROM w"""

QUARTER_GROWTH_LEADER_SQL = f"""
WITH a AS (SELECT max(date) AS d FROM fact),
x AS (
  SELECT country,
    coalesce(sum(CASE WHEN date >= (SELECT d FROM a) - INTERVAL 2 MONTH THEN value_kusd END), 0) AS recent_kusd,
    coalesce(sum(CASE WHEN date < (SELECT d FROM a) - INTERVAL 2 MONTH THEN value_kusd END), 0) AS prior_kusd
  FROM fact
  WHERE {_FIN} AND country IS NOT NULL
    AND date BETWEEN (SELECT d FROM a) - INTERVAL 5 MONTH AND (SELECT d FROM a)
  GROUP BY country
)
SELECT country, recent_kusd, prior_kusd, recent_kusd - prior_kusd AS change_kusd
FROM x ORDER BY change_kusd DESC, country LIMIT 1"""

TOP_DESTINATION_KPI_SQL = f"""
WITH a AS (SELECT max(date) AS d FROM fact)
SELECT country, sum(value_kusd) AS value_kusd FROM fact
WHERE {_FIN} AND country IS NOT NULL AND date >= (SELECT d FROM a) - INTERVAL 11 MONTH
GROUP BY country ORDER BY value_kusd DESC, country LIMIT 1"""


def _top_destinations(window: bool) -> str:
    cond = ("AND date >= (SELECT max(date) FROM fact WHERE " + _FIN + ") - INTERVAL 11 MONTH"
            if window else "")
    return f"""
SELECT CAST(row_number() OVER (ORDER BY v DESC, country) AS INTEGER) AS rank, country,
       v AS value_kusd, CAST(v AS DOUBLE) / 1e6 AS value_busd
FROM (SELECT country, sum(value_kusd) AS v FROM fact
      WHERE {_FIN} AND country IS NOT NULL {cond} GROUP BY country)
QUALIFY rank <= 15"""


TOP_DESTINATIONS_SQL = _top_destinations(False)
TOP_DESTINATIONS_12M_SQL = _top_destinations(True)

_TOP6 = f"""
top6 AS (
  SELECT country FROM (SELECT country, sum(value_kusd) AS v FROM fact
                       WHERE {_FIN} AND country IS NOT NULL GROUP BY country)
  ORDER BY v DESC, country LIMIT 6)"""

MONTHLY_BY_DESTINATION_SQL = f"""
WITH {_TOP6}
SELECT date, CASE WHEN country IN (SELECT country FROM top6) THEN country ELSE 'Others' END AS partner,
       sum(value_kusd) AS value_kusd
FROM fact WHERE {_FIN} GROUP BY ALL"""

ANNUAL_BY_DESTINATION_SQL = f"""
WITH {_TOP6}
SELECT CAST(year(date) AS INTEGER) AS year,
       CASE WHEN country IN (SELECT country FROM top6) THEN country ELSE 'Others' END AS partner,
       sum(value_kusd) AS value_kusd
FROM fact WHERE {_FIN} GROUP BY ALL"""

TOP_DESTINATION_TREND_SQL = f"""
WITH {_TOP6}
SELECT date, country, sum(value_kusd) AS value_kusd
FROM fact WHERE {_FIN} AND country IN (SELECT country FROM top6) GROUP BY ALL"""

DESTINATION_RANK_BY_YEAR_SQL = f"""
SELECT year, country, v AS value_kusd,
       CAST(row_number() OVER (PARTITION BY year ORDER BY v DESC, country) AS INTEGER) AS rank
FROM (SELECT year, country, sum(value_kusd) AS v FROM fact
      WHERE {_FIN} AND country IS NOT NULL GROUP BY ALL)"""

EXPORT_DESTINATION_SHARE_SQL = f"""
WITH s AS (SELECT year, country, sum(value_kusd) AS v FROM fact WHERE {_FIN} GROUP BY ALL),
t AS (SELECT year, sum(v) AS t FROM s GROUP BY year)
SELECT s.year, s.country, s.v AS value_kusd,
       CASE WHEN t.t <> 0 THEN 100.0 * CAST(s.v AS DOUBLE) / CAST(t.t AS DOUBLE) END AS share_pct
FROM s JOIN t USING (year) WHERE s.country IS NOT NULL"""


def _by_category(direction: str) -> str:
    return f"""
SELECT date, category, sum(value_kusd) * 1000 AS value_usd
FROM fact WHERE direction = '{direction}' GROUP BY ALL"""


MONTHLY_IMPORTS_BY_CATEGORY_SQL = _by_category("I")
MONTHLY_EXPORTS_BY_CATEGORY_SQL = _by_category("E")

TOP_PRODUCTS_MONTHLY_SQL = """
WITH top AS (
  SELECT hs6, row_number() OVER (ORDER BY v DESC, hs6) AS rank
  FROM (SELECT hs6, sum(value_kusd) AS v FROM fact WHERE direction = 'I' GROUP BY hs6)
  QUALIFY rank <= 8
)
SELECT f.date, f.hs6, CAST(t.rank AS INTEGER) AS rank,
       substr(f.hs6, 1, 4) || '.' || substr(f.hs6, 5, 2) || ' ' || max(f.en_name) AS label,
       sum(f.value_kusd) * 1000 AS value_usd
FROM fact f JOIN top t ON t.hs6 = f.hs6 WHERE f.direction = 'I'
GROUP BY f.date, f.hs6, t.rank"""


def _focus(keys: str, extra: str = "") -> str:
    return f"""
SELECT {keys}, sum(value_kusd) AS total_kusd,
       coalesce(sum(CASE WHEN is_focus THEN value_kusd END), 0) AS focus_kusd,
       100.0 * CAST(coalesce(sum(CASE WHEN is_focus THEN value_kusd END), 0) AS DOUBLE)
         / CAST(sum(value_kusd) AS DOUBLE) AS share_pct
FROM fact WHERE direction = 'I' {extra}
GROUP BY {keys} HAVING sum(value_kusd) <> 0"""


FOCUS_SHARE_TREND_SQL = _focus("date, hs6", """AND hs6 IN (
  SELECT hs6 FROM (SELECT hs6, sum(value_kusd) AS v FROM fact WHERE direction = 'I' GROUP BY hs6)
  ORDER BY v DESC, hs6 LIMIT 4)""")
CATEGORY_FOCUS_SHARE_TREND_SQL = _focus("date, category")
FOCUS_SHARE_BY_PRODUCT_YEAR_SQL = _focus("year, hs6")

FOCUS_SHARE_BY_PRODUCT_SQL = """
SELECT hs6, max(en_name) AS en_name, max(category) AS category, sum(value_kusd) AS total_kusd,
       coalesce(sum(CASE WHEN is_focus THEN value_kusd END), 0) AS focus_kusd,
       100.0 * CAST(coalesce(sum(CASE WHEN is_focus THEN value_kusd END), 0) AS DOUBLE)
         / CAST(sum(value_kusd) AS DOUBLE) AS share_pct
FROM fact WHERE direction = 'I' GROUP BY hs6 HAVING sum(value_kusd) <> 0"""

CATEGORY_SCORECARD_SQL = """
WITH a AS (SELECT max(date) AS d FROM fact WHERE direction = 'I')
SELECT category, sum(value_kusd) AS imports_kusd,
       coalesce(sum(CASE WHEN is_focus THEN value_kusd END), 0) AS focus_kusd,
       CASE WHEN sum(value_kusd) <> 0 THEN 100.0 * CAST(coalesce(sum(CASE WHEN is_focus
         THEN value_kusd END), 0) AS DOUBLE) / CAST(sum(value_kusd) AS DOUBLE) END AS share_pct
FROM fact WHERE direction = 'I' AND date >= (SELECT d FROM a) - INTERVAL 11 MONTH
GROUP BY category"""


def _top_partners(group: str) -> str:
    return f"""
WITH s AS (SELECT {group}, country, sum(value_kusd) AS v FROM fact
           WHERE direction = 'I' AND country IS NOT NULL GROUP BY ALL),
top AS (SELECT {group}, country FROM s
        QUALIFY row_number() OVER (PARTITION BY {group} ORDER BY v DESC, country) <= 5)
SELECT f.{group}, f.year,
       CASE WHEN t.country IS NOT NULL THEN f.country ELSE 'Others' END AS partner,
       sum(f.value_kusd) AS value_kusd
FROM fact f LEFT JOIN top t ON t.{group} = f.{group} AND t.country = f.country
WHERE f.direction = 'I' GROUP BY ALL"""


TOP_PARTNERS_PER_PRODUCT_SQL = _top_partners("hs6")
TOP_PARTNERS_PER_CATEGORY_SQL = _top_partners("category")

SUPPLIER_CONCENTRATION_SQL = """
WITH v AS (SELECT hs6, year, country, sum(value_kusd) AS v FROM fact
           WHERE direction = 'I' AND country IS NOT NULL GROUP BY ALL HAVING sum(value_kusd) > 0),
t AS (SELECT hs6, year, sum(v) AS t FROM v GROUP BY ALL),
r AS (SELECT v.*, t.t, row_number() OVER (PARTITION BY v.hs6, v.year ORDER BY v.v DESC, v.country) AS rk
      FROM v JOIN t USING (hs6, year))
SELECT hs6, year, count(*) AS partners, max(CASE WHEN rk = 1 THEN country END) AS top_country,
       max(CASE WHEN rk = 1 THEN 100.0 * CAST(v AS DOUBLE) / CAST(t AS DOUBLE) END) AS top_share_pct,
       sum(power(100.0 * CAST(v AS DOUBLE) / CAST(t AS DOUBLE), 2)) AS hhi
FROM r GROUP BY hs6, year"""

NEW_AND_LOST_PARTNERS_SQL = """
WITH act AS (SELECT direction, hs6, year, country, sum(value_kusd) AS v FROM fact
             WHERE country IS NOT NULL GROUP BY ALL HAVING sum(value_kusd) > 0),
yrs AS (SELECT min(year) AS lo, max(year) AS hi FROM fact)
SELECT a.direction, a.hs6, a.year, a.country, 'new' AS status, a.v AS value_kusd
FROM act a WHERE a.year > (SELECT lo FROM yrs) AND NOT EXISTS (
  SELECT 1 FROM act b WHERE b.direction = a.direction AND b.hs6 = a.hs6
    AND b.country = a.country AND b.year = a.year - 1)
UNION ALL
SELECT b.direction, b.hs6, b.year + 1, b.country, 'lost', b.v
FROM act b WHERE b.year + 1 <= (SELECT hi FROM yrs) AND NOT EXISTS (
  SELECT 1 FROM act a WHERE a.direction = b.direction AND a.hs6 = b.hs6
    AND a.country = b.country AND a.year = b.year + 1)"""

YOY_MONTHLY_CHANGE_SQL = """
WITH m AS (SELECT direction, hs6, date, sum(value_kusd) AS v FROM fact GROUP BY ALL)
SELECT a.direction, a.hs6, a.date, a.v AS value_kusd, b.v AS prior_kusd,
       CASE WHEN b.v <> 0 THEN 100.0 * CAST(a.v - b.v AS DOUBLE) / CAST(b.v AS DOUBLE) END AS change_pct
FROM m a LEFT JOIN m b ON b.direction = a.direction AND b.hs6 = a.hs6
  AND b.date = a.date - INTERVAL 12 MONTH"""

UNIT_VALUE_MONTHLY_SQL = """
SELECT direction, hs6, date, sum(value_kusd) AS value_kusd, sum(net_weight_mt) AS weight_t,
       CASE WHEN sum(net_weight_mt) <> 0 THEN CAST(sum(value_kusd) AS DOUBLE) * 1000
            / CAST(sum(net_weight_mt) AS DOUBLE) END AS usd_per_t
FROM fact WHERE net_weight_mt IS NOT NULL GROUP BY ALL"""

YTD_BY_PRODUCT_SQL = """
WITH m AS (SELECT direction, hs6, date, sum(value_kusd) AS v FROM fact GROUP BY ALL)
SELECT direction, hs6, date, CAST(year(date) AS INTEGER) AS year, v AS month_kusd,
       sum(v) OVER (PARTITION BY direction, hs6, year(date) ORDER BY date) AS ytd_kusd
FROM m"""

ROLLING_12M_BY_PRODUCT_SQL = """
WITH m AS (SELECT direction, hs6, date, sum(value_kusd) AS v FROM fact GROUP BY ALL),
span AS (SELECT direction, hs6, min(date) AS lo FROM m GROUP BY ALL),
months AS (
  SELECT s.direction, s.hs6, CAST(d.generate_series AS DATE) AS date
  FROM span s, generate_series(s.lo, (SELECT max(date) FROM fact), INTERVAL 1 MONTH) d
)
SELECT mo.direction, mo.hs6, mo.date,
       coalesce((SELECT sum(m.v) FROM m WHERE m.direction = mo.direction AND m.hs6 = mo.hs6
                 AND m.date BETWEEN mo.date - INTERVAL 11 MONTH AND mo.date), 0) AS t12m_kusd
FROM months mo"""

TRADE_BALANCE_BY_PRODUCT_SQL = """
SELECT date, hs6,
       coalesce(sum(CASE WHEN direction = 'I' THEN value_kusd END), 0) AS imports_kusd,
       coalesce(sum(CASE WHEN direction = 'E' THEN value_kusd END), 0) AS exports_kusd,
       coalesce(sum(CASE WHEN direction = 'E' THEN value_kusd END), 0)
         - coalesce(sum(CASE WHEN direction = 'I' THEN value_kusd END), 0) AS balance_kusd
FROM fact WHERE direction IN ('I', 'E') GROUP BY ALL"""

DATASET_PROFILE_SQL = """
SELECT count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT hs6) AS codes, count(DISTINCT country) AS partners,
       min(CASE WHEN direction = 'I' THEN date END) AS import_start, max(date) AS report_end,
       min(CASE WHEN direction = 'E' THEN date END) AS export_start,
       max(CASE WHEN direction = 'E' THEN date END) AS export_end
FROM fact"""

CONFLICTING_FIGURES_SQL = """
SELECT date, direction, hs6, country, count(DISTINCT (value_kusd, net_weight_mt)) AS versions,
       min(value_kusd) AS min_value_kusd, max(value_kusd) AS max_value_kusd,
       sum(value_kusd) AS sum_value_kusd
FROM fact GROUP BY ALL HAVING count(DISTINCT (value_kusd, net_weight_mt)) >= 2"""

EXTRACT_PERIOD_SQL = """
SELECT * FROM fact WHERE direction IN ('I', 'E')
  AND date BETWEEN DATE '2024-10-01' AND DATE '2026-09-01'"""

TRADE_SLICE_SQL = f"SELECT * FROM fact WHERE {_FIN}"

CATEGORY_UNIT_VALUE_MONTHLY_SQL = """
SELECT direction, category, date, sum(value_kusd) AS value_kusd, sum(net_weight_mt) AS weight_t,
       CASE WHEN sum(net_weight_mt) <> 0 THEN CAST(sum(value_kusd) AS DOUBLE) * 1000
            / CAST(sum(net_weight_mt) AS DOUBLE) END AS usd_per_t
FROM fact WHERE net_weight_mt IS NOT NULL GROUP BY ALL"""

FACT_YEAR_SUMMARY_SQL = """
SELECT year, count(*) AS rows, count(DISTINCT month) AS months,
       coalesce(sum(CASE WHEN direction = 'I' THEN value_kusd END), 0) AS imports_kusd,
       coalesce(sum(CASE WHEN direction = 'E' THEN value_kusd END), 0) AS exports_kusd,
       count(DISTINCT country) AS partners
FROM fact GROUP BY year"""

MATERIAL_FOCUS_SHARE_SQL = """
WITH a AS (SELECT max(date) AS d FROM fact),
w AS (SELECT * FROM fact WHERE date >= (SELECT d FROM a) - INTERVAL 11 MONTH
      AND direction = 'I' AND hs6 <> '850760')
SELECT CAST((SELECT d FROM a) AS DATE) AS anchor, coalesce(sum(value_kusd), 0) AS material_kusd,
       coalesce(sum(CASE WHEN is_focus THEN value_kusd END), 0) AS focus_kusd,
       CASE WHEN coalesce(sum(value_kusd), 0) <> 0 THEN 100.0 * CAST(coalesce(sum(CASE WHEN is_focus
         THEN value_kusd END), 0) AS DOUBLE) / CAST(sum(value_kusd) AS DOUBLE) END AS share_pct
FROM w"""

# Report name -> SQL over the fact.
MONTHLY_SQL = {
    "product_scorecard": PRODUCT_SCORECARD_SQL,
    "material_import_kpis": MATERIAL_IMPORT_KPIS_SQL,
    "product_flow_kpis": PRODUCT_FLOW_KPIS_SQL,
    "quarter_growth_leader": QUARTER_GROWTH_LEADER_SQL,
    "top_destination_kpi": TOP_DESTINATION_KPI_SQL,
    "top_destinations": TOP_DESTINATIONS_SQL,
    "top_destinations_12m": TOP_DESTINATIONS_12M_SQL,
    "monthly_by_destination": MONTHLY_BY_DESTINATION_SQL,
    "annual_by_destination": ANNUAL_BY_DESTINATION_SQL,
    "top_destination_trend": TOP_DESTINATION_TREND_SQL,
    "destination_rank_by_year": DESTINATION_RANK_BY_YEAR_SQL,
    "export_destination_share": EXPORT_DESTINATION_SHARE_SQL,
    "monthly_imports_by_category": MONTHLY_IMPORTS_BY_CATEGORY_SQL,
    "monthly_exports_by_category": MONTHLY_EXPORTS_BY_CATEGORY_SQL,
    "top_products_monthly": TOP_PRODUCTS_MONTHLY_SQL,
    "focus_share_by_product": FOCUS_SHARE_BY_PRODUCT_SQL,
    "focus_share_trend": FOCUS_SHARE_TREND_SQL,
    "category_focus_share_trend": CATEGORY_FOCUS_SHARE_TREND_SQL,
    "focus_share_by_product_year": FOCUS_SHARE_BY_PRODUCT_YEAR_SQL,
    "category_scorecard": CATEGORY_SCORECARD_SQL,
    "top_partners_per_product": TOP_PARTNERS_PER_PRODUCT_SQL,
    "top_partners_per_category": TOP_PARTNERS_PER_CATEGORY_SQL,
    "supplier_concentration": SUPPLIER_CONCENTRATION_SQL,
    "new_and_lost_partners": NEW_AND_LOST_PARTNERS_SQL,
    "yoy_monthly_change": YOY_MONTHLY_CHANGE_SQL,
    "unit_value_monthly": UNIT_VALUE_MONTHLY_SQL,
    "ytd_by_product": YTD_BY_PRODUCT_SQL,
    "rolling_12m_by_product": ROLLING_12M_BY_PRODUCT_SQL,
    "trade_balance_by_product": TRADE_BALANCE_BY_PRODUCT_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "conflicting_figures": CONFLICTING_FIGURES_SQL,
    "extract_period": EXTRACT_PERIOD_SQL,
    "trade_slice": TRADE_SLICE_SQL,
    "category_unit_value_monthly": CATEGORY_UNIT_VALUE_MONTHLY_SQL,
    "fact_year_summary": FACT_YEAR_SUMMARY_SQL,
    "material_focus_share": MATERIAL_FOCUS_SHARE_SQL,
}
