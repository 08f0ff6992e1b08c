"""DuckDB SQL stating what the annual jobs return, over the landed tables
registered as views under their names.  Used to test the Spark plans."""

# Landed workbooks with a year in their name, their period, the scanned grid
# with the partner carried down, the deduplicated name dictionary, and the
# heading rows of goods heading 8507.
_BASE = r"""
WITH wb AS (
  SELECT file_id, path, regexp_extract(path, '([^/]*)$', 1) AS name
  FROM landing_files WHERE path LIKE '%.xlsx'
),
periods AS (
  SELECT file_id, path,
         CAST(regexp_extract(name, '([0-9]{4})', 1) AS INTEGER) AS year,
         CASE WHEN regexp_matches(name, '^[0-9]+\s*(?i:month)')
              THEN CAST(regexp_extract(name, '^([0-9]+)', 1) AS INTEGER) ELSE 12 END AS months,
         CASE WHEN regexp_matches(name, '^[0-9]+\s*(?i:month)')
              THEN regexp_extract(name, '^([0-9]+\s*(?i:month))', 1) ELSE '?' END AS label
  FROM wb WHERE regexp_matches(name, '[0-9]{4}')
),
grid AS (
  SELECT w.file_id, CAST(w.row_no AS INTEGER) AS row_no,
         last_value(w.cells[1] IGNORE NULLS) OVER (
           PARTITION BY w.file_id ORDER BY w.row_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS country_cell,
         w.cells[4] AS code, w.cells[5] AS description, w.cells[6] AS value, w.cells[8] AS weight
  FROM workbook_rows w JOIN periods p ON w.file_id = p.file_id
  WHERE w.sheet = 0 AND w.row_no >= 4
),
names AS (SELECT kind, raw, min(name) AS name FROM name_map GROUP BY kind, raw),
heading AS (
  SELECT g.*, p.year, p.months, p.label,
         regexp_replace(g.country_cell, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS country_trim,
         regexp_replace(g.description, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS description_trim,
         TRY_CAST(regexp_replace(regexp_replace(g.value, '[, ]', '', 'g'),
                  '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(24,6)) AS v,
         TRY_CAST(regexp_replace(regexp_replace(g.weight, '[, ]', '', 'g'),
                  '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(24,6)) AS w
  FROM grid g JOIN periods p ON g.file_id = p.file_id
  WHERE starts_with(g.code, '8507')
),
fact AS (
  SELECT h.year, h.months, h.country_trim AS country_raw,
         coalesce(n.name, h.country_trim) AS country,
         regexp_replace(h.code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS hs_code,
         coalesce(h.v, 0) AS value_kusd, coalesce(h.w, 0) AS net_weight_mt
  FROM heading h LEFT JOIN names n ON n.kind = 'country' AND n.raw = h.country_trim
  WHERE coalesce(h.v, 0) > 0 OR coalesce(h.w, 0) > 0
),
detail AS (
  SELECT h.year, h.label AS period, coalesce(n.name, h.country_trim) AS country,
         regexp_replace(h.code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS hs_code,
         coalesce(d.name, h.description_trim) AS description,
         h.v AS value_kusd, h.w AS net_weight_mt
  FROM heading h
  LEFT JOIN names n ON n.kind = 'country' AND n.raw = h.country_trim
  LEFT JOIN names d ON d.kind = 'description' AND d.raw = h.description_trim
  WHERE contains(h.country_cell, 'Тайвань')
),
coverage AS (
  SELECT year, bool_or(months < 12) AS partial FROM fact GROUP BY year
),
sums AS (
  SELECT year, country, sum(value_kusd) AS v, sum(net_weight_mt) AS w
  FROM fact GROUP BY year, country
)
"""

ANNUAL_FILE_PERIODS_SQL = _BASE + "SELECT file_id, path, year, months, label FROM periods"

WORKBOOK_GRID_SCAN_SQL = _BASE + """
SELECT file_id, row_no, country_cell, code, description, value, weight FROM grid"""

ANNUAL_FACT_SQL = _BASE + "SELECT * FROM fact"

MERGED_PARTNERS_SQL = _BASE + """
, alike AS (
  SELECT translate(regexp_replace(raw, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'),
                   'ABCEHIKMOPTXaceiopxy’‘ʼ`', 'АВСЕНІКМОРТХасеіорху''''''''') AS spelling, min(name) AS name
  FROM names WHERE kind = 'country' GROUP BY ALL
)
SELECT f.year, f.months, f.country_raw,
       CASE WHEN f.country_raw IN (SELECT raw FROM names WHERE kind = 'country') THEN f.country
            ELSE coalesce(a.name, f.country) END AS country,
       f.hs_code, f.value_kusd, f.net_weight_mt
FROM fact f LEFT JOIN alike a
  ON a.spelling = translate(f.country_raw, 'ABCEHIKMOPTXaceiopxy’‘ʼ`', 'АВСЕНІКМОРТХасеіорху''''''''')"""

PARTNER_DETAIL_SQL = _BASE + "SELECT * FROM detail"

PARTNER_SUMMARY_SQL = _BASE + """
SELECT year, period,
       CAST(coalesce(sum(value_kusd), 0) AS DECIMAL(38,6)) AS value_kusd,
       CAST(coalesce(sum(net_weight_mt), 0) AS DECIMAL(38,6)) AS net_weight_mt,
       array_to_string(list_sort(list_distinct(list(hs_code))), ', ') AS codes,
       round_even(coalesce(sum(value_kusd), 0) / 1000, 3) AS value_musd
FROM detail GROUP BY year, period"""

COUNTRY_YEAR_VALUE_SQL = _BASE + """
SELECT c.country, y.year, coalesce(s.v, 0) AS value_kusd
FROM (SELECT DISTINCT country FROM fact) c CROSS JOIN (SELECT DISTINCT year FROM fact) y
LEFT JOIN sums s ON s.country IS NOT DISTINCT FROM c.country AND s.year = y.year"""

COUNTRY_YEAR_WEIGHT_SQL = _BASE + """
SELECT c.country, y.year, coalesce(s.w, 0) AS weight_t
FROM (SELECT DISTINCT country FROM fact) c CROSS JOIN (SELECT DISTINCT year FROM fact) y
LEFT JOIN sums s ON s.country IS NOT DISTINCT FROM c.country AND s.year = y.year"""

YEAR_COVERAGE_SQL = _BASE + """
SELECT year, partial, CAST(year AS VARCHAR) || CASE WHEN partial THEN '*' ELSE '' END AS label,
       (SELECT max(year) FROM coverage WHERE NOT partial) AS latest_full_year
FROM coverage"""

RANK_BY_YEAR_SQL = _BASE + """
SELECT year, country, v AS value_kusd,
       CAST(row_number() OVER (PARTITION BY year ORDER BY v DESC, country ASC) AS INTEGER) AS rank
FROM sums"""


def _ranking(measure: str) -> str:
    return _BASE + f"""
, ranked AS (
  SELECT year, country, {measure} AS m,
         CASE WHEN country IS NOT NULL THEN row_number() OVER (
           PARTITION BY year ORDER BY country IS NULL, {measure} DESC, country ASC) END AS rk
  FROM sums
)
SELECT year,
  max(CASE WHEN rk = 1 THEN country END) AS top1_country, max(CASE WHEN rk = 1 THEN m END) AS top1_amount,
  max(CASE WHEN rk = 2 THEN country END) AS top2_country, max(CASE WHEN rk = 2 THEN m END) AS top2_amount,
  max(CASE WHEN rk = 3 THEN country END) AS top3_country, max(CASE WHEN rk = 3 THEN m END) AS top3_amount,
  CAST(max(CASE WHEN country = 'Taiwan' THEN rk END) AS INTEGER) AS focus_rank,
  coalesce(sum(CASE WHEN country = 'Taiwan' THEN m END), 0) AS focus_amount
FROM ranked GROUP BY year"""


RANKING_VALUE_SQL = _ranking("v")
RANKING_WEIGHT_SQL = _ranking("w")

ANNUAL_FOCUS_SHARE_SQL = _BASE + """
SELECT year, sum(value_kusd) AS total_kusd,
       coalesce(sum(CASE WHEN country = 'Taiwan' THEN value_kusd END), 0) AS focus_kusd,
       CASE WHEN sum(value_kusd) <> 0 THEN 100.0 * CAST(coalesce(sum(CASE WHEN country = 'Taiwan'
            THEN value_kusd END), 0) AS DOUBLE) / CAST(sum(value_kusd) AS DOUBLE) END AS share_pct
FROM fact GROUP BY year"""

ANNUAL_COUNTRY_GROWTH_SQL = _BASE + """
SELECT a.country, a.year, a.v AS value_kusd, b.v AS prior_kusd, a.v - b.v AS change_kusd
FROM sums a LEFT JOIN sums b ON b.country IS NOT DISTINCT FROM a.country AND b.year = a.year - 1"""

ANNUAL_SUPPLIER_CONCENTRATION_SQL = _BASE + """
, pos AS (SELECT year, country, v FROM sums WHERE country IS NOT NULL AND v > 0),
tot AS (SELECT year, sum(v) AS t FROM pos GROUP BY year),
ranked AS (
  SELECT p.*, t.t, row_number() OVER (PARTITION BY p.year ORDER BY p.v DESC, p.country) AS rk
  FROM pos p JOIN tot t USING (year)
)
SELECT year, count(*) AS partners,
       max(CASE WHEN rk = 1 THEN country END) AS top_country,
       max(CASE WHEN rk = 1 THEN 100.0 * CAST(v AS DOUBLE) / CAST(t AS DOUBLE) END) AS top_share_pct,
       sum(power(100.0 * CAST(v AS DOUBLE) / CAST(t AS DOUBLE), 2)) AS hhi
FROM ranked GROUP BY year"""

FEATURED_WITH_OTHERS_SQL = _BASE + """
, latest AS (SELECT max(year) AS y FROM coverage WHERE NOT partial),
feat AS (
  SELECT country, row_number() OVER (ORDER BY v DESC, country) AS position FROM (
    SELECT c.country, coalesce(sum(CASE WHEN f.year = (SELECT y FROM latest) THEN f.value_kusd END), 0) AS v
    FROM (SELECT DISTINCT country FROM fact) c LEFT JOIN fact f
      ON f.country IS NOT DISTINCT FROM c.country GROUP BY c.country)
  WHERE (SELECT y FROM latest) IS NOT NULL AND country IS NOT NULL
  QUALIFY position <= 10
),
series AS (
  SELECT country AS series, position FROM feat
  UNION ALL
  SELECT 'Others', 11 WHERE EXISTS (SELECT 1 FROM fact f WHERE NOT EXISTS (
      SELECT 1 FROM feat WHERE feat.country IS NOT DISTINCT FROM f.country))
    AND EXISTS (SELECT 1 FROM feat)
),
labelled AS (
  SELECT f.year, coalesce(feat.country, 'Others') AS series, f.value_kusd
  FROM fact f LEFT JOIN feat ON feat.country IS NOT DISTINCT FROM f.country
)
SELECT y.year, s.series, s.position,
       coalesce((SELECT sum(l.value_kusd) FROM labelled l WHERE l.year = y.year AND l.series = s.series), 0) AS value_kusd
FROM series s CROSS JOIN (SELECT DISTINCT year FROM fact) y"""

FEATURED_TREND_SQL = _BASE + """
, latest AS (SELECT max(year) AS y FROM coverage WHERE NOT partial),
feat AS (
  SELECT country, row_number() OVER (ORDER BY v DESC, country) AS position FROM (
    SELECT c.country, coalesce(sum(CASE WHEN f.year = (SELECT y FROM latest) THEN f.value_kusd END), 0) AS v
    FROM (SELECT DISTINCT country FROM fact) c LEFT JOIN fact f
      ON f.country IS NOT DISTINCT FROM c.country GROUP BY c.country)
  WHERE (SELECT y FROM latest) IS NOT NULL AND country IS NOT NULL
  QUALIFY position <= 10
)
SELECT c.year, feat.country, coalesce(s.v, 0) AS value_kusd, greatest(coalesce(s.v, 0), 1) AS value_floor1
FROM feat CROSS JOIN (SELECT year FROM coverage WHERE NOT partial) c
LEFT JOIN sums s ON s.country IS NOT DISTINCT FROM feat.country AND s.year = c.year"""

PARTNER_SHARE_TREND_SQL = FEATURED_TREND_SQL.rpartition("SELECT c.year")[0] + """
SELECT c.year, feat.country, coalesce(s.v, 0) AS value_kusd, t.total AS total_kusd,
       CASE WHEN t.total <> 0 THEN 100.0 * CAST(coalesce(s.v, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share_pct
FROM feat CROSS JOIN (SELECT year FROM coverage WHERE NOT partial) c
JOIN (SELECT year, sum(v) AS total FROM sums GROUP BY year) t ON t.year = c.year
LEFT JOIN sums s ON s.country = feat.country AND s.year = c.year"""

UNIT_VALUE_SQL = _BASE + """
, latest AS (SELECT max(year) AS y FROM coverage WHERE NOT partial),
last AS (SELECT country, v, w FROM sums WHERE year = (SELECT y FROM latest) AND country IS NOT NULL),
leaders AS (
  SELECT country FROM (SELECT country FROM last ORDER BY v DESC, country LIMIT 10)
  UNION
  SELECT country FROM (SELECT country FROM last ORDER BY w DESC, country LIMIT 10)
),
rows AS (
  SELECT f.* FROM fact f JOIN coverage c ON c.year = f.year AND NOT c.partial
  WHERE f.country IN (SELECT country FROM leaders)
)
SELECT country, year,
       CASE WHEN sum(net_weight_mt) <> 0
            THEN CAST(round_even(sum(value_kusd) * 1000 / sum(net_weight_mt), 0) AS BIGINT) END AS usd_per_t
FROM rows GROUP BY GROUPING SETS ((country, year), (country))"""

UNTRANSLATED_NAMES_SQL = _BASE + """
, pairs AS (
  SELECT file_id, 'country' AS kind, country_trim AS name FROM heading
  UNION ALL
  SELECT file_id, 'description', description_trim FROM heading
)
SELECT kind, name, count(*) AS rows, count(DISTINCT file_id) AS files
FROM pairs p
WHERE name IS NOT NULL AND name <> ''
  AND NOT EXISTS (SELECT 1 FROM name_map m WHERE m.kind = p.kind AND m.raw = p.name)
GROUP BY kind, name"""

ANNUAL_YEAR_FILES_SQL = _BASE + """
, useful AS (
  SELECT file_id, count(*) AS n, sum(coalesce(v, 0)) AS value_kusd
  FROM heading WHERE v > 0 OR w > 0 GROUP BY file_id
)
SELECT p.file_id, p.path, p.year, p.months, p.label,
       coalesce(u.n, 0) AS rows, coalesce(u.value_kusd, 0) AS value_kusd,
       count(*) OVER (PARTITION BY p.year) AS files_in_year,
       sum(p.months) OVER (PARTITION BY p.year) AS months_in_year
FROM periods p LEFT JOIN useful u ON u.file_id = p.file_id"""

ARRIVALS_BY_DAY_SQL = r"""
SELECT CAST(arrived_at AS DATE) AS day,
       CASE WHEN path LIKE '%.csv' THEN 'monthly' WHEN path LIKE '%.xlsx' THEN 'annual'
            ELSE 'other' END AS source,
       count(*) AS files, sum(n_bytes) AS bytes
FROM landing_files GROUP BY ALL"""

# Report name -> SQL over the landed tables.
ANNUAL_SQL = {
    "annual_file_periods": ANNUAL_FILE_PERIODS_SQL,
    "workbook_grid_scan": WORKBOOK_GRID_SCAN_SQL,
    "annual_fact_build": ANNUAL_FACT_SQL,
    "partner_detail": PARTNER_DETAIL_SQL,
    "partner_annual_summary": PARTNER_SUMMARY_SQL,
    "country_year_pivot": COUNTRY_YEAR_VALUE_SQL,
    "country_year_weight_pivot": COUNTRY_YEAR_WEIGHT_SQL,
    "year_coverage": YEAR_COVERAGE_SQL,
    "rank_by_year": RANK_BY_YEAR_SQL,
    "ranking_table_value": RANKING_VALUE_SQL,
    "ranking_table_weight": RANKING_WEIGHT_SQL,
    "annual_focus_share": ANNUAL_FOCUS_SHARE_SQL,
    "annual_country_growth": ANNUAL_COUNTRY_GROWTH_SQL,
    "annual_supplier_concentration": ANNUAL_SUPPLIER_CONCENTRATION_SQL,
    "featured_with_others": FEATURED_WITH_OTHERS_SQL,
    "featured_trend": FEATURED_TREND_SQL,
    "partner_share_trend": PARTNER_SHARE_TREND_SQL,
    "annual_fact_merged_partners": MERGED_PARTNERS_SQL,
    "unit_value": UNIT_VALUE_SQL,
    "untranslated_names": UNTRANSLATED_NAMES_SQL,
    "annual_year_files": ANNUAL_YEAR_FILES_SQL,
    "arrivals_by_day": ARRIVALS_BY_DAY_SQL,
}
