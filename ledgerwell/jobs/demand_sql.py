"""Reference SQL (DuckDB dialect) for the demand-cleaning jobs, over views
``demand_readings`` and ``prod_readings``."""

from ledgerwell.jobs.production_sql import ALLOWED, DAILY_PRODUCTION_TOTALS_SQL

DEMAND_DUPLICATES_SQL = """
SELECT demand_date, demand_level, location, product_type, COUNT(*) AS duplicate_count
FROM demand_readings
GROUP BY ALL
HAVING COUNT(*) > 1
"""

DEMAND_DEDUP_SQL = "SELECT DISTINCT * FROM demand_readings"

DEMAND_TO_DATE_SQL = """
SELECT CAST(demand_date AS DATE) AS demand_date, demand_level, location, product_type
FROM demand_readings
"""

CLEAN_DEMAND_SQL = """
SELECT CAST(demand_date AS DATE) AS demand_date, demand_level, location, product_type
FROM (SELECT DISTINCT * FROM demand_readings)
"""

DAILY_DEMAND_TOTALS_SQL = f"""
SELECT demand_date, location, product_type, COUNT(*) AS records, SUM(demand_level) AS total_level
FROM ({CLEAN_DEMAND_SQL})
GROUP BY 1, 2, 3
"""

DAILY_SUPPLY_DEMAND_SQL = f"""
WITH p AS ({DAILY_PRODUCTION_TOTALS_SQL}), d AS ({DAILY_DEMAND_TOTALS_SQL})
SELECT COALESCE(p.production_date, d.demand_date) AS day,
       COALESCE(p.location, d.location) AS location,
       COALESCE(p.product_type, d.product_type) AS product_type,
       p.total_level AS production_total, d.total_level AS demand_total,
       p.total_level - d.total_level AS net
FROM (SELECT * FROM p WHERE location IS NOT NULL AND product_type IS NOT NULL) p
FULL OUTER JOIN (SELECT * FROM d WHERE location IS NOT NULL AND product_type IS NOT NULL) d
  ON p.production_date = d.demand_date AND p.location = d.location AND p.product_type = d.product_type
"""

SUPPLY_SHORTFALL_PERIODS_SQL = f"""
WITH short AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY location, product_type ORDER BY day) AS INTEGER) AS run
  FROM ({DAILY_SUPPLY_DEMAND_SQL}) WHERE net < 0
)
SELECT location, product_type, MIN(day) AS start_day, MAX(day) AS end_day, COUNT(*) AS days,
       SUM(demand_total - production_total) AS total_shortfall, arg_min(day, (net, day)) AS worst_day
FROM short GROUP BY location, product_type, run
"""

SUPPLY_OUTLOOK_SQL = f"""
WITH monthly AS (
  SELECT location, product_type, CAST(date_trunc('month', day) AS DATE) AS month, year(day) * 12 + month(day) AS x,
         SUM(production_total) AS p, SUM(demand_total) AS d
  FROM ({DAILY_SUPPLY_DEMAND_SQL}) GROUP BY ALL
), logs AS (
  SELECT *, CASE WHEN p > 0 THEN ln(p) END AS lp, CASE WHEN d > 0 THEN ln(d) END AS ld FROM monthly
), trends AS (
  SELECT location, product_type,
         CASE WHEN COUNT(lp) >= 12 THEN regr_slope(lp, x) END AS ps, regr_avgx(lp, x) AS px, regr_avgy(lp, x) AS py,
         CASE WHEN COUNT(ld) >= 12 THEN regr_slope(ld, x) END AS ds, regr_avgx(ld, x) AS dx, regr_avgy(ld, x) AS dy
  FROM logs GROUP BY ALL
), ahead AS (
  SELECT CAST(latest + to_months(CAST(i AS INTEGER)) AS DATE) AS month
  FROM (SELECT MAX(month) AS latest FROM monthly), range(1, 13) AS r(i)
), expected AS (
  SELECT location, product_type, month, exp(py + ps * (year(month) * 12 + month(month) - px)) AS p,
         exp(dy + ds * (year(month) * 12 + month(month) - dx)) AS d
  FROM trends, ahead
)
SELECT location, product_type, month, p AS expected_production, d AS expected_demand, p - d AS expected_net
FROM expected WHERE p IS NOT NULL OR d IS NOT NULL
"""

CONFORMED_READINGS_SQL = f"""
WITH readings AS (
  SELECT 'production' AS kind, production_date AS reading_time, production_level AS level, location, product_type
  FROM prod_readings
  UNION ALL SELECT 'demand', demand_date, demand_level, location, product_type FROM demand_readings
), spellings AS (
  SELECT lower(rtrim(location, ' ')) AS site, location AS spelling
  FROM readings WHERE location IS NOT NULL GROUP BY location
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY COUNT(*) DESC, location) = 1
)
SELECT DISTINCT kind, reading_time, level, spelling AS location, name AS product_type
FROM readings JOIN (SELECT unnest([{ALLOWED.strip("()")}]) AS name) ON lower(rtrim(product_type, ' ')) = lower(name)
LEFT JOIN spellings ON lower(rtrim(location, ' ')) = site
"""

DEMAND_VALIDATION_REPORT_SQL = f"""
SELECT *,
       product_type IS NOT NULL AND product_type NOT IN {ALLOWED} AS invalid_product_type,
       product_type IS NULL AS missing_product_type,
       location IS NULL AS missing_location,
       demand_level IS NULL AS missing_level
FROM (SELECT DISTINCT * FROM demand_readings)
WHERE product_type IS NULL OR product_type NOT IN {ALLOWED} OR location IS NULL OR demand_level IS NULL
"""
