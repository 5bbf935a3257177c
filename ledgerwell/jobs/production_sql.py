"""Reference SQL (DuckDB dialect) for the production-cleaning jobs, over a
view ``prod_readings``. It states each result directly: z-scores against
every location of the product by an explicit join, and deletions with
``NOT EXISTS``, independent of the interval method the jobs use."""

ALLOWED = "('Associated Natural Gas Liquids', 'Crude Oil', 'Natural Gas')"

_VALIDATED = f"""
dedup AS (SELECT DISTINCT * FROM prod_readings),
validated AS (SELECT * FROM dedup WHERE product_type IN {ALLOWED}),
stats AS (
  SELECT product_type, location, AVG(production_level) AS mean, STDDEV_SAMP(production_level) AS std_dev
  FROM validated GROUP BY product_type, location
)"""

_SCORED = _VALIDATED + """,
scored AS (
  SELECT v.production_date, v.production_level, v.location, v.product_type,
         s.location AS baseline_location,
         CASE WHEN s.std_dev <> 0 THEN (v.production_level - s.mean) / s.std_dev END AS zscore
  FROM validated v JOIN stats s ON v.product_type = s.product_type
),
flagged AS (
  SELECT *, CASE WHEN abs(zscore) > 1.96 THEN 1 ELSE 0 END AS is_outlier FROM scored
)"""

_SCORED_OWN = _VALIDATED + """,
scored_own AS (
  SELECT v.production_date, v.production_level, v.location, v.product_type,
         v.location AS baseline_location,
         CASE WHEN s.std_dev <> 0 THEN (v.production_level - s.mean) / s.std_dev END AS zscore
  FROM validated v JOIN stats s
    ON v.product_type = s.product_type AND v.location IS NOT DISTINCT FROM s.location
),
flagged_own AS (
  SELECT *, CASE WHEN abs(zscore) > 1.96 THEN 1 ELSE 0 END AS is_outlier FROM scored_own
)"""


def _after_outliers(flag_table: str) -> str:
    return f""",
kept AS (
  SELECT v.* FROM validated v
  WHERE NOT EXISTS (
    SELECT 1 FROM {flag_table} f
    WHERE f.is_outlier = 1 AND f.location IS NOT NULL
      AND f.production_date = v.production_date AND f.production_level = v.production_level
      AND f.location = v.location AND f.product_type = v.product_type)
),
located AS (SELECT * FROM kept WHERE location IS NOT NULL),
means AS (
  SELECT product_type, location, AVG(production_level) AS mean FROM located GROUP BY product_type, location
),
imputed AS (
  SELECT l.production_date, COALESCE(l.production_level, m.mean) AS production_level,
         l.location, l.product_type
  FROM located l JOIN means m ON l.product_type = m.product_type AND l.location = m.location
)"""


_CLEAN = "WITH" + _SCORED + _after_outliers("flagged")
_CLEAN_OWN = "WITH" + _SCORED_OWN + _after_outliers("flagged_own")

PRODUCTION_DUPLICATES_SQL = """
SELECT production_date, production_level, location, product_type, COUNT(*) AS duplicate_count
FROM prod_readings
GROUP BY ALL
HAVING COUNT(*) > 1
"""

PRODUCTION_DEDUP_SQL = "SELECT DISTINCT * FROM prod_readings"

PRODUCTION_INVALID_TYPES_SQL = f"""
SELECT DISTINCT * FROM prod_readings
WHERE product_type IS NOT NULL AND product_type NOT IN {ALLOWED}
"""

PRODUCTION_DROP_INVALID_SQL = f"""
SELECT DISTINCT * FROM prod_readings
WHERE product_type IS NULL OR product_type IN {ALLOWED}
"""

PRODUCTION_DROP_NULL_TYPES_SQL = f"SELECT DISTINCT * FROM prod_readings WHERE product_type IN {ALLOWED}"

PRODUCTION_GROUP_STATS_SQL = "WITH" + _VALIDATED + "\nSELECT * FROM stats"

PRODUCTION_ZSCORES_SQL = "WITH" + _SCORED + "\nSELECT * FROM flagged"

PRODUCTION_ZSCORES_OWN_GROUP_SQL = "WITH" + _SCORED_OWN + "\nSELECT * FROM flagged_own"

PRODUCTION_OUTLIERS_SQL = "WITH" + _SCORED + """
SELECT production_date, production_level, location, product_type, baseline_location, zscore
FROM flagged WHERE is_outlier = 1 AND location IS NOT NULL
"""

PRODUCTION_OUTLIERS_OWN_GROUP_SQL = "WITH" + _SCORED_OWN + """
SELECT production_date, production_level, location, product_type, baseline_location, zscore
FROM flagged_own WHERE is_outlier = 1 AND location IS NOT NULL
"""

PRODUCTION_DROP_OUTLIERS_SQL = _CLEAN + "\nSELECT * FROM kept"

PRODUCTION_DROP_OUTLIERS_OWN_GROUP_SQL = _CLEAN_OWN + "\nSELECT * FROM kept"

PRODUCTION_NULL_LOCATIONS_SQL = _CLEAN + "\nSELECT * FROM kept WHERE location IS NULL"

PRODUCTION_DROP_NULL_LOCATIONS_SQL = _CLEAN + "\nSELECT * FROM located"

PRODUCTION_IMPUTE_SQL = _CLEAN + "\nSELECT * FROM imputed"

PRODUCTION_IMPUTATION_PREVIEW_SQL = _CLEAN + """
SELECT l.location, l.product_type, l.production_level,
       COALESCE(l.production_level, m.mean) AS imputed_value
FROM located l JOIN means m ON l.product_type = m.product_type AND l.location = m.location
"""

PRODUCTION_IMPUTATION_CHECK_SQL = _CLEAN + """,
means_after AS (
  SELECT product_type, location, AVG(production_level) AS mean FROM imputed GROUP BY product_type, location
)
SELECT i.location, i.product_type, i.production_level,
       COALESCE(i.production_level, m.mean) AS imputed_value
FROM imputed i JOIN means_after m ON i.product_type = m.product_type AND i.location = m.location
"""

PRODUCTION_TO_DATE_SQL = """
SELECT CAST(production_date AS DATE) AS production_date, production_level, location, product_type
FROM prod_readings
"""

_DATED = """
SELECT CAST(production_date AS DATE) AS production_date, production_level, location, product_type
FROM imputed"""

CLEAN_PRODUCTION_SQL = _CLEAN + _DATED

CLEAN_PRODUCTION_OWN_GROUP_SQL = _CLEAN_OWN + _DATED

PRODUCTION_REJECTS_SQL = _CLEAN + f""",
copies AS (
  SELECT production_date, production_level, location, product_type, COUNT(*) AS n
  FROM prod_readings GROUP BY ALL
),
surplus AS (
  SELECT production_date, production_level, location, product_type, unnest(range(n - 1)) AS i
  FROM copies WHERE n > 1
)
SELECT production_date, production_level, location, product_type, 'duplicate' AS reason FROM surplus
UNION ALL
SELECT *, 'invalid_product_type' FROM dedup WHERE product_type IS NOT NULL AND product_type NOT IN {ALLOWED}
UNION ALL
SELECT *, 'null_product_type' FROM dedup WHERE product_type IS NULL
UNION ALL
SELECT production_date, production_level, location, product_type, 'outlier' FROM (
  SELECT * FROM validated EXCEPT ALL SELECT * FROM kept)
UNION ALL
SELECT *, 'null_location' FROM kept WHERE location IS NULL
"""

PRODUCTION_REMOVED_OUTLIERS_SQL = "WITH" + _VALIDATED + """,
limits AS (
  SELECT product_type, MIN(mean + 1.96 * std_dev) AS upper_limit, MAX(mean - 1.96 * std_dev) AS lower_limit
  FROM stats WHERE std_dev > 0 GROUP BY product_type
)
SELECT v.production_date, v.production_level, v.location, v.product_type,
       CASE WHEN v.production_level > upper_limit THEN upper_limit END AS broken_upper_limit,
       CASE WHEN v.production_level < lower_limit THEN lower_limit END AS broken_lower_limit,
       CASE WHEN s.std_dev > 0 THEN (v.production_level - s.mean) / s.std_dev END AS own_zscore
FROM validated v JOIN limits l USING (product_type)
JOIN stats s ON s.product_type = v.product_type AND s.location = v.location
WHERE v.production_level > upper_limit OR v.production_level < lower_limit
"""

PRODUCTION_CLEANING_COUNTS_SQL = _CLEAN + f"""
SELECT CAST(1 AS INTEGER) AS stage_order, 'raw' AS stage, (SELECT COUNT(*) FROM prod_readings) AS row_count
UNION ALL SELECT 2, 'deduplicated', (SELECT COUNT(*) FROM dedup)
UNION ALL SELECT 3, 'valid_or_null_product',
  (SELECT COUNT(*) FROM dedup WHERE product_type IS NULL OR product_type IN {ALLOWED})
UNION ALL SELECT 4, 'product_not_null', (SELECT COUNT(*) FROM validated)
UNION ALL SELECT 5, 'outliers_removed', (SELECT COUNT(*) FROM kept)
UNION ALL SELECT 6, 'location_not_null', (SELECT COUNT(*) FROM located)
UNION ALL SELECT 7, 'imputed', (SELECT COUNT(*) FROM imputed)
UNION ALL SELECT 8, 'dated', (SELECT COUNT(*) FROM imputed)
"""

SITE_OUTLIER_RATES_SQL = "WITH" + _SCORED_OWN + """
SELECT product_type, location, COUNT(*) AS readings, COUNT(zscore) AS scored,
       COUNT(*) FILTER (WHERE is_outlier = 1) AS outliers,
       CAST(COUNT(*) FILTER (WHERE is_outlier = 1) AS DOUBLE) / COUNT(*) AS outlier_share
FROM flagged_own
WHERE location IS NOT NULL
GROUP BY product_type, location
"""

DAILY_PRODUCTION_TOTALS_SQL = _CLEAN + """
SELECT CAST(production_date AS DATE) AS production_date, location, product_type,
       COUNT(*) AS readings, SUM(production_level) AS total_level
FROM imputed
GROUP BY 1, 2, 3
"""

SITE_DATA_QUALITY_SQL = "WITH" + _SCORED_OWN + """
SELECT product_type, location, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE production_level IS NULL) AS missing_levels,
       COUNT(*) FILTER (WHERE production_level = 0) AS zero_levels,
       COUNT(*) FILTER (WHERE production_level < 0) AS negative_levels,
       COUNT(*) FILTER (WHERE is_outlier = 1) AS outliers,
       MIN(production_date) AS first_reading, MAX(production_date) AS last_reading
FROM flagged_own
GROUP BY product_type, location
"""

MONTHLY_PRODUCTION_SUMMARY_SQL = _CLEAN + """
SELECT CAST(date_trunc('month', production_date) AS DATE) AS month, location, product_type,
       COUNT(*) AS readings, COUNT(production_level) AS readings_with_level,
       SUM(production_level) AS total_level, AVG(production_level) AS mean_level,
       MIN(production_level) AS min_level, MAX(production_level) AS max_level
FROM imputed
GROUP BY 1, 2, 3
"""

SITE_DOWNTIME_SQL = _CLEAN + """
SELECT location, product_type, first_day, last_day,
       CAST(date_diff('day', first_day, last_day) + 1 AS INTEGER) AS calendar_days,
       days_with_reading,
       CAST(date_diff('day', first_day, last_day) + 1 AS INTEGER) - days_with_reading AS days_without_reading
FROM (
  SELECT location, product_type, MIN(CAST(production_date AS DATE)) AS first_day,
         MAX(CAST(production_date AS DATE)) AS last_day,
         COUNT(DISTINCT CAST(production_date AS DATE)) AS days_with_reading
  FROM imputed
  WHERE location IS NOT NULL AND product_type IS NOT NULL
  GROUP BY location, product_type
)
"""
