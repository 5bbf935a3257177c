"""Cohort analytics: retention by opening month and the share of a year's
accounts still active."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.functions.dates import ISO_FORMAT
from ledgerwell.functions.exact import half_up_percent
from ledgerwell.operators._columns import date_column
from ledgerwell.operators.portfolio import ACTIVE

SNAPSHOT_DATE = dt.date(2024, 12, 31)


def _cohort_rows(accounts: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """Accounts with a category and an opening date, with their cohort month."""
    opening_text = F.col("opening_date")
    rows = accounts.where(F.col("account_category").isNotNull() & opening_text.isNotNull())
    if dict(accounts.dtypes)["opening_date"] == "string":
        rows = rows.where(opening_text != F.lit(""))
    return rows.withColumn("cohort_month", F.trunc(date_column(accounts, "opening_date", date_format), "month"))


def cohort_retention(accounts: DataFrame, as_of: dt.date = SNAPSHOT_DATE,
                     months: int = 12, date_format: str = ISO_FORMAT) -> DataFrame:
    """Per opening month and category: distinct customers, and those with an
    account lasting ``months``, for cohorts at least ``months`` old.

    An account lasts when the first day of its end month (closing date, or
    ``as_of`` while open) is at least ``months`` after its cohort month.
    Status is not read. Dates stored as text are read in ``date_format``.
    Aggregation is two-level, to (cohort, customer) and then to cohort, which avoids a second distinct-count expansion.
    """
    as_of_lit = F.lit(as_of)
    rows = _cohort_rows(accounts, date_format).where(F.col("cohort_month") <= F.add_months(as_of_lit, -months))
    end = F.coalesce(date_column(accounts, "closed_date", date_format), as_of_lit)
    lasting = F.trunc(end, "month") >= F.add_months(F.col("cohort_month"), months)
    per_customer = (rows.groupBy("cohort_month", "account_category", "customer_id")
                    .agg(F.max(lasting).alias("_retained")))
    return (per_customer.groupBy("cohort_month", "account_category")
            .agg(F.count("customer_id").alias("total_customers"),
                 F.count_if(F.col("customer_id").isNotNull() & F.col("_retained"))
                 .alias("retained_customers_after_12_months"))
            .withColumn("retention_rate_after_12_months",
                        half_up_percent(F.col("retained_customers_after_12_months"), F.col("total_customers")))
            .orderBy("cohort_month", "account_category"))


COHORT_RETENTION_SQL = """
WITH cohorts AS (
  SELECT customer_id, account_category,
         CAST(date_trunc('month', CAST(opening_date AS DATE)) AS DATE) AS cohort_month,
         CAST(COALESCE(NULLIF(closed_date, ''), '2024-12-31') AS DATE) AS end_date
  FROM loan_accounts
  WHERE account_category IS NOT NULL AND opening_date IS NOT NULL AND opening_date <> ''
), sized AS (
  SELECT cohort_month, account_category,
         COUNT(DISTINCT customer_id) AS total_customers,
         COUNT(DISTINCT CASE WHEN CAST(date_trunc('month', end_date) AS DATE)
                                  >= cohort_month + INTERVAL 12 MONTH THEN customer_id END)
           AS retained_customers_after_12_months
  FROM cohorts
  WHERE cohort_month <= DATE '2024-12-31' - INTERVAL 12 MONTH
  GROUP BY cohort_month, account_category
)
SELECT cohort_month, account_category, total_customers, retained_customers_after_12_months,
       CAST((20000 * retained_customers_after_12_months + total_customers)
            // NULLIF(2 * total_customers, 0) AS DOUBLE) / 100 AS retention_rate_after_12_months
FROM sized
ORDER BY cohort_month, account_category
"""


# Horizons of the retention curve, in months after the cohort month.
RETENTION_HORIZONS = (3, 6, 12, 24)


def cohort_retention_curve(accounts: DataFrame, as_of: dt.date = SNAPSHOT_DATE,
                           horizons: tuple[int, ...] = RETENTION_HORIZONS) -> DataFrame:
    """Retention of each opening-month cohort and category at several
    horizons: one row per cohort, category and horizon, for cohorts at least
    that many months old, with ``cohort_retention``'s definition of an
    account lasting.

    Each customer's longest-lasting account in the cohort is found in one
    aggregation, so all horizons come from a single pass over the accounts
    and a single shuffle; the per-cohort counts are then unpivoted.
    """
    as_of_lit = F.lit(as_of)
    end = F.trunc(F.coalesce(date_column(accounts, "closed_date"), as_of_lit), "month")

    def month_index(c):
        return F.year(c) * 12 + F.month(c)

    lasted = month_index(end) - month_index(F.col("cohort_month"))
    per_customer = (_cohort_rows(accounts)
                    .groupBy("cohort_month", "account_category", "customer_id")
                    .agg(F.max(lasted).alias("_months_lasted")))
    has_customer = F.col("customer_id").isNotNull()
    counts = (per_customer.groupBy("cohort_month", "account_category")
              .agg(F.count("customer_id").alias("total_customers"),
                   *[F.count_if(has_customer & (F.col("_months_lasted") >= h)).alias(f"_r{h}")
                     for h in horizons]))
    long = counts.select(
        "cohort_month", "account_category", "total_customers",
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_months"), F.col(f"_r{h}").alias("retained"))
                            for h in horizons])).alias("_h"))
    return (long.select("cohort_month", "account_category", F.col("_h.horizon_months").alias("horizon_months"),
                        "total_customers", F.col("_h.retained").alias("retained_customers"))
            .where(F.col("cohort_month") <= F.add_months(as_of_lit, -F.col("horizon_months")))
            .withColumn("retention_rate",
                        half_up_percent(F.col("retained_customers"), F.col("total_customers")))
            .orderBy("cohort_month", "account_category", "horizon_months"))


COHORT_RETENTION_CURVE_SQL = """
WITH cohorts AS (
  SELECT customer_id, account_category,
         CAST(date_trunc('month', CAST(opening_date AS DATE)) AS DATE) AS cohort_month,
         CAST(COALESCE(NULLIF(closed_date, ''), '2024-12-31') AS DATE) AS end_date
  FROM loan_accounts
  WHERE account_category IS NOT NULL AND opening_date IS NOT NULL AND opening_date <> ''
), horizons AS (
  SELECT UNNEST([3, 6, 12, 24]) AS horizon_months
), sized AS (
  SELECT cohort_month, account_category, horizon_months,
         COUNT(DISTINCT customer_id) AS total_customers,
         COUNT(DISTINCT CASE WHEN CAST(date_trunc('month', end_date) AS DATE)
                                  >= cohort_month + to_months(horizon_months) THEN customer_id END)
           AS retained_customers
  FROM cohorts CROSS JOIN horizons
  WHERE cohort_month <= DATE '2024-12-31' - to_months(horizon_months)
  GROUP BY cohort_month, account_category, horizon_months
)
SELECT cohort_month, account_category, horizon_months, total_customers, retained_customers,
       CAST((20000 * retained_customers + total_customers)
            // NULLIF(2 * total_customers, 0) AS DOUBLE) / 100 AS retention_rate
FROM sized
ORDER BY cohort_month, account_category, horizon_months
"""


def cohort_active_share(accounts: DataFrame, year: int = 2004, date_format: str = ISO_FORMAT) -> DataFrame:
    """Share of the accounts opened in ``year`` that are active.

    One row when at least one such account is active, else none. Counts are
    accounts. Dates stored as text are read in ``date_format``; for ISO text, a
    prefilter on the year lets the Parquet scan skip row groups before the
    dates are parsed.
    """
    rows = accounts
    if dict(accounts.dtypes)["opening_date"] == "string" and date_format == ISO_FORMAT:
        rows = rows.where(F.col("opening_date").startswith(str(year)))
    opened = date_column(accounts, "opening_date", date_format)
    rows = rows.where((opened >= F.lit(dt.date(year, 1, 1))) & (opened < F.lit(dt.date(year + 1, 1, 1))))
    return (rows.agg(F.count_if(F.col("account_status") == ACTIVE).alias("active_total_customers"),
                     F.count(F.lit(1)).alias("total_customer"))
            .where(F.col("active_total_customers") > 0)
            .select(F.lit(year).cast("int").alias("date_2004_to_2005"),
                    "active_total_customers", "total_customer",
                    half_up_percent(F.col("active_total_customers"), F.col("total_customer"))
                    .alias("active_account_percentage")))


COHORT_ACTIVE_SHARE_SQL = """
SELECT CAST(2004 AS INTEGER) AS date_2004_to_2005, active_total_customers, total_customer,
       CAST((20000 * active_total_customers + total_customer) // (2 * total_customer) AS DOUBLE) / 100
         AS active_account_percentage
FROM (
  SELECT COUNT(*) FILTER (WHERE account_status = 'Active') AS active_total_customers,
         COUNT(*) AS total_customer
  FROM loan_accounts
  WHERE opening_date IS NOT NULL AND opening_date <> ''
    AND year(CAST(opening_date AS DATE)) = 2004
)
WHERE active_total_customers > 0
"""


def approx_cohort_sizes(accounts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per opening month and category, with
    no maturity filter, from a HyperLogLog++ sketch per cohort (relative
    standard deviation ``rsd``)."""
    return (_cohort_rows(accounts)
            .groupBy("cohort_month", "account_category")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
            .orderBy("cohort_month", "account_category"))


EXACT_COHORT_SIZES_SQL = """
SELECT CAST(date_trunc('month', CAST(opening_date AS DATE)) AS DATE) AS cohort_month, account_category,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM loan_accounts
WHERE account_category IS NOT NULL AND opening_date IS NOT NULL AND opening_date <> ''
GROUP BY 1, 2
"""
