"""Customer segmentation: credit bands, product mix and account activity.

Several counts here are of accounts rather than distinct customers (the
credit-band counts), and a null customer id is one holder of its own that
contributes 0 to customer counts. Both follow the analytics' definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.functions.bands import CREDIT_BANDS, credit_band
from ledgerwell.functions.exact import floor_div, floor_percent
from ledgerwell.operators.portfolio import ACTIVE, CLOSED

MORE_ACTIVE = "More Active"
MORE_CLOSED = "More Closed"
EQUAL = "EQUAL"


def credit_segment_distribution(accounts: DataFrame, bands=CREDIT_BANDS) -> DataFrame:
    """Accounts per credit band and category as an integer percentage of all
    distinct customers. The percentages need not sum to 100.

    The one-row total is attached after grouping, so the join is with a single
    row of one number.
    """
    grouped = (accounts.withColumn("credit_segment", credit_band("fico_score", bands))
               .groupBy("credit_segment", "account_category")
               .agg(F.count("customer_id").alias("customer_segment_count")))
    total = accounts.agg(F.count_distinct("customer_id").alias("total_customer"))
    return (grouped.crossJoin(F.broadcast(total))
            .withColumn("percentage", floor_percent(F.col("customer_segment_count"), F.col("total_customer")))
            .orderBy(F.asc_nulls_last("account_category"), F.asc_nulls_last("credit_segment")))


_BAND_CASE_SQL = """CASE WHEN fico_score BETWEEN 300 AND 549 THEN 'Very Poor'
            WHEN fico_score BETWEEN 550 AND 649 THEN 'Poor'
            WHEN fico_score BETWEEN 650 AND 749 THEN 'Fair'
            WHEN fico_score BETWEEN 750 AND 849 THEN 'Good'
            WHEN fico_score BETWEEN 850 AND 949 THEN 'Excellent' END"""

CREDIT_SEGMENT_DISTRIBUTION_SQL = f"""
WITH banded AS (
  SELECT {_BAND_CASE_SQL} AS credit_segment, account_category, customer_id
  FROM loan_accounts
), total AS (
  SELECT COUNT(DISTINCT customer_id) AS total_customer FROM loan_accounts
)
SELECT credit_segment, account_category, COUNT(customer_id) AS customer_segment_count,
       MAX(total.total_customer) AS total_customer,
       (100 * COUNT(customer_id)) // NULLIF(MAX(total.total_customer), 0) AS percentage
FROM banded, total
GROUP BY credit_segment, account_category
ORDER BY account_category NULLS LAST, credit_segment NULLS LAST
"""


def credit_segment_counts(accounts: DataFrame, bands=CREDIT_BANDS) -> DataFrame:
    """Accounts with a customer id per credit band, the null band included."""
    return (accounts.groupBy(credit_band("fico_score", bands).alias("fico_score_range"))
            .agg(F.count("customer_id").alias("customer_segment_count"))
            .orderBy("customer_segment_count", F.asc_nulls_last("fico_score_range")))


CREDIT_SEGMENT_COUNTS_SQL = f"""
SELECT {_BAND_CASE_SQL} AS fico_score_range, COUNT(customer_id) AS customer_segment_count
FROM loan_accounts
GROUP BY 1
ORDER BY customer_segment_count, fico_score_range NULLS LAST
"""


def product_mix(accounts: DataFrame, sep: str = ", ") -> DataFrame:
    """Customers per product mix: a holder's distinct non-null categories,
    sorted and joined with ``sep``; null when it has none.

    The per-holder sets are combined map-side, so a holder with a very large
    number of rows (such as all rows without a customer id) costs one small
    set per input partition.
    """
    holders = (accounts.groupBy("customer_id")
               .agg(F.array_sort(F.collect_set("account_category")).alias("_categories")))
    mix = F.when(F.size("_categories") > 0, F.array_join("_categories", sep))
    return (holders.groupBy(mix.alias("product_mix"))
            .agg(F.count("customer_id").alias("total_customers"))
            .orderBy(F.desc("total_customers"), F.asc_nulls_last("product_mix")))


PRODUCT_MIX_SQL = """
SELECT product_mix, COUNT(customer_id) AS total_customers
FROM (
  SELECT customer_id,
         STRING_AGG(DISTINCT account_category, ', ' ORDER BY account_category) AS product_mix
  FROM loan_accounts
  GROUP BY customer_id
)
GROUP BY product_mix
ORDER BY total_customers DESC, product_mix NULLS LAST
"""


def activity_segments(accounts: DataFrame) -> DataFrame:
    """Active and closed accounts per customer, labelled by the larger."""
    counts = (accounts.groupBy("customer_id")
              .agg(F.count_if(F.col("account_status") == ACTIVE).alias("active_accounts"),
                   F.count_if(F.col("account_status") == CLOSED).alias("closed_accounts")))
    label = (F.when(F.col("active_accounts") > F.col("closed_accounts"), F.lit(MORE_ACTIVE))
             .when(F.col("active_accounts") < F.col("closed_accounts"), F.lit(MORE_CLOSED))
             .otherwise(F.lit(EQUAL)))
    return counts.withColumn("account_activity_segment", label)


ACTIVITY_SEGMENTS_SQL = """
SELECT customer_id, active_accounts, closed_accounts,
       CASE WHEN active_accounts > closed_accounts THEN 'More Active'
            WHEN active_accounts < closed_accounts THEN 'More Closed'
            ELSE 'EQUAL' END AS account_activity_segment
FROM (
  SELECT customer_id,
         COUNT(*) FILTER (WHERE account_status = 'Active') AS active_accounts,
         COUNT(*) FILTER (WHERE account_status = 'Closed') AS closed_accounts
  FROM loan_accounts
  GROUP BY customer_id
)
"""


def activity_segment_counts(accounts: DataFrame) -> DataFrame:
    """Customers per activity label; the null-id holder adds 0."""
    return (activity_segments(accounts)
            .groupBy("account_activity_segment")
            .agg(F.count("customer_id").alias("total_customers"))
            .orderBy("account_activity_segment"))


ACTIVITY_SEGMENT_COUNTS_SQL = f"""
SELECT account_activity_segment, COUNT(customer_id) AS total_customers
FROM ({ACTIVITY_SEGMENTS_SQL})
GROUP BY account_activity_segment
ORDER BY account_activity_segment
"""


CUSTOMER_BALANCE_BANDS_SQL = """
WITH customers AS (
  SELECT customer_id, sum(account_balance) AS balance,
         (2 * sum(fico_score) + count(fico_score)) // nullif(2 * count(fico_score), 0) AS score
  FROM loan_accounts WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CASE WHEN balance <= 0 THEN 'Zero or less' WHEN balance < 1000 THEN 'Under 1000'
            WHEN balance < 10000 THEN '1000 to 9999' WHEN balance < 100000 THEN '10000 to 99999'
            WHEN balance >= 100000 THEN '100000 or more' END AS balance_band,
       CASE WHEN score BETWEEN 300 AND 549 THEN 'Very Poor' WHEN score BETWEEN 550 AND 649 THEN 'Poor'
            WHEN score BETWEEN 650 AND 749 THEN 'Fair' WHEN score BETWEEN 750 AND 849 THEN 'Good'
            WHEN score BETWEEN 850 AND 949 THEN 'Excellent' END AS credit_segment,
       count(*) AS total_customers, sum(balance) AS total_balance
FROM customers GROUP BY ALL
"""


def customer_balance_bands(accounts: DataFrame) -> DataFrame:
    """Customers and their balances per band of total balance and of mean
    credit score (rounded half-up), for campaign sizing. Customers without any
    balance or score stand in a null band."""
    customers = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("account_balance").alias("balance"), F.sum("fico_score").alias("_sum"), F.count("fico_score").alias("_count"))
    balance = F.col("balance")
    band = (F.when(balance <= 0, "Zero or less").when(balance < 1000, "Under 1000").when(balance < 10000, "1000 to 9999")
            .when(balance < 100000, "10000 to 99999").when(balance >= 100000, "100000 or more"))
    score = floor_div(2 * F.col("_sum") + F.col("_count"), 2 * F.col("_count"))
    return (customers.groupBy(band.alias("balance_band"), credit_band(score).alias("credit_segment"))
            .agg(F.count("*").alias("total_customers"), F.sum("balance").cast("decimal(28,2)").alias("total_balance")))


SEGMENTS = ("credit_segment", "activity_segment", "product_mix")


def customer_segments(accounts: DataFrame, sep: str = ", ") -> DataFrame:
    """Each customer's credit band (of the mean score, rounded half-up), activity
    label and distinct categories as one text, null without a category.
    Accounts without a customer are left out. Expects cleaned accounts."""
    status = F.col("account_status")
    customers = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("fico_score").alias("_sum"), F.count("fico_score").alias("_count"),
        F.count_if(status == ACTIVE).alias("_active"), F.count_if(status == CLOSED).alias("_closed"),
        F.array_sort(F.collect_set("account_category")).alias("_categories"))
    activity = (F.when(F.col("_active") > F.col("_closed"), MORE_ACTIVE)
                .when(F.col("_active") < F.col("_closed"), MORE_CLOSED).otherwise(EQUAL))
    score = floor_div(2 * F.col("_sum") + F.col("_count"), 2 * F.col("_count"))
    return customers.select("customer_id", credit_band(score).alias("credit_segment"), activity.alias("activity_segment"),
                            F.when(F.size("_categories") > 0, F.array_join("_categories", sep)).alias("product_mix"))


def segment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose ``customer_segments`` differ between two states, with
    all old and new segments. ``change`` is 'new' or 'gone' for customers of
    one state only, else 'changed'."""
    old, new = (side.select("customer_id", F.struct(*SEGMENTS).alias(name)) for side, name in ((before, "_old"), (after, "_new")))
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone").otherwise("changed")
    pairs = [F.col(f"{side}.{segment}").alias(f"{side[1:]}_{segment}") for segment in SEGMENTS for side in ("_old", "_new")]
    return old.join(new, "customer_id", "full").where(~F.col("_old").eqNullSafe(F.col("_new"))).select("customer_id", change.alias("change"), *pairs)
