"""Portfolio summaries: status counts, balances, closure rates and tenure.

Every operator takes the account table (one row per account) and returns a
small aggregate. Text is compared exactly: 'Closed' and 'closed' are
different statuses, and a null key forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.functions.exact import half_up_mean2, half_up_percent, ratio

CLOSED = "Closed"
ACTIVE = "Active"


def status_summary(accounts: DataFrame) -> DataFrame:
    """Accounts per status. The status value itself is counted, so the null
    status shows 0."""
    return (accounts.groupBy("account_status")
            .agg(F.count("account_status").alias("total_account_status"))
            .orderBy(F.asc_nulls_last("account_status")))


STATUS_SUMMARY_SQL = """
SELECT account_status, COUNT(account_status) AS total_account_status
FROM loan_accounts
GROUP BY account_status
ORDER BY account_status NULLS LAST
"""


def category_balances(accounts: DataFrame) -> DataFrame:
    """Account count and exact total balance per category."""
    return (accounts.groupBy("account_category")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("account_balance").alias("total_current_balance"))
            .orderBy(F.asc_nulls_last("account_category")))


CATEGORY_BALANCES_SQL = """
SELECT account_category, COUNT(*) AS count,
       CAST(SUM(account_balance) AS DECIMAL(28, 2)) AS total_current_balance
FROM loan_accounts
GROUP BY account_category
ORDER BY account_category NULLS LAST
"""


def loan_vs_balance(accounts: DataFrame) -> DataFrame:
    """Unrounded mean sanctioned amount and mean balance per category.

    Each mean is the exact decimal sum divided by the count in double
    precision, so the result does not depend on summation order.
    """
    return (accounts.groupBy("account_category")
            .agg(ratio(F.sum("sanctioned_amount"), F.count("sanctioned_amount")).alias("avg_loan_amount"),
                 ratio(F.sum("account_balance"), F.count("account_balance")).alias("avg_account_balance"))
            .orderBy(F.asc_nulls_last("account_category")))


LOAN_VS_BALANCE_SQL = """
SELECT account_category,
       CAST(SUM(sanctioned_amount) AS DOUBLE) / NULLIF(COUNT(sanctioned_amount), 0) AS avg_loan_amount,
       CAST(SUM(account_balance) AS DOUBLE) / NULLIF(COUNT(account_balance), 0) AS avg_account_balance
FROM loan_accounts
GROUP BY account_category
ORDER BY account_category NULLS LAST
"""


def closure_rates(accounts: DataFrame) -> DataFrame:
    """Closed accounts as a percentage of all accounts per category and
    ownership type, rounded half-up to 2 decimals on the exact quotient."""
    return (accounts.groupBy("account_category", "ownership_type")
            .agg(F.count(F.lit(1)).alias("total_accounts"),
                 F.count_if(F.col("account_status") == CLOSED).alias("closed_accounts"))
            .withColumn("closure_percentage",
                        half_up_percent(F.col("closed_accounts"), F.col("total_accounts")))
            .orderBy(F.asc_nulls_last("ownership_type"), F.asc_nulls_last("account_category")))


CLOSURE_RATES_SQL = """
SELECT account_category, ownership_type, total_accounts, closed_accounts,
       CAST((20000 * closed_accounts + total_accounts) // (2 * total_accounts) AS DOUBLE) / 100
         AS closure_percentage
FROM (
  SELECT account_category, ownership_type, COUNT(*) AS total_accounts,
         COUNT(*) FILTER (WHERE account_status = 'Closed') AS closed_accounts
  FROM loan_accounts
  GROUP BY account_category, ownership_type
)
ORDER BY ownership_type NULLS LAST, account_category NULLS LAST
"""


def closed_tenure(accounts: DataFrame) -> DataFrame:
    """Mean tenure of closed accounts per category, half-up to 2 decimals."""
    return (accounts.where(F.col("account_status") == CLOSED)
            .groupBy("account_category")
            .agg(half_up_mean2(F.sum("tenure_months"), F.count("tenure_months")).alias("avg_tenure_month"))
            .orderBy(F.asc_nulls_last("account_category")))


CLOSED_TENURE_SQL = """
SELECT account_category,
       CAST((200 * SUM(tenure_months) + COUNT(tenure_months)) // NULLIF(2 * COUNT(tenure_months), 0) AS DOUBLE) / 100
         AS avg_tenure_month
FROM loan_accounts
WHERE account_status = 'Closed'
GROUP BY account_category
ORDER BY account_category NULLS LAST
"""


def segment_closure_rate(accounts: DataFrame, ownership: str = "Joint Account",
                         category: str = "Credit Card") -> DataFrame:
    """Closure percentage of one ownership type and category.

    Counts are accounts. There is one row only if at least one such account is
    closed, so a segment with no closures yields no row.
    """
    return (accounts
            .where((F.col("ownership_type") == ownership) & (F.col("account_category") == category))
            .agg(F.count(F.lit(1)).alias("total_customer"),
                 F.count_if(F.col("account_status") == CLOSED).alias("total_customer_closed_account"))
            .where(F.col("total_customer_closed_account") > 0)
            .select(F.lit(category).alias("account_category"),
                    "total_customer", "total_customer_closed_account",
                    half_up_percent(F.col("total_customer_closed_account"),
                                    F.col("total_customer")).alias("closure_percentage")))


SEGMENT_CLOSURE_RATE_SQL = """
SELECT 'Credit Card' AS account_category, total_customer, total_customer_closed_account,
       CAST((20000 * total_customer_closed_account + total_customer) // (2 * total_customer) AS DOUBLE) / 100
         AS closure_percentage
FROM (
  SELECT COUNT(*) AS total_customer,
         COUNT(*) FILTER (WHERE account_status = 'Closed') AS total_customer_closed_account
  FROM loan_accounts
  WHERE ownership_type = 'Joint Account' AND account_category = 'Credit Card'
)
WHERE total_customer_closed_account > 0
"""
