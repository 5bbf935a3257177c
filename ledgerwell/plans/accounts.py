"""The account-cleaning pipeline and the keyed merge of account updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwell.functions import day_first_date, is_no_day_first_date, matching_name
from ledgerwell.plans.ingest import type_accounts
from ledgerwell.sources.schemas import TYPED_ACCOUNTS_SCHEMA

LOAN_CATEGORIES = ("Auto Loan", "Consumer Loan", "Gold Loan", "Housing Loan", "Personal Loan", "Two Wheeler Loan")
CATEGORIES = (*LOAN_CATEGORIES, "Credit Card")
STATUSES = ("Active", "Closed")
# Credit scores outside this range are entry errors or fill values.
SCORE_RANGE = (300, 949)

ACCOUNT_COLUMNS = [f.name for f in TYPED_ACCOUNTS_SCHEMA.fields]
DATE_COLUMNS = ("opening_date", "closed_date")


def _reasons(checks: dict[str, Column]) -> Column:
    """The names of the checks that hold, joined by commas; null if none does."""
    return F.nullif(F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in checks.items()]), F.lit(""))


def classify_accounts(raw: DataFrame) -> DataFrame:
    """Every account of the raw snapshot with real dates and a ``reason``.

    Accepted accounts (null reason) carry the official spelling of their
    category and status, and no score outside ``SCORE_RANGE``. Rejected ones
    keep their values as delivered; their reason names the columns whose text
    matches no official name. Malformed date text fails the job.
    """
    category = matching_name("account_category", CATEGORIES)
    status = matching_name("account_status", STATUSES)
    reason = _reasons({
        "unknown_category": F.col("account_category").isNotNull() & category.isNull(),
        "unknown_status": F.col("account_status").isNotNull() & status.isNull(),
    })
    cleaned = {
        "account_category": category,
        "account_status": status,
        "fico_score": F.when(F.col("fico_score").between(*SCORE_RANGE), F.col("fico_score")),
    }
    marked = type_accounts(raw).withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return marked.select(
        *[F.when(accepted, cleaned[c]).otherwise(F.col(c)).alias(c) if c in cleaned else c for c in ACCOUNT_COLUMNS],
        "reason")


def clean_accounts(raw: DataFrame) -> DataFrame:
    """The accepted accounts of ``classify_accounts``."""
    return classify_accounts(raw).where(F.col("reason").isNull()).drop("reason")


def classify_updates(raw: DataFrame) -> DataFrame:
    """Every update as delivered with a ``reason``: null if it can be applied,
    else what is wrong with it (no account id, or a date that is not a
    calendar date written day first)."""
    return raw.withColumn("reason", _reasons({
        "missing_account_id": F.col("account_id").isNull(),
        **{f"invalid_{c}": is_no_day_first_date(c) for c in DATE_COLUMNS},
    }))


def apply_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """The account table after a delivery of complete new records.

    ``accounts`` is the typed account table, or an earlier result of this
    function; ``updates`` are valid rows as delivered. Each account takes all
    values, nulls included, from its update with the largest ``update_no``,
    which it keeps as ``last_update_no``. An update that is not newer than the
    account's last one changes nothing, so a delivery can be applied again, or
    late. Accounts without an update keep their values.

    The latest update per account is found by a map-side combined maximum, so
    an account with very many updates costs one row per input partition.
    """
    if "last_update_no" not in accounts.columns:
        accounts = accounts.withColumn("last_update_no", F.lit(None).cast("bigint"))
    values = [c for c in ACCOUNT_COLUMNS if c != "account_id"]
    record = F.struct("update_no", *[day_first_date(c).alias(c) if c in DATE_COLUMNS else c for c in values])
    latest = updates.groupBy("account_id").agg(F.max(record).alias("_new"))
    number = F.col("_new.update_no")
    newer = number.isNotNull() & (F.col("last_update_no").isNull() | (number > F.col("last_update_no")))
    return accounts.join(latest, "account_id", "full").select(
        "account_id",
        *[F.when(newer, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in values],
        F.when(newer, number).otherwise(F.col("last_update_no")).alias("last_update_no"))


_LETTERS = "upper(regexp_replace({}, '[^A-Za-z]', '', 'g'))"

CLEAN_ACCOUNTS_SQL = f"""
WITH categories AS (
  SELECT name, {_LETTERS.format("name")} AS letters FROM (SELECT unnest({list(CATEGORIES)}) AS name)
)
SELECT a.account_id, a.customer_id, c.name AS account_category,
       CASE {_LETTERS.format("a.account_status")} WHEN 'ACTIVE' THEN 'Active' WHEN 'CLOSED' THEN 'Closed' END
         AS account_status,
       a.ownership_type, a.sanctioned_amount, a.account_balance,
       CASE WHEN a.fico_score BETWEEN 300 AND 949 THEN a.fico_score END AS fico_score, a.tenure_months,
       CAST(NULLIF(a.opening_date, '') AS DATE) AS opening_date,
       CAST(NULLIF(a.closed_date, '') AS DATE) AS closed_date
FROM loan_accounts a LEFT JOIN categories c ON {_LETTERS.format("a.account_category")} = c.letters
WHERE (a.account_category IS NULL OR c.name IS NOT NULL)
  AND (a.account_status IS NULL OR {_LETTERS.format("a.account_status")} IN ('ACTIVE', 'CLOSED'))
"""

APPLY_ACCOUNT_UPDATES_SQL = """
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(opening_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(opening_date, '%d-%m-%Y') AS DATE) END AS opened,
         CASE WHEN regexp_full_match(closed_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(closed_date, '%d-%m-%Y') AS DATE) END AS closed
  FROM account_updates
), latest AS (
  SELECT * FROM typed
  WHERE account_id IS NOT NULL
    AND (opened IS NOT NULL OR COALESCE(opening_date, '') = '')
    AND (closed IS NOT NULL OR COALESCE(closed_date, '') = '')
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY update_no DESC) = 1
)
SELECT account_id, customer_id, account_category, account_status, ownership_type, sanctioned_amount,
       account_balance, fico_score, tenure_months, opened AS opening_date, closed AS closed_date,
       update_no AS last_update_no
FROM latest
UNION ALL
SELECT account_id, customer_id, account_category, account_status, ownership_type, sanctioned_amount,
       account_balance, fico_score, tenure_months, CAST(NULLIF(opening_date, '') AS DATE),
       CAST(NULLIF(closed_date, '') AS DATE), NULL
FROM loan_accounts WHERE account_id NOT IN (SELECT account_id FROM latest)
"""

_SEGMENTS_SQL = """
SELECT customer_id,
       CASE WHEN score BETWEEN 300 AND 549 THEN 'Very Poor' WHEN score BETWEEN 550 AND 649 THEN 'Poor'
            WHEN score BETWEEN 650 AND 749 THEN 'Fair' WHEN score BETWEEN 750 AND 849 THEN 'Good'
            WHEN score BETWEEN 850 AND 949 THEN 'Excellent' END AS credit,
       CASE WHEN active > closed THEN 'More Active' WHEN active < closed THEN 'More Closed' ELSE 'EQUAL' END AS activity, mix
FROM (
  SELECT customer_id, (2 * SUM(fico_score) + COUNT(fico_score)) // (2 * NULLIF(COUNT(fico_score), 0)) AS score,
         COUNT(*) FILTER (WHERE account_status = 'Active') AS active,
         COUNT(*) FILTER (WHERE account_status = 'Closed') AS closed,
         string_agg(DISTINCT account_category, ', ' ORDER BY account_category) AS mix
  FROM {accounts} WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""

# The cleaning of the updated accounts repeats that of the snapshot, whose dates are text.
_CLEAN_UPDATED_SQL = CLEAN_ACCOUNTS_SQL.replace("FROM loan_accounts a", "FROM updated a").replace(
    "CAST(NULLIF(a.opening_date, '') AS DATE)", "a.opening_date").replace("CAST(NULLIF(a.closed_date, '') AS DATE)", "a.closed_date")

CUSTOMER_SEGMENT_CHANGES_SQL = f"""
WITH updated AS ({APPLY_ACCOUNT_UPDATES_SQL}),
b AS ({_SEGMENTS_SQL.format(accounts=f"({CLEAN_ACCOUNTS_SQL})")}),
a AS ({_SEGMENTS_SQL.format(accounts=f"({_CLEAN_UPDATED_SQL})")})
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'new' WHEN a.customer_id IS NULL THEN 'gone' ELSE 'changed' END AS change,
       b.credit AS old_credit_segment, a.credit AS new_credit_segment, b.activity AS old_activity_segment,
       a.activity AS new_activity_segment, b.mix AS old_product_mix, a.mix AS new_product_mix
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL OR a.credit IS DISTINCT FROM b.credit
   OR a.activity <> b.activity OR a.mix IS DISTINCT FROM b.mix
"""
