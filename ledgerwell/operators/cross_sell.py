"""Cross-sell analytics: category combinations, next products, affinities
and distinct holders of listed categories.

A holder is a customer id; all rows without a customer id together form one
more holder. Per-holder aggregates are sets of categories, which Spark
combines map-side, so even a holder owning a large share of all rows sends
only one small set per partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.functions.exact import half_up_mean2, ratio
from ledgerwell.operators._columns import categories_with_null_last, holder_categories

# Categories whose distinct holders are counted, as the analytics list them
# (text matched exactly, hyphenated spelling included).
UNIQUE_CUSTOMER_CATEGORIES = ("Housing Loan", "Two-Wheeler Loan", "Gold Loan", "Auto Loan")
# Categories compared for excellent-credit customers, as the analytics list them.
EXCELLENT_CUSTOMER_CATEGORIES = ("Credit card", "Personal Loan", "Consumer Loan", "Auto Loan")
EXCELLENT_SCORES = (850, 949)


def account_combinations(accounts: DataFrame) -> DataFrame:
    """Holders per sorted array of held categories (any status), with one
    null element last when the holder has a row with a null category."""
    holders = accounts.groupBy("customer_id").agg(*holder_categories())
    return (holders.groupBy(categories_with_null_last().alias("account_types"))
            .agg(F.count(F.lit(1)).alias("combination_count"))
            .orderBy(F.desc("combination_count"), "account_types"))


ACCOUNT_COMBINATIONS_SQL = """
SELECT account_types, COUNT(*) AS combination_count
FROM (
  SELECT customer_id,
         CASE WHEN bool_or(account_category IS NULL)
              THEN list_append(list_sort(list_distinct(array_agg(account_category))), NULL)
              ELSE list_sort(list_distinct(array_agg(account_category))) END AS account_types
  FROM loan_accounts
  GROUP BY customer_id
)
GROUP BY account_types
ORDER BY combination_count DESC
"""


def category_catalogue(accounts: DataFrame) -> DataFrame:
    """One row holding the sorted distinct non-null categories of the table."""
    return (accounts.where(F.col("account_category").isNotNull())
            .agg(F.array_sort(F.collect_set("account_category")).alias("_catalogue")))


def next_products(accounts: DataFrame) -> DataFrame:
    """Holder profiles with every catalogue category the holder lacks.

    ``recommended_product`` is null rather than empty, and null whenever the
    holder's categories include a null. The catalogue is a one-row table;
    Spark broadcasts it when its size estimate allows and otherwise runs a
    nested-loop join against that single row.
    """
    profile = (accounts.groupBy("customer_id")
               .agg(*holder_categories(),
                    half_up_mean2(F.sum("fico_score"), F.count("fico_score")).alias("avg_fico_score"),
                    F.sum("account_balance").alias("total_balance"),
                    F.max("tenure_months").alias("max_tenure")))
    missing = F.array_except("_catalogue", "_categories")
    recommended = F.when(~F.col("_has_null_category") & (F.size(missing) > 0), missing)
    return (profile.crossJoin(category_catalogue(accounts))
            .select("customer_id",
                    categories_with_null_last().alias("current_products"),
                    F.size("_categories").cast("bigint").alias("num_account_types"),
                    "avg_fico_score", "total_balance", "max_tenure",
                    recommended.alias("recommended_product"))
            .orderBy(F.desc_nulls_first("total_balance"), F.desc_nulls_first("avg_fico_score")))


NEXT_PRODUCTS_SQL = """
WITH profile AS (
  SELECT customer_id,
         list_sort(list_distinct(array_agg(account_category))) AS held,
         bool_or(account_category IS NULL) AS has_null,
         CASE WHEN COUNT(fico_score) > 0 THEN
           sign(SUM(fico_score)) * CAST((200 * abs(SUM(fico_score)) + COUNT(fico_score))
                                        // (2 * COUNT(fico_score)) AS DOUBLE) / 100 END AS avg_fico_score,
         CAST(SUM(account_balance) AS DECIMAL(28, 2)) AS total_balance,
         MAX(tenure_months) AS max_tenure
  FROM loan_accounts
  GROUP BY customer_id
), catalogue AS (
  SELECT DISTINCT account_category AS category FROM loan_accounts WHERE account_category IS NOT NULL
), missing AS (
  SELECT p.customer_id, list_sort(array_agg(c.category)) AS lacking
  FROM profile p, catalogue c
  WHERE NOT p.has_null AND NOT list_contains(p.held, c.category)
  GROUP BY p.customer_id
)
SELECT p.customer_id,
       CASE WHEN p.has_null THEN list_append(p.held, NULL) ELSE p.held END AS current_products,
       CAST(len(p.held) AS BIGINT) AS num_account_types,
       p.avg_fico_score, p.total_balance, p.max_tenure,
       m.lacking AS recommended_product
FROM profile p LEFT JOIN missing m ON p.customer_id IS NOT DISTINCT FROM m.customer_id
ORDER BY p.total_balance DESC NULLS FIRST, p.avg_fico_score DESC NULLS FIRST
"""


def product_affinity(accounts: DataFrame, given: str = "Auto Loan",
                     also: str = "Gold Loan") -> DataFrame:
    """Percentage of ``given`` holders who also hold ``also``; always one row,
    null when nobody holds ``given``. Only rows of the two categories are
    read, and the filter reaches the Parquet scan."""
    category = F.col("account_category")
    holders = (accounts.where(category.isin(given, also))
               .groupBy("customer_id")
               .agg(F.max(category == given).alias("_given"),
                    F.max(category == also).alias("_also")))
    return holders.agg(
        ratio(F.count_if(F.col("_given") & F.col("_also")), F.count_if(F.col("_given")), 100)
        .alias("auto_and_gold_percentage"))


PRODUCT_AFFINITY_SQL = """
SELECT CAST(100 * COUNT(*) FILTER (WHERE has_given AND has_also) AS DOUBLE)
       / NULLIF(COUNT(*) FILTER (WHERE has_given), 0) AS auto_and_gold_percentage
FROM (
  SELECT customer_id,
         bool_or(account_category = 'Auto Loan') AS has_given,
         bool_or(account_category = 'Gold Loan') AS has_also
  FROM loan_accounts
  GROUP BY customer_id
)
"""


def category_pair_affinity(accounts: DataFrame) -> DataFrame:
    """For every ordered pair of distinct categories, the percentage of the
    first's holders who also hold the second, zero pairs included.

    Holders are first reduced to their distinct category sets with a count
    per set, so pairs are expanded once per distinct set rather than per
    holder or per row; the pair list itself is generated from the one-row
    catalogue by exploding it twice.
    """
    sets = (accounts.where(F.col("account_category").isNotNull())
            .groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("account_category")).alias("_set"))
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_holders")))
    given = (sets.select(F.explode("_set").alias("given_category"), "_holders")
             .groupBy("given_category").agg(F.sum("_holders").alias("given_holders")))
    both = (sets.select(F.explode("_set").alias("given_category"), "_set", "_holders")
            .select("given_category", F.explode("_set").alias("also_category"), "_holders")
            .where(F.col("given_category") != F.col("also_category"))
            .groupBy("given_category", "also_category").agg(F.sum("_holders").alias("both_holders")))
    pairs = (category_catalogue(accounts)
             .select(F.explode("_catalogue").alias("given_category"), "_catalogue")
             .select("given_category", F.explode("_catalogue").alias("also_category"))
             .where(F.col("given_category") != F.col("also_category")))
    return (pairs.join(given, "given_category")
            .join(both, ["given_category", "also_category"], "left")
            .select("given_category", "also_category",
                    F.col("given_holders").cast("bigint").alias("given_holders"),
                    F.coalesce(F.col("both_holders"), F.lit(0)).cast("bigint").alias("both_holders"))
            .withColumn("affinity_percentage", ratio(F.col("both_holders"), F.col("given_holders"), 100))
            .orderBy("given_category", "also_category"))


CATEGORY_PAIR_AFFINITY_SQL = """
WITH held AS (
  SELECT DISTINCT customer_id, account_category FROM loan_accounts WHERE account_category IS NOT NULL
), cats AS (
  SELECT DISTINCT account_category AS c FROM held
), given AS (
  SELECT account_category AS c, COUNT(*) AS n FROM held GROUP BY account_category
), both_counts AS (
  SELECT a.account_category AS g, b.account_category AS o, COUNT(*) AS n
  FROM held a JOIN held b
    ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.account_category <> b.account_category
  GROUP BY 1, 2
)
SELECT x.c AS given_category, y.c AS also_category, given.n AS given_holders,
       COALESCE(both_counts.n, 0) AS both_holders,
       CAST(100 * COALESCE(both_counts.n, 0) AS DOUBLE) / given.n AS affinity_percentage
FROM cats x JOIN cats y ON x.c <> y.c
JOIN given ON given.c = x.c
LEFT JOIN both_counts ON both_counts.g = x.c AND both_counts.o = y.c
ORDER BY 1, 2
"""


def unique_customers(accounts: DataFrame, categories=UNIQUE_CUSTOMER_CATEGORIES) -> DataFrame:
    """Distinct non-null customers holding each listed category, any status."""
    return (accounts.where(F.col("account_category").isin(*categories))
            .groupBy("account_category")
            .agg(F.count_distinct("customer_id").alias("total_unique_customers"))
            .orderBy("account_category"))


UNIQUE_CUSTOMERS_SQL = """
SELECT account_category, COUNT(DISTINCT customer_id) AS total_unique_customers
FROM loan_accounts
WHERE account_category IN ('Housing Loan', 'Two-Wheeler Loan', 'Gold Loan', 'Auto Loan')
GROUP BY account_category
ORDER BY account_category
"""


def approx_unique_customers(accounts: DataFrame, categories=UNIQUE_CUSTOMER_CATEGORIES,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per listed category from a
    HyperLogLog++ sketch with relative standard deviation ``rsd``; the sketch
    has a fixed size, so no per-customer shuffle is needed."""
    return (accounts.where(F.col("account_category").isin(*categories))
            .groupBy("account_category")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"))
            .orderBy("account_category"))


def fewest_excellent_customers(accounts: DataFrame, categories=EXCELLENT_CUSTOMER_CATEGORIES,
                               score=EXCELLENT_SCORES, k: int = 1) -> DataFrame:
    """The ``k`` listed categories with the fewest distinct customers whose
    score lies in ``score`` (inclusive). Ties go to the category first in
    code-point order; a category without a row in range cannot appear."""
    low, high = score
    return (accounts.where(F.col("account_category").isin(*categories)
                           & F.col("fico_score").between(low, high))
            .groupBy("account_category")
            .agg(F.count_distinct("customer_id").alias("excellent_credit_customers"))
            .orderBy("excellent_credit_customers", "account_category")
            .limit(k))


FEWEST_EXCELLENT_CUSTOMERS_SQL = """
SELECT account_category, COUNT(DISTINCT customer_id) AS excellent_credit_customers
FROM loan_accounts
WHERE account_category IN ('Credit card', 'Personal Loan', 'Consumer Loan', 'Auto Loan')
  AND fico_score BETWEEN 850 AND 949
GROUP BY account_category
ORDER BY excellent_credit_customers, account_category
LIMIT 1
"""
