"""Campaign operators over cleaned accounts: who is offered what, which product
customers take after which, which segments convert best, and how the portfolio
moves.

All expect official product names (``plans.accounts.clean_accounts``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwell.functions import credit_band, floor_div, half_up_mean2, half_up_percent, ratio
from ledgerwell.plans.accounts import CATEGORIES, CLEAN_ACCOUNTS_SQL, LOAN_CATEGORIES


def campaign_offers(accounts: DataFrame, score: int = 750, balance: int = 100_000, tenure: int = 60) -> DataFrame:
    """One row per customer and product to offer.

    A credit card goes to customers without one whose mean credit score is at
    least ``score``, an investment account to those whose balances add up to
    at least ``balance``, and a loan to those who never had one and whose
    longest account has run ``tenure`` months or more. Closed accounts count
    as had; a measure without values meets no limit; accounts without a
    customer are left out. Richest customers first.
    """
    category = F.col("account_category")
    customers = (accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(half_up_mean2(F.sum("fico_score"), F.count("fico_score")).alias("avg_fico_score"),
                      F.sum("account_balance").alias("total_balance"),
                      F.max("tenure_months").alias("max_tenure"),
                      F.count_if(category == "Credit Card").alias("_cards"),
                      F.count_if(category.isin(*LOAN_CATEGORIES)).alias("_loans")))
    offers = F.array_compact(F.array(
        F.when((F.col("avg_fico_score") >= score) & (F.col("_cards") == 0), F.lit("Credit Card")),
        F.when(F.col("total_balance") >= balance, F.lit("Investment Account")),
        F.when((F.col("max_tenure") >= tenure) & (F.col("_loans") == 0), F.lit("Loan Product"))))
    return (customers.select("customer_id", F.explode(offers).alias("offered_product"),
                             "avg_fico_score", "total_balance", "max_tenure")
            .orderBy(F.desc_nulls_first("total_balance"), F.desc_nulls_first("avg_fico_score"),
                     "customer_id", "offered_product"))


def product_transitions(accounts: DataFrame) -> DataFrame:
    """Which category customers take next after each category.

    A customer's first day of a category is its earliest opening date there.
    Each category leads to all categories first taken on the customer's next
    such day; categories of one day don't lead to one another. One row per
    pair that a customer made, with the number of those customers, of all
    holders of the first category, their percentage and the mean days between.

    First days are one column per category, so a single aggregate with
    map-side minimums finds them and no customer's accounts are collected.
    """
    category, opened = F.col("account_category"), F.col("opening_date")
    taken = (accounts.where(F.col("customer_id").isNotNull() & category.isNotNull() & opened.isNotNull())
             .groupBy("customer_id")
             .agg(*[F.min(F.when(category == name, opened)).alias(name) for name in CATEGORIES]))
    firsts = F.filter(F.array(*[F.struct(F.lit(name).alias("category"), F.col(name).alias("day"))
                                for name in CATEGORIES]), lambda first: first["day"].isNotNull())
    held = taken.select(firsts.alias("_firsts")).select("_firsts", F.explode("_firsts").alias("_from"))
    following = F.array_min(F.transform(F.filter("_firsts", lambda x: x["day"] > F.col("_from.day")), lambda x: x["day"]))
    # A row without a next category stands for the holder itself.
    holder = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("date").alias("day")))
    steps = (held.withColumn("_next", following)
             .withColumn("_to", F.explode(F.concat(holder, F.coalesce(
                 F.filter("_firsts", lambda x: x["day"] == F.col("_next")), F.array().cast(held.schema["_firsts"].dataType))))))
    pairs = (steps.groupBy(F.col("_from.category").alias("from_category"), F.col("_to.category").alias("to_category"))
             .agg(F.count(F.lit(1)).alias("customers"), F.avg(F.datediff("_to.day", "_from.day")).alias("avg_days")))
    # One row per pair of categories, so this window is tiny.
    total = F.max(F.when(F.col("to_category").isNull(), F.col("customers"))).over(Window.partitionBy("from_category"))
    return (pairs.withColumn("from_customers", total).where(F.col("to_category").isNotNull())
            .select("from_category", "to_category", "customers", "from_customers",
                    ratio(F.col("customers"), F.col("from_customers"), 100).alias("transition_percentage"), "avg_days"))


def segment_conversion(accounts: DataFrame, year: int = 2024) -> DataFrame:
    """How well each credit segment took each product in ``year``.

    Customers are holders of an account from before the year (or of unknown
    date). For every category in which they have no such account they are
    prospects, and converted if they opened one there within the year. A
    segment's categories are ranked by their unrounded share of converted
    prospects. One aggregate per customer counts all categories at once.
    """
    opened, category = F.col("opening_date"), F.col("account_category")
    first, after = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year + 1, 1, 1))
    old, new = opened.isNull() | (opened < first), (opened >= first) & (opened < after)
    customers = (accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.sum("fico_score").alias("_sum"), F.count("fico_score").alias("_count"), F.count_if(old).alias("_old"),
                      *[F.count_if((category == name) & old).alias(f"had {name}") for name in CATEGORIES],
                      *[F.count_if((category == name) & new).alias(f"took {name}") for name in CATEGORIES])
                 .where(F.col("_old") > 0))
    score = floor_div(2 * F.col("_sum") + F.col("_count"), 2 * F.col("_count"))
    prospects = F.array_compact(F.array(*[
        F.when(F.col(f"had {name}") == 0, F.struct(F.lit(name).alias("category"), (F.col(f"took {name}") > 0).alias("took")))
        for name in CATEGORIES]))
    counts = (customers.select(credit_band(score).alias("credit_segment"), F.explode(prospects).alias("_p"))
              .groupBy("credit_segment", F.col("_p.category").alias("account_category"))
              .agg(F.count(F.lit(1)).alias("prospects"), F.count_if("_p.took").alias("converted")))
    # One row per segment and category, so this window is tiny.
    order = Window.partitionBy("credit_segment").orderBy(F.desc(F.col("converted") / F.col("prospects")), "account_category")
    return counts.select("credit_segment", "account_category", "prospects", "converted",
                         half_up_percent(F.col("converted"), F.col("prospects")).alias("conversion_percentage"),
                         F.row_number().over(order).alias("offer_rank"))


def portfolio_movements(accounts: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Accounts opened, closed and still open per category and calendar month,
    from a category's first opening to the month of ``as_of``.

    An account closes on its closing date, but not before it opened, and is
    open if that date is missing or after ``as_of``. Months without movement
    are included. Events are counted map-side per month, of which a category
    has a few hundred, before its months are put in order.
    """
    closed = F.greatest("closed_date", "opening_date")
    closed = F.when(F.col("closed_date").isNotNull() & (closed <= F.lit(as_of)), closed)
    event = lambda day, opens: F.when(day.isNotNull(), F.struct(F.trunc(day, "month").alias("month"), F.lit(opens).alias("opens")))
    events = (accounts.where(F.col("account_category").isNotNull() & (F.col("opening_date") <= F.lit(as_of)))
              .select("account_category", F.explode(F.array_compact(F.array(event(F.col("opening_date"), True), event(closed, False)))).alias("_e")))
    monthly = events.groupBy("account_category", "_e.month").agg(F.count_if("_e.opens").alias("opened"), F.count_if(~F.col("_e.opens")).alias("closed"))
    moved = F.map_from_entries(F.collect_list(F.struct("month", F.struct("opened", "closed").alias("counts"))))
    months = F.sequence(F.min("month"), F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month"))
    every = (monthly.groupBy("account_category").agg(moved.alias("_moved"), months.alias("_months"))
             .select("account_category", "_moved", F.explode("_months").alias("month"))
             .withColumn("_counts", F.try_element_at("_moved", F.col("month"))))
    counts = [F.coalesce(f"_counts.{name}", F.lit(0)).alias(name) for name in ("opened", "closed")]
    so_far = Window.partitionBy("account_category").orderBy("month")
    return (every.select("account_category", "month", *counts)
            .withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far)))


CAMPAIGN_OFFERS_SQL = f"""
WITH customers AS (
  SELECT customer_id,
         CAST((200 * SUM(fico_score) + COUNT(fico_score)) // (2 * NULLIF(COUNT(fico_score), 0)) AS DOUBLE) / 100
           AS avg_fico_score,
         CAST(SUM(account_balance) AS DECIMAL(28, 2)) AS total_balance, MAX(tenure_months) AS max_tenure,
         COUNT(*) FILTER (WHERE account_category = 'Credit Card') AS cards,
         COUNT(*) FILTER (WHERE account_category <> 'Credit Card') AS loans
  FROM ({CLEAN_ACCOUNTS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, offered_product, avg_fico_score, total_balance, max_tenure FROM (
  SELECT *, 'Credit Card' AS offered_product FROM customers WHERE avg_fico_score >= 750 AND cards = 0
  UNION ALL SELECT *, 'Investment Account' FROM customers WHERE total_balance >= 100000
  UNION ALL SELECT *, 'Loan Product' FROM customers WHERE max_tenure >= 60 AND loans = 0
)
ORDER BY total_balance DESC NULLS FIRST, avg_fico_score DESC NULLS FIRST
"""

PRODUCT_TRANSITIONS_SQL = f"""
WITH firsts AS (
  SELECT customer_id, account_category AS category, MIN(opening_date) AS day FROM ({CLEAN_ACCOUNTS_SQL})
  WHERE customer_id IS NOT NULL AND account_category IS NOT NULL AND opening_date IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.category AS from_category, b.category AS to_category, b.day - a.day AS days
  FROM firsts a JOIN firsts b ON a.customer_id = b.customer_id AND b.day > a.day
  WHERE NOT EXISTS (SELECT 1 FROM firsts c
                    WHERE c.customer_id = a.customer_id AND c.day > a.day AND c.day < b.day)
)
SELECT from_category, to_category, COUNT(*) AS customers, ANY_VALUE(n) AS from_customers,
       CAST(100 * COUNT(*) AS DOUBLE) / ANY_VALUE(n) AS transition_percentage, AVG(days) AS avg_days
FROM pairs JOIN (SELECT category, COUNT(*) AS n FROM firsts GROUP BY category) ON from_category = category
GROUP BY from_category, to_category
"""

SEGMENT_CONVERSION_SQL = f"""
WITH cleaned AS ({CLEAN_ACCOUNTS_SQL}), customers AS (
  SELECT customer_id, (2 * SUM(fico_score) + COUNT(fico_score)) // (2 * NULLIF(COUNT(fico_score), 0)) AS score
  FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING bool_or(opening_date IS NULL OR opening_date < DATE '2024-01-01')
), pairs AS (
  SELECT CASE WHEN score BETWEEN 300 AND 549 THEN 'Very Poor' WHEN score BETWEEN 550 AND 649 THEN 'Poor'
              WHEN score BETWEEN 650 AND 749 THEN 'Fair' WHEN score BETWEEN 750 AND 849 THEN 'Good'
              WHEN score BETWEEN 850 AND 949 THEN 'Excellent' END AS credit_segment,
         name AS account_category,
         EXISTS (SELECT 1 FROM cleaned a WHERE a.customer_id = c.customer_id AND a.account_category = name
                 AND year(a.opening_date) = 2024) AS took
  FROM customers c, (SELECT unnest({list(CATEGORIES)}) AS name)
  WHERE NOT EXISTS (SELECT 1 FROM cleaned a WHERE a.customer_id = c.customer_id AND a.account_category = name
                    AND (a.opening_date IS NULL OR a.opening_date < DATE '2024-01-01'))
), counts AS (
  SELECT credit_segment, account_category, COUNT(*) AS prospects, COUNT(*) FILTER (WHERE took) AS converted
  FROM pairs GROUP BY ALL
)
SELECT *, CAST((20000 * converted + prospects) // (2 * prospects) AS DOUBLE) / 100 AS conversion_percentage,
       CAST(row_number() OVER (PARTITION BY credit_segment ORDER BY converted / prospects DESC, account_category) AS INTEGER)
         AS offer_rank
FROM counts
"""

PORTFOLIO_MOVEMENTS_SQL = f"""
WITH accounts AS (
  SELECT account_category, opening_date AS opened, greatest(closed_date, opening_date) AS closed, closed_date
  FROM ({CLEAN_ACCOUNTS_SQL}) WHERE account_category IS NOT NULL AND opening_date <= DATE '2024-12-31'
), months AS (
  SELECT account_category, CAST(unnest(generate_series(date_trunc('month', MIN(opened)), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM accounts GROUP BY account_category
)
SELECT m.account_category, month, COUNT(*) FILTER (WHERE date_trunc('month', opened) = month) AS opened,
       COUNT(*) FILTER (WHERE closed_date IS NOT NULL AND closed <= DATE '2024-12-31' AND date_trunc('month', closed) = month) AS closed,
       COUNT(*) FILTER (WHERE opened <= last_day(month) AND (closed_date IS NULL OR closed > last_day(month))) AS open_at_end
FROM months m JOIN accounts a ON m.account_category = a.account_category
GROUP BY m.account_category, month
"""
