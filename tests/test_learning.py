"""Learned models: held-out accuracy on a planted pattern, and segments."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwell.operators import learning
from ledgerwell.sources.schemas import LOAN_ACCOUNTS_SCHEMA

CATS = ["Auto Loan", "Credit Card", "Gold Loan", "Housing Loan", "Personal Loan"]
NEXT = {"Auto Loan": "Gold Loan", "Credit Card": "Personal Loan", "Housing Loan": "Credit Card"}


def _planted_accounts(n_customers: int, seed: int):
    """Made-up customers whose second account follows a fixed rule from the first."""
    rng = random.Random(seed)
    rows, account = [], 0
    for cust in range(1, n_customers + 1):
        first = rng.choice(list(NEXT))
        second = NEXT[first] if rng.random() < 0.9 else rng.choice(CATS)
        opened = dt.date(2010, 1, 1) + dt.timedelta(days=rng.randrange(3000))
        for cat, when in ((first, opened), (second, opened + dt.timedelta(days=400))):
            if cat == first and when != opened:
                continue
            account += 1
            rows.append((account, cust, cat, "Active", "Individual", Decimal("1000.00"), Decimal("500.00"),
                         rng.randrange(600, 800), 12, when.isoformat(), ""))
    return rows


def test_next_product_held_out_accuracy(spark):
    rows = _planted_accounts(600, 3)
    df = spark.createDataFrame(rows, LOAN_ACCOUNTS_SCHEMA)
    examples = learning.next_product_examples(df)
    train, test = examples.randomSplit([0.7, 0.3], seed=5)
    model = learning.fit_next_product(train)
    scored = learning.score_next_product(model, test.select("customer_id", "categories", *learning.PROFILE_COLUMNS))
    joined = scored.join(test.select("customer_id", "next_category"), "customer_id")
    accuracy = joined.select(F.avg((F.col("recommended_product") == F.col("next_category")).cast("double"))).first()[0]
    assert accuracy > 0.8


def test_recommendations_are_missing_categories(spark, small_dir):
    from ledgerwell.jobs import learning as jobs

    got = jobs.next_product_propensity(spark, small_dir)
    assert got.where(F.array_contains("categories", F.col("recommended_product"))).count() == 0
    assert got.count() == got.select("customer_id").distinct().count()


def test_segments_recover_separated_groups(spark):
    rng = random.Random(9)
    rows, account = [], 0
    for cust in range(1, 301):
        group = cust % 3
        cat, score, balance = [("Housing Loan", 820, "90000.00"), ("Credit Card", 560, "300.00"),
                               ("Gold Loan", 700, "5000.00")][group]
        account += 1
        rows.append((account, cust, cat, "Active", "Individual", Decimal(balance), Decimal(balance),
                     score + rng.randrange(-5, 5), 10 * (group + 1), "2015-01-01", ""))
    df = spark.createDataFrame(rows, LOAN_ACCOUNTS_SCHEMA)
    seg = learning.customer_segment_clusters(df, k=3)
    pairs = seg.select((F.col("customer_id") % 3).alias("g"), "segment").distinct().collect()
    assert len(pairs) == 3 and len({p.segment for p in pairs}) == 3
