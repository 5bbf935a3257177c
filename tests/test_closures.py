"""Closure risk: the life table against a plain count, what it may know, and
how well a past date's estimates match what happened since."""

import datetime as dt
import math
import random

import pandas as pd
import pytest

from ledgerwell.jobs import accounts
from ledgerwell.operators import closures

SCHEMA = "account_id long, customer_id long, account_category string, opening_date date, closed_date date"
DAY = dt.date(2023, 12, 31)


def _made_up_accounts(n: int, seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        opened = DAY - dt.timedelta(days=rng.randrange(-200, 1500)) if rng.random() < 0.95 else None
        closed = opened + dt.timedelta(days=rng.randrange(0, 1200)) if opened and rng.random() < 0.7 else None
        rows.append((i, i % 50 or None, rng.choice(["Gold Loan", "Auto Loan", None]), opened, closed))
    return rows


def _months(late: dt.date, early: dt.date) -> int:
    """Full months between two dates; the last days of two months are full months apart."""
    last = lambda day: (day + dt.timedelta(days=1)).month != day.month
    months = (late.year - early.year) * 12 + late.month - early.month
    return months - (late.day < early.day and not (last(late) and last(early)))


def _expected(rows, horizon=12):
    known = {}
    for account, _, product, opened, closed in rows:
        if opened and opened <= DAY:
            gone = closed is not None and closed <= DAY
            known[account] = (product, _months(closed if gone else DAY, opened), gone)
    risk = {}
    for product in {p for p, _, _ in known.values()}:
        ends = [(age, gone) for p, age, gone in known.values() if p == product]
        closed, lived = {}, {}
        for month in range(max(age for age, _ in ends) + horizon):
            closed[month] = sum(gone for age, gone in ends if age == month)
            lived[month] = sum(1 for age, _ in ends if age >= month) - sum(not gone for age, gone in ends if age == month) / 2
        mean = sum(closed.values()) / (sum(lived.values()) + 1)
        for account, (p, age, gone) in known.items():
            if p == product and not gone:
                stays = [1 - (closed[m] + 20 * mean) / (lived[m] + 20) for m in range(age, age + horizon)]
                risk[account] = 1 - math.prod(stays)
    return risk


def test_risk_equals_plain_count(spark):
    rows = _made_up_accounts(400, 4)
    got = {r.account_id: r.closure_probability for r in closures.closure_risk(spark.createDataFrame(rows, SCHEMA), [DAY]).collect()}
    want = _expected(rows)
    assert got.keys() == want.keys() and len(got) > 50
    assert all(got[account] == pytest.approx(value) for account, value in want.items())


def test_later_events_change_nothing(spark):
    rows = _made_up_accounts(300, 5)
    unknown = [(*row[:4], row[4] if row[4] and row[4] <= DAY else None) for row in rows if row[3] and row[3] <= DAY]
    with_future, without = (
        {r.account_id: r.closure_probability for r in closures.closure_risk(spark.createDataFrame(given, SCHEMA), [DAY]).collect()}
        for given in (rows, unknown))
    assert with_future == pytest.approx(without)


def test_no_accounts_and_no_closings(spark):
    assert closures.closure_risk(spark.createDataFrame([], SCHEMA), [DAY]).isEmpty()
    only = closures.closure_risk(spark.createDataFrame([(1, None, None, DAY, None)], SCHEMA), [DAY]).collect()
    assert [(r.account_id, r.closure_probability) for r in only] == [(1, 0.0)]


def test_a_past_year_is_foretold(spark, medium_dir):
    risk = accounts.closure_risk(spark, medium_dir, [DAY]).toPandas()
    closed = accounts.clean_accounts(spark, medium_dir).select("account_id", "closed_date").toPandas()
    both = risk.merge(closed, on="account_id")
    happened = pd.to_datetime(both["closed_date"]).between("2024-01-01", "2024-12-31")
    ranks = both["closure_probability"].rank()
    closings = happened.sum()
    right = (ranks[happened].sum() - closings * (closings + 1) / 2) / (closings * (~happened).sum())
    assert right >= 0.78
    assert both["closure_probability"].mean() == pytest.approx(happened.mean(), abs=0.03)
