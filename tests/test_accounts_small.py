"""Account analytics on a small hand-built snapshot with worked-out answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwell.operators import cohorts, cross_sell, portfolio, segments
from ledgerwell.plans.ingest import type_accounts
from ledgerwell.sources import read_loan_accounts
from ledgerwell.sources.schemas import LOAN_ACCOUNTS_SCHEMA

AUTO, CARD, GOLD = "Auto Loan", "Credit Card", "Gold Loan"


def _row(i, cust, cat, status, own, amount, balance, score, tenure, opened, closed):
    money = (lambda v: None if v is None else Decimal(v))
    return (i, cust, cat, status, own, money(amount), money(balance), score, tenure, opened, closed)


ROWS = [
    _row(1, 1, AUTO, "Closed", "Individual", "1000", "0", 549, 11, "2004-01-31", "2005-01-01"),
    _row(2, 1, GOLD, "Active", "Individual", "500", "200", 550, 27, "2004-03-10", ""),
    _row(3, 1, None, "Active", "Individual", "50", "10", 700, 17, "2004-12-31", ""),
    _row(4, 2, AUTO, "Closed", "Individual", "3000", "0", 850, 12, "2004-01-01", "2004-12-31"),
    _row(5, 2, CARD, "Closed", "Joint Account", "100", "0", 949, 3, "2005-06-20", "2005-09-20"),
    _row(6, 2, CARD, "Active", "Joint Account", "200", "50", 949, 11, "2005-06-25", ""),
    _row(7, 2, GOLD, "Closed", "Individual", "700", "0", 950, 5, "2005-07-01", "2005-12-01"),
    _row(8, 3, AUTO, None, "Individual", None, None, None, None, "", ""),
]


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(ROWS, LOAN_ACCOUNTS_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_status_summary_counts_status_values(accounts):
    assert rows(portfolio.status_summary(accounts)) == [("Active", 3), ("Closed", 4), (None, 0)]


def test_category_balances(accounts):
    got = {r[0]: (r[1], r[2]) for r in rows(portfolio.category_balances(accounts))}
    assert got == {AUTO: (3, Decimal("0.00")), CARD: (2, Decimal("50.00")),
                   GOLD: (2, Decimal("200.00")), None: (1, Decimal("10.00"))}


def test_loan_vs_balance(accounts):
    got = {r[0]: (r[1], r[2]) for r in rows(portfolio.loan_vs_balance(accounts))}
    assert got == {AUTO: (2000.0, 0.0), CARD: (150.0, 25.0), GOLD: (600.0, 100.0), None: (50.0, 10.0)}


def test_closure_rates_ordered_by_ownership_then_category(accounts):
    assert rows(portfolio.closure_rates(accounts)) == [
        (AUTO, "Individual", 3, 2, 66.67), (GOLD, "Individual", 2, 1, 50.0), (None, "Individual", 1, 0, 0.0),
        (CARD, "Joint Account", 2, 1, 50.0)]


def test_closure_percentage_is_exact_half_up(spark):
    data = [_row(i, i, AUTO, "Closed" if i < 23 else "Active", "Individual", "1", "1", 700, 1,
                 "2004-01-01", "") for i in range(160)]
    got = rows(portfolio.closure_rates(spark.createDataFrame(data, LOAN_ACCOUNTS_SCHEMA)))
    assert got == [(AUTO, "Individual", 160, 23, 14.38)]


def test_credit_segment_distribution_uses_integer_percent(accounts):
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows(segments.credit_segment_distribution(accounts))}
    assert got == {("Excellent", CARD): (2, 3, 66), ("Very Poor", AUTO): (1, 3, 33),
                   ("Excellent", AUTO): (1, 3, 33), (None, AUTO): (1, 3, 33), ("Poor", GOLD): (1, 3, 33),
                   (None, GOLD): (1, 3, 33), ("Fair", None): (1, 3, 33)}


def test_product_mix(accounts):
    got = dict(rows(segments.product_mix(accounts)))
    assert got == {AUTO: 1, f"{AUTO}, {GOLD}": 1, f"{AUTO}, {CARD}, {GOLD}": 1}


def test_product_mix_is_null_for_only_null_categories(spark):
    data = [_row(1, 9, None, "Active", "Individual", "1", "1", 700, 1, "2004-01-01", "")]
    assert rows(segments.product_mix(spark.createDataFrame(data, LOAN_ACCOUNTS_SCHEMA))) == [(None, 1)]


def test_activity_segments(accounts):
    got = {r[0]: r[1:] for r in rows(segments.activity_segments(accounts))}
    assert got == {1: (2, 1, "More Active"), 2: (1, 3, "More Closed"), 3: (0, 0, "EQUAL")}
    assert rows(segments.activity_segment_counts(accounts)) == [("EQUAL", 1), ("More Active", 1),
                                                               ("More Closed", 1)]


def test_cohort_retention_month_boundaries(accounts):
    got = rows(cohorts.cohort_retention(accounts, as_of=dt.date(2006, 6, 15)))
    assert got == [(dt.date(2004, 1, 1), AUTO, 2, 1, 50.0), (dt.date(2004, 3, 1), GOLD, 1, 1, 100.0),
                   (dt.date(2005, 6, 1), CARD, 1, 1, 100.0)]


def test_cohort_retention_reports_groups_without_customer_ids(spark):
    data = [_row(1, None, AUTO, "Active", "Individual", "1", "1", 700, 1, "2004-01-01", "")]
    got = rows(cohorts.cohort_retention(spark.createDataFrame(data, LOAN_ACCOUNTS_SCHEMA)))
    assert got == [(dt.date(2004, 1, 1), AUTO, 0, 0, None)]


def test_cohort_retention_same_on_typed_table(accounts):
    typed = type_accounts(accounts)
    assert rows(cohorts.cohort_retention(typed, as_of=dt.date(2006, 6, 15))) == \
        rows(cohorts.cohort_retention(accounts, as_of=dt.date(2006, 6, 15)))


def test_account_combinations_keep_one_null_last(accounts):
    got = {tuple(r[0]): r[1] for r in rows(cross_sell.account_combinations(accounts))}
    assert got == {(AUTO,): 1, (AUTO, GOLD, None): 1, (AUTO, CARD, GOLD): 1}


def test_next_products_order_and_null_recommendations(accounts):
    got = rows(cross_sell.next_products(accounts))
    assert got == [
        (3, [AUTO], 1, None, None, None, [CARD, GOLD]),
        (1, [AUTO, GOLD, None], 2, 599.67, Decimal("210.00"), 27, None),
        (2, [AUTO, CARD, GOLD], 3, 924.5, Decimal("50.00"), 12, None),
    ]


def test_product_affinity(accounts, spark):
    assert rows(cross_sell.product_affinity(accounts))[0][0] == pytest.approx(200 / 3)
    empty = spark.createDataFrame([], LOAN_ACCOUNTS_SCHEMA)
    assert rows(cross_sell.product_affinity(empty)) == [(None,)]


def test_pair_affinity_matches_single_pair(accounts):
    pairs = {(r[0], r[1]): r[2:] for r in rows(cross_sell.category_pair_affinity(accounts))}
    assert len(pairs) == 6
    assert pairs[(AUTO, GOLD)][2] == pytest.approx(200 / 3)
    assert pairs[(GOLD, CARD)] == (2, 1, 50.0)
    assert pairs[(CARD, AUTO)] == (1, 1, 100.0)


def test_cohort_active_share(accounts):
    assert rows(cohorts.cohort_active_share(accounts)) == [(2004, 2, 4, 50.0)]
    assert rows(cohorts.cohort_active_share(accounts, year=1999)) == []


def test_credit_segment_counts(accounts):
    got = rows(segments.credit_segment_counts(accounts))
    assert got == [("Fair", 1), ("Poor", 1), ("Very Poor", 1), (None, 2), ("Excellent", 3)]


def test_closed_tenure(accounts):
    assert dict(rows(portfolio.closed_tenure(accounts))) == {AUTO: 11.5, CARD: 3.0, GOLD: 5.0}


def test_unique_customers_match_spelling_exactly(accounts):
    assert dict(rows(cross_sell.unique_customers(accounts))) == {AUTO: 3, GOLD: 2}


def test_fewest_excellent_customers(accounts):
    assert rows(cross_sell.fewest_excellent_customers(accounts)) == [(AUTO, 1)]


def test_segment_closure_rate(accounts, spark):
    assert rows(portfolio.segment_closure_rate(accounts)) == [(CARD, 2, 1, 50.0)]
    none_closed = [_row(1, 1, CARD, "Active", "Joint Account", "1", "1", 700, 1, "2004-01-01", "")]
    assert rows(portfolio.segment_closure_rate(spark.createDataFrame(none_closed, LOAN_ACCOUNTS_SCHEMA))) == []


def test_typing_keeps_rows_and_parses_dates(accounts):
    typed = rows(type_accounts(accounts))
    assert len(typed) == len(ROWS)
    assert typed[0][9:] == (dt.date(2004, 1, 31), dt.date(2005, 1, 1))
    assert typed[7][9:] == (None, None)


def test_cohorts_read_other_date_formats(spark, small_dir):
    """Day-first text gives the same cohorts as ISO text; text in neither format fails."""
    iso = read_loan_accounts(spark, small_dir)
    columns = ("opening_date", "closed_date")
    day_first = iso.withColumns({c: F.regexp_replace(c, r"^(\d{4})-(\d{2})-(\d{2})$", "$3/$2/$1") for c in columns})
    for operator in (cohorts.cohort_retention, cohorts.cohort_active_share):
        assert operator(day_first, date_format="dd/MM/yyyy").collect() == operator(iso).collect() != []
    with pytest.raises(Exception, match="malformed opening_date"):
        cohorts.cohort_retention(iso, date_format="dd/MM/yyyy").collect()
