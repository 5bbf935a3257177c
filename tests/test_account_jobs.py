"""Account cleaning, updates, offers and transitions on small made-up accounts."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerwell.operators import campaigns, segments
from ledgerwell.plans import accounts as plan
from ledgerwell.sources.schemas import ACCOUNT_UPDATES_SCHEMA, LOAN_ACCOUNTS_SCHEMA


def _account(number, customer=1, category="Auto Loan", status="Active", balance="10.00", score=700, tenure=3,
             opened="2020-01-01", closed=""):
    return (number, customer, category, status, "Individual", None, None if balance is None else Decimal(balance),
            score, tenure, opened, closed)


def _raw(spark, rows):
    return spark.createDataFrame(rows, LOAN_ACCOUNTS_SCHEMA)


def test_names_match_by_their_letters_alone(spark):
    rows = plan.classify_accounts(_raw(spark, [
        _account(1, category="two-wheeler  LOAN ", status="closed", score=950),
        _account(2, category=None, status=None, score=300),
        _account(3, category="Boat Loan"),
        _account(4, category="", status="Actıve"),
    ])).orderBy("account_id").collect()
    assert [(r.account_category, r.account_status, r.fico_score, r.reason) for r in rows] == [
        ("Two Wheeler Loan", "Closed", None, None),
        (None, None, 300, None),
        ("Boat Loan", "Active", 700, "unknown_category"),
        ("", "Actıve", 700, "unknown_category,unknown_status"),
    ]


def test_malformed_dates_fail_the_cleaning(spark):
    with pytest.raises(Exception, match="malformed"):
        plan.clean_accounts(_raw(spark, [_account(1, opened="01-02-2020")])).collect()


def _update(number, account, opened="31-12-2021", closed="", category="Gold Loan"):
    return (number, account, 9, category, None, None, None, Decimal("5.00"), None, 1, opened, closed)


def test_updates_take_the_largest_number_and_apply_twice(spark):
    accounts = plan.type_accounts(_raw(spark, [_account(1), _account(2)]))
    delivery = plan.classify_updates(spark.createDataFrame([
        _update(12, 1, category="Credit Card"), _update(11, 1), _update(13, 3, opened=None),
        _update(14, 2, opened="2021-07-14"), _update(15, 2, closed="31-02-2019"), _update(16, None, opened="unknown"),
        _update(17, 2, opened="1-7-2021"), _update(18, 2, opened=" "),
    ], ACCOUNT_UPDATES_SCHEMA))
    reasons = {r.update_no: r.reason for r in delivery.collect()}
    assert reasons == {11: None, 12: None, 13: None, 14: "invalid_opening_date", 15: "invalid_closed_date",
                       16: "missing_account_id,invalid_opening_date", 17: "invalid_opening_date", 18: "invalid_opening_date"}
    valid = delivery.where("reason is null").drop("reason")
    once = plan.apply_updates(accounts, valid)
    assert [(r.account_id, r.account_category, r.account_status, r.opening_date, r.last_update_no)
            for r in once.orderBy("account_id").collect()] == [
        (1, "Credit Card", None, dt.date(2021, 12, 31), 12),
        (2, "Auto Loan", "Active", dt.date(2020, 1, 1), None),
        (3, "Gold Loan", None, None, 13)]
    assert sorted(plan.apply_updates(once, valid).collect()) == sorted(once.collect())
    late = valid.where("update_no = 11")
    assert sorted(plan.apply_updates(once, late).collect()) == sorted(once.collect())


def test_offers_follow_each_rule_at_its_limit(spark):
    accounts = plan.clean_accounts(_raw(spark, [
        # Mean score 749.995 rounds to 750 only when ties go up.
        *[_account(i, customer=1, category="Auto Loan", score=750 if i else 749, balance=None) for i in range(200)],
        _account(300, customer=2, category="CREDIT-CARD", score=800, balance="100000.00", tenure=60),
        _account(301, customer=3, category=None, score=None, balance="99999.99", tenure=59),
        _account(302, customer=None, score=900, balance="1000000.00", tenure=100),
    ]))
    offers = [(r.customer_id, r.offered_product) for r in campaigns.campaign_offers(accounts).collect()]
    assert offers == [(1, "Credit Card"), (2, "Investment Account"), (2, "Loan Product")]


def test_transitions_lead_to_every_product_of_the_next_day(spark):
    accounts = plan.clean_accounts(_raw(spark, [
        _account(1, 1, "Auto Loan", opened="2020-01-01"), _account(2, 1, "auto loan", opened="2020-03-01"),
        _account(3, 1, "Gold Loan", opened="2020-01-11"), _account(4, 1, "Credit Card", opened="2020-01-11"),
        _account(5, 1, "Housing Loan", opened="2020-02-10"), _account(6, 2, "Auto Loan", opened="2021-01-01"),
        _account(7, 3, "Auto Loan", opened=""), _account(8, None, "Gold Loan"),
    ]))
    rows = {(r.from_category, r.to_category): tuple(r)[2:] for r in campaigns.product_transitions(accounts).collect()}
    assert rows == {
        ("Auto Loan", "Gold Loan"): (1, 2, 50.0, 10.0), ("Auto Loan", "Credit Card"): (1, 2, 50.0, 10.0),
        ("Gold Loan", "Housing Loan"): (1, 1, 100.0, 30.0), ("Credit Card", "Housing Loan"): (1, 1, 100.0, 30.0)}


def test_segment_changes_leave_out_respellings_and_applied_deliveries(spark):
    before = plan.type_accounts(_raw(spark, [
        _account(1, customer=1), _account(2, customer=2, category="gold-loan"), _account(3, customer=3, score=None),
        _account(4, customer=4), _account(5, customer=None)]))

    def record(number, account, customer, category, status="Active", score=700):
        return (number, account, customer, category, status, "Individual", None, None, score, 1, "", "")

    delivery = spark.createDataFrame([
        record(1, 1, 1, "AUTO LOAN", "active"), record(2, 2, 2, "Gold Loan", "Closed"), record(3, 4, 9, "Auto Loan"),
    ], ACCOUNT_UPDATES_SCHEMA)
    after = plan.apply_updates(before, delivery)
    of = lambda accounts: segments.customer_segments(plan.clean_accounts(accounts))
    changes = segments.segment_changes(of(before), of(after)).orderBy("customer_id").collect()
    assert [(r.customer_id, r.change, r.old_activity_segment, r.new_activity_segment, r.old_product_mix, r.new_product_mix) for r in changes] == [
        (2, "changed", "More Active", "More Closed", "Gold Loan", "Gold Loan"),
        (4, "gone", "More Active", None, "Auto Loan", None), (9, "new", None, "More Active", None, "Auto Loan")]
    assert segments.segment_changes(of(after), of(plan.apply_updates(after, delivery))).count() == 0
