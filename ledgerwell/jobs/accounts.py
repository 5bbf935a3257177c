"""Account-analytics jobs over ``loan_accounts``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwell.jobs._paths import table_dir
from ledgerwell.operators import campaigns, closures, cohorts, cross_sell, portfolio, segments
from ledgerwell.plans import accounts as plan
from ledgerwell.plans.ingest import type_accounts
from ledgerwell.session import checkpointed
from ledgerwell.sources import (
    Release,
    publish_table,
    read_account_updates,
    read_loan_accounts,
    read_published,
    read_released,
)
from ledgerwell.sources.schemas import TYPED_ACCOUNTS_SCHEMA

#: The day of the account snapshot, and the day a year earlier, whose estimates
#: can be held against the closings since.
RISK_DATES = (dt.date(2024, 12, 31), dt.date(2023, 12, 31))


def ingest_loan_accounts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes the typed account table (real dates) as a new version and
    returns it. Malformed date text fails the run, and the previous version
    stays current."""
    target = table_dir(spark, "loan_accounts_typed", out_root)
    publish_table(type_accounts(read_loan_accounts(spark, data_dir)), target)
    return read_published(spark, target, TYPED_ACCOUNTS_SCHEMA)


def _release_with_rejects(spark: SparkSession, accepted: DataFrame, rejected: DataFrame, target: str) -> DataFrame:
    """Publishes an account table and its quarantine table together and
    returns the account table."""
    with Release(spark, target) as release:
        release.write("rejects", rejected)
        release.write("accounts", accepted)
    return read_released(spark, target, "accounts")


def clean_accounts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes the cleaned accounts together with a quarantine table of the
    rejected ones and their reasons; returns the cleaned accounts. A failed
    run leaves both previous tables current."""
    classified = checkpointed(plan.classify_accounts(read_loan_accounts(spark, data_dir)))
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    rejected = classified.where(F.col("reason").isNotNull())
    return _release_with_rejects(spark, accepted, rejected, table_dir(spark, "accounts_clean", out_root))


def apply_account_updates(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes the account table brought up to date by a delivery of changed
    and new accounts, together with a quarantine table of the rejected updates
    and their reasons; returns the account table."""
    accounts = type_accounts(read_loan_accounts(spark, data_dir))
    updates = plan.classify_updates(read_account_updates(spark, data_dir))
    valid = updates.where(F.col("reason").isNull()).drop("reason")
    return _release_with_rejects(spark, plan.apply_updates(accounts, valid), updates.where(F.col("reason").isNotNull()),
                                 table_dir(spark, "accounts_updated", out_root))


def customer_segment_changes(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes all customers' segments after a delivery of account updates,
    together with a table of those that it changed; returns the changes."""
    before = type_accounts(read_loan_accounts(spark, data_dir))
    updates = plan.classify_updates(read_account_updates(spark, data_dir))
    after = plan.apply_updates(before, updates.where(F.col("reason").isNull()).drop("reason"))
    target = table_dir(spark, "customer_segments", out_root)
    with Release(spark, target) as release:
        current = release.write("segments", segments.customer_segments(plan.clean_accounts(after)))
        release.write("changes", segments.segment_changes(segments.customer_segments(plan.clean_accounts(before)), current))
    return read_released(spark, target, "changes")


def campaign_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_offers(plan.clean_accounts(read_loan_accounts(spark, data_dir)))


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.product_transitions(plan.clean_accounts(read_loan_accounts(spark, data_dir)))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.segment_conversion(plan.clean_accounts(read_loan_accounts(spark, data_dir)))


def portfolio_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.portfolio_movements(plan.clean_accounts(read_loan_accounts(spark, data_dir)))


def closure_risk(spark: SparkSession, data_dir: str, as_of: Sequence[dt.date] = RISK_DATES) -> DataFrame:
    """Per date and account open then, the chance that it closes within a year."""
    return closures.closure_risk(plan.clean_accounts(read_loan_accounts(spark, data_dir)), as_of)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.status_summary(read_loan_accounts(spark, data_dir))


def category_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.category_balances(read_loan_accounts(spark, data_dir))


def loan_vs_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.loan_vs_balance(read_loan_accounts(spark, data_dir))


def closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.closure_rates(read_loan_accounts(spark, data_dir))


def closed_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.closed_tenure(read_loan_accounts(spark, data_dir))


def segment_closure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.segment_closure_rate(read_loan_accounts(spark, data_dir))


def customer_balance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_balance_bands(read_loan_accounts(spark, data_dir))


def credit_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.credit_segment_distribution(read_loan_accounts(spark, data_dir))


def credit_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.credit_segment_counts(read_loan_accounts(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.product_mix(read_loan_accounts(spark, data_dir))


def activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.activity_segments(read_loan_accounts(spark, data_dir))


def activity_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.activity_segment_counts(read_loan_accounts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(read_loan_accounts(spark, data_dir))


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_curve(read_loan_accounts(spark, data_dir))


def cohort_active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_active_share(read_loan_accounts(spark, data_dir))


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.approx_cohort_sizes(read_loan_accounts(spark, data_dir))


def account_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_sell.account_combinations(read_loan_accounts(spark, data_dir))


def next_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_sell.next_products(read_loan_accounts(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_sell.product_affinity(read_loan_accounts(spark, data_dir))


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_sell.category_pair_affinity(read_loan_accounts(spark, data_dir))


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_sell.unique_customers(read_loan_accounts(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_sell.approx_unique_customers(read_loan_accounts(spark, data_dir))


def fewest_excellent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_sell.fewest_excellent_customers(read_loan_accounts(spark, data_dir))


# Every analytic of the portfolio report, by the name of its output table.
PORTFOLIO_REPORT = {
    "status_summary": portfolio.status_summary,
    "category_balances": portfolio.category_balances,
    "loan_vs_balance": portfolio.loan_vs_balance,
    "closure_rates": portfolio.closure_rates,
    "closed_tenure": portfolio.closed_tenure,
    "segment_closure_rate": portfolio.segment_closure_rate,
    "credit_segment_distribution": segments.credit_segment_distribution,
    "credit_segment_counts": segments.credit_segment_counts,
    "product_mix": segments.product_mix,
    "activity_segments": segments.activity_segments,
    "activity_segment_counts": segments.activity_segment_counts,
    "cohort_retention": cohorts.cohort_retention,
    "cohort_active_share": cohorts.cohort_active_share,
    "account_combinations": cross_sell.account_combinations,
    "next_products": cross_sell.next_products,
    "product_affinity": cross_sell.product_affinity,
    "category_pair_affinity": cross_sell.category_pair_affinity,
    "unique_customers": cross_sell.unique_customers,
    "fewest_excellent_customers": cross_sell.fewest_excellent_customers,
}


def account_portfolio_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Scheduled report: types the snapshot once, publishes it, computes every
    account analytic from that typed table and publishes each result as its
    own table. Returns one row per published table with its row count and
    location."""
    typed = ingest_loan_accounts(spark, data_dir, out_root)
    summaries = []
    for name, analytic in PORTFOLIO_REPORT.items():
        target = table_dir(spark, f"portfolio_report/{name}", out_root)
        path = publish_table(analytic(typed), target)
        summaries.append(spark.read.parquet(path)
                         .agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count", F.lit(path).alias("location")))
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result


INGEST_LOAN_ACCOUNTS_SQL = """
SELECT account_id, customer_id, account_category, account_status, ownership_type,
       sanctioned_amount, account_balance, fico_score, tenure_months,
       CAST(NULLIF(opening_date, '') AS DATE) AS opening_date,
       CAST(NULLIF(closed_date, '') AS DATE) AS closed_date
FROM loan_accounts
"""
