"""Every query with reference SQL gives the same rows on Spark as the SQL on
DuckDB, over the smallest scale and over the table copy with nulls, repeated
rows and repeated keys."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from ledgerwell.jobs import accounts, dashboard, demand, production
from ledgerwell.jobs import demand_sql as dsql
from ledgerwell.jobs import production_sql as psql
from ledgerwell.operators import campaigns, cohorts, cross_sell, portfolio, segments
from ledgerwell.plans import accounts as account_plan

CASES = {
    "ingest_loan_accounts": (accounts.ingest_loan_accounts, accounts.INGEST_LOAN_ACCOUNTS_SQL),
    "status_summary": (accounts.status_summary, portfolio.STATUS_SUMMARY_SQL),
    "category_balances": (accounts.category_balances, portfolio.CATEGORY_BALANCES_SQL),
    "loan_vs_balance": (accounts.loan_vs_balance, portfolio.LOAN_VS_BALANCE_SQL),
    "closure_rates": (accounts.closure_rates, portfolio.CLOSURE_RATES_SQL),
    "credit_segment_distribution": (accounts.credit_segment_distribution,
                                    segments.CREDIT_SEGMENT_DISTRIBUTION_SQL),
    "customer_balance_bands": (accounts.customer_balance_bands, segments.CUSTOMER_BALANCE_BANDS_SQL),
    "product_mix": (accounts.product_mix, segments.PRODUCT_MIX_SQL),
    "activity_segments": (accounts.activity_segments, segments.ACTIVITY_SEGMENTS_SQL),
    "activity_segment_counts": (accounts.activity_segment_counts, segments.ACTIVITY_SEGMENT_COUNTS_SQL),
    "cohort_retention": (accounts.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "cohort_retention_curve": (accounts.cohort_retention_curve, cohorts.COHORT_RETENTION_CURVE_SQL),
    "account_combinations": (accounts.account_combinations, cross_sell.ACCOUNT_COMBINATIONS_SQL),
    "next_products": (accounts.next_products, cross_sell.NEXT_PRODUCTS_SQL),
    "product_affinity": (accounts.product_affinity, cross_sell.PRODUCT_AFFINITY_SQL),
    "cohort_active_share": (accounts.cohort_active_share, cohorts.COHORT_ACTIVE_SHARE_SQL),
    "credit_segment_counts": (accounts.credit_segment_counts, segments.CREDIT_SEGMENT_COUNTS_SQL),
    "closed_tenure": (accounts.closed_tenure, portfolio.CLOSED_TENURE_SQL),
    "unique_customers": (accounts.unique_customers, cross_sell.UNIQUE_CUSTOMERS_SQL),
    "fewest_excellent_customers": (accounts.fewest_excellent_customers,
                                   cross_sell.FEWEST_EXCELLENT_CUSTOMERS_SQL),
    "segment_closure_rate": (accounts.segment_closure_rate, portfolio.SEGMENT_CLOSURE_RATE_SQL),
    "category_pair_affinity": (accounts.category_pair_affinity, cross_sell.CATEGORY_PAIR_AFFINITY_SQL),
    "clean_accounts": (accounts.clean_accounts, account_plan.CLEAN_ACCOUNTS_SQL),
    "apply_account_updates": (accounts.apply_account_updates, account_plan.APPLY_ACCOUNT_UPDATES_SQL),
    "campaign_offers": (accounts.campaign_offers, campaigns.CAMPAIGN_OFFERS_SQL),
    "product_transitions": (accounts.product_transitions, campaigns.PRODUCT_TRANSITIONS_SQL),
    "customer_segment_changes": (accounts.customer_segment_changes, account_plan.CUSTOMER_SEGMENT_CHANGES_SQL),
    "segment_conversion": (accounts.segment_conversion, campaigns.SEGMENT_CONVERSION_SQL),
    "portfolio_movements": (accounts.portfolio_movements, campaigns.PORTFOLIO_MOVEMENTS_SQL),
    "production_removed_outliers": (production.production_removed_outliers, psql.PRODUCTION_REMOVED_OUTLIERS_SQL),
    "supply_shortfall_periods": (dashboard.supply_shortfall_periods, dsql.SUPPLY_SHORTFALL_PERIODS_SQL),
    "supply_outlook": (dashboard.supply_outlook, dsql.SUPPLY_OUTLOOK_SQL),
    "conformed_readings": (dashboard.conformed_readings, dsql.CONFORMED_READINGS_SQL),
    "production_duplicates": (production.production_duplicates, psql.PRODUCTION_DUPLICATES_SQL),
    "production_dedup": (production.production_dedup, psql.PRODUCTION_DEDUP_SQL),
    "production_invalid_types": (production.production_invalid_types, psql.PRODUCTION_INVALID_TYPES_SQL),
    "production_drop_invalid": (production.production_drop_invalid, psql.PRODUCTION_DROP_INVALID_SQL),
    "production_drop_null_types": (production.production_drop_null_types,
                                   psql.PRODUCTION_DROP_NULL_TYPES_SQL),
    "production_group_stats": (production.production_group_stats, psql.PRODUCTION_GROUP_STATS_SQL),
    "production_zscores": (production.production_zscores, psql.PRODUCTION_ZSCORES_SQL),
    "production_zscores_own_group": (production.production_zscores_own_group,
                                     psql.PRODUCTION_ZSCORES_OWN_GROUP_SQL),
    "production_outliers": (production.production_outliers, psql.PRODUCTION_OUTLIERS_SQL),
    "production_outliers_own_group": (production.production_outliers_own_group,
                                      psql.PRODUCTION_OUTLIERS_OWN_GROUP_SQL),
    "production_drop_outliers": (production.production_drop_outliers, psql.PRODUCTION_DROP_OUTLIERS_SQL),
    "production_drop_outliers_own_group": (production.production_drop_outliers_own_group,
                                           psql.PRODUCTION_DROP_OUTLIERS_OWN_GROUP_SQL),
    "production_null_locations": (production.production_null_locations, psql.PRODUCTION_NULL_LOCATIONS_SQL),
    "production_drop_null_locations": (production.production_drop_null_locations,
                                       psql.PRODUCTION_DROP_NULL_LOCATIONS_SQL),
    "production_impute": (production.production_impute, psql.PRODUCTION_IMPUTE_SQL),
    "production_imputation_preview": (production.production_imputation_preview,
                                      psql.PRODUCTION_IMPUTATION_PREVIEW_SQL),
    "production_imputation_check": (production.production_imputation_check,
                                    psql.PRODUCTION_IMPUTATION_CHECK_SQL),
    "production_to_date": (production.production_to_date, psql.PRODUCTION_TO_DATE_SQL),
    "clean_production": (production.clean_production, psql.CLEAN_PRODUCTION_SQL),
    "clean_production_own_group": (production.clean_production_own_group,
                                   psql.CLEAN_PRODUCTION_OWN_GROUP_SQL),
    "production_rejects": (production.production_rejects, psql.PRODUCTION_REJECTS_SQL),
    "production_cleaning_counts": (production.production_cleaning_counts,
                                   psql.PRODUCTION_CLEANING_COUNTS_SQL),
    "site_outlier_rates": (production.site_outlier_rates, psql.SITE_OUTLIER_RATES_SQL),
    "site_data_quality": (production.site_data_quality, psql.SITE_DATA_QUALITY_SQL),
    "daily_production_totals": (production.daily_production_totals, psql.DAILY_PRODUCTION_TOTALS_SQL),
    "monthly_production_summary": (production.monthly_production_summary,
                                   psql.MONTHLY_PRODUCTION_SUMMARY_SQL),
    "site_downtime": (production.site_downtime, psql.SITE_DOWNTIME_SQL),
    "demand_duplicates": (demand.demand_duplicates, dsql.DEMAND_DUPLICATES_SQL),
    "demand_dedup": (demand.demand_dedup, dsql.DEMAND_DEDUP_SQL),
    "demand_to_date": (demand.demand_to_date, dsql.DEMAND_TO_DATE_SQL),
    "clean_demand": (demand.clean_demand, dsql.CLEAN_DEMAND_SQL),
    "daily_demand_totals": (demand.daily_demand_totals, dsql.DAILY_DEMAND_TOTALS_SQL),
    "daily_supply_demand": (demand.daily_supply_demand, dsql.DAILY_SUPPLY_DEMAND_SQL),
    "demand_validation_report": (demand.demand_validation_report, dsql.DEMAND_VALIDATION_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}"))
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _shape(row):
    return tuple("#" if isinstance(x, float) else repr(x) for x in row)


def _pairing_key(row):
    # Rows differing only in float bits pair up by their other values first.
    return (_shape(row), tuple(repr(x) for x in row if not isinstance(x, float)), repr(row))


def bags_match(got, want) -> bool:
    """Equal as multisets, floats compared with a small tolerance."""
    extra = sorted((got - want).elements(), key=_pairing_key)
    missing = sorted((want - got).elements(), key=_pairing_key)
    return len(extra) == len(missing) and all(_close(a, b) for a, b in zip(extra, missing))


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("loan_accounts", "account_updates", "prod_readings", "demand_readings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _check(spark, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, data_dir)
    res = _duck(data_dir).execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert bags_match(_bag(df.collect()), _bag(res.fetchall()))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, small_dir, name):
    _check(spark, small_dir, name)


ODD_CASES = ["customer_segment_changes", "segment_conversion", "portfolio_movements", "clean_accounts", "apply_account_updates", "campaign_offers", "product_transitions",
             "production_removed_outliers", "supply_shortfall_periods", "supply_outlook", "conformed_readings",
             "status_summary", "category_balances", "closure_rates", "product_mix", "cohort_retention",
             "account_combinations", "next_products", "category_pair_affinity", "production_duplicates",
             "production_drop_outliers", "production_outliers", "clean_production", "production_rejects",
             "production_cleaning_counts", "clean_demand", "daily_supply_demand", "cohort_retention_curve",
             "monthly_production_summary", "demand_validation_report", "site_downtime"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize(("job", "sql"), [
    (accounts.approx_cohort_sizes, cohorts.EXACT_COHORT_SIZES_SQL),
    (accounts.approx_unique_customers, """
        SELECT account_category, COUNT(DISTINCT customer_id) FROM loan_accounts
        WHERE account_category IN (SELECT unnest(?)) GROUP BY 1"""),
])
def test_approximate_counts_are_near_exact_ones(spark, small_dir, job, sql):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW loan_accounts AS SELECT * FROM '{small_dir}/loan_accounts.parquet'")
    values = [list(cross_sell.UNIQUE_CUSTOMER_CATEGORIES)] if "?" in sql else []
    exact = {row[:-1]: row[-1] for row in connection.execute(sql, values).fetchall()}
    found = {tuple(row)[:-1]: row[-1] for row in job(spark, small_dir).collect()}
    assert exact and found.keys() == exact.keys()
    assert all(found[key] == pytest.approx(count, rel=0.05, abs=1) for key, count in exact.items())
