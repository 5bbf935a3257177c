"""Physical-plan checks: pushdown, no Python row UDFs, no Cartesian products,
and no full-table shuffle after the deduplication checkpoint."""

import pytest

from ledgerwell.jobs import accounts, production
from ledgerwell.operators.outliers import value_counts
from ledgerwell.plans import production as plan
from ledgerwell.sources import read_prod_readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ACCOUNT_JOBS = ["status_summary", "category_balances", "loan_vs_balance", "closure_rates", "closed_tenure",
                "segment_closure_rate", "credit_segment_distribution", "credit_segment_counts", "product_mix",
                "activity_segments", "activity_segment_counts", "cohort_retention", "cohort_active_share",
                "account_combinations", "next_products", "product_affinity", "category_pair_affinity",
                "unique_customers", "fewest_excellent_customers"]


@pytest.mark.parametrize("name", ACCOUNT_JOBS)
def test_account_plans_stay_in_the_jvm(spark, small_dir, name):
    text = _plan(getattr(accounts, name)(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_category_filter_reaches_the_scan(spark, small_dir):
    text = _plan(accounts.product_affinity(spark, small_dir))
    assert "PushedFilters: [In(account_category" in text
    assert "ReadSchema: struct<customer_id:bigint,account_category:string>" in text


def test_cleaning_after_checkpoint_has_no_full_shuffle(spark, small_dir):
    stages = plan.production_stages(read_prod_readings(spark, small_dir), materialize=True)
    text = _plan(stages.dated)
    assert "prod_readings" not in text
    # Only the small statistics aggregates are shuffled; no exchange keys on the reading time.
    assert "hashpartitioning(production_date" not in text
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ["production_impute", "production_imputation_preview", "production_imputation_check",
                                  "daily_production_totals", "monthly_production_summary", "site_downtime"])
def test_readings_are_deduplicated_once(spark, small_dir, name):
    """The deduplicated readings come from files, not from a second pass over the source."""
    text = _plan(getattr(production, name)(spark, small_dir))
    assert "prod_readings" not in text and "/intermediate/" in text


def test_scores_against_all_sites_are_not_left_to_one_task_per_product(spark, small_dir):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _plan(production.production_zscores(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "BroadcastHashJoin" in text and "hashpartitioning(coalesce(product_type" not in text


@pytest.mark.parametrize("name", ["production_dedup", "production_drop_invalid", "production_drop_null_types",
                                  "production_duplicates"])
def test_readings_are_not_grouped_before_they_lie_beside_their_copies(spark, small_dir, name):
    """Grouping them where they are read would hold whole file splits in memory."""
    text = _plan(getattr(production, name)(spark, small_dir))
    assert "HashAggregate" not in text.split("Exchange hashpartitioning(production_date")[1]


def test_copies_are_counted_where_they_lie_together(spark, small_dir):
    text = _plan(plan.classify_distinct_rows(read_prod_readings(spark, small_dir)))
    assert "HashAggregate" not in text.split("Exchange hashpartitioning(production_date")[1].split("FileScan")[0]


def test_only_flagged_readings_are_deduplicated_for_the_report(spark, small_dir):
    """All readings are deduplicated for the site statistics alone."""
    text = _plan(production.production_outliers(spark, small_dir))
    report = text.split("Exchange hashpartitioning(production_date")[1]
    assert "_hi" in report.split("FileScan")[0]


def test_outlier_bounds_are_computed_once(spark, small_dir):
    """Every table made from the classified rows joins the written bounds."""
    text = _plan(plan.classify_distinct_rows(read_prod_readings(spark, small_dir), materialize=True))
    assert "BroadcastHashJoin" in text and "Aggregate" not in text


def test_rejects_take_one_pass_over_the_counted_rows(spark, small_dir):
    """A second read takes only rows with very many copies, which file statistics skip where there are none."""
    classified = plan.classify_distinct_rows(read_prod_readings(spark, small_dir), materialize=True)
    scans = [line for line in _plan(plan.rejects_from_classified(classified)).split("\n")
             if "FileScan parquet [production_date" in line]
    assert len(scans) == 2 and sum("GreaterThan(_copies,100000)" in scan for scan in scans) == 1


def test_levels_are_counted_after_readings_are_spread_over_tasks(spark, small_dir):
    """Counting them where they are read would hold whole file splits in memory."""
    text = _plan(value_counts(read_prod_readings(spark, small_dir), plan.VALUE, plan.GROUP_KEYS))
    spread = text.split("Exchange hashpartitioning(production_date")
    assert "HashAggregate" in spread[0].split("Exchange hashpartitioning(product_type")[1]
    assert "HashAggregate" not in spread[1]
