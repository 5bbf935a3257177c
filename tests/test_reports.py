"""Values of the portfolio report, and counts of an empty table."""

import pytest

from ledgerwell.jobs import accounts
from ledgerwell.plans import production as plan
from ledgerwell.sources.schemas import PROD_READINGS_SCHEMA


@pytest.fixture(scope="module")
def report(spark, small_dir, tmp_path_factory):
    return {r.table_name: r for r in accounts.account_portfolio_report(spark, small_dir, out_root=str(tmp_path_factory.mktemp("report"))).collect()}


def test_report_publishes_every_analytic_with_its_rows(spark, small_dir, report):
    assert report.keys() == accounts.PORTFOLIO_REPORT.keys()
    for name in ("status_summary", "closure_rates", "product_mix", "unique_customers", "cohort_active_share"):
        written, expected = spark.read.parquet(report[name].location), getattr(accounts, name)(spark, small_dir)
        assert written.count() == report[name].row_count > 0
        assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty()


def test_counts_of_an_empty_table_are_zero(spark):
    counts = plan.production_cleaning_counts(spark.createDataFrame([], PROD_READINGS_SCHEMA)).collect()
    assert [(r.stage_order, r.stage, r.row_count) for r in counts] == [(i + 1, name, 0) for i, name in enumerate(plan.STAGE_NAMES)]
