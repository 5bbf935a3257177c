"""Measurement cleaning on small hand-built tables with worked-out answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwell.operators import cleaning, outliers
from ledgerwell.plans import demand as demand_plan
from ledgerwell.plans import production as plan
from ledgerwell.sources.schemas import DEMAND_READINGS_SCHEMA, PROD_READINGS_SCHEMA

CRUDE = "Crude Oil"


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


PRODUCTION = (
    [(day(d), v, "A", CRUDE) for d, v in [(1, 10.0), (1, 10.0), (2, 11.0), (3, 12.0), (4, 13.0),
                                          (5, 14.0), (6, 100.0), (7, None)]]
    + [(day(d), v, "B", CRUDE) for d, v in [(1, 13.0), (2, 14.0), (3, 15.0)]]
    + [(day(1), None, "C", CRUDE), (day(1), 500.0, None, CRUDE), (day(1), 5.0, "A", "Water"),
       (day(1), 5.0, "A", None)]
)


@pytest.fixture(scope="module")
def production(spark):
    return spark.createDataFrame(PRODUCTION, PROD_READINGS_SCHEMA)


@pytest.fixture(scope="module")
def stages(production):
    return plan.production_stages(production)


def test_stage_row_counts(stages):
    assert cleaning.duplicate_report(stages.raw).select("duplicate_count").collect()[0][0] == 2
    assert stages.deduplicated.count() == 14
    assert stages.valid_or_null_product.count() == 13
    assert stages.product_not_null.count() == 12


def test_group_stats(stages):
    got = {r[1]: (r[2], r[3]) for r in cleaning.group_stats(stages.product_not_null, plan.VALUE,
                                                              plan.GROUP_KEYS).collect()}
    assert got["A"][0] == pytest.approx(26.666667, abs=1e-6)
    assert got["A"][1] == pytest.approx(35.953674, abs=1e-6)
    assert got["B"] == (14.0, 1.0)
    assert got["C"] == (None, None)
    assert got[None] == (500.0, None)


def test_zscores_meet_every_location_of_the_product(stages):
    scores = outliers.zscores(stages.product_not_null, plan.VALUE, plan.GROUP_KEYS,
                              match_on=plan.PRODUCT_ONLY)
    assert scores.count() == 12 * 4
    flagged = sorted((r.production_level, r.baseline_location, round(r.zscore, 6))
                     for r in scores.where("is_outlier = 1 AND location IS NOT NULL").collect())
    assert flagged == [(10.0, "B", -4.0), (11.0, "B", -3.0), (12.0, "B", -2.0),
                       (100.0, "A", 2.039662), (100.0, "B", 86.0)]
    # The reading without a location is scored too, though never reported or removed.
    assert scores.where("location IS NULL AND is_outlier = 1").count() == 2


def test_outlier_report_matches_zscores(stages):
    report = outliers.outlier_report(stages.product_not_null, plan.VALUE, plan.GROUP_KEYS,
                                     match_on=plan.PRODUCT_ONLY)
    got = sorted((r.production_level, r.baseline_location) for r in report.collect())
    assert got == [(10.0, "B"), (11.0, "B"), (12.0, "B"), (100.0, "A"), (100.0, "B")]
    own = outliers.outlier_report(stages.product_not_null, plan.VALUE, plan.GROUP_KEYS,
                                  match_on=plan.OWN_GROUP, baseline_of=["location"])
    assert [(r.production_level, r.baseline_location) for r in own.collect()] == [(100.0, "A")]


def test_outlier_report_from_rows_with_copies_is_the_same(spark):
    """Copies, invalid and missing products, missing sites and levels, and both zeros."""
    rows = PRODUCTION * 2 + [(day(d), v, "Z", CRUDE) for d, v in [(1, 0.0), (1, -0.0), (2, -0.0), (3, float("nan"))]]
    for some in (rows, rows[:-1], []):
        stages = plan.production_stages(spark.createDataFrame(some, PROD_READINGS_SCHEMA))
        reports = [outliers.outlier_report(stages.product_not_null, plan.VALUE, plan.GROUP_KEYS, match_on=plan.PRODUCT_ONLY,
                                           with_copies=raw) for raw in (None, stages.raw)]
        plain, tested_first = (sorted(map(str, report.collect())) for report in reports)
        assert plain == tested_first and bool(some) == bool(plain)


def test_removal_and_imputation_product_wide(stages):
    assert stages.outliers_removed.count() == 8
    assert cleaning.null_rows(stages.outliers_removed, "location").count() == 1
    imputed = {(r.location, r.production_date): r.production_level for r in stages.imputed.collect()}
    assert len(stages.imputed.collect()) == 7
    assert imputed[("A", day(7))] == 13.5
    assert imputed[("C", day(1))] is None


def test_removal_and_imputation_own_group(production):
    own = plan.production_stages(production, match_on=plan.OWN_GROUP)
    assert own.outliers_removed.count() == 11
    imputed = {(r.location, r.production_date): r.production_level for r in own.imputed.collect()}
    assert len(own.imputed.collect()) == 10
    assert imputed[("A", day(7))] == 12.0


def test_dated_output_keeps_rows_that_become_equal(stages):
    dated = stages.dated
    assert dict(dated.dtypes)["production_date"] == "date"
    assert dated.count() == stages.imputed.count()


def test_constant_group_flags_nothing(spark):
    rows = [(day(d), 7.0, "S", CRUDE) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, PROD_READINGS_SCHEMA)
    scores = outliers.zscores(df, plan.VALUE, plan.GROUP_KEYS)
    assert [r.zscore for r in scores.collect()] == [None, None, None]
    assert outliers.drop_outliers(df, plan.VALUE, plan.GROUP_KEYS).count() == 3


def test_invalid_and_valid_split_the_input(stages):
    invalid = cleaning.invalid_values(stages.deduplicated, "product_type", plan.ALLOWED_PRODUCTS)
    kept = cleaning.drop_invalid(stages.deduplicated, "product_type", plan.ALLOWED_PRODUCTS)
    assert invalid.count() + kept.count() == stages.deduplicated.count()
    assert invalid.intersect(kept).count() == 0


def test_rejects_and_clean_rows_add_up_to_raw(production, stages):
    rejects = plan.production_rejects(production)
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["duplicate", "invalid_product_type", "null_location", "null_product_type",
                       "outlier", "outlier", "outlier", "outlier"]
    assert rejects.count() + stages.dated.count() == production.count()


def test_cleaning_counts(production):
    got = [tuple(r) for r in plan.production_cleaning_counts(production).orderBy("stage_order").collect()]
    assert got == [(1, "raw", 15), (2, "deduplicated", 14), (3, "valid_or_null_product", 13),
                   (4, "product_not_null", 12), (5, "outliers_removed", 8), (6, "location_not_null", 7),
                   (7, "imputed", 7), (8, "dated", 7)]


def test_heavily_repeated_row_rejects_in_chunks(spark):
    rows = [(day(1), 1.0, "A", CRUDE)] * 25 + [(day(2), 2.0, "A", CRUDE)]
    df = spark.createDataFrame(rows, PROD_READINGS_SCHEMA)
    rejects = plan.production_rejects(df, copies_per_chunk=4)
    assert rejects.where(F.col("reason") == "duplicate").count() == 24


def test_each_copy_of_a_row_is_rejected_once(spark):
    """Whether the copies fit one chunk or not, and whether the row itself is kept or removed."""
    rows = ([(day(1), 1.0, "A", CRUDE)] * 4 + [(day(2), 1.0, "A", CRUDE)] * 5 + [(day(3), None, None, None)] * 9
            + [(day(4), None, None, None)] * 3 + [(day(5), 1.0, "A", CRUDE), (day(6), 1.0, "A", "Water")])
    rejects = plan.production_rejects(spark.createDataFrame(rows, PROD_READINGS_SCHEMA), copies_per_chunk=4)
    got = {(r.production_date.day, r.reason): r["count"] for r in rejects.groupBy("production_date", "reason").count().collect()}
    assert got == {(1, "duplicate"): 3, (2, "duplicate"): 4, (3, "duplicate"): 8, (3, "null_product_type"): 1,
                   (4, "duplicate"): 2, (4, "null_product_type"): 1, (6, "invalid_product_type"): 1}


def test_demand_cleaning_keeps_rows_equal_after_dating(spark):
    rows = [(dt.datetime(2024, 1, 1, 0), 5.0, "A", CRUDE), (dt.datetime(2024, 1, 1, 0), 5.0, "A", CRUDE),
            (dt.datetime(2024, 1, 1, 8), 5.0, "A", CRUDE), (dt.datetime(2024, 1, 2), None, None, "Water"),
            (dt.datetime(2024, 1, 2), None, None, "Water")]
    df = spark.createDataFrame(rows, DEMAND_READINGS_SCHEMA)
    assert cleaning.duplicate_report(df).count() == 2
    cleaned = sorted(tuple(r) for r in demand_plan.clean_demand(df).collect())
    assert cleaned == [(dt.date(2024, 1, 1), 5.0, "A", CRUDE), (dt.date(2024, 1, 1), 5.0, "A", CRUDE),
                       (dt.date(2024, 1, 2), None, None, "Water")]
