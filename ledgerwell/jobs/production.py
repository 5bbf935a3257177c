"""Production-cleaning jobs over ``prod_readings``.

Most jobs expose one stage of the cleaning pipeline; the whole-pipeline jobs
publish the cleaned table (and the quarantine table) as new versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwell.jobs._paths import table_dir
from ledgerwell.operators import cleaning, outliers
from ledgerwell.plans import dashboards
from ledgerwell.plans import production as plan
from ledgerwell.session import checkpointed
from ledgerwell.sources import publish_table, read_prod_readings, read_published

KEYS = list(plan.GROUP_KEYS)


def production_stages(spark: SparkSession, data_dir: str, match_on=plan.PRODUCT_ONLY,
                      materialize: bool = False) -> plan.ProductionStages:
    """The cleaning stages of the readings. Jobs that use the validated
    readings more than once ask for them to be written first."""
    return plan.production_stages(read_prod_readings(spark, data_dir), match_on=match_on,
                                  materialize=materialize)


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_stages(spark, data_dir).product_not_null


def production_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_report(read_prod_readings(spark, data_dir))


def production_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_stages(spark, data_dir).deduplicated


def production_invalid_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.invalid_values(production_stages(spark, data_dir).deduplicated, "product_type",
                                   plan.ALLOWED_PRODUCTS)


def production_drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_stages(spark, data_dir).valid_or_null_product


def production_drop_null_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validated(spark, data_dir)


def production_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.group_stats(_validated(spark, data_dir), plan.VALUE, KEYS)


def production_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validated reading scored against every location of its product."""
    return outliers.zscores(_validated(spark, data_dir), plan.VALUE, KEYS, match_on=plan.PRODUCT_ONLY,
                            broadcast_baselines=True)


def production_zscores_own_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.zscores(_validated(spark, data_dir), plan.VALUE, KEYS, match_on=plan.OWN_GROUP,
                            baseline_of=["location"])


def production_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings without a valid product match no baseline of the validated ones."""
    stages = production_stages(spark, data_dir)
    return outliers.outlier_report(stages.product_not_null, plan.VALUE, KEYS, match_on=plan.PRODUCT_ONLY,
                                   broadcast_bounds=True, with_copies=stages.raw)


def production_outliers_own_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_report(_validated(spark, data_dir), plan.VALUE, KEYS,
                                   match_on=plan.OWN_GROUP, baseline_of=["location"])


def production_drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_stages(spark, data_dir).outliers_removed


def production_drop_outliers_own_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_stages(spark, data_dir, plan.OWN_GROUP).outliers_removed


def production_null_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_rows(production_stages(spark, data_dir).outliers_removed, "location")


def production_drop_null_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_stages(spark, data_dir).location_not_null


def production_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_stages(spark, data_dir, materialize=True).imputed


def production_imputation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = cleaning.imputation_check(production_stages(spark, data_dir, materialize=True).location_not_null,
                                        plan.VALUE, KEYS)
    return checked.select("location", "product_type", plan.VALUE, "imputed_value")


def production_imputation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = cleaning.imputation_check(production_stages(spark, data_dir, materialize=True).imputed,
                                        plan.VALUE, KEYS)
    return checked.select("location", "product_type", plan.VALUE, "imputed_value")


def production_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.to_date_column(read_prod_readings(spark, data_dir), plan.DATE)


def _publish_clean(spark: SparkSession, data_dir: str, name: str, match_on, out_root: str | None) -> DataFrame:
    target = table_dir(spark, name, out_root)
    publish_table(production_stages(spark, data_dir, match_on, materialize=True).dated, target)
    return read_published(spark, target)


def clean_production(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Runs the whole cleaning pipeline (outliers judged against every
    location of the product) and publishes the cleaned table."""
    return _publish_clean(spark, data_dir, "prod_readings_clean", plan.PRODUCT_ONLY, out_root)


def clean_production_own_group(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The cleaning pipeline with outliers judged against their own product
    and location group; publishes its own cleaned table."""
    return _publish_clean(spark, data_dir, "prod_readings_clean_own_group", plan.OWN_GROUP, out_root)


def production_rejects(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes the cleaned table and the quarantine table of removed rows
    with their reasons in one run; returns the quarantine table. Both come
    from one checkpointed classification of the distinct raw rows."""
    classified = plan.classify_distinct_rows(read_prod_readings(spark, data_dir), materialize=True)
    publish_table(plan.clean_from_classified(classified), table_dir(spark, "prod_readings_clean", out_root))
    target = table_dir(spark, "prod_readings_rejects", out_root)
    publish_table(plan.rejects_from_classified(classified), target)
    return read_published(spark, target)


def production_removed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings removed as outliers, each once, with the limit it broke."""
    return plan.removed_outliers(checkpointed(_validated(spark, data_dir)))


def production_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.production_cleaning_counts(read_prod_readings(spark, data_dir))


def site_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.site_outlier_rates(production_zscores_own_group(spark, data_dir))


def site_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter-health counts per product and site over the validated readings."""
    return dashboards.site_data_quality(production_zscores_own_group(spark, data_dir))


def daily_production_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.daily_production_totals(production_stages(spark, data_dir, materialize=True).dated)


def monthly_production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.monthly_production_summary(production_stages(spark, data_dir, materialize=True).dated)


def site_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.site_downtime(production_stages(spark, data_dir, materialize=True).dated)


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iterative_trim(_validated(spark, data_dir), plan.VALUE, KEYS)
