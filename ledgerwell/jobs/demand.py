"""Demand-cleaning jobs over ``demand_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwell.jobs._paths import table_dir
from ledgerwell.jobs.production import production_stages
from ledgerwell.operators import cleaning
from ledgerwell.plans import dashboards
from ledgerwell.plans import demand as plan
from ledgerwell.plans.production import ALLOWED_PRODUCTS
from ledgerwell.sources import publish_table, read_demand_readings, read_published


def demand_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_report(read_demand_readings(spark, data_dir))


def demand_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate(read_demand_readings(spark, data_dir))


def demand_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.to_date_column(read_demand_readings(spark, data_dir), plan.DATE)


def clean_demand(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Deduplicates and dates the demand records and publishes the result."""
    target = table_dir(spark, "demand_readings_clean", out_root)
    publish_table(plan.clean_demand(read_demand_readings(spark, data_dir)), target)
    return read_published(spark, target)


def daily_demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.daily_demand_totals(plan.clean_demand(read_demand_readings(spark, data_dir)))


def daily_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    production = dashboards.daily_production_totals(production_stages(spark, data_dir, materialize=True).dated)
    demand = dashboards.daily_demand_totals(plan.clean_demand(read_demand_readings(spark, data_dir)))
    return dashboards.daily_supply_demand(production, demand)


def demand_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct demand records with an unknown product name or a missing
    product, site or level."""
    return dashboards.demand_validation_report(
        cleaning.deduplicate(read_demand_readings(spark, data_dir)), ALLOWED_PRODUCTS)
