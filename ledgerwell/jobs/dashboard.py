"""Jobs over production and demand readings together, which feed the
operations dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwell.jobs._paths import table_dir
from ledgerwell.jobs.demand import daily_supply_demand
from ledgerwell.plans import conformed, dashboards
from ledgerwell.plans import demand as demand_plan
from ledgerwell.plans import production as production_plan
from ledgerwell.sources import Release, read_demand_readings, read_prod_readings, read_released, released_tables


def supply_shortfall_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a site's demand exceeded its production day after day."""
    return dashboards.supply_shortfall_periods(daily_supply_demand(spark, data_dir))


def supply_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's expected monthly production and demand for the coming year."""
    return dashboards.supply_outlook(daily_supply_demand(spark, data_dir))


def conformed_readings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes all readings with one spelling per site and product, together
    with a quarantine table of those without a valid product; returns the
    conformed readings."""
    readings = conformed.all_readings(read_prod_readings(spark, data_dir), read_demand_readings(spark, data_dir))
    target = table_dir(spark, "readings_conformed", out_root)
    with Release(spark, target) as release:
        release.write("rejects", conformed.readings_without_product(readings))
        release.write("readings", conformed.conformed_readings(readings))
    return read_released(spark, target, "readings")


def dashboard_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publishes every table of the operations dashboard as one release and
    returns the name and row count of each.

    Production and demand are cleaned once; the totals and the shortfall
    periods are computed from the cleaned tables just written. Readers of the
    release keep the previous seven tables until all new ones are complete.
    """
    target = table_dir(spark, "dashboard", out_root)
    classified = production_plan.classify_distinct_rows(read_prod_readings(spark, data_dir), materialize=True)
    with Release(spark, target) as release:
        production = release.write("clean_production", production_plan.clean_from_classified(classified))
        release.write("production_rejects", production_plan.rejects_from_classified(classified))
        demand = release.write("clean_demand", demand_plan.clean_demand(read_demand_readings(spark, data_dir)))
        produced = release.write("daily_production_totals", dashboards.daily_production_totals(production))
        demanded = release.write("daily_demand_totals", dashboards.daily_demand_totals(demand))
        balance = release.write("daily_supply_demand", dashboards.daily_supply_demand(produced, demanded))
        release.write("supply_shortfall_periods", dashboards.supply_shortfall_periods(balance))
    return released_tables(spark, target).select("table_name", "row_count")
