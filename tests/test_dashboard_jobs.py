"""Dashboard tables: releases, shortfall periods, spellings and removed outliers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerwell.jobs import dashboard, demand, production
from ledgerwell.plans import conformed, dashboards
from ledgerwell.sources import Release, read_demand_readings, read_prod_readings, read_released, released_tables

TABLES = {
    "clean_production": production.clean_production, "production_rejects": production.production_rejects,
    "clean_demand": demand.clean_demand, "daily_production_totals": production.daily_production_totals,
    "daily_demand_totals": demand.daily_demand_totals, "daily_supply_demand": demand.daily_supply_demand,
    "supply_shortfall_periods": dashboard.supply_shortfall_periods,
}


def _rounded(df):
    doubles = [c for c, kind in df.dtypes if kind == "double"]
    return df.withColumns({c: F.round(c, 4) for c in doubles})


def test_refresh_writes_what_each_job_returns(spark, odd_dir, scratch_dir):
    counts = {r.table_name: r.row_count for r in dashboard.dashboard_refresh(spark, odd_dir, out_root=scratch_dir).collect()}
    assert counts.keys() == TABLES.keys()
    raw = spark.read.parquet(os.path.join(odd_dir, "prod_readings.parquet")).count()
    assert counts["clean_production"] + counts["production_rejects"] == raw
    for name, job in TABLES.items():
        written, expected = (_rounded(df) for df in (
            read_released(spark, f"{scratch_dir}/tables/dashboard", name), job(spark, odd_dir)))
        assert written.columns == expected.columns and written.count() == counts[name]
        assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty()


def test_a_run_stopped_half_way_leaves_every_old_table(spark, scratch_dir):
    tables = "abcdefg"
    with Release(spark, scratch_dir) as release:
        for name in tables:
            release.write(name, spark.range(1))
    # A made-up failure in the fourth table, then a run that just stops there.
    with pytest.raises(ValueError), Release(spark, scratch_dir) as release:
        for name in tables[:3]:
            release.write(name, spark.range(2))
        raise ValueError("made-up failure")
    stopped = Release(spark, scratch_dir)
    for name in tables[:3]:
        stopped.write(name, spark.range(3))
    assert {r.table_name: r.row_count for r in released_tables(spark, scratch_dir).collect()} == dict.fromkeys(tables, 1)
    assert all(read_released(spark, scratch_dir, name).count() == 1 for name in tables)


def test_shortfall_periods_cross_years_and_end_at_gaps(spark):
    def day(text, net, site="A"):
        return dt.date.fromisoformat(text), site, "Crude Oil", 10.0, None if net is None else 10.0 - net, net

    rows = dashboards.supply_shortfall_periods(spark.createDataFrame([
        day("2020-12-30", -1.0), day("2020-12-31", -5.0), day("2021-01-01", -5.0), day("2021-01-02", 0.0),
        day("2021-01-03", -1.0), day("2021-01-05", -2.0), day("2021-01-06", None), day("2021-01-07", -3.0),
        day("2021-01-01", -1.0, "a"),
    ], "day date, location string, product_type string, production_total double, demand_total double, net double"))
    assert [(r.location, str(r.start_day), str(r.end_day), r.days, r.total_shortfall, str(r.worst_day))
            for r in rows.orderBy("location", "start_day").collect()] == [
        ("A", "2020-12-30", "2021-01-01", 3, 11.0, "2020-12-31"), ("A", "2021-01-03", "2021-01-03", 1, 1.0, "2021-01-03"),
        ("A", "2021-01-05", "2021-01-05", 1, 2.0, "2021-01-05"), ("A", "2021-01-07", "2021-01-07", 1, 3.0, "2021-01-07"),
        ("a", "2021-01-01", "2021-01-01", 1, 1.0, "2021-01-01")]


def test_one_spelling_wins_per_site(spark):
    when = dt.datetime(2020, 1, 1)
    readings = spark.createDataFrame([
        ("production", when, 1.0, "North Pad", "Crude Oil"), ("production", when, 1.0, "north pad  ", "crude oil "),
        ("demand", when, 1.0, "north pad  ", "Water"), ("demand", when, 2.0, "B", "Natural Gas"),
        ("demand", when, 3.0, "b", "NATURAL GAS"), ("demand", when, 4.0, " b", "Natural Gas"),
        ("demand", when, None, None, "Natural Gas"), ("demand", when, None, None, "Natural Gas "),
        ("demand", when, 5.0, "B", None),
    ], "kind string, reading_time timestamp_ntz, level double, location string, product_type string")
    # Two rows each for "north pad  " and "B", one for their other spellings.
    rows = conformed.conformed_readings(readings).collect()
    assert sorted((r.kind, r.level or 0, r.location or "", r.product_type) for r in rows) == [
        ("demand", 0, "", "Natural Gas"), ("demand", 2.0, "B", "Natural Gas"), ("demand", 3.0, "B", "Natural Gas"),
        ("demand", 4.0, " b", "Natural Gas"), ("production", 1.0, "north pad  ", "Crude Oil")]
    assert sorted(r.reason for r in conformed.readings_without_product(readings).collect()) == ["missing_product", "unknown_product"]


def test_conformed_readings_are_not_grouped_before_they_lie_beside_their_copies(spark, small_dir):
    """Grouping them where they are read or joined would hold whole file splits in memory."""
    readings = conformed.all_readings(read_prod_readings(spark, small_dir), read_demand_readings(spark, small_dir))
    plan = conformed.conformed_readings(readings)._jdf.queryExecution().executedPlan().toString()
    grouped, joined = plan.split("Exchange hashpartitioning(kind")
    assert "HashAggregate" in grouped and "HashAggregate" not in joined.split("Join")[0]


def test_readings_are_not_shuffled_to_join_their_spellings(spark, small_dir):
    readings = conformed.all_readings(read_prod_readings(spark, small_dir), read_demand_readings(spark, small_dir))
    plan = conformed.conformed_readings(readings)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_conformed_readings_of_empty_and_repeated_rows(spark):
    """Copies count as votes but are returned once, missing values and both zeros included."""
    when, schema = dt.datetime(2020, 1, 1), "kind string, reading_time timestamp_ntz, level double, location string, product_type string"
    rows = [("demand", when, None, None, "crude oil"), ("demand", when, 0.0, "b", "Crude Oil"), ("demand", when, -0.0, "B", "Crude Oil "),
            ("demand", when, 1.0, "b", None)]
    got = conformed.conformed_readings(spark.createDataFrame(rows * 3, schema)).collect()
    assert sorted((r.level is None, r.location or "", r.product_type) for r in got) == [(False, "b", "Crude Oil"), (True, "", "Crude Oil")]
    assert conformed.conformed_readings(spark.createDataFrame([], schema)).isEmpty()


def test_sites_of_conformed_readings_match_no_other(spark, odd_dir, scratch_dir):
    sites = dashboard.conformed_readings(spark, odd_dir, out_root=scratch_dir).select("location").distinct().dropna()
    assert sites.count() == sites.select(conformed.match_key("location")).distinct().count() > 1


def test_removed_and_kept_readings_are_all_validated_ones(spark, small_dir):
    removed = production.production_removed_outliers(spark, small_dir)
    kept = production.production_drop_outliers(spark, small_dir)
    validated = production.production_drop_null_types(spark, small_dir)
    both = removed.select(*validated.columns).unionByName(kept)
    assert removed.count() > 0 and both.exceptAll(validated).isEmpty() and validated.exceptAll(both).isEmpty()
    assert removed.where("broken_upper_limit is null and broken_lower_limit is null").isEmpty()
