"""Streaming jobs over arriving readings.

Each job reads its source as a stream, keeps progress and the readings seen so
far in a checkpoint folder and stops once all available input is processed
(``availableNow``). Started again with the same folders it resumes where it
stopped, without losing or repeating output. Every batch adds one version to
the tables it writes. A batch that is run again after a failure keeps the
versions it had already committed, so each row is written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwell.jobs._paths import stream_dir
from ledgerwell.operators.cleaning import invalid_values, to_date_column
from ledgerwell.plans import demand as demand_plan
from ledgerwell.plans import production as production_plan
from ledgerwell.plans.production import ALLOWED_PRODUCTS, GROUP_KEYS, VALUE
from ledgerwell.sources import table_path
from ledgerwell.sources.schemas import DEMAND_READINGS_SCHEMA, PROD_READINGS_SCHEMA
from ledgerwell.sources.tables import committed_batches, latest_version, new_version_id, publish_table
from ledgerwell.streaming.readings import (
    MOMENTS,
    batch_moments,
    distinct_readings,
    merge_moments,
    moments_to_stats,
    read_stream,
)


def _for_new_readings(stream: DataFrame, base: str, time: str, table: str,
                      result: Callable[[DataFrame, int], DataFrame]) -> None:
    """Adds ``result(readings, batch_id)`` to ``table`` for every batch, the
    readings being the distinct ones that no earlier batch held."""
    seen = f"{base}/checkpoint/readings"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in committed_batches(spark, table):
            return
        known = committed_batches(spark, seen)
        if batch_id not in known:
            earlier = spark.read.schema(batch.schema).parquet(*known.values()) if known else None
            known[batch_id] = publish_table(distinct_readings(batch, earlier, time), seen, new_version_id(batch_id))
        readings = spark.read.schema(batch.schema).parquet(known[batch_id])
        publish_table(result(readings, batch_id), table, new_version_id(batch_id))

    query = (stream.writeStream.foreachBatch(add_batch)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _append(stream: DataFrame, base: str, time: str,
            convert: Callable[[DataFrame], DataFrame] = lambda readings: readings) -> DataFrame:
    """Appends the converted new readings of every batch to a table and returns
    the whole table."""
    spark, output = stream.sparkSession, f"{base}/output"
    _for_new_readings(stream, base, time, output, lambda readings, _: convert(readings))
    schema = convert(spark.createDataFrame([], stream.schema)).schema
    written = committed_batches(spark, output)
    return spark.read.schema(schema).parquet(*written.values()) if written else spark.createDataFrame([], schema)


def run_production_dedup(spark: SparkSession, source: str, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams distinct production readings from ``source`` into ``base``."""
    stream = read_stream(spark, source, PROD_READINGS_SCHEMA, max_files_per_trigger)
    return _append(stream, base, production_plan.DATE)


def run_invalid_product_alerts(spark: SparkSession, source: str, base: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams one alert per distinct reading with a disallowed product type."""
    stream = read_stream(spark, source, PROD_READINGS_SCHEMA, max_files_per_trigger)
    return _append(invalid_values(stream, "product_type", ALLOWED_PRODUCTS), base, production_plan.DATE)


def run_clean_demand(spark: SparkSession, source: str, base: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams deduplicated, dated demand records."""
    stream = read_stream(spark, source, DEMAND_READINGS_SCHEMA, max_files_per_trigger)
    return _append(stream, base, demand_plan.DATE, lambda records: to_date_column(records, demand_plan.DATE))


def run_production_group_stats(spark: SparkSession, source: str, base: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps per product and site statistics of distinct validated readings.

    Every batch merges its sufficient statistics into the version published
    for the batch before it and publishes the result as the version of this
    batch, so a batch that is run again after a failure gives the same table
    instead of counting its rows twice.
    """
    keys = list(GROUP_KEYS)
    table = f"{base}/table"
    stream = read_stream(spark, source, PROD_READINGS_SCHEMA, max_files_per_trigger)

    def merged(readings: DataFrame, batch_id: int) -> DataFrame:
        moments = batch_moments(readings, VALUE, keys)
        previous = latest_version(readings.sparkSession, table, before=batch_id)
        if previous is not None:
            moments = merge_moments(readings.sparkSession.read.parquet(previous), moments, keys)
        return moments.select(*keys, *MOMENTS)

    _for_new_readings(stream.where(F.col("product_type").isin(*ALLOWED_PRODUCTS)), base, production_plan.DATE,
                      table, merged)
    current = latest_version(spark, table)
    if current is None:
        return spark.createDataFrame([], "product_type string, location string, mean double, std_dev double")
    return moments_to_stats(spark.read.parquet(current), keys)


def stream_production_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "prod_readings")
    return run_production_dedup(spark, source, stream_dir(spark, "production_dedup", source))


def stream_invalid_product_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "prod_readings")
    return run_invalid_product_alerts(spark, source, stream_dir(spark, "invalid_product_alerts", source))


def stream_clean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "demand_readings")
    return run_clean_demand(spark, source, stream_dir(spark, "clean_demand", source))


def stream_production_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "prod_readings")
    return run_production_group_stats(spark, source, stream_dir(spark, "production_group_stats", source))
