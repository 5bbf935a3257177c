"""Streaming cleaning of arriving readings.

Each distinct reading is emitted once, however late it arrives. The readings
emitted so far are kept as Parquet files, since a reading can be reloaded at any
time, and every batch is compared with those of its own period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwell.operators.cleaning import beside_copies, deduplicate


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` as an unbounded stream with a declared schema.

    ``path`` is a folder that receives new files, or a single file, which is
    streamed by watching its folder for that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def distinct_readings(batch: DataFrame, earlier: DataFrame | None, time: str) -> DataFrame:
    """Each distinct row of ``batch`` (all columns equal, nulls equal) that is
    not among the ``earlier`` ones.

    A copy has the same ``time``, so only earlier rows between the first and
    last time of the batch are read; files of other periods are skipped.
    """
    if earlier is None:
        return deduplicate(batch)
    first, last = batch.agg(F.min(time), F.max(time)).first()
    same_period = earlier.where(F.col(time).between(F.lit(first), F.lit(last)) | F.col(time).isNull())
    rows = (batch.withColumn("_earlier", F.lit(False))
            .unionByName(same_period.withColumn("_earlier", F.lit(True))))
    return (beside_copies(rows, batch.columns).groupBy(*batch.columns).agg(F.bool_or("_earlier").alias("_earlier"))
            .where(~F.col("_earlier")).drop("_earlier"))


#: Columns of a table of sufficient statistics.
MOMENTS = ("n", "mean", "m2", "low", "high")


def batch_moments(batch: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Sufficient statistics per group: the count ``n`` of non-null values,
    their ``mean`` (null without values), the sum of squared deviations ``m2`` and
    the smallest and largest value."""
    n = F.count(value)
    return (batch.groupBy(*keys)
            .agg(n.alias("n"), F.avg(value).alias("mean"),
                 F.coalesce(F.var_pop(value) * n, F.lit(0.0)).alias("m2"),
                 F.min(value).alias("low"), F.max(value).alias("high")))


def _combine(acc, x):
    n = acc["n"] + x["n"]
    delta = x["mean"] - acc["mean"]
    merged = F.struct(n.alias("n"),
                      (acc["mean"] + delta * x["n"] / n).alias("mean"),
                      (acc["m2"] + x["m2"] + delta * delta * acc["n"] * x["n"] / n).alias("m2"))
    return F.when(x["n"] == 0, acc).when(acc["n"] == 0, x).otherwise(merged)


def merge_moments(previous: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combines two tables of sufficient statistics group by group with the
    parallel-variance formula. Grouping treats null keys as equal, and each
    group folds at most one row from each side."""
    keys = list(keys)
    parts = previous.select(*keys, *MOMENTS).unionByName(batch.select(*keys, *MOMENTS))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    item = F.struct(F.col("n").cast("bigint").alias("n"),
                    F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"),
                    F.col("m2").cast("double").alias("m2"))
    folded = parts.groupBy(*keys).agg(F.aggregate(F.collect_list(item), zero, _combine).alias("_s"),
                                      F.min("low").alias("low"), F.max("high").alias("high"))
    return folded.select(*keys, F.col("_s.n").alias("n"),
                         F.when(F.col("_s.n") > 0, F.col("_s.mean")).alias("mean"),
                         F.col("_s.m2").alias("m2"), "low", "high")


def moments_to_stats(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation (null with fewer than two values).
    When all values are equal they are exactly that value and 0."""
    n, constant = F.col("n"), F.col("low") == F.col("high")
    return moments.select(*keys, F.when(constant, F.col("low")).when(n > 0, F.col("mean")).alias("mean"),
                          F.when(constant & (n > 1), 0.0).when(n > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (n - 1))).alias("std_dev"))
