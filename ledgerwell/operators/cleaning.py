"""Generic cleaning steps for measurement tables.

Each step takes column names, so it works on any table: duplicate reports and
removal, allowed-value validation, required columns, group statistics,
group-mean imputation and timestamp-to-date conversion. Rows are equal when
all columns are equal, a null matching a null; text compares exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys_equal(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for key in keys:
        part = left[key].eqNullSafe(right[f"{prefix}{key}"])
        cond = part if cond is None else cond & part
    return cond


def join_on_keys(df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left",
                 broadcast: bool = False) -> DataFrame:
    """Join ``table`` to ``df`` on ``keys``, a null key matching a null key.

    The key columns of ``table`` are dropped from the result. Null-safe
    equality is still an equi-join, so Spark hashes or broadcasts it as usual.
    """
    prefix = "_k_"
    renamed = table.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys],
                           *[c for c in table.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    joined = df.join(renamed, _keys_equal(df, renamed, keys, prefix), how)
    return joined.drop(*[f"{prefix}{k}" for k in keys])


def beside_copies(df: DataFrame, keys: Sequence[str] | None = None, rows: int | None = None) -> DataFrame:
    """``df`` with rows of equal ``keys`` (all columns by default) in one partition.

    Grouping mostly distinct rows keeps nearly every row in memory. Done where
    the rows are read, that takes as much as a whole file split holds, and
    hardly any row is combined. Grouped after this, a task holds half a million
    distinct rows, in tables of more than 100 million rows up to 5 million;
    copies of one row take the memory of one. Rows are counted first, which
    Parquet files answer from their footers. ``rows`` gives at least their number
    where counting would compute them, as after a filter or join.
    """
    rows = df.count() if rows is None else rows
    # Up to 200 partitions, a shuffle writes each row straight to its partition's
    # file; with more, it collects the rows of a split in memory to sort them.
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, min(200, rows // 500_000), rows // 5_000_000)
    return df.repartition(partitions, *(keys or df.columns))


def duplicate_report(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Each key tuple occurring more than once, with ``duplicate_count``.
    Keys default to all columns."""
    keys = list(keys or df.columns)
    return (beside_copies(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def deduplicate(df: DataFrame, rows: int | None = None) -> DataFrame:
    """One copy of each distinct row (a hash aggregate on all columns).
    ``rows`` is as for ``beside_copies``."""
    return beside_copies(df, rows=rows).dropDuplicates()


def invalid_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is not null and not one of ``allowed``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*allowed))


def drop_invalid(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Removes the rows ``invalid_values`` reports; nulls stay."""
    c = F.col(column)
    return df.where(c.isNull() | c.isin(*allowed))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def drop_nulls(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is not null."""
    return df.where(F.col(column).isNotNull())


def group_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation of ``value`` per group; a null key
    forms its own group. Both are null without values; the deviation is null
    with one value and 0 when all values are equal."""
    return (df.groupBy(*by)
            .agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("std_dev")))


def group_means(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Mean of the non-null values of ``value`` per group."""
    return df.groupBy(*by).agg(F.avg(value).alias("_group_mean"))


def impute_group_mean(df: DataFrame, value: str, by: Sequence[str], means: DataFrame | None = None) -> DataFrame:
    """Replaces a null ``value`` with the mean of its group's non-null values.

    One output row per input row. The value stays null when the group has no
    values or a key is null. Only the rows with a null value are joined to
    the means (one row per group); all other rows pass through without a
    shuffle. ``means`` may be given precomputed (``group_means``). Written
    ones let the planner broadcast them if they are small and split large
    groups of missing values over tasks if not.
    """
    columns = df.columns
    means = means if means is not None else group_means(df, value, by)
    present = df.where(F.col(value).isNotNull())
    missing = (df.where(F.col(value).isNull()).join(means, list(by), "left")
               .select(*[F.col("_group_mean").alias(value) if c == value else F.col(c) for c in columns]))
    return present.unionByName(missing)


def imputation_check(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """The keys, the stored value and ``imputed_value`` (the value, or its
    group mean when null) side by side, one row per input row."""
    joined = df.join(group_means(df, value, by), list(by), "left")
    return joined.select(*by, value,
                         F.coalesce(F.col(value), F.col("_group_mean")).alias("imputed_value"))


def to_date_column(df: DataFrame, column: str, fmt: str | None = None) -> DataFrame:
    """Replaces a timestamp (or text) column by its calendar date, dropping
    the time of day without any time-zone shift; malformed text fails."""
    c = F.col(column)
    converted = F.to_date(c, fmt) if fmt else F.to_date(c)
    return df.withColumn(column, converted)
