"""Z-score outlier scoring, reporting and removal.

A reading is scored against baseline groups: ``zscore = (x - mean) / std_dev``
of the group, and it is an outlier when ``abs(zscore)`` exceeds the threshold
strictly. ``by`` names the group keys of the statistics and ``match_on`` the
keys a reading must share with a baseline. With ``match_on == by`` each
reading meets only its own group; with a subset (such as the product alone)
it meets every group of that product and is an outlier if any flags it.

Removal never materialises readings x baselines. In IEEE arithmetic the
computed z-score is monotone in x, so each baseline flags exactly the values
at or above one double and at or below another. Those exact thresholds are
found per group by a binary search over the ordered bit patterns of doubles
(on the statistics table, one row per group), and the baselines of a match
key reduce to one interval: flagged if ``x >= min(hi)`` or ``x <= max(lo)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwell.operators.cleaning import beside_copies, deduplicate, group_stats, join_on_keys
from ledgerwell.session import checkpointed

DEFAULT_THRESHOLD = 1.96

_SIGN = np.int64(-0x8000000000000000)


def _to_ordered(x: np.ndarray) -> np.ndarray:
    bits = x.astype(np.float64).view(np.int64)
    return np.where(bits >= 0, bits, _SIGN - bits)


def _from_ordered(k: np.ndarray) -> np.ndarray:
    bits = np.where(k >= 0, k, _SIGN - k)
    return bits.astype(np.int64).view(np.float64)


def _first_true(pred, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Smallest double in [lo, hi] where the monotone ``pred`` holds, assuming
    it holds at ``hi`` (searched in ordered-bit space, so it is exact)."""
    a, b = _to_ordered(lo), _to_ordered(hi)
    while True:
        open_ = a < b
        if not open_.any():
            return _from_ordered(b)
        # Floor of (a + b) / 2 without overflowing int64.
        mid = (a >> 1) + (b >> 1) + (a & b & 1)
        ok = pred(_from_ordered(mid))
        b = np.where(open_ & ok, mid, b)
        a = np.where(open_ & ~ok, mid + 1, a)


def exact_thresholds(mean: np.ndarray, sd: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Per group, the largest double ``lo`` with ``(lo - mean) / sd < -t`` and
    the smallest ``hi`` with ``(hi - mean) / sd > t``, evaluated exactly as
    Spark evaluates the z-score. Groups without a positive deviation get
    ``(-inf, inf)``: they flag nothing."""
    mean = np.asarray(mean, dtype=np.float64)
    sd = np.asarray(sd, dtype=np.float64)
    usable = np.isfinite(mean) & np.isfinite(sd) & (sd > 0)
    m = np.where(usable, mean, 0.0)
    s = np.where(usable, sd, 1.0)
    top = np.full_like(m, np.finfo(np.float64).max)
    def above(x):
        return ((x - m) / s) > threshold

    def below_mirrored(y):
        # z(-y) < -t, monotone increasing in y: the low side searched upward.
        return ((-y - m) / s) < -threshold

    with np.errstate(over="ignore", invalid="ignore"):
        hi_reach = above(top)
        hi = _first_true(above, m, np.where(hi_reach, top, m))
        hi = np.where(hi_reach, hi, np.inf)
        lo_reach = below_mirrored(top)
        lo = -_first_true(below_mirrored, -m, np.where(lo_reach, top, -m))
        lo = np.where(lo_reach, lo, -np.inf)
    return np.where(usable, lo, -np.inf), np.where(usable, hi, np.inf)


def with_thresholds(stats: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Adds exact flagging thresholds ``_lo`` and ``_hi`` to a statistics
    table with ``mean`` and ``std_dev`` (one small row per group)."""
    schema = T.StructType(stats.schema.fields + [
        T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType())])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            lo, hi = exact_thresholds(pdf["mean"].to_numpy(dtype=np.float64, na_value=np.nan),
                                      pdf["std_dev"].to_numpy(dtype=np.float64, na_value=np.nan),
                                      threshold)
            yield pdf.assign(_lo=lo, _hi=hi)

    return stats.mapInPandas(add, schema)


def _zscore(value: str):
    sd = F.col("std_dev")
    return F.when(sd != 0, (F.col(value) - F.col("mean")) / sd)


def zscores(df: DataFrame, value: str, by: Sequence[str], match_on: Sequence[str] | None = None,
            threshold: float = DEFAULT_THRESHOLD, baseline_of: Sequence[str] | None = None,
            broadcast_baselines: bool = False) -> DataFrame:
    """Each row scored against every baseline group it matches.

    Returns the input columns, ``baseline_<key>`` for each key in
    ``baseline_of`` (by default the keys of ``by`` not in ``match_on``),
    ``zscore`` and ``is_outlier`` (1 or 0). With ``match_on`` a strict subset
    of ``by`` the output has one row per row and matching group.

    Set ``broadcast_baselines`` when few match keys share few groups (such as
    the sites of three products). A shuffle by so few keys would leave all the
    scoring to as many tasks; with it, rows are scored where they lie.
    """
    by = list(by)
    match_on = list(match_on or by)
    baseline_of = list(baseline_of if baseline_of is not None else [k for k in by if k not in match_on])
    stats = group_stats(df, value, by)
    stats = stats.select(*match_on, *[F.col(k).alias(f"baseline_{k}") for k in baseline_of],
                         "mean", "std_dev")
    z = _zscore(value)
    return (join_on_keys(df, stats, match_on, how="inner", broadcast=broadcast_baselines)
            .select(*df.columns, *[f"baseline_{k}" for k in baseline_of],
                    z.alias("zscore"),
                    F.when(F.abs(z) > threshold, 1).otherwise(0).cast("int").alias("is_outlier")))


def bounds_from_thresholds(stats: DataFrame, by: Sequence[str], match_on: Sequence[str]) -> DataFrame:
    """Reduces per-group thresholds (``with_thresholds``) to one interval per
    match key: the tightest ``_lo`` and ``_hi`` over the matched groups."""
    by = list(by)
    match_on = list(match_on)
    if match_on == by:
        return stats.select(*by, "_lo", "_hi")
    return stats.groupBy(*match_on).agg(F.max("_lo").alias("_lo"), F.min("_hi").alias("_hi"))


def outlier_bounds(df: DataFrame, value: str, by: Sequence[str], match_on: Sequence[str] | None = None,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One interval per match key: a row is an outlier against some matched
    baseline exactly when its value is ``>= _hi`` or ``<= _lo``."""
    by = list(by)
    stats = with_thresholds(group_stats(df, value, by), threshold)
    return bounds_from_thresholds(stats, by, list(match_on or by))


def outlier_flag(value: str, by: Sequence[str]):
    """True for a row with a value and all keys outside its ``_lo``/``_hi`` bounds."""
    x = F.col(value)
    keys_present = None
    for k in by:
        part = F.col(k).isNotNull()
        keys_present = part if keys_present is None else keys_present & part
    return F.coalesce(x.isNotNull() & keys_present & ((x >= F.col("_hi")) | (x <= F.col("_lo"))), F.lit(False))


def flag_outliers(df: DataFrame, value: str, by: Sequence[str], match_on: Sequence[str] | None = None,
                  threshold: float = DEFAULT_THRESHOLD, broadcast_bounds: bool = False,
                  stats: DataFrame | None = None) -> DataFrame:
    """The input with a boolean ``_outlier`` column: true for rows with a
    value and all keys that some matched baseline flags. ``stats`` may be
    given precomputed (``group_stats`` of ``df``).

    Set ``broadcast_bounds`` when the match keys have a known small number of
    values (such as a product validated against an allowed list).
    """
    by = list(by)
    match_on = list(match_on or by)
    if stats is None:
        stats = group_stats(df, value, by)
    bounds = bounds_from_thresholds(with_thresholds(stats, threshold), by, match_on)
    joined = join_on_keys(df, bounds, match_on, how="left", broadcast=broadcast_bounds)
    return joined.select(*df.columns, outlier_flag(value, by).alias("_outlier"))


def drop_outliers(df: DataFrame, value: str, by: Sequence[str], match_on: Sequence[str] | None = None,
                  threshold: float = DEFAULT_THRESHOLD, broadcast_bounds: bool = False) -> DataFrame:
    """Removes the rows flagged against any matched baseline, in one pass with
    statistics that include the outliers. Rows with a null value or a null
    key always stay."""
    flagged = flag_outliers(df, value, by, match_on, threshold, broadcast_bounds)
    return flagged.where(~F.col("_outlier")).drop("_outlier")


def outlier_report(df: DataFrame, value: str, by: Sequence[str], match_on: Sequence[str] | None = None,
                   threshold: float = DEFAULT_THRESHOLD, baseline_of: Sequence[str] | None = None,
                   broadcast_bounds: bool = False, with_copies: DataFrame | None = None) -> DataFrame:
    """Flagged rows with the baselines they breach and their z-scores; one row
    per row and breached baseline, never for a row with a null key.

    Only the rows found by the exact interval test are scored against the
    individual baselines, so the rows x baselines product is formed for
    outliers alone. ``broadcast_bounds`` broadcasts the baselines as well.

    If ``df`` holds the distinct rows of another table, that table may be given
    as ``with_copies``. Its rows are then tested as they are read and only the
    flagged ones are deduplicated, so that ``df`` is computed for the statistics
    alone. Rows that ``df`` lacks must not match any baseline.
    """
    by = list(by)
    match_on = list(match_on or by)
    baseline_of = list(baseline_of if baseline_of is not None else [k for k in by if k not in match_on])
    # One statistics table serves both the interval test and the scores.
    group = group_stats(df, value, by)
    flagged = (flag_outliers(df if with_copies is None else with_copies, value, by, match_on, threshold,
                             broadcast_bounds, stats=group)
               .where(F.col("_outlier")).drop("_outlier"))
    if with_copies is not None:
        flagged = deduplicate(flagged, with_copies.count())
    stats = group.select(*match_on, *[F.col(k).alias(f"baseline_{k}") for k in baseline_of],
                         "mean", "std_dev")
    z = _zscore(value)
    return (join_on_keys(flagged, stats, match_on, how="inner", broadcast=broadcast_bounds)
            .select(*df.columns, *[f"baseline_{k}" for k in baseline_of], z.alias("zscore"))
            .where(F.abs(F.col("zscore")) > threshold))


def _keyed(value: str, by: Sequence[str]) -> Column:
    """True for a row with a value and all keys."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in (value, *by)])


def value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """The distinct values of each group with their number of rows (``_n``).
    Rows with a null value or a null key are left out.

    Measured values are mostly distinct, so a task that counts a whole file
    split holds nearly all of it in memory. The rows are spread evenly over more
    tasks first. Each sums up its own, so a value that a group repeats very
    often never lands in one task.
    """
    return beside_copies(df).where(_keyed(value, by)).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))


def iterative_trim(df: DataFrame, value: str, by: Sequence[str],
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Repeats own-group outlier removal until a pass removes nothing.

    Groups are independent, and a pass removes only the values beyond its
    z-score limits, so the values a group keeps are always all of its values
    between a smallest and a largest one. The rows are therefore never
    rewritten: they are written once and reduced to the distinct values of
    each group with their counts. Each pass joins those to one row per group
    still changing (its kept range, mean and deviation) and aggregates what it
    keeps into the next such row, map-side first, so that a hot group never
    lands in one task. A group is done when a pass removes nothing from it.
    Every pass writes its small table, which cuts the lineage and tells the
    planner its size. Rows with a null value or a null key always stay.
    """
    by = list(by)
    x = F.col(value)
    keyed = _keyed(value, by)
    base = checkpointed(df)
    values = checkpointed(value_counts(base, value, by))

    flagged = F.coalesce((F.col("_sd") != 0) & (F.abs((x - F.col("_mean")) / F.col("_sd")) > threshold), F.lit(False))
    n = F.when(~F.col("_flagged"), F.col("_n"))
    # Distances from the last mean keep the squares small, and so exact.
    distance = x - F.col("_mean")
    rows, total, squares = F.sum(n), F.sum(n * distance), F.sum(n * distance * distance)
    smallest, largest = F.min(F.when(~F.col("_flagged"), x)), F.max(F.when(~F.col("_flagged"), x))
    variance = F.greatest(squares - total * total / rows, F.lit(0.0)) / (rows - 1)
    summary = [
        (F.first("_mean") + total / rows).alias("_mean"),
        F.when(smallest == largest, 0.0).when(rows > 1, F.sqrt(variance)).alias("_sd"),
        smallest.alias("_min"), largest.alias("_max"), F.count_if("_flagged").alias("_removed")]

    changing = checkpointed(base.where(keyed).groupBy(*by).agg(
        F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_sd"), F.min(x).alias("_min"), F.max(x).alias("_max")))
    done, left = [], not changing.isEmpty()
    while left:
        in_range = values.join(changing, by).where(x.between(F.col("_min"), F.col("_max")))
        changed = Observation()
        passed = checkpointed(in_range.withColumn("_flagged", flagged).groupBy(*by).agg(*summary)
                              .observe(changed, F.count_if(F.col("_removed") > 0).alias("groups")))
        done.append(passed.where(F.col("_removed") == 0).select(*by, "_min", "_max"))
        changing = passed.where(F.col("_removed") > 0).drop("_removed")
        left = changed.get["groups"] > 0
    if not done:
        return base
    joined = join_on_keys(base, checkpointed(reduce(DataFrame.unionByName, done)), by, how="left")
    return joined.where(~keyed | x.between(F.col("_min"), F.col("_max"))).select(*df.columns)
