"""The production-readings cleaning pipeline.

Stages, in order (the order changes the result):

1. raw readings
2. deduplicated: one copy of each distinct row
3. valid_or_null_product: invalid product names removed, nulls kept
4. product_not_null: null product types removed (the validated readings)
5. outliers_removed: z-score outliers removed in one pass
6. location_not_null: readings without a location removed
7. imputed: null levels replaced by their product and location mean,
   computed after the removals above
8. dated: the reading time replaced by its calendar date

Deduplication happens once, before validation; rows that become equal later
(by imputation or by dropping the time of day) all stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.operators.cleaning import (
    beside_copies,
    deduplicate,
    drop_invalid,
    drop_nulls,
    group_means,
    group_stats,
    impute_group_mean,
    join_on_keys,
    to_date_column,
)
from ledgerwell.session import checkpointed
from ledgerwell.operators.outliers import (
    DEFAULT_THRESHOLD,
    bounds_from_thresholds,
    outlier_flag,
    with_thresholds,
)

# Product types a production reading may carry, matched exactly.
ALLOWED_PRODUCTS = ("Associated Natural Gas Liquids", "Crude Oil", "Natural Gas")

VALUE = "production_level"
DATE = "production_date"
GROUP_KEYS = ("product_type", "location")
PRODUCT_ONLY = ("product_type",)
OWN_GROUP = GROUP_KEYS

STAGE_NAMES = ("raw", "deduplicated", "valid_or_null_product", "product_not_null",
               "outliers_removed", "location_not_null", "imputed", "dated")


@dataclass(frozen=True)
class ProductionStages:
    """Lazy DataFrames of every stage of one cleaning run."""

    raw: DataFrame
    deduplicated: DataFrame
    valid_or_null_product: DataFrame
    product_not_null: DataFrame
    outliers_removed: DataFrame
    location_not_null: DataFrame
    imputed: DataFrame
    dated: DataFrame


def production_stages(raw: DataFrame, allowed: Sequence[str] = ALLOWED_PRODUCTS,
                      threshold: float = DEFAULT_THRESHOLD,
                      match_on: Sequence[str] = PRODUCT_ONLY,
                      materialize: bool = False) -> ProductionStages:
    """Builds every stage of the cleaning pipeline.

    ``match_on`` chooses the outlier baselines: the product alone (every
    location of the reading's product, the default) or the product and
    location (the reading's own group). After validation the product takes
    at most ``len(allowed)`` values, so per-product bounds are always
    broadcast.

    Lazily (the default) everything is one plan. With ``materialize`` the
    validated readings are deduplicated once and written to the shared
    working folder, which cuts the lineage and lets every later stage
    read them instead of deduplicating again; the per-group statistics and
    means are written too, so that the planner knows their size in bytes when
    it chooses between broadcasting them and a shuffle.
    """
    keys = list(GROUP_KEYS)
    deduplicated = deduplicate(raw)
    valid_or_null = drop_invalid(deduplicated, "product_type", allowed)
    validated = drop_nulls(valid_or_null, "product_type")
    stats = with_thresholds(group_stats(validated, VALUE, keys), threshold)
    if materialize:
        validated = checkpointed(validated)
        stats = checkpointed(with_thresholds(group_stats(validated, VALUE, keys), threshold))
    bounds = bounds_from_thresholds(stats, keys, list(match_on))
    flagged = join_on_keys(validated, bounds, list(match_on), how="left",
                           broadcast=list(match_on) == list(PRODUCT_ONLY))
    outliers_removed = flagged.where(~outlier_flag(VALUE, keys)).select(*validated.columns)
    located = drop_nulls(outliers_removed, "location")
    means = checkpointed(group_means(located, VALUE, keys)) if materialize else None
    imputed = impute_group_mean(located, VALUE, keys, means)
    dated = to_date_column(imputed, DATE)
    return ProductionStages(raw, deduplicated, valid_or_null, validated, outliers_removed,
                            located, imputed, dated)


def clean_production(raw: DataFrame, allowed: Sequence[str] = ALLOWED_PRODUCTS,
                     threshold: float = DEFAULT_THRESHOLD,
                     match_on: Sequence[str] = PRODUCT_ONLY, materialize: bool = False) -> DataFrame:
    """The cleaned, dated production readings."""
    return production_stages(raw, allowed, threshold, match_on, materialize).dated


def classify_distinct_rows(raw: DataFrame, allowed: Sequence[str] = ALLOWED_PRODUCTS,
                           threshold: float = DEFAULT_THRESHOLD,
                           match_on: Sequence[str] = PRODUCT_ONLY,
                           materialize: bool = False) -> DataFrame:
    """One row per distinct raw row with its number of copies (``_copies``)
    and the first cleaning step that removes it (``reason``, null if kept).

    With ``materialize`` the counted rows and the outlier bounds are
    checkpointed, so that later steps compute neither again.
    """
    columns = raw.columns
    keys = list(GROUP_KEYS)
    counted = beside_copies(raw).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    product = F.col("product_type")
    if materialize:
        counted = checkpointed(counted)
    stats = with_thresholds(group_stats(counted.where(product.isin(*allowed)), VALUE, keys), threshold)
    bounds = bounds_from_thresholds(stats, keys, list(match_on))
    if materialize:
        bounds = checkpointed(bounds)
    marked = join_on_keys(counted, bounds, list(match_on), how="left",
                          broadcast=list(match_on) == list(PRODUCT_ONLY))
    reason = (F.when(product.isNotNull() & ~product.isin(*allowed), F.lit("invalid_product_type"))
              .when(product.isNull(), F.lit("null_product_type"))
              .when(outlier_flag(VALUE, keys), F.lit("outlier"))
              .when(F.col("location").isNull(), F.lit("null_location")))
    return marked.select(*columns, "_copies", reason.alias("reason"))


def clean_from_classified(classified: DataFrame) -> DataFrame:
    """The cleaned, dated readings from ``classify_distinct_rows``: the kept
    distinct rows, imputed and dated."""
    located = classified.where(F.col("reason").isNull()).drop("_copies", "reason")
    means = checkpointed(group_means(located, VALUE, list(GROUP_KEYS)))
    return to_date_column(impute_group_mean(located, VALUE, list(GROUP_KEYS), means), DATE)


def rejects_from_classified(classified: DataFrame, copies_per_chunk: int = 100_000) -> DataFrame:
    """Every removed raw row occurrence with its reason, from
    ``classify_distinct_rows``.

    Surplus copies of a repeated row are 'duplicate'; each distinct row then
    gets the first step that removes it. A row repeated n times yields n - 1
    duplicate rows, written where it is read. Only rows with more than
    ``copies_per_chunk`` copies are read again: theirs are generated in chunks
    of at most that many, spread over tasks, so one heavily repeated row never
    lands in a single task. Parquet's statistics skip files without such rows.
    """
    columns = [c for c in classified.columns if c not in ("_copies", "reason")]
    copies = F.col("_copies")
    surplus = F.when(copies <= copies_per_chunk, copies - 1).otherwise(0).cast("int")
    # The first copy has the reason of its row, which is null if the row is kept.
    removed = (classified.where((copies > 1) | F.col("reason").isNotNull())
               .select(*columns, "reason", F.explode(F.sequence(F.lit(0), surplus)).alias("_i"))
               .select(*columns, F.when(F.col("_i") > 0, F.lit("duplicate")).otherwise(F.col("reason")).alias("reason"))
               .where(F.col("reason").isNotNull()))
    chunks = (classified.where(copies > copies_per_chunk)
              .select(*columns, (copies - 1).alias("_surplus"))
              .select(*columns, "_surplus",
                      F.explode(F.sequence(F.lit(0).cast("bigint"),
                                           F.floor((F.col("_surplus") - 1) / copies_per_chunk)
                                           .cast("bigint"))).alias("_chunk"))
              .repartition(*columns, "_chunk")
              .select(*columns,
                      F.least(F.lit(copies_per_chunk).cast("bigint"),
                              F.col("_surplus") - F.col("_chunk") * copies_per_chunk).alias("_n")))
    duplicates = (chunks.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_i"))
                  .select(*columns, F.lit("duplicate").alias("reason")))
    return removed.unionByName(duplicates)


def production_rejects(raw: DataFrame, allowed: Sequence[str] = ALLOWED_PRODUCTS,
                       threshold: float = DEFAULT_THRESHOLD,
                       match_on: Sequence[str] = PRODUCT_ONLY,
                       copies_per_chunk: int = 100_000) -> DataFrame:
    """Every raw row occurrence that cleaning removes, with its reason."""
    return rejects_from_classified(classify_distinct_rows(raw, allowed, threshold, match_on), copies_per_chunk)


def removed_outliers(validated: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each reading that outlier removal takes from the validated readings,
    once, with the limits it broke and its z-score at its own site.

    A product's limits are the tightest ``mean +- threshold * std_dev`` among
    its sites. ``broken_upper_limit`` and ``broken_lower_limit`` hold the limit
    the level is beyond, else null. ``own_zscore`` is null at a site without a
    positive deviation. Which readings are removed is decided as in
    ``production_stages``, so these rows and the ones kept there are all
    validated readings. Only removed readings are joined to site statistics.
    """
    keys = list(GROUP_KEYS)
    stats = checkpointed(with_thresholds(group_stats(validated, VALUE, keys), threshold))
    spread = F.when(F.col("std_dev") > 0, F.col("std_dev")) * threshold
    limits = stats.groupBy(*PRODUCT_ONLY).agg(
        F.max("_lo").alias("_lo"), F.min("_hi").alias("_hi"),
        F.min(F.col("mean") + spread).alias("_upper"), F.max(F.col("mean") - spread).alias("_lower"))
    x = F.col(VALUE)
    # One row per product, of which there are few after validation.
    removed = validated.join(F.broadcast(limits), list(PRODUCT_ONLY)).where(outlier_flag(VALUE, keys))
    scored = removed.join(stats.select(*keys, "mean", "std_dev"), keys, "left")
    return scored.select(
        *validated.columns, F.when(x >= F.col("_hi"), F.col("_upper")).alias("broken_upper_limit"),
        F.when(x <= F.col("_lo"), F.col("_lower")).alias("broken_lower_limit"),
        F.when(F.col("std_dev") > 0, (x - F.col("mean")) / F.col("std_dev")).alias("own_zscore"))


def production_cleaning_counts(raw: DataFrame, allowed: Sequence[str] = ALLOWED_PRODUCTS,
                               threshold: float = DEFAULT_THRESHOLD,
                               match_on: Sequence[str] = PRODUCT_ONLY) -> DataFrame:
    """Rows remaining after each of the eight stages, from one aggregation
    over the classified distinct rows."""
    classified = classify_distinct_rows(raw, allowed, threshold, match_on)
    reason = F.col("reason")
    kept_after = {
        "deduplicated": F.lit(True),
        "valid_or_null_product": reason.isNull() | (reason != "invalid_product_type"),
        "product_not_null": reason.isNull() | ~reason.isin("invalid_product_type", "null_product_type"),
        "outliers_removed": reason.isNull() | (reason == "null_location"),
        "location_not_null": reason.isNull(),
    }
    totals = classified.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw"),
        *[F.count_if(cond).alias(name) for name, cond in kept_after.items()])
    stack = ", ".join(f"{i + 1}, '{name}', {name if name in kept_after or name == 'raw' else 'location_not_null'}"
                      for i, name in enumerate(STAGE_NAMES))
    return (totals.selectExpr(f"stack({len(STAGE_NAMES)}, {stack}) AS (stage_order, stage, row_count)")
            .select(F.col("stage_order").cast("int"), "stage", F.col("row_count").cast("bigint")))
