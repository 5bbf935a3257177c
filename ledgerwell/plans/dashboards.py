"""Dashboard feeds over the cleaned measurement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwell.session import checkpointed


def daily_production_totals(cleaned: DataFrame) -> DataFrame:
    """Cleaned production per day, site and product: readings (repeats
    counted) and the sum of non-null levels."""
    return (cleaned.groupBy("production_date", "location", "product_type")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("production_level").alias("total_level")))


def monthly_production_summary(cleaned: DataFrame) -> DataFrame:
    """Cleaned production per calendar month, site and product: readings
    (repeats counted), readings with a level, and the total, mean, smallest
    and largest level, for equipment-performance trend panels."""
    level = F.col("production_level")
    return (cleaned.groupBy(F.trunc("production_date", "month").alias("month"), "location", "product_type")
            .agg(F.count(F.lit(1)).alias("readings"), F.count(level).alias("readings_with_level"),
                 F.sum(level).alias("total_level"), F.avg(level).alias("mean_level"),
                 F.min(level).alias("min_level"), F.max(level).alias("max_level")))


def site_downtime(cleaned: DataFrame) -> DataFrame:
    """Per site and product of the cleaned, dated readings: the first and
    last reading day, the calendar days between them (inclusive), the days
    with at least one reading and the days without one, for the
    equipment-availability panel. Rows without a site or product are left
    out. Distinct days are counted map-side per group, so no calendar is
    generated."""
    day = F.col("production_date")
    placed = cleaned.where(F.col("location").isNotNull() & F.col("product_type").isNotNull())
    return (placed.groupBy("location", "product_type")
            .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                 F.count_distinct(day).alias("days_with_reading"))
            .withColumn("calendar_days", F.datediff("last_day", "first_day") + 1)
            .withColumn("days_without_reading", F.col("calendar_days") - F.col("days_with_reading"))
            .select("location", "product_type", "first_day", "last_day", "calendar_days",
                    "days_with_reading", "days_without_reading"))


def daily_demand_totals(cleaned: DataFrame) -> DataFrame:
    """Cleaned demand per day, site and product, nulls and invalid product
    names forming groups of their own."""
    return (cleaned.groupBy("demand_date", "location", "product_type")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("demand_level").alias("total_level")))


def demand_validation_report(deduplicated: DataFrame, allowed) -> DataFrame:
    """Distinct demand records that demand cleaning passes through but a
    dashboard cannot place: a product name outside ``allowed``, or a missing
    product, site or level, each marked by its own flag."""
    product = F.col("product_type")
    flags = [
        (product.isNotNull() & ~product.isin(*allowed)).alias("invalid_product_type"),
        product.isNull().alias("missing_product_type"),
        F.col("location").isNull().alias("missing_location"),
        F.col("demand_level").isNull().alias("missing_level"),
    ]
    flagged = deduplicated.select(*deduplicated.columns, *flags)
    return flagged.where(F.col("invalid_product_type") | F.col("missing_product_type")
                         | F.col("missing_location") | F.col("missing_level"))


def daily_supply_demand(production_daily: DataFrame, demand_daily: DataFrame) -> DataFrame:
    """Daily production against demand per site and product, keys present on
    either side; rows with a null site or product are left out.

    Both inputs are aggregates on the same keys, so the full outer join
    reuses their hash partitioning.
    """
    keys = ["day", "location", "product_type"]
    prod = (production_daily.where(F.col("location").isNotNull() & F.col("product_type").isNotNull())
            .select(F.col("production_date").alias("day"), "location", "product_type",
                    F.col("total_level").alias("production_total")))
    dem = (demand_daily.where(F.col("location").isNotNull() & F.col("product_type").isNotNull())
           .select(F.col("demand_date").alias("day"), "location", "product_type",
                   F.col("total_level").alias("demand_total")))
    return (prod.join(dem, keys, "full")
            .withColumn("net", F.col("production_total") - F.col("demand_total")))


def supply_shortfall_periods(supply_demand: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a site's demand for a product exceeded
    its production, from ``daily_supply_demand``.

    Days of one run are consecutive calendar dates; a date without a row, or
    one whose net is null or not negative, ends it. ``worst_day`` is the date
    with the largest shortfall, the earliest of equal ones. The window orders
    one row per calendar day, site and product, so no group grows with the
    number of readings.
    """
    keys = ["location", "product_type"]
    short = supply_demand.where(F.col("net") < 0)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    # Consecutive dates less their consecutive places give one date per run.
    runs = short.withColumn("_run", F.date_sub("day", place)).groupBy(*keys, "_run")
    return runs.agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("days"),
        F.sum(F.col("demand_total") - F.col("production_total")).alias("total_shortfall"),
        F.min(F.struct("net", "day"))["day"].alias("worst_day")).drop("_run")


def supply_outlook(supply_demand: DataFrame, horizon: int = 12, min_months: int = 12) -> DataFrame:
    """Expected monthly production and demand per site and product for the
    ``horizon`` months after the latest one of ``daily_supply_demand``.

    Each follows an exponential trend: a least-squares line through the
    logarithms of its monthly totals. Months without a positive total are left
    out, and with fewer than ``min_months`` others there is no trend (null).
    Sites without any trend have no rows. Forecasts cover the same months at
    every site, so a site that stopped reporting is carried forward too.
    """
    keys = ["location", "product_type"]
    # The readings are summed once; the trends and the latest month read the sums.
    monthly = checkpointed(
        supply_demand.groupBy(*keys, F.trunc("day", "month").alias("month"))
        .agg(F.sum("production_total").alias("production"), F.sum("demand_total").alias("demand")))

    def number(month):
        return F.year(month) * 12 + F.month(month)

    parts = ("production", "demand")
    fitted = []
    for part in parts:
        level = F.when(F.col(part) > 0, F.ln(part))
        line = (F.regr_slope(level, number("month")), F.regr_avgx(level, number("month")), F.regr_avgy(level, number("month")))
        enough = F.count(level) >= min_months
        fitted += [F.when(enough, value).alias(f"{part}_{name}") for name, value in zip(("slope", "x", "y"), line, strict=True)]
    trends = monthly.groupBy(*keys).agg(*fitted).where(F.col("production_y").isNotNull() | F.col("demand_y").isNotNull())
    ahead = monthly.agg(F.max("month").alias("latest")).select(
        F.explode(F.sequence(F.add_months("latest", 1), F.add_months("latest", horizon), F.expr("interval 1 month"))).alias("month"))
    expected = {part: F.exp(F.col(f"{part}_y") + F.col(f"{part}_slope") * (number("month") - F.col(f"{part}_x"))) for part in parts}
    # ``horizon`` rows on the broadcast side.
    return trends.crossJoin(F.broadcast(ahead)).select(
        *keys, "month", expected["production"].alias("expected_production"), expected["demand"].alias("expected_demand"),
        (expected["production"] - expected["demand"]).alias("expected_net"))


def site_outlier_rates(own_group_scores: DataFrame) -> DataFrame:
    """Per product and site: readings, readings with a z-score, outliers and
    the outlier share, from own-group z-scores."""
    return (own_group_scores.where(F.col("location").isNotNull())
            .groupBy("product_type", "location")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("zscore").alias("scored"),
                 F.count_if(F.col("is_outlier") == 1).alias("outliers"))
            .withColumn("outlier_share", F.col("outliers").cast("double") / F.col("readings")))


def site_data_quality(own_group_scores: DataFrame) -> DataFrame:
    """Meter health per product and site, from own-group z-scores of the
    validated readings: readings, missing, zero and negative levels,
    outliers against the site's own statistics, and the first and last
    reading time. Rows without a site form one group of their own."""
    level = F.col("production_level")
    return (own_group_scores.groupBy("product_type", "location")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(level.isNull()).alias("missing_levels"),
                 F.count_if(level == 0).alias("zero_levels"),
                 F.count_if(level < 0).alias("negative_levels"),
                 F.count_if(F.col("is_outlier") == 1).alias("outliers"),
                 F.min("production_date").alias("first_reading"),
                 F.max("production_date").alias("last_reading")))
