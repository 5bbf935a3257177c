"""One table of all readings with one spelling per site and product.

Two texts name the same site or product when they are equal ignoring case and
trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwell.operators.cleaning import deduplicate
from ledgerwell.plans.production import ALLOWED_PRODUCTS
from ledgerwell.session import checkpointed


def match_key(text: Column | str) -> Column:
    """What matching texts have in common."""
    return F.lower(F.rtrim(F.col(text) if isinstance(text, str) else text))


def all_readings(production: DataFrame, demand: DataFrame) -> DataFrame:
    """Production and demand readings under common column names, with their ``kind``."""
    def named(df: DataFrame, kind: str, prefix: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(f"{prefix}_date").alias("reading_time"),
                         F.col(f"{prefix}_level").alias("level"), "location", "product_type")

    return named(production, "production", "production").unionByName(named(demand, "demand", "demand"))


def respelled(readings: DataFrame, column: str) -> DataFrame:
    """The texts of ``column`` to replace and the ``_spelling`` to replace
    them by: of matching texts the most frequent one, the smallest by code
    point of equally frequent ones.

    Only texts that lose the vote are returned, so the table stays small
    however many sites there are. Votes are combined map-side.
    """
    votes = readings.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_votes"))
    winners = (votes.groupBy(match_key(column).alias("_key"))
               .agg(F.min(F.struct((-F.col("_votes")).alias("rank"), F.col(column).alias("text")))["text"].alias("_spelling"),
                    F.collect_set(column).alias("_texts")))
    return (winners.where(F.size("_texts") > 1).select(F.explode("_texts").alias(column), "_spelling")
            .where(F.col(column) != F.col("_spelling")))


def classify_readings(readings: DataFrame, allowed=ALLOWED_PRODUCTS) -> DataFrame:
    """All rows with the official product name as ``_product``, null where the
    product is missing or unknown."""
    names = F.create_map(*[F.lit(part) for name in allowed for part in (name.lower(), name)])
    return readings.withColumn("_product", F.try_element_at(names, match_key("product_type")))


def conformed_readings(readings: DataFrame, allowed=ALLOWED_PRODUCTS) -> DataFrame:
    """Distinct readings of known products with one spelling per site.

    Spellings are voted on by all rows, repeats and unknown products
    included. Times and levels are unchanged and a missing site stays null.
    The spellings are written first, so that the planner knows their size and
    need not shuffle all readings by site to join a few texts.
    """
    spellings = checkpointed(respelled(readings, "location"))
    valid = classify_readings(readings, allowed).where(F.col("_product").isNotNull())
    named = (valid.join(spellings, "location", "left")
             .select("kind", "reading_time", "level", F.coalesce("_spelling", "location").alias("location"),
                     F.col("_product").alias("product_type")))
    return deduplicate(named, readings.count())


def readings_without_product(readings: DataFrame, allowed=ALLOWED_PRODUCTS) -> DataFrame:
    """The rows that ``conformed_readings`` leaves out, as delivered, with the reason."""
    return (classify_readings(readings, allowed).where(F.col("_product").isNull())
            .withColumn("reason", F.when(F.col("product_type").isNull(), F.lit("missing_product")).otherwise(F.lit("unknown_product")))
            .drop("_product"))
