"""Small column helpers shared by the account operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwell.functions.dates import ISO_FORMAT, strict_date


def date_column(df: DataFrame, name: str, date_format: str = ISO_FORMAT) -> Column:
    """``name`` as a date, whether the table stores text or a date."""
    if isinstance(df.schema[name].dataType, T.DateType):
        return F.col(name)
    return strict_date(name, date_format=date_format)


def holder_categories(category: Column | str = "account_category") -> list[Column]:
    """Aggregates describing a holder's categories: the sorted distinct
    non-null ones, and whether any of its rows has a null category."""
    category = F.col(category) if isinstance(category, str) else category
    return [
        F.array_sort(F.collect_set(category)).alias("_categories"),
        F.max(category.isNull()).alias("_has_null_category"),
    ]


def categories_with_null_last() -> Column:
    """The sorted categories with one null element appended when the holder
    has a row with a null category."""
    return F.when(
        F.col("_has_null_category"),
        F.concat(F.col("_categories"), F.array(F.lit(None).cast("string"))),
    ).otherwise(F.col("_categories"))
