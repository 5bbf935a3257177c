"""The demand-records cleaning pipeline: deduplicate, then date.

Demand gets no validation, null removal, outlier removal or imputation.
Rows that differed only in the time of day become equal and all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwell.operators.cleaning import deduplicate, to_date_column

DATE = "demand_date"
VALUE = "demand_level"


def clean_demand(raw: DataFrame) -> DataFrame:
    """The cleaned, dated demand records."""
    return to_date_column(deduplicate(raw), DATE)
