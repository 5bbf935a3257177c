"""Typing of the raw account snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.operators._columns import date_column
from ledgerwell.sources.schemas import TYPED_ACCOUNTS_SCHEMA


def type_accounts(raw: DataFrame) -> DataFrame:
    """The raw snapshot with ISO date text turned into dates.

    ``''`` and null become null; any other text that is not a valid
    ``YYYY-MM-DD`` date fails the job. Nothing else is changed: text keeps its
    case and white space, and no row is dropped. Dates that are typed already
    stay as they are.
    """
    return raw.select(*[
        date_column(raw, f.name).alias(f.name) if f.name in ("opening_date", "closed_date") else F.col(f.name)
        for f in TYPED_ACCOUNTS_SCHEMA.fields
    ])
