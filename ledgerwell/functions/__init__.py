"""Column-level helpers shared by the operators."""

from ledgerwell.functions.bands import CREDIT_BANDS, credit_band
from ledgerwell.functions.dates import day_first_date, is_no_day_first_date, iso_date
from ledgerwell.functions.exact import (
    floor_div,
    floor_percent,
    half_up_mean2,
    half_up_percent,
    ratio,
)
from ledgerwell.functions.names import matching_name

__all__ = [
    "CREDIT_BANDS",
    "credit_band",
    "day_first_date",
    "is_no_day_first_date",
    "iso_date",
    "matching_name",
    "floor_div",
    "floor_percent",
    "half_up_mean2",
    "half_up_percent",
    "ratio",
]
