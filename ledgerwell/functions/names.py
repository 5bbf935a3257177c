"""Matching of free-text names to a list of official ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _letters(text: str) -> str:
    return "".join(c for c in text.upper() if "A" <= c <= "Z")


def matching_name(text: Column | str, names: Sequence[str]) -> Column:
    """The name among ``names`` with the same letters A-Z in the same order.

    Case and every other character (blanks, hyphens, digits) are ignored, so
    ``two-wheeler loan`` matches ``Two Wheeler Loan``. Null text, and text
    that matches no name, gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    known = F.create_map(*[F.lit(part) for name in names for part in (_letters(name), name)])
    return F.try_element_at(known, F.upper(F.regexp_replace(text, "[^A-Za-z]", "")))
