"""Credit-score bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit bands as (label, lowest score, highest score), both ends inclusive.
# Any other score, and a null score, has no band.
CREDIT_BANDS = (
    ("Very Poor", 300, 549),
    ("Poor", 550, 649),
    ("Fair", 650, 749),
    ("Good", 750, 849),
    ("Excellent", 850, 949),
)


def credit_band(score: Column | str = "fico_score", bands=CREDIT_BANDS) -> Column:
    """The band label of a score, or null when no band contains it."""
    score = F.col(score) if isinstance(score, str) else score
    expr = None
    for label, low, high in bands:
        cond = score.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
