"""Ratio and threshold expressions shared by the views."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parceltide.domain import LOW_SCORE_THRESHOLD

# A floating-point mean depends on summation order. This tolerance keeps the comparison
# deterministic when the true mean equals the threshold.
_MEAN_TOLERANCE = 1e-9

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def percent(numerator: str, denominator: str) -> Column:
    """Compute ``100 * numerator / denominator`` for two counts, rounded half up to two decimal places.

    Returns null if ``denominator`` is 0. Integer arithmetic rounds ties exactly: 23 of 160 is 14.38,
    whereas a double would give 14.37.
    """
    numerator, denominator = (
        f"CAST({count} AS DECIMAL(20, 0))" for count in (numerator, denominator)
    )
    return F.expr(
        f"(({numerator} * 20000 + {denominator}) DIV nullif({denominator} * 2, 0)) / 100"
    )


def is_low_score(score: str, threshold: float = LOW_SCORE_THRESHOLD) -> Column:
    """Check whether a mean review score is strictly below the threshold."""
    return F.expr(f"{score} < {threshold - _MEAN_TOLERANCE!r}D")
