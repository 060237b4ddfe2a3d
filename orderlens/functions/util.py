"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator: Column | str, denominator: Column | str, digits: int = 4) -> Column:
    """100 * numerator / denominator as a double rounded half up; NULL for a 0 or NULL denominator."""
    den = col(denominator).cast("double")
    return F.round(
        F.when(den != 0, col(numerator).cast("double") * 100.0 / den), digits
    )
