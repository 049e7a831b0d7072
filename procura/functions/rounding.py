"""Half-to-even rounding of doubles, the way array libraries round.

``rint(x * 10**n) / 10**n`` rounds the scaled binary value to the nearest
integer, ties to even, so 6.25 to one place gives 6.2 and 0.665 to two places
gives 0.66.  Spark's ``round`` rounds half up and would give 6.3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def percent(part: Column, total: Column, places: int = 1) -> Column:
    """``part / total * 100`` rounded half to even; null when total is 0 or null."""
    ratio = F.try_divide(part.cast("double"), total.cast("double"))
    return round_half_even(ratio * F.lit(100.0), places)
