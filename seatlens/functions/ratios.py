"""Ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_percentage(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """part / whole * 100 in double precision, rounded half away from zero;
    NULL when whole is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.try_divide(p.cast("double"), w.cast("double")) * 100, places)
