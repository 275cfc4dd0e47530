"""Identifier formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded_id(prefix: str, n: Column | str, width: int = 4) -> Column:
    """prefix followed by n zero-padded to at least `width` digits; wider
    numbers are never cut (S0001, S0999, S10000)."""
    n = F.col(n) if isinstance(n, str) else n
    return F.format_string(f"{prefix}%0{width}d", n.cast("long"))
