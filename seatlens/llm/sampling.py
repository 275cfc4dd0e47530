"""Repeatable bounded samples for fitting models and caches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_SLOTS = 1 << 30


def hash_sample(df: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About `rows` rows of df, chosen by a hash of `key`, the same on every
    run.  `total` is df's row count, counted here when it is not given."""
    total = df.count() if total is None else total
    if total <= rows:
        return df
    slots = int(HASH_SLOTS * rows / total)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(HASH_SLOTS)) < slots)
