"""Joins to a side that is often small: broadcast behind a size check,
otherwise a shuffle join salted for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatlens.operators.skew import salted_join

# Largest side that is broadcast to every executor, in rows and in bytes of
# column values.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _value_bytes(df: DataFrame) -> F.Column:
    sizes = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            sizes.append(F.lit(16))
    total = F.lit(0)
    for s in sizes:
        total = total + s
    return total.cast("long")


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when df has at most max_rows rows whose values take at most
    max_bytes.

    The row sizes of at most max_rows + 1 rows are fetched (one long each)
    with a collected limit, which Spark runs incrementally: one partition
    first and more only as needed, so checking a very large table touches a
    few files instead of starting a task per partition."""
    sizes = df.select(_value_bytes(df).alias("bytes")).limit(max_rows + 1).collect()
    return len(sizes) <= max_rows and sum(r["bytes"] for r in sizes) <= max_bytes


def broadcast_or_salted_join(
    large: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """large.join(other, on, how), with `other` broadcast when it is checked
    to hold at most max_rows rows and MAX_BROADCAST_BYTES of values; a
    broadcast hash join never shuffles
    `large`, so its hot keys cannot skew a task.  A larger `other` is joined
    with a shuffle join salted for the hot keys of `large` (see
    skew.salted_join; `hot` may give them already found)."""
    if fits_broadcast(other, max_rows):
        return large.join(F.broadcast(other), list(on), how)
    return salted_join(large, other, on, how, hot=hot)


def lookup_join(
    large: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join a lookup table such as prices or the entitlement policy (see
    broadcast_or_salted_join; a lookup key such as a department may be
    shared by a large share of the rows)."""
    return broadcast_or_salted_join(large, lookup, on, how, max_rows)
