"""Skew-safe equi-join.

A few join keys can hold a large share of a table: a shared licence pool
account owns a tenth of all seats, and a key may in principle hold a third of
all rows.  A plain shuffle join sends every row of such a key to one task.

`salted_join` first finds the hot keys of the large side with one aggregate
(map-side combined, so a hot key never travels row by row).  A key is hot
when it holds more than 1/max_hot_keys of the rows, so there are at most
max_hot_keys of them: that bounded list of key hashes and row counts is all
that reaches the driver, and it enters the plan as literals.  Each hot key
gets a number of salts in proportion to its share of the rows (about one
average shuffle partition per salt).  Rows of hot keys on the large side get
a salt derived from their content; the matching rows of the other side are
replicated once per salt.  The join then runs on (keys, salt), spreading each
hot key over its salts, while other keys join as before.
Two different keys with the same 64-bit hash would only salt one more key;
both sides test the same hash, so the result is unchanged.

The salt is a hash of the row, so it is the same on every retry of a task.
Exact copies of one row therefore share a salt; a large group of copies is
divided at run time by Spark's adaptive skew-join split
(spark.sql.adaptive.skewJoin.enabled, on by default), which splits a
skewed partition by map output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"

DEFAULT_MAX_HOT_KEYS = 1000
MAX_SALTS = 10_000


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(k) for k in keys])


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    min_rows: int = 2,
) -> DataFrame:
    """Non-NULL keys holding more than 1/max_hot_keys of the rows of df and at
    least min_rows rows, with their row counts (`_rows`) and the total
    (`_total`).  At most max_hot_keys rows by construction."""
    keys = list(keys)
    counts = df.where(_all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return hot_from_counts(counts, keys, "_rows", max_hot_keys, min_rows)


def hot_from_counts(
    counts: DataFrame, keys: Sequence[str], rows_col: str, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS, min_rows: int = 2
) -> DataFrame:
    """Hot keys from per-key row counts (one row per key), with their counts
    and the total."""
    keys = list(keys)
    total = counts.select(F.sum(rows_col)).scalar()
    return counts.where(
        _all_not_null(keys) & (F.col(rows_col) * F.lit(max_hot_keys) > total) & (F.col(rows_col) >= F.lit(min_rows))
    ).select(*keys, F.col(rows_col).alias("_rows"), total.alias("_total"))


def target_partitions(spark) -> int:
    """Shuffle partitions a large join is planned with."""
    initial = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_salts(
    hot: DataFrame, keys: Sequence[str], partitions: int, max_salts: int = MAX_SALTS, salts: int | None = None
) -> dict[int, int]:
    """Salt count per hot-key hash (the list is bounded by max_hot_keys).

    A key holding a share f of the rows gets about f * partitions salts, so
    each salt holds about one average shuffle partition, at least 2 and at
    most max_salts; `salts` fixes the count instead."""
    out: dict[int, int] = {}
    for r in hot.select(key_hash(keys).alias("h"), "_rows", "_total").collect():
        n = salts if salts else math.ceil(r["_rows"] * partitions / r["_total"])
        out[r["h"]] = max(2, min(max_salts, n))
    return out


def salted_join(
    large: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int | None = None,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    min_rows: int = 2,
    hot: DataFrame | None = None,
    max_salts: int = MAX_SALTS,
) -> DataFrame:
    """large.join(other, on, how) with each hot key of `large` spread over
    as many tasks as its share of the rows needs.  `how` is "inner" or
    "left" (rows of `large` kept).

    `hot` may give the hot keys already found (see hot_keys and
    hot_from_counts); otherwise they are counted here.  Finding them runs one
    aggregate job when the join is built."""
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how!r}")
    on = list(on)
    found = hot if hot is not None else hot_keys(large, on, max_hot_keys, min_rows)
    salt_counts = hot_key_salts(found, on, target_partitions(large.sparkSession), max_salts, salts)
    if not salt_counts:
        return large.join(other, on, how)
    h = key_hash(on)
    is_hot = h.isin(list(salt_counts))
    pairs = [x for kv in salt_counts.items() for x in (F.lit(kv[0]), F.lit(kv[1]).cast("long"))]
    n_salts = F.element_at(F.create_map(*pairs), h)
    content = F.xxhash64(*[F.col(c) for c in large.columns])
    large_salted = large.withColumn(_SALT, F.when(is_hot, F.pmod(content, n_salts)).otherwise(F.lit(0).cast("long")))
    replicas = F.when(is_hot, F.sequence(F.lit(0).cast("long"), n_salts - 1)).otherwise(F.array(F.lit(0).cast("long")))
    other_salted = other.withColumn(_SALT, F.explode(replicas))
    return large_salted.join(other_salted, on + [_SALT], how).drop(_SALT)
