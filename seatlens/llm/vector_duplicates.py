"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors of length one are projected on random Gaussian directions, shifted and
cut into steps of equal width.  The steps of several projections together name
a bucket; several independent tables of buckets give close vectors many chances
to meet.  Cosines in double precision decide within each bucket.

Equal vectors are compared once, with their number as weight.  A bucket that
outgrows one task is cut into blocks that meet pairwise in separate tasks.  A
pair that meets in several tables counts in the first one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.llm.components import connected_components
from seatlens.session import stored

BLOCK_ROWS = 2000
TASK_ROWS = 20_000
MAX_BROADCAST_BUCKETS = 100_000


def _same_step(distance: float, width: float) -> float:
    """Chance that two vectors this far apart share a step of a projection."""
    r = width / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


@dataclass(frozen=True)
class HashTables:
    """`tables` tables of `functions` projections each, cut in steps of `width`."""

    cosine: float
    width: float
    functions: int
    tables: int
    seed: int = 7

    @classmethod
    def for_rows(cls, rows: int, cosine: float, recall: float = 0.999) -> HashTables:
        """Tables that unrelated vectors share with few others at this number
        of rows, and that find a pair right at the bound with chance `recall`;
        closer pairs are found more surely."""
        radius = sqrt(2 - 2 * cosine)
        width = 8 * radius
        functions = max(4, round(log(max(rows, 64) / 64) / -log(_same_step(sqrt(2), width))))
        meet = _same_step(radius, width) ** functions
        return cls(cosine, width, functions, ceil(log(1 - recall) / log(1 - meet)))

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """Bucket of each row of unit vectors in each table."""
        rng = np.random.default_rng([self.seed, unit.shape[1]])
        directions = rng.standard_normal((unit.shape[1], self.tables * self.functions))
        shifts = rng.uniform(0, self.width, self.tables * self.functions)
        steps = np.floor((unit @ directions + shifts) / self.width).astype(np.int64)
        steps = steps.reshape(len(unit), self.tables, self.functions)
        codes = np.full(steps.shape[:2], unit.shape[1], np.int64)
        for k in range(self.functions):
            codes = (codes ^ steps[:, :, k]) * np.int64(0x5851F42D4C957F2D)
            codes ^= codes >> 29
        return codes


def unit_vector(values: list[float | None] | None) -> np.ndarray | None:
    """The vector scaled to length one; None if it is null, empty, zero or
    holds a null or a number that is not finite."""
    if not values or None in values:
        return None
    v = np.array(values, np.float64)
    top = np.abs(v).max()
    if not np.isfinite(top) or top == 0:
        return None
    v /= top
    return v / np.sqrt(v @ v)


def _hashed(vectors: DataFrame, tables: HashTables | None = None) -> DataFrame:
    """vectors (vec_id, embedding) -> (vec_id, vector_key, unit); the key is
    null for vectors that link with nothing."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [unit_vector(v) for v in batch.column(1).to_pylist()]
            keys = pa.array([None if u is None else xxhash.xxh3_128_digest(u.tobytes()) for u in units], pa.binary())
            lists = pa.array(units, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, lists], ["vec_id", "vector_key", "unit"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>")).mapInArrow(
        scan, "vec_id long, vector_key binary, unit array<double>"
    )


def _with_buckets(classes: DataFrame, tables: HashTables) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(2).to_pylist()
            buckets: list[list[int]] = [[] for _ in units]
            for size in {len(u) for u in units}:
                rows = [k for k, u in enumerate(units) if len(u) == size]
                for k, codes in zip(rows, tables.buckets(np.array([units[k] for k in rows])).tolist(), strict=True):
                    buckets[k] = codes
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(buckets, pa.list_(pa.int64()))], [*batch.schema.names, "buckets"]
            )

    return classes.mapInArrow(scan, "vector_key binary, weight long, unit array<double>, buckets array<long>")


def links_in_cell(units: np.ndarray, codes: np.ndarray, table: int, blocks: np.ndarray, cosine: float):
    """Links between the vectors of one bucket, or between two of its blocks.

    Returns the boolean matrix of pairs to count here (those that met in no
    earlier table) and for each row the lowest row it is connected to."""
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    if blocks.min() != blocks.max():
        near &= blocks[:, None] != blocks[None, :]
    root = np.arange(len(units))
    while True:
        low = np.minimum(root, np.where(near, root[None, :], len(units)).min(1))
        low = low[low]
        if (low == root).all():
            break
        root = low
    if near.any():
        for earlier in range(table):
            near &= codes[:, None, earlier] != codes[None, :, earlier]
    return near, root


def _cells(classes: DataFrame, tables: HashTables, rows: int) -> DataFrame:
    """Each vector once for every cell it is compared in.  Cells are dealt to
    parts of about TASK_ROWS rows, copies for the blocks of a bucket included."""
    slim = classes.select("vector_key", F.posexplode("buckets").alias("table", "bucket"))
    large = slim.groupBy("table", "bucket").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
    large = stored(large.select("table", "bucket", "count", blocks), "large-buckets")
    copies = large.agg(F.sum(F.col("count") * (F.col("blocks") - 1))).first()[0] or 0
    large = large.drop("count")
    if large.count() <= MAX_BROADCAST_BUCKETS:
        large = F.broadcast(large)
    parts = ceil((rows * tables.tables + copies) / TASK_ROWS)
    block = F.pmod(F.xxhash64("vector_key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        classes.select("*", F.posexplode("buckets").alias("table", "bucket"))
        .join(large, ["table", "bucket"], "left")
        .fillna(1, ["blocks"])
        .withColumn("block", block)
        .select("*", other.alias("other"))
        .withColumn("cell", F.xxhash64("table", "bucket", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("part", F.pmod("cell", F.lit(max(1, parts))))
        .drop("other", "blocks", "bucket")
    )


def _compare(classes: DataFrame, tables: HashTables, rows: int) -> DataFrame:
    """(vector_key, links, root): links of each vector found in each cell."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("cell", kind="stable")
        cell = group["cell"].to_numpy()
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        keys, weights = group["vector_key"].to_numpy(), group["weight"].to_numpy()
        found: list[tuple[bytes, int, bytes]] = []
        for start, end in zip(starts, [*starts[1:], len(cell)], strict=True):
            if end - start < 2:
                continue
            part = group.iloc[start:end]
            near, root = links_in_cell(
                np.stack(part["unit"].to_numpy()),
                np.stack(part["buckets"].to_numpy()),
                int(part["table"].iloc[0]),
                part["block"].to_numpy(),
                tables.cosine,
            )
            links = near @ weights[start:end]
            found += [
                (keys[start + k], int(links[k]), keys[start + root[k]])
                for k in np.flatnonzero((links > 0) | (root != np.arange(len(root))))
            ]
        return pd.DataFrame(found, columns=["vector_key", "links", "root"])

    return _cells(classes, tables, rows).groupBy("part").applyInPandas(compare, "vector_key binary, links long, root binary")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """vectors (vec_id, embedding, ...) -> (vec_id, n_links, component_id), a
    row for each row.

    n_links counts the other rows whose cosine is at least `cosine`, equal
    vectors included; component_id is the smallest vec_id reachable over links.
    Vectors that are null, empty, zero or not finite link with nothing, and so
    do vectors of different lengths.  Other columns are ignored.
    """
    hashed = stored(_hashed(vectors), "unit-vectors")
    classes = (
        hashed.where("vector_key is not null")
        .groupBy("vector_key")
        .agg(F.count("*").alias("weight"), F.first("unit").alias("unit"), F.min("vec_id").alias("first_id"))
    )
    classes = stored(classes, "vector-classes")
    rows = classes.count()
    tables = HashTables.for_rows(rows, cosine)
    bucketed = stored(_with_buckets(classes.select("vector_key", "weight", "unit"), tables), "vector-buckets")
    found = stored(_compare(bucketed, tables, rows), "vector-links")
    parts = connected_components(found.select(F.col("vector_key").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vector_key").agg(F.sum("links").alias("links"))
    placed = (
        classes.select("vector_key", "weight", "first_id")
        .join(counts, "vector_key", "left")
        .join(parts.withColumnRenamed("node", "vector_key"), "vector_key", "left")
        .withColumn("component", F.coalesce("component", "vector_key"))
    )
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "component").select(
        "vector_key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    return hashed.select("vec_id", "vector_key").join(named, "vector_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
