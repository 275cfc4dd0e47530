"""Gap-free row numbering in a global order, without a single-partition window.

Rows are range-partitioned and sorted on the order keys, so partition i holds
a contiguous slice of the order.  Each partition's row count (one row per
partition, so bounded by the partition count) gives a running offset that is
broadcast back; a row's number is its partition offset plus its position in
the partition.  Work and memory per task stay proportional to a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.session import cut_lineage

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """df with `name` = 1..N following order_by (ascending); rows equal on the
    order keys are numbered in an arbitrary order.

    Tie-breakers (a hash of the row, then its input position) follow the
    order keys, so the range partitioner can split a large group of rows with
    equal keys, even a group of identical rows, over several partitions."""
    columns = df.columns
    order_by = list(order_by) + [F.col("_content"), F.col("_input_position")]
    ranged = (
        df.withColumn("_content", F.xxhash64(*[F.col(c) for c in columns]))
        .withColumn("_input_position", F.monotonically_increasing_id())
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .drop("_content", "_input_position")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_position", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    # Both the counts and the numbering must see the same partitions.
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_position") + F.lit(1))
        .drop("_part", "_position", "_offset")
    )
