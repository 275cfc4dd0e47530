import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatlens.operators import seats
from seatlens.operators.numbering import number_rows

D = dt.date


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_number_rows_is_gap_free_on_any_partitioning(spark, partitions):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(partitions)
    rows = number_rows(df, [F.col("k")], "n").collect()
    assert sorted(r.n for r in rows) == list(range(1, 5001))
    assert all(r.n == r.k + 1 for r in rows)


def starts(spark, n):
    rows = [(f"S{i:03d}", f"E{i}", "Vizmora", D(2025, 1, 1)) for i in range(n)]
    return spark.createDataFrame(rows, "sub_id string, emp_id string, tool_name string, start_month date")


@pytest.mark.parametrize("n,k", [(0, 0), (1, 1), (2, 1), (5, 2), (40, 16)])
def test_sample_size(spark, n, k):
    assert seats.cohort_sample(starts(spark, n), 0.40, 42).count() == k


def test_sample_depends_only_on_rows_and_seed(spark):
    base = starts(spark, 50)
    a = {r.sub_id for r in seats.cohort_sample(base, 0.4, 42).collect()}
    b = {r.sub_id for r in seats.cohort_sample(base.repartition(7).orderBy(F.rand(1)), 0.4, 42).collect()}
    c = {r.sub_id for r in seats.cohort_sample(base, 0.4, 7).collect()}
    assert a == b and a != c and a <= {f"S{i:03d}" for i in range(50)}


def test_number_rows_splits_a_group_of_identical_rows(spark):
    df = spark.range(0, 4000).select(F.lit("same").alias("k")).repartition(4)
    numbered = number_rows(df, [F.col("k")], "n")
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 4001))
    per_partition = (
        df.withColumn("_c", F.xxhash64("k"))
        .withColumn("_p", F.monotonically_increasing_id())
        .repartitionByRange(4, "k", "_c", "_p")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(per_partition) > 1


@pytest.mark.parametrize("n,fraction,k", [(10, 0.3, 3), (10, 0.7, 7), (100, 0.29, 29), (3, 0.0, 1)])
def test_sample_size_is_exact_for_any_fraction(spark, n, fraction, k):
    assert seats.cohort_sample(starts(spark, n), fraction, 1).count() == k


@pytest.mark.parametrize("digits", [0, 1, 4])
def test_sample_takes_the_lowest_hashes_and_sorts_one_range(spark, monkeypatch, digits):
    base = starts(spark, 300)
    cols = base.columns
    hashed = base.distinct().withColumn("key", seats._seeded_key(5, cols)).orderBy("key").collect()
    in_order = []
    monkeypatch.setattr(seats, "RANGE_DIGITS", digits)
    monkeypatch.setattr(seats, "number_rows", lambda df, *args: in_order.append(df.count()) or number_rows(df, *args))
    sample = {r.sub_id for r in seats.cohort_sample(base, 0.37, 5).collect()}
    assert sample == {r.sub_id for r in hashed[:111]}
    cut = hashed[110].key[:digits]
    assert in_order == [sum(r.key.startswith(cut) for r in hashed)]
