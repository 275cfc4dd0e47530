from collections import Counter

from pyspark.sql import functions as F

from seatlens.operators.skew import hot_keys, salted_join
from tests.conftest import spark_rows


def test_salted_join_equals_plain_join(spark):
    # One key holds most rows, with exact copies among them.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        (F.col("id") % 10).alias("v"),
    )
    big = big.unionByName(big.where("k = 'hot'"))
    small = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("k1", "one"), (None, "null")], "k string, name string")
    want = Counter(spark_rows(big.join(small, "k")))
    got = Counter(spark_rows(salted_join(big, small, ["k"], salts=8)))
    assert got == want
    left_want = Counter(spark_rows(big.join(small, "k", "left")))
    assert Counter(spark_rows(salted_join(big, small, ["k"], "left", salts=8))) == left_want


def test_hot_keys_are_bounded(spark):
    df = spark.range(0, 10000).select((F.col("id") % 7).cast("string").alias("k"))
    assert hot_keys(df, ["k"], max_hot_keys=5).count() == 0  # every key holds 1/7 < 1/5
    assert hot_keys(df, ["k"], max_hot_keys=10).count() == 7


def test_hot_key_is_spread_over_salts(spark):
    big = spark.range(0, 2000).select(F.lit("hot").alias("k"), F.col("id"))
    small = spark.createDataFrame([("hot", 1)], "k string, x int")
    joined = salted_join(big, small, ["k"], salts=16)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
    assert joined.count() == 2000


def test_broadcast_or_salted_join_picks_by_size(spark):
    from seatlens.operators.lookup import broadcast_or_salted_join

    big = spark.range(0, 3000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    small = spark.createDataFrame([("hot", 1), ("1", 2), ("3", 3)], "k string, x int")
    want = Counter(spark_rows(big.join(small, "k")))
    broadcast = broadcast_or_salted_join(big, small, ["k"])
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    salted = broadcast_or_salted_join(big, small, ["k"], max_rows=2)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(spark_rows(broadcast)) == want == Counter(spark_rows(salted))


def test_broadcast_needs_bounded_bytes(spark):
    from seatlens.operators.lookup import fits_broadcast

    wide = spark.range(0, 10).select(F.repeat(F.lit("x"), 1000).alias("name"))
    assert fits_broadcast(wide, max_rows=100, max_bytes=20_000)
    assert not fits_broadcast(wide, max_rows=100, max_bytes=5_000)
    assert not fits_broadcast(wide, max_rows=5)


def test_salts_grow_with_a_key_share(spark):
    from seatlens.operators.skew import hot_key_salts

    # One key with a third of the rows, one with a tenth, the rest spread thin.
    rows = ["third"] * 3000 + ["tenth"] * 900 + [f"k{i}" for i in range(5100)]
    df = spark.createDataFrame([(k,) for k in rows], "k string")
    salts = hot_key_salts(hot_keys(df, ["k"], max_hot_keys=100), ["k"], partitions=1000)
    assert sorted(salts.values()) == [100, 334]
    assert sorted(hot_key_salts(hot_keys(df, ["k"], max_hot_keys=100), ["k"], partitions=4).values()) == [2, 2]
    spread = salted_join(df, spark.createDataFrame([("third", 1)], "k string, x int"), ["k"])
    assert spread.count() == 3000
