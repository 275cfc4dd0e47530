"""Tables that are switched together, and versions of whole loads."""

import os

import pytest
from pyspark.sql import functions as F
from seatlens.sources.versions import VersionedTables

DATABASE = "seatlens_versions_test"


def failing(df):
    return df.select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))


def counts(tables):
    return {t: df.count() for t, df in tables.items()}


def test_readers_see_whole_loads_only(spark, scratch_dir):
    store = VersionedTables(spark, os.path.join(scratch_dir, "tables"))
    with pytest.raises(LookupError):
        store.read().__enter__()
    assert store.load({"a": spark.range(1), "b": spark.range(1)}) == 1
    with pytest.raises(Exception, match="made to fail"):
        store.load({"a": spark.range(2), "b": failing(spark.range(2))})
    with store.read() as tables:
        assert counts(tables) == {"a": 1, "b": 1} and store.versions() == [1]
        for n in (3, 4, 5):
            store.load({"a": spark.range(n), "b": spark.range(n)})
        # The first version is still being read; the second is not.
        assert store.versions() == [1, 3, 4] and counts(tables) == {"a": 1, "b": 1}
    assert store.load({"a": spark.range(6)}) == 5 and store.versions() == [4, 5]
    assert len(os.listdir(os.path.join(scratch_dir, "tables", "loads"))) == 2
    with store.read(4) as tables:
        assert counts(tables) == {"a": 5, "b": 5}


def test_versions_of_an_earlier_run_are_left_alone(spark, scratch_dir):
    for n in range(1, 5):
        VersionedTables(spark, scratch_dir).load({"a": spark.range(n)})
    assert VersionedTables(spark, scratch_dir).versions() == [1, 2, 3, 4]
