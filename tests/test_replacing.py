"""Stored tables and reports that are replaced while something fails."""

import os

import pytest
from pyspark.sql import functions as F

from seatlens.operators import  seats

DATABASE = "seatlens_replace_test"


def failing(df):
    return df.withColumn("id", F.when(F.col("id") >= 0, F.raise_error(F.lit("made to fail"))).cast("long"))


def test_sampled_seat_without_holder_is_in_the_cohort(spark):
    spine = spark.createDataFrame([("S1", None, "T", 0), ("S2", "E", "T", 0)], "sub_id string, emp_id string, tool_name string, months_active int")
    sample = spark.createDataFrame([("S1", None, "T")], "sub_id string, emp_id string, tool_name string")
    got = {r["sub_id"]: r["in_cohort"] for r in seats.cohort_membership(spine, sample).collect()}
    assert got == {"S1": True, "S2": False}
