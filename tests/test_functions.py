import datetime as dt

from pyspark.sql import functions as F

from seatlens.functions import (
    iso_date,
    lenient_int,
    month_offset,
    padded_id,
    plain_number,
    rounded_percentage,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int_reads_the_integer_prefix(spark):
    values = [" 7 ", "3.0", "4.9", "12abc", "1e3", "-1", "+5", "abc", "", "NA", "７", None, "\t42", "- 3"]
    assert one_column(spark, values, lenient_int) == [7, 3, 4, 12, 1, -1, 5, 0, 0, 0, 0, None, 42, 0]


def test_lenient_int_saturates_huge_prefixes(spark):
    assert one_column(spark, ["99999999999999999999", "-99999999999999999999"], lenient_int) == [
        2**63 - 1,
        -(2**63),
    ]


def test_plain_number_accepts_only_plain_decimals(spark):
    values = ["3", " 7 ", "4.9", "-1", "3.", ".5", "1e3", "abc", "12abc", "７", "", None]
    assert one_column(spark, values, plain_number) == [3.0, 7.0, 4.9, -1.0, 3.0, 0.5, None, None, None, None, None, None]


def test_iso_date_is_strict(spark):
    values = ["2025-01-31", "2025-02-30", "31/01/2025", "2025-1-31", "", None, "2024-02-29"]
    assert one_column(spark, values, iso_date) == [
        dt.date(2025, 1, 31),
        None,
        None,
        None,
        None,
        None,
        dt.date(2024, 2, 29),
    ]


def test_month_offset_ignores_days(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 15), dt.date(2023, 12, 1)), (dt.date(2023, 12, 31), dt.date(2023, 12, 1))], "a date, b date"
    )
    assert [r[0] for r in df.select(month_offset("a", "b")).collect()] == [1, 0]


def test_padded_id_never_cuts(spark):
    assert one_column(spark, [1, 999, 10000], lambda c: padded_id("S", c), "bigint") == ["S0001", "S0999", "S10000"]


def test_rounded_percentage(spark):
    df = spark.createDataFrame([(2, 3), (1, 2), (0, 0), (1, 8)], "a bigint, b bigint")
    assert [r[0] for r in df.select(rounded_percentage("a", "b")).collect()] == [66.67, 50.0, None, 12.5]
