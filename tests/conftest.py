"""Shared fixtures: a local Spark session and DuckDB comparisons over the test tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "employees",
    "subscriptions",
    "usage_logs",
    "historical_usage_logs",
    "usage_landing",
    "tool_prices",
    "department_tools",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dirs() -> list[str]:
    """The smallest scale and the folder of odd rows (nulls, repeats, repeated keys)."""
    root = data_root()
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        dirs.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="seatlens-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("seatlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="seatlens-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = norm_rows(duck(folder).execute(sql).fetchall())
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), (
            f"{len(got)} rows vs {len(want)} expected; "
            f"extra {list((Counter(got) - Counter(want)).items())[:3]}, "
            f"missing {list((Counter(want) - Counter(got)).items())[:3]}"
        )
