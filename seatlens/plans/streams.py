"""Streaming queries run to completion over the tables of a folder.

The history and usage tables of the folder are the stream sources (every
file present is taken, in micro-batches); outputs and checkpoints go to a new
run folder under spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators.cohorts import COHORT_RETENTION_SQL
from seatlens.plans import audit
from seatlens.plans.storage import prepare_database
from seatlens.session import run_folder
from seatlens.sources.tables import read_tables, table_path
from seatlens.streaming import jobs


def history_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history table after the history stream has been appended."""
    out = run_folder(spark, "history-load")
    jobs.history_incremental_load(
        spark, table_path(folder, "historical_usage_logs"), f"{out}/history", f"{out}/checkpoint"
    )
    return spark.read.parquet(f"{out}/history")


def waste_report_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Wasted seats flagged as the usage stream arrives, all batches together."""
    out = run_folder(spark, "waste-stream")
    subs, emps = read_tables(spark, folder, "subscriptions", "employees")
    database = prepare_database(spark)
    jobs.waste_report_streaming(
        spark,
        table_path(folder, "usage_logs"),
        subs,
        emps,
        f"{out}/flagged",
        f"{out}/checkpoint",
        seats_table=f"`{database}`.`stream_seat_holders`",
    )
    return spark.read.parquet(f"{out}/flagged").select(*audit.WASTE_REPORT_COLUMNS)


def cohort_retention_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """The retention table maintained while the history stream arrives."""
    out = run_folder(spark, "retention-stream")
    jobs.cohort_retention_streaming(
        spark,
        table_path(folder, "historical_usage_logs"),
        f"{out}/state",
        f"{out}/retention",
        f"{out}/checkpoint",
    )
    return jobs.read_retention(spark, f"{out}/retention")


def reference_sql() -> dict[str, str]:
    return {
        "history_incremental_load": "SELECT sub_id, emp_id, tool_name, billing_month, login_count, timezone('UTC', loaded_at) AS loaded_at "
        "FROM historical_usage_logs",
        "waste_report_streaming": audit.reference_sql()["waste_report"],
        "cohort_retention_streaming": COHORT_RETENTION_SQL,
    }
