"""Data-quality queries over a folder of licence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import quality
from seatlens.sources.tables import read_table, read_tables


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Usage seat ids that name no subscription, with their usage row counts."""
    usage, subs = read_tables(spark, folder, "usage_logs", "subscriptions")
    return quality.orphan_keys(usage, subs)


def orphan_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The five smallest orphan seat ids with the number of distinct orphans."""
    usage, subs = read_tables(spark, folder, "usage_logs", "subscriptions")
    return quality.orphan_examples(usage, subs)


def history_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly usage history with re-sent rows resolved to the latest load."""
    return quality.history_latest_version(read_table(spark, folder, "historical_usage_logs"))


def late_history_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """History rows arriving after the month following their billing month."""
    return quality.late_history_arrivals(read_table(spark, folder, "historical_usage_logs"))


def reference_sql() -> dict[str, str]:
    return {
        "orphan_keys": quality.ORPHAN_KEYS_SQL,
        "orphan_examples": quality.ORPHAN_EXAMPLES_SQL,
        "history_latest_version": quality.HISTORY_LATEST_VERSION_SQL,
        "late_history_arrivals": quality.LATE_HISTORY_ARRIVALS_SQL,
    }
