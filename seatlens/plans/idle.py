"""Waste over time, over a folder of licence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import idle
from seatlens.sources.tables import read_tables


def waste_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly waste per department and tool from the usage history, with its running total."""
    return idle.waste_trend_by_month(*read_tables(spark, folder, "subscriptions", "employees", "historical_usage_logs"))


def idle_seat_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Active seats without logins up to their latest history: since when and at what cost."""
    return idle.idle_seat_cost(*read_tables(spark, folder, "subscriptions", "historical_usage_logs"))


def reference_sql() -> dict[str, str]:
    return {
        "waste_trend_by_month": idle.WASTE_TREND_BY_MONTH_SQL,
        "idle_seat_cost": idle.IDLE_SEAT_COST_SQL,
    }
