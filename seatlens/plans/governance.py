"""Seat governance queries over a folder of licence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import governance
from seatlens.sources.tables import read_table, read_tables


def entitlement_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Active seats the entitlement policy does not grant, per department and tool."""
    subs, emps, policy = read_tables(spark, folder, "subscriptions", "employees", "department_tools")
    return governance.entitlement_drift(subs, emps, policy)


def duplicate_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Holders with several active seats of one tool and the redundant spend."""
    return governance.duplicate_seats(read_table(spark, folder, "subscriptions"))


def category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Holders paying for several tools of one product category."""
    subs, prices = read_tables(spark, folder, "subscriptions", "tool_prices")
    return governance.category_overlap(subs, prices)


def unaudited_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Active paid seats that the audit leaves out, with the reason and the monthly cost."""
    return governance.unaudited_seats(*read_tables(spark, folder, "subscriptions", "employees", "usage_logs"))


def reference_sql() -> dict[str, str]:
    return {
        "unaudited_seats": governance.UNAUDITED_SEATS_SQL,
        "category_overlap": governance.CATEGORY_OVERLAP_SQL,
        "entitlement_drift": governance.ENTITLEMENT_DRIFT_SQL,
        "duplicate_seats": governance.DUPLICATE_SEATS_SQL,
    }
