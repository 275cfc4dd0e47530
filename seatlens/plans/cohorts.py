"""Cohort queries over a folder of licence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import cohorts
from seatlens.sources.tables import read_table, read_tables


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "historical_usage_logs")


def cohort_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest billing month per employee and tool."""
    return cohorts.cohort_assignment(_history(spark, folder))


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with their cohort month and month offset."""
    return cohorts.cohort_activity(_history(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention per cohort month, tool and offset 0 to 11."""
    return cohorts.cohort_retention(_history(spark, folder))


def approx_active_people(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people with logins per tool and calendar month."""
    return cohorts.approx_active_people(_history(spark, folder))


def seat_utilisation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of seats with logins per tool and month."""
    return cohorts.seat_utilisation_trend(_history(spark, folder))


def cost_per_active_user(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly seat cost per person who logged in, per tool and month."""
    history, subs = read_tables(spark, folder, "historical_usage_logs", "subscriptions")
    return cohorts.cost_per_active_user(history, subs)


def tool_retention_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention per department of the holder."""
    history, employees = read_tables(spark, folder, "historical_usage_logs", "employees")
    return cohorts.retention_by_department(history, employees)


def reference_sql() -> dict[str, str]:
    return {
        "tool_retention_by_department": cohorts.RETENTION_BY_DEPARTMENT_SQL,
        "cost_per_active_user": cohorts.COST_PER_ACTIVE_USER_SQL,
        "seat_utilisation_trend": cohorts.SEAT_UTILISATION_TREND_SQL,
        "cohort_assignment": cohorts.COHORT_ASSIGNMENT_SQL,
        "cohort_activity": cohorts.COHORT_ACTIVITY_SQL,
        "cohort_retention": cohorts.COHORT_RETENTION_SQL,
    }
