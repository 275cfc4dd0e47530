"""BI view queries over a folder of licence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import divergence, views
from seatlens.sources.tables import read_table, read_tables


def wasted_licenses_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Wasted seats under the BI view rules."""
    emps, subs, usage = read_tables(spark, folder, "employees", "subscriptions", "usage_logs")
    return views.wasted_licenses_detail(emps, subs, usage)


def executive_waste_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Detail-view waste per tool and category, largest monthly waste first."""
    return views.executive_waste_summary(wasted_licenses_detail(spark, folder))


def rule_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Seats whose waste tiers differ between the report and the view rules."""
    subs, emps, usage = read_tables(spark, folder, "subscriptions", "employees", "usage_logs")
    return divergence.rule_divergence(subs, emps, usage)


def lenient_login_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text login counts of the usage export read as the BI views cast them."""
    return views.lenient_login_counts(read_table(spark, folder, "usage_landing"))


def reference_sql() -> dict[str, str]:
    return {
        "wasted_licenses_detail": views.WASTED_LICENSES_DETAIL_SQL,
        "executive_waste_summary": views.EXECUTIVE_WASTE_SUMMARY_SQL,
        "rule_divergence": divergence.RULE_DIVERGENCE_SQL,
        "lenient_login_counts": views.LENIENT_LOGIN_COUNTS_SQL,
    }
