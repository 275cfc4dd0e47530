"""Waste audit queries over a folder of licence tables.

Each function takes a SparkSession and the folder holding the tables
(`<folder>/<table>.parquet`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import classify, ledger, rollups
from seatlens.rules import DEFAULT_RULES, PLAIN_LANGUAGE_RULES, AuditRules
from seatlens.sources.tables import read_tables

WASTE_REPORT_COLUMNS = ledger.LEDGER_COLUMNS + ["waste_category", "annual_waste"]


def ledger_of(spark: SparkSession, folder: str) -> DataFrame:
    subs, emps, usage = read_tables(spark, folder, "subscriptions", "employees", "usage_logs")
    return ledger.seat_ledger(subs, emps, usage)


def classified_of(spark: SparkSession, folder: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    return classify.classify_seats(ledger_of(spark, folder), rules)


def wasted_of(spark: SparkSession, folder: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    return classify.wasted(classified_of(spark, folder, rules), rules)


def seat_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Active seats joined to holder and usage snapshot (seat, holder and tool must match)."""
    return ledger_of(spark, folder)


def classify_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Every audited seat labelled under the default report rules, with its annual cost."""
    return classified_of(spark, folder, DEFAULT_RULES)


def classify_seats_custom(spark: SparkSession, folder: str, rules: AuditRules = PLAIN_LANGUAGE_RULES) -> DataFrame:
    """Every audited seat labelled under user rules (by default the plain-language preset)."""
    return classified_of(spark, folder, rules)


def waste_report(spark: SparkSession, folder: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The audit report: every wasted active seat with holder, usage, label and annual cost."""
    return wasted_of(spark, folder, rules)


def dept_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Waste per department, largest monthly waste first."""
    return rollups.dept_rollup(wasted_of(spark, folder))


def tool_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Waste per tool, largest monthly waste first."""
    return rollups.tool_rollup(wasted_of(spark, folder))


def top_tools(spark: SparkSession, folder: str) -> DataFrame:
    """The five tools with the largest monthly waste."""
    return rollups.top_tools(wasted_of(spark, folder), 5)


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Wasted seats and monthly waste per waste category."""
    return rollups.category_summary(wasted_of(spark, folder))


def audit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of audit totals under the default report rules."""
    return rollups.audit_totals(classified_of(spark, folder), DEFAULT_RULES)


def waste_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Audited and wasted seats per department, tool and category, with all subtotals."""
    return rollups.drilldown(classified_of(spark, folder))


def seat_reclaim_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The ten costliest wasted seats of each department, ranked."""
    return rollups.reclaim_worklist(wasted_of(spark, folder), 10)


def wasted_cte_sql(rules: AuditRules = DEFAULT_RULES) -> str:
    healthy = rules.label_healthy.replace("'", "''")
    return (
        f"WITH classified AS ({classify.classified_seats_sql(rules)}),\n"
        f"wasted AS (SELECT * FROM classified WHERE waste_category <> '{healthy}')\n"
    )


def reference_sql() -> dict[str, str]:
    """DuckDB statements of the audit queries, over tables registered under their names."""
    healthy = DEFAULT_RULES.label_healthy.replace("'", "''")
    return {
        "seat_ledger": ledger.SEAT_LEDGER_SQL,
        "classify_seats": classify.classified_seats_sql(DEFAULT_RULES),
        "classify_seats_custom": classify.classified_seats_sql(PLAIN_LANGUAGE_RULES),
        "waste_report": wasted_cte_sql() + "SELECT * FROM wasted",
        "dept_rollup": wasted_cte_sql() + rollups.DEPT_ROLLUP_SQL,
        "tool_rollup": wasted_cte_sql() + rollups.TOOL_ROLLUP_SQL,
        "top_tools": wasted_cte_sql() + rollups.TOP_TOOLS_SQL,
        "category_summary": wasted_cte_sql() + rollups.CATEGORY_SUMMARY_SQL,
        "audit_totals": wasted_cte_sql() + rollups.AUDIT_TOTALS_SQL.format(healthy=healthy),
        "waste_drilldown": wasted_cte_sql() + rollups.DRILLDOWN_SQL.format(healthy=healthy),
        "seat_reclaim_worklist": wasted_cte_sql() + rollups.RECLAIM_WORKLIST_SQL,
    }
