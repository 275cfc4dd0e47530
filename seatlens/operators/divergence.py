"""Seats on which the report rules and the BI view rules disagree.

Both rule sets are applied to the same tables; each seat gets the set of
tiers (terminated, zombie, at_risk) that its rows receive under each, and a
seat is listed when the two sets differ.  Each rule set is one pass; the
comparison is one grouped aggregate keyed by seat id with partial
aggregation, so repeated rows of one seat combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.operators.classify import report_tier, view_tier
from seatlens.operators.views import view_join
from seatlens.rules import (
    DEFAULT_RULES,
    VIEW_LABEL_AT_RISK,
    VIEW_LABEL_TERMINATED,
    VIEW_LABEL_ZOMBIE,
    AuditRules,
)


def _tier(label_col: F.Column, terminated: str, zombie: str, at_risk: str) -> F.Column:
    return (
        F.when(label_col == terminated, F.lit("terminated"))
        .when(label_col == zombie, F.lit("zombie"))
        .when(label_col == at_risk, F.lit("at_risk"))
    )


def rule_divergence(
    subscriptions: DataFrame,
    employees: DataFrame,
    usage_logs: DataFrame,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """One row per seat whose report tiers differ from its view tiers.

    Both rule sets come from one join: a row of the report ledger (exact
    `Active`, usage matched on seat, holder and tool) is always a row of the
    view join (tidied `active`, usage matched on seat id), so the report rows
    are the view-join rows that also pass the report's exact tests.
    """
    joined = view_join(employees, subscriptions, usage_logs)
    in_report = (
        (F.col("license_status") == "Active")
        & (F.col("usage_emp_id") == F.col("emp_id"))
        & (F.col("usage_tool_name") == F.col("tool_name"))
    )
    report_label = report_tier(F.col("employee_status"), F.col("usage_logins"), rules)
    view_label = view_tier(F.col("employee_status"), F.col("logins_last_30_days"))
    tiers = joined.select(
        "sub_id",
        F.when(in_report, _tier(report_label, rules.label_terminated, rules.label_zombie, rules.label_at_risk)).alias(
            "_report"
        ),
        _tier(view_label, VIEW_LABEL_TERMINATED, VIEW_LABEL_ZOMBIE, VIEW_LABEL_AT_RISK).alias("_view"),
    ).where(F.col("_report").isNotNull() | F.col("_view").isNotNull())
    per_seat = tiers.groupBy("sub_id").agg(
        F.array_sort(F.collect_set("_report")).alias("report_tiers"),
        F.array_sort(F.collect_set("_view")).alias("view_tiers"),
    )
    return per_seat.where(F.col("report_tiers") != F.col("view_tiers"))


RULE_DIVERGENCE_SQL = """
WITH report AS (
  SELECT s.sub_id,
         CASE WHEN e.status = 'Terminated' THEN 'terminated'
              WHEN u.logins_last_30_days = 0 THEN 'zombie'
              WHEN u.logins_last_30_days <= 4 THEN 'at_risk' END AS tier
  FROM subscriptions s
  JOIN employees e ON e.emp_id = s.emp_id
  JOIN usage_logs u ON u.sub_id = s.sub_id AND u.emp_id = s.emp_id AND u.tool_name = s.tool_name
  WHERE s.license_status = 'Active'
), view AS (
  SELECT s.sub_id,
         CASE WHEN lower(trim(e.status, ' ')) = 'terminated' THEN 'terminated'
              WHEN CAST(trunc(u.logins_last_30_days) AS BIGINT) <= 0 THEN 'zombie'
              WHEN CAST(trunc(u.logins_last_30_days) AS BIGINT) <= 4 THEN 'at_risk' END AS tier
  FROM employees e
  JOIN subscriptions s ON s.emp_id = e.emp_id
  JOIN usage_logs u ON u.sub_id = s.sub_id
  WHERE lower(trim(s.license_status, ' ')) = 'active'
), tiers AS (
  SELECT sub_id,
         coalesce(list_sort(list(DISTINCT tier) FILTER (WHERE src = 'r' AND tier IS NOT NULL)), []) AS report_tiers,
         coalesce(list_sort(list(DISTINCT tier) FILTER (WHERE src = 'v' AND tier IS NOT NULL)), []) AS view_tiers
  FROM (SELECT sub_id, tier, 'r' AS src FROM report UNION ALL SELECT sub_id, tier, 'v' AS src FROM view)
  GROUP BY sub_id
)
SELECT sub_id, report_tiers, view_tiers FROM tiers WHERE report_tiers <> view_tiers
"""
