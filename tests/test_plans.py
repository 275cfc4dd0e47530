"""Plan shape: no Python evaluation, no Cartesian products, pushed filters."""

import pytest

from seatlens.plans import audit, bi, checks, cohorts, governance, idle, provisioning, refresh
from tests.conftest import table_dirs

QUERIES = [
    audit.waste_report,
    audit.dept_rollup,
    audit.audit_totals,
    bi.wasted_licenses_detail,
    bi.executive_waste_summary,
    bi.rule_divergence,
    cohorts.cohort_retention,
    cohorts.cohort_activity,
    checks.orphan_keys,
    provisioning.billing_month_spine,
    idle.waste_trend_by_month,
    idle.idle_seat_cost,
    governance.unaudited_seats,
    refresh.audit_changes,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian_product(spark, query):
    plan = physical_plan(query(spark, table_dirs()[0]))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_active_status_reaches_the_scan(spark):
    plan = physical_plan(audit.waste_report(spark, table_dirs()[0]))
    assert "EqualTo(license_status,Active)" in plan


def test_retention_scans_history_once(spark):
    df = cohorts.cohort_retention(spark, table_dirs()[0])
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_worklist_limits_each_department_before_the_shuffle(spark):
    plan = physical_plan(audit.seat_reclaim_worklist(spark, table_dirs()[0]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
