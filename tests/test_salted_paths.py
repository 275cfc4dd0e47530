"""The queries give the same rows when their holder and pair joins take the
salted shuffle path that large tables use."""

import pytest

import seatlens.operators.lookup as lookup
from seatlens.plans import audit, bi, cohorts, governance
from tests.conftest import assert_same_rows, table_dirs

CASES = [
    (audit, "waste_report"),
    (audit, "dept_rollup"),
    (bi, "wasted_licenses_detail"),
    (bi, "rule_divergence"),
    (cohorts, "cohort_activity"),
    (cohorts, "tool_retention_by_department"),
    (governance, "entitlement_drift"),
]


@pytest.fixture()
def no_broadcast(monkeypatch):
    calls = []

    def never_fits(df, *args, **kwargs):
        calls.append(df)
        return False

    monkeypatch.setattr(lookup, "fits_broadcast", never_fits)
    return calls


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_salted_path_matches_reference_sql(spark, no_broadcast, module, name):
    folder = table_dirs()[-1]
    df = getattr(module, name)(spark, folder)
    assert no_broadcast, "the query did not reach the size check"
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan  # the pool account is hot, so the join is salted
    assert_same_rows(df, module.reference_sql()[name], folder, ordered=name in ("dept_rollup", "entitlement_drift", "tool_retention_by_department"))
