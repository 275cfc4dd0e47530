import datetime as dt

import pytest

from seatlens.operators import cohorts

D = dt.date


def test_cohort_month_is_not_moved_to_the_first(spark):
    df = spark.createDataFrame(
        [("E1", "A", D(2024, 1, 15), 1), ("E1", "A", D(2024, 2, 1), 0)],
        "emp_id string, tool_name string, billing_month date, login_count bigint",
    )
    got = [tuple(r) for r in cohorts.cohort_retention(df).collect()]
    assert got == [(D(2024, 1, 15), "A", 0, 1, 1, 100.0), (D(2024, 1, 15), "A", 1, 0, 1, 0.0)]


def test_approx_active_people_within_five_percent(spark, tmp_path):
    rows = [(f"E{i % 700}", "A", D(2024, 1 + i % 3, 1 + i % 2 * 14), 1 + i % 4) for i in range(6000)]
    df = spark.createDataFrame(rows, "emp_id string, tool_name string, billing_month date, login_count bigint")
    got = {r.month: r.active_people for r in cohorts.approx_active_people(df).collect()}
    exact = {}
    for emp, _, month, _ in rows:
        exact.setdefault(month.replace(day=1), set()).add(emp)
    assert set(got) == set(exact)
    for month, people in exact.items():
        assert abs(got[month] - len(people)) <= 0.05 * len(people)


def test_seat_utilisation_trend(spark):
    rows = [
        ("S1", "E1", "A", D(2024, 1, 1), 0),
        ("S1", "E1", "A", D(2024, 1, 1), 3),  # a re-sent row with logins makes the seat active
        ("S2", "E2", "A", D(2024, 1, 15), None),
        ("S3", "E3", "A", D(2024, 2, 1), 0),
        ("S4", "E4", None, D(2024, 1, 1), 5),
    ]
    df = spark.createDataFrame(rows, "sub_id string, emp_id string, tool_name string, billing_month date, login_count bigint")
    got = [tuple(r) for r in cohorts.seat_utilisation_trend(df).collect()]
    assert got == [("A", D(2024, 1, 1), 2, 1, 50.0), ("A", D(2024, 2, 1), 1, 0, 0.0)]


@pytest.mark.parametrize("which", [0, -1])
def test_approx_active_people_on_tables_within_five_percent(spark, which):
    from tests.conftest import duck, table_dirs
    from seatlens.plans import cohorts as cohort_queries

    folder = table_dirs()[which]
    got = {(r.tool_name, r.month): r.active_people for r in cohort_queries.approx_active_people(spark, folder).collect()}
    exact = {
        (t, m): n
        for t, m, n in duck(folder)
        .execute(
            "SELECT tool_name, CAST(date_trunc('month', billing_month) AS DATE), count(DISTINCT emp_id) "
            "FROM historical_usage_logs WHERE emp_id IS NOT NULL AND tool_name IS NOT NULL AND login_count > 0 "
            "GROUP BY 1, 2"
        )
        .fetchall()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
