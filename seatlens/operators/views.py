"""Results behind the BI views, under the view rules.

The detail view matches usage on the seat id alone (its holder and tool come
from the seat), compares statuses after trimming spaces and lower-casing,
truncates the login count to an integer and uses a fixed at-risk bound of 4.
It carries no seat id, so identical rows are legitimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions import lenient_int, norm_status
from seatlens.operators.classify import view_logins, view_tier
from seatlens.operators.lookup import broadcast_or_salted_join

DETAIL_COLUMNS = [
    "emp_id",
    "employee_name",
    "department",
    "employee_status",
    "tool_name",
    "monthly_cost",
    "last_login_date",
    "logins_last_30_days",
    "waste_category",
]


def view_join(employees: DataFrame, subscriptions: DataFrame, usage_logs: DataFrame) -> DataFrame:
    """Seats whose tidied status is active, with holder and every usage row of
    the seat id.  The usage row's own holder and tool are kept as usage_emp_id
    and usage_tool_name, and its raw count as usage_logins."""
    seats = subscriptions.select("sub_id", "emp_id", "tool_name", "monthly_cost", "license_status").where(
        norm_status("license_status") == "active"
    )
    staff = employees.select(
        "emp_id", F.col("name").alias("employee_name"), "department", F.col("status").alias("employee_status")
    )
    usage = usage_logs.select(
        "sub_id",
        F.col("emp_id").alias("usage_emp_id"),
        F.col("tool_name").alias("usage_tool_name"),
        "last_login_date",
        F.col("logins_last_30_days").alias("usage_logins"),
        view_logins(F.col("logins_last_30_days")).alias("logins_last_30_days"),
    )
    return broadcast_or_salted_join(seats, staff, ["emp_id"]).join(usage, "sub_id")


def view_ledger(employees: DataFrame, subscriptions: DataFrame, usage_logs: DataFrame) -> DataFrame:
    """Active seats (tidied status) with holder and usage matched on seat id,
    labelled under the view rules.  Keeps sub_id and seats that are not waste
    (waste_category NULL)."""
    joined = view_join(employees, subscriptions, usage_logs)
    return joined.withColumn(
        "waste_category", view_tier(F.col("employee_status"), F.col("logins_last_30_days"))
    )


def wasted_licenses_detail(employees: DataFrame, subscriptions: DataFrame, usage_logs: DataFrame) -> DataFrame:
    """Wasted seats under the view rules, one row per employee, seat and usage match."""
    return (
        view_ledger(employees, subscriptions, usage_logs)
        .where(F.col("waste_category").isNotNull())
        .select(*DETAIL_COLUMNS)
    )


def executive_waste_summary(detail: DataFrame) -> DataFrame:
    """Seats and cost of the detail view per tool and waste category, largest
    monthly waste first.  A NULL tool is a group; an all-NULL sum stays NULL."""
    return (
        detail.groupBy("tool_name", "waste_category")
        .agg(
            F.count("emp_id").alias("unused_license_count"),
            F.sum("monthly_cost").cast("decimal(28,2)").alias("total_monthly_waste"),
        )
        .withColumn("total_annualized_waste", (F.col("total_monthly_waste") * 12).cast("decimal(28,2)"))
        .orderBy(
            F.col("total_monthly_waste").desc_nulls_last(),
            F.col("tool_name").asc_nulls_first(),
            F.col("waste_category").asc(),
        )
    )


def lenient_login_counts(usage_landing: DataFrame) -> DataFrame:
    """Raw text login counts with the integer the BI views would read."""
    return usage_landing.select(
        "sub_id",
        F.col("logins_last_30_days").alias("logins_text"),
        lenient_int("logins_last_30_days").alias("logins_int"),
    )


# DuckDB statements of the view results over tables registered under their names.
WASTED_LICENSES_DETAIL_SQL = """
SELECT e.emp_id, e.name AS employee_name, e.department, e.status AS employee_status,
       s.tool_name, s.monthly_cost, u.last_login_date,
       CAST(trunc(u.logins_last_30_days) AS BIGINT) AS logins_last_30_days,
       CASE WHEN lower(trim(e.status, ' ')) = 'terminated' THEN 'Terminated Employee'
            WHEN CAST(trunc(u.logins_last_30_days) AS BIGINT) <= 0 THEN 'Zombie License'
            ELSE 'At-Risk License' END AS waste_category
FROM employees e
JOIN subscriptions s ON s.emp_id = e.emp_id
JOIN usage_logs u ON u.sub_id = s.sub_id
WHERE lower(trim(s.license_status, ' ')) = 'active'
  AND (lower(trim(e.status, ' ')) = 'terminated'
       OR CAST(trunc(u.logins_last_30_days) AS BIGINT) <= 4)
"""

EXECUTIVE_WASTE_SUMMARY_SQL = (
    "WITH detail AS ("
    + WASTED_LICENSES_DETAIL_SQL
    + """)
SELECT tool_name, waste_category, count(emp_id) AS unused_license_count,
       CAST(sum(monthly_cost) AS DECIMAL(28,2)) AS total_monthly_waste,
       CAST(sum(monthly_cost) * 12 AS DECIMAL(28,2)) AS total_annualized_waste
FROM detail GROUP BY tool_name, waste_category
ORDER BY total_monthly_waste DESC NULLS LAST, tool_name ASC NULLS FIRST, waste_category
"""
)

LENIENT_LOGIN_COUNTS_SQL = r"""
SELECT sub_id, logins_last_30_days AS logins_text,
       CASE WHEN logins_last_30_days IS NULL THEN NULL
            WHEN regexp_extract(logins_last_30_days, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) = '' THEN 0
            ELSE coalesce(TRY_CAST(regexp_extract(logins_last_30_days, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS BIGINT),
                          CASE WHEN regexp_extract(logins_last_30_days, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) LIKE '-%'
                               THEN -9223372036854775808 ELSE 9223372036854775807 END)
       END AS logins_int
FROM usage_landing
"""
