"""Seat ledger: each paid seat joined to its holder and its usage snapshot.

Two join shapes exist.  The audit report matches usage on the seat, its holder
and its tool together and keeps seats whose licence status is exactly
`Active`; the BI views match usage on the seat id alone (see views.py).
Joins are exact text equi-joins, so NULL keys match nothing and repeated rows
multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.operators.lookup import broadcast_or_salted_join

LEDGER_COLUMNS = [
    "sub_id",
    "emp_id",
    "tool_name",
    "monthly_cost",
    "license_status",
    "name",
    "email",
    "department",
    "emp_status",
    "last_login_date",
    "logins_last_30_days",
]

# DuckDB statement of the same rows, over tables registered under their names.
SEAT_LEDGER_SQL = """
SELECT s.sub_id, s.emp_id, s.tool_name, s.monthly_cost, s.license_status,
       e.name, e.email, e.department, e.status AS emp_status,
       u.last_login_date, u.logins_last_30_days
FROM subscriptions s
JOIN employees e ON e.emp_id = s.emp_id
JOIN usage_logs u
  ON u.sub_id = s.sub_id AND u.emp_id = s.emp_id AND u.tool_name = s.tool_name
WHERE s.license_status = 'Active'
"""


def holders(employees: DataFrame) -> DataFrame:
    """Employee columns as the ledger carries them."""
    return employees.select("emp_id", "name", "email", "department", F.col("status").alias("emp_status"))


def seat_ledger(subscriptions: DataFrame, employees: DataFrame, usage_logs: DataFrame) -> DataFrame:
    """Active seats with holder and usage, matched on seat, holder and tool.

    The status test reaches the Parquet scan as a pushed filter.  The holder
    join broadcasts the staff table when it is small and is otherwise salted
    for hot holders (a shared pool account may own a large share of all
    seats); the usage join is keyed by the near-unique seat id.
    """
    seats = subscriptions.select("sub_id", "emp_id", "tool_name", "monthly_cost", "license_status").where(
        F.col("license_status") == "Active"
    )
    with_holder = broadcast_or_salted_join(seats, holders(employees), ["emp_id"])
    usage = usage_logs.select("sub_id", "emp_id", "tool_name", "last_login_date", "logins_last_30_days")
    return with_holder.join(usage, ["sub_id", "emp_id", "tool_name"]).select(*LEDGER_COLUMNS)
