"""Seat governance checks beyond usage: entitlement drift and duplicate seats.

Entitlement drift: an active seat whose tool the entitlement policy does not
grant to its holder's department (staff of departments without a policy, or
without a department, are granted the default tool only).  Duplicate seats:
one holder with several active seats of the same tool; all but the cheapest
could be cancelled.  Both use the exact `Active` status of the report rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions import norm_status
from seatlens.operators.ledger import holders
from seatlens.operators.lookup import broadcast_or_salted_join, lookup_join
from seatlens.operators.seats import DEFAULT_TOOL

TOTAL = "decimal(28,2)"


def _active(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select("sub_id", "emp_id", "tool_name", "monthly_cost").where(
        F.col("license_status") == "Active"
    )


def entitlement_drift(
    subscriptions: DataFrame, employees: DataFrame, department_tools: DataFrame, default_tool: str = DEFAULT_TOOL
) -> DataFrame:
    """Active seats outside the policy, per department and tool: seats and
    their monthly and annual cost, largest monthly cost first.  Repeated rows
    of a seat count once, at the highest cost."""
    distinct_seats = _active(subscriptions).groupBy("sub_id", "emp_id", "tool_name").agg(F.max("monthly_cost").alias("monthly_cost"))
    departments = holders(employees).select("emp_id", "department").distinct()
    seats = broadcast_or_salted_join(distinct_seats, departments, ["emp_id"])
    listed = department_tools.select("department").distinct().withColumn("_listed", F.lit(True))
    granted = department_tools.select("department", "tool_name").distinct().withColumn("_granted", F.lit(True))
    flagged = lookup_join(lookup_join(seats, listed, ["department"], "left"), granted, ["department", "tool_name"], "left")
    entitled = F.when(F.col("_listed"), F.coalesce(F.col("_granted"), F.lit(False))).otherwise(
        F.coalesce(F.col("tool_name") == F.lit(default_tool), F.lit(False))
    )
    return (
        flagged.where(~entitled)
        .groupBy("department", "tool_name")
        .agg(
            F.count(F.lit(1)).alias("drift_seats"),
            F.coalesce(F.sum("monthly_cost"), F.lit(0)).cast(TOTAL).alias("monthly_cost"),
        )
        .withColumn("annual_cost", (F.col("monthly_cost") * 12).cast(TOTAL))
        .orderBy(
            F.col("monthly_cost").desc(), F.col("department").asc_nulls_first(), F.col("tool_name").asc_nulls_first()
        )
    )


def duplicate_seats(subscriptions: DataFrame) -> DataFrame:
    """Holders with more than one distinct active seat of one tool: seats,
    their monthly cost and the monthly cost of all but the cheapest seat.
    Repeated rows of one seat count once."""
    distinct_seats = (
        _active(subscriptions)
        .where(F.col("emp_id").isNotNull() & F.col("tool_name").isNotNull())
        .groupBy("emp_id", "tool_name", "sub_id")
        .agg(F.max("monthly_cost").alias("monthly_cost"))
    )
    return (
        distinct_seats.groupBy("emp_id", "tool_name")
        .agg(
            F.count(F.lit(1)).alias("seats"),
            F.coalesce(F.sum("monthly_cost"), F.lit(0)).cast(TOTAL).alias("monthly_cost"),
            F.coalesce(F.min("monthly_cost"), F.lit(0)).alias("_cheapest"),
        )
        .where(F.col("seats") > 1)
        .select(
            "emp_id",
            "tool_name",
            "seats",
            "monthly_cost",
            (F.col("monthly_cost") - F.col("_cheapest")).cast(TOTAL).alias("redundant_monthly_cost"),
        )
        .orderBy(F.col("redundant_monthly_cost").desc(), "emp_id", "tool_name")
    )


# DuckDB statements.
ENTITLEMENT_DRIFT_SQL = """
WITH seats AS (
  SELECT s.sub_id, s.tool_name, s.monthly_cost, e.department
  FROM (SELECT sub_id, emp_id, tool_name, max(monthly_cost) AS monthly_cost
        FROM subscriptions WHERE license_status = 'Active' GROUP BY sub_id, emp_id, tool_name) s
  JOIN (SELECT DISTINCT emp_id, department FROM employees) e ON e.emp_id = s.emp_id
), flagged AS (
  SELECT seats.*,
         EXISTS (SELECT 1 FROM department_tools p WHERE p.department = seats.department) AS listed,
         EXISTS (SELECT 1 FROM department_tools p
                 WHERE p.department = seats.department AND p.tool_name = seats.tool_name) AS granted
  FROM seats
)
SELECT department, tool_name, count(*) AS drift_seats,
       CAST(coalesce(sum(monthly_cost), 0) AS DECIMAL(28,2)) AS monthly_cost,
       CAST(coalesce(sum(monthly_cost), 0) * 12 AS DECIMAL(28,2)) AS annual_cost
FROM flagged
WHERE NOT (CASE WHEN listed THEN granted ELSE coalesce(tool_name = 'Chatterbay', false) END)
GROUP BY department, tool_name
ORDER BY monthly_cost DESC, department ASC NULLS FIRST, tool_name ASC NULLS FIRST
"""

DUPLICATE_SEATS_SQL = """
WITH seats AS (
  SELECT emp_id, tool_name, sub_id, max(monthly_cost) AS monthly_cost
  FROM subscriptions
  WHERE license_status = 'Active' AND emp_id IS NOT NULL AND tool_name IS NOT NULL
  GROUP BY emp_id, tool_name, sub_id
)
SELECT emp_id, tool_name, count(*) AS seats,
       CAST(coalesce(sum(monthly_cost), 0) AS DECIMAL(28,2)) AS monthly_cost,
       CAST(coalesce(sum(monthly_cost), 0) - coalesce(min(monthly_cost), 0) AS DECIMAL(28,2)) AS redundant_monthly_cost
FROM seats GROUP BY emp_id, tool_name HAVING count(*) > 1
ORDER BY redundant_monthly_cost DESC, emp_id, tool_name
"""


def category_overlap(subscriptions: DataFrame, tool_prices: DataFrame) -> DataFrame:
    """Holders with active seats of two or more different tools of one
    product category (two project trackers, two CRMs): the tools, the
    distinct seats and their monthly cost, largest cost first.

    Seats are de-duplicated per seat id, then grouped per holder and
    category; both steps combine on the map side, and no pairs of tools are
    formed, so a holder with thousands of seats costs no more than its rows."""
    categories = tool_prices.select("tool_name", "category")
    seats = (
        _active(subscriptions)
        .where(F.col("emp_id").isNotNull())
        .groupBy("emp_id", "tool_name", "sub_id")
        .agg(F.max("monthly_cost").alias("monthly_cost"))
    )
    with_category = lookup_join(seats, categories, ["tool_name"])
    return (
        with_category.groupBy("emp_id", "category")
        .agg(
            F.array_sort(F.collect_set("tool_name")).alias("tools"),
            F.count(F.lit(1)).alias("seats"),
            F.coalesce(F.sum("monthly_cost"), F.lit(0)).cast(TOTAL).alias("monthly_cost"),
        )
        .where(F.size("tools") > 1)
        .orderBy(F.col("monthly_cost").desc(), "emp_id", "category")
    )


CATEGORY_OVERLAP_SQL = """
WITH seats AS (
  SELECT emp_id, tool_name, sub_id, max(monthly_cost) AS monthly_cost
  FROM subscriptions
  WHERE license_status = 'Active' AND emp_id IS NOT NULL
  GROUP BY emp_id, tool_name, sub_id
)
SELECT s.emp_id, p.category, list_sort(list(DISTINCT s.tool_name)) AS tools, count(*) AS seats,
       CAST(coalesce(sum(s.monthly_cost), 0) AS DECIMAL(28,2)) AS monthly_cost
FROM seats s JOIN tool_prices p ON p.tool_name = s.tool_name
GROUP BY s.emp_id, p.category
HAVING count(DISTINCT s.tool_name) > 1
ORDER BY monthly_cost DESC, s.emp_id, p.category
"""


def unaudited_seats(subscriptions: DataFrame, employees: DataFrame, usage_logs: DataFrame) -> DataFrame:
    """Active paid seats that the audit's ledger leaves out, with the first
    reason that holds and their highest monthly cost:

    * licence status: active only once spaces and case are ignored
    * no employee: no holder of the seat is on the staff list
    * no usage: the usage snapshot does not name the seat
    * usage mismatch: the snapshot names another holder or tool

    Every active seat is either here or in the ledger; repeated rows change
    nothing."""
    key = ["sub_id", "emp_id", "tool_name"]
    yes = F.lit(True)
    active = subscriptions.where(norm_status("license_status") == "active").select(
        *key, "monthly_cost", (F.col("license_status") == "Active").alias("_exact")
    )
    staff = employees.select("emp_id").distinct().withColumn("_staffed", yes)
    used = usage_logs.select(*key).distinct().withColumn("_used", yes)
    rows = broadcast_or_salted_join(active, staff, ["emp_id"], "left").join(used, key, "left")
    held = F.col("_exact") & F.col("_staffed").isNotNull()
    seats = rows.groupBy("sub_id").agg(
        F.max("monthly_cost").alias("monthly_cost"),
        F.bool_or("_exact").alias("_exact"),
        F.bool_or(held).alias("_held"),
        F.bool_or(held & F.col("_used").isNotNull()).alias("_audited"),
    )
    named = usage_logs.select("sub_id").distinct().withColumn("_named", yes)
    reason = (
        F.when(~F.col("_exact"), "licence status")
        .when(~F.col("_held"), "no employee")
        .when(F.col("_named").isNull(), "no usage")
        .otherwise("usage mismatch")
    )
    return seats.where(~F.col("_audited")).join(named, "sub_id", "left").select(
        "sub_id", reason.alias("reason"), "monthly_cost"
    )


UNAUDITED_SEATS_SQL = """
WITH active AS (
  SELECT s.*, s.license_status = 'Active' AS exact, s.emp_id IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL) AS staffed
  FROM subscriptions s WHERE lower(trim(s.license_status, ' ')) = 'active'
), seats AS (
  SELECT sub_id, max(monthly_cost) AS monthly_cost, bool_or(exact) AS exact,
         bool_or(exact AND coalesce(staffed, false)) AS held
  FROM active GROUP BY sub_id
)
SELECT sub_id,
       CASE WHEN NOT exact THEN 'licence status' WHEN NOT held THEN 'no employee'
            WHEN sub_id NOT IN (SELECT sub_id FROM usage_logs WHERE sub_id IS NOT NULL) THEN 'no usage'
            ELSE 'usage mismatch' END AS reason, monthly_cost
FROM seats
WHERE NOT EXISTS (
  SELECT 1 FROM active a JOIN usage_logs u ON u.sub_id = a.sub_id AND u.emp_id = a.emp_id AND u.tool_name = a.tool_name
  WHERE a.sub_id = seats.sub_id AND a.exact AND a.staffed)
"""
