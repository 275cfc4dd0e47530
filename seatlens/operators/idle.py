"""Waste over time, from the monthly usage history instead of the 30-day
snapshot.

History may hold several rows for a seat and month (repeats, re-sent counts,
the 1st and the 15th).  Everything here starts from one login count per seat
and calendar month, so repeated rows and arrival order change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions import month_start
from seatlens.operators.lookup import broadcast_or_salted_join
from seatlens.rules import VIEW_AT_RISK_BOUND


def seat_months(history: DataFrame) -> DataFrame:
    """The login count that counts for each seat and calendar month: the row
    loaded last; on a tie the highest count, NULL lowest.  Combined on the map
    side, so the many rows of one seat never gather in one task."""
    return (
        history.groupBy("sub_id", month_start("billing_month").alias("billing_month"))
        .agg(F.max(F.struct("loaded_at", "login_count")).alias("_last"))
        .select("sub_id", "billing_month", "_last.login_count")
    )


def waste_trend_by_month(
    subscriptions: DataFrame, employees: DataFrame, history: DataFrame, bound: int = VIEW_AT_RISK_BOUND
) -> DataFrame:
    """Seats with at most `bound` logins in a month, counted and costed per
    month, department and tool, with the running total of the cost.

    Only seats whose licence status is exactly Active and whose holder is on
    the staff list count.  Each seat costs its highest current price in the
    group once, NULL as 0; a NULL login count is not waste; rows without a
    department or tool are left out."""
    group = ["department", "tool_name"]
    seats = subscriptions.where((F.col("license_status") == "Active") & F.col("tool_name").isNotNull())
    staff = employees.where(F.col("department").isNotNull()).select("emp_id", "department").distinct()
    placed = (
        broadcast_or_salted_join(seats.select("sub_id", "emp_id", "tool_name", "monthly_cost"), staff, ["emp_id"])
        .groupBy("sub_id", *group)
        .agg(F.max("monthly_cost").alias("monthly_cost"))
    )
    idle = seat_months(history).where(F.col("login_count") <= bound)
    to_date = Window.partitionBy(*group).orderBy("billing_month")
    return (
        idle.join(placed, "sub_id")
        .groupBy("billing_month", *group)
        .agg(
            F.count(F.lit(1)).alias("wasted_licenses"),
            F.coalesce(F.sum("monthly_cost"), F.lit(0)).cast("decimal(28,2)").alias("monthly_waste"),
        )
        .withColumn("waste_to_date", F.sum("monthly_waste").over(to_date).cast("decimal(38,2)"))
    )


def idle_seat_cost(subscriptions: DataFrame, history: DataFrame) -> DataFrame:
    """Active seats whose latest months of history show no logins: since when,
    for how many months in a row, and what they cost meanwhile.

    A month without history or with a NULL count ends the run.  The window
    sees one row per calendar month of a seat."""
    prices = (
        subscriptions.where(F.col("license_status") == "Active")
        .groupBy("sub_id")
        .agg(F.max("monthly_cost").alias("monthly_cost"))
    )
    latest_first = Window.partitionBy("sub_id").orderBy(F.col("billing_month").desc())
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month_number = F.year("billing_month") * 12 + F.month("billing_month")
    run = (
        seat_months(history)
        .withColumn("_idle", F.min(F.coalesce(F.col("login_count") == 0, F.lit(False))).over(so_far))
        # Constant as long as no calendar month is missing.
        .withColumn("_step", month_number + F.row_number().over(latest_first))
        .withColumn("_unbroken", F.col("_step") == F.first("_step").over(so_far))
        .where(F.col("_idle") & F.col("_unbroken"))
        .groupBy("sub_id")
        .agg(
            F.min("billing_month").alias("idle_since"),
            F.max("billing_month").alias("idle_until"),
            F.count(F.lit(1)).cast("int").alias("idle_months"),
        )
    )
    return run.join(prices, "sub_id").select(
        "sub_id",
        "idle_since",
        "idle_until",
        "idle_months",
        "monthly_cost",
        (F.col("monthly_cost") * F.col("idle_months")).cast("decimal(28,2)").alias("idle_cost"),
    )


# DuckDB statements of the same results.
SEAT_MONTHS_SQL = """
SELECT sub_id, billing_month, login_count FROM (
  SELECT sub_id, CAST(date_trunc('month', billing_month) AS DATE) AS billing_month, login_count,
         row_number() OVER (PARTITION BY sub_id, date_trunc('month', billing_month)
                            ORDER BY loaded_at DESC, login_count DESC NULLS LAST) AS n
  FROM historical_usage_logs
) WHERE n = 1
"""

WASTE_TREND_BY_MONTH_SQL = """
WITH months AS (""" + SEAT_MONTHS_SQL + """), seats AS (
  SELECT s.sub_id, e.department, s.tool_name, max(s.monthly_cost) AS monthly_cost
  FROM subscriptions s JOIN employees e ON e.emp_id = s.emp_id
  WHERE s.license_status = 'Active' AND e.department IS NOT NULL AND s.tool_name IS NOT NULL
  GROUP BY ALL
), totals AS (
  SELECT billing_month, department, tool_name, count(DISTINCT sub_id) AS wasted_licenses,
         CAST(sum(coalesce(monthly_cost, 0)) AS DECIMAL(28,2)) AS monthly_waste
  FROM months JOIN seats USING (sub_id) WHERE login_count <= 4 GROUP BY ALL
)
SELECT *, CAST(sum(monthly_waste) OVER (PARTITION BY department, tool_name ORDER BY billing_month)
               AS DECIMAL(38,2)) AS waste_to_date
FROM totals
"""

IDLE_SEAT_COST_SQL = """
WITH months AS (""" + SEAT_MONTHS_SQL + """), latest AS (
  SELECT sub_id, max(billing_month) AS idle_until FROM months GROUP BY sub_id
), seats AS (
  SELECT sub_id, max(monthly_cost) AS monthly_cost FROM subscriptions
  WHERE license_status = 'Active' GROUP BY sub_id
), idle AS (
  SELECT m.sub_id, m.billing_month, l.idle_until FROM months m JOIN latest l USING (sub_id)
  WHERE m.login_count = 0
    AND (SELECT count(*) FROM months x
         WHERE x.sub_id = m.sub_id AND x.login_count = 0 AND x.billing_month >= m.billing_month)
        = date_diff('month', m.billing_month, l.idle_until) + 1
)
SELECT sub_id, min(billing_month) AS idle_since, max(idle_until) AS idle_until,
       CAST(count(*) AS INTEGER) AS idle_months, max(monthly_cost) AS monthly_cost,
       CAST(max(monthly_cost) * count(*) AS DECIMAL(28,2)) AS idle_cost
FROM idle JOIN seats USING (sub_id) GROUP BY sub_id
"""
