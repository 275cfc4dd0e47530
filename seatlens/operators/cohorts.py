"""Cohort retention of tool users.

A cohort is the earliest billing month of an (employee, tool) pair, taken as
stored, months without logins included.  Retention per cohort, tool and month
offset counts history rows with logins against all history rows of that cell:
neither count is distinct, so two seats of one tool count a person twice, and
the denominator is the rows present that month, not the cohort's size.

History is the largest table and a shared pool account holds a tenth of it,
so every operator here combines rows before they cross the network: per-pair
minima and per-(pair, month) counts are map-side combined aggregates, and
the row-level back-join is salted for hot pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions import month_offset, month_start, rounded_percentage
from seatlens.operators.lookup import broadcast_or_salted_join
from seatlens.operators.skew import hot_from_counts
from seatlens.session import cut_lineage

PAIR = ["emp_id", "tool_name"]
HORIZON = 12


def _keyed(history: DataFrame) -> DataFrame:
    return history.where(F.col("emp_id").isNotNull() & F.col("tool_name").isNotNull())


def cohort_assignment(history: DataFrame) -> DataFrame:
    """Each (emp_id, tool_name) pair, NULLs included as values, with its
    earliest billing month."""
    return history.groupBy(*PAIR).agg(F.min("billing_month").alias("cohort_month"))


def cohort_activity(history: DataFrame) -> DataFrame:
    """Every history row with non-NULL pair, with its cohort month and whole
    month offset; repeated rows stay repeated."""
    rows = _keyed(history).select(*PAIR, "billing_month", "login_count")
    # One row per pair, materialised once: the size check, the hot-pair
    # search and the join all read it.
    pairs = cut_lineage(
        rows.groupBy(*PAIR).agg(F.min("billing_month").alias("cohort_month"), F.count(F.lit(1)).alias("_rows"))
    )
    hot = hot_from_counts(pairs, PAIR, "_rows")
    joined = broadcast_or_salted_join(rows, pairs.drop("_rows"), PAIR, hot=hot)
    return joined.select(
        *PAIR,
        "cohort_month",
        "billing_month",
        month_offset("billing_month", "cohort_month").alias("months_active"),
        "login_count",
    )


def month_counts(history: DataFrame) -> DataFrame:
    """Rows with logins and all rows per (emp_id, tool_name, billing_month),
    for history rows with a non-NULL pair.  Map-side combined, so repeated
    rows and hot pairs shrink before the shuffle."""
    return (
        _keyed(history)
        .groupBy(*PAIR, "billing_month")
        .agg(
            F.count_if(F.col("login_count") > 0).alias("active"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def cells_from_month_counts(per_month: DataFrame) -> DataFrame:
    """Active and total rows per (cohort_month, tool_name, months_active),
    offsets 0 to 11, from one row of counts per (pair, billing month).

    The window that finds each pair's cohort sees at most one row per
    distinct month of the pair, however many history rows the pair holds."""
    with_cohort = per_month.withColumn("cohort_month", F.min("billing_month").over(Window.partitionBy(*PAIR)))
    return (
        with_cohort.withColumn("months_active", month_offset("billing_month", "cohort_month"))
        .where(F.col("months_active").between(0, HORIZON - 1))
        .groupBy("cohort_month", "tool_name", "months_active")
        .agg(F.sum("active").alias("active_users"), F.sum("rows").alias("total_users"))
    )


def cohort_cells(history: DataFrame) -> DataFrame:
    """Active and total history rows per (cohort_month, tool_name,
    months_active), offsets 0 to 11, unordered."""
    return cells_from_month_counts(month_counts(history))


def retention_from_cells(cells: DataFrame) -> DataFrame:
    return cells.select(
        "cohort_month",
        "tool_name",
        "months_active",
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("total_users").cast("bigint").alias("total_users"),
        rounded_percentage("active_users", "total_users").alias("retention_percentage"),
    ).orderBy("cohort_month", "tool_name", "months_active")


def cohort_retention(history: DataFrame) -> DataFrame:
    """Retention per cohort month, tool and offset 0 to 11, in that order."""
    return retention_from_cells(cohort_cells(history))


def approx_active_people(history: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct people with logins per tool and calendar month.

    Ids are sketched with a prefix, since sketches skip empty texts.  Uses
    DataSketches HLL sketches, which merge on the map side, so no group
    is gathered in one place.  Small groups are counted exactly (the sketch
    keeps individual hashes until it fills), and lg_config_k 14 gives a
    relative standard error of about 0.8 percent, so an estimate 5 percent
    off is a six-sigma event."""
    return (
        _keyed(history)
        .where(F.col("login_count") > 0)
        .groupBy("tool_name", month_start("billing_month").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "emp_id"), lg_config_k)).alias("active_people"))
    )


# DuckDB statements over historical_usage_logs.
COHORT_ASSIGNMENT_SQL = """
SELECT emp_id, tool_name, min(billing_month) AS cohort_month
FROM historical_usage_logs GROUP BY emp_id, tool_name
"""

COHORT_ACTIVITY_SQL = """
WITH keyed AS (
  SELECT * FROM historical_usage_logs WHERE emp_id IS NOT NULL AND tool_name IS NOT NULL
), pairs AS (
  SELECT emp_id, tool_name, min(billing_month) AS cohort_month FROM keyed GROUP BY emp_id, tool_name
)
SELECT k.emp_id, k.tool_name, p.cohort_month, k.billing_month,
       CAST((year(k.billing_month) - year(p.cohort_month)) * 12
            + month(k.billing_month) - month(p.cohort_month) AS INTEGER) AS months_active,
       k.login_count
FROM keyed k JOIN pairs p ON k.emp_id = p.emp_id AND k.tool_name = p.tool_name
"""

COHORT_RETENTION_SQL = """
WITH activity AS (""" + COHORT_ACTIVITY_SQL + """)
SELECT cohort_month, tool_name, months_active,
       count(*) FILTER (WHERE login_count > 0) AS active_users,
       count(*) AS total_users,
       round(CAST(count(*) FILTER (WHERE login_count > 0) AS DOUBLE) / count(*) * 100, 2) AS retention_percentage
FROM activity WHERE months_active BETWEEN 0 AND 11
GROUP BY cohort_month, tool_name, months_active
ORDER BY cohort_month, tool_name, months_active
"""


def seat_utilisation_trend(history: DataFrame) -> DataFrame:
    """Per tool and calendar month: distinct seats with history, distinct
    seats with any logins, and the rounded percentage, month by month.

    A companion to retention that follows seats rather than cohorts.  Rows
    are first combined per (tool, month, seat), then per (tool, month); both
    aggregates combine on the map side, so a seat or tool with most of the
    rows never gathers in one task."""
    per_seat = (
        history.where(F.col("tool_name").isNotNull())
        .groupBy("tool_name", month_start("billing_month").alias("month"), "sub_id")
        .agg(F.max(F.coalesce(F.col("login_count") > 0, F.lit(False))).alias("_active"))
    )
    return (
        per_seat.groupBy("tool_name", "month")
        .agg(F.count(F.lit(1)).alias("seats"), F.count_if("_active").alias("active_seats"))
        .withColumn("utilisation_percentage", rounded_percentage("active_seats", "seats"))
        .orderBy("tool_name", "month")
    )


SEAT_UTILISATION_TREND_SQL = """
WITH per_seat AS (
  SELECT tool_name, CAST(date_trunc('month', billing_month) AS DATE) AS month, sub_id,
         bool_or(coalesce(login_count > 0, false)) AS active
  FROM historical_usage_logs WHERE tool_name IS NOT NULL
  GROUP BY tool_name, month, sub_id
)
SELECT tool_name, month, count(*) AS seats, count(*) FILTER (WHERE active) AS active_seats,
       round(CAST(count(*) FILTER (WHERE active) AS DOUBLE) / count(*) * 100, 2) AS utilisation_percentage
FROM per_seat GROUP BY tool_name, month ORDER BY tool_name, month
"""


def cost_per_active_user(history: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per tool and calendar month: the seats with history that month, the
    distinct people who logged in, the monthly cost of those seats (each
    seat's current price while its licence status is exactly Active) and that
    cost divided by the people; NULL when nobody logged in.

    Seats and people are each reduced with map-side combining before their
    shuffles; the only large join is seat-months to seat prices on sub_id,
    and the two results meet on the small (tool, month) grid."""
    rows = history.where(F.col("tool_name").isNotNull()).select(
        "tool_name", month_start("billing_month").alias("month"), "sub_id", "emp_id", "login_count"
    )
    seat_months = rows.select("tool_name", "month", "sub_id").distinct()
    prices = (
        subscriptions.where(F.col("license_status") == "Active")
        .groupBy("sub_id")
        .agg(F.max("monthly_cost").alias("monthly_cost"))
    )
    paid = (
        seat_months.join(prices, "sub_id", "left")
        .groupBy("tool_name", "month")
        .agg(
            F.count(F.lit(1)).alias("seats"),
            F.coalesce(F.sum("monthly_cost"), F.lit(0)).cast("decimal(28,2)").alias("paid_monthly_cost"),
        )
    )
    people = (
        rows.where((F.col("login_count") > 0) & F.col("emp_id").isNotNull())
        .select("tool_name", "month", "emp_id")
        .distinct()
        .groupBy("tool_name", "month")
        .agg(F.count(F.lit(1)).alias("active_people"))
    )
    return (
        paid.join(people, ["tool_name", "month"], "left")
        .select(
            "tool_name",
            "month",
            "seats",
            F.coalesce(F.col("active_people"), F.lit(0)).alias("active_people"),
            "paid_monthly_cost",
            F.try_divide(F.col("paid_monthly_cost").cast("double"), F.col("active_people").cast("double")).alias(
                "cost_per_active_person"
            ),
        )
        .orderBy("tool_name", "month")
    )


COST_PER_ACTIVE_USER_SQL = """
WITH rows AS (
  SELECT tool_name, CAST(date_trunc('month', billing_month) AS DATE) AS month, sub_id, emp_id, login_count
  FROM historical_usage_logs WHERE tool_name IS NOT NULL
), prices AS (
  SELECT sub_id, max(monthly_cost) AS monthly_cost FROM subscriptions
  WHERE license_status = 'Active' GROUP BY sub_id
), paid AS (
  SELECT s.tool_name, s.month, count(*) AS seats,
         CAST(coalesce(sum(p.monthly_cost), 0) AS DECIMAL(28,2)) AS paid_monthly_cost
  FROM (SELECT DISTINCT tool_name, month, sub_id FROM rows) s
  LEFT JOIN prices p ON p.sub_id = s.sub_id
  GROUP BY s.tool_name, s.month
), people AS (
  SELECT tool_name, month, count(DISTINCT emp_id) AS active_people
  FROM rows WHERE login_count > 0 AND emp_id IS NOT NULL GROUP BY tool_name, month
)
SELECT paid.tool_name, paid.month, seats, coalesce(active_people, 0) AS active_people, paid_monthly_cost,
       CAST(paid_monthly_cost AS DOUBLE) / nullif(CAST(active_people AS DOUBLE), 0) AS cost_per_active_person
FROM paid LEFT JOIN people ON people.tool_name = paid.tool_name AND people.month = paid.month
ORDER BY paid.tool_name, paid.month
"""


def retention_by_department(history: DataFrame, employees: DataFrame) -> DataFrame:
    """Cohort retention split by the holder's department: where adoption of
    a tool fades.

    Cohorts and offsets are those of cohort_retention.  Each (employee,
    tool) pair takes the departments of its employee's rows in the staff
    table (distinct values; a pair whose employee has no row falls under a
    NULL department, and an employee listed under two departments counts in
    both).  History is combined per (pair, month) before anything else, and
    departments are attached to those counts with a broadcast or salted
    join, so a pool account holding many seats spreads over tasks."""
    per_month = month_counts(history)
    with_cohort = per_month.withColumn("cohort_month", F.min("billing_month").over(Window.partitionBy(*PAIR)))
    departments = employees.select("emp_id", "department").where(F.col("emp_id").isNotNull()).distinct()
    placed = broadcast_or_salted_join(with_cohort, departments, ["emp_id"], "left")
    cells = (
        placed.withColumn("months_active", month_offset("billing_month", "cohort_month"))
        .where(F.col("months_active").between(0, HORIZON - 1))
        .groupBy("department", "cohort_month", "tool_name", "months_active")
        .agg(F.sum("active").alias("active_users"), F.sum("rows").alias("total_users"))
    )
    return cells.select(
        "department",
        "cohort_month",
        "tool_name",
        "months_active",
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("total_users").cast("bigint").alias("total_users"),
        rounded_percentage("active_users", "total_users").alias("retention_percentage"),
    ).orderBy(F.col("department").asc_nulls_first(), "cohort_month", "tool_name", "months_active")


RETENTION_BY_DEPARTMENT_SQL = """
WITH keyed AS (
  SELECT * FROM historical_usage_logs WHERE emp_id IS NOT NULL AND tool_name IS NOT NULL
), pairs AS (
  SELECT emp_id, tool_name, min(billing_month) AS cohort_month FROM keyed GROUP BY emp_id, tool_name
), departments AS (
  SELECT DISTINCT emp_id, department FROM employees WHERE emp_id IS NOT NULL
), activity AS (
  SELECT d.department, p.cohort_month, k.tool_name,
         CAST((year(k.billing_month) - year(p.cohort_month)) * 12
              + month(k.billing_month) - month(p.cohort_month) AS INTEGER) AS months_active,
         k.login_count
  FROM keyed k
  JOIN pairs p ON k.emp_id = p.emp_id AND k.tool_name = p.tool_name
  LEFT JOIN departments d ON d.emp_id = k.emp_id
)
SELECT department, cohort_month, tool_name, months_active,
       count(*) FILTER (WHERE login_count > 0) AS active_users, count(*) AS total_users,
       round(CAST(count(*) FILTER (WHERE login_count > 0) AS DOUBLE) / count(*) * 100, 2) AS retention_percentage
FROM activity WHERE months_active BETWEEN 0 AND 11
GROUP BY department, cohort_month, tool_name, months_active
ORDER BY department NULLS FIRST, cohort_month, tool_name, months_active
"""
