"""Refreshing the usage snapshot with a newer export of part of the seats, and
what a refresh changes in the audit and in the retention table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.operators import classify, ledger
from seatlens.rules import DEFAULT_RULES, AuditRules
from seatlens.sources.landing import LANDING_COLUMNS, is_header_repeat, parse_usage_landing, parsed_fields

USAGE_KEY = ["sub_id", "emp_id", "tool_name"]
CELL = ["cohort_month", "tool_name", "months_active"]


def _usable(sub_id: Column, logins: Column) -> Column:
    return sub_id.isNotNull() & (F.trim(sub_id) != "") & logins.isNotNull()


def rejected_usage(landing: DataFrame) -> DataFrame:
    """Export rows without a seat id or a readable login count, as exported."""
    fields = parsed_fields()
    usable = _usable(fields["sub_id"], fields["logins_last_30_days"])
    return landing.where(~is_header_repeat(LANDING_COLUMNS) & ~usable)


def newest_usage(landing: DataFrame) -> DataFrame:
    """One row per seat, holder and tool of the export's usable rows: the one
    with the latest login date (NULL last), then the highest login count."""
    accepted = parse_usage_landing(landing).where(_usable(F.col("sub_id"), F.col("logins_last_30_days")))
    return (
        accepted.withColumn("sub_id", F.trim("sub_id"))
        .groupBy(*USAGE_KEY)
        .agg(F.max(F.struct("last_login_date", "logins_last_30_days")).alias("_last"))
        .select(*USAGE_KEY, "_last.last_login_date", "_last.logins_last_30_days")
    )


def refreshed_usage(usage_logs: DataFrame, newest: DataFrame) -> DataFrame:
    """The snapshot with each row of `newest` in place of all rows of the same
    seat, holder and tool (NULL equals NULL); other rows stay, repeats included."""
    replaced = newest.select(*[F.col(c).alias(f"_{c}") for c in USAGE_KEY])
    same = [usage_logs[c].eqNullSafe(replaced[f"_{c}"]) for c in USAGE_KEY]
    return usage_logs.join(replaced, same, "left_anti").select(*newest.columns).unionByName(newest)


def audit_changes(
    subscriptions: DataFrame,
    employees: DataFrame,
    usage_logs: DataFrame,
    landing: DataFrame,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """Seats whose waste category differs between the audit of the snapshot
    and the audit of the refreshed one: new, resolved or moved.

    A seat with several audit rows has the gravest of their categories.  Only
    seats that the export names can change, so only they are audited."""
    newest = newest_usage(landing)
    named = newest.select("sub_id").distinct()
    seats = subscriptions.join(named, "sub_id", "left_semi")
    usage = usage_logs.join(named, "sub_id", "left_semi")
    grave = [rules.label_terminated, rules.label_zombie, rules.label_at_risk]
    rank = F.array_position(F.array(*[F.lit(label) for label in grave]), F.col("waste_category"))

    def audited(snapshot: DataFrame, after: bool) -> DataFrame:
        rows = classify.wasted(classify.classify_seats(ledger.seat_ledger(seats, employees, snapshot), rules), rules)
        return rows.select("sub_id", "monthly_cost", rank.alias("_rank"), F.lit(after).alias("_after"))

    def category(after: bool) -> Column:
        first = F.min(F.when(F.col("_after") == F.lit(after), F.col("_rank"))).cast("int")
        return F.get(F.array(*[F.lit(label) for label in grave]), first - 1)

    both = audited(usage, False).unionByName(audited(refreshed_usage(usage, newest), True))
    before, after = F.col("category_before"), F.col("category_after")
    return (
        both.groupBy("sub_id")
        .agg(
            category(False).alias("category_before"),
            category(True).alias("category_after"),
            F.max("monthly_cost").alias("monthly_cost"),
        )
        .where(~before.eqNullSafe(after))
        .select(
            "sub_id",
            "category_before",
            "category_after",
            F.when(before.isNull(), "new").when(after.isNull(), "resolved").otherwise("moved").alias("change"),
            "monthly_cost",
        )
    )


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Retention cells whose counts differ; a cell missing on one side counts 0 there."""
    counts = ["active_users", "total_users"]
    old = before.select(*CELL, *[F.col(c).alias(f"{c}_before") for c in counts])
    both = old.join(after.select(*CELL, *counts), CELL, "full").na.fill(0, [f"{c}_before" for c in counts] + counts)
    differs = F.lit(False)
    for c in counts:
        differs = differs | (F.col(c) != F.col(f"{c}_before"))
    return both.where(differs).select(*CELL, *[f"{c}_before" for c in counts], *counts)


# DuckDB statements; the second and third build on the first.
NEWEST_USAGE_SQL = """
SELECT sub_id, emp_id, tool_name, last_login_date, logins_last_30_days FROM (
  SELECT trim(sub_id, ' ') AS sub_id, emp_id, tool_name, last_login_date, logins_last_30_days,
         row_number() OVER (PARTITION BY trim(sub_id, ' '), emp_id, tool_name
                            ORDER BY last_login_date DESC NULLS LAST, logins_last_30_days DESC) AS n
  FROM ({landing}) WHERE trim(sub_id, ' ') <> '' AND logins_last_30_days IS NOT NULL
) WHERE n = 1
"""

REFRESHED_USAGE_SQL = """
SELECT sub_id, emp_id, tool_name, last_login_date, logins_last_30_days FROM usage_logs u
WHERE NOT EXISTS (SELECT 1 FROM ({newest}) n WHERE n.sub_id = u.sub_id
                  AND n.emp_id IS NOT DISTINCT FROM u.emp_id AND n.tool_name IS NOT DISTINCT FROM u.tool_name)
UNION ALL SELECT * FROM ({newest})
"""

AUDIT_CHANGES_SQL = """
WITH refreshed AS ({refreshed}), ranked AS (
  SELECT sub_id, monthly_cost, after,
         CASE WHEN status = 'Terminated' THEN 1 WHEN logins_last_30_days = 0 THEN 2
              WHEN logins_last_30_days <= {bound} THEN 3 END AS grade
  FROM (
    SELECT s.sub_id, s.monthly_cost, e.status, u.logins_last_30_days, u.after
    FROM subscriptions s JOIN employees e ON e.emp_id = s.emp_id
    JOIN (SELECT *, false AS after FROM usage_logs UNION ALL SELECT *, true FROM refreshed) u
      ON u.sub_id = s.sub_id AND u.emp_id = s.emp_id AND u.tool_name = s.tool_name
    WHERE s.license_status = 'Active'
  )
), seats AS (
  SELECT sub_id, min(grade) FILTER (WHERE NOT after) AS b, min(grade) FILTER (WHERE after) AS a,
         max(monthly_cost) AS monthly_cost
  FROM ranked WHERE grade IS NOT NULL GROUP BY sub_id
)
SELECT sub_id, ['{terminated}', '{zombie}', '{at_risk}'][b] AS category_before,
       ['{terminated}', '{zombie}', '{at_risk}'][a] AS category_after,
       CASE WHEN b IS NULL THEN 'new' WHEN a IS NULL THEN 'resolved' ELSE 'moved' END AS change, monthly_cost
FROM seats WHERE a IS DISTINCT FROM b
"""
