"""Seat provisioning and the expected-billing spine of a cohort study.

Provisioning grants each employee one priced, active seat per tool that the
entitlement policy lists for their department; numbering gives the seats
gap-free ids.  The spine lists the billing months each seat is expected to
have, and a cohort study selects the seats of one tool that started in a given
calendar month, samples an exact share of them with a seed and marks their
expected months.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions import month_start, padded_id, shift_months
from seatlens.operators.lookup import lookup_join
from seatlens.operators.numbering import number_rows
from seatlens.session import cut_lineage

SEAT = ["sub_id", "emp_id", "tool_name"]

# Tool granted to staff whose department has no entitlement policy.
DEFAULT_TOOL = "Chatterbay"

# Hexadecimal digits of a row's hash that name its range: 65,536 ranges.
RANGE_DIGITS = 4


@dataclass(frozen=True)
class CohortStudy:
    """Parameters of a cohort study: the January starters of the analytics
    tool as of mid-2025, with 40 percent of them sampled."""

    tool: str = "Vizmora"
    start_calendar_month: int = 1
    as_of: dt.date = dt.date(2025, 6, 30)
    horizon: int = 12
    fraction: float = 0.40
    seed: int = 42

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError("horizon must be at least 1")
        if not 1 <= self.start_calendar_month <= 12:
            raise ValueError("start_calendar_month must be 1 to 12")
        if not 0 <= self.fraction <= 1:
            raise ValueError("fraction must be between 0 and 1")


DEFAULT_STUDY = CohortStudy()


def provision_seats(
    employees: DataFrame, department_tools: DataFrame, tool_prices: DataFrame, default_tool: str = DEFAULT_TOOL
) -> DataFrame:
    """One active, priced seat per employee row and policy tool of its
    department; unlisted or NULL departments get the default tool at position 1.
    A granted tool without a price fails the job."""
    policy = department_tools.select("department", "tool_name", "position")
    granted = lookup_join(employees.select("emp_id", "department"), policy, ["department"], "left").select(
        "emp_id",
        F.coalesce(F.col("tool_name"), F.lit(default_tool)).alias("tool_name"),
        F.coalesce(F.col("position"), F.lit(1)).cast("int").alias("position"),
    )
    prices = tool_prices.select("tool_name", F.col("monthly_cost").alias("_price"))
    priced = lookup_join(granted, prices, ["tool_name"], "left")
    unpriced = F.raise_error(F.concat(F.lit("no price for granted tool: "), F.coalesce("tool_name", F.lit("NULL"))))
    # As a filter the check also runs when the price itself is not read.
    return priced.where(F.when(F.col("_price").isNull(), unpriced.cast("boolean")).otherwise(True)).select(
        "emp_id",
        "tool_name",
        "position",
        F.col("_price").cast("decimal(18,2)").alias("monthly_cost"),
        F.lit("Active").alias("license_status"),
    )


def seat_numbering(provisioned: DataFrame, width: int = 4) -> DataFrame:
    """Provisioned seats numbered 1..N in emp_id then position order, as
    zero-padded seat ids (S0001 ... S10000)."""
    numbered = number_rows(provisioned, [F.col("emp_id").asc(), F.col("position").asc()], "_n")
    return numbered.select(
        padded_id("S", F.col("_n"), width).alias("sub_id"), "emp_id", "tool_name", "monthly_cost", "license_status"
    )


def seat_starts(subscriptions: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct seats (sub_id, emp_id, tool_name) with the first day of the
    month of their earliest billing month; seats without history are left
    out.

    The seats are partitioned by sub_id before repeated rows are removed, as
    the earliest months are, so the join adds no further shuffle, and a filter
    on the tool reaches the scan of the seats."""
    starts = history.groupBy("sub_id").agg(month_start(F.min("billing_month")).alias("start_month"))
    seats = subscriptions.select(*SEAT).repartition("sub_id").distinct()
    return seats.join(starts, "sub_id").select(*SEAT, "start_month")


def billing_month_spine(starts: DataFrame, as_of: dt.date, horizon: int = 12) -> DataFrame:
    """One row per seat and month offset 0..horizon-1 from its start month,
    kept when on or before as_of."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return (
        starts.select(*SEAT, "start_month", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("months_active"))
        .select(*SEAT, shift_months("start_month", F.col("months_active")).alias("billing_month"), "months_active")
        .where(F.col("billing_month") <= F.lit(as_of))
    )


def cohort_select(starts: DataFrame, study: CohortStudy = DEFAULT_STUDY) -> DataFrame:
    """Seats of the study's tool that started in its calendar month of the
    as-of year or the year before."""
    months = [
        dt.date(study.as_of.year - 1, study.start_calendar_month, 1),
        dt.date(study.as_of.year, study.start_calendar_month, 1),
    ]
    return starts.where((F.col("tool_name") == study.tool) & F.col("start_month").isin(*months))


def _seeded_key(seed: int, cols: list[str]) -> F.Column:
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u001f", *parts))


def cohort_sample(selected: DataFrame, fraction: float = 0.40, seed: int = 42) -> DataFrame:
    """Exactly max(1, floor(n * fraction)) distinct rows of `selected` (none
    when it is empty), chosen by a seeded hash of each row, so the choice
    depends only on the rows and the seed.

    The rows with the lowest hashes are taken.  Counts by the first digits of the
    hash tell in which range the last of them lies; ranges below it are taken whole,
    and only the rows of that one range are sorted."""
    cols = selected.columns
    keyed = cut_lineage(selected.distinct().withColumn("_key", _seeded_key(seed, cols)))
    hash_range = F.substring("_key", 1, RANGE_DIGITS)
    counts = sorted(keyed.groupBy(hash_range).count().collect())
    ends = list(accumulate(rows for _, rows in counts))
    if not ends:
        return keyed.select(*cols)
    # The fraction as an exact decimal, so floor(n * 0.3) of 10 is 3, not 2.
    wanted = max(1, int(ends[-1] * Decimal(repr(fraction))))
    last = bisect_left(ends, wanted)
    cut, rows = counts[last]
    in_range = wanted - (ends[last] - rows)
    order = [F.col("_key").asc()] + [F.col(c).asc() for c in cols]
    sorted_range = number_rows(keyed.where(hash_range == cut), order, "_rank").where(F.col("_rank") <= in_range)
    return keyed.where(hash_range < cut).select(*cols).unionByName(sorted_range.select(*cols))


def cohort_membership(spine: DataFrame, sample: DataFrame) -> DataFrame:
    """Spine rows with in_cohort = whether their seat is in the sample."""
    members = sample.select(*[F.col(c).alias(f"_{c}") for c in SEAT]).distinct().withColumn("_member", F.lit(True))
    same = [spine[c].eqNullSafe(members[f"_{c}"]) for c in SEAT]
    return spine.join(members, same, "left").select(
        *[spine[c] for c in spine.columns], F.coalesce(F.col("_member"), F.lit(False)).alias("in_cohort")
    )


# DuckDB statements for the study defaults.
PROVISION_SEATS_SQL = """
SELECT e.emp_id, coalesce(p.tool_name, 'Chatterbay') AS tool_name,
       CAST(coalesce(p.position, 1) AS INTEGER) AS position,
       CAST(t.monthly_cost AS DECIMAL(18,2)) AS monthly_cost, 'Active' AS license_status
FROM employees e
LEFT JOIN department_tools p ON p.department = e.department
LEFT JOIN tool_prices t ON t.tool_name = coalesce(p.tool_name, 'Chatterbay')
"""

SEAT_STARTS_SQL = """
SELECT s.sub_id, s.emp_id, s.tool_name, CAST(date_trunc('month', h.first_month) AS DATE) AS start_month
FROM (SELECT DISTINCT sub_id, emp_id, tool_name FROM subscriptions) s
JOIN (SELECT sub_id, min(billing_month) AS first_month FROM historical_usage_logs GROUP BY sub_id) h
  ON h.sub_id = s.sub_id
"""

BILLING_MONTH_SPINE_SQL = """
WITH starts AS (""" + SEAT_STARTS_SQL + """)
SELECT sub_id, emp_id, tool_name, CAST(start_month + to_months(k) AS DATE) AS billing_month,
       CAST(k AS INTEGER) AS months_active
FROM starts, range(0, 12) r(k)
WHERE CAST(start_month + to_months(k) AS DATE) <= DATE '2025-06-30'
"""

COHORT_SELECT_SQL = """
WITH starts AS (""" + SEAT_STARTS_SQL + """)
SELECT sub_id, emp_id, tool_name, start_month FROM starts
WHERE tool_name = 'Vizmora' AND start_month IN (DATE '2024-01-01', DATE '2025-01-01')
"""
