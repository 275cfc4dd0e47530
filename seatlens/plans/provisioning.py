"""Seat provisioning and cohort-study queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import seats
from seatlens.operators.seats import DEFAULT_STUDY, CohortStudy
from seatlens.session import cut_lineage
from seatlens.sources.tables import read_tables


def provision_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Seats the entitlement policy grants to every employee, priced."""
    emps, policy, prices = read_tables(spark, folder, "employees", "department_tools", "tool_prices")
    return seats.provision_seats(emps, policy, prices)


def seat_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Provisioned seats with gap-free, zero-padded seat ids."""
    return seats.seat_numbering(provision_seats(spark, folder))


def _starts(spark: SparkSession, folder: str) -> DataFrame:
    subs, history = read_tables(spark, folder, "subscriptions", "historical_usage_logs")
    return seats.seat_starts(subs, history)


def billing_month_spine(spark: SparkSession, folder: str, study: CohortStudy = DEFAULT_STUDY) -> DataFrame:
    """Expected billing months per seat from its start, up to the study's as-of date."""
    return seats.billing_month_spine(_starts(spark, folder), study.as_of, study.horizon)


def cohort_select(spark: SparkSession, folder: str, study: CohortStudy = DEFAULT_STUDY) -> DataFrame:
    """Seats of the study's tool that started in the study's calendar month."""
    return seats.cohort_select(_starts(spark, folder), study)


def cohort_sample(spark: SparkSession, folder: str, study: CohortStudy = DEFAULT_STUDY) -> DataFrame:
    """Exact-size seeded sample of the selected cohort seats."""
    # The selection is read several times (size, ranking), so it is
    # materialised once instead of re-aggregating history each time.
    selected = cut_lineage(cohort_select(spark, folder, study))
    return seats.cohort_sample(selected, study.fraction, study.seed)


def cohort_membership(spark: SparkSession, folder: str, study: CohortStudy = DEFAULT_STUDY) -> DataFrame:
    """Expected seat-months flagged when their seat is in the cohort sample."""
    starts = cut_lineage(_starts(spark, folder))
    spine = seats.billing_month_spine(starts, study.as_of, study.horizon)
    sample = seats.cohort_sample(seats.cohort_select(starts, study), study.fraction, study.seed)
    return seats.cohort_membership(spine, sample)


def reference_sql() -> dict[str, str]:
    return {
        "provision_seats": seats.PROVISION_SEATS_SQL,
        "billing_month_spine": seats.BILLING_MONTH_SPINE_SQL,
        "cohort_select": seats.COHORT_SELECT_SQL,
    }
