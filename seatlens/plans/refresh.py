"""Bringing a loaded audit database up to date without a full reload."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import quality, refresh
from seatlens.rules import DEFAULT_RULES
from seatlens.session import stored
from seatlens.sources.catalog import qualified, require_tables, store_tables
from seatlens.sources.landing import USAGE_LANDING_PARSE_SQL
from seatlens.sources.tables import read_tables
from seatlens.streaming.jobs import history_table_load

log = logging.getLogger("seatlens")

REJECTED_TABLE = "usage_rejected"


@dataclass
class UsageRefresh:
    usage_logs: DataFrame
    rejected: DataFrame
    orphan_examples: list[str]
    orphan_count: int


def refresh_usage(spark: SparkSession, database: str, landing: DataFrame) -> UsageRefresh:
    """Merge a newer, partial usage export into the stored usage snapshot.

    The stored snapshot and the table of this export's rejected rows are
    switched together after both were written, so a failed run keeps the old
    ones.  Seat ids that name no subscription are kept and reported."""
    require_tables(spark, database, ["usage_logs", "subscriptions"])
    usage, subs = (spark.table(qualified(database, t)) for t in ("usage_logs", "subscriptions"))
    newest = stored(refresh.newest_usage(landing), "newest-usage")
    examples = quality.orphan_examples(newest, subs).collect()
    count = int(examples[0]["orphan_count"]) if examples else 0
    if count:
        log.warning("%d refreshed seat ids name no subscription", count)
    store_tables(
        spark,
        {"usage_logs": refresh.refreshed_usage(usage, newest), REJECTED_TABLE: refresh.rejected_usage(landing)},
        database,
    )
    return UsageRefresh(
        spark.table(qualified(database, "usage_logs")),
        spark.table(qualified(database, REJECTED_TABLE)),
        [r["sub_id"] for r in examples],
        count,
    )


def refresh_history(spark: SparkSession, database: str, source: str, checkpoint: str) -> DataFrame:
    """Append the usage history that arrived under `source` to the stored
    history table, each row once, and return the retention cells this changes.

    vw_cohort_retention shows the new rows without being published again.
    `checkpoint` records what was taken, so a later run takes only new files."""
    view = qualified(database, "vw_cohort_retention")
    cells = [*refresh.CELL, "active_users", "total_users"]
    before = stored(spark.table(view).select(*cells), "retention-before")
    history_table_load(spark, source, database, checkpoint)
    return refresh.changed_cells(before, spark.table(view))


def audit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Seats that a usage refresh makes wasted, puts back in use or moves to another category."""
    return refresh.audit_changes(*read_tables(spark, folder, "subscriptions", "employees", "usage_logs", "usage_landing"))


def refreshed_usage_sql() -> str:
    newest = refresh.NEWEST_USAGE_SQL.format(landing=USAGE_LANDING_PARSE_SQL)
    return refresh.REFRESHED_USAGE_SQL.format(newest=newest)


def reference_sql() -> dict[str, str]:
    rules = DEFAULT_RULES
    return {
        "audit_changes": refresh.AUDIT_CHANGES_SQL.format(
            refreshed=refreshed_usage_sql(),
            bound=float(rules.low_usage_threshold),
            terminated=rules.label_terminated.replace("'", "''"),
            zombie=rules.label_zombie.replace("'", "''"),
            at_risk=rules.label_at_risk.replace("'", "''"),
        )
    }
