"""Streaming jobs over folders of Parquet files that grow as data arrives."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatlens.operators import classify, cohorts
from seatlens.operators.ledger import LEDGER_COLUMNS, holders
from seatlens.operators.lookup import broadcast_or_salted_join, fits_broadcast
from seatlens.rules import DEFAULT_RULES, AuditRules
from seatlens.schemas import table_schema
from seatlens.session import cut_lineage, run_folder
from seatlens.sources.catalog import add_folder, qualified
from seatlens.sources.fs import HadoopFs


def _reader(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None):
    """A file stream of `table` rows from `source`: a folder whose files
    arrive over time, or a single Parquet file (streamed from its folder,
    restricted to that file name)."""
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs = HadoopFs(spark, source)
    if fs.is_file(source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def history_incremental_load(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Append monthly usage history arriving under `source` to the Parquet
    table at `target`, exactly once.

    The file sink commits each micro-batch in its own log, and the checkpoint
    records which source files each batch took, so a restart resumes after
    the last committed batch and readers of `target` never see a batch twice
    or in part."""
    stream = _reader(spark, source, "historical_usage_logs", max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(target), wait)


def history_table_load(
    spark: SparkSession,
    source: str,
    database: str,
    checkpoint: str,
    table: str = "historical_usage_logs",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Append monthly usage history arriving under `source` to the stored
    history table that the BI views read, exactly once.

    Each micro-batch becomes one folder of the table, named after the stream
    and the batch, so a batch replayed after a stop is not added twice.  After
    a finished run this session's views show the new rows; other sessions see
    them after refreshing the table."""
    stream = _reader(spark, source, "historical_usage_logs", max_files_per_trigger)
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: add_folder(batch.sparkSession, database, table, batch, f"arrivals-{name}-{batch_id}")
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = _run(writer.start(), wait)
    spark.catalog.refreshTable(qualified(database, table))
    return query


def waste_report_streaming(
    spark: SparkSession,
    usage_source: str,
    subscriptions: DataFrame,
    employees: DataFrame,
    target: str,
    checkpoint: str,
    rules: AuditRules = DEFAULT_RULES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
    seats_table: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Flag wasted seats as usage snapshots arrive under `usage_source`.

    Active seats are joined to their holders once (broadcast or salted)
    and materialised; each micro-batch of usage rows then joins that static
    table on seat, holder and tool, is classified under the report rules, and
    its wasted rows are appended to the Parquet table at `target`.  Taken
    together the appended rows equal the batch waste report.

    The static side is materialised once and broadcast to every micro-batch
    when it is checked to be small.  With seats_table it is stored under that
    name and a suffix of this run, bucketed and sorted on the three join keys
    (`buckets`, by default the session's shuffle partitions): every micro-batch
    then shuffles only its own rows into the buckets instead of the whole seat
    table.  Runs do not share the table; its files lie in a run folder."""
    seats = subscriptions.select("sub_id", "emp_id", "tool_name", "monthly_cost", "license_status").where(
        F.col("license_status") == "Active"
    )
    seat_holders = cut_lineage(broadcast_or_salted_join(seats, holders(employees), ["emp_id"]))
    if seats_table:
        quote = "`" if seats_table.endswith("`") else ""
        seats_table = f"{seats_table.removesuffix('`')}_{uuid.uuid4().hex}{quote}"
        keys = ["sub_id", "emp_id", "tool_name"]
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        by_bucket = seat_holders.repartition(n, *keys).write.format("parquet").bucketBy(n, *keys).sortBy(*keys)
        by_bucket.option("path", run_folder(spark, "stream-seats")).saveAsTable(seats_table)
        seat_holders = spark.table(seats_table)
    if fits_broadcast(seat_holders):
        seat_holders = F.broadcast(seat_holders)
    usage = _reader(spark, usage_source, "usage_logs", max_files_per_trigger).select(
        "sub_id", "emp_id", "tool_name", "last_login_date", "logins_last_30_days"
    )
    ledger = usage.join(seat_holders, ["sub_id", "emp_id", "tool_name"]).select(*LEDGER_COLUMNS)
    flagged = classify.wasted(classify.classify_seats(ledger, rules), rules)
    writer = flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(target), wait)


CELL = ["cohort_month", "tool_name", "months_active"]
CELL_SCHEMA = "cohort_month date, tool_name string, months_active int, active_users bigint, total_users bigint"
PAIR = ["emp_id", "tool_name"]


def retention_from_month_counts(counts: DataFrame) -> DataFrame:
    """Retention table from (emp_id, tool_name, billing_month, active, rows)
    counts, which may hold several rows per key (one per batch)."""
    merged = counts.groupBy(*PAIR, "billing_month").agg(F.sum("active").alias("active"), F.sum("rows").alias("rows"))
    return cohorts.retention_from_cells(cohorts.cells_from_month_counts(merged))


def _latest_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The last version of the cells before batch_id, found from its id
    backwards, without listing the folder."""
    fs = HadoopFs(spark, folder)
    for past in range(batch_id - 1, -1, -1):
        if fs.exists(f"{folder}/batch_id={past}"):
            return spark.read.parquet(f"{folder}/batch_id={past}")
    return None


def _signed(cells: DataFrame, sign: int) -> DataFrame:
    return cells.select(
        *CELL,
        (F.col("active_users") * sign).alias("active_users"),
        (F.col("total_users") * sign).alias("total_users"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PAIR, "billing_month").agg(F.sum("active").alias("active"), F.sum("rows").alias("rows"))


def _counts_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    """All per-(pair, month) counts of batches before batch_id: the latest
    compacted snapshot before it plus the batch folders after that snapshot,
    found from batch_id backwards; older folders are neither listed nor read."""
    fs = HadoopFs(spark, state)
    paths = []
    for past in range(batch_id - 1, -1, -1):
        if fs.exists(f"{state}/_snapshots/upto={past}"):
            paths.append(f"{state}/_snapshots/upto={past}")
            break
        if fs.exists(f"{state}/batch_id={past}"):
            paths.append(f"{state}/batch_id={past}")
    return spark.read.parquet(*paths) if paths else None


def merge_retention_batch(
    batch: DataFrame, batch_id: int, state: str, result: str, compact_every: int = 20
) -> None:
    """Fold one micro-batch of history rows into the retention cells.

    The batch is reduced to counts per (pair, month) and stored under its
    batch id.  Only the pairs in the batch can change cells: their counts
    from earlier batches give their old cells, old plus new counts their new
    cells, and the difference is added to the previous version of the cell
    table, which is small (cohort months x tools x 12).  Every compact_every
    batches the counts so far are also written as one compacted snapshot, so
    finding earlier counts reads one row per (pair, month) plus at most
    compact_every batch files.  Reads use only versions before this batch,
    so a replayed batch writes the same output."""
    spark = batch.sparkSession
    delta = cohorts.month_counts(batch).persist()
    try:
        earlier = _counts_before(spark, state, batch_id)
        previous = _latest_before(spark, result, batch_id)
        if earlier is not None:
            touched = delta.select(*PAIR).distinct()
            old_counts = _sum_counts(earlier.join(touched, PAIR, "left_semi"))
            new_counts = _sum_counts(old_counts.unionByName(delta))
            change = _signed(cohorts.cells_from_month_counts(new_counts), 1).unionByName(
                _signed(cohorts.cells_from_month_counts(old_counts), -1)
            )
        else:
            change = _signed(cohorts.cells_from_month_counts(delta), 1)
        if previous is not None:
            change = previous.unionByName(change)
        cells = (
            change.groupBy(*CELL)
            .agg(F.sum("active_users").alias("active_users"), F.sum("total_users").alias("total_users"))
            .where(F.col("total_users") != 0)
        )
        stamp = F.lit(batch_id).cast("long").alias("batch_id")
        (
            delta.select("*", stamp)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(state)
        )
        (
            cells.select("*", stamp)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(result)
        )
        if compact_every > 0 and batch_id % compact_every == compact_every - 1:
            so_far = delta if earlier is None else earlier.unionByName(delta)
            (
                _sum_counts(so_far)
                .withColumn("upto", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("upto")
                .parquet(f"{state}/_snapshots")
            )
    finally:
        delta.unpersist()


def cohort_retention_streaming(
    spark: SparkSession,
    history_source: str,
    state: str,
    result: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep the cohort-retention table at `result` current while history
    arrives under `history_source`, late rows included.

    Each micro-batch updates the cells of the pairs it touches (see
    merge_retention_batch): a late row with an earlier month moves its
    pair's cohort, which moves the pair's other months to other cells.  The
    table is versioned by batch id, so a restart that replays a batch never
    counts it twice; read it with read_retention."""
    stream = _reader(spark, history_source, "historical_usage_logs", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_retention_batch(batch, batch_id, state, result, compact_every)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait)


def read_retention(spark: SparkSession, result: str) -> DataFrame:
    """The latest version of the maintained retention table, in cohort, tool
    and offset order."""
    fs = HadoopFs(spark, result)
    folders = [p for p in fs.list_dirs(result) if "/batch_id=" in p] if fs.exists(result) else []
    if not folders:
        # No history has arrived yet: an empty table.
        cells = spark.createDataFrame([], CELL_SCHEMA)
    else:
        cells = spark.read.parquet(max(folders, key=lambda p: int(p.rsplit("=", 1)[-1])))
    return cohorts.retention_from_cells(cells)
