"""Session helpers: reliable checkpoints and run folders in the shared folder
the cluster names in spark.checkpoint.dir, and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named in spark.checkpoint.dir, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df reliably so that later actions read it back instead of
    recomputing it, and a lost executor costs no recomputation of its inputs.

    Uses a reliable checkpoint in spark.checkpoint.dir.  Without that setting a
    local session writes the rows to a run folder; a cluster requires it.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return stored(df, "lineage")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name for one run's outputs, under spark.checkpoint.dir.

    Without that setting a local session uses a fresh temporary folder; on a
    cluster the setting is required, since task outputs must land in storage
    every executor shares."""
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="seatlens-")
    return f"{base.rstrip('/')}/seatlens-runs/{purpose}-{uuid.uuid4().hex}"


def fixed_folder(spark: SparkSession, purpose: str) -> str:
    """The folder under spark.checkpoint.dir that every run uses for `purpose`."""
    runs, _, _ = run_folder(spark, purpose).rpartition("/seatlens-runs/")
    return f"{runs}/seatlens-{purpose}"


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """df written as Parquet, with the writer's options, into a new run folder and read back.

    Cuts the lineage with files every executor can read, so a lost executor
    costs no recomputation; columnar files are smaller than a checkpoint."""
    path = run_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent
    jobs and return their results in order.  Spark schedules jobs submitted
    from several threads side by side, so small writes share the cluster
    instead of queueing.  The first failure is raised after all have ended."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
