"""Jobs stay whole when tasks fail and are retried.

A separate Spark process allows task retries (local[4,3]); the first attempt
of some tasks fails on purpose, as if its executor had been lost."""

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import os, sys, tempfile
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from seatlens.operators.numbering import number_rows
    from seatlens.sources.reports import publish_csv

    scratch = tempfile.mkdtemp(prefix="seatlens-retry-")
    spark = (SparkSession.builder.master("local[4,3]")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4")
             .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
             .getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    def fail_first_attempt(batches):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0:
            raise RuntimeError("task lost on purpose")
        for b in batches:
            yield b

    df = spark.range(0, 20000, numPartitions=6).select((F.col("id") % 977).alias("k"), F.col("id"))
    flaky = df.mapInPandas(fail_first_attempt, df.schema)
    numbered = number_rows(flaky, [F.col("k")], "n").collect()
    assert sorted(r.n for r in numbered) == list(range(1, 20001)), "numbering not gap-free"
    report = publish_csv(flaky, scratch, "report")
    assert report.rows == 20000, report.rows
    with open(report.path) as f:
        assert sum(1 for _ in f) == 20001
    print("RETRIES-OK")
    """
)


def test_numbering_and_publishing_survive_task_retries():
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)
    assert "RETRIES-OK" in out.stdout, out.stderr[-3000:]
