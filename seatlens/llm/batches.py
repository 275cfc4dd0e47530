"""Arrow batches cut small, so that long texts do not fill a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 500
ROWS_SENT = 1000
BYTES_SENT = 4 << 20
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_few_rows(spark: SparkSession) -> None:
    """Let the session send at most ROWS_SENT rows, and about BYTES_SENT bytes, to a
    Python worker at a time; a longer text goes alone.

    An executor holds a batch as a whole outside its heap; with whole texts, Spark's
    defaults of 10,000 rows and 64 MB take hundreds of megabytes."""
    if not 0 < int(spark.conf.get(ROWS_SETTING)) <= ROWS_SENT:
        spark.conf.set(ROWS_SETTING, ROWS_SENT)
    spark.conf.set(BYTES_SETTING, BYTES_SENT)


def small(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def in_parts(column: pa.Array, rows: int = ROWS) -> Iterator[pa.Array]:
    for start in range(0, len(column), rows):
        yield column.slice(start, rows)
    pa.default_memory_pool().release_unused()
