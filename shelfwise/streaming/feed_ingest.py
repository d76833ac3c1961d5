"""Ingest feed files as they arrive in a landing folder.

Each new file is read whole (``wholetext``), split into numbered lines and
checked exactly like the batch loaders; accepted rows are appended to the
sales or purchases table and rejected lines to the quarantine.  The file
source remembers which files it has processed, so a file is read once even
when a later file repeats its lines.

Stores drop very many small files, and every batch has a fixed cost.  Batches
are therefore bounded by their size in bytes unless a number of files is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources import feeds

#: Size of the files that one batch reads at most.
BYTES_PER_BATCH = 1 << 30

#: Tasks that look up the files of one batch at most, unless the cluster has many cores.
LOOKUP_TASKS = 64
_LOOKUP_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _bound_lookup_tasks(spark: SparkSession) -> None:
    """Look up a batch's files in a few tasks per core.

    By default each file takes a task of its own, and starting it takes longer than the lookup.  The
    setting stays in the session, since the stream needs it as long as it runs; a lower one is kept.
    """
    most = max(LOOKUP_TASKS, 4 * spark.sparkContext.defaultParallelism)
    if int(spark.conf.get(_LOOKUP_TASKS_SETTING)) > most:
        spark.conf.set(_LOOKUP_TASKS_SETTING, most)


def feed_file_stream(spark: SparkSession, landing: str, pattern: str = "*.csv", files_per_batch: int | None = None) -> DataFrame:
    """Stream of ``file_name, line_no, line`` rows from files landing under
    ``landing`` (searched recursively for ``pattern``)."""
    _bound_lookup_tasks(spark)
    reader = spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    files = reader.text(landing, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    return feeds.file_lines(files, landing)


def _append(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def start_feed_ingest(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    accept: Callable[[DataFrame], DataFrame],
    rows_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two appends (typed rows and quarantine) of a feed stream."""
    parsed = parse(lines)
    return [
        _append(accept(parsed), rows_path, f"{checkpoint}/rows", available_now),
        _append(feeds.rejected_lines(parsed), quarantine_path, f"{checkpoint}/quarantine", available_now),
    ]


def ingest_sales_files(
    spark: SparkSession, landing: str, rows_path: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Ingest store sales files: typed sales rows and rejected lines."""
    lines = feed_file_stream(spark, landing, files_per_batch=files_per_batch)
    return start_feed_ingest(
        lines, feeds.parse_sales_lines, feeds.accepted_sales, rows_path, quarantine_path, checkpoint, available_now
    )


def ingest_purchase_files(
    spark: SparkSession, landing: str, rows_path: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Ingest buyer purchase files: typed purchase rows and unparsable lines."""
    lines = feed_file_stream(spark, landing, files_per_batch=files_per_batch)
    return start_feed_ingest(
        lines, feeds.parse_purchase_lines, feeds.accepted_purchases, rows_path, quarantine_path, checkpoint, available_now
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query (run with an available-now trigger) to finish."""
    for query in queries:
        query.awaitTermination()
