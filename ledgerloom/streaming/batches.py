"""Shared helpers for reading streaming sources and starting streaming queries."""

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.session import apply_defaults
from ledgerloom.sources.files import UploadFolder
from ledgerloom.streaming.arrivals import ArrivalTracker

EVERY_MINUTE = "1 minute"

# By default a file stream silently skips files that are a week older than the newest one.
_MAX_FILE_AGE = "36500d"

BatchWriter = Callable[[DataFrame, int], object]


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream rows from the Parquet files under ``path``, regardless of file age. Uncommitted writes are ignored."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return (
        apply_defaults(spark).readStream.schema(schema).options(**options).parquet(path)
    )


def start(
    stream_df: DataFrame, output: str, write_batch: BatchWriter, every: str | None
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its ID, which is stable across replays.

    ``every`` is the trigger interval; with None the query processes all available data and stops. The checkpoint is
    stored under ``output``, so that batch IDs stay in sync with the output tables.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/_stream"
    )
    return writer.trigger(**trigger).foreachBatch(write_batch).start()


def follow(
    tracker: ArrivalTracker,
    output: str,
    write_batch: BatchWriter,
    every: str | None,
    sweep_seconds: float,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each manifest's files and ID, which are stable across replays.

    The whole folder is scanned at startup and then every ``sweep_seconds``; 0 scans on every poll, and infinity
    disables scanning. Polls between scans only check for the next manifest, so they pick up only announced files.
    """
    last_scan_time = -math.inf

    def poll(_: DataFrame, __: int) -> None:
        nonlocal last_scan_time
        if time.monotonic() - last_scan_time > sweep_seconds:
            last_scan_time = time.monotonic()
            tracker.sweep()
        for files_df, manifest_id in tracker.pending():
            write_batch(files_df, manifest_id)

    # The rate source only triggers polling: a Python data source could not access the session's file systems.
    trigger_df = tracker.folder.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return start(trigger_df, f"{output}/_watch", poll, every)


def start_file_stream(
    files: DataFrame | UploadFolder,
    output: str,
    write_batch: BatchWriter,
    every: str | None,
    sweep_seconds: float = 0,
) -> StreamingQuery:
    """Start a query on a stream of ``STATEMENT_FILES`` rows (see ``start``) or an upload folder (see ``follow``)."""
    if isinstance(files, DataFrame):
        return start(files, output, write_batch, every)
    return follow(
        ArrivalTracker(files, output), output, write_batch, every, sweep_seconds
    )
