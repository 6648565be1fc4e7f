"""Streaming jobs for statement files. Each row is a whole file, so each micro-batch runs the batch job on its files.

The source is a streaming DataFrame or an ``UploadFolder``. For ``every`` and ``sweep_seconds`` see ``batches.follow``.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import to_utc_date
from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.operators.categories import RuleSet
from ledgerloom.plans.reading import DEFAULT_READER, StatementReader
from ledgerloom.plans.report import get_output_format, report_outputs
from ledgerloom.plans.schedule import ingest, load_files
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import UploadFolder
from ledgerloom.sources.tables import Table
from ledgerloom.streaming.arrivals import ArrivalTracker
from ledgerloom.streaming.batches import EVERY_MINUTE, follow, start_file_stream


def streamed_report_table(spark: SparkSession, output: str, name: str) -> Table:
    """Return the named output table of ``stream_reports``."""
    return Table(spark, f"{output}/{name}", file_format=get_output_format(name))


def stream_reports(
    files: DataFrame | UploadFolder,
    output: str,
    rules: DataFrame,
    z: float = DEFAULT_Z_THRESHOLD,
    reader: StatementReader = DEFAULT_READER,
    every: str | None = EVERY_MINUTE,
    sweep_seconds: float = 0,
) -> StreamingQuery:
    """Generate reports for statement files as they arrive.

    Each report output is written to its own table under ``output``. Rows are partitioned by ``arrival_day``, the UTC
    date of the file's modification time, regardless of which micro-batch processes the file.
    """
    spark = rules.sparkSession
    rule_set = RuleSet(rules)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = report_outputs(batch_df, rule_set, z, reader)
        dates_df = outputs["outcomes"].select(
            "statement_id", to_utc_date("modification_time").alias("arrival_day")
        )

        def append_output(name: str) -> None:
            output_df = outputs[name].join(dates_df, "statement_id")
            streamed_report_table(spark, output, name).append(
                output_df, batch_id, partition_by=["arrival_day"]
            )

        run_concurrently(spark, *(partial(append_output, name) for name in outputs))

    return start_file_stream(files, output, write_batch, every, sweep_seconds)


def _batch_label(files: DataFrame | UploadFolder, batch_id: int) -> str:
    return f"{'stream' if isinstance(files, DataFrame) else 'arrivals'}{batch_id:08d}"


def stream_landing(
    folder: UploadFolder,
    warehouse: Warehouse,
    reader: StatementReader = DEFAULT_READER,
    every: str | None = EVERY_MINUTE,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
    sweep_seconds: float = 0,
) -> StreamingQuery:
    """Land each statement file in a folder exactly once on arrival. Builds may run concurrently on their own schedule.

    The warehouse's ``arrival_log`` gets one row per file, with its status, its ``rows_landed`` and the ``watch_run``
    that processed it. ``watch_run`` starts at 1 and increments on each watcher restart.
    """
    tracker = ArrivalTracker(folder, warehouse.path)
    audit_cols = {
        "file_name": substring_index("path", "/", -1),
        "watch_run": lit(tracker.begin_watch()),
    }

    def write_batch(files: DataFrame, batch_id: int) -> None:
        outcomes_df = load_files(
            warehouse, files, clock(), _batch_label(folder, batch_id), reader
        )
        sizes_df = tracker.manifests.read_batch(batch_id).selectExpr(
            "statement_id", "length AS size_bytes"
        )
        warehouse.arrival_log.append(
            outcomes_df.join(sizes_df, "statement_id").withColumns(audit_cols), batch_id
        )

    return follow(tracker, warehouse.path, write_batch, every, sweep_seconds)


def stream_warehouse(
    files: DataFrame | UploadFolder,
    warehouse: Warehouse,
    z: float = DEFAULT_Z_THRESHOLD,
    reader: StatementReader = DEFAULT_READER,
    every: str | None = None,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
    sweep_seconds: float = 0,
) -> StreamingQuery:
    """Keep a warehouse up to date by ingesting statement files as they arrive.

    Each micro-batch is a full pipeline run that also rewrites the dimensions. By default the query therefore processes
    all available data and stops, and is meant to be scheduled daily.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest(warehouse, batch_df, clock(), _batch_label(files, batch_id), z, reader)

    return start_file_stream(files, warehouse.path, write_batch, every, sweep_seconds)
