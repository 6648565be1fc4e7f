"""Scheduled warehouse run: load new files, build the tables, check freshness, explain anomalies and log the run.

A run is identified by a label, which defaults to its timestamp. Retries with the same label are idempotent and
complete any unfinished work. A run holds the warehouse lock from its first write to its last.
"""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    timestamp_micros,
    unix_micros,
)

from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.operators.quality import load_freshness
from ledgerloom.plans.loading import load_statements
from ledgerloom.plans.reading import DEFAULT_READER, StatementReader
from ledgerloom.plans.warehouse import (
    Warehouse,
    build_warehouse,
    one_at_a_time,
    store_explanations,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import NoStatementsFound
from ledgerloom.sources.scratch import materialise, own_scratch

log = logging.getLogger(__name__)


def run_label(run_at: datetime) -> str:
    """Format the run time as a UTC timestamp label."""
    return f"{run_at.astimezone(UTC):%Y%m%dT%H%M%S%f}"


def _try_store_explanations(warehouse: Warehouse) -> None:
    try:
        store_explanations(warehouse)
    except Exception:
        log.exception(
            "The anomaly explanations could not be refreshed; the earlier ones stay in place"
        )


def _summarise_run_files(warehouse: Warehouse, label: str) -> DataFrame:
    """Return a single row with the run's file count, loaded row count and abbreviated list of file names."""
    if not warehouse.load_log.has(label):
        return warehouse.spark.sql(
            "SELECT 0L AS files, NULL AS rows_of_files, 'none' AS names"
        )
    return warehouse.load_log.read_batch(label).selectExpr(
        "count(*) AS files",
        "sum(rows_landed) AS rows_of_files",
        "coalesce(min(path), 'none') || if(count(*) > 1, concat(' and ', count(*) - 1, ' more'), '') AS names",
    )


def _build_run_log_entry(
    warehouse: Warehouse, run_at: datetime, label: str, previous_watermark: int
) -> DataFrame:
    """Build the ``run_log`` row. Its message names only one file; ``load_log`` has the full list under ``label``."""

    def scalar_subquery(df: DataFrame, agg_expr: str) -> Column:
        return df.selectExpr(agg_expr).scalar()

    watermark = warehouse.fact.last_number()
    count_rows_through = warehouse.landing.rows_through
    inserted_df = warehouse.fact.read_batches(
        range(previous_watermark + 1, watermark + 1)
    )
    freshness_df = warehouse.freshness.read().filter("scope = 'all'")
    metrics = {
        "run_at": lit(run_at),
        "rows_landed": lit(
            count_rows_through(watermark) - count_rows_through(previous_watermark)
        ).cast("long"),
        "inserted": scalar_subquery(inserted_df, "count(*)"),
        "new_anomalies": scalar_subquery(inserted_df, "count_if(is_anomaly)"),
        "fact_rows": scalar_subquery(
            warehouse.fact_totals.read(), "coalesce(sum(txn_count), 0)"
        ),
        "failed_tests": scalar_subquery(
            warehouse.test_results.read(), "count_if(status != 'pass')"
        ),
        "last_loaded_at": scalar_subquery(freshness_df, "max(last_loaded_at)"),
        "freshness": scalar_subquery(freshness_df, "max(status)"),
    }
    template = f"The warehouse run of {run_at.astimezone(UTC):%Y-%m-%d} succeeded. Rows landed: %d. Files: %s."
    message = format_string(template, coalesce("rows_of_files", "rows_landed"), "names")
    return (
        _summarise_run_files(warehouse, label)
        .withColumns(metrics)
        .select(*metrics, "files", message.alias("message"))
    )


@one_at_a_time
def run_warehouse(
    warehouse: Warehouse,
    run_at: datetime,
    z: float = DEFAULT_Z_THRESHOLD,
    label: str | None = None,
) -> Row:
    """Update all warehouse tables from the landing table and return the run's ``run_log`` row.

    A stale source (``freshness``) and ``failed_tests`` are recorded in that row but do not fail the run.
    """
    spark = warehouse.spark
    fact_table = warehouse.fact
    label = label or run_label(run_at)
    # Persist the starting watermark first, so a retry can still identify this run's batches.
    start_state = fact_table.storage.remember(
        f"{warehouse.path}/_run_starts/{label}", {"covered": fact_table.last_number()}
    )
    build_warehouse(warehouse, run_at, z)
    freshness_df = load_freshness(warehouse.account_totals.read(), run_at)
    run_concurrently(
        spark,
        partial(warehouse.freshness.replace, freshness_df),
        partial(_try_store_explanations, warehouse),
    )
    entry = warehouse.run_log.append(
        _build_run_log_entry(warehouse, run_at, label, start_state["covered"]), label
    ).first()
    if entry.freshness != "pass":
        log.warning(
            "The landing table is stale; its newest load is from %s",
            entry.last_loaded_at,
        )
    return entry


def _register_account_names(warehouse: Warehouse, files: DataFrame) -> None:
    """Record the names of new accounts for files that come from an ``UploadFolder``."""
    if "account" in files.columns:
        accounts_df = files.select("account_id", "account").dropna().distinct()
        warehouse.accounts.append_unseen(accounts_df, ["account_id"])


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    loaded_at: datetime,
    label: str,
    reader: StatementReader = DEFAULT_READER,
) -> DataFrame:
    """Load files once per ``label`` and return their ``load_log`` rows. Does not require the warehouse lock.

    Retrying an interrupted load with the same files adds no duplicates. With a different set of files, rows may be
    loaded twice, but none are lost.
    """
    if warehouse.load_log.has(label):
        return warehouse.load_log.read_batch(label)
    (fingerprint,) = files.selectExpr(
        "hex(bit_xor(xxhash64(statement_id, modification_time)))"
    ).first()
    load = partial(
        load_statements,
        files,
        warehouse.landing,
        loaded_at,
        reader,
        f"{label}-{fingerprint}",
    )
    outcomes_df, _ = run_concurrently(
        warehouse.spark, load, partial(_register_account_names, warehouse, files)
    )
    return warehouse.load_log.append(outcomes_df, label)


@one_at_a_time
def ingest(
    warehouse: Warehouse,
    files: DataFrame,
    run_at: datetime,
    label: str,
    z: float,
    reader: StatementReader,
) -> Row:
    """Run ``load_files`` followed by ``run_warehouse``."""
    load_files(warehouse, files, run_at, label, reader)
    return run_warehouse(warehouse, run_at, z, label)


def _new_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the files not yet in ``load_log``. IDs are compared first to avoid reading the contents of older files."""
    if not warehouse.load_log.exists():
        return files
    file_keys_df = files.select("statement_id", "modification_time")
    unprocessed_df = materialise(
        file_keys_df.join(warehouse.load_log.read(), file_keys_df.columns, "left_anti")
    )
    min_mtime_micros = unprocessed_df.agg(
        unix_micros(F.min("modification_time"))
    ).first()[0]
    recent_df = files.filter(
        col("modification_time") >= timestamp_micros(lit(min_mtime_micros).cast("long"))
    )
    return recent_df.join(unprocessed_df, "statement_id", "left_semi")


@one_at_a_time
def refresh_warehouse(
    warehouse: Warehouse,
    files: DataFrame,
    run_at: datetime,
    z: float = DEFAULT_Z_THRESHOLD,
    reader: StatementReader = DEFAULT_READER,
    named_file: str | None = None,
) -> Row:
    """Load all new ``files``, or only the one whose path is ``named_file``, then call ``run_warehouse``."""
    with own_scratch(warehouse.spark):
        selected_df = (
            _new_files(warehouse, files)
            if named_file is None
            else files.filter(col("path") == named_file)
        )
        if named_file is not None and selected_df.isEmpty():
            raise NoStatementsFound(
                f"No statement file found: no upload has the path {named_file}"
            )
        return ingest(warehouse, selected_df, run_at, run_label(run_at), z, reader)
