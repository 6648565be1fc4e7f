"""End-to-end job that builds a warehouse from a folder tree of uploads, deriving account names from the folders."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from ledgerloom.functions.money import total
from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.operators.categories import RuleSet
from ledgerloom.plans.reading import DEFAULT_READER, StatementReader
from ledgerloom.plans.schedule import refresh_warehouse, run_label
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.files import UploadFolder

log = logging.getLogger(__name__)


def build_from_archive(
    folder: UploadFolder,
    rules: DataFrame,
    warehouse: Warehouse,
    run_at: datetime,
    subpath: str | None = None,
    z: float = DEFAULT_Z_THRESHOLD,
    reader: StatementReader = DEFAULT_READER,
) -> DataFrame:
    """Ingest the folder's new files, build the warehouse, and return the ``account_report``.

    ``subpath`` restricts ingestion to one file or subfolder. Files that load no rows, including those that do not
    match the folder layout, are listed by ``skipped_files``. If there are no statement files, ``NoStatementsFound``
    is raised before anything is written.
    """
    files = folder.scan(subpath)
    with warehouse.lock.held():
        # Rewriting identical rules would count as a change and make the build rescan the full history.
        if (
            not warehouse.rules.exists()
            or warehouse.rulebook().in_order != RuleSet(rules).in_order
        ):
            warehouse.rules.replace(rules)
        refresh_warehouse(warehouse, files, run_at, z, reader)
    skipped_by_status = (
        warehouse.load_log.read_batch(run_label(run_at))
        .filter("status != 'ok'")
        .groupBy("status")
    )
    for status, count, example_path in skipped_by_status.agg(
        F.count("*"), F.min("path")
    ).collect():
        log.warning(
            "%d files landed nothing, with the status %s; one is %s",
            count,
            status,
            example_path,
        )
    return account_report(warehouse)


def skipped_files(warehouse: Warehouse) -> DataFrame:
    """Return the files that loaded no rows, with the reason in ``status``."""
    return (
        warehouse.load_log.read()
        .filter("status != 'ok'")
        .select("path", "account_id", "status", "_loaded_at")
    )


def account_report(warehouse: Warehouse) -> DataFrame:
    """Return load statistics, fact row and anomaly counts, income and expense for each named account."""
    loads = warehouse.load_log.read().groupBy("account_id")
    facts = warehouse.fact.read().groupBy("account_id")
    load_stats = loads.agg(
        F.count("*").alias("files"),
        expr("count_if(rows_landed = 0) AS files_skipped"),
        F.sum("rows_landed").alias("rows_landed"),
    )
    fact_stats = facts.agg(
        F.count("*").alias("fact_rows"),
        count_if("is_anomaly").alias("anomalies"),
        total("credit_amount").alias("income"),
        total("debit_amount").alias("expense"),
    )
    metrics = (
        f"coalesce({name}, 0) AS {name}"
        for name in (*load_stats.columns[1:], *fact_stats.columns[1:])
    )
    accounts = (
        warehouse.accounts.read()
        .join(load_stats, "account_id", "left")
        .join(fact_stats, "account_id", "left")
    )
    return accounts.selectExpr("account", *metrics)
