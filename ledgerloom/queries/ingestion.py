"""Queries that validate, decode and load uploaded files."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import loading
from ledgerloom.plans.reading import store_page_tables
from ledgerloom.queries.common import empty_warehouse
from ledgerloom.sources.files import validate_statements
from ledgerloom.sources.inputs import read_input
from ledgerloom.sources.scratch import unique_scratch_path
from ledgerloom.sources.tables import SnapshotTable

LOAD_TIME = datetime(2026, 4, 1, tzinfo=UTC)


def statement_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload as a statement file and quarantine the invalid ones."""
    quarantine = SnapshotTable(spark, unique_scratch_path(spark, "quarantine"))
    return validate_statements(
        read_input(spark, data_dir, "statement_files"), quarantine
    )


def page_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid uploads into page tables, and list their pages and any files that failed."""
    return store_page_tables(
        read_input(spark, data_dir, "statement_files"),
        unique_scratch_path(spark, "pages"),
    )


def load_statements(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Load all uploads and return the landing table. The load log records why a file produced no rows."""
    warehouse = empty_warehouse(spark)
    files_df = read_input(spark, data_dir, "statement_files")
    warehouse.load_log.append(
        loading.load_statements(files_df, warehouse.landing, loaded_at)
    )
    return warehouse.landing.read()


def raw_append(
    spark: SparkSession,
    data_dir: str,
    first_loaded_at: datetime = LOAD_TIME,
    days: int = 2,
) -> DataFrame:
    """Append the same parsed statements once a day for ``days`` days and return the landing table."""
    landing = empty_warehouse(spark).landing
    for day in range(days):
        loading.load_parsed(
            read_input(spark, data_dir, "parsed_transactions"),
            landing,
            first_loaded_at + timedelta(day),
        )
    return landing.read()
