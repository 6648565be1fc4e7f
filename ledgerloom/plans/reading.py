"""Decoding and parsing of uploaded files, shared by the report and load jobs."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.operators.extraction import extract_from_documents
from ledgerloom.operators.layouts import KNOWN_BANKS, Banks
from ledgerloom.schemas import INPUT_TABLES
from ledgerloom.session import run_concurrently
from ledgerloom.sources import decoding
from ledgerloom.sources.files import FILE_IDENTITY_COLUMNS, MAX_FILE_BYTES
from ledgerloom.sources.scratch import materialise
from ledgerloom.sources.tables import SnapshotTable


class ParsedFiles(NamedTuple):
    """Parse results: one row per file with its bank or failure reason, and the transactions from readable files."""

    files: DataFrame
    transactions: DataFrame

    def outcomes(self, metrics_df: DataFrame) -> DataFrame:
        """Return every file with its ``status`` and metrics.

        ``metrics_df`` must have one row per statement that has transactions.
        """
        status_expr = "coalesce(failure, if(_found, 'ok', 'no_transactions')) AS status"
        joined_df = self.files.join(
            metrics_df.selectExpr("*", "true AS _found"), "statement_id", "left"
        )
        metric_columns = (
            column for column in metrics_df.columns if column != "statement_id"
        )
        return joined_df.selectExpr(
            *FILE_IDENTITY_COLUMNS, status_expr, "bank_name", *metric_columns
        )


@dataclass(frozen=True)
class StatementReader:
    """Statement file reader, configured with a decoder, the supported banks and a maximum file size."""

    decoder: decoding.Decoder = decoding.json_decoder
    banks: Banks = KNOWN_BANKS
    max_bytes: int = MAX_FILE_BYTES

    def decode(self, files: DataFrame) -> DataFrame:
        """Validate and decode ``STATEMENT_FILES`` rows."""
        return decoding.decode_statements(files, self.decoder, self.max_bytes)

    def parse(self, files: DataFrame) -> ParsedFiles:
        """Decode files and extract their transactions in a single pass over the file contents."""
        return ParsedFiles(*extract_from_documents(self.decode(files), self.banks))


DEFAULT_READER = StatementReader()


def store_page_tables(
    files: DataFrame, output: str, reader: StatementReader = DEFAULT_READER
) -> DataFrame:
    """Decode files, write the three page tables and ``undecodable_files``, and return the page inventory."""
    spark = files.sparkSession
    documents_df = materialise(reader.decode(files))
    tables = {
        "page_text": decoding.page_text(documents_df),
        "page_words": decoding.page_words(documents_df),
        "table_rows": decoding.table_rows(documents_df),
        "undecodable_files": documents_df.filter("failure = 'undecodable'").select(
            *FILE_IDENTITY_COLUMNS
        ),
    }

    def write_table(name: str) -> None:
        SnapshotTable(spark, f"{output}/{name}", INPUT_TABLES.get(name)).replace(
            tables[name]
        )

    run_concurrently(spark, *(partial(write_table, name) for name in tables))
    return decoding.page_inventory(documents_df)
