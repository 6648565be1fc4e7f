"""Load job that appends statements to the landing table.

Rows are not deduplicated on load. Reloading a statement is safe because staging drops the reloaded rows. Loads can
run concurrently with each other and with a warehouse build.
"""

import logging
from collections.abc import Iterator
from datetime import datetime
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ledgerloom.operators.ledger import to_raw_transactions
from ledgerloom.plans.reading import DEFAULT_READER, StatementReader
from ledgerloom.schemas import RAW_TRANSACTIONS
from ledgerloom.sources.tables import LogTable

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("statement_id", "account_id", "seq", "txn_date", "_loaded_at")


class LoadCounts(NamedTuple):
    """The number of rows added by a load and the landing table's resulting row count."""

    rows_loaded: int
    table_rows: int


class LandingTable(LogTable):
    """Append-only table of raw transactions, empty until the first load.

    Each load is a consecutively numbered batch. Rows are counted during the write, and the running total is stored
    in the batch metadata.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RAW_TRANSACTIONS)

    def rows_through(self, batch_id: int) -> int:
        """Return the cumulative row count up to and including ``batch_id``, without reading data files."""
        return self.note(batch_id)["table_rows"] if batch_id else 0

    def load(self, rows: DataFrame, label: str | None = None) -> int:
        """Append ``RAW_TRANSACTIONS`` rows and return the batch ID. A null in a required column fails the whole load.

        Loads are idempotent per ``label``: only the first commits, whether the others are retries or concurrent loads.
        """
        start_batch_id = self.last_number() + 1
        if label is not None:
            # Any earlier attempt recorded its starting batch, so only batches from that point on can have this label.
            start_batch_id = self.storage.remember(
                f"{self.path}/_attempts/{label}", {"first": start_batch_id}
            )["first"]
        if existing_batch_id := self._labelled(label, start_batch_id):
            return existing_batch_id
        not_null_checks = {
            name: expr(
                f"coalesce({name}, raise_error('Every landed row needs its {name}'))"
            )
            for name in REQUIRED_COLUMNS
        }
        metrics = Observation()

        def iter_commit_candidates() -> Iterator[tuple[int, dict]]:
            for batch_id in count(start_batch_id):
                if not self.has(batch_id):
                    yield batch_id, {
                        "label": label,
                        "table_rows": self.rows_through(batch_id - 1)
                        + metrics.get["rows"],
                    }
                if label is not None and self.note(batch_id)["label"] == label:
                    return

        observed_df = rows.withColumns(not_null_checks).observe(
            metrics, F.count("*").alias("rows")
        )
        return self._publish(
            observed_df, iter_commit_candidates(), ()
        ) or self._labelled(label, start_batch_id)

    def _labelled(self, label: str | None, start_batch_id: int) -> int | None:
        batch_ids = () if label is None else takewhile(self.has, count(start_batch_id))
        return next(
            (
                batch_id
                for batch_id in batch_ids
                if self.note(batch_id)["label"] == label
            ),
            None,
        )


def land(landing: LandingTable, rows: DataFrame, label: str | None = None) -> DataFrame:
    """Append rows with ``LandingTable.load`` and return the stored batch."""
    return landing.read_batch(landing.load(rows, label))


def load_parsed(
    parsed_df: DataFrame, landing: LandingTable, loaded_at: datetime
) -> LoadCounts:
    """Append already parsed statements to the landing table and return the row counts."""
    batch_id = landing.load(to_raw_transactions(parsed_df, loaded_at))
    count_before, count_after = map(landing.rows_through, (batch_id - 1, batch_id))
    log.info(
        "Loaded %d rows; the landing table now holds %d",
        count_after - count_before,
        count_after,
    )
    return LoadCounts(count_after - count_before, count_after)


def load_statements(
    files: DataFrame,
    landing: LandingTable,
    loaded_at: datetime,
    reader: StatementReader = DEFAULT_READER,
    label: str | None = None,
) -> DataFrame:
    """Parse and load ``STATEMENT_FILES`` rows, and return each file's ``rows_landed`` and ``status``.

    If a file loads no rows, ``status`` gives the reason. Files without an account are marked ``misplaced`` and are
    not decoded.
    """
    has_account = col("account_id").isNotNull()
    parsed = reader.parse(
        files.withColumn("content", when(has_account, col("content")))
    )
    loaded_df = land(
        landing, to_raw_transactions(parsed.transactions, loaded_at), label
    )
    outcomes_df = parsed.outcomes(
        loaded_df.groupBy("statement_id").agg(F.count("*").alias("rows_landed"))
    )
    status = when(has_account, col("status")).otherwise("misplaced")
    return outcomes_df.fillna(0, ["rows_landed"]).withColumns(
        {"status": status, "_loaded_at": lit(loaded_at)}
    )
