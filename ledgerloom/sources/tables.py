"""File-based tables: plain directories of Parquet, CSV or JSON files, with one subdirectory per write::

    raw_transactions/batch=00000002/part-00000.parquet
    dim_merchant/state-00000007/part-00000.parquet

Each batch is written to a hidden staging directory and committed by an atomic rename, so readers never see a partial
batch and two writers never get the same batch ID. Writing an existing batch is a no-op, so an interrupted job is safe
to rerun. Committed files are never modified or deleted.

Only incremental batches use Hive-style partition names. Snapshots do not, so that readers do not union them by mistake.
"""

from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping
from contextlib import suppress
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.locks import confirm_leases
from ledgerloom.sources.scratch import checkpoint
from ledgerloom.sources.storage import Storage

# Spreadsheet-compatible CSV: a header, doubled quotes, and whitespace and newlines preserved inside fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The metadata file already marks a batch as complete, so no _SUCCESS file is needed.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

# A batch is identified by a string, an integer, or a tuple of integers.
BatchId = str | int | tuple[int, ...]


class BatchAlreadyExists(RuntimeError):
    """Raised when another writer has already committed a batch with the same ID. The failed write has no effect."""


class Table:
    """An append-only table. If no schema is declared, the schema of the latest batch is used."""

    PREFIX = "batch="
    # The name and type of the partition column within each batch, if any.
    PARTITION: tuple[str, str] | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.format = file_format
        self.options = CSV_OPTIONS if file_format == "csv" else {}
        self._path = path
        self._schema = schema

    @property
    def path(self) -> str:
        """The directory that holds the batches."""
        return self._path

    @cached_property
    def storage(self) -> Storage:
        """The file system that holds the table."""
        return Storage(self.spark, self._path)

    def folder(self, batch: BatchId) -> str:
        """Return the directory path of a batch."""
        parts = (batch,) if isinstance(batch, int) else batch
        name = (
            batch
            if isinstance(batch, str)
            else "-".join(f"{part:08d}" for part in parts)
        )
        return f"{self.path}/{self.PREFIX}{name}"

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._last_batch() is not None

    def has(self, batch: BatchId) -> bool:
        """Return whether the given batch has been committed."""
        return self.storage.exists(self.folder(batch))

    def last_numbers(self) -> tuple[int, ...]:
        """Return the numeric parts of the latest batch ID, or ``(0,)`` if there are no batches."""
        return tuple(map(int, (self._last_batch() or "0").split("-")))

    def last_number(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        return self.last_numbers()[-1]

    def current(self) -> range:
        """Return the range of batch numbers that currently make up the table. Some of them may be unused."""
        return range(self.last_number() + 1)

    def note(self, batch: BatchId) -> dict:
        """Read the metadata committed with a batch."""
        return self.storage.note(self.folder(batch))

    def stored_schema(self, batch: BatchId | None = None) -> StructType:
        """Return the declared schema, or else that of a batch (by default the latest), without opening data files."""
        if self._schema is not None:
            return self._schema
        if batch is None and (batch := self._last_batch()) is None:
            raise FileNotFoundError(f"No table has been written to {self._path}")
        return StructType.fromJson(self.note(batch)["schema"])

    def shown(self, schema: StructType) -> list[str]:
        """Return the projection exposed to readers, as SQL expressions over the stored columns."""
        return [f"`{name}`" for name in schema.names]

    def read(self) -> DataFrame:
        """Read the table's current rows. Later writes do not affect the returned DataFrame."""
        return self._load([self.path] if self.exists() else [], self.stored_schema())

    def read_batch(self, batch: BatchId) -> DataFrame:
        """Read one batch without listing the others."""
        return self._load([self.folder(batch)], self.stored_schema(batch))

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, skipping missing ones. Files in other batches are not listed."""
        return self._load(
            list(filter(self.storage.exists, map(self.folder, batch_ids))),
            self.stored_schema(),
        )

    def append(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        partition_by: Collection[str] = (),
        must_be_new: bool = False,
        **metadata: object,
    ) -> DataFrame:
        """Append a batch unless it already exists, and return its stored rows.

        ``batch`` defaults to the next available number, so concurrent appends all succeed. An explicit ID raises
        ``BatchAlreadyExists`` if another writer commits it concurrently, or if it exists and ``must_be_new`` is set.
        """
        if batch is not None and not must_be_new and self.has(batch):
            return self.read_batch(batch)
        candidate_ids = count(self.last_number() + 1) if batch is None else [batch]
        committed_id = self._publish(
            rows, ((batch_id, metadata) for batch_id in candidate_ids), partition_by
        )
        if committed_id is None:
            raise BatchAlreadyExists(
                f"Another writer has just published {self.folder(batch)}"
            )
        return self.read_batch(committed_id)

    def append_unseen(self, rows: DataFrame, key_cols: list[str]) -> None:
        """Append rows whose key is not yet stored. ``rows`` must be deduplicated. Safe for concurrent writers."""
        while True:
            last_id = self.last_number()
            existing_df, metadata = self._search(rows, last_id)
            new_df = (
                rows
                if existing_df is None
                else checkpoint(
                    rows.join(existing_df, key_cols, "left_anti").select(*rows.columns)
                )
            )
            with suppress(BatchAlreadyExists):
                if not new_df.isEmpty():
                    self.append(new_df, last_id + 1, must_be_new=True, **metadata)
                return

    def _search(self, rows: DataFrame, last_id: int) -> tuple[DataFrame | None, dict]:
        """Return the stored rows to deduplicate against, if any, and the new batch's metadata for later lookups."""
        return self.read() if last_id else None, {}

    def _last_batch(self) -> str | None:
        dir_name = self.storage.last_name(self.folder("*"))
        return dir_name and dir_name.removeprefix(self.PREFIX)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return (
                self.spark.createDataFrame([], schema)
                .limit(0)
                .selectExpr(*self.shown(schema))
            )
        options = {**self.options, "recursiveFileLookup": self.PARTITION is not None}
        return self.spark.read.load(paths, self.format, schema, **options).selectExpr(
            *self.shown(schema)
        )

    def _save(self, rows: DataFrame, path: str, partition_by: Collection[str]) -> None:
        rows.write.save(
            path,
            self.format,
            partitionBy=list(partition_by),
            **self.options,
            **_NO_SUCCESS_FILE,
        )

    def _publish(
        self,
        rows: DataFrame,
        candidates: Iterable[tuple[BatchId, Mapping]],
        partition_by: Collection[str],
    ) -> BatchId | None:
        """Stage the rows once and commit them under the first available candidate ID. Return that ID, or None."""
        conformed_df = (
            rows
            if self._schema is None
            else rows.select(*self._schema.names).to(self._schema)
        )
        schema = conformed_df.schema.toNullable().jsonValue()
        with self.storage.staging(self.path) as staging_dir:
            self._save(conformed_df, staging_dir, partition_by)
            for batch, metadata in candidates:
                confirm_leases()
                if self.storage.claim(
                    staging_dir, self.folder(batch), {**metadata, "schema": schema}
                ):
                    return batch
        return None


class LogTable(Table):
    """A table with batches numbered consecutively from 1. The latest is found by binary search instead of listing."""

    def _last_batch(self) -> str | None:
        upper_bound = next(2**power for power in count() if not self.has(2**power))
        last_id = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self.has(n),
            )
            - 1
        )
        return f"{last_id:08d}" if last_id else None


class SnapshotTable(Table):
    """A table in which every batch is a full snapshot. A retention job may remove all but the last few."""

    PREFIX = "state-"

    def current(self) -> range:
        return super().current()[-1:]

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        last_id = self._last_batch()
        return self.read_batches(()) if last_id is None else self.read_batch(last_id)

    def replace(self, rows: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Write a new snapshot and return its stored rows. Readers see the previous snapshot until the commit."""
        return self.append(rows, batch)
