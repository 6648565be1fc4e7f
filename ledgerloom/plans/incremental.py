"""Incremental, insert-only fact table with schema evolution."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ledgerloom.functions.dates import month_start
from ledgerloom.sources.storage import numbered_path
from ledgerloom.sources.tables import Table

log = logging.getLogger(__name__)

_SINCE_MARKER = "__since_"


class SchemaChange(NamedTuple):
    """The columns added to and removed from a model since its table was last written."""

    added: list[str]
    removed: list[str]


class FactTable(Table):
    """The fact table, partitioned by month.

    A full refresh writes to the next ``refresh-`` folder; a retention job may remove earlier ones.

    A column added later is stored as ``<name>__since_<batch>``. This keeps the values of a dropped column with the
    same name from reappearing, without reading or rewriting any files and regardless of the reader's session config.
    """

    PARTITION = ("txn_month", "date")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        refresh: int | None = None,
        is_clustered: bool = False,
    ):
        super().__init__(spark, path)
        self._refresh = refresh
        self._is_clustered = is_clustered

    def for_clustered_rows(self) -> "FactTable":
        """Return a handle to this table that skips the write shuffle, for rows already clustered by date."""
        return FactTable(self.spark, self._path, self._refresh, is_clustered=True)

    @property
    def path(self) -> str:
        return numbered_path(f"{self._path}/refresh", self.refresh())

    def refresh(self) -> int:
        """Return the number of full refreshes. A refresh folder counts once it contains a complete batch."""
        prefix = f"{self._path}/refresh"
        latest_refresh = (
            max(self.storage.last_number(prefix) - 1, 0)
            if self._refresh is None
            else self._refresh
        )
        while self.storage.last_name(
            f"{numbered_path(prefix, latest_refresh + 1)}/{self.PREFIX}*"
        ):
            latest_refresh += 1
        self._refresh = latest_refresh
        return latest_refresh

    def columns(self) -> dict[str, StructField]:
        """Map each logical column name to its physical field; empty before the first write."""
        return (
            {
                field.name.partition(_SINCE_MARKER)[0]: field
                for field in self.stored_schema()
            }
            if self.exists()
            else {}
        )

    def shown(self, schema: StructType) -> list[str]:
        return [
            f"`{name}` AS `{name.partition(_SINCE_MARKER)[0]}`" for name in schema.names
        ]

    def replace(self, df: DataFrame, batch: int = 0) -> DataFrame:
        """Fully refresh the table and return the stored rows. Readers see the old table until the write completes."""
        return FactTable(
            self.spark, self._path, self.refresh() + 1, self._is_clustered
        ).append(df, batch)

    def insert(self, df: DataFrame, batch: int) -> SchemaChange:
        """Append a batch and adopt its schema: added columns are null for existing rows, and removed ones are hidden."""
        existing_fields = self.columns()
        existing_types = {
            name: field.dataType.simpleString()
            for name, field in existing_fields.items()
        }
        if type_mismatches := [
            name
            for name, data_type in df.dtypes
            if existing_types.get(name, data_type) != data_type
        ]:
            raise ValueError(
                f"The type of {type_mismatches} has changed, which needs a full refresh of the fact."
            )
        added = [
            name
            for name in df.columns
            if existing_fields and name not in existing_fields
        ]
        physical_names = {
            name: field.name for name, field in existing_fields.items()
        } | {name: f"{name}{_SINCE_MARKER}{batch}" for name in added}
        self.append(df.withColumnsRenamed(physical_names), batch, must_be_new=True)
        change = SchemaChange(
            added, [name for name in existing_fields if name not in df.columns]
        )
        if any(change):
            log.info("The fact gained the columns %s and lost %s", *change)
        return change

    def _save(self, df: DataFrame, folder: str, partition_by: Collection[str]) -> None:
        output_df = df.withColumn("txn_month", month_start("txn_date"))
        if not self._is_clustered:
            # Rebalance so that a small month is written as one file and a large one is split across tasks.
            output_df = output_df.hint("rebalance", "txn_month")
        super()._save(output_df, folder, ("txn_month", *partition_by))


def filter_new_facts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming rows whose id is not yet stored. Neither side is aggregated, so AQE can split a skewed id."""
    return incoming_df.join(
        existing_df.select("transaction_id"), "transaction_id", "left_anti"
    ).select(*incoming_df.columns)


def merge_fact(fact: FactTable, incoming_df: DataFrame) -> SchemaChange:
    """Run an insert-only merge of any model's rows on ``transaction_id``; existing rows are never updated.

    Matching on id rather than date picks up late-arriving statements and makes reruns idempotent. This scans all
    stored ids, which the warehouse's own builds avoid by using ``SeenKeys``.
    """
    batch = fact.last_number() + 1
    return fact.insert(
        filter_new_facts(incoming_df, fact.read()) if fact.exists() else incoming_df,
        batch,
    )
