"""A merge-on-read sink for streaming aggregations, with periodic compaction so read cost does not grow with history."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.tables import SnapshotTable, Table
from ledgerloom.streaming.batches import start

BATCHES_PER_BASE = 32


class UpsertTable(Table):
    """A table in which each batch holds only inserted or updated rows. Key matching is null-safe.

    Every ``batches_per_base`` batches, the current rows are compacted into a base snapshot with the ID of the last
    batch it includes. Readers open only that base and later batches, so a retention job may remove anything older
    than the base. A higher ``batches_per_base`` means less write amplification but slower reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        batches_per_base: int = BATCHES_PER_BASE,
    ):
        super().__init__(spark, path)
        self.key = key
        self.bases = SnapshotTable(spark, f"{path}/_bases")
        self._batches_per_base = batches_per_base

    def _first_uncovered(self) -> int:
        return self.bases.last_number() + 1 if self.bases.exists() else 0

    def read(self) -> DataFrame:
        """Return the latest row for each key. Only the changes since the base snapshot are aggregated."""
        first_id = self._first_uncovered()
        base_df = (
            self.bases.read_batch(first_id - 1) if first_id else self.read_batches(())
        )
        batch_ids = list(filter(self.has, range(first_id, self.last_number() + 1)))
        if not batch_ids:
            return base_df
        batch_dfs = (
            self.read_batch(batch_id).withColumn("_batch", lit(batch_id))
            for batch_id in batch_ids
        )
        latest_record = max_by(struct(*base_df.columns), "_batch").alias("_newest")
        changed_df = (
            reduce(DataFrame.unionByName, batch_dfs)
            .groupBy(*self.key)
            .agg(latest_record)
            .select("_newest")
        )
        join_conditions = [
            col(name).eqNullSafe(col("_newest")[name]) for name in self.key
        ]
        unchanged_df = base_df.join(changed_df, join_conditions, "left_anti")
        return unchanged_df.unionByName(changed_df.select("_newest.*"))

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a batch that has one row per key, and compact if due. A retry writes only what is missing."""
        self.append(updates_df, batch_id)
        if batch_id + 1 - self._first_uncovered() >= self._batches_per_base:
            self.bases.replace(self.read(), batch_id)

    def follow(self, totals_df: DataFrame, every: str | None) -> StreamingQuery:
        """Start a query that upserts a streaming aggregation's running totals into this table."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.has(batch_id):
                # A replayed batch must still be evaluated, or the state store would not advance.
                batch_df.write.save(format="noop", mode="append")
            self.upsert(batch_df, batch_id)

        return start(totals_df, self.path, write_batch, every)
