"""Deduplication index of 16-byte keys, which lets a build avoid rereading earlier landing or fact rows.

Each landing row has two keys: its deduplication hash and its transaction ID. Both include the date, so lookups scan
only the quarter partitions of the incoming rows. Stored keys are bucketed, so lookups do not shuffle them.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, trunc, unhex
from pyspark.sql.types import BinaryType, DateType, StructType

from ledgerloom.operators.bloom import NUM_BLOCKS, bloom_anti_join, bloom_semi_join
from ledgerloom.operators.marts import dedup_hash, transaction_id
from ledgerloom.sources.catalog import Namespace
from ledgerloom.sources.scratch import materialise
from ledgerloom.sources.tables import Table

# Once a quarter's keys span this many batches, the next write to that quarter compacts them.
MAX_PARTS = 16

_KEYS_SCHEMA = StructType().add("key", BinaryType()).add("quarter", DateType())


def get_distinct_keys(landing_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each distinct ``key`` of the landing rows with its ``quarter``."""
    key_array = array(dedup_hash(scope), unhex(transaction_id(scope)))
    return landing_df.select(
        explode(key_array).alias("key"), trunc("txn_date", "quarter").alias("quarter")
    ).distinct()


def unseen_keys(keys_df: DataFrame, stored_df: DataFrame, buckets: int) -> DataFrame:
    """Return the keys missing from ``stored_df``, repartitioning ``keys_df`` to match its buckets for the anti join."""
    return keys_df.repartition(buckets, "key").join(
        stored_df.select("key"), "key", "left_anti"
    )


def with_id_key(landing_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add ``_id``, each landing row's transaction ID as a binary key."""
    return landing_df.withColumn("_id", unhex(transaction_id(scope)))


def split_incoming_rows(
    incoming_df: DataFrame,
    new_keys_df: DataFrame,
    scope: Sequence[str],
    num_blocks: int = NUM_BLOCKS,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a new ID, and the rows with an existing ID that are not reloaded duplicates.

    ``incoming_df`` is the materialised output of ``with_id_key``. Reloaded rows also have an existing ID, so only rows
    that match a Bloom filter of the existing IDs need an exact join. All other rows avoid the shuffle.
    """
    existing_ids_df = materialise(
        incoming_df.select("_id")
        .distinct()
        .join(new_keys_df, col("_id") == col("key"), "left_anti")
    )
    candidates_df = materialise(
        bloom_semi_join(incoming_df, existing_ids_df, "_id", num_blocks)
        .withColumn("key", dedup_hash(scope))
        .join(existing_ids_df.selectExpr("_id", "true AS _has_old_id"), "_id", "left")
        .join(new_keys_df.selectExpr("key", "true AS _is_no_reload"), "key", "left")
    )
    false_positives_df = candidates_df.filter("_has_old_id IS NULL").select(
        *incoming_df.columns
    )
    reused_id_df = candidates_df.filter("_has_old_id AND _is_no_reload").select(
        *incoming_df.columns
    )
    return (
        bloom_anti_join(incoming_df, existing_ids_df, "_id", num_blocks).union(
            false_positives_df
        ),
        reused_id_df,
    )


class SeenKeys(Table):
    """Key index for a landing table. Each batch is named after a range of landing batches and holds their new keys.

    The number of ``buckets`` sets the lookup parallelism. It is fixed by the first batch and by each full refresh.
    """

    PREFIX = "through-"
    PARTITION = ("quarter", "date")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        namespace: Namespace,
        buckets: int | None = None,
    ):
        super().__init__(spark, path, _KEYS_SCHEMA)
        self._namespace = namespace
        self._buckets = buckets or spark.sparkContext.defaultParallelism

    def covering(self, landing_batch_id: int) -> dict | None:
        """Return the index metadata as of ``landing_batch_id``, or None if no index batch ends there.

        ``buckets`` is the bucket count, and ``parts`` maps each quarter to the batches that hold its keys.
        """
        names = self.storage.names(self.folder(f"{landing_batch_id:08d}-*"))
        return self.note(names[0].removeprefix(self.PREFIX)) if names else None

    def can_keep(self, landing_batch_id: int) -> bool:
        """Return whether all keys up to ``landing_batch_id`` are stored with the configured bucket count."""
        metadata = self.covering(landing_batch_id)
        return metadata is not None and metadata["buckets"] == self._buckets

    @contextmanager
    def bucketed(
        self, parts: Mapping[str, Sequence[str]], buckets: int
    ) -> Iterator[DataFrame]:
        """Yield the keys in ``parts`` as a bucketed DataFrame.

        Spark reads bucketing metadata only from a catalog, so a table is registered for the duration of the context.
        """
        with self._namespace.borrowed_name("seen_keys") as name:
            self._namespace.declare(
                name,
                self,
                "key binary",
                "string",
                f"CLUSTERED BY (key) INTO {buckets} BUCKETS",
            )
            self._namespace.register(
                name,
                self,
                [
                    (batch_id, quarter)
                    for quarter in parts
                    for batch_id in parts[quarter]
                ],
            )
            yield self.spark.table(name).select(*_KEYS_SCHEMA.names)

    def add(
        self, incoming_df: DataFrame, scope: Sequence[str], batch_range: range
    ) -> DataFrame:
        """Store and return the keys from a range of landing batches that appear in no earlier batch."""
        batch_id = f"{batch_range.stop - 1:08d}-from-{batch_range.start:08d}"
        if self.has(batch_id):
            return self.read_batch(batch_id)
        state = (
            self.covering(batch_range.start - 1)
            if batch_range.start > 1
            else {"buckets": self._buckets, "parts": {}}
        )
        writer = SeenKeys(self.spark, self.path, self._namespace, state["buckets"])
        buckets = state["buckets"]
        (quarters,) = incoming_df.selectExpr(
            "collect_set(string(trunc(txn_date, 'quarter')))"
        ).first()
        parts = {quarter: state["parts"].get(quarter, []) for quarter in quarters}
        if parts_to_compact := {
            quarter: names
            for quarter, names in parts.items()
            if len(names) >= MAX_PARTS
        }:
            with self.bucketed(parts_to_compact, buckets) as stored_df:
                writer.append(stored_df, f"gathered-{batch_id}")
            parts |= dict.fromkeys(parts_to_compact, [f"gathered-{batch_id}"])
        metadata = {
            "buckets": buckets,
            "parts": state["parts"]
            | {quarter: [*parts[quarter], batch_id] for quarter in parts},
        }
        if not any(parts.values()):
            return writer.append(
                get_distinct_keys(incoming_df, scope), batch_id, **metadata
            )
        with self.bucketed(parts, buckets) as stored_df:
            return writer.append(
                unseen_keys(get_distinct_keys(incoming_df, scope), stored_df, buckets),
                batch_id,
                **metadata,
            )

    def _save(
        self, df: DataFrame, output_dir: str, partition_by: Collection[str]
    ) -> None:
        writer = (
            df.repartition(self._buckets, "key")
            .write.partitionBy("quarter")
            .bucketBy(self._buckets, "key")
        )
        with self._namespace.borrowed_name("new_keys") as name:
            writer.saveAsTable(name, "parquet", path=self.storage.qualified(output_dir))
