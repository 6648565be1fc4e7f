"""SCD Type 2 history of merchant categories. ``valid_to`` is derived on read from the next version's ``valid_from``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from ledgerloom.functions.text import sql_string_literal
from ledgerloom.operators.bloom import bloom_semi_join
from ledgerloom.schemas import MERCHANT_VERSIONS
from ledgerloom.sources.tables import Table

# The full history is compacted into every Nth batch, so a lookup reads at most this many batches.
BATCHES_PER_BASE = 16
# Maximum number of merchants in a pushed-down IN filter. A longer list would match nearly every row group anyway.
MAX_NAMED = 1_000

_BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#merchant": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class MerchantHistory(Table):
    """Merchant category versions. Sorting by merchant and Parquet Bloom filters let lookups skip most row groups."""

    PREFIX = "snapshot-"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MERCHANT_VERSIONS)
        self.options = _BLOOM_FILTERS

    def current(self) -> range:
        last_batch_id = self.last_number()
        return range(
            last_batch_id - last_batch_id % BATCHES_PER_BASE, last_batch_id + 1
        )

    def shown(self, stored_schema: StructType) -> list[str]:
        return [
            *stored_schema.names,
            "lead(valid_from) OVER (PARTITION BY merchant ORDER BY valid_from) AS valid_to",
        ]

    def read(self) -> DataFrame:
        """Return all versions with their ``valid_to``, which is null for the current version."""
        return self.read_batches(self.current())

    def last_snapshot(self) -> dict:
        """Return the maximum snapshot time in epoch seconds (``latest``) and the last snapshot's input (``covers``)."""
        return (
            self.note(self.last_number())
            if self.exists()
            else {"latest": float("-inf"), "covers": None}
        )

    def open_versions(self, merchants_df: DataFrame | None = None) -> DataFrame:
        """Return each merchant's current version in the ``open`` column.

        Pass a materialised ``merchants_df`` to skip reading most other merchants.
        """
        versions_df = self.read()
        if merchants_df is not None:
            literals = [
                sql_string_literal(row.merchant)
                for row in merchants_df.select("merchant")
                .limit(MAX_NAMED + 1)
                .collect()
            ]
            if len(literals) <= MAX_NAMED:
                versions_df = versions_df.filter(
                    f"merchant IN ({', '.join(literals) or 'NULL'})"
                )
            else:
                versions_df = bloom_semi_join(versions_df, merchants_df, "merchant")
        return versions_df.groupBy("merchant").agg(
            F.max(struct("valid_from", "category")).alias("open")
        )


def snapshot_merchants(
    history: MerchantHistory,
    current_df: DataFrame,
    snapshot_at: datetime,
    is_partial: bool = False,
    covers: Sequence[int] | None = None,
) -> None:
    """Merge the merchant categories in the materialised ``current_df`` into the history.

    A new merchant gets its first version; a category change closes the current version and opens a new one. Unchanged
    and missing merchants are left as they are, as are versions at least as recent as the snapshot.

    With ``is_partial``, history is read only for the merchants in ``current_df``. ``covers`` identifies the input and
    is recorded only if this snapshot is newer than all previous ones, since a change may otherwise have been skipped.
    """
    batch_id = history.last_number() + 1
    latest_epoch = history.last_snapshot()["latest"]
    candidates_df = current_df.select(
        "merchant", "category", lit(snapshot_at).alias("valid_from")
    )
    joined_df = candidates_df.join(
        history.open_versions(current_df if is_partial else None), "merchant", "left"
    )
    changes_df = joined_df.filter(
        "open IS NULL OR (open.category != category AND open.valid_from < valid_from)"
    ).drop("open")
    if batch_id % BATCHES_PER_BASE:
        versions_df = changes_df.sortWithinPartitions("merchant")
    else:
        versions_df = changes_df.unionByName(history.read().drop("valid_to")).orderBy(
            "merchant"
        )
    snapshot_epoch = snapshot_at.timestamp()
    metadata = {
        "latest": max(latest_epoch, snapshot_epoch),
        "covers": covers if snapshot_epoch > latest_epoch else None,
    }
    history.append(versions_df, batch_id, must_be_new=True, **metadata)
