"""Read a corpus and filter its documents, avoiding shuffles of document text where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, xxhash64

from ledgerloom.llm.columns import document_key, unique_column_name
from ledgerloom.operators.skew import MAX_BROADCAST_KEYS
from ledgerloom.session import apply_defaults
from ledgerloom.sources.scratch import materialise, unique_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``labels``, ``pages`` or ``conversations``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def materialise_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialise the result so that the ids are stable across reads."""
    return materialise(df.withColumn("row_no", monotonically_increasing_id()))


def materialise_compressed(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialise``, but for large text: use zstd compression and optional partitioning to allow pruning."""
    path = unique_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join_on_document_key(
    docs: DataFrame, keys: DataFrame, how: str, max_broadcast: int
) -> DataFrame:
    key_column = unique_column_name(docs, "doc")
    keys = keys.select(col("doc").alias(key_column))
    if keys.count() <= max_broadcast:
        keys = broadcast(keys)
    return docs.join(keys, document_key() == col(key_column), how)


def keep_documents(
    docs: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Keep rows whose ``document_key`` matches a ``doc`` in the materialised ``keys``. Small key sets are broadcast."""
    return _join_on_document_key(docs, keys, "left_semi", max_broadcast)


def drop_documents(
    docs: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop rows whose ``document_key`` matches a ``doc`` in ``keys``; the complement of ``keep_documents``."""
    return _join_on_document_key(docs, keys, "left_anti", max_broadcast)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Join ``docs`` on ``doc_id`` to a hash-based sample of at most ``max_examples`` distinct rows of ``labels``.

    Label rows with a null in any column are ignored.
    """
    valid_labels = labels.dropna().distinct()
    return docs.join(
        broadcast(
            valid_labels.orderBy(xxhash64("doc_id"), *valid_labels.columns).limit(
                max_examples
            )
        ),
        "doc_id",
    )
