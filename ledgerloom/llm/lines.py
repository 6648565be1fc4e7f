"""Line-level deduplication across documents, using only DataFrame functions.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by document and position so that a line's first
occurrence precedes its duplicates. The result is a compressed bitmap per document rather than text.

A line may appear in a third of all documents, so occurrences are first salted by document (the ``lane`` column) to
avoid skew. A salt bucket that meets the document threshold on its own marks all but its first document as duplicates.
Only the unresolved rows, a few documents per bucket, are then merged in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    btrim,
    coalesce,
    col,
    desc,
    expr,
    first,
    getbit,
    lag,
    length,
    lit,
    map_values,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    split,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from ledgerloom.functions.text import let
from ledgerloom.llm.columns import document_key, lower_ascii, unique_column_name
from ledgerloom.sources.scratch import materialise

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_ASCII_WHITESPACE = " \t\n\v\f\r"
_BITMAP_BLOCK_BITS = 64
_KEEP_ALL_MASK = -1


def _split_lines(text: Column | str = "text") -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Materialize one hash row per long line. Range partitioning scans its input twice, so this avoids rereading the texts."""
    lines = docs.select(document_key().alias("doc"), "text").select(
        "doc", posexplode_outer(_split_lines())
    )
    keys = lines.select(
        "doc",
        col("pos").alias("position"),
        btrim("col", lit(_ASCII_WHITESPACE)).alias("key"),
    )
    normalized = keys.filter(length("key") >= min_chars).withColumn(
        "key", lower_ascii(col("key"))
    )
    return materialise(
        normalized.selectExpr(
            "xxhash64(key) AS high", "xxhash64(1, key) AS low", "doc", "position"
        )
    )


def _find_duplicate_lines(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``doc`` and ``position`` of each line to drop."""
    partition_cols = ("high", "low", "lane")
    ordered_window = Window.partitionBy(*partition_cols).orderBy(
        desc("doc"), "position"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = (F.sum("holders").over(full_window) >= min_documents) & (
        col("doc") != first("doc").over(ordered_window)
    )

    # One salt bucket per partition spreads a hot key over all tasks; more buckets would only leave more rows unresolved.
    n_partitions = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = hashes.withColumn(
        "lane", pmod(F.hash("doc"), n_partitions)
    ).repartitionByRange(*partition_cols)
    salted = salted.sortWithinPartitions(*partition_cols, desc("doc"), "position")
    # Count each document only once per line, at its first occurrence.
    counted = salted.withColumn(
        "holders", (~lag("doc").over(ordered_window).eqNullSafe(col("doc"))).cast("int")
    )
    flagged = counted.withColumns(
        {
            "settled": is_duplicate,
            "holders": when(
                row_number().over(ordered_window) == 1,
                F.sum("holders").over(full_window),
            ).otherwise(0),
        }
    )
    merged = flagged.withColumn("lane", expr("if(settled, lane, -1)"))
    return (
        merged.withColumn("dropped", col("settled") | is_duplicate)
        .filter("dropped")
        .select("doc", "position")
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc`` (see ``document_key``) and a ``keep`` bitmap for each document that has lines to drop.

    A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. A key of at least ``min_chars``
    characters found in at least ``min_documents`` documents is kept only in the one with the largest ``doc_id``.

    ``keep`` maps a block index to 64 bits, one per line, least significant first. A set bit means the line is kept.
    Blocks with no dropped lines are omitted.

    Rows with the same id and text count as one document. Null ids sort lowest, and ties between different texts with
    the same id are broken by text hash. Null or empty text counts as one empty line. Other columns are ignored.
    """
    duplicates = _find_duplicate_lines(_hash_lines(docs, min_chars), min_documents)
    blocks = duplicates.groupBy(
        "doc", expr(f"int(position div {_BITMAP_BLOCK_BITS}) AS block")
    )
    block_masks = blocks.agg(
        expr(f"~bit_or(1L << (position % {_BITMAP_BLOCK_BITS})) AS bits")
    )
    return block_masks.groupBy("doc").agg(
        expr("map_from_entries(sort_array(collect_list(struct(block, bits)))) AS keep")
    )


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Remove the lines whose bits are unset in ``bitmap``. A null bitmap leaves the text unchanged, even if null."""

    def filter_lines(lines: Column) -> Column:
        block_indices = sequence(lit(0), (size(lines) / _BITMAP_BLOCK_BITS).cast("int"))
        dense_bitmap = transform(
            block_indices,
            lambda block: coalesce(try_element_at(bitmap, block), lit(_KEEP_ALL_MASK)),
        )
        return let(
            dense_bitmap,
            lambda blocks: F.filter(
                lines,
                lambda _, i: getbit(
                    blocks[(i / _BITMAP_BLOCK_BITS).cast("int")], i % _BITMAP_BLOCK_BITS
                )
                == 1,
            ),
        )

    return when(bitmap.isNull(), text).otherwise(
        array_join(let(_split_lines(text), filter_lines), "\n")
    )


def _with_bitmaps(
    docs: DataFrame, min_chars: int, min_documents: int
) -> tuple[DataFrame, Column]:
    key_col = unique_column_name(docs, "doc")
    bitmap_col = unique_column_name(docs, "keep")
    bitmaps = build_keep_bitmaps(docs, min_chars, min_documents).toDF(
        key_col, bitmap_col
    )
    return docs.withColumn(key_col, document_key()).join(bitmaps, key_col, "left"), col(
        bitmap_col
    )


def build_line_dedup_report(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and a non-null ``kept_text`` per row, using ``build_keep_bitmaps``."""
    joined, bitmap = _with_bitmaps(
        docs.select("doc_id", "text"), min_chars, min_documents
    )
    n_dropped = aggregate(
        map_values(bitmap),
        lit(0),
        lambda acc, bits: acc + _BITMAP_BLOCK_BITS - bit_count(bits),
    )
    return joined.select(
        "doc_id",
        size(_split_lines()).cast("long").alias("n_lines"),
        zeroifnull(n_dropped).cast("long").alias("n_dropped"),
        coalesce(apply_keep_bitmap(col("text"), bitmap), lit("")).alias("kept_text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Deduplicate lines using ``build_keep_bitmaps``, keeping all rows and columns. Text may become empty; null stays null."""
    joined, bitmap = _with_bitmaps(docs, min_chars, min_documents)
    return joined.withColumn("text", apply_keep_bitmap(col("text"), bitmap)).select(
        *(f"`{name}`" for name in docs.columns)
    )
