"""Detect benchmark passages in documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A document span that contains enough of them must
contain one of the window's rarest shingles (its prefix), so only those are joined. Length and position filters then
discard matches where the window cannot fit, and the remaining candidates are verified word by word. Identical windows
are deduplicated within and across items before the join, and their item ids are attached to each document at the end.

The corpus is scanned twice, for shingle frequencies and for the join, and its texts are never shuffled. The benchmark
can be any size: tasks receive only a fixed-size Bloom filter, and the join removes its false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from ledgerloom.functions.text import let
from ledgerloom.llm.batches import (
    chunks,
    to_list_array,
    sizes_to_offsets,
    per_text,
    to_struct_array,
)
from ledgerloom.llm.columns import document_key, sanitize_text, words
from ledgerloom.llm.corpus import drop_documents, materialise_with_row_ids
from ledgerloom.llm.hashing import Words
from ledgerloom.sources.scratch import materialise

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Each Bloom filter takes 8 MiB. A shingle sets one bit per shift, indexed by its right-shifted hash.
_BLOOM_FILTER_BITS = 1 << 26
_BLOOM_FILTER_SHIFTS = (38, 19, 0)
_SCAN_SCHEMA = "n_words long, probes array<struct<shingle long, position long, lead long, context string>>"


@dataclass(frozen=True)
class _ShingleFilter:
    """A Bloom filter of shingles. ``widths`` has multiple values only if some items are shorter than a shingle."""

    bits: Broadcast
    widths: Sequence[int]

    @classmethod
    def of(cls, shingles: DataFrame, widths: Sequence[int]) -> "_ShingleFilter":
        bit_indices = [
            shiftrightunsigned("shingle", shift).bitwiseAND(_BLOOM_FILTER_BITS - 1)
            for shift in _BLOOM_FILTER_SHIFTS
        ]
        set_bits = shingles.select(explode(array(*bit_indices)).alias("bit"))
        blocks = set_bits.groupBy(expr("bit div 64 AS block")).agg(
            expr("bit_or(1L << int(bit % 64)) AS bits")
        )
        block_table = blocks.toArrow()
        bits = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
        bits[block_table["block"].to_numpy()] = block_table["bits"].to_numpy()
        return cls(shingles.sparkSession.sparkContext.broadcast(bits), widths)

    def find(self, tokens: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and first word index of each shingle that passes the filter, in word order."""
        bits = self.bits.value
        offsets = sizes_to_offsets(tokens.per_text)
        matches = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            hashes = tokens.runs(width).view(np.int64)
            starts = np.arange(len(hashes))
            for shift in _BLOOM_FILTER_SHIFTS:
                bit = (hashes >> shift) & (_BLOOM_FILTER_BITS - 1)
                hit_idx = np.flatnonzero((bits[bit >> 6] >> (bit & 63)) & 1)
                hashes, starts = hashes[hit_idx], starts[hit_idx]
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            matches.append(
                np.stack([hashes, text_idx, starts])[
                    :, starts + width <= offsets[text_idx + 1]
                ]
            )
        all_matches = np.hstack(matches)
        return tuple(all_matches[:, np.argsort(all_matches[2])])


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, shingle_size: int, containment: float
) -> DataFrame:
    """Materialise one row per distinct window with its words (``passage``), shingles and minimum overlap (``needed``).

    ``item_ids`` lists the items that contain the window, and ``owners`` is a hash of that list.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        text_idx, shingles = Words.of(texts).shingles(shingle_size)
        return to_list_array(shingles.view(np.int64), text_idx, len(texts))

    hashes = per_text(hash_shingles, "array<long>")
    items = benchmark.select(
        "item_id", words("text").alias("words"), hashes.alias("hashes")
    )
    starts = items.withColumn(
        "start",
        explode(expr(f"sequence(1, greatest(size(words) - {window_size} + 1, 1))")),
    )
    windows = starts.filter("size(words) > 0").select(
        "item_id",
        F.slice("words", "start", window_size).alias("passage"),
        F.slice("hashes", "start", window_size - shingle_size + 1).alias("shingles"),
    )
    size_columns = {
        "width": least(size("passage"), lit(shingle_size)),
        "needed": ceil(F.round(size("shingles") * containment, 9)),
    }
    distinct = windows.groupBy("passage", "shingles").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return materialise_with_row_ids(
        distinct.withColumns({**size_columns, "owners": sha2(to_json("item_ids"), 256)})
    )


def _count_corpus_shingles(docs: DataFrame, bloom_filter: _ShingleFilter) -> DataFrame:
    """Count the corpus occurrences of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                shingles, counts = np.unique(
                    bloom_filter.find(Words.of(batch["text"][rows]))[0],
                    return_counts=True,
                )
                yield pa.record_batch({"shingle": shingles, "occurrences": counts})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_shingles, "shingle long, occurrences long"
    )
    return partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's rarest shingles, taking one more than a matching span is allowed to miss."""
    shingles = windows.select("*", posexplode("shingles").alias("offset", "shingle"))
    with_counts = shingles.join(
        _count_corpus_shingles(docs, _ShingleFilter.of(shingles, widths)),
        "shingle",
        "left",
    )
    rarity_rank = row_number().over(
        Window.partitionBy("row_no").orderBy("occurrences", "shingle", "offset")
    )
    prefixes = with_counts.withColumn("rarity", rarity_rank).filter(
        "rarity <= size(shingles) - needed + 1"
    )
    return materialise(
        prefixes.select("shingle", "offset", "owners", "passage", "width", "needed")
    )


def _scan(
    docs: DataFrame, prefix_filter: _ShingleFilter, window_size: int
) -> DataFrame:
    """Materialise one row per document with its candidate prefix shingles and a window of context around each."""

    def build_probes(texts: pa.Array) -> pa.Array:
        tokens = Words.of(texts)
        offsets = sizes_to_offsets(tokens.per_text)
        hashes, text_idx, starts = prefix_filter.find(tokens)
        low = np.maximum(starts - window_size + 1, offsets[text_idx])
        high = np.minimum(starts + window_size, offsets[text_idx + 1])
        contexts = [
            tokens.data[start:end].tobytes()
            for start, end in zip(tokens.starts[low], tokens.ends[high - 1])
        ]
        probes = to_struct_array(
            shingle=hashes,
            position=starts - offsets[text_idx],
            lead=starts - low,
            context=pa.array(contexts, pa.string()),
        )
        return to_struct_array(
            n_words=tokens.per_text, probes=to_list_array(probes, text_idx, len(texts))
        )

    scanned = docs.select(
        document_key().alias("doc"), per_text(build_probes, _SCAN_SCHEMA).alias("scan")
    )
    return materialise_with_row_ids(scanned.select("doc", "scan.*"))


def _occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``row_no``, ``owners`` and the ``first`` and ``last`` word positions of each span matching a window."""
    candidates = scanned.select("row_no", "n_words", inline("probes")).join(
        prefixes, "shingle"
    )
    start = col("position") - col("offset")
    length = size("passage")
    in_bounds = (start >= 0) & (start + length <= col("n_words"))

    def count_shared_shingles(span_words: Column) -> Column:
        starts = sequence(lit(1), length - col("width") + 1)
        return size(
            F.filter(
                starts,
                lambda pos: F.slice(span_words, pos, "width")
                == F.slice("passage", pos, "width"),
            )
        )

    span_words = F.slice(words("context"), expr("int(lead - offset + 1)"), length)
    verified = candidates.filter(
        when(in_bounds, let(span_words, count_shared_shingles) >= col("needed"))
    )
    return verified.select(
        "row_no", "owners", start.alias("first"), (start + length - 1).alias("last")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into spans with a ``start`` and an exclusive ``end``."""
    starts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    lasts = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    shingle_size: int,
    containment: float,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Search the corpus for benchmark windows and return the scanned documents, the windows and their matches."""
    if not (1 <= shingle_size <= window_size and 0 < containment <= 1):
        raise ValueError(
            "A shingle must fit into a window, and containment must be above 0 and at most 1."
        )
    windows = _build_benchmark_windows(
        benchmark, window_size, shingle_size, containment
    )
    widths = [row.width for row in windows.select("width").distinct().collect()]
    prefixes = _select_prefix_shingles(docs, windows, widths)
    scanned = _scan(docs, _ShingleFilter.of(prefixes, widths), window_size)
    return scanned, windows, _occurrences(scanned, prefixes)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shingle_size: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, matched word ``spans`` (0-based) and sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_size`` consecutive words of an item, or the
    whole item if it is shorter. It matches an equally long document span that has at least a ``containment`` fraction
    of its shingles (all, by default) at the same offsets. Every word in a matching span counts as a hit.

    Null and empty texts in either input have no words. Duplicate document rows get identical results, and duplicate
    items count once. An item with a null id produces hits but is omitted from ``item_ids``. Other columns are ignored,
    and an empty benchmark produces no hits.
    """
    scanned, windows, occurrences = _search(
        docs, benchmark, window_size, shingle_size, containment
    )
    positions = transform(
        collect_set(struct("first", "last")),
        lambda span: sequence(span["first"], span["last"]),
    )
    distinct_positions = sort_array(array_distinct(flatten(positions))).alias("hit")
    hits = materialise(
        occurrences.groupBy("row_no").agg(
            distinct_positions, collect_set("owners").alias("owners")
        )
    )
    item_lookup = materialise(
        windows.dropDuplicates(["owners"]).select(
            "owners", explode("item_ids").alias("item_id")
        )
    )
    items_by_doc = (
        hits.select("row_no", explode("owners").alias("owners"))
        .join(item_lookup, "owners")
        .groupBy("row_no")
    )
    matched_items = items_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hit_positions = coalesce("hit", array())
    return (
        scanned.join(hits, "row_no", "left")
        .join(matched_items, "row_no", "left")
        .select(
            "doc.doc_id",
            "n_words",
            size(hit_positions).cast("long").alias("n_hit"),
            _positions_to_spans(hit_positions).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shingle_size: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Drop documents with any ``find_contamination`` hit, preserving all columns and duplicates of the other rows."""
    scanned, _, occurrences = _search(
        docs, benchmark, window_size, shingle_size, containment
    )
    contaminated = scanned.join(
        occurrences.select("row_no").distinct(), "row_no", "left_semi"
    )
    return drop_documents(docs, materialise(contaminated.select("doc")))
