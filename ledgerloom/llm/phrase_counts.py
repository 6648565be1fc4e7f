"""Exact counts of all frequent phrases, by dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split into shards, which are scanned round-robin, one per step. Words are counted from step 0. A longer
phrase is activated as soon as the running counts of its two subphrases (the phrase without its last word and without
its first word) have reached the threshold, so one scan counts phrases of all lengths. A counter that has seen every
shard once holds the phrase's exact count, and is retired.

Candidate phrases are never enumerated, as that would require all pairs of frequent words. Instead, a scan derives each
phrase's first step from a fixed-size hash table, the only data that is broadcast. A hash collision activates a phrase
early or unnecessarily, but counters are keyed by the phrase's text, so it cannot change a count.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from ledgerloom.llm.batches import (
    chunks,
    to_list_array,
    sizes_to_offsets,
    per_text,
    to_struct_array,
    to_utf8_buffer,
)
from ledgerloom.llm.corpus import materialise_compressed
from ledgerloom.llm.hashing import hash_spans, mix64
from ledgerloom.sources.scratch import materialise

UNDETERMINED_LANGUAGE = "und"
# Phrases never span these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

_SPACE, _BREAK = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + b"\t", b"\n" * len(SEGMENT_DELIMITERS) + b" "
).lower()
_STEP_SENTINEL = np.iinfo(np.int8).max
_MAX_COUNTERS_IN_MEMORY = 1 << 19
_BITMAP_BITS = 1 << 15

# Pack up to 256 counters per row, since the per-row overhead exceeds a counter's size. Phrases are newline-delimited.
_COUNTERS_PER_ROW = 256
_COUNTER_SCHEMA = "bucket long, lang string, phrases string, counts array<long>, first_steps array<tinyint>"
_STATE_SCHEMA = f"{_COUNTER_SCHEMA}, slots array<long>, retired boolean"


class PhraseCounts(NamedTuple):
    """``lang``, ``phrase`` and ``count`` of every frequent phrase, and ``lang`` and ``n_words`` of every language."""

    phrases: DataFrame
    totals: DataFrame


def _segment_texts(texts: pa.Array) -> pa.Array:
    """Lower-case each text and put one delimiter after each word: a newline if it ends a segment, otherwise a space."""
    raw, offsets = to_utf8_buffer(pc.binary_replace_slice(texts, 0, 0, "\n"))
    data = np.frombuffer(
        bytearray(raw.tobytes().translate(_NORMALIZATION_TABLE) + b"\n"), np.uint8
    )
    keep_mask = (data != _SPACE) & (data != _BREAK)
    starts, ends = (np.flatnonzero(np.diff(keep_mask)) + 1).reshape(-1, 2).T
    words_before = np.searchsorted(ends, np.flatnonzero(data == _BREAK), "right")
    data[ends[words_before[words_before > 0] - 1]] = _BREAK
    keep_mask[ends] = True
    word_offsets = np.searchsorted(starts, offsets)
    byte_offsets = sizes_to_offsets(ends - starts + 1)[word_offsets].astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(byte_offsets), pa.py_buffer(data[keep_mask])
    )
    return to_struct_array(pieces=segments, n_words=np.diff(word_offsets))


def _chunks_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["pieces"].filter(pc.equal(batch["lang"], lang))
            yield from (
                (lang.as_py(), to_utf8_buffer(texts[rows])[0].tobytes())
                for rows in chunks(texts)
            )


def _sum_counts(tables: Iterable[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(["phrase", "first_step"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})


def _batch_tables(tables: Iterable[pa.Table]) -> Iterator[list[pa.Table]]:
    """Group the tables into lists of roughly as many rows as a task may hold in memory."""
    buffered, n_rows = [], 0
    for table in tables:
        buffered.append(table)
        n_rows += len(table)
        if n_rows >= _MAX_COUNTERS_IN_MEMORY:
            yield buffered
            buffered, n_rows = [], 0
    if n_rows:
        yield buffered


def _hash_phrases(phrases: pa.ChunkedArray) -> np.ndarray:
    data, offsets = to_utf8_buffer(phrases.combine_chunks())
    return hash_spans(data.tobytes(), offsets[:-1], offsets[1:])


def _pack_counters(
    lang: str, counters: pa.Table, buckets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack counters into the columns of ``_COUNTER_SCHEMA``. The counters must be sorted by bucket."""
    is_row_start = (np.diff(buckets, prepend=-1) != 0) | (
        np.arange(len(buckets)) % _COUNTERS_PER_ROW == 0
    )
    offsets = np.append(np.flatnonzero(is_row_start), len(buckets)).astype(np.int32)
    phrases, counts, first_steps = (
        pa.ListArray.from_arrays(offsets, counters[name].combine_chunks())
        for name in ("phrase", "count", "first_step")
    )
    keys = {
        "bucket": pa.array(buckets[is_row_start]),
        "lang": pa.repeat(lang, len(counts)),
    }
    return {
        **keys,
        "phrases": pc.binary_join(phrases, "\n"),
        "counts": counts,
        "first_steps": first_steps,
    }


def _unpack_counters(batch: pa.RecordBatch) -> pa.Table:
    columns = (
        pc.split_pattern(batch["phrases"], "\n"),
        batch["first_steps"],
        batch["counts"],
    )
    return pa.table(
        [column.flatten() for column in columns], ["phrase", "first_step", "count"]
    )


@dataclass(frozen=True)
class PhraseCounter:
    """Counts the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Results depend on neither ``shards`` nor ``slots``. More shards activate phrases sooner, at the cost of more,
    smaller steps. The activation table takes ``slots`` bytes for each phrase length except the longest. It prunes
    fewer candidates as the number of frequent phrases of a length grows relative to ``slots``.
    """

    min_count: int = 10
    max_words: int = 3
    shards: int = 3
    slots: int = 1 << 24

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.max_words, self.shards, self.slots) < 1
            or self.shards * self.max_words >= _STEP_SENTINEL
        ):
            raise ValueError(
                f"All settings must be positive, and shards times max_words under {_STEP_SENTINEL}."
            )

    def count(self, docs: DataFrame) -> PhraseCounts:
        """Count the frequent phrases in ``text`` for each ``lang``. A null ``lang`` becomes ``UNDETERMINED_LANGUAGE``.

        A to Z are lower-cased, and spaces and tabs separate words. Overlapping occurrences and those in duplicate rows
        all count. Null and empty texts have no words, other columns are ignored, and empty input yields no phrases.
        """
        spark = docs.sparkSession
        corpus = self._dealt(docs)
        # Each bucket is merged in memory, so use enough buckets to keep them small, and at least one per task.
        n_words = corpus.agg(F.sum("n_words")).first()[0] or 0
        buckets = max(
            n_words // _MAX_COUNTERS_IN_MEMORY,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        activation = np.full((self.max_words - 1, self.slots), _STEP_SENTINEL, np.int8)
        states, step, last_step = [], 0, self.shards - 1
        while step <= last_step:
            activation_bc = spark.sparkContext.broadcast(
                pa.compress(activation.tobytes(), "zstd", asbytes=True)
            )
            counters = self._scan(
                corpus.filter(col("shard") == step % self.shards),
                step,
                activation_bc,
                buckets,
            )
            if states:
                counters = counters.union(
                    states[-1].filter("NOT retired").select(*counters.columns)
                )
            states.append(
                materialise_compressed(self._merge(counters, step), "retired")
            )
            activation_bc.destroy()
            step += 1
            if min_length := self._activate(activation, states[-1], step):
                # If a longer phrase hashes to an occupied slot, its own extensions are activated one step later.
                last_step = max(
                    last_step, step + self.max_words - min_length + self.shards - 1
                )
        retired = reduce(DataFrame.union, states).filter("retired")
        phrases = retired.selectExpr(
            "lang",
            "inline(arrays_zip(split(phrases, '\\n'), counts)) AS (phrase, count)",
        )
        return PhraseCounts(
            materialise(phrases),
            corpus.groupBy("lang").agg(F.sum("n_words").alias("n_words")),
        )

    def _dealt(self, docs: DataFrame) -> DataFrame:
        """Segment the texts and materialise them by shard, so a step reads only its own. Duplicate rows are kept."""
        sharded = docs.select(
            coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).alias(
                "lang"
            ),
            per_text(_segment_texts, "pieces string, n_words long").alias("text"),
        ).select(
            "lang",
            "text.*",
            (monotonically_increasing_id() % self.shards).alias("shard"),
        )
        return materialise_compressed(
            sharded.sortWithinPartitions("shard", "lang"), "shard"
        )

    def _slots_of(self, lang: str, hashes: np.ndarray) -> np.ndarray:
        return (
            mix64(hashes + np.uint64(zlib.crc32(lang.encode()))) % np.uint64(self.slots)
        ).view(np.int64)

    def _occurrences(
        self, lang: str, segments: bytes, step: int, activation: np.ndarray
    ) -> Iterator[pa.Table]:
        """Yield one table per phrase length with the occurrences of the phrases that are active at this step."""
        data = np.frombuffer(segments, np.uint8)
        ends = np.flatnonzero((data == _SPACE) | (data == _BREAK))
        offsets = np.append(0, np.column_stack([ends, ends + 1]))
        starts = offsets[:-1:2]
        has_next_word = data[ends] == _SPACE
        tokens = pa.StringArray.from_buffers(
            len(offsets) - 1,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(segments),
        )
        first_step = np.zeros(len(ends), np.int8)
        for length in range(1, self.max_words + 1):
            indices = np.flatnonzero(
                (first_step <= step) & (first_step > step - self.shards)
            )
            phrases = pc.binary_join_element_wise(
                *(tokens.take(2 * (indices + i)) for i in range(length)), " "
            )
            yield pa.table(
                {
                    "phrase": phrases,
                    "first_step": first_step[indices],
                    "count": np.ones(len(indices), np.int64),
                }
            )
            if length < self.max_words:
                indices = np.flatnonzero(first_step < step)
                slots = self._slots_of(
                    lang,
                    hash_spans(segments, starts[indices], ends[indices + length - 1]),
                )
                frequent_from = np.full(len(first_step), _STEP_SENTINEL, np.int8)
                frequent_from[indices] = np.maximum(
                    activation[length - 1].take(slots), first_step[indices] + 1
                )
                first_step = np.maximum(frequent_from[:-1], frequent_from[1:])
                first_step[~has_next_word[: len(first_step)]] = _STEP_SENTINEL

    def _scan(
        self, shard: DataFrame, step: int, activation_bc: Broadcast, buckets: int
    ) -> DataFrame:
        """Count the active phrases in one shard, pre-aggregating within each task."""
        shape = (self.max_words - 1, self.slots)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            activation = np.frombuffer(
                pa.decompress(activation_bc.value, shape[0] * shape[1], "zstd"), np.int8
            ).reshape(shape)
            for lang, group in groupby(_chunks_by_language(batches), itemgetter(0)):
                occurrences = (
                    table
                    for _, segments in group
                    for table in self._occurrences(lang, segments, step, activation)
                )
                for counters in map(_sum_counts, _batch_tables(occurrences)):
                    bucket_ids = (
                        _hash_phrases(counters["phrase"]) % np.uint64(buckets)
                    ).view(np.int64)
                    order = np.argsort(bucket_ids)
                    yield pa.record_batch(
                        _pack_counters(lang, counters.take(order), bucket_ids[order])
                    )

        return shard.select("lang", "pieces").mapInArrow(
            scan_partition, _COUNTER_SCHEMA
        )

    def _merge(self, counters: DataFrame, step: int) -> DataFrame:
        """Sum the counters, drop those that retire below ``min_count``, and list the ``slots`` of the frequent ones."""

        def merge_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bucket, lang = (part.as_py() for part in key)
            (sums,) = reduce(
                lambda acc, tables: [_sum_counts(acc + tables)],
                _batch_tables(map(_unpack_counters, batches)),
                [],
            )
            retired = sums["first_step"].to_numpy() == step + 1 - self.shards
            frequent = sums["count"].to_numpy() >= self.min_count
            for is_retired, mask in ((False, ~retired), (True, retired & frequent)):
                if mask.any():
                    packed = _pack_counters(
                        lang, sums.filter(mask), np.full(mask.sum(), bucket)
                    )
                    phrases = sums["phrase"].filter(mask & frequent)
                    n_spaces = (
                        pc.count_substring(phrases, " ").to_numpy().astype(np.int64)
                    )
                    slots = (
                        n_spaces * self.slots
                        + self._slots_of(lang, _hash_phrases(phrases))
                    )[n_spaces < self.max_words - 1]
                    slot_lists = to_list_array(
                        slots,
                        np.arange(len(slots)) // _COUNTERS_PER_ROW,
                        len(packed["lang"]),
                    )
                    yield pa.record_batch(
                        {
                            **packed,
                            "slots": slot_lists,
                            "retired": pa.repeat(is_retired, len(slot_lists)),
                        }
                    )

        return counters.groupBy("bucket", "lang").applyInArrow(
            merge_bucket, _STATE_SCHEMA
        )

    def _activate(
        self, activation: np.ndarray, state: DataFrame, next_step: int
    ) -> int | None:
        """Record the newly frequent slots in ``activation``. Return the shortest phrase length activated, if any."""
        if next_step > self.shards * (self.max_words - 1):
            return None
        blocks = state.select(explode("slots").alias("slot")).groupBy(
            expr(f"slot div {_BITMAP_BITS}")
        )
        bitmaps = blocks.agg(bitmap_construct_agg(col("slot") % _BITMAP_BITS))
        flat_activation = activation.reshape(-1)
        lengths = []
        for block, bitmap in bitmaps.collect():
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), bitorder="little"
            ).view(bool)
            frequent_slots = block * _BITMAP_BITS + np.flatnonzero(bits)
            if len(
                new_slots := frequent_slots[
                    flat_activation[frequent_slots] == _STEP_SENTINEL
                ]
            ):
                flat_activation[new_slots] = next_step
                lengths.append(int(new_slots[0]) // self.slots + 2)
        return min(lengths, default=None)
