"""Format conversations as training text with a loss mask, validated by parsing each text back into turns.

Conversations are rows of ``conv_id``, ``turn``, ``role`` and ``text``. Spark sorts the rows and tasks stream through
them, so a whole conversation never has to fit in memory.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import ROW_BYTES, per_text
from ledgerloom.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from ledgerloom.llm.columns import sanitize_text
from ledgerloom.sources.scratch import materialise

TURNS_PER_SLICE = 4096
SEGMENT_CHARS = 1 << 20

_SEGMENT_SCHEMA = "slice long, segment int, text string, loss_spans array<struct<start int, end int>>, n_escaped int"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def _slice_index(turns_per_slice: int) -> Column:
    return expr(f"greatest(turn div {turns_per_slice}, 0)").alias("slice")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_by_chars(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Yield batches of rows, flushing once the ``text`` length plus per-row overhead reaches ``target_chars``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("text", "")) + ROW_BYTES
        if size >= target_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows in order, returning ``conv_id`` and the ``output_ddl`` columns."""
    schema = StructType(
        [
            *StructType().add("conv_id", df.schema["conv_id"].dataType),
            *StructType.fromDDL(output_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_chars(transform(_iter_rows(batches)), SEGMENT_CHARS):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_slice: int = TURNS_PER_SLICE,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Render each conversation as ``text``, with ``loss_spans`` (code points, end exclusive) for ``loss_roles``.

    A typical conversation produces one row. A large one is distributed across tasks with one ``slice`` per
    ``turns_per_slice`` turn numbers, and a new ``segment`` starts after ``segment_chars``. Each segment parses on its
    own, and turns are never split. ``n_escaped`` counts the turns that needed escaping. Rows are ordered within each
    partition.

    Turns are sorted by ``turn`` with nulls first, then by role and text; duplicate rows become duplicate turns. A null
    role or text is treated as empty, and a null ``conv_id`` as a regular id. Other columns are ignored, and empty input
    produces empty output.
    """

    def render_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, slice_index), slice_rows in groupby(
            rows, itemgetter("conv_id", "slice")
        ):
            for segment, segment_rows in enumerate(
                _batch_by_chars(slice_rows, segment_chars)
            ):
                text, parsed_turns, n_escaped = template.render(
                    [Turn(row["role"], row["text"]) for row in segment_rows]
                )
                spans = [
                    (parsed.start, parsed.end)
                    for parsed in parsed_turns
                    if parsed.turn.role in loss_roles
                ]
                segment_key = {
                    "conv_id": conv_id,
                    "slice": slice_index,
                    "segment": segment,
                }
                yield {
                    **segment_key,
                    "text": text,
                    "loss_spans": spans,
                    "n_escaped": n_escaped,
                }

    fields = (sanitize_text(name).alias(name) for name in Turn._fields)
    sliced = turns.select("conv_id", _slice_index(turns_per_slice), "turn", *fields)
    return _map_partitions(
        sliced.repartition("conv_id", "slice").sortWithinPartitions(*sliced.columns),
        render_segments,
        _SEGMENT_SCHEMA,
    )


def parse_turns(
    template: ChatTemplate = INSTRUCTION_TEMPLATE, text: Column | str = "text"
) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, or null if it does not match the grammar."""

    def parse_batch(texts: pa.Array) -> pa.Array:
        results = map(template.parse, texts.to_pylist())
        return pa.array(
            [
                None if turns is None else [parsed.turn for parsed in turns]
                for turns in results
            ],
            _TURNS_TYPE,
        )

    return per_text(parse_batch, "array<struct<role string, text string>>", text)


def _digest_segments(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute a ``_DIGEST_SCHEMA`` row per conversation. Its segments must be adjacent and ordered in one partition."""

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_segments in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            sizes = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for text, spans in map(itemgetter("text", "loss_spans"), conv_segments):
                turns = [parsed.turn for parsed in template.parse(text)]
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                for name, value in zip(sizes, (turns, loss_text, text), strict=True):
                    sizes[name] += len(value)
            yield {
                "conv_id": conv_id,
                **sizes,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    return _map_partitions(segments, compute_digests, _DIGEST_SCHEMA)


def compute_formatting_digests(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_slice: int = TURNS_PER_SLICE,
) -> DataFrame:
    """Format conversations, then compute per-conversation checksums and counts from the parsed text and loss masks.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated, and ``loss_sha256`` covers the unescaped
    text in the loss spans. SHA-256 is sequential, so the formatted segments of a multi-slice conversation are sorted
    into one partition and streamed through a single task; no other text is reshuffled.

    Nulls, ties, duplicate rows, extra columns and empty input are handled as in ``format_conversations``.
    """
    slices = turns.select(
        col("conv_id").alias("huge_id"), _slice_index(turns_per_slice)
    ).groupBy("huge_id")
    multi_slice_ids = materialise(
        slices.agg(expr("min(slice) < max(slice) AS is_huge"))
        .where("is_huge")
        .select("huge_id")
    )
    turns, join_condition = turns.select("conv_id", "turn", *Turn._fields), expr(
        "conv_id <=> huge_id"
    )
    single_slice, multi_slice = (
        format_conversations(
            turns.join(multi_slice_ids, join_condition, how),
            template,
            turns_per_slice=turns_per_slice,
        )
        for how in ("left_anti", "left_semi")
    )
    repartitioned = multi_slice.repartition("conv_id").sortWithinPartitions(
        "conv_id", "slice", "segment"
    )
    return _digest_segments(single_slice, template).union(
        _digest_segments(repartitioned, template)
    )
