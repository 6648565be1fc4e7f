"""PII detection that combines regex patterns with a conditional random field (CRF) over word shapes.

Each regex covers one standard format of a PII type. The CRF tagger learns other formats from a small labelled dataset,
such as national phone numbers, spelled-out addresses and account numbers. It tags every token of every text, line by
line, during the scan, so no shuffle is needed. Long texts are processed in overlapping windows, which bounds both the
memory usage and the number of Viterbi steps per batch.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from ledgerloom.llm import crf
from ledgerloom.llm.batches import to_code_points, per_text, iter_text_slices
from ledgerloom.llm.columns import sanitize_text
from ledgerloom.llm.personal_patterns import (
    PII_TYPES,
    PREFILTER_PATTERN,
    is_plausible,
    find_pattern_spans,
)

MAX_EXAMPLES = 4_000
MAX_EXAMPLE_CHARS = 1_000

_BUCKET_BITS = 16
_CHUNK_BYTES = 1 << 19
# Each window emits only the spans that start in it. The overlap fits the longest email address plus its context words.
WINDOW_CHARS = 8_192
_WINDOW_OVERLAP_CHARS = 320
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)

_LOWER, _UPPER, _DIGIT, _SIGN = 1, 2, 4, 8
_MAX_SHAPE_LENGTH = 31
# Each feature template lists the relative positions of the tokens whose shapes or words are combined into one feature.
_SHAPE_TEMPLATES = (
    (0,),
    (-1,),
    (1,),
    (-1, 0),
    (0, 1),
    (-2, -1, 0),
    (-1, 0, 1),
    (0, 1, 2),
)
_WORD_TEMPLATES = ((-1,), (0,), (1,))

# BIO encoding: label 0 is outside any span. For PII type k, 2k + 1 begins a span and 2k + 2 continues it.
_LABELS = np.arange(2 * len(PII_TYPES) + 1)
_ALLOWED_TRANSITIONS = (
    (_LABELS == 0) | (_LABELS % 2 == 1) | ((_LABELS[:, None] + 1) // 2 == _LABELS // 2)
)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdecimal():
        return _DIGIT
    return 0 if character.isspace() and character != "\n" else _SIGN


_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code_point)) for code_point in range(0x10000)], np.uint8
)


@dataclass(frozen=True)
class _Tokens:
    """A batch of texts tokenised into alphanumeric runs and single symbols. Each sequence starts with a newline."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    lines: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        code_points, offsets = to_code_points(texts, padding="\n")
        char_classes = _CHAR_CLASS_TABLE.take(code_points, mode="clip")
        is_alnum = (char_classes > 0) & (char_classes < _SIGN)
        is_continuation = is_alnum & np.roll(is_alnum, 1)
        starts = np.flatnonzero((char_classes > 0) & ~is_continuation)
        ends = np.flatnonzero((char_classes > 0) & ~np.roll(is_continuation, -1)) + 1

        class_mask = np.bitwise_or.reduceat(char_classes, starts)
        first_class = char_classes[starts]
        lengths = np.minimum(ends - starts, _MAX_SHAPE_LENGTH).astype(np.uint32)
        is_adjacent = starts == np.roll(ends, 1)
        shapes = (
            (
                np.where(first_class == _SIGN, code_points[starts], lengths) << 4
                | class_mask
            )
            << 4
            | first_class
        ) << 1 | is_adjacent
        # Identify words by length and three letters. Tokens with digits share one ID, so numbers are never memorised.
        positions_by_shift = {5: starts, 14: (starts + ends) >> 1, 23: ends - 1}
        packed_letters = sum(
            (code_points[pos] | 0x20) << shift
            for shift, pos in positions_by_shift.items()
        )
        word_ids = np.where(class_mask & _DIGIT, 0, packed_letters + lengths)

        templates = [(shapes, template) for template in _SHAPE_TEMPLATES] + [
            (word_ids, template) for template in _WORD_TEMPLATES
        ]
        features = np.empty((len(templates), len(starts)), np.intp)
        for template_idx, (values, relative_positions) in enumerate(templates):
            hashes = (
                np.full(len(starts), template_idx + 1, np.uint32) * _HASH_MULTIPLIER
            )
            for relative_pos in relative_positions:
                hashes = (hashes ^ np.roll(values, -relative_pos)) * _HASH_MULTIPLIER
            features[template_idx] = hashes >> 32 - _BUCKET_BITS

        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        text_starts = offsets[text_indices] + 1
        return cls(
            text_indices,
            starts - text_starts,
            ends - text_starts,
            features,
            np.flatnonzero(code_points[starts] == ord("\n")),
        )


def _spans_to_labels(tokens: _Tokens, spans_by_text: list[list[dict]]) -> np.ndarray:
    labels = np.zeros(len(tokens.text), np.int64)
    token_offsets = np.searchsorted(tokens.text, np.arange(len(spans_by_text) + 1))
    for text_idx, spans in enumerate(spans_by_text):
        token_slice = slice(*token_offsets[text_idx : text_idx + 2])
        for span in spans:
            span_tokens = np.flatnonzero(
                (tokens.ends[token_slice] > span["start"])
                & (tokens.starts[token_slice] < span["end"])
            )
            labels[token_slice][span_tokens] = 2 * PII_TYPES.index(span["kind"]) + 2
            labels[token_slice][span_tokens[:1]] -= 1
    labels[tokens.lines] = 0
    # If a newline or an overlapping span interrupts a span, restart the remainder with a B (begin) label.
    return labels - ~_ALLOWED_TRANSITIONS[np.roll(labels, 1), labels]


def _chunk_labelled_texts(labelled_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Split labelled texts every ``chunk_chars`` characters, moving any boundary inside a span to that span's end."""

    def boundary_expr(pos: str) -> str:
        return f"coalesce(array_max(filter(spans, span -> span.start < {pos} AND {pos} < span.end).end), {pos})"

    chunk_starts_df = labelled_df.selectExpr(
        "*",
        f"explode(sequence(0, greatest(length(text) - 1, 0), {chunk_chars})) AS place",
    )
    shifted_span_expr = "named_struct('kind', span.kind, 'start', span.start - low, 'end', span.end - low)"
    return chunk_starts_df.selectExpr(
        "*",
        f"{boundary_expr('place')} AS low",
        f"{boundary_expr(f'place + {chunk_chars}')} AS high",
    ).selectExpr(
        "substr(text, low + 1, high - low) AS text",
        f"transform(filter(spans, span -> span.start < high AND span.end > low), span -> {shifted_span_expr}) AS spans",
    )


def fit_tagger(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> Broadcast:
    """Train the CRF tagger on rows of ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Long texts are split into chunks of about ``max_chars`` characters, and at most ``max_examples`` chunks are sampled
    by hash. Rows with null ``text`` or ``spans`` are ignored, as are spans with a null field or a type outside
    ``PII_TYPES``. With no training examples, the tagger detects nothing. The broadcast model takes 3.3 MiB.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*PII_TYPES) & (span["start"] < span["end"]),
    )
    train_df = labelled_df.filter("text IS NOT NULL").select(
        sanitize_text().alias("text"), valid_spans.alias("spans")
    )
    sample = (
        _chunk_labelled_texts(train_df.dropna(), max_chars)
        .orderBy(xxhash64("text"), "spans")
        .limit(max_examples)
        .toArrow()
    )
    tokens = _Tokens.of(pa.array([*sample["text"].to_pylist(), ""]))
    labels = _spans_to_labels(tokens, sample["spans"].to_pylist())
    model = crf.fit(
        tokens.features, labels, tokens.lines, _ALLOWED_TRANSITIONS, 1 << _BUCKET_BITS
    )
    return labelled_df.sparkSession.sparkContext.broadcast(model)


def _decode_spans(
    texts: pa.Array, tagger: Broadcast
) -> Iterator[tuple[int, str, int, int]]:
    """Yield the text index, PII type, start and end of each span on the Viterbi path."""
    tokens = _Tokens.of(texts)
    labels = crf.viterbi(*tagger.value, tokens.features, tokens.lines)
    next_labels = np.roll(labels, -1)
    first_tokens = np.flatnonzero(labels % 2)
    last_tokens = np.flatnonzero(
        (labels > 0) & ((next_labels == 0) | (next_labels % 2 == 1))
    )
    for first, last in zip(first_tokens, last_tokens, strict=True):
        yield tokens.text[first], PII_TYPES[labels[first] // 2], int(
            tokens.starts[first]
        ), int(tokens.ends[last])


def _iter_windows(text: str) -> Iterator[tuple[int, int]]:
    for start in range(0, len(text), WINDOW_CHARS):
        yield max(
            start - _WINDOW_OVERLAP_CHARS, 0
        ), start + WINDOW_CHARS + _WINDOW_OVERLAP_CHARS


def _predict_spans(
    texts: pa.Array, tagger: Broadcast
) -> dict[int, list[tuple[str, int, int]]]:
    spans_by_text = {}
    for windows in iter_text_slices(texts, _iter_windows, 2 * _CHUNK_BYTES):
        for window_idx, pii_type, start, end in _decode_spans(windows.texts, tagger):
            offset = int(windows.starts[window_idx])
            if 0 <= start - min(offset, _WINDOW_OVERLAP_CHARS) < WINDOW_CHARS:
                spans_by_text.setdefault(int(windows.rows[window_idx]), []).append(
                    (pii_type, offset + start, offset + end)
                )
    return spans_by_text


def _merge_spans(
    text: str, tagger_spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int, bool]]:
    """Return all regex spans, plus the tagger spans that pass validation and do not overlap a regex span."""
    regex_spans = sorted(find_pattern_spans(text), key=lambda span: span[1])
    starts = [start for _, start, _ in regex_spans]
    max_ends = [0, *accumulate((end for *_, end in regex_spans), max)]
    extra_spans = [
        (pii_type, start, end, False)
        for pii_type, start, end in tagger_spans
        if max_ends[bisect_left(starts, end)] <= start
        and is_plausible(pii_type, text[start:end])
    ]
    return sorted(
        [(*span, True) for span in regex_spans] + extra_spans,
        key=lambda span: (PII_TYPES.index(span[0]), span[1]),
    )


def _detect_spans_batch(
    texts: pa.Array, tagger: Broadcast
) -> list[list[tuple[str, int, int, bool]]]:
    tagger_spans = _predict_spans(texts, tagger)
    may_match = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        (
            _merge_spans(texts[i].as_py(), tagger_spans.get(i, []))
            if may_match[i] or i in tagger_spans
            else []
        )
        for i in range(len(texts))
    ]


def detect_pii_spans(tagger: Broadcast, text: Column | str = "text") -> Column:
    """Return an array column of PII spans, ordered by type and then by start offset.

    Each span has ``kind``, ``start``, exclusive ``end`` and ``by_pattern`` fields. Offsets are in code points.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans_batch(texts, tagger), pa.list_(_SPAN_TYPE))

    return per_text(
        detect_batch,
        "array<struct<kind string, start int, end int, by_pattern boolean>>",
        text,
        _CHUNK_BYTES,
    )


def redact_pii(tagger: Broadcast, text: Column | str = "text") -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans merge into the earliest one."""

    def redact_text(original: str, spans: list[tuple[str, int, int, bool]]) -> str:
        parts, cursor = [], 0
        for pii_type, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [original[cursor:start], f"[{pii_type.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + original[cursor:]

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), _detect_spans_batch(texts, tagger)),
            pa.string(),
        )

    return per_text(redact_batch, "string", text, _CHUNK_BYTES)


def find_personal_data(docs_df: DataFrame, tagger: Broadcast) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` found by ``detect_pii_spans``.

    Null or empty texts have no spans. Rows are processed independently, so IDs may be null or duplicated. Other columns
    are ignored.
    """
    return docs_df.select("doc_id", detect_pii_spans(tagger).alias("spans"))
