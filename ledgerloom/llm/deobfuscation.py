"""Noisy-channel deobfuscation of words obfuscated with leetspeak, separators or repeated characters.

Each ambiguous word is a lattice in which a character can be kept, replaced by a similar-looking letter, or deleted.
The channel model scores these candidates, and a character 4-gram model of the corpus scores the resulting word.
Viterbi decoding finds the lowest-cost path for all ambiguous words in a batch at once. Costs are hundredths of a nat.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    chunks,
    to_code_points,
    per_text,
    expand_group_indices,
    iter_text_slices,
)
from ledgerloom.llm.columns import sanitize_text

# Maps each digit or symbol to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}
# Characters inserted between the letters of a word. A space counts only between three or more single characters.
SEPARATORS = " *-._"

_LEET_COST = 150
_SPACER_COST = 30
_STRETCH_COST = 30
_DOUBLE_COST = 500
_SIGN_IN_WORD_COST = 500
_IMPOSSIBLE = -1
# No real word has a longer run of one character, so further repeats are dropped without being scored.
_MAX_RUN_LENGTH = 8
_SMOOTHING = 4.0
CHUNK_BYTES = 1 << 19
_PASSAGE_CHARS = 1 << 16
# No word, even an obfuscated one, spans these characters or a space that follows two letters.
_SAFE_BOUNDARY_PATTERN = re.compile(r"[\n\t,;:?]|(?<=[A-Za-z]{2}) ")

# Model alphabet: 0 is any non-letter, 1 to 26 are a to z, and all other letters share the last five symbols.
_BITS, _ORDER = 5, 4
_SYMBOL_TABLE = np.array(
    [
        chr(code_point).isalpha() * (27 + code_point % 5)
        for code_point in range(0x10000)
    ],
    np.uint8,
)
_SYMBOL_TABLE[ord("a") : ord("z") + 1] = range(1, 27)
_LEET_TABLE = np.array(
    [
        [*LEETSPEAK.get(chr(code_point), "").ljust(2, "\0").encode()]
        for code_point in range(0x80)
    ],
    np.uint32,
)
_IS_LEET = _LEET_TABLE[:, 0] > 0
_IS_SEPARATOR = np.array([chr(code_point) in SEPARATORS for code_point in range(0x80)])
# Each character has four candidates: the original, two leetspeak substitutions, and deletion.
_DELETION_INDEX = 3


def _circular_shift(values: np.ndarray, steps: int) -> np.ndarray:
    """Shift values right by ``steps`` positions. The wraparound is harmless because the texts are padded."""
    return np.roll(values, steps)


def _to_lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_code_points(pc.utf8_lower(texts), padding="\n")


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that the model treats as letters."""
    return _SYMBOL_TABLE.take(code_points, mode="clip") > 0


def passages(text: str, length: int = _PASSAGE_CHARS) -> Iterator[tuple[int, int]]:
    """Yield spans split at the first safe boundary after every ``length`` characters. Splitting does not affect decoding."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + length):
        yield start, boundary.end()
        start = boundary.end()
    yield start, len(text)


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and its preceding context within the same word into one integer."""
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        previous = _circular_shift(symbols, lag) * in_word
        ngrams |= previous.astype(np.int32) << _BITS * lag
        in_word = previous > 0
    return ngrams


def fit_spelling_model(docs: DataFrame) -> Broadcast:
    """Fit a character 4-gram model on all texts and broadcast it as a fixed-size (2 MiB) table of next-symbol costs.

    Each context is smoothed towards the next shorter one. With no training text, the distribution is uniform.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _BITS * _ORDER, np.int64)
        for batch in batches:
            for rows in chunks(batch["text"]):
                for text_slice in iter_text_slices(batch["text"][rows], passages):
                    np.add.at(
                        totals,
                        _encode_ngrams(
                            _SYMBOL_TABLE.take(
                                _to_lowercase_code_points(text_slice.texts)[0],
                                mode="clip",
                            )
                        ),
                        1,
                    )
        observed = np.flatnonzero(totals)
        yield pa.record_batch({"gram": observed, "n": totals[observed]})

    partition_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition_ngrams, "gram long, n long"
    )
    ngram_counts = partition_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros([1 << _BITS] * _ORDER)
    counts.flat[ngram_counts["gram"].to_numpy()] = ngram_counts["n"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(_counts_to_costs(counts))


def _counts_to_costs(counts: np.ndarray) -> np.ndarray:
    # Consecutive word boundaries do not start a word, so they are not counted and have zero cost.
    counts.flat[0] = 0
    likelihood = np.full(1 << _BITS, 1 / (1 << _BITS))
    for n_summed_axes in reversed(range(_ORDER)):
        marginals = counts.sum(axis=tuple(range(n_summed_axes)))
        likelihood = (marginals + _SMOOTHING * likelihood) / (
            marginals.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    likelihood.flat[0] = 1
    return np.rint(-100 * np.log(likelihood)).astype(np.int16).ravel()


def _find_ambiguous_words(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words that contain a letter and have more than one candidate decoding."""
    is_alpha = is_letter(code_points)
    is_leet = _IS_LEET.take(code_points, mode="clip")
    is_word_char = is_alpha | is_leet
    prev_is_word_char = _circular_shift(is_word_char, 1)
    next_is_word_char = _circular_shift(is_word_char, -1)
    is_isolated = is_word_char & ~prev_is_word_char & ~next_is_word_char
    is_inner_separator = (
        _IS_SEPARATOR.take(code_points, mode="clip")
        & prev_is_word_char
        & next_is_word_char
    )
    joins_isolated = (
        is_inner_separator
        & _circular_shift(is_isolated, 1)
        & _circular_shift(is_isolated, -1)
    )
    is_spacer = is_inner_separator & (code_points != ord(" ")) | joins_isolated & (
        _circular_shift(joins_isolated, 2) | _circular_shift(joins_isolated, -2)
    )
    starts, ends = (
        (np.flatnonzero(np.diff(is_word_char | is_spacer)) + 1).reshape(-1, 2).T
    )
    ambiguous_positions = np.flatnonzero(
        is_leet
        | is_spacer
        | is_alpha & (code_points == _circular_shift(code_points, 1))
    )
    word_idx = np.searchsorted(ends, ambiguous_positions, "right")
    non_letter_counts = np.bincount(
        word_idx[~is_alpha[ambiguous_positions]], minlength=len(ends)
    )
    is_ambiguous = (np.bincount(word_idx, minlength=len(ends)) > 0) & (
        non_letter_counts < ends - starts
    )
    return starts[is_ambiguous], ends[is_ambiguous]


def _build_lattice(
    code_points: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate code points and their channel costs for the characters at ``positions``."""
    chars = code_points[positions]
    prev_chars = code_points[positions - 1]
    next_chars = code_points.take(positions + 1, mode="clip")
    substitutions = _LEET_TABLE.take(chars, axis=0, mode="clip")
    is_repeated = chars == prev_chars
    is_elongated = is_repeated & (
        (chars == next_chars) | (chars == code_points[positions - 2])
    )
    costs = np.full((len(positions), 4), _IMPOSSIBLE, np.int16)
    costs[:, 0] = ((substitutions[:, 0] > 0) & is_letter(next_chars)) * np.int16(
        _SIGN_IN_WORD_COST
    )
    costs[:, 1:_DELETION_INDEX][substitutions > 0] = _LEET_COST
    costs[is_repeated, _DELETION_INDEX] = _DOUBLE_COST
    costs[is_elongated, _DELETION_INDEX] = _STRETCH_COST
    costs[_IS_SEPARATOR.take(chars, mode="clip"), _DELETION_INDEX] = _SPACER_COST
    return np.column_stack([chars, substitutions, chars]), costs


def _viterbi(
    symbols: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    spelling_model: np.ndarray,
) -> np.ndarray:
    """Return the lowest-cost path through each lattice in ``offsets``. Each ends at a word boundary, where all paths merge.

    Paths also merge after a full context of unambiguous characters. Long lattices are split there without affecting
    the result, and the segments are decoded in parallel.
    """
    is_unambiguous = (costs[:, 1:] == _IMPOSSIBLE).all(axis=1)
    is_segment_end = np.logical_and.reduce(
        [_circular_shift(is_unambiguous, lag) for lag in range(_ORDER - 1)]
    )
    is_segment_end[offsets[1:] - 1] = True
    positions = np.flatnonzero(_circular_shift(is_segment_end, 1))
    backpointers = []
    context = (
        _encode_ngrams(symbols[:, 0])[positions - 1].astype(np.int64)
        % (1 << _BITS * (_ORDER - 1))
        * (symbols[positions - 1, 0] > 0)
    )
    path_cost = parent = np.zeros(len(positions), np.int64)
    while len(positions):
        path, candidate = np.divmod(
            np.flatnonzero(costs.take(positions, axis=0) != _IMPOSSIBLE), 4
        )
        positions = positions[path]
        context = context[path]
        is_emitted = candidate != _DELETION_INDEX
        arc = positions * 4 + candidate
        symbol = symbols.take(arc)
        ngram = context << _BITS | symbol
        path_cost = (
            path_cost[path] + costs.take(arc) + spelling_model.take(ngram) * is_emitted
        )
        context = np.where(
            is_emitted, ngram % (1 << _BITS * (_ORDER - 1)) * (symbol > 0), context
        )
        state = positions << _BITS * (_ORDER - 1) | context
        order = np.lexsort((path_cost, state))
        best = order[np.diff(state[order], prepend=-1) != 0]
        backpointers.append((arc[best], parent[path[best]]))
        parent = np.flatnonzero(~is_segment_end[positions[best]])
        positions = positions[best[parent]] + 1
        context = context[best[parent]]
        path_cost = path_cost[best[parent]]
    best_candidates = np.zeros(len(costs), np.int64)
    on_path = np.zeros(0, np.int64)
    for arc, parent in reversed(backpointers):
        on_path = np.concatenate([on_path, np.flatnonzero(is_segment_end[arc >> 2])])
        best_candidates[arc[on_path] >> 2] = arc[on_path] & 3
        on_path = parent[on_path]
    return best_candidates


def deobfuscate_batch(
    texts: pa.Array, spelling_model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the deobfuscated, lowercased texts, each padded with a newline on both sides."""
    code_points, offsets = _to_lowercase_code_points(texts)
    starts, ends = _find_ambiguous_words(code_points)
    word_idx, char_idx = expand_group_indices(ends - starts + 1)
    positions = starts[word_idx] + char_idx
    run_start = np.maximum.accumulate(
        np.where(code_points[positions] != code_points[positions - 1], positions, 0)
    )
    is_scored = positions - run_start < _MAX_RUN_LENGTH
    excess_repeats = positions[~is_scored]
    is_boundary = (positions == ends[word_idx])[is_scored]
    positions = positions[is_scored]

    candidates, costs = _build_lattice(code_points, positions)
    candidates[is_boundary], costs[is_boundary] = 0, (
        0,
        _IMPOSSIBLE,
        _IMPOSSIBLE,
        _IMPOSSIBLE,
    )
    best_candidates = _viterbi(
        _SYMBOL_TABLE.take(candidates, mode="clip"),
        costs,
        np.append(0, np.flatnonzero(is_boundary) + 1),
        spelling_model,
    )
    changed = np.flatnonzero(best_candidates)
    deleted = np.sort(
        np.append(positions[best_candidates == _DELETION_INDEX], excess_repeats)
    )
    decoded = code_points.copy()
    decoded[positions[changed]] = candidates[changed, best_candidates[changed]]
    return np.delete(decoded, deleted), offsets - np.searchsorted(deleted, offsets)


def deobfuscate_text(spelling_model: Broadcast, text: Column | str = "text") -> Column:
    """Lowercase the text and deobfuscate its words. Numbers are unchanged, and null becomes an empty string."""

    def deobfuscate_chunk(texts: pa.Array) -> pa.Array:
        decoded = [[] for _ in range(len(texts))]
        for text_slice in iter_text_slices(texts, passages, CHUNK_BYTES):
            code_points, offsets = deobfuscate_batch(
                text_slice.texts, spelling_model.value
            )
            for row, passage in zip(
                text_slice.rows, np.split(code_points, offsets[1:-1]), strict=True
            ):
                decoded[row].append(passage[1:-1].tobytes().decode("utf-32-le"))
        return pa.array(map("".join, decoded), pa.string())

    return per_text(deobfuscate_chunk, "string", text, CHUNK_BYTES)
