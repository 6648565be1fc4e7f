"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import (
    sizes_to_offsets,
    expand_group_indices,
    to_utf8_buffer,
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Maps word bytes to lowercase and all other bytes to zero. Tokenization matches ``columns.words``.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    span_idx, block_idx = expand_group_indices(block_counts)
    block_starts = starts[span_idx] + 8 * block_idx
    values = (
        uint64_view[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(ends[span_idx] - block_starts, 8)]
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(values + block_idx.view(np.uint64) * GOLDEN_GAMMA), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[sizes_to_offsets(block_counts)])


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as flat arrays."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts. ``starts`` and ``ends`` are offsets into ``data``; ``per_text`` holds word counts."""
        data, offsets = to_utf8_buffer(pc.binary_replace_slice(texts, 0, 0, " "))
        normalized = data.tobytes().translate(_WORD_BYTE_TABLE)
        boundaries = (
            np.flatnonzero(
                np.diff(np.frombuffer(normalized, np.uint8) != 0, append=False)
            )
            + 1
        )
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(
            data,
            starts,
            ends,
            hash_spans(normalized, starts, ends),
            np.diff(np.searchsorted(starts, offsets)),
        )

    def runs(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` words, indexed by its first word. Windows may cross text boundaries."""
        n_windows = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:n_windows].copy()
        for step in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[step : step + n_windows]
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle. A text with 1 to ``width - 1`` words yields one shingle."""
        text_idx, position = expand_group_indices(
            np.maximum(self.per_text - width + 1, self.per_text > 0)
        )
        first_word = sizes_to_offsets(self.per_text)[text_idx] + position
        short = self.per_text[text_idx] < width
        hashes = self.hashes[first_word]
        hashes[~short] = self.runs(width)[first_word[~short]]
        short = np.flatnonzero(short)
        for step in range(1, width - 1):
            active = short[self.per_text[text_idx[short]] > step]
            hashes[active] = (
                hashes[active] * GOLDEN_GAMMA + self.hashes[first_word[active] + step]
            )
        return text_idx, hashes


def count_hashes_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, hash and count for each text's sorted distinct hashes. The input must be sorted by text index."""
    hashes = hashes.copy()
    is_group_start = np.diff(text_idx, prepend=-1) != 0
    for text_hashes in np.split(hashes, np.flatnonzero(is_group_start)):
        text_hashes.sort()
    is_group_start[1:] |= hashes[1:] != hashes[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return (
        text_idx[group_starts],
        hashes[group_starts],
        np.diff(group_starts, append=len(hashes)),
    )
