"""ProbMinHash signatures of weighted shingles, and the probability Jaccard similarity that they estimate.

Each shingle is a Poisson process whose rate is its weight, and each arrival is assigned to a random slot. A slot keeps
the shingle with the earliest arrival, so the chance that two texts match in a slot is their probability Jaccard
similarity. Sampling stops for a shingle once its arrival time exceeds those in all of its text's slots, usually after
one or two draws. See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling" (2018).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerloom.llm.hashing import GOLDEN_GAMMA, Words, count_hashes_per_text, mix64

_MAX_DRAW_BATCH_SIZE = 256


@dataclass(frozen=True)
class WeightedShingles:
    """The distinct shingles of a batch of texts, sorted by text index and hash."""

    text: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "WeightedShingles":
        """Build shingles weighted by 1 + ln(count in the text), so that a heavily repeated line cannot dominate."""
        text_ids, hashes, counts = count_hashes_per_text(
            *Words.of(texts).shingles(shingle_size)
        )
        return cls(
            text_ids,
            hashes,
            1 + np.log(counts),
            np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        )

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.text, self.weights, len(self.offsets) - 1).astype(float)

    def of_text(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        text_slice = slice(*self.offsets[text_id : text_id + 2])
        return self.hashes[text_slice], self.weights[text_slice]


def signatures(shingles: WeightedShingles, n_slots: int) -> np.ndarray:
    """Compute each text's signature: the hash of the earliest shingle in each slot. A text without words gets zeros."""
    min_times = np.full((len(shingles.offsets) - 1, n_slots), np.inf)
    slot_hashes = np.zeros(min_times.shape, np.uint64)
    text_ids = shingles.text
    hashes = shingles.hashes
    weights = shingles.weights
    last_times, n_drawn = np.zeros(len(text_ids)), 0
    while len(text_ids):
        # The few shingles of a short text need many arrivals each, so arrivals are drawn in growing batches.
        batch_size = min(max(n_drawn // 2, 1), _MAX_DRAW_BATCH_SIZE)
        random_bits = mix64(
            hashes
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 1) / 2.0**40
        times = last_times - np.log(uniform).cumsum(axis=0) / weights
        slot_indices = text_ids * n_slots + (
            (random_bits.view(np.int64) & 0xFFFFFF) * n_slots >> 24
        )
        np.minimum.at(min_times.ravel(), slot_indices.ravel(), times.ravel())
        earliest_draws = np.flatnonzero(min_times.take(slot_indices) == times)
        slot_hashes.put(
            slot_indices.take(earliest_draws), hashes[earliest_draws % len(hashes)]
        )
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
        text_ids = text_ids[active]
        hashes = hashes[active]
        weights = weights[active]
        last_times = times[-1, active]
        n_drawn += batch_size
    return slot_hashes


def band_hashes(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Different bands hash differently, even if their slot values are equal."""
    hashes = np.arange(n_bands, dtype=np.uint64)
    for slot_values in np.split(signature, signature.shape[1] // n_bands, axis=1):
        hashes = mix64(hashes + slot_values)
    return hashes.view(np.int64)


def bit_sketches(signature: np.ndarray) -> np.ndarray:
    """Pack one bit per slot into longs. Texts of similarity s differ in a bit with probability (1 - s) / 2."""
    bits = mix64(
        signature ^ np.arange(signature.shape[1], dtype=np.uint64)
    ) >> np.uint64(63)
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity of weights x and y: the sum over shared i of 1 / sum_j max(xj / xi, yj / yi).

    Without repeated shingles this is the Jaccard index. When sorted by x / y, the maximum switches from one term to
    the other exactly once, at i, so cumulative sums replace the inner sum.
    """
    (left_hashes, x_all), (right_hashes, y_all) = left, right
    _, left_indices, right_indices = np.intersect1d(
        left_hashes, right_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(x_all[left_indices] / y_all[right_indices], kind="stable")
    x = x_all[left_indices[order]]
    y = y_all[right_indices[order]]
    x_suffix_sums = x_all.sum() - x.cumsum()
    y_prefix_sums = y_all.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())
