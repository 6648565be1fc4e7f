import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.bucket_pairs import (
    SKETCH_BITS,
    max_hamming_distance,
    find_cross_component_pairs,
    passes_sketch_filter,
    split_oversized_buckets,
)
from ledgerloom.llm.probminhash import WeightedShingles, bit_sketches, signatures
from tests.builders import table, values
from tests.llm.corpora import generate_text


def make_single_bucket(spark, bits: np.ndarray, components: list[int]):
    sketches = np.packbits(bits, axis=1).view(np.int64).tolist()
    rows = [
        (1, node, component, 0, sketches[node])
        for node, component in enumerate(components)
    ]
    return table(
        spark,
        "bucket long, node long, component long, tail int, sketch array<long>",
        rows,
    )


def collect_close_pairs(group_dfs) -> set[tuple[int, int]]:
    pairs_per_group = (
        values(find_cross_component_pairs(df, passes_sketch_filter(0.8)))
        for df in group_dfs
    )
    return {tuple(sorted(pair)) for pairs in pairs_per_group for pair in pairs}


@pytest.mark.parametrize("shingles", [5, 200])
def test_sketches_differ_in_ten_percent_of_bits_at_similarity_threshold(shingles):
    texts = [generate_text(seed, shingles + 4) for seed in range(100)]
    prefixes = [" ".join(text.split()[: shingles * 4 // 5 + 4]) for text in texts]
    sketches = bit_sketches(
        signatures(WeightedShingles.of(pa.array(texts + prefixes), 5), SKETCH_BITS)
    )
    distances = np.unpackbits(
        (sketches[:100] ^ sketches[100:]).view(np.uint8), axis=1
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(SKETCH_BITS / 10, rel=0.04)
    assert distances.max() <= max_hamming_distance(0.8) < SKETCH_BITS / 6
    assert max_hamming_distance(1.0) == 0


def test_bucket_splitting_preserves_recall_and_prunes_most_comparisons(spark):
    rng, n_pairs = np.random.default_rng(1), 1500
    original_bits = rng.random((n_pairs, SKETCH_BITS)) < 0.2
    bits = np.concatenate(
        [original_bits, original_bits ^ (rng.random(original_bits.shape) < 0.1)]
    )
    group_dfs = list(
        split_oversized_buckets(
            make_single_bucket(spark, bits, list(range(2 * n_pairs))), 0.8, 64
        )
    )
    assert len(group_dfs) > 2
    assert (
        sum(df.selectExpr("nvl(sum(outsiders), 0)").first()[0] for df in group_dfs)
        < (2 * n_pairs) ** 2 / 8
    )
    assert (
        len(
            collect_close_pairs(group_dfs)
            & {(node, node + n_pairs) for node in range(n_pairs)}
        )
        > 0.93 * n_pairs
    )


def test_unsplittable_bucket_falls_back_to_all_pairs_comparison(spark):
    group_dfs = split_oversized_buckets(
        make_single_bucket(spark, np.zeros((30, SKETCH_BITS), bool), list(range(30))),
        0.8,
        4,
    )
    assert len(collect_close_pairs(group_dfs)) == 30 * 29 // 2


def test_salted_large_component_yields_each_cross_component_pair_once(spark):
    (group_df,) = split_oversized_buckets(
        make_single_bucket(
            spark, np.zeros((5002, SKETCH_BITS), bool), [0, 9, *[5] * 5000]
        ),
        0.8,
        64,
    )
    pairs = values(find_cross_component_pairs(group_df, passes_sketch_filter(0.8)))
    assert len(pairs) == len({frozenset(pair) for pair in pairs}) == 2 * 5000 + 1
