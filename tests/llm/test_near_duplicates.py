import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import near_duplicates, queries
from ledgerloom.llm.columns import WORD_PATTERN
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from ledgerloom.llm.probminhash import WeightedShingles, probability_jaccard, signatures
from tests.builders import values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)


def weights(text: str, shingle_size: int) -> dict:
    words = text.split()
    counts = Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y)
        for i in x.keys() & y.keys()
    )


def brute_force_clusters(
    texts: list[str], shingle_size: int = 5
) -> list[tuple[int, int]]:
    cluster_ids, shingle_weights = list(range(len(texts))), [
        weights(text, shingle_size) for text in texts
    ]
    for i, j in combinations(range(len(texts)), 2):
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        if (
            min_id != max_id
            and reference_similarity(shingle_weights[i], shingle_weights[j])
            >= 0.8 - 1e-9
        ):
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def cluster_by_inverted_index(texts: dict[int, str]) -> list[tuple[int, int]]:
    """Compute exact clusters for a larger corpus, pruning pairs by shared weight fraction (an upper bound on similarity)."""
    cluster_ids, shingle_weights, inverted_index, first_id_by_text = (
        {},
        [],
        defaultdict(list),
        {},
    )
    doc_ids = sorted(texts)
    for i, doc_id in enumerate(doc_ids):
        text = texts[doc_id] or ""
        words = re.findall(WORD_PATTERN, text.encode().lower().decode())
        doc_weights = (
            weights(" ".join(word.encode().hex() for word in words), 5) if words else {}
        )
        shared_weight = np.zeros(i)
        for shingle, weight in doc_weights.items():
            shared_weight[inverted_index[shingle]] += weight
            inverted_index[shingle] = np.append(inverted_index[shingle], i).astype(int)
        candidates = np.flatnonzero(shared_weight > 0.79 * sum(doc_weights.values()))
        linked_ids = {
            cluster_ids[doc_ids[j]]
            for j in candidates
            if vectorized_similarity(doc_weights, shingle_weights[j]) >= 0.8 - 1e-9
        }
        cluster_ids[doc_id] = doc_id
        linked_ids |= {doc_id, cluster_ids[first_id_by_text.setdefault(text, doc_id)]}
        if len(linked_ids) > 1:
            cluster_ids = {
                member: min(linked_ids) if cluster_id in linked_ids else cluster_id
                for member, cluster_id in cluster_ids.items()
            }
        shingle_weights.append(doc_weights)
    return sorted(cluster_ids.items())


def vectorized_similarity(left: dict, right: dict) -> float:
    x, y = np.array(
        [(left.get(shingle, 0), right.get(shingle, 0)) for shingle in left | right]
    ).T
    shared_mask = (x > 0) & (y > 0)
    return (
        1 / np.maximum(x / x[shared_mask, None], y / y[shared_mask, None]).sum(axis=1)
    ).sum()


def generate_templated_texts(num_texts: int) -> list[str]:
    """Generate 20-paragraph texts, choosing each paragraph at random from two variants."""
    rng = random.Random(14)
    variants = [
        (generate_text(2 * i, 20), generate_text(2 * i + 1, 20)) for i in range(20)
    ]
    return ["\n".join(map(rng.choice, variants)) for _ in range(num_texts)]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_approximate_exact_similarity():
    rng = random.Random(10)
    texts = [
        " ".join(rng.choices("abcdefgh", rng.choices([0, 1, 30], k=7) + [1], k=300))
        for _ in range(6)
    ]
    shingles = WeightedShingles.of(pa.array([*texts, "a b"]), 2)
    signature_matrix = signatures(shingles, 4000)
    for i, j in combinations(range(len(texts)), 2):
        exact_similarity = probability_jaccard(shingles.of_text(i), shingles.of_text(j))
        assert exact_similarity == pytest.approx(
            reference_similarity(weights(texts[i], 2), weights(texts[j], 2))
        )
        assert (signature_matrix[i] == signature_matrix[j]).mean() == pytest.approx(
            exact_similarity, abs=0.03
        )
    assert (
        signatures(WeightedShingles.of(pa.array(texts[2:3]), 2), 4000)
        == signature_matrix[2]
    ).all()


def test_clusters_match_brute_force_on_duplicates_chains_and_shared_passages(spark):
    rng = random.Random(11)
    texts = [
        apply_random_edits(generate_text(1, 80), rng.randrange(4), rng)
        for _ in range(30)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(1, 40, 2)
    ]
    texts += [
        " ".join(generate_text(3, 200).split()[start : start + 60])
        for start in range(0, 100, 5)
    ]
    texts += [
        generate_text(4, 44),
        " ".join(generate_text(4, 44).split()[:36]),
        generate_text(5, 44),
        " ".join(generate_text(5, 44).split()[:35]),
    ]
    rng.shuffle(texts)
    assert values(
        find_near_duplicate_clusters(make_corpus(spark, enumerate(texts))),
        "doc_id",
        "class_id",
    ) == brute_force_clusters(texts)


def test_finds_matches_between_non_pivot_weighted_texts(spark):
    rng = random.Random(12)
    word_samples = [
        rng.sample("abcdefghijklmnopq", rng.choice([8, 9, 10])) for _ in range(250)
    ]
    texts = [
        " ".join(words + words[: rng.choice([0, 0, 3, 8])] * rng.choice([1, 9]))
        for words in word_samples
    ]
    clusters_df = find_near_duplicate_clusters(
        make_corpus(spark, enumerate(texts)),
        SimilarityConfig(shingle_words=1, bands=20, rows=1),
    )
    assert values(clusters_df, "doc_id", "class_id") == brute_force_clusters(texts, 1)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of text pairs compared in each call to `_verify`."""
    original_verify = near_duplicates._verify
    counts = []

    def verify_and_count(*args):
        verified_df = original_verify(*args)
        counts.append(verified_df.count())
        return verified_df

    monkeypatch.setattr(near_duplicates, "_verify", verify_and_count)
    return counts


def test_comparisons_stay_linear_in_hot_buckets(spark, compared):
    rng = random.Random(13)
    near_duplicate_texts = [
        apply_random_edits(generate_text(1, 200), rng.randint(1, 3), rng)
        for _ in range(1000)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 100)} {generate_text(seed, 30)}" for seed in range(10, 1010)
    ]
    clusters_df = find_near_duplicate_clusters(
        make_corpus(spark, enumerate(near_duplicate_texts + shared_prefix_texts))
    )
    assert Counter(values(clusters_df, "class_size")) == {1000: 1000, 1: 1000}
    assert sum(compared) < 20 * 2000


def test_templated_texts_cluster_exactly_with_near_linear_comparisons(spark, compared):
    comparisons_per_text = []
    for num_texts in (500, 1000, 2000):
        compared.clear()
        texts = dict(enumerate(generate_templated_texts(num_texts)))
        actual = values(
            find_near_duplicate_clusters(make_corpus(spark, texts.items())),
            "doc_id",
            "class_id",
        )
        assert actual == cluster_by_inverted_index(texts) and any(
            doc_id != class_id for doc_id, class_id in actual
        )
        comparisons_per_text.append(sum(compared) / num_texts)
        assert compared[-1] < 2 * num_texts
    assert comparisons_per_text[2] < 1.5 * comparisons_per_text[0]


def test_query_matches_exact_search_on_sample_corpus(spark, data_dir):
    texts = dict(values(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    assert values(
        queries.near_duplicates(spark, data_dir), "doc_id", "class_id"
    ) == cluster_by_inverted_index(texts)


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "same text", lang) for lang in ("fr", "de", "en")]
    for ordered_rows in (rows, rows[::-1]):
        assert values(drop_near_duplicates(make_corpus(spark, ordered_rows))) == [
            (1, "same text", "de")
        ]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (1, LONG_TEXT.upper()[200:]),
        (2, "two words"),
        (3, "Two, words!"),
        (4, "two words more"),
        (5, " \n\t\n"),
    ]
    docs = with_clashing_columns(make_corpus(spark, [*EDGE_CASE_ROWS, *extra_rows]))
    assert values(find_near_duplicate_clusters(docs)) == [
        *[
            (None, None, 1),
            (None, None, 3),
            (1, 1, 2),
            (2, 2, 2),
            (3, 2, 2),
            (4, 4, 1),
            (5, 5, 2),
        ],
        *[
            (901, None, 3),
            (902, None, 3),
            (903, 5, 2),
            (904, 904, 1),
            (905, 1, 2),
            (906, 906, 1),
        ],
        *[(907, 907, 1), (907, 907, 2), (907, 907, 2)],
    ]
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, values(deduped_df, "doc_id")) == (
        docs.columns,
        [None, None, 1, 2, 4, 5, 904, 906, 907, 907],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_clusters(make_corpus(spark, [])).isEmpty()
