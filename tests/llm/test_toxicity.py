"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from ledgerloom.llm import deobfuscation, queries
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import evaluate_expression, table, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

INSULTS = ("nitwit", "buffoon", "blockhead", "dolt")
OBFUSCATED_INSULTS = {
    "N1tw1t": "nitwit",
    "n!+w!+": "nitwit",
    "b u f f o o n": "buffoon",
    "d.o.l.t": "dolt",
    "8l0ckh3@d": "blockhead",
    "buuuufffooooon": "buffoon",
    f"b{'u' * 46}ffoon": "buffoon",
    f"b{'u' * 200}ff{'0' * 200}n": "buffoon",
    "".join(letter * 30 for letter in "blockhead"): "blockhead",
    "d 0 1 t": "dolt",
    "block-head": "blockhead",
}


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    def build_text(doc_id):
        insults = [INSULTS[doc_id // 3 % 4]] * (doc_id % 3 == 0)
        return " ".join(
            [generate_text(doc_id, 15), *insults, generate_text(-doc_id, 15)]
        )

    docs = with_clashing_columns(
        make_corpus(
            spark,
            [*((doc_id, build_text(doc_id)) for doc_id in range(300)), *EDGE_CASE_ROWS],
        )
    )
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)]
    return fit_toxicity(
        docs,
        labels(
            spark,
            [*label_rows, *label_rows[:9], (None, 1), (1, None), (901, 0), (5000, 1)],
        ),
    )


def test_restores_obfuscated_words_and_preserves_other_text(spark, model):
    unchanged = ["dolt!!!", "ring 555-0100 (now)", "a 🎂 i", generate_text(7, 200), ""]
    expected = {**OBFUSCATED_INSULTS, **{text: text for text in unchanged}, None: ""}
    assert (
        evaluate_expression(
            spark, deobfuscation.deobfuscate_text(model.spelling), expected
        )
        == expected
    )


def test_deobfuscation_by_passage_matches_full_text(spark, model):
    rng = random.Random(2)
    parts = [
        *OBFUSCATED_INSULTS,
        *generate_text(3, 9).split(),
        *"  \n,;:?!.-a1é",
        " ",
        " ",
        ",,",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(40)]
    passages_by_text = {
        text: [text[start:end] for start, end in deobfuscation.passages(text, length=3)]
        for text in texts
    }
    restored = evaluate_expression(
        spark,
        deobfuscation.deobfuscate_text(model.spelling),
        {*texts}.union(*passages_by_text.values()),
    )
    for text, passages in passages_by_text.items():
        assert (
            len(passages) > 3
            and "".join(restored[passage] for passage in passages) == restored[text]
        )


def test_score_is_independent_of_insult_position_in_long_text(spark, model):
    long_text = generate_text(5, 150_000)
    insults = ", ".join(OBFUSCATED_INSULTS)
    docs = make_corpus(
        spark,
        enumerate([long_text, f"{insults}, {long_text}", f"{long_text}, {insults}"]),
    )
    clean_score, prefix_score, suffix_score = (
        score for _, score in values(score_toxicity(docs, model))
    )
    assert clean_score < prefix_score == pytest.approx(suffix_score)


@pytest.mark.parametrize("sure", [[], [7, 8, 9]])
def test_viterbi_finds_minimum_cost_path(sure):
    rng = np.random.default_rng(4)
    ngram_costs = rng.integers(0, 900, 1 << 20).astype(np.int16)
    offsets = np.array([0, 5, 6, 12])
    symbols = rng.integers(0, 4, (12, 4))
    costs = rng.integers(0, 900, (12, 4)).astype(np.int16)
    symbols[offsets[1:] - 1], costs[offsets[1:] - 1] = 0, (0, -1, -1, -1)
    symbols[sure], costs[sure, 1:] = 2, -1

    def compute_path_cost(start, path):
        if any(
            costs[position, candidate] < 0
            for position, candidate in enumerate(path, start)
        ):
            return np.inf
        total = context = 0
        for position, candidate in enumerate(path, start):
            total += int(costs[position, candidate])
            if candidate != 3:
                ngram = context * 32 + symbols[position, candidate]
                total = total + int(ngram_costs[ngram])
                context = ngram % 32**3 if symbols[position, candidate] else 0
        return total

    decoded = deobfuscation._viterbi(symbols, costs, offsets, ngram_costs)
    for start, end in zip(offsets, offsets[1:]):
        min_cost = min(
            compute_path_cost(start, (*path, 0))
            for path in product(range(4), repeat=end - start - 1)
        )
        assert compute_path_cost(start, decoded[start:end]) == min_cost


def test_obfuscation_does_not_lower_score(spark, model):
    def score_words(words):
        docs = make_corpus(
            spark,
            enumerate(
                f"{generate_text(500, 15)} {word} {generate_text(501, 15)}"
                for word in words
            ),
        )
        return [score for _, score in values(score_toxicity(docs, model))]

    assert score_words(OBFUSCATED_INSULTS) == score_words(OBFUSCATED_INSULTS.values())
    assert min(score_words(OBFUSCATED_INSULTS)) > 0.7 > 0.1 > score_words(["kind"])[0]


def test_scores_match_dense_fit_with_small_initial_working_set(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.toxicity._FIRST_WORKING_SET", 8)
    rng = random.Random(6)
    words = [
        "nitwit",
        "blockhead",
        "dolt",
        "kind",
        "words",
        "window",
        "of",
        "a",
        "friend",
    ]
    texts = [
        " ".join(rng.choices(words[2 * (doc_id % 2) :], k=rng.randint(3, 9)))
        for doc_id in range(80)
    ]
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)] + [(0, 0), (1, 1)]
    examples = sorted({(texts[doc_id], label) for doc_id, label in label_rows})

    def count_terms(text: str) -> Counter:
        prefixes = [
            f"{word[:size]}-"
            for word in text.split()
            for size in (4, 5, 6, 7)
            if len(word) >= size
        ]
        return Counter(text.split() + prefixes)

    clean_counts, toxic_counts = (
        Counter(
            term for text, y in examples if y == label for term in count_terms(text)
        )
        for label in (0, 1)
    )
    y_true = np.array([label for _, label in examples])
    prior = (y_true.sum() + 1) / (len(y_true) + 2)
    log_ratios = {
        term: np.log(
            (toxic_counts[term] / prior + 0.5)
            / (clean_counts[term] / (1 - prior) + 0.5)
        )
        for term in toxic_counts
    }
    selected_terms = [
        term for term in toxic_counts if toxic_counts[term] > 1 and log_ratios[term] > 0
    ]

    def extract_features(text: str) -> list[float]:
        term_features = [
            np.log2(1 + count_terms(text)[term]) * log_ratios[term]
            for term in selected_terms
        ]
        return [*term_features, np.log((len(text.split()) + 10) / 250), 1]

    design_matrix, weights = np.array(
        [extract_features(text) for text, _ in examples]
    ), np.zeros(len(selected_terms) + 2)
    l1, l2, lower_bounds = np.array(
        [(0.5, 1, 0)] * len(selected_terms) + [(0, 1, -np.inf), (0, 0.01, -np.inf)]
    ).T
    step_size = 1 / (np.linalg.norm(design_matrix, 2) ** 2 / 4 + 1)
    for _ in range(50_000):
        gradient = (
            design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - y_true)
            + l1
            + l2 * weights
        )
        weights = np.maximum(weights - step_size * gradient, lower_bounds)
    docs = make_corpus(spark, enumerate(texts))
    scores = [
        score
        for _, score in values(
            score_toxicity(docs, fit_toxicity(docs, labels(spark, label_rows)))
        )
    ]
    assert len(selected_terms) > 8
    assert scores == pytest.approx(
        [1 / (1 + np.exp(-weights @ extract_features(text))) for text in texts],
        abs=0.02,
    )


def test_separates_toxic_and_clean_held_out_documents(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    held_out = (
        scores_df.where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.6 and (clean_scores >= 0.7).mean() < 0.02


def test_scores_edge_case_rows(spark, model):
    noise = "".join(random.Random(5).choices("a1!$ .-é", k=50_000))
    docs = with_clashing_columns(
        make_corpus(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, noise),
                (2, f"{generate_text(1, 20_000)} {' '.join(INSULTS)}"),
            ],
        )
    )
    scores = values(score_toxicity(docs, model))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[901] == dict(scores)[902] < 0.5 and dict(scores)[2] > 0.7


def test_handles_empty_input_and_single_class_labels(spark, model):
    docs = make_corpus(spark, [(1, "some text"), (2, "more text")])
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()
    assert values(
        score_toxicity(docs, fit_toxicity(make_corpus(spark, []), labels(spark, []))),
        "score",
    ) == [0.5, 0.5]
    assert (
        max(
            values(
                score_toxicity(
                    docs, fit_toxicity(docs, labels(spark, [(1, 0), (2, 0)]))
                ),
                "score",
            )
        )
        < 0.1
    )
