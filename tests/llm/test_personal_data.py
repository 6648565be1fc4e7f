"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from ledgerloom.llm import crf
from ledgerloom.llm.personal_data import (
    WINDOW_CHARS,
    find_personal_data,
    fit_tagger,
    redact_pii,
)
from ledgerloom.llm.personal_patterns import is_plausible, find_pattern_spans
from ledgerloom.llm.queries import summarize_personal_data
from tests.builders import evaluate_expression, table, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"
NUMBER_FORMATS = [
    ("phone", "(###) ###-####"),
    ("ssn", "###-##-####"),
    (None, "20##-0#-1#"),
    (None, "###"),
    (None, "(####)"),
]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def example(seed: int) -> tuple[str, list]:
    rng = random.Random(seed)
    kind, template = NUMBER_FORMATS[seed % len(NUMBER_FORMATS)]
    prefix, value = generate_text(seed, seed % 4) + " ", re.sub(
        "#", lambda _: str(rng.randrange(10)), template
    )
    return f"{prefix}{value} {generate_text(-seed, 3)}", [
        (kind, len(prefix), len(prefix + value))
    ] * (kind is not None)


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (None, []),
        ("a", None),
        ("", []),
        ("a\nb c", [("iban", 0, 9), ("pet", 0, 1), (None, None, 1), None]),
    ]
    return table(spark, LABELLED_SCHEMA, [*map(example, range(400)), *edge_cases])


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_tagger(labelled)


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", value))]
    luhn_sum = sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] if position % 2 else digit
        for position, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(6), set()
    parts = [
        "a",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "+1",
        "(",
        ")",
        "0",
        "255",
        "256",
        "1.2",
        "0042",
        "4111",
        "é",
        "\n",
    ]
    for text in ("".join(rng.choices(parts, k=40)) for _ in range(20_000)):
        matches = [
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        expected = [
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ]
        assert list(find_pattern_spans(text)) == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_iban_requires_valid_check_digits():
    candidates = [
        "DE02 1203 0000 0000 2020 51",
        "DE03 1203 0000 0000 2020 51",
        "ABCDE1FGH23IJKLM4NOP",
    ]
    assert [is_plausible("iban", candidate) for candidate in candidates] == [
        True,
        False,
        False,
    ]


def test_obfuscated_email_requires_at_and_dot_separators():
    candidates = [
        "ann [at] example [dot] com",
        "ann AT example.org",
        "ann at example",
        "we met at noon dot com is",
    ]
    assert [is_plausible("email", candidate) for candidate in candidates] == [
        True,
        True,
        False,
        False,
    ]


def test_patterns_scan_long_character_runs_in_linear_time():
    start_time = time.process_time()
    assert not list(
        find_pattern_spans(
            f"{'a' * 200_000}@ {'7' * 200_000}.1 +1{'-' * 200_000} 1.2.3.{'9' * 9_000}"
        )
    )
    assert time.process_time() - start_time < 2


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(7)
    weights = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    features = rng.integers(9, size=(2, 14))

    def score_path(start, labels):
        emission_score = sum(
            weights[features[:, position], label].sum()
            for position, label in enumerate(labels, start)
        )
        return emission_score + sum(
            transitions[label_pair] for label_pair in pairwise(labels)
        )

    decoded = crf.viterbi(weights, transitions, features, np.array([0, 3, 4, 10]))
    for start, end in pairwise([0, 3, 4, 10, 14]):
        paths = [(0, *rest) for rest in product(range(3), repeat=end - start - 1)]
        assert tuple(decoded[start:end]) == max(
            paths, key=lambda labels: score_path(start, labels)
        )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(8)
    starts = np.array([0, 3, 4])
    lengths = np.array([3, 1, 5])
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, length in zip(starts, lengths):
        tokens = np.arange(start, start + length)
        paths = np.array([(0, *rest) for rest in product(range(3), repeat=length - 1)])
        potentials = np.exp(
            scores[tokens, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, potentials / potentials.sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    steps = crf._Steps.of(starts, lengths)
    actual_marginals, actual_counts = crf._forward_backward(
        scores[steps.tokens], transitions, steps
    )
    assert actual_marginals == pytest.approx(
        marginals[steps.tokens]
    ) and actual_counts == pytest.approx(transition_counts)


def test_tagger_trains_on_single_long_document(spark):
    text, spans = "", []
    for line, line_spans in map(example, range(400)):
        spans += [
            (kind, len(text) + start, len(text) + end)
            for kind, start, end in line_spans
        ]
        text += f"{line}\n"
    tagger, (held_out, (span,)) = fit_tagger(
        table(spark, LABELLED_SCHEMA, [(text, spans)]), max_chars=200
    ), example(1001)
    assert values(find_personal_data(make_corpus(spark, [(1, held_out)]), tagger)) == [
        (1, [(*span, False)])
    ]


def test_tagger_detects_held_out_spans_without_false_positives(spark, tagger):
    examples = {seed: example(seed) for seed in range(1000, 1200)}
    spans_df = find_personal_data(
        make_corpus(spark, [(seed, text) for seed, (text, _) in examples.items()]),
        tagger,
    )
    assert values(spans_df) == [
        (seed, [(*span, False) for span in spans])
        for seed, (_, spans) in examples.items()
    ]


def test_detects_spans_near_window_boundaries_exactly_once(spark, tagger):
    filler = generate_text(3, 4_000)
    phone = "(202) 555-0199"
    starts = [
        boundary + offset
        for boundary in (WINDOW_CHARS, 2 * WINDOW_CHARS)
        for offset in (-325, *range(-16, 3), 312)
    ]
    docs = make_corpus(
        spark, [(start, f"{filler[: start - 1]} {phone} {filler}") for start in starts]
    )
    expected = [
        (start, [("phone", start, start + len(phone), False)]) for start in starts
    ]
    assert values(find_personal_data(docs, tagger)) == expected


def test_detects_span_at_end_of_multi_million_token_line(spark, tagger):
    line = "a " * 2_000_000
    actual = values(
        find_personal_data(
            make_corpus(spark, [(1, f"{line}(202) 555-0199 {generate_text(1, 3)}")]),
            tagger,
        )
    )
    assert actual == [(1, [("phone", len(line), len(line) + 14, False)])]


def test_preserves_pattern_spans_and_adds_tagger_spans(spark, labelled):
    text = "🎂 +1 (202) 555-0100 or (202) 555-0199 ann@example.org 192.0.2.1 192.0.2.256 and 4111 1111 1111 1111"
    summary = summarize_personal_data(make_corpus(spark, [(1, text)]), labelled)
    pattern_spans = "email:38:53,ip:54:63,card:80:99,phone:2:19"
    assert values(summary) == [
        (
            1,
            1,
            1,
            1,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},phone:23:37",
        )
    ]


def test_spans_are_redacted(spark, tagger):
    expected = {
        "Write to ann@example.org or call (202) 555-0199 now": "Write to [EMAIL] or call [PHONE] now"
    }
    expected |= {"root@192.0.2.1!": "[EMAIL]!", "nothing": "nothing", None: ""}
    assert evaluate_expression(spark, redact_pii(tagger), expected) == expected


def test_handles_edge_case_rows(spark, tagger):
    docs = with_clashing_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, *[(None, f"{LONG_TEXT} a@b.c")] * 2])
    )
    actual = values(find_personal_data(docs, tagger))
    assert len(actual) == docs.count()
    assert [row for row in actual if row[1]] == [
        (None, [("email", len(LONG_TEXT) + 1, len(LONG_TEXT) + 6, True)])
    ] * 2


def test_handles_empty_input(spark, tagger):
    assert find_personal_data(make_corpus(spark, []), tagger).isEmpty()
    spans_df = find_personal_data(
        make_corpus(spark, [(1, "a@b.c 123-45-6789")]),
        fit_tagger(table(spark, LABELLED_SCHEMA, [])),
    )
    assert values(spans_df) == [(1, [("email", 0, 5, True)])]
