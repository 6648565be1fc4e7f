import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.collocations import find_collocations, rank_collocations
from ledgerloom.llm.phrase_counts import PhraseCounter, PhraseCounts
from ledgerloom.sources.scratch import unique_scratch_path
from tests.builders import table, values
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_clashing_columns

WORDS = [
    "the",
    "The",
    "of",
    "New",
    "York",
    "city",
    "É",
    "é",
    "🎂",
    "\uffee",
    "a\xa0b",
    "x\x00",
    "-",
    *"abcdefghijkl",
]
SEPARATORS = [" "] * 14 + [
    "  ",
    "\t",
    " \t ",
    ". ",
    " ,",
    "\n",
    "\r\n",
    "\v",
    "?!",
    " ; ",
]


def generate_documents(seed: int) -> list[tuple]:
    """Generate documents from a small vocabulary with varied separators, plus the edge-case rows."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    texts = [
        "".join(
            word + rng.choice(SEPARATORS)
            for word in rng.choices(WORDS, weights, k=rng.randint(0, 60))
        )
        for _ in range(90)
    ]
    texts += ["la la la la la la", " New York city", "New York"] * 4
    return [
        (doc_id, text, rng.choice(["en", "en", "de", "und", None]))
        for doc_id, text in enumerate(texts)
    ] + [(*row, "en") for row in EDGE_CASE_ROWS]


def count_ngrams(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for clause in re.split(
            "[.,;:!?\n-\r]",
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        ):
            words = re.findall("[^ \t]+", clause)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(
                    zip(*(words[start:] for start in range(n)))
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], min_count: int, max_words: int, top_k: int
) -> list[tuple]:
    expected = []
    for lang, freqs in sorted(count_ngrams(rows, max_words).items()):
        candidates = [
            phrase for phrase in freqs if len(phrase) > 1 and freqs[phrase] >= min_count
        ]
        scored = []
        for phrase in candidates:
            text, freq = " ".join(phrase), freqs[phrase]
            superphrases = [
                other
                for other in candidates
                if other != phrase and f" {text} " in f" {' '.join(other)} "
            ]
            if not any(2 * freqs[other] >= freq for other in superphrases):
                splits = [
                    (pos, freqs[phrase[:pos]], freqs[phrase[pos:]])
                    for pos in range(1, len(phrase))
                ]
                score, *min_split = min(
                    (10**6 * freq * freq // (left * right), pos, left, right)
                    for pos, left, right in splits
                )
                scored.append((-score, -freq, text.encode(), min_split))
        n_words = sum(count for phrase, count in freqs.items() if len(phrase) == 1)
        for rank, (score, freq, text, min_split) in enumerate(
            sorted(scored)[:top_k], start=1
        ):
            expected.append(
                (lang, rank, text.decode(), -freq, *min_split, n_words, -score)
            )
    return expected


@pytest.mark.parametrize(
    "counter",
    [
        PhraseCounter(min_count=3, max_words=4, shards=2, slots=1 << 16),
        PhraseCounter(min_count=4, max_words=3, shards=4, slots=7),
        PhraseCounter(min_count=1, max_words=2, shards=1, slots=1),
        PhraseCounter(min_count=2, max_words=1),
    ],
    ids=repr,
)
def test_counts_are_exact_regardless_of_sharding_and_hash_collisions(spark, counter):
    rows = generate_documents(counter.min_count)
    expected = [
        (lang, " ".join(phrase), count)
        for lang, counts in count_ngrams(rows, counter.max_words).items()
        for phrase, count in counts.items()
        if count >= counter.min_count
    ]
    assert values(counter.count(make_corpus(spark, rows)).phrases) == sorted(expected)


@pytest.mark.parametrize("max_words, top", [(3, 2000), (4, 15)])
def test_collocations_match_brute_force(spark, max_words, top):
    rows = generate_documents(9)
    counter = PhraseCounter(3, max_words, shards=2, slots=1 << 12)
    result_df = find_collocations(
        with_clashing_columns(make_corpus(spark, rows)), counter, top
    )
    assert values(result_df) == brute_force_collocations(rows, 3, max_words, top)


def test_phrase_is_counted_for_one_cycle_once_both_subphrases_are_frequent():
    counter = PhraseCounter(shards=3, slots=1)
    unigram_step, bigram_step = 1, 2

    def get_counted_phrases(step: int) -> list[str]:
        activation = np.array(
            [
                [start if start <= step else 127]
                for start in (unigram_step, bigram_step)
            ],
            np.int8,
        )
        batches = counter._occurrences("en", b"a b c\nd\n", step, activation)
        return [phrase for batch in batches for phrase in batch["phrase"].to_pylist()]

    unigrams = ["a", "b", "c", "d"]
    bigrams = ["a b", "b c"]
    trigrams = ["a b c"]
    expected = [
        unigrams,
        unigrams + bigrams,
        unigrams + bigrams + trigrams,
        bigrams + trigrams,
        trigrams,
        [],
    ]
    assert [get_counted_phrases(step) for step in range(6)] == expected


def test_extensions_of_infrequent_phrases_are_pruned(spark):
    scratch_dir = Path(urlparse(unique_scratch_path(spark, "any")).path).parent
    existing_paths = set(scratch_dir.glob("*/retired=*"))
    rows = [
        (doc_id, f"rare{doc_id} good day rare{doc_id}", "en") for doc_id in range(12)
    ]
    counts = PhraseCounter(min_count=4, shards=2).count(make_corpus(spark, rows))
    assert values(counts.phrases, "phrase", "count") == [
        ("day", 12),
        ("good", 12),
        ("good day", 12),
    ]
    states = [
        pq.read_table(path)
        for path in set(scratch_dir.glob("*/retired=*")) - existing_paths
    ]
    counted_phrases = {
        phrase
        for state in states
        for row in state["phrases"].to_pylist()
        for phrase in row.split("\n")
    }
    assert {phrase for phrase in counted_phrases if " " in phrase} == {"good day"}


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 10**15 - 1
    left_count = 10**15
    right_count = 10**15 - 1
    rows = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    phrases_df = table(spark, "lang string, phrase string, count long", rows)
    counts = PhraseCounts(
        phrases_df,
        table(spark, "lang string, n_words long", [("en", left_count + right_count)]),
    )
    assert values(rank_collocations(counts), "score") == [999_999]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " . ", "en")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    result_df = find_collocations(make_corpus(spark, rows))
    assert (result_df.count(), result_df.columns[:3]) == (0, ["lang", "rank", "phrase"])


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="positive"):
        PhraseCounter(shards=0)
