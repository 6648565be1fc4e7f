import random
import re
from math import ceil

import pytest

from ledgerloom.llm.columns import WORD_PATTERN, document_key
from ledgerloom.llm.corpus import drop_documents, keep_documents
from ledgerloom.llm.decontamination import (
    _search,
    drop_contaminated,
    find_contamination,
)
from tests.builders import table, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    make_corpus,
    in_order,
    get_physical_plan,
    with_clashing_columns,
)

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def items(spark, rows):
    return with_clashing_columns(table(spark, "item_id long, text string", rows))


def brute_force_contamination(text, benchmark, window=10, shingle=3, containment=1.0):
    def tokenize(raw_text):
        return re.findall(WORD_PATTERN, (raw_text or "").encode().lower().decode())

    doc_words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in benchmark if tokenize(item)
    ):
        window_size, shingle_size = min(window, len(item_words)), min(
            shingle, len(item_words)
        )
        offsets = range(window_size - shingle_size + 1)
        for item_window in {
            tuple(item_words[i : i + window_size])
            for i in range(len(item_words) - window_size + 1)
        }:
            for start in range(len(doc_words) - window_size + 1):
                doc_window = tuple(doc_words[start : start + window_size])
                n_shared = sum(
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if n_shared >= ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(doc_words), len(matched_positions), sorted(matched_item_ids - {None})


def test_matched_words_are_merged_into_spans(spark):
    docs = [
        (
            1,
            f"Before: {BENCHMARK_ITEM.upper().replace(' ', ',\n')}! Between. {BENCHMARK_ITEM[4:]}",
        ),
        (2, BENCHMARK_ITEM.replace("six", "6")),
        (3, "two three four five six seven eight nine ten"),
    ]
    result_df = find_contamination(
        make_corpus(spark, docs), items(spark, [(7, BENCHMARK_ITEM)])
    )
    assert values(result_df) == [
        (1, 23, 21, [(1, 12), (13, 23)], [7]),
        (2, 11, 0, [], []),
        (3, 9, 0, [], []),
    ]


@pytest.mark.parametrize(
    "settings", [(4, 2, 1.0), (6, 2, 0.6)], ids=["exact", "tolerant"]
)
def test_contamination_join_matches_brute_force(spark, settings):
    rng = random.Random(1)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B", "b.", "É", "é", "7"], k=n_words))

    docs = [(doc_id, make_text(rng.randrange(40))) for doc_id in range(80)]
    benchmark = [
        (item_id, make_text(n_words))
        for item_id, n_words in enumerate([3, 4, 5, 9, 12, 12])
    ] + [(9, "7 7")]
    result_df = find_contamination(
        make_corpus(spark, docs), items(spark, benchmark), *settings
    )
    assert values(result_df.drop("spans")) == [
        (doc_id, *brute_force_contamination(text, benchmark, *settings))
        for doc_id, text in docs
    ]


def test_duplicate_windows_are_joined_once(spark):
    prompt = f"{BENCHMARK_ITEM} please answer the following question"
    benchmark = [
        (0, "0 " * 500),
        *((item_id, f"{prompt} about topic{item_id}") for item_id in range(1, 1001)),
    ]
    docs = [(1, "0 " * 2000), (2, f"{prompt} " * 20), (3, f"the {prompt} about topic7")]
    *_, occurrences_df = _search(
        make_corpus(spark, docs), items(spark, benchmark), 10, 3, 1.0
    )
    assert occurrences_df.count() <= sum(len(text.split()) for _, text in docs)
    actual = values(
        find_contamination(make_corpus(spark, docs), items(spark, benchmark)).drop(
            "spans"
        )
    )
    prompt_item_ids = list(range(1, 1001))
    assert actual == [
        (1, 2000, 2000, [0]),
        (2, 320, 320, prompt_item_ids),
        (3, *brute_force_contamination(docs[2][1], benchmark)),
    ]


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    suffix = LONG_TEXT[-120:]
    benchmark = [
        (1, None),
        (2, "?!"),
        (3, suffix),
        (3, suffix),
        (10, suffix),
        (None, REPEATED_TEXT[:90]),
        (4, "🎂"),
    ]
    docs_df = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))
    benchmark_df = items(spark, benchmark)
    expected = in_order(
        (doc_id, *brute_force_contamination(text, benchmark, shingle=10))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert values(find_contamination(docs_df, benchmark_df).drop("spans")) == expected
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        docs_df.columns,
        [None, None, 901, 902, 903, 906, 907],
    )


def test_empty_tables(spark):
    assert values(
        find_contamination(make_corpus(spark, [(1, BENCHMARK_ITEM)]), items(spark, []))
    ) == [(1, 11, 0, [], [])]
    assert find_contamination(
        make_corpus(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()


@pytest.mark.parametrize("max_broadcast, is_broadcast", [(3, True), (2, False)])
def test_document_keys_are_broadcast_only_within_threshold(
    spark, configure, max_broadcast, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = with_clashing_columns(
        make_corpus(spark, [(1, "a"), (1, "b"), (None, "a"), (None, None), (2, None)])
    )
    keys_df = docs_df.filter("text = 'a' OR doc_id = 2").select(
        document_key().alias("doc")
    )
    matched_df = keep_documents(docs_df, keys_df, max_broadcast)
    unmatched_df = drop_documents(docs_df, keys_df, max_broadcast)
    assert values(matched_df, "doc_id", "text") == [(None, "a"), (1, "a"), (2, None)]
    assert values(unmatched_df, "doc_id", "text") == [(None, None), (1, "b")]
    assert ("Broadcast" in get_physical_plan(unmatched_df)) == is_broadcast
