import random
import re
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm.filter_audit import audit_filter_orders, compute_filter_flags
from ledgerloom.llm.term_matrix import TermMatrix
from tests.builders import table, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    in_order,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
DISTINCT_WORDS = [f"w{i}" for i in range(100)]
# Boundary cases on either side of each filter threshold.
BORDERLINE_TEXTS = [
    *(" ".join(DISTINCT_WORDS[:n_words]) for n_words in (49, 50)),
    *(
        " ".join(DISTINCT_WORDS[:n_distinct] + ["w0"] * (100 - n_distinct))
        for n_distinct in (64, 65)
    ),
    *("A" * n_uppercase + "🎂" * (100 - n_uppercase) for n_uppercase in (5, 6)),
    "a\vA\fa\rb\xa0c\x1cd\u2003e  É",
]


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def generate_documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [generate_text(rng.randrange(12), rng.choice([20, 60])) for _ in range(150)]
    mutations = (str.upper, lambda text: f"{text} {text}", lambda text: f"{text} |")
    for mutate in mutations:
        texts = [mutate(text) if rng.random() < 0.3 else text for text in texts]
    rows = [*enumerate(texts + BORDERLINE_TEXTS), *EDGE_CASE_ROWS]
    return [
        (doc_id, text, rng.choice(["web", "web", "books", "", None]))
        for doc_id, text in rows
    ]


def failures(rows: list[tuple]) -> list[set[str]]:
    def nulls_first_key(doc_id: int | None) -> int:
        return -1 if doc_id is None else doc_id

    failed_filters = []
    for doc_id, text, _ in rows:
        text, words = text or "", split_words(text)
        flags = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": any(
                (other_text or "") == text
                and nulls_first_key(other_id) < nulls_first_key(doc_id)
                for other_id, other_text, _ in rows
            ),
        }
        failed_filters.append({name for name in flags if flags[name]})
    return failed_filters


def brute_force_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[col_index] == 1} - {None}
        for col_index in (1, 2)
    )
    flagged_docs = [
        (doc_id, source or "", failed)
        for (doc_id, _, source), failed in zip(rows, failures(rows))
    ]
    expected = []
    for part in {part for _, part, _ in flagged_docs}:
        docs, steps, shapley = (
            [
                (doc_id, failed)
                for doc_id, source, failed in flagged_docs
                if source == part
            ],
            [],
            Counter(),
        )
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                shapley[name] += len(removed_ids)
                n_redundant = sum(name in failed for _, failed in docs) - len(
                    removed_ids
                )
                n_exclusive = sum(failed == {name} for _, failed in docs)
                removed_per_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        name,
                        (
                            part,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed_ids),
                            n_redundant,
                            n_exclusive,
                            *removed_per_label,
                        ),
                    )
                )
        expected += [(*row, shapley[name]) for name, row in steps]
    return sorted(expected)


def make_corpus_with_source(spark, rows):
    return make_corpus(spark, rows).withColumnRenamed("lang", "source")


def test_audit_matches_brute_force_for_every_filter_order(spark):
    rows = generate_documents(1)
    rng = random.Random(2)
    doc_ids = [*rng.choices(range(160), k=150), 907, None, 5000]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 0, 1, None]))
        for doc_id in doc_ids
    ]
    extra_cols = {
        name: lit("extra") for name in ("part", "A", "mask", "n_words", "shard")
    }
    flags_df = compute_filter_flags(
        with_clashing_columns(make_corpus_with_source(spark, rows)).withColumns(
            extra_cols
        )
    )
    audit_df = audit_filter_orders(
        flags_df,
        with_clashing_columns(table(spark, LABELS_SCHEMA, labels)).withColumns(
            extra_cols
        ),
    )
    assert values(audit_df) == brute_force_audit(rows, labels)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(audit_df))
    assert len({frozenset(failed) for failed in failures(rows)}) > 20


def test_shards_store_all_term_counts_with_shared_dictionary(spark):
    rows = [row[:2] for row in generate_documents(3)]
    matrix = TermMatrix.of(make_corpus(spark, rows).drop("lang"), shard_bytes=5000)
    dictionary = values(matrix.dictionary, "term", "word")
    assert dictionary == list(
        enumerate(sorted({word for _, text in rows for word in split_words(text)}))
    )
    decoded, shards = [], matrix.shards().collect()
    for shard in shards:
        for row_label, (start, end) in zip(
            shard.rows, pairwise(shard.indptr), strict=True
        ):
            words = [dictionary[term_id][1] for term_id in shard.indices[start:end]]
            decoded.append((row_label.doc_id, list(zip(words, shard.data[start:end]))))
    assert len(shards) > 10
    assert in_order(decoded) == in_order(
        (doc_id, sorted(Counter(split_words(text)).items())) for doc_id, text in rows
    )


def test_texts_without_words_have_zero_row_totals(spark):
    totals_df = TermMatrix.of(
        make_corpus(spark, [(1, None), (2, " \n")]).drop("lang")
    ).row_totals()
    assert values(totals_df) == [(1, 0, 0), (2, 0, 0)]


def test_audit_supports_custom_boolean_columns(spark):
    rows = [(1, "", True, True), (2, "", True, None), (3, "", False, False)]
    flags_df = table(spark, "doc_id long, part string, x boolean, y boolean", rows)
    audit_df = audit_filter_orders(
        flags_df, table(spark, LABELS_SCHEMA, []), ["x", "y"]
    )
    actual = values(audit_df, "filter_order", "step", "kept", "removed", "shapley")
    assert actual == [
        ("xy", 1, 1, 2, 3),
        ("xy", 2, 1, 0, 1),
        ("yx", 1, 2, 1, 1),
        ("yx", 2, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filter_orders(flags_df, table(spark, LABELS_SCHEMA, []), ["x"] * 8)


def test_empty_corpus_returns_empty_audit(spark):
    assert (
        audit_filter_orders(
            compute_filter_flags(make_corpus_with_source(spark, [])),
            table(spark, LABELS_SCHEMA, [(1, 1, 1)]),
        ).count()
        == 0
    )
