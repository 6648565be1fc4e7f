import random
import re
import time

import pytest
import xxhash
from pyspark.sql.functions import col, expr, lit

from ledgerloom.llm.fingerprints import (
    NUM_SUBTABLES,
    SUBTABLE_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.builders import evaluate_expression, table, values
from tests.llm.corpora import LONG_TEXT, get_physical_plan, with_clashing_columns


def make_versions_df(spark, rows):
    return with_clashing_columns(
        table(spark, "doc_id long, text string, new string", rows)
    )


def make_paragraphs(*numbers: int) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def brute_force_diff(old: str | None, new: str | None) -> tuple:
    def hash_lines(text):
        lines = set((text or "").split("\n")) - {""}
        return {
            int.from_bytes(xxhash.xxh64_digest(line.encode(), seed=42), signed=True)
            for line in lines
        }

    old, new = hash_lines(old), hash_lines(new)
    jaccard_similarity = len(old & new) / len(old | new) if old | new else 1
    return True, sorted(old - new), sorted(new - old), pytest.approx(jaccard_similarity)


def test_peeling_recovers_full_diff_by_retrying_with_larger_tables(spark):
    rng = random.Random(8)
    sizes = [*range(40), 100, 600]
    rows = [
        (
            size,
            *(make_paragraphs(*rng.choices(range(2 * size + 1), k=size)) for _ in "ab"),
        )
        for size in sizes
    ]
    actual = values(
        compare_versions(make_versions_df(spark, rows), ["new"]),
        "doc_id",
        "new_difference",
    )
    assert [diff[:4] for _, diff in actual] == [
        brute_force_diff(old, new) for _, old, new in rows
    ]
    assert (
        actual[1][1].n_cells
        == NUM_SUBTABLES * SUBTABLE_WIDTH
        < actual[-2][1].n_cells
        < actual[-1][1].n_cells
    )


def test_large_diff_does_not_take_quadratic_time(spark):
    old = make_paragraphs(*range(60_000))
    new = make_paragraphs(*range(30_000, 90_000))
    start_time = time.perf_counter()
    (diff,) = values(
        compare_versions(make_versions_df(spark, [(1, old, new)]), ["new"]),
        "new_difference",
    )
    assert time.perf_counter() - start_time < 45
    assert diff[:4] == brute_force_diff(old, new)


def test_handles_edge_case_rows(spark):
    edited_text = LONG_TEXT[:-1] + "\n🎂"
    rows = [
        (None, None, ""),
        (1, "a", None),
        (2, "\n\n", "a\na"),
        *[(3, LONG_TEXT, edited_text)] * 2,
    ]
    actual = values(
        compare_versions(make_versions_df(spark, rows), ["new"]),
        "doc_id",
        "new_difference",
    )
    expected = [(doc_id, brute_force_diff(old, new)) for doc_id, old, new in rows]
    assert [(doc_id, diff[:4]) for doc_id, diff in actual] == expected
    assert actual[-1][1].n_cells == NUM_SUBTABLES * SUBTABLE_WIDTH


def test_sentence_boundary_diffs_within_paragraph(spark):
    df = make_versions_df(spark, [(1, "One. Two! Three?", "One. Two! Four.")])
    sentence_boundary = r"\n|(?<=[.!?]) "
    assert values(compare_versions(df, ["new"]), "new_difference.likeness") == [0]
    result_df = compare_versions(df, ["new"], boundary=sentence_boundary)
    assert values(result_df, "new_difference")[0][:4] == brute_force_diff(
        "One.\nTwo!\nThree?", "One.\nTwo!\nFour."
    )
    assert values(result_df.select("fingerprint")) == values(
        df.select(fingerprint("text", sentence_boundary))
    )


def test_fingerprint_has_bounded_size_and_ignores_order(spark):
    fingerprints = evaluate_expression(
        spark, fingerprint(), ["a\nb", "b\n\na\nb", "a\nc", LONG_TEXT, "", None]
    )
    assert fingerprints["a\nb"] == fingerprints["b\n\na\nb"] != fingerprints["a\nc"]
    assert (
        len(fingerprints[LONG_TEXT].split()),
        fingerprints[""],
        fingerprints[None],
    ) == (NUM_SUBTABLES * SUBTABLE_WIDTH, "", "")


def test_compares_stored_fingerprints_without_source_text(spark):
    original_text = make_paragraphs(*range(500))
    rows = [
        (1, original_text, make_paragraphs(*range(3, 504))),
        (2, original_text, "other"),
        (3, "", ""),
    ]
    stored_df = make_versions_df(spark, rows).select(
        "doc_id", fingerprint("text").alias("old"), fingerprint("new").alias("new")
    )
    small_diff, large_diff, empty_diff = (
        row[1]
        for row in values(
            stored_df.select("doc_id", compare_fingerprints("old", "new"))
        )
    )
    assert (small_diff[:4], empty_diff[:4]) == (
        brute_force_diff(*rows[0][1:]),
        brute_force_diff("", ""),
    )
    assert (large_diff.complete, large_diff.likeness) == (False, None)


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    clashing_cols = ("Fingerprint", "new_difference", "kept", "versions")
    df = make_versions_df(spark, [(1, "a\nb", "a")]).withColumns(
        {name: lit("extra") for name in clashing_cols}
    )
    result_df = compare_versions(df, ["new"], keep=("doc_id", *clashing_cols))
    assert result_df.columns == [
        "doc_id",
        "kept",
        "versions",
        "fingerprint",
        "new_fingerprint",
        "new_difference",
    ]
    assert values(result_df, "kept", "versions", "new_difference.likeness") == [
        ("extra", "extra", 0.5)
    ]


def test_comparison_plan_has_no_python_udf_or_shuffle(spark):
    df = spark.range(0).select(
        col("id").alias("doc_id"), expr("string(id) AS text"), lit("a").alias("new")
    )
    result_df = compare_versions(df, ["new"])
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    assert result_df.isEmpty()
