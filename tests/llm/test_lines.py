import random
import re
from collections import defaultdict

import pytest

from ledgerloom.llm.lines import (
    drop_duplicate_lines,
    build_keep_bitmaps,
    build_line_dedup_report,
)
from tests.builders import values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    in_order,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

FOOTER = "All pages of this site end with the same footer."


def brute_force_line_dedup(docs):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in docs:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize("lanes", [150, 7, 1])
def test_line_dedup_matches_brute_force_for_any_partition_count(
    spark, configure, lanes
):
    configure({"spark.sql.shuffle.partitions": str(lanes)})
    rng = random.Random(3)
    variants = [
        FOOTER,
        FOOTER.upper(),
        f"\t{FOOTER} \r",
        f"\xa0{FOOTER}",
        "É" * 40,
        "é" * 40,
        "🎂" * 39,
        "",
    ]
    lines = variants * 8 + [generate_text(seed, 12) for seed in range(150)]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.choice([1, 4, 9]))))
        for doc_id in range(-20, 100)
    ]
    docs += [
        (doc_id, "\n".join(rng.choices(lines, k=num_lines)))
        for doc_id, num_lines in ((-30, 64), (-31, 65), (-32, 200))
    ]
    assert values(build_line_dedup_report(make_corpus(spark, docs))) == in_order(
        brute_force_line_dedup(docs)
    )


def test_bitmaps_omit_documents_and_blocks_without_dropped_lines(spark):
    long_text = "\n".join(
        FOOTER if line_index in (130, 191) else "short" for line_index in range(200)
    )
    bitmaps = build_keep_bitmaps(
        make_corpus(spark, [(1, long_text), (2, FOOTER), (3, "short")]), min_documents=2
    )
    assert [(row.doc.doc_id, row.keep) for row in bitmaps.collect()] == [
        (1, {2: 2**63 - 1 - 2**2})
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    below_threshold_rows = [
        (None, FOOTER),
        (1, FOOTER),
        (1, FOOTER),
        (2, f"{FOOTER}\n{FOOTER}"),
        (3, FOOTER),
    ]
    assert (
        values(
            build_line_dedup_report(make_corpus(spark, below_threshold_rows)),
            "n_dropped",
        )
        == [0] * 5
    )
    at_threshold_report = build_line_dedup_report(
        make_corpus(spark, [*below_threshold_rows, *[(4, f"{FOOTER}\n{FOOTER}")] * 2])
    )
    assert values(at_threshold_report, "doc_id", "n_dropped") == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 0),
        (4, 0),
    ]


def test_handles_edge_case_rows_and_preserves_columns(spark):
    last_line = LONG_TEXT.rpartition("\n")[2]
    docs = with_clashing_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, (1000, last_line)])
    )
    deduped_df = drop_duplicate_lines(docs, min_documents=2)
    expected = [
        (doc_id, text.rpartition("\n")[0] if doc_id == 905 else text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert (deduped_df.columns, values(deduped_df, "doc_id", "text")) == (
        docs.columns,
        in_order([*expected, (1000, last_line)]),
    )
    assert values(build_line_dedup_report(docs).where("doc_id IN (901, 902)")) == [
        (901, 1, 0, ""),
        (902, 1, 0, ""),
    ]


def test_plan_uses_range_partitioning_without_python_udfs(spark):
    report = build_line_dedup_report(make_corpus(spark, [(1, FOOTER)]))
    assert "rangepartitioning" in get_physical_plan(report) and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(report)
    )


def test_handles_empty_input(spark):
    assert build_line_dedup_report(make_corpus(spark, [])).isEmpty()
