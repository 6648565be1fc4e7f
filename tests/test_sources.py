import sys
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import substring_index

from ledgerloom.schemas import CATEGORY_RULES
from ledgerloom.session import run_concurrently
from ledgerloom.sources import decoding
from ledgerloom.sources.files import (
    NoStatementsFound,
    UploadFolder,
    validate_statements,
    scan_statements,
)
from ledgerloom.sources.rules import read_rule_file, seed_rules, write_rule_file
from ledgerloom.sources.scratch import materialise, own_scratch, unique_scratch_path
from ledgerloom.sources.tables import SnapshotTable, Table
from tests.builders import make_statement_bytes, table, make_uploads_df, values

PAGE = {
    "text": "नाश्ता",
    "words": [{"text": "a", "x0": 1, "top": 2.5}],
    "tables": [[["x", None], []], [None]],
}
BLANK_PAGE = {"text": None, "words": [], "tables": []}
RULE_HEADER = "priority,category,keyword,requires_credit\n"


def test_table_writes_plain_parquet_and_appends_batches_idempotently(spark, tmp_path):
    parquet_table = Table(spark, str(tmp_path))
    assert not parquet_table.exists()
    parquet_table.append(spark.range(2))
    initial_df = parquet_table.read()
    for batch_df in (spark.range(2, 3), spark.range(9)):
        assert values(parquet_table.append(batch_df, 7), "id") == [2]
    assert (
        parquet_table.has(7),
        parquet_table.has(2),
        parquet_table.last_number(),
    ) == (True, False, 7)
    assert values(spark.read.parquet(str(tmp_path))) == [(0, 1), (1, 1), (2, 7)]
    assert values(initial_df, "id") == [0, 1]


def test_snapshot_can_be_derived_from_previous_snapshot(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    previous_df = snapshot_table.replace(spark.range(3))
    snapshot_table.replace(previous_df.selectExpr("id * 10 AS id"))
    assert values(SnapshotTable(spark, str(tmp_path)).read(), "id") == [0, 10, 20]
    assert values(previous_df, "id") == [0, 1, 2]


@pytest.mark.parametrize(
    "kind, after_the_next", [(Table, [0, 1, 2]), (SnapshotTable, [2])]
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind, after_the_next):
    target_table = kind(spark, str(tmp_path))
    target_table.append(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        target_table.append(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert values(target_table.read(), "id") == [0, 1]
    target_table.append(spark.range(2, 3))
    assert values(target_table.read(), "id") == after_the_next


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), CATEGORY_RULES).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_json_table_is_readable_after_empty_write(spark, tmp_path):
    for batch_df in (spark.range(1), spark.range(0)):
        Table(spark, str(tmp_path), file_format="json").append(batch_df)
    assert values(Table(spark, str(tmp_path), file_format="json").read(), "id") == [0]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert unique_scratch_path(spark, "a").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert unique_scratch_path(spark, "a") != unique_scratch_path(spark, "a")


def test_run_cleans_up_only_its_own_scratch_dir(spark):
    existing_df = materialise(spark.range(3))
    with own_scratch(spark) as scratch_dir:
        run_concurrently(
            spark, lambda: materialise(existing_df), lambda: materialise(existing_df)
        )
        assert len(list(Path(scratch_dir.removeprefix("file:")).iterdir())) == 2
    assert (
        not Path(scratch_dir.removeprefix("file:")).exists()
        and existing_df.count() == 3
    )
    assert scratch_dir not in unique_scratch_path(spark, "a")


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        unique_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "a")


def test_rule_file_round_trip_preserves_rules(spark, tmp_path):
    rules = [
        (1, " A ", ' "x", y\\ ', True),
        (2, "B", "नाश्ता\n#", False),
        (2, None, None, False),
    ]
    rules.append((3, "#C", " ", False))
    write_rule_file(table(spark, CATEGORY_RULES, rules), str(tmp_path / "rules"))
    assert set(values(read_rule_file(spark, str(tmp_path / "rules")))) == set(rules)


def test_hand_edited_rule_file_is_normalised(spark, tmp_path):
    (tmp_path / "rules.csv").write_text(
        RULE_HEADER + '1,Pay,"SAL ", TRUE \n 2 ,"",CRÊPE,yes\n3,C,,\n', "utf-8"
    )
    assert values(read_rule_file(spark, str(tmp_path / "rules.csv"))) == [
        (1, "Pay", "sal ", True),
        (2, None, "crêpe", False),
        (3, "C", None, False),
    ]


@pytest.mark.parametrize(
    "text, complaint",
    [
        (RULE_HEADER + "high,A,a,false\n", "must be an integer"),
        (RULE_HEADER + "1.5,A,a,false\n", "must be an integer"),
        (RULE_HEADER + ",A,a,false\n", "must be an integer"),
        (RULE_HEADER + "1,A,soup, salad,false\n", "Malformed"),
        ("priority,keyword,category,requires_credit\n1,a,A,false\n", "header"),
    ],
)
def test_invalid_rule_file_is_rejected_and_existing_rules_are_preserved(
    spark, tmp_path, rules, text, complaint
):
    rules_table = SnapshotTable(spark, str(tmp_path / "stored"), CATEGORY_RULES)
    rules_table.replace(rules)
    (tmp_path / "rules.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        seed_rules(rules_table, str(tmp_path / "rules.csv"))
    assert values(rules_table.read()) == values(rules)


def test_scan_is_recursive_and_ignores_extension_case(spark, tmp_path):
    for name, size in {
        "7/70/a (1).PDF": 3,
        "7/71/b 100%.Pdf": 30,
        "8/c:1.pdf": 3,
        "8/d.pdf.part": 3,
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    scanned_df = scan_statements(spark, str(tmp_path), max_bytes=10).withColumn(
        "name", substring_index("path", "/", -1)
    )
    assert values(scanned_df, "name", "account_id", "length", "content") == [
        ("a (1).PDF", 7, 3, b"xxx"),
        ("b 100%.Pdf", 7, 30, None),
        ("c:1.pdf", 8, 3, b"xxx"),
    ]
    by_uri_df = scan_statements(
        spark, f"file:{tmp_path}/7/70/a (1).PDF", layout=f"{tmp_path}/{{account}}/**"
    )
    by_name_df = UploadFolder(spark, str(tmp_path)).scan("7/70/a (1).PDF")
    assert (
        values(by_uri_df)
        == values(by_name_df)
        == values(scanned_df.filter("name = 'a (1).PDF'").drop("name"))
    )


def test_scan_includes_hidden_files_and_quarantines_empty_files(spark, tmp_path):
    files = {
        "a.pdf": b"%PDF-",
        "_b.pdf": b"%PDF-",
        ".c.pdf": b"%PDF-",
        ".pdf": b"%PDF-",
        "_d/[e]*.pdf": b"",
    }
    (tmp_path / "uploads/_d").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "uploads" / name).write_bytes(content)
    quarantine = SnapshotTable(spark, str(tmp_path / "quarantine"))
    validated_df = validate_statements(
        scan_statements(spark, str(tmp_path / "uploads")), quarantine
    )
    assert values(validated_df, "path") == [
        f"{tmp_path}/uploads/{name}" for name in sorted(files)
    ]
    assert values(quarantine.read(), "length", "reject_reason") == [(0, "empty")]


@pytest.mark.parametrize("folder", ["", "missing"])
def test_scan_raises_when_no_statements_are_found(spark, tmp_path, folder):
    (tmp_path / "notes.txt").write_text("not a statement")
    with pytest.raises(NoStatementsFound, match="No statement file found"):
        scan_statements(spark, str(tmp_path / folder))


def test_validation_reports_first_matching_reject_reason(spark, tmp_path):
    files = {
        1: {"content": b"%PDF-broken", "path": "A.PdF", "length": 20},
        2: {"content": None, "path": "notes.txt", "length": 21},
        3: {"content": None, "length": 21},
        4: b"",
        5: None,
        6: b"%pdf-1.4",
        7: b"\n%PDF-1.4",
        8: b"%PDF",
    }
    quarantine = SnapshotTable(spark, str(tmp_path))
    validated_df = validate_statements(
        make_uploads_df(spark, files), quarantine, max_bytes=20
    )
    expected_reasons = list(
        enumerate(
            [None, "extension", "too_large", "empty", "empty", *["not_pdf"] * 3],
            start=1,
        )
    )
    assert values(validated_df, "statement_id", "reject_reason") == expected_reasons
    assert (
        values(quarantine.read(), "statement_id", "reject_reason")
        == expected_reasons[1:]
    )


def test_pages_words_and_rows_are_numbered_by_position(spark):
    documents_df = decoding.decode_statements(
        make_uploads_df(
            spark,
            {1: make_statement_bytes([BLANK_PAGE, PAGE]), 2: make_statement_bytes([])},
        )
    )
    assert values(documents_df, "failure") == [None, None]
    assert values(decoding.page_text(documents_df), "page_no", "text") == [
        (1, None),
        (2, "नाश्ता"),
    ]
    assert values(decoding.page_words(documents_df)) == [(1, 1, 2, 1, "a", 1.0, 2.5)]
    rows = values(decoding.table_rows(documents_df), "table_no", "row_no", "cells")
    assert rows == [(1, 1, ["x", None]), (1, 2, []), (2, 1, None)]
    assert values(decoding.page_inventory(documents_df)) == [
        (1, 1, None, 0, 0, False),
        (1, 2, "नाश्ता", 1, 3, False),
    ]


def test_corrupt_file_yields_one_failed_row_and_no_pages(spark):
    valid_content = make_statement_bytes([PAGE])
    # These files are intentionally corrupted for the test.
    corrupt_contents = [
        valid_content[:-3],
        valid_content + b" trailing",
        valid_content + b"]}",
        valid_content + b',{"pages": []}',
        valid_content.replace("न".encode(), b"\xff"),
        valid_content.replace(b'"', b"'"),
        valid_content.replace(b"\n", b""),
        b"%PDF-1.4\n",
        b'%PDF-1.4\n[{"pages": []}]',
        b'%PDF-1.4\n{"pages": 3}',
        b"%PDF-1.4\n{}",
        make_statement_bytes([PAGE, None]),
        make_statement_bytes(
            [{**PAGE, "words": [{"text": "a", "x0": "left", "top": 1}]}]
        ),
        make_statement_bytes([{**PAGE, "words": [{"text": "a", "x0": 1}]}]),
    ]
    files = {
        **dict(enumerate(corrupt_contents)),
        98: valid_content.replace(b"1.7", b"\xe2\xe3") + b"\n",
        99: b"rejected",
    }
    inventory_df = decoding.page_inventory(
        decoding.decode_statements(make_uploads_df(spark, files))
    )
    expected_failures = [
        (statement_id, 0, True) for statement_id in range(len(corrupt_contents))
    ]
    assert values(inventory_df, "statement_id", "page_no", "failed") == [
        *expected_failures,
        (98, 1, False),
    ]


def test_decode_statements_accepts_custom_decoder(spark):
    def decode(content: bytes) -> list[dict]:
        return [{"text": str(1 // int(content[5:])), "words": [], "tables": []}]

    uploads_df = make_uploads_df(spark, {1: b"%PDF-1", 2: b"%PDF-0", 3: None})
    documents_df = decoding.decode_statements(
        uploads_df, decoding.python_decoder(decode)
    )
    assert values(documents_df, "statement_id", "failure") == [
        (1, None),
        (2, "undecodable"),
        (3, "empty"),
    ]
    assert values(decoding.page_text(documents_df), "text") == ["1"]


def test_read_pdf_pages_keeps_only_decoded_schema_fields(monkeypatch):
    # Stub pdfplumber with a synthetic page.
    stub_page = SimpleNamespace(
        extract_text=lambda: PAGE["text"],
        extract_words=lambda: [
            {**word, "x1": 9, "upright": True} for word in PAGE["words"]
        ],
        extract_tables=lambda: PAGE["tables"],
    )
    stub_pdfplumber = SimpleNamespace(
        open=lambda stream: nullcontext(SimpleNamespace(pages=[stub_page]))
    )
    monkeypatch.setitem(sys.modules, "pdfplumber", stub_pdfplumber)
    assert decoding.read_pdf_pages(b"%PDF-1.4") == [PAGE]
