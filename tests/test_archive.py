"""Tests for folder layouts, non-local file systems and the archive-to-warehouse job."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit

from ledgerloom.plans.archive import build_from_archive, skipped_files
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.files import NoStatementsFound, UploadFolder
from ledgerloom.sources.folder_layout import FolderLayout, account_id
from tests.builders import (
    at,
    evaluate_expression,
    make_payments,
    statement,
    table,
    values,
    write_files,
)


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount `tmp_path` at a ViewFS URI that resolves only through the Spark session config."""
    name = f"m{uuid.uuid4().hex}"
    spark.conf.set(f"fs.viewfs.mounttable.{name}.link./disk", tmp_path.as_uri())
    yield f"viewfs://{name}/disk"
    spark.conf.unset(f"fs.viewfs.mounttable.{name}.link./disk")


@pytest.mark.parametrize(
    "template, accounts",
    [
        (
            "{account}/**",
            {
                "alice/2025/a.pdf": "alice",
                "7/inbox/a.pdf": "7",
                "न 1\n/a.pdf": "न 1\n",
                "a.pdf": None,
            },
        ),
        (
            "*/{account}",
            {"2025/bob/a.pdf": "bob", "2025/bob/more/a.pdf": None, "bob/a.pdf": None},
        ),
        (
            "**/a.c-{account}/**",
            {"x/a.c-1/a.c-2/a.pdf": "1", "a.c-/a.pdf": None, "abc-1/a.pdf": None},
        ),
        (
            "{account}/{statement}/{account}",
            {"sbi/12/7/a.pdf": "sbi/7", "sbi/new/7/a.pdf": None},
        ),
        ("/**/up (1)/{account}", {"carol/a.pdf": "carol", "a.pdf": None}),
        ("**", {"a.pdf": "0", "x/y/a.pdf": "0"}),
    ],
)
def test_account_is_derived_only_from_layout(spark, template, accounts):
    root = "s3a://bucket/2024/up (1)"
    paths_df = table(spark, "name string", zip(accounts)).withColumn(
        "path", concat(lit(f"{root}/"), "name")
    )
    assert (
        dict(paths_df.select("name", FolderLayout(template).account(root)).collect())
        == accounts
    )


def test_rejects_unknown_template_field():
    with pytest.raises(ValueError, match="{acount}"):
        FolderLayout("{acount}/**")


def test_distinct_names_get_distinct_account_ids(spark):
    ids = evaluate_expression(
        spark,
        account_id(col("text")),
        ["7", "007", " 7", "+7", "alice", "Alice", "9" * 30, None],
    )
    assert (ids["7"], ids[None], len(set(ids.values()))) == (7, None, len(ids))


def test_files_with_same_statement_number_get_distinct_ids(spark, tmp_path):
    write_files(
        tmp_path, dict.fromkeys(["1/10/a.pdf", "1/11/a.pdf", "2/11/a.pdf"], b"%PDF-")
    )
    ids = values(
        UploadFolder(spark, str(tmp_path), layout="{account}/{statement}").listing(),
        "statement_id",
    )
    assert 10 in ids and len(set(ids)) == 3


def test_reads_hidden_and_special_character_files_from_hadoop_file_system(
    spark, tmp_path, mounted
):
    names = [
        "a.pdf",
        "b (1) 100%.PDF",
        "_c 5%41?#.pdf",
        ".d.pdf",
        "_e/f.pdf",
        "[g]*{h,i}\\.pdf",
        "न.pdf",
        "gone.pdf",
    ]
    files = {f"7/{name}": name.encode() for name in names} | {
        "8/empty.pdf": b"",
        "8/large.pdf": b"x" * 99,
    }
    write_files(tmp_path / "uploads", {**files, "8/notes.txt": b"x"})
    folder = UploadFolder(spark, f"{mounted}/uploads", max_bytes=50)
    listing_df = folder.listing()
    Path(tmp_path, "uploads/7/gone.pdf").unlink()
    expected_contents = files | {"7/gone.pdf": None, "8/large.pdf": None}
    expected = [
        (f"{mounted}/uploads/{name}", int(name[0]), content)
        for name, content in sorted(expected_contents.items())
    ]
    assert (
        values(folder.with_content(listing_df), "path", "account_id", "content")
        == expected
    )
    assert values(folder.scan("7/.d.pdf"), "content") == [b".d.pdf"]


def test_builds_warehouse_from_archive_on_mounted_storage(
    spark, rules, tmp_path, mounted, caplog
):
    content = statement("CUB", make_payments(10, 20))
    names = [
        "alice/2025/jan.pdf",
        "bob/2025/jan.pdf",
        "7/inbox/a.pdf",
        "7/resent/_a.pdf",
        "stray.pdf",
    ]
    write_files(
        tmp_path / "uploads", {**dict.fromkeys(names, content), "carol/empty.pdf": b""}
    )
    folder = UploadFolder(spark, f"{mounted}/uploads")
    warehouse = Warehouse(spark, f"{mounted}/dw", namespace="mounted")
    assert values(
        build_from_archive(folder, rules, warehouse, at(1), "7/inbox/a.pdf")
    ) == [("7", 1, 0, 2, 2, 0, 0, 30)]
    assert values(build_from_archive(folder, rules, warehouse, at(2))) == [
        ("7", 2, 0, 4, 2, 0, 0, 30),
        ("alice", 1, 0, 2, 2, 0, 0, 30),
        ("bob", 1, 0, 2, 2, 0, 0, 30),
        ("carol", 1, 1, 0, 0, 0, 0, 0),
    ]
    expected_skipped = [
        (f"{folder.root}/carol/empty.pdf", "empty"),
        (f"{folder.root}/stray.pdf", "misplaced"),
    ]
    assert values(skipped_files(warehouse), "path", "status") == expected_skipped
    assert "status misplaced" in caplog.text and warehouse.rules.last_number() == 1
    assert values(spark.table("mounted.accounts"), "account") == [
        "7",
        "alice",
        "bob",
        "carol",
    ]


def test_rejects_archive_without_statements_before_writing(spark, rules, tmp_path):
    folder = UploadFolder(spark, str(tmp_path / "uploads"))
    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    with pytest.raises(NoStatementsFound):
        build_from_archive(folder, rules, warehouse, at(1))
    with pytest.raises(ValueError, match="lie below it"):
        build_from_archive(folder, rules, warehouse, at(1), "../other/a.pdf")
    assert not list(tmp_path.iterdir())
