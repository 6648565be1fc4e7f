from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.cli import main
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.streaming.uploads import streamed_report_table
from tests.builders import make_payments, statement, values
from tests.stopping import fail_before_write

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def uploads(tmp_path) -> str:
    folder = tmp_path / "uploads" / "42"
    folder.mkdir(parents=True)
    (folder / "March (1).PDF").write_bytes(
        statement("CUB", make_payments(10, 20, payee="GYM"))
    )
    (folder / "photo.pdf").write_bytes(b"a photo")
    return str(folder.parent)


@pytest.fixture
def rule_file(tmp_path) -> str:
    (tmp_path / "rules.csv").write_text(
        "priority,category,keyword,requires_credit\r\n1,Sport,gym,\r\n", "utf-8-sig"
    )
    return str(tmp_path / "rules.csv")


def test_watch_reports_drains_folder_and_recovers_from_failure(
    spark, uploads, rule_file, tmp_path
):
    argv = [
        "watch-reports",
        uploads,
        str(tmp_path / "reports"),
        "--rules",
        rule_file,
        "--drain",
    ]
    assert main(argv) == 0
    Path(uploads, "42", "_late.pdf").touch()
    with fail_before_write("monthly"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        main(argv)
    assert main(argv) == main(argv) == 0
    outcomes_df = streamed_report_table(
        spark, str(tmp_path / "reports"), "outcomes"
    ).read()
    assert values(outcomes_df, "status", "total_spend") == [
        ("empty", None),
        ("not_pdf", None),
        ("ok", 30),
    ]
    assert values(outcomes_df, "account_id") == [42] * 3


def test_refresh_ingests_numbered_folders_and_overwritten_files(
    spark, rule_file, tmp_path
):
    def upload(name: str, amount: int) -> None:
        (tmp_path / "uploads" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "uploads" / name).write_bytes(
            statement("CUB", make_payments(amount))
        )

    warehouse_path = str(tmp_path / "warehouse")
    assert main(["seed", rule_file, warehouse_path]) == 0
    for batch in (
        {"7/2025/jan.pdf": 1},
        {"7/2025/feb.pdf": 2, "8/2025/jan.pdf": 2, "7/2025/jan.pdf": 3},
    ):
        for name, amount in batch.items():
            upload(name, amount)
        assert main(["refresh", str(tmp_path / "uploads"), warehouse_path]) == 0
    fact_df = Warehouse(spark, warehouse_path).fact.read()
    assert values(fact_df, "account_id", "debit_amount") == [
        (7, 1),
        (7, 2),
        (7, 3),
        (8, 2),
    ]


def test_seed_load_build_and_query_end_to_end(uploads, rule_file, tmp_path, capsys):
    warehouse_path = str(tmp_path / "warehouse")
    for command in (
        ["seed", rule_file],
        ["load", uploads],
        ["build", "--at", "2025-04-01"],
    ):
        assert main([*command, warehouse_path]) == 0
    assert main(["test", warehouse_path]) == 1
    capsys.readouterr()
    assert (
        main(
            [
                "ask",
                warehouse_path,
                "SELECT concat(category, '=', total_amount) FROM agg_category_spend",
            ]
        )
        == 0
    )
    assert "Sport=30.00" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("load", "No statement file found"),
        ("seed", "does not exist"),
        ("ask", "No table has been written"),
    ],
)
def test_missing_input_reports_error(tmp_path, capsys, command, complaint):
    assert main([command, str(tmp_path / "missing"), str(tmp_path / "output")]) == 2
    assert complaint in capsys.readouterr().err


def test_build_requires_rules(tmp_path, capsys):
    assert main(["build", str(tmp_path)]) == 2
    assert "no category rules" in capsys.readouterr().err


def test_run_reports_error_when_lock_is_held(spark, tmp_path, capsys):
    with Warehouse(spark, str(tmp_path)).lock.held():
        assert main(["run", str(tmp_path)]) == 3
    assert "Another run is active" in capsys.readouterr().err


def test_announced_files_are_ingested_without_folder_scan(spark, uploads, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    assert main(["announce", uploads, warehouse_path, "42/March (1).PDF"]) == 0
    assert (
        main(["watch-landing", uploads, warehouse_path, "--drain", "--sweep", "inf"])
        == 0
    )
    assert values(
        Warehouse(spark, warehouse_path).arrival_log.read(), "file_name", "rows_landed"
    ) == [("March (1).PDF", 2)]
