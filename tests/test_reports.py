import json
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.operators import ledger, summaries
from ledgerloom.plans.report import (
    REPORT_TABLES,
    analyse_statements,
    profile_statements,
    publish_reports,
    report_table,
)
from ledgerloom.sources.scratch import checkpoint
from tests.builders import (
    make_debits,
    make_statement_bytes,
    make_parsed_df,
    make_payments,
    statement,
    make_uploads_df,
    values,
)

AMOUNTS_WITH_OUTLIER = (50, 60, 55, 45, 50, 52, 48, 5000)


def test_removes_duplicates_within_statement(spark):
    prefix = "🎂" * 30
    rows = [
        {"narration": prefix + " first"},
        {"narration": prefix + " second", "ref_no": "other", "balance": 9},
        {"narration": prefix[1:] + "x"},
        {"narration": prefix, "debit": 1},
        {"narration": prefix, "statement_id": 2},
        {"narration": "undated", "txn_date": None},
    ]
    assert values(
        ledger.deduplicate_statement_rows(make_parsed_df(spark, rows)), "seq"
    ) == [1, 3, 4, 5]


def test_positions_are_ordered_by_date_then_seq_across_slices(
    spark, rulebook, monkeypatch
):
    monkeypatch.setattr(ledger, "ROWS_PER_SLICE", 2)
    parsed_df = make_parsed_df(
        spark, [{"txn_date": date(2025, 1, day)} for day in (3, 1, 3, 2, 1, 3)]
    )
    numbered_df = ledger.numbered_ledger(parsed_df, rulebook)
    assert values(numbered_df, "position", "seq") == list(
        enumerate([2, 5, 4, 1, 3, 6], start=1)
    )


def test_finds_balance_mismatches_across_slices(spark, monkeypatch):
    monkeypatch.setattr(ledger, "ROWS_PER_SLICE", 2)
    rows = [
        {"balance": 100},
        {"debit": 130, "balance": 30},
        {"txn_date": None},
        {"credit": 5, "balance": 35},
    ]
    assert values(ledger.find_balance_mismatches(make_parsed_df(spark, rows))) == [
        (1, 2, 1, 30, -30, 60)
    ]


def test_ties_are_broken_by_ledger_order(spark, rulebook):
    rows = [
        {"narration": "POS APOLLO", "debit": 5},
        {"narration": "POS UBER", "debit": 5, "txn_date": date(2025, 1, 1)},
        {"narration": "POS ZOMATO", "debit": 5, "credit": 9},
    ]
    ledger_df = ledger.build_ledger(make_parsed_df(spark, rows), rulebook)
    assert values(summaries.top_merchants(ledger_df, limit=2), "rank", "merchant") == [
        (1, "Uber"),
        (2, "Apollo"),
    ]
    ranked_categories = values(
        summaries.category_summary(ledger_df), "rank", "category", "spend"
    )
    assert ranked_categories == [
        (1, "Transport", 5),
        (2, "Health", 5),
        (3, "Food & Dining", 5),
    ]
    assert values(summaries.headlines(ledger_df), "top_category", "net_cash_flow") == [
        ("Transport", -6)
    ]


def test_anomaly_reason_rounds_amounts_half_to_even(spark, rulebook):
    rows = [
        *make_debits(*["1300.50"] * 7),
        {"narration": "POS APOLLO", "debit": "10404.50"},
    ]
    anomalies_df = summaries.ranked_anomalies(
        ledger.build_ledger(make_parsed_df(spark, rows), rulebook)
    )
    assert values(anomalies_df, "reason") == [
        "Apollo — Rs. 10,404 on 05 Mar 2025. This is 4.3x your average spend of Rs. 2,438. Category: Health."
    ]


def test_tied_anomalies_are_ranked_in_ledger_order_across_slices(
    spark, rulebook, monkeypatch
):
    monkeypatch.setattr(ledger, "ROWS_PER_SLICE", 3)
    outliers = [
        *make_debits(900, 900, "900.01", 900, 950),
        {"debit": 900, "txn_date": date(2025, 1, 1)},
    ]
    ledger_df = checkpoint(
        ledger.build_ledger(
            make_parsed_df(spark, [*outliers, *make_debits(*[1] * 40)]), rulebook
        )
    )
    assert values(summaries.ranked_anomalies(ledger_df), "rank", "seq") == list(
        enumerate([5, 3, 6, 1, 2, 4], start=1)
    )


def test_profile_without_debits_has_empty_lists(spark, rulebook):
    profile = summaries.statement_profiles(
        ledger.build_ledger(make_parsed_df(spark, [{"credit": 5}]), rulebook)
    ).first()
    assert (profile.monthly, profile.top_merchants, profile.anomalies) == (
        [("Mar 2025", 5, 0, 5)],
        [],
        [],
    )


@pytest.fixture(scope="module")
def reports(spark, rules, tmp_path_factory):
    """Run the report job twice, the second time with more files, and return its output directory."""
    output_dir = tmp_path_factory.mktemp("reports")
    valid_content = statement("SBI", make_payments(*AMOUNTS_WITH_OUTLIER))
    uploads_df = make_uploads_df(
        spark,
        {
            1: valid_content,
            2: valid_content,
            3: valid_content[:-9],
            4: make_statement_bytes([]),
            5: b"a photo",
        },
    )
    for input_df in (uploads_df.filter("statement_id = 1"), uploads_df):
        analyse_statements(
            input_df, str(output_dir), rules, file_format="csv", namespace="rerun"
        )
    return output_dir


def test_invalid_files_are_quarantined_without_affecting_valid_files(spark, reports):
    outcomes_df = report_table(spark, str(reports), "outcomes").read()
    assert values(
        outcomes_df, "statement_id", "status", "bank_name", "total_spend", "anomalies"
    ) == [
        (1, "ok", "SBI", 5360, 1),
        (2, "ok", "SBI", 5360, 1),
        (3, "undecodable", None, None, None),
        (4, "no_transactions", "UNKNOWN", None, None),
        (5, "not_pdf", None, None, None),
    ]
    assert values(
        report_table(spark, str(reports), "quarantine").read(), "statement_id"
    ) == [3, 4, 5]


def test_rerun_overwrites_all_report_tables(spark, reports):
    tables = {
        name: report_table(spark, str(reports), name, "csv").read()
        for name in REPORT_TABLES
    }
    assert {name: df.count() for name, df in tables.items()} == {
        **dict.fromkeys(tables, 2),
        "transactions": 16,
    }
    assert values(tables["anomalies"], "debit", "mean_debit") == [(5000, 670)] * 2


def test_new_session_reads_latest_run_from_catalog_without_duplicates(spark, reports):
    session = spark.newSession()
    published_tables = publish_reports(session, str(reports), "attached", "csv")
    assert len(published_tables) == 9
    for namespace in ("rerun", "attached"):
        assert values(
            session.sql(f"SELECT count(*), sum(debit) FROM {namespace}.transactions")
        ) == [(16, 2 * 5360)]
        assert values(
            session.table(f"{namespace}.headlines"), "statement_id", "total_spend"
        ) == [(1, 5360), (2, 5360)]


def test_each_valid_statement_has_one_json_headline(reports):
    text = "".join(
        file.read_text("utf-8") for file in reports.glob("headlines/state-*2/*.json")
    )
    headlines = [json.loads(line, parse_float=Decimal) for line in text.splitlines()]
    assert sorted(
        (headline["statement_id"], headline["net_cash_flow"]) for headline in headlines
    ) == [(1, -5360), (2, -5360)]
    assert (
        r"₹\-5360\.00" in headlines[0]["message"]
        and r"2025\-03\-08" in headlines[0]["message"]
    )


def test_profiling_needs_no_warehouse_and_is_idempotent(spark, rules, tmp_path):
    uploads_df = make_uploads_df(
        spark,
        {1: statement("IOB", make_payments(*AMOUNTS_WITH_OUTLIER)), 2: b"a photo"},
    )
    for _ in range(2):
        valid, invalid = (
            profile_statements(uploads_df, str(tmp_path), rules)
            .orderBy("statement_id")
            .collect()
        )
    assert (valid.bank_name, valid.total_debit, valid.top_merchants) == (
        "IOB",
        5360,
        [("Swiggy", 5360)],
    )
    assert [anomaly.debit for anomaly in valid.anomalies] == [5000]
    assert (invalid.status, invalid.transactions, invalid.anomalies) == (
        "not_pdf",
        None,
        None,
    )
    assert values(
        report_table(spark, str(tmp_path), "profiles").read(),
        "statement_id",
        "transactions",
    ) == [(1, 8)]
    assert values(
        report_table(spark, str(tmp_path), "unprofiled").read(), "status"
    ) == ["not_pdf"]
    assert values(spark.newSession().table("reports.profiles"), "top_merchants") == [
        [("Swiggy", 5360)]
    ]
