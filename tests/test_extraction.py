import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerloom.operators import extraction
from ledgerloom.operators.layouts import (
    IOB,
    KNOWN_BANKS,
    Banks,
    TableAnchor,
    RuledLayout,
    WordLayout,
)
from ledgerloom.plans.reading import StatementReader, store_page_tables
from ledgerloom.schemas import PAGE_TEXT
from ledgerloom.sources.decoding import python_decoder
from ledgerloom.sources.tables import SnapshotTable
from tests.builders import (
    BANK_TITLES,
    StatementEntry,
    make_statement_bytes,
    statement,
    table,
    make_uploads_df,
    values,
    words,
)

LEDGER = [
    StatementEntry(
        date(2024, 12, 20) + timedelta(i),
        ["UPI-CORNER SHOP-77@BANK", "CASH", "POS CRÊPERIE 🎂 नाश्ता"][i % 3],
        f"R{i}",
        Decimal("1234.50") * i * (i % 2),
        Decimal("0.05") * (i % 4 == 0),
        Decimal("1000000.01") + i,
    )
    for i in range(23)
]
MAY_1 = date(2026, 5, 1)


def make_page(bank: str, *cells: tuple[str, float, float]) -> dict:
    return {"text": BANK_TITLES[bank], "words": words(*cells), "tables": []}


def make_table_page(*rows: list | None) -> dict:
    return {"text": BANK_TITLES["PNB"], "words": [], "tables": [list(rows)]}


# Maps each case to its input pages and expected (narration, debit, credit, balance) rows.
CASES = {
    "totals under the footer stay out of the last row": (
        [
            make_page(
                "HDFC",
                *[
                    ("Date", 30, 200),
                    ("01/05/26", 30, 210),
                    ("PAYEE", 70, 210),
                    ("604.67", 500, 210),
                ],
                *[
                    ("SUMMARY", 150, 240),
                    ("Statement", 10, 240),
                    ("1,096.57", 420, 260),
                    ("23.11", 580, 260),
                ],
            )
        ],
        [("PAYEE", 0, Decimal("604.67"), 0)],
    ),
    "wrapped lines add narration and fill only empty amounts": (
        [
            make_page(
                "HDFC",
                *[
                    ("Date", 30, 200),
                    ("STRAY", 70, 205),
                    ("01/05/26", 30, 215),
                    ("100", 420, 215),
                ],
                *[
                    ("MORE", 70, 232),
                    ("7", 420, 232),
                    ("0", 580, 232),
                    ("8", 580, 250),
                    ("9", 580, 267),
                ],
            )
        ],
        [(" MORE", 100, 0, 8)],
    ),
    "bands include their left edge only": (
        [
            make_page(
                "HDFC",
                *[
                    ("Narration", 70, 200),
                    ("x", 27.9, 215),
                    ("01/05/26", 28, 215),
                    ("A", 60, 215),
                    ("B", 279.9, 215),
                ],
                *[
                    ("1", 489.9, 215),
                    ("2", 490, 215),
                    ("3", 699.9, 215),
                    ("4", 700, 215),
                ],
            )
        ],
        [("A B", 1, 2, 3)],
    ),
    "the header extracted first counts, not the topmost": (
        [
            make_page(
                "HDFC",
                ("Date", 30, 300),
                ("Date", 30, 100),
                ("01/05/26", 30, 300),
                ("02/05/26", 30, 320),
            )
        ],
        [("", 0, 0, 0)],
    ),
    "a narration does not continue on the next page": (
        [
            make_page(
                "HDFC", ("Date", 30, 200), ("01/05/26", 30, 215), ("ONE", 70, 215)
            ),
            make_page(
                "HDFC", ("LOST", 70, 220), ("02/05/26", 30, 240), ("TWO", 70, 240)
            ),
        ],
        [("ONE", 0, 0, 0), ("TWO", 0, 0, 0)],
    ),
    "gaps up to the limit chain into one line": (
        [
            make_page(
                "CUB",
                ("01/05/26", 30, 100.3),
                ("B", 110, 112.3),
                ("C", 105, 124.3),
                ("LOST", 110, 136.4),
            )
        ],
        [("B C", 0, 0, 0)],
    ),
    "a page without a header is skipped where there is no second choice": (
        [make_page("IOB", ("Date", 46, 200), ("01-May-26", 46, 240))],
        [],
    ),
    "the first date of a band counts even in brackets": (
        [
            make_page(
                "IOB",
                ("Date(Value", 46, 210),
                ("31-Feb-26 (01-May-26) 02-May-26", 46, 240),
                ("A", 120, 240),
            )
        ],
        [("A", 0, 0, 0)],
    ),
    "a split date is rejoined, and later lines fill only the balance": (
        [
            make_page(
                "SBI",
                ("1 May", 32, 300),
                ("2026", 32, 309),
                ("A", 150, 330),
                ("5", 381, 330),
                ("6", 511, 330),
            )
        ],
        [(" A", 0, 0, 6)],
    ),
    "ragged table rows": (
        [
            make_table_page(
                None,
                ["Txn No.", "01-05-2026", "HEADER", "", "", "", "", ""],
                ["R", "01-05-2026", "SHORT", "", "", "1"],
                [None, " 01-05-2026\n", " A\nB ", None, None, "1", None],
                ["R", "soon", "UNDATED", "", "", "1", "", ""],
                ["R", "2 May 26", None, "", "", "", "₹2", "1,234.50\nDr.", "extra"],
            )
        ],
        [("A B", 1, 0, 0), ("", 0, 2, Decimal("1234.50"))],
    ),
}


@pytest.fixture(scope="module")
def printed(spark):
    """One statement file per bank, each containing the same ledger."""
    return make_uploads_df(
        spark,
        {
            statement_id: statement(bank, LEDGER)
            for statement_id, bank in enumerate(BANK_TITLES)
        },
    )


@pytest.fixture(scope="module")
def case_rows(spark):
    files_df = make_uploads_df(
        spark,
        {
            statement_id: make_statement_bytes(pages)
            for statement_id, (pages, _) in enumerate(CASES.values())
        },
    )
    return StatementReader().parse(files_df).transactions.orderBy("seq").collect()


def assert_matches_ledger(transactions_df):
    expected = sorted(
        (bank, seq, *entry)
        for bank in BANK_TITLES
        for seq, entry in enumerate(LEDGER, start=1)
    )
    assert (
        values(transactions_df, "bank_name", "seq", *StatementEntry._fields) == expected
    )


def test_ledger_round_trips_through_every_layout(printed):
    assert_matches_ledger(StatementReader().parse(printed).transactions)


def test_stored_page_tables_yield_same_ledger_across_page_slices(
    spark, printed, tmp_path, monkeypatch
):
    monkeypatch.setattr(extraction, "PAGES_PER_SLICE", 2)
    store_page_tables(printed, str(tmp_path))
    page_text_df, *other_dfs = (
        SnapshotTable(spark, f"{tmp_path}/{name}").read()
        for name in ("page_text", "page_words", "table_rows")
    )
    assert_matches_ledger(
        extraction.extract_from_pages(extraction.detect_banks(page_text_df), *other_dfs)
    )


@pytest.mark.parametrize("number, case", list(enumerate(CASES)))
def test_edge_case_pages(case_rows, number, case):
    rows = [row for row in case_rows if row.statement_id == number]
    assert [
        (row.narration, row.debit, row.credit, row.balance) for row in rows
    ] == CASES[case][1]
    assert all(row.txn_date == row.value_date >= MAY_1 for row in rows)


def test_bank_signatures_are_matched_in_order_on_first_two_pages(spark):
    pages = [
        (1, 1, 1, "State Bank of India, paid to someone@okhdfc"),
        (2, 1, 1, "the city"),
        (2, 1, 2, "union bank; Dr Amount"),
        (3, 1, 1, None),
        (3, 1, 2, "city union; debit(rs)"),
        (4, 1, 3, "HDFC BANK"),
        (5, 1, 1, "Txn NoX"),
    ]
    page_text_df = table(spark, PAGE_TEXT, pages)
    detected = values(
        extraction.detect_banks(page_text_df), "statement_id", "bank_name"
    )
    assert detected == [
        (1, "HDFC"),
        (2, "CUB"),
        (3, "IOB"),
        (4, "UNKNOWN"),
        (5, "UNKNOWN"),
    ]
    custom_detected_df = extraction.detect_banks(page_text_df, [("SBI", "state bank")])
    assert values(
        custom_detected_df.filter("bank_name != 'UNKNOWN'"), "statement_id", "bank_name"
    ) == [(1, "SBI")]


def test_supports_custom_banks(spark):
    column_bounds = {"date": (0, 80), "debit": (80, 150), "narration": (150, 500)}
    word_layout = WordLayout(column_bounds, TableAnchor("Posted"), line_gap=3)
    ruled_layout = RuledLayout(
        {"date": 1, "narration": 2, "debit": 3}, min_cells=3, header_words=()
    )
    banks = KNOWN_BANKS.with_bank("RIVER", ["River Bank"], word_layout).with_bank(
        "HILL", ["Hill Bank"], ruled_layout
    )
    cells = [
        ("Posted", 10, 20),
        ("01/05/26", 10, 40),
        ("12.50", 90, 41),
        ("TEA STALL", 160, 39),
    ]
    files = {
        1: make_statement_bytes(
            [{"text": "River Bank, not HDFC", "words": words(*cells), "tables": []}]
        ),
        2: make_statement_bytes(
            [{"text": "Hill Bank", "words": [], "tables": [[["01/05/26", "BUS", "3"]]]}]
        ),
    }
    transactions_df = (
        StatementReader(banks=banks).parse(make_uploads_df(spark, files)).transactions
    )
    assert values(transactions_df, "bank_name", "narration", "debit") == [
        ("HILL", "BUS", 3),
        ("RIVER", "TEA STALL", 12.5),
    ]


def test_custom_decoder_is_called_once_per_accepted_file(spark):
    call_count = spark.sparkContext.accumulator(0)

    def decode(content: bytes) -> list[dict]:
        call_count.add(1)
        return json.loads(content.partition(b"\n")[2])["pages"]

    files_df = make_uploads_df(
        spark, {1: statement("IOB", LEDGER), 2: b"%PDF-cut", 3: b"rejected"}
    )
    parsed = StatementReader(python_decoder(decode)).parse(files_df)
    assert parsed.transactions.count() == len(LEDGER)
    assert values(parsed.files, "failure", "bank_name") == [
        (None, "IOB"),
        ("not_pdf", None),
        ("undecodable", None),
    ]
    assert call_count.value == 2


def test_parses_with_only_default_word_layout(spark):
    banks = Banks(signatures=(), layouts={}, default_layout=IOB)
    transactions_df = (
        StatementReader(banks=banks)
        .parse(make_uploads_df(spark, {1: statement("IOB", LEDGER)}))
        .transactions
    )
    assert values(transactions_df, "bank_name", *StatementEntry._fields) == [
        ("UNKNOWN", *entry) for entry in LEDGER
    ]


def test_layout_rejects_unknown_fields():
    with pytest.raises(ValueError, match="can only name"):
        WordLayout({"date": (0, 1), "amount": (1, 2)}, TableAnchor("Date"))
