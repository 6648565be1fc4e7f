"""Check query results and schemas against hand-computed values. Each input covers a tie, a null or a boundary."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from hashlib import md5

import pytest
from pyspark.sql.types import StructType

from ledgerloom.queries import (
    extraction,
    history,
    insights,
    quality,
    reports,
    warehouse,
)
from tests.builders import at, table, transactions, values, words
from tests.odd_tables import write_tables

MONEY, TOTAL = "decimal(18,2)", "decimal(28,2)"
FOOD = "Food & Dining"
OTHER = "Other Expense"
INCOME = "Other Income"
NOV = date(2024, 11, 1)
DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
JUN = date(2025, 6, 1)
JUL = date(2025, 7, 1)
SATURDAY = date(2024, 11, 30)
NEW_YEARS_EVE = date(2024, 12, 31)
MONDAY = date(2025, 6, 30)
EARLY = at(31, month=12).replace(year=2024)
LATE = at(3, month=7)


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def load(
    statement_id: int,
    account_id: int,
    loaded_at,
    *rows: tuple,
    bank_name: str | None = "HDFC",
) -> list[dict]:
    records = (
        dict(zip(("txn_date", "narration", "debit", "credit", "balance"), row))
        for row in rows
    )
    metadata = {
        "statement_id": statement_id,
        "account_id": account_id,
        "_loaded_at": loaded_at,
        "bank_name": bank_name,
    }
    return transactions(records, **metadata)


# Account 1 pays for tea in three consecutive months, and twice on one day. Tea is categorised as food until the rules
# are revised. Account 2 has one large payment, and one of its rows is misfiled under account 3.
TEA = [(SATURDAY, "POS TEA", 5, 0, 95), (NEW_YEARS_EVE, "POS TEA", 5, 0, 90)]
CAB = (JUL, "POS CAB", 100, 0, 50)
LANDED_ROWS = [
    *load(1, 1, EARLY, *TEA),
    *load(1, 1, LATE, *TEA),
    *load(
        2,
        1,
        LATE,
        (JAN, "POS TEA", 5, 0, 85),
        (JAN, "POS TEA", 5, 0, 80),
        (JAN, "POS TEA", 0, 7, None),
    ),
    *load(
        3,
        2,
        LATE,
        *((MONDAY, name, 1, 0, None) for name in ("POS TEA", "b", "a", "", None)),
        bank_name=None,
    ),
    *load(
        4,
        2,
        LATE,
        (JUL, "POS TEA", 1, 0, 0),
        CAB,
        (date(2025, 7, 4), "POS CAB", 0, 3, None),
    ),
    *load(5, 3, LATE, CAB),
]
SATURDAY_TEA, EVE_TEA = (
    key(f"1|{day}|POS TEA|5.00|0.00") for day in (SATURDAY, NEW_YEARS_EVE)
)

PARSED_ROWS = [
    *transactions(
        [
            {"narration": "upi-a-b", "debit": 1},
            {"debit": 2, "credit": 4},
            {},
            {"txn_date": None},
        ]
    ),
    *transactions([{"narration": "upi-a-b", "debit": 1}], statement_id=2),
    *transactions([{"narration": "Refund", "credit": 3}] * 2, statement_id=3),
]
PAGES = {
    (1, 1): (
        "HDFC",
        [
            ("Date", 30, 200),
            ("1/3/25", 28, 215),
            ("A B", 60, 215),
            ("x", 700, 215),
            ("DrCount", 70, 250),
        ],
    ),
    (1, 2): (None, [("2/3/25", 30, 216), ("7", 405, 216)]),
    (2, 1): ("City Union Bank", [("stray", 200, 20)]),
    (3, 1): (None, []),
}
FILES = [
    (1, at(2), b"same"),
    (2, at(1), b"same"),
    (3, at(1), b"same"),
    (4, at(1), b""),
    (5, at(1), b""),
]

TABLES = {
    "raw_transactions": LANDED_ROWS,
    "parsed_transactions": PARSED_ROWS,
    "category_rules": [(1, FOOD, "tea", False)],
    "revised_rules": [(1, "Health", "tea", False)],
    "page_text": [
        (statement_id, 1, page_no, text)
        for (statement_id, page_no), (text, _) in PAGES.items()
    ],
    "page_words": [
        (statement_id, 1, page_no, word_no, *word.values())
        for (statement_id, page_no), (_, cells) in PAGES.items()
        for word_no, word in enumerate(words(*cells), 1)
    ],
    "statement_files": [
        (statement_id, 1, "a.pdf", uploaded_at, len(content), content)
        for statement_id, uploaded_at, content in FILES
    ],
}

EXPECTED = {
    insights.daily_balances: (
        f"account_id long, date_key date, closing_balance {MONEY}, txn_count long, net_flow {TOTAL}",
        [
            (1, SATURDAY, 95, 1, -5),
            *((1, date(2024, 12, day), 95, 0, 0) for day in range(1, 31)),
            *[
                (1, NEW_YEARS_EVE, 90, 1, -5),
                (1, JAN, 80, 3, -3),
                (2, MONDAY, None, 5, -5),
                (2, JUL, 50, 2, -101),
            ],
            *[
                (2, date(2025, 7, 2), 50, 0, 0),
                (2, date(2025, 7, 3), 50, 0, 0),
                (2, date(2025, 7, 4), 50, 1, 3),
            ],
            (3, JUL, 50, 1, -100),
        ],
    ),
    insights.double_payments: (
        f"account_id long, txn_date date, merchant string, debit_amount {MONEY}, payments long, excess_amount {TOTAL}",
        [(1, JAN, "Tea", 5, 2, 5)],
    ),
    insights.recurring_payments: (
        f"account_id long, merchant string, debit_amount {MONEY}, first_month date, last_month date, months int,"
        " payments long",
        [(1, "Tea", 5, NOV, JAN, 3, 4)],
    ),
    insights.spend_rollup: (
        f"quarter_label string, category string, day_type string, spend {TOTAL}, payments long, accounts long",
        [
            *[
                (None, None, None, 226, 12, 3),
                (None, None, "weekday", 221, 11, 3),
                (None, None, "weekend", 5, 1, 1),
            ],
            *[
                (None, FOOD, None, 22, 6, 2),
                (None, FOOD, "weekday", 17, 5, 2),
                (None, FOOD, "weekend", 5, 1, 1),
            ],
            *(("2024-Q4", category, None, 10, 2, 1) for category in (None, FOOD)),
            *(
                ("2024-Q4", category, day_type, 5, 1, 1)
                for category in (None, FOOD)
                for day_type in ("weekday", "weekend")
            ),
            *(
                (quarter, category, day_type, *metrics)
                for day_type in (None, "weekday")
                for quarter, category, *metrics in [
                    *[
                        (None, OTHER, 204, 6, 2),
                        ("2025-Q1", None, 10, 2, 1),
                        ("2025-Q1", FOOD, 10, 2, 1),
                    ],
                    *[
                        ("2025-Q2", None, 5, 5, 1),
                        ("2025-Q2", FOOD, 1, 1, 1),
                        ("2025-Q2", OTHER, 4, 4, 1),
                    ],
                    *[
                        ("2025-Q3", None, 201, 3, 2),
                        ("2025-Q3", FOOD, 1, 1, 1),
                        ("2025-Q3", OTHER, 200, 2, 2),
                    ],
                ]
            ),
        ],
    ),
    insights.dashboard_scorecards: (
        f"scope string, account_id long, bank_name string, income {TOTAL}, expense {TOTAL}, net {TOTAL},"
        " txn_count long, anomalies long",
        [
            ("account", 1, None, 7, 20, -13, 5, 0),
            ("account", 2, None, 3, 106, -103, 8, 1),
            ("account", 3, None, 0, 100, -100, 1, 0),
            ("bank", None, "HDFC", 10, 221, -211, 9, 1),
            ("bank", None, "UNKNOWN", 0, 5, -5, 5, 0),
            ("all", None, None, 10, 226, -216, 14, 1),
        ],
    ),
    history.spend_by_historic_category: (
        f"month date, category_then string, category_now string, spend {TOTAL}, payments long",
        [
            *[
                (NOV, FOOD, "Health", 5, 1),
                (DEC, FOOD, "Health", 5, 1),
                (JAN, FOOD, "Health", 10, 2),
            ],
            *[(JUN, FOOD, "Health", 1, 1), (JUN, OTHER, OTHER, 3, 3)],
            *[(JUL, "Health", "Health", 1, 1), (JUL, OTHER, OTHER, 200, 2)],
        ],
    ),
    insights.category_spend_by_month: (
        f"account_id long, month date, spend {TOTAL}, payments long",
        [
            (1, NOV, 5, 1),
            (1, DEC, 5, 1),
            (1, JAN, 10, 2),
            (2, JUN, 1, 1),
            (2, JUL, 1, 1),
        ],
    ),
    insights.account_top_merchants: (
        f"account_id long, rank int, merchant string, total_spend {TOTAL}, payments long",
        [
            *[(1, 1, "Tea", 20, 4), (3, 1, "Cab", 100, 1)],
            *[
                (2, 1, "Cab", 100, 1),
                (2, 2, "Tea", 2, 2),
                (2, 3, "", 1, 1),
                (2, 4, "A", 1, 1),
                (2, 5, "B", 1, 1),
            ],
        ],
    ),
    insights.income_vs_expense: (
        f"account_id long, month date, income {TOTAL}, expense {TOTAL}, net {TOTAL}",
        [
            *[(1, NOV, 0, 5, -5), (1, DEC, 0, 5, -5), (1, JAN, 7, 10, -3)],
            *[(2, JUN, 0, 5, -5), (2, JUL, 3, 101, -98), (3, JUL, 0, 100, -100)],
        ],
    ),
    insights.flagged_transactions: (
        "account_id long, rank int, transaction_id string, txn_date date, merchant string, category string,"
        f" debit_amount {MONEY}",
        [(2, 1, key("2|2025-07-01|POS CAB|100.00|0.00"), JUL, "Cab", OTHER, 100)],
    ),
    quality.statement_coverage: (
        "account_id long, gap_start date, gap_end date, gap_days int",
        [],
    ),
    quality.load_audit: (
        "statement_id long, _loaded_at timestamp, rows_landed long, rows_kept long, rows_dropped long, delay_days int",
        [
            *[(1, EARLY, 2, 2, 0, 0), (1, LATE, 2, 0, 2, 184), (2, LATE, 3, 3, 0, 183)],
            *[(3, LATE, 5, 5, 0, 3), (4, LATE, 3, 3, 0, -1), (5, LATE, 1, 1, 0, 2)],
        ],
    ),
    quality.resent_files: (
        "statement_id long, account_id long, path string, first_statement_id long, copies long",
        [(1, 1, "a.pdf", 2, 3), (3, 1, "a.pdf", 2, 3)],
    ),
    quality.misfiled_statements: (
        "statement_id long, account_id long, distinct_rows long, foreign_rows long, other_account_id long",
        [(5, 3, 1, 1, 2)],
    ),
    quality.uncategorised_merchants: (
        f"rank int, merchant string, total_spend {TOTAL}, payments long, accounts long",
        [(1, "Cab", 200, 2, 2), (2, "", 1, 1, 1), (3, "A", 1, 1, 1), (4, "B", 1, 1, 1)],
    ),
    quality.check_not_null: (
        "table_name string, column_name string, row_key string, failures long",
        [
            ("dim_merchant", "merchant_name", key(""), 1),
            ("fct_transactions", "merchant", key("2|2025-06-30||1.00|0.00"), 1),
            ("fct_transactions", "balance", key("2|2025-06-30||1.00|0.00"), 2),
            *(
                (
                    "fct_transactions",
                    "balance",
                    key(f"2|{MONDAY}|{narration}|1.00|0.00"),
                    1,
                )
                for narration in ("POS TEA", "a", "b")
            ),
            ("fct_transactions", "balance", key("1|2025-01-01|POS TEA|0.00|7.00"), 1),
            ("fct_transactions", "balance", key("2|2025-07-04|POS CAB|0.00|3.00"), 1),
        ],
    ),
    history.fact_drift: (
        "stored_category string, fresh_category string, stored_anomaly boolean, fresh_anomaly boolean,"
        " transactions long",
        [
            *[(FOOD, "Health", False, False, 2), ("Health", "Health", False, False, 4)],
            *[
                (OTHER, OTHER, False, False, 4),
                (OTHER, OTHER, True, True, 1),
                (INCOME, INCOME, False, False, 1),
            ],
        ],
    ),
    history.check_relationships: (
        "column_name string, transaction_id string, key_value string, fact_rows long",
        [
            ("category_key", SATURDAY_TEA, key(FOOD), 1),
            ("category_key", EVE_TEA, key(FOOD), 1),
        ],
    ),
    warehouse.dominant_category: (
        "merchant string, category string, txn_count long",
        [
            ("", OTHER, 1),
            ("A", OTHER, 1),
            ("B", OTHER, 1),
            ("Cab", OTHER, 2),
            ("Tea", FOOD, 7),
        ],
    ),
    reports.path_reconciliation: (
        "statement_id long, ledger_rows long, fact_rows long, merchant_diffs long, category_diffs long,"
        " report_only_flags long, warehouse_only_flags long",
        [(1, 3, 3, 3, 0, 0, 0), (2, 1, 0, 0, 0, 0, 0), (3, 1, 1, 0, 0, 0, 0)],
    ),
    reports.spending_stats: (
        f"statement_id long, total_spend {TOTAL}, total_income {TOTAL}, net_cash_flow {TOTAL}, avg_expense double,"
        f" largest_expense {MONEY}, largest_credit {MONEY}, txn_count long, expense_count long, income_count long",
        [
            (1, 3, 4, 1, 1.5, 2, 4, 3, 2, 1),
            (2, 1, 0, -1, 1, 1, 0, 1, 1, 0),
            (3, 0, 3, 3, 0, 0, 3, 1, 0, 1),
        ],
    ),
    extraction.word_placement: (
        "statement_id long, page_no int, word_no int, bank_name string, text string, line_no int, field string",
        [
            *[
                (1, 1, 2, "HDFC", "1/3/25", 1, "date"),
                (1, 1, 3, "HDFC", "A", 1, "narration"),
            ],
            *[(1, 1, 4, "HDFC", "B", 1, "narration"), (1, 1, 5, "HDFC", "x", 1, None)],
            (1, 1, 6, "HDFC", "DrCount", 2, "narration"),
            *[
                (1, 2, 1, "HDFC", "2/3/25", 1, "date"),
                (1, 2, 2, "HDFC", "7", 1, "debit"),
            ],
        ],
    ),
    extraction.line_cells: (
        "statement_id long, page_no int, line_no int, date_text string, narration_text string, ref_text string,"
        " value_date_text string, debit_text string, credit_text string, balance_text string, in_footer boolean",
        [
            (1, 1, 1, "1/3/25", "A B", "", "", "", "", "", False),
            (1, 1, 2, "", "DrCount", "", "", "", "", "", True),
            (1, 2, 1, "2/3/25", "", "", "", "7", "", "", False),
        ],
    ),
    extraction.page_layout_audit: (
        "statement_id long, page_no int, bank_name string, start_rule string, word_count long, body_words long,"
        " line_count long, reached_footer boolean, transactions long",
        [
            (1, 1, "HDFC", "header", 6, 5, 2, True, 1),
            (1, 2, "HDFC", "fallback", 2, 2, 1, False, 1),
            (2, 1, "CUB", "none", 1, 0, 0, False, 0),
            (3, 1, "UNKNOWN", "none", 0, 0, 0, False, 0),
        ],
    ),
    extraction.empty_statements: (
        "statement_id long, bank_name string, page_count long, word_count long, reason string",
        [(2, "CUB", 1, 1, "no_rows"), (3, "UNKNOWN", 1, 0, "no_words")],
    ),
}

# Statement periods around a leap day: one is contained in another, the next is adjacent, the last follows a 1-day gap.
FEB_27, FEB_28, FEB_29 = (date(2024, 2, day) for day in (27, 28, 29))
MAR_1, MAR_2, MAR_3 = (date(2024, 3, day) for day in (1, 2, 3))
LEAP_TABLES = {
    "raw_transactions": [
        *load(1, 1, LATE, (FEB_27, "tied", 1, 0, 0), (FEB_29, "tied", 0, 1, 0)),
        *(
            row
            for statement_id, day in enumerate((FEB_28, MAR_1, MAR_3), 2)
            for row in load(statement_id, 1, LATE, (day, None))
        ),
    ]
}
LEAP_EXPECTED = {
    quality.statement_coverage: (
        EXPECTED[quality.statement_coverage][0],
        [(1, MAR_2, MAR_2, 1)],
    ),
    warehouse.dominant_category: (
        EXPECTED[warehouse.dominant_category][0],
        [("Tied", OTHER, 1)],
    ),
    warehouse.dim_date: (
        "date_key date, year int, quarter int, month int, month_name string, month_start date, day_of_month int,"
        " day_name string, day_of_week int, is_weekend boolean",
        [
            (FEB_27, 2024, 1, 2, "February", date(2024, 2, 1), 27, "Tuesday", 3, False),
            (
                FEB_28,
                2024,
                1,
                2,
                "February",
                date(2024, 2, 1),
                28,
                "Wednesday",
                4,
                False,
            ),
            (
                FEB_29,
                2024,
                1,
                2,
                "February",
                date(2024, 2, 1),
                29,
                "Thursday",
                5,
                False,
            ),
            (MAR_1, 2024, 1, 3, "March", MAR_1, 1, "Friday", 6, False),
            (MAR_2, 2024, 1, 3, "March", MAR_1, 2, "Saturday", 7, True),
            (MAR_3, 2024, 1, 3, "March", MAR_1, 3, "Sunday", 1, True),
        ],
    ),
}
EMPTY_EXPECTED = {
    insights.dashboard_scorecards: (
        EXPECTED[insights.dashboard_scorecards][0],
        [("all", None, None, 0, 0, 0, 0, 0)],
    ),
    insights.approx_monthly_reach: (
        "period_label string, merchants long, accounts long",
        [("all", 0, 0)],
    ),
    quality.check_freshness: (
        "scope string, account_id long, last_loaded_at timestamp, age_hours double, status string",
        [("all", None, None, None, "warn")],
    ),
}
CASES = {
    "usual": (TABLES, EXPECTED),
    "leap": (LEAP_TABLES, LEAP_EXPECTED),
    "empty": ({}, EMPTY_EXPECTED),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently and return futures of (schema, rows), keyed by (case, query)."""

    def run_query(query, data_dir):
        result_df = query(spark, data_dir)
        return result_df.schema, values(result_df)

    with ThreadPoolExecutor(max_workers=4) as pool:
        data_dirs = {
            case: write_tables(spark, tmp_path_factory.mktemp(case), tables)
            for case, (tables, _) in CASES.items()
        }
        return {
            (case, query): pool.submit(run_query, query, data_dirs[case])
            for case in CASES
            for query in CASES[case][1]
        }


@pytest.mark.parametrize(
    "case, query", [(case, query) for case in CASES for query in CASES[case][1]]
)
def test_query_returns_expected_schema_and_rows(spark, results, case, query):
    expected_ddl, expected_rows = CASES[case][1][query]
    actual_schema, actual_rows = results[case, query].result()
    assert (
        actual_schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()
    )
    assert actual_rows == values(table(spark, expected_ddl, expected_rows))
