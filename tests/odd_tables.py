"""Generate input tables from a small pool of synthetic edge-case values, so ties, duplicates and nulls are common."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerloom.schemas import INPUT_TABLES
from tests.builders import BANK_TITLES, make_statement_bytes, table

NARRATIONS = [
    "",
    " ",
    "UPI-TEA STALL-1234",
    "upi-tea stall-1234",
    "UPI-TEA STALLS-99@BANK PAY DAY",
    "\tPOS O'DREL & CO/7\xa0",
    "NEFT-N1-VEMBO MILLS|5.00",
    "CRÈME 🎂 नाश्ता PAY ",
    "LONG " * 500 + "CABS",
    "LONG " * 500 + "CAB",
]
AMOUNTS = [0, 0, 0, "0.01", 5, 5, 5, 5, 5, 5, "12.50", "12.50", "987654321.50"]
DAYS = [
    date(2024, 2, 29),
    date(2024, 11, 30),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 2, 1),
    date(2025, 7, 1),
]
LOAD_TIMES = [
    datetime(year, month, 1, tzinfo=UTC) - timedelta(microseconds=offset_us)
    for year, month in ((2025, 1), (2025, 7), (2026, 4))
    for offset_us in (0, 1)
]
RULES = [
    (1, "Salary / Income", "pay ", True),
    (2, "Food & Dining", "TEA", None),
    (2, "Food & Dining", "tea", False),
    (2, "Cakes (fancy)", "crème", False),
    (2, "Transport", "cabs", False),
    (0, None, "upi", False),
    (0, "Health", "", False),
]
WORDS = [
    "Date",
    "Txn",
    "1/2/25",
    "1/2/25",
    "(03-Feb-25)",
    "31/02/25",
    "7",
    "Feb",
    "25",
    "-",
    "0",
    "1,250.50",
    "TEA",
]
LEFT_EDGES = [
    24.9,
    28.0,
    30.0,
    44.0,
    44.0,
    46.0,
    60.0,
    103.0,
    143.0,
    280.0,
    400.0,
    420.0,
    490.0,
    560.0,
    700.0,
]
CELLS = [
    None,
    "",
    "Txn No",
    "1/2/25",
    "1/2/25",
    " 3 feb\n2025",
    "TEA\nSTALL",
    "5",
    "-1,250.50 Cr.",
]


def _random_transaction(rng: random.Random, *nulls: None) -> dict:
    return {
        "bank_name": rng.choice(["HDFC", "UNKNOWN", *nulls]),
        "txn_date": rng.choice(DAYS),
        "narration": rng.choice([*NARRATIONS, *nulls]),
        "ref_no": rng.choice(["", " \n", " R1", *nulls]),
        "value_date": rng.choice([None, DAYS[0]]),
        "debit": rng.choice([*AMOUNTS, *nulls]),
        "credit": rng.choice([0, 0, 0, 0, 5, *nulls]),
        "balance": rng.choice([0, 5, *nulls]),
    }


def _random_page(rng: random.Random, title: str) -> dict:
    words = [
        {
            "text": text,
            "x0": rng.choice(LEFT_EDGES),
            "top": 195.0 + 12 * rng.randrange(40) + rng.randrange(3),
        }
        for text in [
            *rng.choices(WORDS, k=45),
            rng.choice(["ClosingBalance", "DoesNotRequire", "Narration"]),
        ]
    ]
    rows = [rng.choices(CELLS, k=rng.choice([0, 6, 7, 8, 9])) for _ in range(12)]
    if rng.random() < 0.15:
        return {"text": None, "words": [], "tables": []}
    return {"text": title, "words": words, "tables": [rows[:6], [*rows[6:], None]]}


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Return random rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {name: [] for name in INPUT_TABLES}
    tables["category_rules"] = RULES
    tables["revised_rules"] = [
        *RULES[:3],
        (1, "Health", "stalls", False),
        (2, "Sweets", "crème", False),
    ]
    for statement_id in range(1, 37):
        ids = {
            "statement_id": statement_id,
            "account_id": rng.choice([1, 1, 1, 2, 3, statement_id]),
        }
        seqs = rng.sample(
            [*range(1, 30), 20_000, 40_000, 2**40], rng.choice([1, 2, 5, 25])
        )
        for seq in seqs:
            date_override = {"txn_date": None} if rng.random() < 0.1 else {}
            tables["parsed_transactions"].append(
                {**ids, "seq": seq, **_random_transaction(rng), **date_override}
            )
        raw_rows = [
            {**ids, "seq": seq, **_random_transaction(rng, None)} for seq in seqs
        ]
        for loaded_at in rng.choices(LOAD_TIMES, k=rng.randint(1, 3)):
            tables["raw_transactions"] += [
                {**row, "_loaded_at": loaded_at} for row in raw_rows
            ]

        title = list(BANK_TITLES.values())[statement_id % len(BANK_TITLES)]
        pages = [_random_page(rng, title) for _ in range(rng.randint(1, 3))]
        for page_no, page in enumerate(pages, start=1):
            page_key = {**ids, "page_no": page_no}
            tables["page_text"].append({**page_key, "text": page["text"]})
            tables["page_words"] += [
                {**page_key, "word_no": word_no, **word}
                for word_no, word in enumerate(page["words"], start=1)
            ]
            tables["table_rows"] += [
                {**page_key, "table_no": table_no, "row_no": row_no, "cells": cells}
                for table_no, rows in enumerate(page["tables"], start=1)
                for row_no, cells in enumerate(rows, start=1)
            ]
        content = rng.choice(
            [
                *[make_statement_bytes(pages)] * 12,
                make_statement_bytes(pages)[:-1],
                b"",
                None,
            ]
        )
        upload = {
            "path": "a b.PDF",
            "modification_time": rng.choice(LOAD_TIMES),
            "length": 9,
            "content": content,
        }
        tables["statement_files"].append({**ids, **upload})
    return tables


def write_tables(spark: SparkSession, folder: Path, tables: dict[str, list]) -> str:
    """Write every input table to a folder as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_TABLES.items():
        table(spark, schema, tables.get(name, [])).repartition(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)
