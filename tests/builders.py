"""Builders for test DataFrames and bank statements. All accounts, payees and amounts in the tests are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from ledgerloom import schemas

DEFAULT_DATE = date(2025, 3, 5)


def at(day: int, month: int = 4) -> datetime:
    """Return midnight UTC on the given day in 2025."""
    return datetime(2025, month, day, tzinfo=UTC)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. Missing fields are null; decimal columns accept numbers or strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in fields
        }
        for fields in (
            row.items() if isinstance(row, dict) else zip(schema.names, row)
            for row in rows
        )
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def transactions(rows: Iterable[dict], **defaults) -> list[dict]:
    """Build transaction records for one statement, filling omitted fields with defaults."""
    base = {
        "statement_id": 1,
        "account_id": 1,
        "bank_name": "HDFC",
        "txn_date": DEFAULT_DATE,
        "debit": 0,
        "credit": 0,
    }
    return [
        {
            **base,
            "seq": seq,
            "narration": f"ROW {seq}",
            "ref_no": "",
            "balance": 0,
            **defaults,
            **row,
        }
        for seq, row in enumerate(rows, start=1)
    ]


def make_parsed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of parsed transactions, filling omitted fields with defaults."""
    return table(spark, schemas.PARSED_TRANSACTIONS, transactions(rows))


def make_landed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of raw (landed) transactions, filling omitted fields with defaults."""
    return table(spark, schemas.RAW_TRANSACTIONS, transactions(rows, _loaded_at=at(1)))


def make_debits(*amounts, **common_fields) -> list[dict]:
    """Build one debit row per amount."""
    return [{"debit": amount, **common_fields} for amount in amounts]


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the selected columns as tuples (scalars if one column is given), sorted with nulls first."""
    collected = [tuple(row) for row in rows.select(*columns or "*").collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over the ``text`` column and map each input text to its result."""
    return dict(
        map(
            tuple,
            table(spark, "text string", zip(texts))
            .select("text", expression)
            .collect(),
        )
    )


class StatementEntry(NamedTuple):
    """A transaction as it appears on a bank statement."""

    txn_date: date
    narration: str
    ref_no: str = "R1"
    debit: Decimal = Decimal(0)
    credit: Decimal = Decimal(0)
    balance: Decimal = Decimal(1000)


BANK_TITLES = {
    "HDFC": "HDFC Bank",
    "CUB": "City Union Bank",
    "IOB": "Indian Overseas Bank",
    "PNB": "Punjab National Bank",
    "SBI": "State Bank of India",
    "UNKNOWN": "Your account",
}


def words(*cells: tuple[str, float, float]) -> list[dict]:
    """Split (text, left edge, top) cells into words with page coordinates."""
    return [
        {"text": word, "x0": x0 + 4 * index, "top": top}
        for text, x0, top in cells
        for index, word in enumerate(text.split())
    ]


def _make_cells(
    bank: str, entry: StatementEntry, row_index: int
) -> list[tuple[str, float, float]]:
    day, ref = entry.txn_date, entry.ref_no
    first, _, rest = entry.narration.partition(" ")
    debit, credit, balance = (
        f"{amount:,.2f}" if amount else "" for amount in entry[3:]
    )
    top = 240 + 43 * row_index
    if bank == "CUB":
        line = [
            (f"{day:%d/%m/%Y}", 27),
            (first, 105),
            (f"{ref} -", 267),
            (debit, 392),
            (credit, 472),
            (balance, 527),
        ]
        continuation = [(rest, 105, top + 5)]
    elif bank == "IOB":
        line = [
            (f"{day:%d-%b-%y}", 46),
            (first, 114),
            (ref, 280),
            ("Transfer", 345),
            (debit or "-", 410),
        ]
        line += [(credit or "-", 464), (balance, 512)]
        continuation = [("(01-Jan-20)", 46, top + 9), (rest, 114, top + 9)]
    elif bank == "SBI":
        line = [
            (f"{day.day} {day:%b}", 32),
            (first, 145),
            (ref, 277),
            (debit, 381),
            (credit, 450),
            (balance, 511),
        ]
        continuation = [(str(day.year), 32, top + 9), (rest, 145, top + 22)]
    else:
        line = [
            (f"{day:%d/%m/%y}", 30),
            (first, 62),
            (ref, 282),
            (debit, 407),
            (credit, 492),
            (balance, 562),
        ]
        continuation = [(rest, 62, top + 17.2)]
    return [*((text, x0, top) for text, x0 in line), *continuation]


def _make_page(
    bank: str, entries: Sequence[StatementEntry], is_first_page: bool
) -> dict:
    if bank == "PNB":
        rows = [
            [
                entry.ref_no,
                f"{entry.txn_date:%d-%m-%Y}",
                entry.narration.replace(" ", "\n"),
                "MAIN",
                None,
            ]
            + [f"{entry.debit:,}", f"{entry.credit:,}", f"{entry.balance:,.2f}\nCr."]
            for entry in entries
        ]
        return {
            "text": BANK_TITLES[bank],
            "words": [],
            "tables": [[["Txn No.", *[""] * 7], *rows]],
        }
    cells = [
        cell
        for row_index, entry in enumerate(entries)
        for cell in _make_cells(bank, entry, row_index)
    ]
    if is_first_page or bank == "IOB":
        cells.append(({"IOB": "Date(Value", "SBI": "Txn"}.get(bank, "Date"), 46, 210))
    if bank != "CUB":
        footer = {"IOB": "Available Balance", "SBI": "Total Debit"}.get(
            bank, "Statement Summary"
        )
        cells += [
            (footer, 150, 700),
            *_make_cells(
                bank, StatementEntry(DEFAULT_DATE, "TOTALS", debit=Decimal(9)), 12
            ),
        ]
    return {"text": BANK_TITLES[bank], "words": words(*cells), "tables": []}


def make_statement_bytes(pages: list[dict]) -> bytes:
    """Serialize pages into the bytes of a statement file."""
    return b"%PDF-1.7\n" + json.dumps({"pages": pages}, ensure_ascii=False).encode()


def statement(bank: str, entries: Sequence[StatementEntry]) -> bytes:
    """Build a statement file in a bank's layout, with up to ten transactions and its footer, if any, on each page."""
    return make_statement_bytes(
        [
            _make_page(bank, entries[start : start + 10], start == 0)
            for start in range(0, len(entries), 10)
        ]
    )


def make_payments(
    *amounts: int, payee: str = "SWIGGY", first_day: int = 1
) -> list[StatementEntry]:
    """Build one UPI payment per amount on consecutive days in March 2025."""
    return [
        StatementEntry(
            date(2025, 3, day), f"UPI-{payee}-{day}@BANK", debit=Decimal(amount)
        )
        for day, amount in enumerate(amounts, start=first_day)
    ]


def make_uploads_df(
    spark: SparkSession, contents_by_id: dict[int, bytes | None | dict]
) -> DataFrame:
    """Build a DataFrame of statement files. Each statement ID maps to file content or a dict of field overrides."""
    rows = []
    for statement_id, content in contents_by_id.items():
        overrides = content if isinstance(content, dict) else {"content": content}
        defaults = {
            "account_id": 1,
            "path": f"uploads/{statement_id}.pdf",
            "modification_time": at(1),
        }
        rows.append(
            {
                "statement_id": statement_id,
                "length": len(overrides["content"] or b""),
                **defaults,
                **overrides,
            }
        )
    return table(spark, schemas.STATEMENT_FILES, rows)


def write_files(directory: Path, contents_by_path: dict[str, bytes]) -> None:
    """Write each file to its relative path under a directory, creating parent directories as needed."""
    for path, content in contents_by_path.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
