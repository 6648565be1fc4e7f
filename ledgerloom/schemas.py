"""Explicit schemas for the input tables. The library never infers the schema of external data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STATEMENT_FIELDS = {"statement_id": LongType(), "account_id": LongType()}
_WORD_FIELDS = {"text": StringType(), "x0": DoubleType(), "top": DoubleType()}
_CELLS_TYPE = ArrayType(StringType())
_TRANSACTION_FIELDS = {
    "seq": LongType(),
    "bank_name": StringType(),
    "txn_date": DateType(),
    "narration": StringType(),
    "ref_no": StringType(),
    "value_date": DateType(),
    "debit": MONEY,
    "credit": MONEY,
    "balance": MONEY,
}

STATEMENT_FILES = _struct(
    **_STATEMENT_FIELDS,
    path=StringType(),
    modification_time=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)
DECODED_PAGES = ArrayType(
    _struct(
        text=StringType(),
        words=ArrayType(_struct(**_WORD_FIELDS)),
        tables=ArrayType(ArrayType(_CELLS_TYPE)),
    )
)
PAGE_TEXT = _struct(**_STATEMENT_FIELDS, page_no=IntegerType(), text=StringType())
PAGE_WORDS = _struct(
    **_STATEMENT_FIELDS, page_no=IntegerType(), word_no=IntegerType(), **_WORD_FIELDS
)
TABLE_ROWS = _struct(
    **_STATEMENT_FIELDS,
    page_no=IntegerType(),
    table_no=IntegerType(),
    row_no=IntegerType(),
    cells=_CELLS_TYPE,
)
PARSED_TRANSACTIONS = _struct(**_STATEMENT_FIELDS, **_TRANSACTION_FIELDS)
RAW_TRANSACTIONS = _struct(
    **_STATEMENT_FIELDS,
    **_TRANSACTION_FIELDS,
    statement_period_start=DateType(),
    statement_period_end=DateType(),
    _loaded_at=TimestampType(),
)
CATEGORY_RULES = _struct(
    priority=IntegerType(),
    category=StringType(),
    keyword=StringType(),
    requires_credit=BooleanType(),
)
ACCOUNT_NAMES = _struct(account_id=LongType(), account=StringType())
MERCHANT_VERSIONS = _struct(
    merchant=StringType(), category=StringType(), valid_from=TimestampType()
)

INPUT_TABLES = {
    "statement_files": STATEMENT_FILES,
    "page_text": PAGE_TEXT,
    "page_words": PAGE_WORDS,
    "table_rows": TABLE_ROWS,
    "parsed_transactions": PARSED_TRANSACTIONS,
    "raw_transactions": RAW_TRANSACTIONS,
    "category_rules": CATEGORY_RULES,
    "revised_rules": CATEGORY_RULES,
}
