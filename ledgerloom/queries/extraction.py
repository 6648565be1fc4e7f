"""Queries on decoded pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.money import parse_amount
from ledgerloom.operators import extraction, page_grid
from ledgerloom.operators.layouts import KNOWN_BANKS, PNB, UNKNOWN_BANK
from ledgerloom.sources.inputs import read_input

TABLE_ROW = ("statement_id", "page_no", "table_no", "row_no")


def _statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.detect_banks(read_input(spark, data_dir, "page_text"))


def _extract(
    spark: SparkSession, data_dir: str, page_table: str, *banks: str
) -> DataFrame:
    statements_df = _statements(spark, data_dir).filter(col("bank_name").isin(*banks))
    page_inputs = {page_table: read_input(spark, data_dir, page_table)}
    return extraction.extract_from_pages(statements_df, **page_inputs).drop(
        "account_id", "bank_name"
    )


def _word_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.group_words_by_page(
        _statements(spark, data_dir), read_input(spark, data_dir, "page_words")
    )


def detect_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each statement's bank from names or layout markers on its first two pages."""
    return _statements(spark, data_dir).select("statement_id", "bank_name")


def normalise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date text and the parsed date for each table row."""
    date_text = get("cells", PNB.cells["date"] - 1).alias("date_text")
    cells_df = read_input(spark, data_dir, "table_rows").select(*TABLE_ROW, date_text)
    return cells_df.withColumn("txn_date", parse_date("date_text"))


def normalise_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the debit and credit cells of each table row into monetary amounts."""
    amount_cols = (
        parse_amount(get("cells", PNB.cells[field] - 1)).alias(field)
        for field in ("debit", "credit")
    )
    return read_input(spark, data_dir, "table_rows").select(*TABLE_ROW, *amount_cols)


def extract_hdfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from HDFC and unrecognised statements, using a fixed line grid with wrapped narrations."""
    return _extract(spark, data_dir, "page_words", "HDFC", UNKNOWN_BANK)


def extract_cub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from CUB statements, where each transaction is a cluster of closely spaced lines."""
    return _extract(spark, data_dir, "page_words", "CUB")


def extract_iob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from IOB statements, which have bracketed second dates and closing notices."""
    return _extract(spark, data_dir, "page_words", "IOB")


def extract_sbi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from SBI statements, which split dates and narrations across lines."""
    return _extract(spark, data_dir, "page_words", "SBI")


def extract_pnb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from PNB statements, which use ruled tables."""
    return _extract(spark, data_dir, "table_rows", "PNB")


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from all statements, using the layout of each statement's detected bank."""
    page_tables = (
        read_input(spark, data_dir, name) for name in ("page_words", "table_rows")
    )
    parsed_df = extraction.extract_from_pages(
        _statements(spark, data_dir), *page_tables
    )
    return parsed_df.drop("account_id")


def empty_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements with no extracted transactions and report whether they contain any words."""
    page_tables = (
        read_input(spark, data_dir, name)
        for name in ("page_text", "page_words", "table_rows")
    )
    return extraction.empty_statements(*page_tables)


def word_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line and field assigned to each table word, to find words outside every column band."""
    return page_grid.word_placement(_word_pages(spark, data_dir), KNOWN_BANKS)


def line_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cell grid produced by each word layout, for checking column bands and adding banks."""
    return page_grid.line_cells(_word_pages(spark, data_dir), KNOWN_BANKS)


def page_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each page's table was detected and what was extracted, to find silently skipped pages."""
    return extraction.page_layout_audit(
        *(read_input(spark, data_dir, name) for name in ("page_text", "page_words"))
    )
