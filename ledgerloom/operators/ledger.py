"""Per-statement ledgers: dated, deduplicated rows enriched with merchant, category and anomaly flag."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring

from ledgerloom.functions.merchants import extract_report_merchant
from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.operators.anomalies import flag_anomalies_with_position, flag_anomalies
from ledgerloom.operators.categories import RuleSet
from ledgerloom.operators.skew import (
    keep_first,
    statement_salt,
    with_group_totals,
    with_previous_row,
)
from ledgerloom.schemas import MONEY_TOTAL, RAW_TRANSACTIONS

# A duplicate row's narration may wrap or end differently, so deduplication compares only a prefix of this length.
DEDUP_PREFIX_LENGTH = 30
MIN_DEBITS_TO_FLAG = 3
ROWS_PER_SLICE = 16_384

LEDGER_ORDER = ("txn_date", "seq")
DERIVED_COLUMNS = ("merchant", "category", "is_anomaly")
LEDGER_COLUMNS = (
    "statement_id",
    "position",
    "seq",
    "account_id",
    "bank_name",
    "txn_date",
    "narration",
    "ref_no",
    "value_date",
    "debit",
    "credit",
    "balance",
    *DERIVED_COLUMNS,
)


def seq_range_bucket() -> Column:
    """Return the ``seq`` range bucket, which holds at most ``ROWS_PER_SLICE`` consecutive rows of a statement."""
    return expr(f"seq div {ROWS_PER_SLICE}")


def deduplicate_statement_rows(parsed: DataFrame) -> DataFrame:
    """Drop undated rows and deduplicate each statement on date, amounts and narration prefix, keeping the first row."""
    # Filter null statement_id up front. Later joins would push that filter to only some branches, preventing shuffle reuse.
    dated = parsed.filter("txn_date IS NOT NULL AND statement_id IS NOT NULL")
    keyed = dated.withColumn("_start", substring("narration", 1, DEDUP_PREFIX_LENGTH))
    return keep_first(
        keyed, ["statement_id", "txn_date", "_start", "debit", "credit"], ["seq"]
    ).drop("_start")


def with_merchant(rows: DataFrame) -> DataFrame:
    """Add the ``merchant`` column used in reports."""
    return rows.withColumn("merchant", extract_report_merchant("narration"))


def build_ledger(
    parsed: DataFrame, rule_set: RuleSet, z: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Build each statement's ledger, flagging anomalies against its own debits and keeping the baseline columns."""
    flagged = flag_anomalies(
        deduplicate_statement_rows(parsed),
        ["statement_id"],
        "debit",
        z,
        MIN_DEBITS_TO_FLAG,
    )
    return with_merchant(rule_set.categorise(flagged, "credit"))


def numbered_ledger(
    parsed: DataFrame, rule_set: RuleSet, z: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Like ``build_ledger``, but add ``position``: the row number within each statement by date, then printed order."""
    buckets = [col("txn_date"), seq_range_bucket()]
    flagged = flag_anomalies_with_position(
        deduplicate_statement_rows(parsed), buckets, LEDGER_ORDER, z, MIN_DEBITS_TO_FLAG
    )
    return with_merchant(rule_set.categorise(flagged, "credit"))


def as_shown(ledger: DataFrame) -> DataFrame:
    """Select the report columns from the output of ``numbered_ledger``."""
    return ledger.select(*LEDGER_COLUMNS)


def to_raw_transactions(parsed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert parsed rows to ``RAW_TRANSACTIONS``: deduplicate, then add the statement period and load timestamp."""
    period_aggs = {
        "statement_period_start": (F.min, "txn_date"),
        "statement_period_end": (F.max, "txn_date"),
    }
    return (
        with_group_totals(
            deduplicate_statement_rows(parsed),
            ["statement_id"],
            statement_salt(),
            period_aggs,
        )
        .withColumns(
            {"ref_no": expr("nullif(ref_no, '')"), "_loaded_at": lit(loaded_at)}
        )
        .select(*RAW_TRANSACTIONS.names)
    )


def find_balance_mismatches(parsed: DataFrame) -> DataFrame:
    """Find rows whose balance does not reconcile with the previous row, usually due to a misparsed or missing row."""
    lagged = with_previous_row(
        deduplicate_statement_rows(parsed),
        ["statement_id"],
        [seq_range_bucket()],
        "seq",
        ["balance"],
    )
    expected = expr("previous.balance + credit - debit")
    return lagged.filter(col("balance") != expected).select(
        "statement_id",
        "seq",
        col("previous.seq").alias("previous_seq"),
        "balance",
        expected.cast(MONEY_TOTAL).alias("expected_balance"),
        (col("balance") - expected).cast(MONEY_TOTAL).alias("difference"),
    )
