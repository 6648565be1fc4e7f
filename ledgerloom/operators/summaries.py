"""Statement report metrics, computed from ledgers for all statements at once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    desc,
    expr,
    format_string,
    min_by,
    row_number,
    struct,
)

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import (
    cash_flow_aggregates,
    divide_half_even,
    transaction_amount,
    total,
    format_whole_rupees,
)
from ledgerloom.functions.text import escape_markdown
from ledgerloom.operators.ledger import LEDGER_ORDER, DERIVED_COLUMNS, seq_range_bucket
from ledgerloom.operators.skew import with_running_sums

TOP_MERCHANTS = 10
TOTALS = ("total_income", "total_spend", "net_cash_flow")
HEADLINE_METRICS = (
    "total_spend",
    "total_income",
    "net_cash_flow",
    "transactions",
    "anomalies",
    "top_category",
)
BASELINE_METRICS = ("debit_count", "mean_debit", "std_debit", "threshold")
PROFILE_INPUT = (
    "statement_id",
    "bank_name",
    *LEDGER_ORDER,
    "narration",
    "debit",
    "credit",
    *DERIVED_COLUMNS,
)

# Templates for an anomaly's reason and a statement's summary message.
REASON_TEMPLATE = (
    "%s — Rs. %s on %s. This is %sx your average spend of Rs. %s. Category: %s."
)
MESSAGE_TEMPLATE = (
    "*Your statement from %s to %s*\n"
    "You spent ₹%s and received ₹%s, a net flow of ₹%s\n"
    "Of %s transactions, %s stood out as unusually large\n"
    "The most money moved in %s"
)


def _first_occurrence() -> Column:
    """Aggregate a group's earliest ledger sort key. It breaks ties like ``position`` without numbering any rows."""
    return F.min(struct(*LEDGER_ORDER)).alias("first_seen")


def _rank_by(amount_col: str) -> Column:
    return (
        row_number()
        .over(
            Window.partitionBy("statement_id").orderBy(desc(amount_col), "first_seen")
        )
        .alias("rank")
    )


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Return income, expense and net for each month in which a statement has rows."""
    monthly_totals = ledger.groupBy(
        "statement_id", month_start("txn_date").alias("month")
    ).agg(*cash_flow_aggregates("credit", "debit"))
    label = date_format("month", "MMM yyyy").alias("month_label")
    return monthly_totals.select(
        "statement_id", "month", label, "income", "expense", "net"
    )


def _aggregate_by_category(ledger: DataFrame, *extra_aggregates: Column) -> DataFrame:
    return ledger.groupBy("statement_id", "category").agg(
        total(transaction_amount("debit", "credit")).alias("spend"),
        F.count("*").alias("txn_count"),
        _first_occurrence(),
        *extra_aggregates,
    )


def category_summary(ledger: DataFrame) -> DataFrame:
    """Return the total amount and row count per statement and category, ranked by amount. Refunds add to the total."""
    return _aggregate_by_category(ledger).select(
        "statement_id", "category", "spend", "txn_count", _rank_by("spend")
    )


def top_merchants(ledger: DataFrame, limit: int = TOP_MERCHANTS) -> DataFrame:
    """Return each statement's top merchants by spend, breaking ties by earliest payment."""
    return (
        ledger.filter("debit > 0")
        .groupBy("statement_id", "merchant")
        .agg(total("debit").alias("total_spend"), _first_occurrence())
        .select("statement_id", _rank_by("total_spend"), "merchant", "total_spend")
        .filter(col("rank") <= limit)
    )


def spending_stats(ledger: DataFrame) -> DataFrame:
    """Return totals, maximums and counts of each statement's expenses and income, with zeros where there are none."""
    income, spend, net = cash_flow_aggregates("credit", "debit", TOTALS)
    return ledger.groupBy("statement_id").agg(
        spend,
        income,
        net,
        expr("double(sum(debit)) / greatest(count_if(debit > 0), 1) AS avg_expense"),
        expr("max(debit) AS largest_expense"),
        expr("max(credit) AS largest_credit"),
        expr("count(*) AS txn_count"),
        expr("count_if(debit > 0) AS expense_count"),
        expr("count_if(credit > 0) AS income_count"),
    )


def _ranked_by_debit(df: DataFrame) -> DataFrame:
    """Add ``rank`` within the statement: largest debit first, then ledger order.

    A long statement has both many distinct amounts and many rows per amount. To avoid skew, rows are numbered in
    bounded groups of equal amount, then offset by a running sum of group sizes over amount buckets about 0.1% wide.
    """
    group_cols = ["statement_id", "debit", "txn_date", "_stretch"]
    bucketed_df = df.withColumn("_stretch", seq_range_bucket())
    amount_bucket = expr("-floor(ln(debit) * 1000)")
    order_by = [desc("debit"), "txn_date", "_stretch"]
    group_counts = bucketed_df.groupBy(*group_cols).count()
    running_counts = with_running_sums(
        group_counts,
        ["statement_id"],
        [amount_bucket],
        order_by,
        {"last_rank": col("count")},
    )
    rows_after = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(desc("seq"))) - 1
    )
    return bucketed_df.join(running_counts, group_cols).withColumn(
        "rank", (col("last_rank") - rows_after).cast("int")
    )


def ranked_anomalies(ledger: DataFrame) -> DataFrame:
    """Rank a materialised ledger's anomalous debits, largest first, with a readable reason and statement baseline."""
    count = col("debit_count")
    debit_total = col("debit_total")
    tenths_of_mean = divide_half_even(col("debit") * 10 * count, debit_total)
    reason = format_string(
        REASON_TEMPLATE,
        "merchant",
        format_whole_rupees("debit"),
        date_format("txn_date", "dd MMM yyyy"),
        (tenths_of_mean * expr("0.1BD")).cast("string"),
        format_whole_rupees(divide_half_even(debit_total, count)),
        "category",
    )
    output_cols = ("seq", "txn_date", "merchant", "narration", "debit", "category")
    ranked_df = _ranked_by_debit(ledger.filter("is_anomaly"))
    return ranked_df.select(
        "statement_id", "rank", *output_cols, reason.alias("reason"), *BASELINE_METRICS
    )


def headlines(ledger: DataFrame) -> DataFrame:
    """Return one row per statement with its period and ``HEADLINE_METRICS``, in a single pass over the ledger."""
    categories = _aggregate_by_category(
        ledger,
        expr("min(txn_date) AS period_start"),
        expr("max(txn_date) AS period_end"),
        expr("sum(debit) AS debit"),
        expr("sum(credit) AS credit"),
        expr("count_if(is_anomaly) AS anomalies"),
    )
    statements = categories.groupBy("statement_id").agg(
        expr("min(period_start) AS period_start"),
        expr("max(period_end) AS period_end"),
        *cash_flow_aggregates("credit", "debit", TOTALS),
        expr("sum(txn_count) AS transactions"),
        expr("sum(anomalies) AS anomalies"),
        expr("min_by(category, struct(-spend, first_seen)) AS top_category"),
    )
    return statements.select(
        "statement_id", "period_start", "period_end", *HEADLINE_METRICS
    )


def with_message(headlines_df: DataFrame) -> DataFrame:
    """Add ``message``, the headline metrics formatted as Markdown with the values escaped."""
    values = (
        escape_markdown(col(name))
        for name in ("period_start", "period_end", *HEADLINE_METRICS)
    )
    return headlines_df.withColumn("message", format_string(MESSAGE_TEMPLATE, *values))


def _collect_sorted_list(
    df: DataFrame, name: str, order_by: str, fields: str
) -> DataFrame:
    entries = f"sort_array(collect_list(struct({order_by}, struct({fields}) AS entry))).entry AS {name}"
    return df.groupBy("statement_id").agg(expr(entries))


def statement_profiles(ledger: DataFrame) -> DataFrame:
    """Build one nested summary record per statement that can be queried without a warehouse.

    The ledger is scanned five times, so it should be materialised. The arrays hold only summary rows and anomalies.
    """
    profiles = ledger.groupBy("statement_id").agg(
        min_by("bank_name", struct(*LEDGER_ORDER)).alias("bank_name"),
        F.min("txn_date").alias("period_start"),
        F.max("txn_date").alias("period_end"),
        F.count("*").alias("transactions"),
        total("debit").alias("total_debit"),
        total("credit").alias("total_credit"),
    )
    array_specs = {
        "monthly": (
            monthly_summary(ledger),
            "month",
            "month_label AS month, income, expense, net",
        ),
        "categories": (category_summary(ledger), "rank", "category, spend, txn_count"),
        "top_merchants": (top_merchants(ledger), "rank", "merchant, total_spend"),
        "anomalies": (
            ledger.filter("is_anomaly"),
            ", ".join(LEDGER_ORDER),
            "txn_date, narration, debit, merchant",
        ),
    }
    for name, (df, order_by, fields) in array_specs.items():
        profiles = profiles.join(
            _collect_sorted_list(df, name, order_by, fields), "statement_id", "left"
        )
    return profiles.withColumns({name: coalesce(name, array()) for name in array_specs})
