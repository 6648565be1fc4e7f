"""Analytics over the full transaction history, for dashboards and account holders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    last,
    lead,
    max_by,
    row_number,
)

from ledgerloom.functions.dates import month_start, utc_midnight
from ledgerloom.functions.money import cash_flow_aggregates, total
from ledgerloom.operators.grand_totals import grouping_sets_with_total
from ledgerloom.operators.pinning import materialise_column
from ledgerloom.schemas import MONEY_TOTAL

MIN_RECURRING_MONTHS = 3


def _payments(staged: DataFrame) -> DataFrame:
    return materialise_column(staged.filter("debit_amount > 0"), "merchant")


def dashboard_scorecards(fact: DataFrame) -> DataFrame:
    """Compute income, expense, net, transaction count and anomaly count per account, per bank and overall."""
    scope = "CASE WHEN grouping(account_id) = 0 THEN 'account' WHEN grouping(bank_name) = 0 THEN 'bank' ELSE 'all' END"
    scorecards = grouping_sets_with_total(
        fact,
        ["account_id", "bank_name"],
        expr(scope).alias("scope"),
        *cash_flow_aggregates("credit_amount", "debit_amount"),
        count_if("is_anomaly").alias("anomalies"),
    ).withColumnRenamed("row_count", "txn_count")
    return scorecards.select(
        "scope",
        "account_id",
        "bank_name",
        "income",
        "expense",
        "net",
        "txn_count",
        "anomalies",
    )


def spend_rollup(fact: DataFrame) -> DataFrame:
    """Build a spend cube by quarter, category and day type (weekend or weekday). Null marks a rolled-up dimension."""
    # The cube expands each input row into eight, so pre-aggregate payments to one row per account and cell.
    per_account = (
        fact.filter("debit_amount > 0")
        .groupBy(
            expr("concat(year(txn_date), '-Q', quarter(txn_date)) AS quarter_label"),
            "category",
            expr("if(dayofweek(txn_date) IN (1, 7), 'weekend', 'weekday') AS day_type"),
            "account_id",
        )
        .agg(F.sum("debit_amount").alias("spend"), count("*").alias("payments"))
    )
    return per_account.cube("quarter_label", "category", "day_type").agg(
        total("spend").alias("spend"),
        F.sum("payments").alias("payments"),
        count_distinct("account_id").alias("accounts"),
    )


def daily_balances(staged: DataFrame) -> DataFrame:
    """Return each account's last reported balance per day, forward-filled over days without transactions."""
    active_days = staged.groupBy("account_id", "txn_date").agg(
        expr(
            "max_by(balance, if(balance IS NULL, NULL, struct(_loaded_at, statement_id, seq))) AS last_balance"
        ),
        expr("count(*) AS txn_count"),
        total(expr("credit_amount - debit_amount")).alias("net_flow"),
    )
    account_window = Window.partitionBy("account_id").orderBy("txn_date")
    date_ranges = active_days.withColumns(
        {
            "closing_balance": last("last_balance", ignorenulls=True).over(
                account_window
            ),
            "last_day": coalesce(
                date_sub(lead("txn_date").over(account_window), 1), "txn_date"
            ),
        }
    )
    return date_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(last_day, txn_date))) AS days_on"
    ).selectExpr(
        "account_id",
        "date_add(txn_date, days_on) AS date_key",
        "closing_balance",
        "if(days_on = 0, txn_count, 0) AS txn_count",
        "if(days_on = 0, net_flow, 0) AS net_flow",
    )


def find_duplicate_payments(staged: DataFrame) -> DataFrame:
    """Find same-day payments of the same amount to one merchant, counting only those that changed the balance."""
    return (
        _payments(staged)
        .filter("merchant != ''")
        .groupBy("account_id", "txn_date", "merchant", "debit_amount")
        .agg(count_distinct("balance").alias("payments"))
        .filter("payments > 1")
        .withColumn(
            "excess_amount", expr("debit_amount * (payments - 1)").cast(MONEY_TOTAL)
        )
    )


def recurring_payments(
    staged: DataFrame, min_months: int = MIN_RECURRING_MONTHS
) -> DataFrame:
    """Find subscriptions and instalments: the same amount paid to the same merchant in consecutive months."""
    series_key = ("account_id", "merchant", "debit_amount")
    months = (
        _payments(staged)
        .filter("merchant != ''")
        .groupBy(*series_key, month_start("txn_date").alias("month"))
        .count()
    )
    # Gaps and islands: subtracting the row number maps consecutive months to the same value.
    island_key = add_months(
        "month", -row_number().over(Window.partitionBy(*series_key).orderBy("month"))
    )
    return (
        months.withColumn("run", island_key)
        .groupBy(*series_key, "run")
        .agg(
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("int(count(*)) AS months"),
            expr("sum(count) AS payments"),
        )
        .filter(col("months") >= min_months)
        .drop("run")
    )


def spend_by_historic_category(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly spend by each merchant's point-in-time category and current category.

    Payments that predate a merchant's first version are assigned to that version.
    """
    merchant_window = Window.partitionBy("merchant")
    versions = history.withColumns(
        {
            "is_first": col("valid_from") == F.min("valid_from").over(merchant_window),
            "category_now": max_by("category", "valid_from").over(merchant_window),
        }
    )
    # Pre-aggregate to one row per merchant and day to limit join skew from popular merchants.
    daily_spend = (
        _payments(staged)
        .groupBy("merchant", "txn_date")
        .agg(F.sum("debit_amount").alias("spend"), count("*").alias("payments"))
        .withColumn("moment", utc_midnight("txn_date"))
    )
    return (
        daily_spend.join(versions, "merchant")
        .filter(
            "(is_first OR valid_from <= moment) AND (valid_to IS NULL OR moment < valid_to)"
        )
        .groupBy(
            month_start("txn_date").alias("month"),
            col("category").alias("category_then"),
            "category_now",
        )
        .agg(total("spend").alias("spend"), F.sum("payments").alias("payments"))
    )
