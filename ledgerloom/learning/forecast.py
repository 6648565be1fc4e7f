"""One-month-ahead expense forecasts per account.

The model is autoregressive in log space: the forecast is the account's historical mean, plus a drift term, plus a
coefficient (``part``) times the last month's deviation from that mean. The drift and coefficient are fitted by least
squares across all accounts, separately for each target month and using only earlier months.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, count, explode, expr, lag, lit

from ledgerloom.functions.dates import month_start
from ledgerloom.sources.scratch import checkpoint

MIN_HISTORY_MONTHS = 3


def forecast_monthly_expense(
    staged_df: DataFrame, target_months: Sequence[date]
) -> DataFrame:
    """Forecast each target month's expense for accounts with at least three earlier months of spending.

    ``target_months`` are first-of-month dates. For evaluation, the result also includes the month's actual expense,
    if any, and the most recent monthly expense before it.
    """
    grouped_debits = staged_df.filter("debit_amount > 0").groupBy(
        "account_id", month_start("txn_date").alias("month")
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    history_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly_df = checkpoint(
        grouped_debits.agg(
            expr("sum(debit_amount) AS expense"), expr("ln(sum(debit_amount)) AS level")
        ).withColumns(
            {
                "earlier_months": count("*").over(history_window),
                "mean_level": avg("level").over(history_window),
                "last_level": lag("level").over(account_window),
            }
        )
    )
    monthly_by_target_df = monthly_df.withColumn(
        "target", explode(lit(list(target_months)))
    )
    # One row per target month.
    coefficients_df = (
        monthly_by_target_df.filter(
            f"month < target AND earlier_months >= {MIN_HISTORY_MONTHS}"
        )
        .selectExpr(
            "target",
            "level - mean_level AS departure",
            "last_level - mean_level AS last_departure",
        )
        .groupBy("target")
        .agg(
            expr(
                "least(greatest(regr_slope(departure, last_departure), 0), 1) AS part"
            ),
            expr("avg(departure) AS departure"),
            expr("avg(last_departure) AS last_departure"),
        )
        .selectExpr("target", "part", "departure - part * last_departure AS drift")
    )
    history_df = monthly_by_target_df.groupBy("account_id", "target").agg(
        expr("count_if(month < target) AS earlier_months"),
        expr("avg(if(month < target, level, NULL)) AS mean_level"),
        expr("max(if(month = target, expense, NULL)) AS actual_expense"),
        expr("max_by(expense, if(month < target, month, NULL)) AS last_expense"),
    )
    forecast_expr = "exp(mean_level + coalesce(drift + part * (ln(last_expense) - mean_level), 0)) AS forecast"
    return (
        history_df.filter(col("earlier_months") >= MIN_HISTORY_MONTHS)
        .join(broadcast(coefficients_df), "target", "left")
        .selectExpr(
            "account_id",
            "target AS month",
            "actual_expense",
            "last_expense",
            forecast_expr,
        )
    )
