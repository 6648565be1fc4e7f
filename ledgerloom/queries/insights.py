"""Analytical queries over the full transaction history."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import anomalies, insights, marts, sketches
from ledgerloom.plans import questions
from ledgerloom.queries.common import categorised, empty_warehouse, fact, landed, staged
from ledgerloom.queries.quality import warehouse_with_marts

COMMON_QUESTIONS = {
    "In which months did spending exceed income?": (
        "SELECT month, income, expense FROM agg_monthly_summary WHERE net < 0 ORDER BY month"
    ),
    "Where does the money go?": (
        "SELECT category, total_amount FROM agg_category_spend WHERE category_group = 'Expense' ORDER BY rank, category"
    ),
    "Which merchants appear most often?": (
        "SELECT merchant_name, txn_count, last_seen_date FROM dim_merchant ORDER BY txn_count DESC, merchant_name"
    ),
    "On which day of the week is most spent?": """
        SELECT day_name, sum(spend) AS spend
        FROM (SELECT txn_date, sum(debit_amount) AS spend FROM fct_transactions GROUP BY txn_date)
        JOIN dim_date ON txn_date = date_key
        GROUP BY day_name ORDER BY spend DESC, day_name
    """,
    "Which unusual payments were the largest?": """
        SELECT account_id, txn_date, merchant, debit_amount FROM fct_transactions
        WHERE is_anomaly ORDER BY debit_amount DESC, account_id, txn_date, merchant
    """,
}


def _stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_warehouse(spark).fact.append(fact(spark, data_dir))


def ask_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and run the ``COMMON_QUESTIONS`` queries against them, limited to 100 rows each."""
    return questions.answer_all(warehouse_with_marts(spark, data_dir), COMMON_QUESTIONS)


def category_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly food spending per account."""
    return questions.category_spend_by_month(_stored_fact(spark, data_dir))


def account_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top five merchants by spending."""
    return questions.top_merchants(_stored_fact(spark, data_dir))


def income_vs_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly income and expense per account."""
    return questions.income_vs_expense(_stored_fact(spark, data_dir))


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's flagged transactions, largest first, up to the 100-row result limit."""
    return questions.flagged_transactions(_stored_fact(spark, data_dir))


def dashboard_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise income, expense, net and anomalies per account, per bank and overall."""
    return insights.dashboard_scorecards(marts.stage_and_flag(landed(spark, data_dir)))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by quarter, category and weekend flag, including all subtotals."""
    return insights.spend_rollup(categorised(spark, data_dir))


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's closing balance for every calendar day."""
    return insights.daily_balances(staged(spark, data_dir))


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely accidental duplicate payments."""
    return insights.find_duplicate_payments(staged(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring payments such as subscriptions and instalments."""
    return insights.recurring_payments(staged(spark, data_dir))


def anomaly_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much would be flagged at each anomaly threshold."""
    return anomalies.anomaly_sensitivity(staged(spark, data_dir))


def masked_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous payments, including those masked by a few extreme outliers."""
    return anomalies.masked_anomalies(staged(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active merchants and accounts, per month and overall."""
    return sketches.monthly_reach(landed(spark, data_dir))


def approx_debit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of debit amounts per category."""
    return sketches.debit_quantiles(categorised(spark, data_dir))


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 1% of all transactions, with approximate counts."""
    return sketches.frequent_merchants(staged(spark, data_dir))
