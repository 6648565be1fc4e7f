"""Queries that train a model and return its predictions on unseen data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.learning import categories, forecast, layouts, segments
from ledgerloom.operators.extraction import detect_banks
from ledgerloom.queries.common import categorised, staged
from ledgerloom.sources.inputs import read_input

HOLDOUT_START = date(2025, 7, 1)
BACK_TEST_MONTHS = (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1))


def learn_categories(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict a category for each holdout transaction, training on earlier transactions that matched a rule."""
    return categories.predict_categories(categorised(spark, data_dir), holdout_start)


def learn_bank_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's bank as predicted from word positions, alongside the bank detected from its text."""
    statements_df = detect_banks(read_input(spark, data_dir, "page_text"))
    return layouts.predict_bank_from_layout(
        statements_df, read_input(spark, data_dir, "page_words")
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by category mix."""
    return segments.cluster_accounts(categorised(spark, data_dir))


def forecast_monthly_expense(
    spark: SparkSession, data_dir: str, target_months: Sequence[date] = BACK_TEST_MONTHS
) -> DataFrame:
    """Return one-month-ahead expense forecasts for each account, alongside the actuals."""
    return forecast.forecast_monthly_expense(staged(spark, data_dir), target_months)
