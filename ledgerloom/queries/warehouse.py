"""Queries on the star schema and the jobs that write it."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.merchants import extract_warehouse_merchant
from ledgerloom.functions.money import total
from ledgerloom.operators import marts
from ledgerloom.plans import schedule
from ledgerloom.plans import warehouse as jobs
from ledgerloom.queries.common import (
    categorised,
    deliver,
    empty_warehouse,
    fact,
    landed,
    staged,
)
from ledgerloom.queries.ingestion import LOAD_TIME
from ledgerloom.schemas import MONEY_TOTAL
from ledgerloom.sources.inputs import read_input

BUILD_TIME = datetime(2026, 2, 1, tzinfo=UTC)

# The column summed for each table's control total, used to verify that no amounts were lost.
CONTROL_COLUMNS = {
    marts.FACT: "debit_amount",
    "agg_monthly_summary": "expense",
    "agg_category_spend": "total_amount",
}


def control_total(table_name: str) -> Column:
    """Return the sum of a table's control column, or null if it has none."""
    total_col = (
        total(CONTROL_COLUMNS[table_name])
        if table_name in CONTROL_COLUMNS
        else lit(None).cast(MONEY_TOTAL)
    )
    return total_col.alias("control_total")


def merchants_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the warehouse merchant name from each distinct narration in the landing table."""
    narrations = landed(spark, data_dir).select("narration").dropna().distinct()
    return narrations.withColumn("merchant", extract_warehouse_merchant("narration"))


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned landing rows, deduplicated across reloads, with transaction ID and merchant."""
    return staged(spark, data_dir)


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table with category, dimension keys and an anomaly flag based on account history."""
    return fact(spark, data_dir)


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension."""
    return marts.dim_merchant(marts.as_activity(staged(spark, data_dir)))


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension."""
    return marts.dim_category(categorised(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension. Staging is skipped because reloaded rows cannot change the date range."""
    return marts.dim_date(marts.as_activity(landed(spark, data_dir)))


def agg_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate income, expense, net amount and transaction count by month across all accounts."""
    return marts.agg_monthly_summary(marts.as_totals(staged(spark, data_dir)))


def agg_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount and transaction count by category across all accounts, largest first."""
    return marts.agg_category_spend(marts.as_totals(categorised(spark, data_dir)))


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's most frequent category."""
    return marts.dominant_category(marts.as_activity(categorised(spark, data_dir)))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then write and return an explanation for each anomalous transaction."""
    warehouse = empty_warehouse(spark)
    warehouse.fact.replace(fact(spark, data_dir))
    return jobs.store_explanations(warehouse)


def _built_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime
) -> jobs.Warehouse:
    """Create a warehouse with its own copy of the landing rows and rules in ``data_dir``, and run one build."""
    warehouse = empty_warehouse(spark)
    deliver(warehouse, data_dir, landed(spark, data_dir))
    jobs.build_warehouse(warehouse, run_at)
    return warehouse


def build_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime = BUILD_TIME
) -> DataFrame:
    """Build a warehouse and return the row count and control total of each output table."""
    warehouse = _built_warehouse(spark, data_dir, run_at)
    tables = {
        **warehouse.marts,
        "merchant_history": warehouse.history,
        "test_results": warehouse.test_results,
    }

    def get_table_metrics(table_name: str) -> DataFrame:
        agg_exprs = (
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            control_total(table_name),
        )
        return tables[table_name].read().agg(*agg_exprs)

    return reduce(DataFrame.union, map(get_table_metrics, tables))


def refresh_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime = LOAD_TIME
) -> DataFrame:
    """Load the uploads into a built warehouse and return fact metrics and inserted row counts by account and month."""
    warehouse = _built_warehouse(spark, data_dir, BUILD_TIME)
    schedule.refresh_warehouse(
        warehouse, read_input(spark, data_dir, "statement_files"), run_at
    )
    group_keys = ["account_id", month_start("txn_date").alias("month")]
    grouped_fact = warehouse.fact.read().groupBy(*group_keys)
    metrics_df = grouped_fact.agg(
        count("*").alias("txn_count"),
        count_if("is_anomaly").alias("anomalies"),
        total("credit_amount").alias("income"),
        total("debit_amount").alias("expense"),
    )
    inserted_counts_df = (
        warehouse.fact.read_batch(warehouse.fact.last_number())
        .groupBy(*group_keys)
        .count()
    )
    return metrics_df.join(
        inserted_counts_df, ["account_id", "month"], "left"
    ).selectExpr(
        "account_id",
        "month",
        "txn_count",
        "coalesce(count, 0) AS inserted",
        "anomalies",
        "income",
        "expense",
    )
