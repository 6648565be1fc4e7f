"""Per-statement report queries."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from ledgerloom.operators import audits, ledger, summaries
from ledgerloom.operators.anomalies import debit_baselines
from ledgerloom.plans import report
from ledgerloom.queries.common import rulebook
from ledgerloom.sources.inputs import read_input
from ledgerloom.sources.scratch import (
    checkpoint,
    materialise,
    unique_scratch_name,
    unique_scratch_path,
)
from ledgerloom.sources.tables import SnapshotTable

FIRST_REPORT_RUN = datetime(2026, 3, 1, tzinfo=UTC)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "parsed_transactions")


def _deduplicated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.deduplicate_statement_rows(_parsed(spark, data_dir))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.build_ledger(_parsed(spark, data_dir), rulebook(spark, data_dir))


def _round_trip_json(rows: DataFrame, name: str) -> DataFrame:
    return SnapshotTable(
        rows.sparkSession,
        unique_scratch_path(rows.sparkSession, name),
        file_format="json",
    ).replace(rows)


def analyse_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report job on the uploaded files and return each file's status and headline."""
    files, rules = (
        read_input(spark, data_dir, name)
        for name in ("statement_files", "category_rules")
    )
    output_path = unique_scratch_path(spark, "reports")
    namespace = unique_scratch_name("reports")
    return report.analyse_statements(
        files, output_path, rules, namespace=namespace
    ).select(*report.OUTCOME_COLUMNS)


def published_reports(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_REPORT_RUN
) -> DataFrame:
    """Return row and statement counts for each published report table after each of two runs.

    The first run processes files modified before ``first_run``, and the second processes all files. The counts are
    read through the catalog from a separate session.
    """
    files, rules = (
        read_input(spark, data_dir, name)
        for name in ("statement_files", "category_rules")
    )
    output_path = unique_scratch_path(spark, "reports")
    namespace = unique_scratch_name("reports")
    reader_session = spark.newSession()
    run_counts = []
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )

    def get_table_counts(run_no: int, table_name: str) -> DataFrame:
        return reader_session.table(f"{namespace}.{table_name}").agg(
            lit(run_no).alias("run_no"),
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("statement_id").alias("statements"),
        )

    table_names = [name for name, job in report.OUTPUTS.items() if job == "report"]
    for run_no, run_files in enumerate(
        (files.filter(col("modification_time") < lit(first_run)), files), start=1
    ):
        report.analyse_statements(run_files, output_path, rules, namespace=namespace)
        run_counts.append(
            materialise(
                reduce(
                    DataFrame.union, map(partial(get_table_counts, run_no), table_names)
                ),
                spark,
            )
        )
    return reduce(DataFrame.union, run_counts)


def profile_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offline profiling job on the uploaded files and return each file's status and nested profile."""
    files, rules = (
        read_input(spark, data_dir, name)
        for name in ("statement_files", "category_rules")
    )
    output_path = unique_scratch_path(spark, "profiles")
    namespace = unique_scratch_name("profiles")
    profiles = report.profile_statements(files, output_path, rules, namespace=namespace)
    return profiles.drop("account_id", "path", "modification_time")


def merchants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant name shown in reports for each parsed transaction."""
    return ledger.with_merchant(_parsed(spark, data_dir)).select(
        "statement_id", "seq", "merchant"
    )


def categorise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each parsed transaction using the keyword rules."""
    categorised_df = rulebook(spark, data_dir).categorise(
        _parsed(spark, data_dir), "credit"
    )
    return categorised_df.select("statement_id", "seq", "category")


def statement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's cleaned transactions in date order, with merchant, category and anomaly flag."""
    return ledger.as_shown(
        ledger.numbered_ledger(_parsed(spark, data_dir), rulebook(spark, data_dir))
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate income, expense and net amount by statement and month."""
    return summaries.monthly_summary(_deduplicated_rows(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount and transaction count by statement and category, largest first."""
    return summaries.category_summary(
        rulebook(spark, data_dir).categorise(
            _deduplicated_rows(spark, data_dir), "credit"
        )
    )


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by spend for each statement."""
    return summaries.top_merchants(
        ledger.with_merchant(_deduplicated_rows(spark, data_dir))
    )


def spending_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine summary metrics for each statement."""
    return summaries.spending_stats(_deduplicated_rows(spark, data_dir))


def debit_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline debit amount and anomaly threshold for each statement."""
    return debit_baselines(
        _deduplicated_rows(spark, data_dir), ["statement_id"], "debit"
    )


def statement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's anomalous debits, largest first, each with a human-readable reason."""
    anomalies_df = checkpoint(_ledger(spark, data_dir).filter("is_anomaly"))
    return summaries.ranked_anomalies(anomalies_df).drop(*summaries.BASELINE_METRICS)


def statement_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's headline and summary message after a JSON round trip."""
    return _round_trip_json(
        summaries.with_message(summaries.headlines(_ledger(spark, data_dir))),
        "headlines",
    )


def statement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per statement with its period, totals and lists, after a JSON round trip."""
    ledger_df = _ledger(spark, data_dir).select(*summaries.PROFILE_INPUT)
    return _round_trip_json(
        summaries.statement_profiles(checkpoint(ledger_df)), "profiles"
    )


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where a statement's running balance does not reconcile."""
    return ledger.find_balance_mismatches(_parsed(spark, data_dir))


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row, merchant, category and flag mismatches between the report and the warehouse, per statement."""
    return audits.path_reconciliation(
        _parsed(spark, data_dir), rulebook(spark, data_dir)
    )
