"""Queries that run data quality checks on the marts and audit loads and rules."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import audits, linking, marts, quality
from ledgerloom.plans.warehouse import Warehouse, check_warehouse, store_marts
from ledgerloom.queries.common import (
    categorised,
    empty_warehouse,
    fact,
    landed,
    rulebook,
    staged,
)
from ledgerloom.sources.inputs import read_input
from ledgerloom.sources.scratch import materialise

CHECK_TIME = datetime(2026, 1, 8, tzinfo=UTC)


def warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing only the six marts."""
    warehouse = empty_warehouse(spark)
    fact_df = warehouse.fact.replace(fact(spark, data_dir))
    store_marts(warehouse, marts.DIMENSIONS, marts.as_activity(fact_df))
    store_marts(warehouse, marts.AGGREGATES, marts.as_totals(fact_df))
    return warehouse


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, run all 36 data tests on them, and return the stored results."""
    warehouse = warehouse_with_marts(spark, data_dir)
    check_warehouse(warehouse)
    return warehouse.test_results.read()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart rows with a null in a required column."""
    fact_df = fact(spark, data_dir).select(*quality.NOT_NULL[marts.FACT])
    return quality.missing_values(marts.star_schema(materialise(fact_df)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each mart."""
    fact_df = fact(spark, data_dir).select("transaction_id", *marts.MART_INPUTS)
    return quality.find_duplicate_keys(marts.star_schema(materialise(fact_df)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories and category groups that are not among the accepted values."""
    categories_df = materialise(categorised(spark, data_dir).select("category"))
    return quality.unaccepted_values(
        {marts.FACT: categories_df, "dim_category": marts.dim_category(categories_df)}
    )


def check_debit_xor_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that have both a debit and a credit amount."""
    return quality.find_debit_credit_conflicts(staged(spark, data_dir))


def check_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Check whether the latest load is more than two days old, for the landing table and for each account."""
    return quality.load_freshness(landed(spark, data_dir), checked_at)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total rows, new rows and arrival delay for each load."""
    return audits.load_audit(landed(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that are byte-for-byte duplicates of an earlier upload."""
    return audits.find_duplicate_uploads(read_input(spark, data_dir, "statement_files"))


def misfiled_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that appear to have been uploaded under the wrong account."""
    return audits.misfiled_statements(landed(spark, data_dir))


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each account's history that no loaded statement covers."""
    return audits.statement_coverage(landed(spark, data_dir))


def overlapping_statement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statements that share transactions."""
    return linking.overlapping_statement_groups(landed(spark, data_dir))


def merchant_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelt and truncated merchant names and propose a canonical name for each group."""
    return linking.merchant_variant_groups(staged(spark, data_dir))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each keyword rule matches and actually categorises, to find unused and shadowed rules."""
    return audits.rule_coverage(staged(spark, data_dir), rulebook(spark, data_dir))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the category changes that would result from replacing the current rules with the revised ones."""
    rule_sets = (
        rulebook(spark, data_dir, name) for name in ("category_rules", "revised_rules")
    )
    return audits.rule_change_impact(staged(spark, data_dir), *rule_sets)


def uncategorised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 merchants by spending not matched by any rule."""
    return audits.uncategorised_merchants(categorised(spark, data_dir))
