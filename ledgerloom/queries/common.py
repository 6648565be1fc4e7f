"""Input and setup helpers shared by the queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.categories import RuleSet
from ledgerloom.operators.marts import fct_transactions, stage, stage_and_categorise
from ledgerloom.plans.loading import land
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import read_input
from ledgerloom.sources.scratch import unique_scratch_name, unique_scratch_path


def rulebook(
    spark: SparkSession, data_dir: str, table_name: str = "category_rules"
) -> RuleSet:
    """Load one of the two rule tables in ``data_dir`` as a ``RuleSet``."""
    return RuleSet(read_input(spark, data_dir, table_name))


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table from ``data_dir``."""
    return read_input(spark, data_dir, "raw_transactions")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the landing table."""
    return stage(landed(spark, data_dir))


def categorised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, stage and categorise the landing table."""
    return stage_and_categorise(landed(spark, data_dir), rulebook(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table from the landing table."""
    return fct_transactions(landed(spark, data_dir), rulebook(spark, data_dir))


def empty_warehouse(spark: SparkSession, single_owner: bool = False) -> Warehouse:
    """Create an isolated scratch warehouse and namespace for a single query."""
    return Warehouse(
        spark,
        unique_scratch_path(spark, "warehouse"),
        single_owner,
        unique_scratch_name("analytics"),
    )


def deliver(
    warehouse: Warehouse,
    data_dir: str,
    incoming_df: DataFrame,
    rules: str = "category_rules",
) -> None:
    """Append ``incoming_df`` to the landing table and seed the warehouse with the ``rules`` table from ``data_dir``."""
    seed_rules = partial(
        warehouse.rules.replace, read_input(warehouse.spark, data_dir, rules)
    )
    run_concurrently(
        warehouse.spark, partial(land, warehouse.landing, incoming_df), seed_rules
    )
