"""Read and write the user-editable CSV file of category rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    lower,
    nullif,
    raise_error,
)

from ledgerloom.functions.text import strip
from ledgerloom.schemas import CATEGORY_RULES
from ledgerloom.sources.tables import CSV_OPTIONS, SnapshotTable


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file with the header ``priority,category,keyword,requires_credit``.

    Keywords are lower-cased but never trimmed. Reading fails on another header, on a line with too few or too many
    fields, and on a priority that is not an integer.
    """
    raw_df = spark.read.csv(
        path,
        schema="priority string, category string, keyword string, requires_credit string",
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
    priority_error = raise_error(
        format_string("The priority of a rule must be an integer, not '%s'", "priority")
    )
    return raw_df.select(
        coalesce(col("priority").try_cast("int"), priority_error).alias("priority"),
        nullif("category", lit("")).alias("category"),
        nullif(lower("keyword"), lit("")).alias("keyword"),
        lower(strip("requires_credit")).eqNullSafe("true").alias("requires_credit"),
    )


def write_rule_file(rules: DataFrame, output_dir: str) -> None:
    """Export a rule table as CSV for editing, in the format that ``read_rule_file`` expects."""
    rules.select(*CATEGORY_RULES.names).write.options(**CSV_OPTIONS).csv(output_dir)


def seed_rules(table: SnapshotTable, path: str) -> None:
    """Replace the stored rules with those in a CSV file. An invalid file leaves the stored rules unchanged."""
    table.replace(read_rule_file(table.spark, path))
