"""Subtotals with a grand total row that is returned even for empty input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, grouping_id, lit


def grouping_sets_with_total(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and ``row_count`` grouped by each of ``keys`` separately, plus a grand total.

    Spark's grouping sets return no total for empty input, so this adds a placeholder row of nulls that aggregates ignore.
    """
    placeholder = df.sparkSession.sql("SELECT false AS _is_real")
    padded = df.withColumn("_is_real", lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    is_total = (grouping_id() == 2 ** len(keys) - 1).alias("_is_total")
    grouped = padded.groupingSets([*([key] for key in keys), []], *keys)
    aggregated = grouped.agg(
        *aggregates, count_if("_is_real").alias("row_count"), is_total
    )
    return aggregated.filter("row_count > 0 OR _is_total").drop("_is_total")
