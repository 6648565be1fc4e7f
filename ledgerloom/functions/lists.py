"""Helpers for exploding array columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode ``array_col`` into ``element_col``, with each element's 1-based position in ``position_col``."""
    # With a non-outer explode, Catalyst infers a filter on the array's size, which would evaluate the array twice.
    exploded_df = df.selectExpr(
        "*", f"posexplode_outer({array_col}) AS ({position_col}, {element_col})"
    ).filter(f"{position_col} IS NOT NULL")
    return exploded_df.withColumn(position_col, expr(f"{position_col} + 1")).drop(
        array_col
    )
