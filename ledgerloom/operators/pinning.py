"""Optimiser barriers that stop Catalyst from evaluating an expensive column more than once.

Catalyst inlines a column's expression into the filters, join keys and lambdas that use it. For merchants and
categories this repeats every regex and keyword search, once per element inside a lambda. Catalyst cannot inline
a generator's output, so these helpers pass the value through one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_materialised_column(
    df: DataFrame, name: str, value: Column | str
) -> DataFrame:
    """Add a column that downstream operators reuse instead of recomputing."""
    return df.withColumn(name, explode(array(value)))


def materialise_column(df: DataFrame, name: str) -> DataFrame:
    """Materialise an existing column so that downstream operators do not recompute it."""
    return with_materialised_column(df, name, name)
