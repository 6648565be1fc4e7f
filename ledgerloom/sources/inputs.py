"""Read input tables from a data folder, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import INPUT_TABLES
from ledgerloom.session import apply_defaults


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return (
        apply_defaults(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
