"""Streaming jobs that incrementally update totals, merchants and alerts from landed rows.

There is no watermark: a statement can be reloaded or arrive a year late, and no row may be dropped or counted twice.
The deduplication state therefore retains a 16-byte hash of every transaction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import month_start, to_utc_date
from ledgerloom.functions.merchants import extract_warehouse_merchant
from ledgerloom.functions.money import cash_flow_aggregates
from ledgerloom.functions.outliers import (
    DEFAULT_Z_THRESHOLD,
    MOMENT_COLUMNS,
    baseline_columns,
    cutoff_paise,
    to_paise,
)
from ledgerloom.operators.anomalies import debit_moments, sum_moments
from ledgerloom.operators.layouts import UNKNOWN_BANK
from ledgerloom.operators.marts import (
    LOAD_ORDER,
    ACCOUNT_SCOPE,
    as_activity,
    dim_merchant,
    dedup_hash,
)
from ledgerloom.operators.skew import SALT_COLUMN, statement_salt, with_running_sums
from ledgerloom.sources.scratch import checkpoint
from ledgerloom.sources.tables import SnapshotTable, Table
from ledgerloom.streaming.batches import EVERY_MINUTE, start
from ledgerloom.streaming.upserts import UpsertTable


def monthly_totals_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that ``stream_monthly_summary`` maintains."""
    return UpsertTable(spark, f"{output}/monthly_totals", ["account_id", "month"])


def merchant_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that ``stream_merchant_upsert`` maintains."""
    return UpsertTable(spark, f"{output}/merchants", ["merchant_name"])


def alert_table(spark: SparkSession, output: str) -> Table:
    """Return the table that ``stream_anomaly_alerts`` appends to."""
    return Table(spark, f"{output}/alerts")


def load_monitor_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that ``stream_load_monitor`` maintains."""
    return UpsertTable(spark, f"{output}/daily_loads", ["load_date", "bank_name"])


def deduplicate_transactions(landed_df: DataFrame) -> DataFrame:
    """Emit each transaction once, in the first micro-batch that contains it.

    Rows are first deduplicated within each input partition, so heavily duplicated transactions do not cause skew.
    """
    salted_df = landed_df.select(
        "*", dedup_hash().alias("_digest"), spark_partition_id().alias(SALT_COLUMN)
    )
    return (
        salted_df.dropDuplicates(["_digest", SALT_COLUMN])
        .dropDuplicates(["_digest"])
        .drop("_digest", SALT_COLUMN)
    )


def stream_monthly_summary(
    landed_df: DataFrame, output: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain each account's monthly income, expense, net and transaction count."""
    by_month = deduplicate_transactions(landed_df).groupBy(
        "account_id", month_start("txn_date").alias("month")
    )
    totals_df = by_month.agg(
        *cash_flow_aggregates("credit", "debit"), count("*").alias("txn_count")
    )
    return monthly_totals_table(landed_df.sparkSession, output).follow(totals_df, every)


def stream_merchant_upsert(
    landed_df: DataFrame, output: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Upsert the merchant dimension: insert new merchants, and update the counts and dates of existing ones."""
    activity_df = as_activity(
        deduplicate_transactions(landed_df).withColumn(
            "merchant", extract_warehouse_merchant("narration")
        )
    )
    return merchant_table(landed_df.sparkSession, output).follow(
        dim_merchant(activity_df), every
    )


def detect_load_anomalies(
    debits_df: DataFrame, baseline_df: DataFrame | None, z: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Return the debits that are outliers among their account's debits up to and including their own load.

    ``baseline_df`` holds each account's summed ``MOMENT_COLUMNS`` from before all rows in ``debits_df``.
    """
    key_cols = ["account_id", "_loaded_at", SALT_COLUMN]
    salted_df = debits_df.withColumn(SALT_COLUMN, statement_salt())
    moments_df = debit_moments(salted_df, key_cols, "debit_amount")
    if baseline_df is not None:
        # Baseline rows have a null load time, so they sort before every load.
        moments_df = moments_df.unionByName(baseline_df, allowMissingColumns=True)
    minute_bucket = expr(f"coalesce(unix_seconds(_loaded_at) div 60, {-(2**63)}L)")
    cumulative_df = with_running_sums(
        moments_df,
        ["account_id"],
        [minute_bucket],
        ["_loaded_at"],
        {name: col(name) for name in MOMENT_COLUMNS},
    )
    thresholds_df = cumulative_df.select(
        *key_cols,
        cutoff_paise(z).alias("cutoff"),
        baseline_columns(z)["threshold"].alias("threshold"),
    )
    return (
        salted_df.join(checkpoint(thresholds_df), key_cols)
        .filter(to_paise("debit_amount") > col("cutoff"))
        .select(
            "statement_id",
            "seq",
            "_loaded_at",
            "account_id",
            "txn_date",
            "debit_amount",
            "threshold",
        )
    )


def stream_anomaly_alerts(
    landed_df: DataFrame,
    output: str,
    z: float = DEFAULT_Z_THRESHOLD,
    every: str | None = EVERY_MINUTE,
) -> StreamingQuery:
    """Append an alert for every debit that is an outlier against its account's history as of its load time.

    As long as loads arrive complete and in order, the alerts do not depend on micro-batch boundaries.
    """
    alerts = alert_table(landed_df.sparkSession, output)
    baselines = SnapshotTable(landed_df.sparkSession, f"{output}/alert_baselines")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        debits_df = checkpoint(batch_df)
        baseline_df = baselines.read_batch(batch_id - 1) if batch_id else None
        moments_df = debit_moments(debits_df, ACCOUNT_SCOPE, "debit_amount")
        alerts.append(detect_load_anomalies(debits_df, baseline_df, z), batch_id)
        baselines.replace(
            sum_moments(
                moments_df.unionByName(baseline_df) if batch_id else moments_df,
                ACCOUNT_SCOPE,
            ),
            batch_id,
        )

    # Unlike dropDuplicates, an aggregation can pick the earliest load among a batch's duplicates. In a streaming
    # query, current_timestamp identifies the micro-batch and is stable across replays.
    by_txn = (
        landed_df.filter("debit > 0")
        .withColumn("_batch", current_timestamp())
        .groupBy(dedup_hash())
    )
    earliest_record = F.min(
        struct(
            *LOAD_ORDER, "account_id", "txn_date", col("debit").alias("debit_amount")
        )
    )
    deduped_df = by_txn.agg(
        expr("min(_batch) = max(_batch) AS _is_new"), earliest_record.alias("first")
    )
    return start(
        deduped_df.filter("_is_new").select("first.*"), alerts.path, write_batch, every
    )


def stream_load_monitor(
    landed_df: DataFrame, output: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Count landed and incomplete rows per UTC load date and bank, including reloads."""
    daily_loads_df = landed_df.groupBy(
        to_utc_date("_loaded_at").alias("load_date"),
        coalesce("bank_name", lit(UNKNOWN_BANK)).alias("bank_name"),
    ).agg(
        expr("count(*) AS rows_landed"),
        expr("count_if(narration IS NULL OR balance IS NULL) AS incomplete_rows"),
        expr("min(txn_date) AS oldest_txn_date"),
        expr("max(_loaded_at) AS last_loaded_at"),
    )
    return load_monitor_table(landed_df.sparkSession, output).follow(
        daily_loads_df, every
    )
