"""Approximate aggregations using mergeable sketches: each task shuffles a fixed-size summary instead of raw values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    lit,
)

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.merchants import extract_warehouse_merchant
from ledgerloom.functions.outliers import to_paise
from ledgerloom.operators.grand_totals import grouping_sets_with_total
from ledgerloom.schemas import MONEY

# 2**14 registers: a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_096
# The count error is at most 0.03% of the total row count.
TRACKED_MERCHANTS = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_reach(landed: DataFrame) -> DataFrame:
    """Estimate distinct merchant and account counts per month and overall (labelled ``all``).

    Reloaded duplicates do not affect distinct counts, so this reads landed rows and skips the staging shuffle.
    """
    # Add a prefix because the HLL sketch ignores empty strings, and an empty name counts as a merchant.
    merchant = concat(lit(":"), extract_warehouse_merchant("narration"))
    monthly_sketches = landed.groupBy(month_start("txn_date").alias("month")).agg(
        hll_sketch_agg(merchant, DISTINCT_SKETCH_BITS).alias("merchants"),
        hll_sketch_agg("account_id", DISTINCT_SKETCH_BITS).alias("accounts"),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("merchants", "accounts")
    )
    periods = grouping_sets_with_total(monthly_sketches, ["month"], *estimates)
    return periods.selectExpr(
        "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period_label",
        "merchants",
        "accounts",
    )


def debit_quantiles(categorised: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of debits per category; each is an observed amount."""
    sketches = (
        categorised.filter("debit_amount > 0")
        .groupBy("category")
        .agg(
            count("*").alias("debit_count"),
            kll_sketch_agg_bigint(to_paise("debit_amount"), QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    quantiles = (
        expr(f"kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01")
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    )
    return sketches.select("category", "debit_count", *quantiles)


def frequent_merchants(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every merchant with at least ``min_share`` of all transactions, with its estimated count.

    The threshold is lowered to 90% of ``min_share`` to avoid false negatives from sketch error.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError(f"The sketch resolves shares from 0.005 to 1, not {min_share}")
    share_threshold = 0.9 * min_share
    summary = staged.filter("narration IS NOT NULL").agg(
        count("*").alias("txn_count"),
        expr(
            f"approx_top_k(merchant, {int(2 / share_threshold)}, {TRACKED_MERCHANTS}) AS frequent"
        ),
    )
    return (
        summary.selectExpr("txn_count", "inline(frequent)")
        .filter(col("count") >= col("txn_count") * share_threshold)
        .selectExpr("item AS merchant", "count AS estimated_count")
    )
