"""Bank classification from word positions, for statements whose bank name is missing or misleading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, sqrt

from ledgerloom.operators.layouts import UNKNOWN_BANK
from ledgerloom.sources.scratch import checkpoint

# Bin width, in points, for the words' left edges. Off-page positions are clamped to the first or last bin.
BIN_WIDTH = 2
NUM_BINS = 400


def _build_layout_vectors(page_words_df: DataFrame) -> DataFrame:
    """Build a unit vector per statement, with one row per non-empty bin holding the square root of its word fraction."""
    bin_index = expr(
        f"floor(least(greatest(x0 / {BIN_WIDTH}, 0), {NUM_BINS - 1})) AS strip"
    )
    counts_df = page_words_df.groupBy("statement_id", bin_index).count()
    word_fraction = col("count") / F.sum("count").over(
        Window.partitionBy("statement_id")
    )
    return counts_df.select(
        "statement_id", "strip", sqrt(word_fraction).alias("weight")
    )


def predict_bank_from_layout(
    statements_df: DataFrame, page_words_df: DataFrame
) -> DataFrame:
    """Predict each statement's bank with a nearest-centroid classifier using cosine similarity.

    ``statements_df`` comes from ``detect_banks``; statements with no words are omitted. Centroids are stored as sums,
    so a statement can be subtracted from its own bank's centroid. This gives leave-one-out predictions from a single
    training pass.
    """
    vectors_df = checkpoint(
        _build_layout_vectors(page_words_df).join(
            statements_df.select("statement_id", "bank_name"), "statement_id"
        )
    )
    # Safe to broadcast: there are at most NUM_BINS rows per bank, regardless of the number of statements.
    centroids_df = (
        vectors_df.filter(col("bank_name") != UNKNOWN_BANK)
        .groupBy(col("bank_name").alias("candidate"), "strip")
        .agg(expr("sum(weight) AS summed"), expr("sum(weight * weight) AS squared"))
        .groupBy("candidate")
        .agg(
            expr("map_from_entries(collect_list(struct(strip, summed))) AS sums"),
            expr("sum(summed * summed) AS squared_length"),
            expr("rint(sum(squared)) AS examples"),
        )
        .selectExpr("*", f"explode(sequence(0L, {NUM_BINS - 1})) AS strip")
        .selectExpr(
            "candidate",
            "strip",
            "coalesce(sums[strip], 0) AS summed",
            "squared_length",
            "examples",
        )
    )
    dot_products_df = (
        vectors_df.join(broadcast(centroids_df), "strip", "left")
        .groupBy("statement_id", "bank_name", "candidate", "squared_length", "examples")
        .agg(expr("sum(weight * summed) AS product"))
    )
    cosine_expr = """
        CASE WHEN candidate != bank_name THEN product / sqrt(squared_length)
             WHEN examples > 1 THEN (product - 1) / sqrt(squared_length - 2 * product + 1) END
    """
    return (
        dot_products_df.withColumn("cosine", expr(cosine_expr))
        .groupBy("statement_id", expr("bank_name AS detected_bank"))
        .agg(
            expr(
                "max_by(candidate, if(cosine IS NULL, NULL, struct(cosine, candidate))) AS predicted_bank"
            )
        )
    )
