"""Account segmentation by the distribution of payments across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, map_keys

from ledgerloom.functions.text import sql_string_literal
from ledgerloom.learning.categories import MAX_ITERATIONS
from ledgerloom.sources.scratch import checkpoint

NUM_SEGMENTS = 4


def cluster_accounts(
    categorised_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Cluster accounts that have payments using k-means, with each category's share of the payment count as features."""
    payment_counts_df = (
        categorised_df.filter("debit_amount > 0")
        .groupBy("account_id", "category")
        .count()
    )
    category_counts = expr(
        "map_from_entries(collect_list(struct(category, count))) AS counts"
    )
    accounts_df = checkpoint(
        payment_counts_df.groupBy("account_id").agg(
            F.sum("count").alias("payments"), category_counts
        )
    )
    # Safe to collect: the number of categories is bounded by the rules.
    categories = sorted(
        row[0]
        for row in accounts_df.select(explode(map_keys("counts"))).distinct().collect()
    )
    if not categories:
        return accounts_df.selectExpr("account_id", "payments", "1 AS segment")
    share_exprs = ", ".join(
        f"coalesce(counts[{sql_string_literal(category)}], 0) / payments"
        for category in categories
    )
    features_df = accounts_df.withColumn(
        "features", array_to_vector(expr(f"array({share_exprs})"))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS).fit(features_df)
    return model.transform(features_df).selectExpr(
        "account_id", "payments", "prediction + 1 AS segment"
    )
