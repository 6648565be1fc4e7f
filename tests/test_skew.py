"""Verify that the skew mitigation helpers match the standard windows and joins they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    row_number,
    spark_partition_id,
    struct,
)

from ledgerloom.operators import skew
from ledgerloom.plans.incremental import filter_new_facts
from ledgerloom.sources.scratch import materialise
from tests.builders import table, values

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame of 3,000 rows, half of which share one key."""
    return spark.range(-1000, 2000).selectExpr(
        "if(id % 2 = 0, 0, id % 97) AS key", "id", "hash(id) % 50 AS value"
    )


def largest_task_share(df) -> float:
    partition_sizes = values(
        df.groupBy(spark_partition_id()).agg(count("result").alias("size")), "size"
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_keep_first_treats_nulls_as_equal(spark):
    df = table(
        spark,
        "key string, place int, note string",
        [("a", 2, "x"), ("a", 1, None), (None, 4, "y")] * 2,
    )
    assert values(skew.keep_first(df, ["key"], ["place"])) == [
        (None, 4, "y"),
        ("a", 1, None),
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_group_totals_match_window_aggregates(rows, keys):
    rows = rows.withColumn("key", expr("nullif(key, 5)"))
    totals_df = skew.with_group_totals(
        rows,
        keys,
        skew.hash_salt("id"),
        {"sum": (F.sum, "value"), "max": (F.max, "id")},
    )
    window = Window.partitionBy(*keys)
    assert values(totals_df) == values(
        rows.select("*", F.sum("value").over(window), F.max("id").over(window))
    )


def test_salted_join_matches_unsalted_join(rows):
    key_counts_df = rows.filter("key < 40").groupBy("key").count()
    joined_df = skew.salted_join(rows, key_counts_df, ["key"], skew.hash_salt("value"))
    assert values(joined_df.drop(skew.SALT_COLUMN)) == values(
        rows.join(key_counts_df, "key")
    )


@pytest.mark.parametrize("max_broadcast, is_broadcast", [(3, True), (2, False)])
def test_filter_by_keys_broadcasts_only_within_threshold(
    spark, rows, configure, max_broadcast, is_broadcast
):
    configure(SHUFFLE_JOIN_CONF)
    filtered_df = skew.filter_by_keys(
        rows, spark.range(3).toDF("key"), skew.hash_salt("id"), max_broadcast
    )
    assert values(filtered_df) == values(rows.filter("key IN (0, 1, 2)"))
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_row_numbers_match_window_row_number(rows):
    numbered_df = skew.with_row_number(
        rows, ["key"], [expr("value div 10")], ["value", "id"], "number"
    )
    expected_df = rows.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert values(numbered_df) == values(expected_df)


def test_row_numbers_and_totals_match_windows_and_distribute_hot_key(rows, configure):
    configure(SHUFFLE_JOIN_CONF)
    aggregations = {"sum": (F.sum, "value")}
    derived_columns = {"twice": col("sum") * 2}
    result_df = skew.with_row_number_and_totals(
        rows,
        ["key"],
        [expr("id div 16")],
        ["id"],
        "result",
        aggregations,
        derived_columns,
    )
    window = Window.partitionBy("key")
    expected_df = rows.select(
        "*", F.sum("value").over(window) * 2, row_number().over(window.orderBy("id"))
    )
    assert values(result_df) == values(expected_df)
    assert largest_task_share(result_df) < 0.2


def test_running_sums_include_ties(rows):
    running_sums_df = skew.with_running_sums(
        rows, ["key"], [expr("value div 10")], ["value"], {"sum": col("id")}
    )
    assert values(running_sums_df) == values(
        rows.select("*", F.sum("id").over(Window.partitionBy("key").orderBy("value")))
    )


def test_previous_row_matches_lag_across_empty_buckets(rows):
    lagged_df = skew.with_previous_row(
        rows, ["key"], [expr("id div 16")], "id", ["value"]
    )
    previous_row = lag(struct("id", "value")).over(
        Window.partitionBy("key").orderBy("id")
    )
    assert values(lagged_df) == values(rows.withColumn("previous", previous_row))


def test_hot_key_is_distributed_across_tasks(rows, configure):
    configure(SHUFFLE_JOIN_CONF)
    baseline_df = rows.withColumn("result", F.sum("id").over(Window.partitionBy("key")))
    totals_df = skew.with_group_totals(
        rows, ["key"], skew.hash_salt("id"), {"result": (F.sum, "id")}
    )
    numbered_df = skew.with_row_number(
        rows, ["key"], [expr("id div 16")], ["id"], "result"
    )
    filtered_df = skew.filter_by_keys(
        rows.withColumn("result", col("id")),
        rows.select("key").distinct(),
        skew.hash_salt("id"),
        0,
    )
    assert largest_task_share(baseline_df) > 0.5
    assert largest_task_share(filtered_df) < 0.2
    assert largest_task_share(totals_df) < 0.2
    assert largest_task_share(numbered_df) < 0.2


def test_adaptive_execution_splits_skewed_partition_in_fact_merge(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = materialise(
        ids_df.selectExpr(
            "if(id % 2 = 0, 0, id) AS transaction_id", "md5(string(id)) AS narration"
        )
    )
    new_facts_df = filter_new_facts(
        skewed_df, materialise(spark.range(1000).toDF("transaction_id"))
    )
    assert len(new_facts_df.collect()) == 29_500
    assert "skew=true" in new_facts_df._jdf.queryExecution().executedPlan().toString()
