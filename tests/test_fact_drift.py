"""Tests for drift detection between the stored fact table and a recomputed one."""

from ledgerloom.operators.audits import fact_drift
from tests.builders import table, values

CLASSIFICATION_SCHEMA = "transaction_id string, category string, is_anomaly boolean"


def test_counts_shared_ids_once_per_classification_pair(spark):
    shared_rows = [
        ("same", "A", False),
        ("same", "A", False),
        (None, "A", False),
        ("blank", None, None),
    ]
    stored_df = table(
        spark,
        CLASSIFICATION_SCHEMA,
        [*shared_rows, ("torn", "A", False), ("torn", "B", True), ("gone", "A", False)],
    )
    recomputed_df = table(
        spark,
        CLASSIFICATION_SCHEMA,
        [*shared_rows, ("torn", "A", False), ("new", "A", False)],
    )
    assert values(fact_drift(stored_df, recomputed_df)) == [
        (None, None, None, None, 1),
        ("A", "A", False, False, 2),
        ("B", "A", True, False, 1),
    ]


def test_shuffles_on_transaction_id_once(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    stored_df, recomputed_df = (
        table(spark, CLASSIFICATION_SCHEMA, [("id", category, False)])
        for category in "AB"
    )
    plan = (
        fact_drift(stored_df, recomputed_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1
