"""Tests for incremental build lookups: bucketed deduplication keys and data skipping in the merchant history."""

import re
from datetime import date
from unittest import mock

import duckdb
import pytest

from ledgerloom.operators.marts import ACCOUNT_SCOPE
from ledgerloom.plans.merchant_history import MerchantHistory, snapshot_merchants
from ledgerloom.plans.seen_keys import get_distinct_keys, unseen_keys
from ledgerloom.plans.warehouse import Warehouse, build_warehouse, extend_fact
from tests.builders import at, make_debits, make_landed_df, table, values
from tests.stopping import Stopped, damage, fail_before_write


@pytest.fixture
def warehouse(spark, rules, tmp_path) -> Warehouse:
    seeded_warehouse = Warehouse(spark, str(tmp_path), key_buckets=3)
    seeded_warehouse.rules.replace(rules)
    return seeded_warehouse


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_lookup_prunes_by_quarter_without_shuffling_stored_keys(
    spark, warehouse, tmp_path, configure, monkeypatch
):
    def add_batch(batch_id: int, rows: list[dict]) -> int:
        return warehouse.seen_keys.add(
            make_landed_df(spark, rows), ACCOUNT_SCOPE, range(batch_id, batch_id + 1)
        ).count()

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("ledgerloom.plans.seen_keys.MAX_PARTS", 2)
    assert add_batch(1, make_debits(1, txn_date=date(2024, 1, 1))) == 2
    damage(tmp_path / "seen_keys")
    assert [
        add_batch(batch_id, make_debits(*range(10 * batch_id)))
        for batch_id in (2, 3, 4)
    ] == [40, 20, 20]
    assert add_batch(5, make_debits(*range(40), balance=1)) == 40

    key_state = warehouse.seen_keys.covering(5)
    assert [len(parts) for parts in key_state["parts"].values()] == [1, 2]
    with warehouse.seen_keys.bucketed(
        key_state["parts"], key_state["buckets"]
    ) as stored_keys:
        plan = get_physical_plan(
            unseen_keys(
                get_distinct_keys(make_landed_df(spark, make_debits(1)), ACCOUNT_SCOPE),
                stored_keys,
                key_state["buckets"],
            )
        )
    stored_side = "\n".join(
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    )
    assert (
        "SortMergeJoin" in stored_side
        and "Bucketed: true" in stored_side
        and "Exchange" not in stored_side
    )


def test_loads_between_failure_and_retry_are_processed_exactly_once(spark, warehouse):
    for max_amount, failing_table in ((2, "seen_keys"), (4, "fct_transactions")):
        warehouse.landing.load(
            make_landed_df(spark, make_debits(*range(1, max_amount + 1)))
        )
        with fail_before_write(failing_table), pytest.raises(Stopped):
            extend_fact(warehouse)
    warehouse.landing.load(make_landed_df(spark, make_debits(1, 2, 3, 9)))
    extend_fact(warehouse)
    assert values(warehouse.fact.read(), "debit_amount") == [1, 2, 3, 4, 9]


@pytest.mark.parametrize("max_named", [1000, 1])
def test_partial_snapshot_finds_merchants_after_compaction(
    spark, tmp_path, monkeypatch, max_named
):
    monkeypatch.setattr("ledgerloom.plans.merchant_history.MAX_NAMED", max_named)
    monkeypatch.setattr("ledgerloom.plans.merchant_history.BATCHES_PER_BASE", 2)
    history = MerchantHistory(spark, str(tmp_path))
    name_with_quote = "it's"
    snapshots = (
        {"z": "A", "a": "A", name_with_quote: "A"},
        {"a": "B", "new": "B"},
        {"a": "A", name_with_quote: "A"},
    )
    for day, categories in enumerate(snapshots, start=1):
        snapshot_df = table(
            spark, "merchant string, category string", categories.items()
        ).coalesce(1)
        snapshot_merchants(history, snapshot_df, at(day), is_partial=True)
    versions_df = history.read().selectExpr(
        "merchant", "day(valid_from)", "day(valid_to)"
    )
    unchanged = [(name_with_quote, 1, None), ("new", 2, None), ("z", 1, None)]
    assert values(versions_df) == [("a", 1, 2), ("a", 2, 3), ("a", 3, None), *unchanged]
    assert len({file.split("/")[-2] for file in history.read().inputFiles()}) == 2
    pushdown_match = re.search(
        r"PushedFilters: \[[^]]*In\(merchant",
        get_physical_plan(history.open_versions(snapshot_df)),
    )
    assert bool(pushdown_match) == (max_named > 1)

    first_batch_glob = f"'{history.folder(1)}/*.parquet'"
    assert duckdb.sql(f"SELECT merchant FROM {first_batch_glob}").fetchall() == [
        ("a",),
        (name_with_quote,),
        ("z",),
    ]
    bloom_filter_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata({first_batch_glob}) WHERE bloom_filter_offset > 0"
    )
    assert bloom_filter_columns.fetchall() == [("merchant",)]


def test_build_looks_up_only_incoming_merchants_when_rules_are_unchanged(
    spark, warehouse
):
    warehouse.landing.load(
        make_landed_df(
            spark, [{"narration": "UPI-MALL-1"}, {"narration": "UPI-KIOSK-1"}]
        )
    )
    build_warehouse(warehouse, at(1))
    warehouse.landing.load(
        make_landed_df(
            spark,
            [{"narration": f"UPI-MALL-{note}"} for note in ("UBER", "UBER AGAIN")],
        )
    )
    with mock.patch.object(
        warehouse.history, "open_versions", wraps=warehouse.history.open_versions
    ) as lookup_spy:
        build_warehouse(warehouse, at(2))
    assert values(lookup_spy.call_args.args[0], "merchant") == ["Mall"]
    current_versions = values(
        warehouse.history.read().filter("valid_to IS NULL"), "merchant", "category"
    )
    assert current_versions == [("Kiosk", "Other Expense"), ("Mall", "Transport")]
