from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerloom.operators import marts, quality
from ledgerloom.plans import warehouse as jobs
from ledgerloom.plans.incremental import merge_fact
from ledgerloom.plans.loading import land, load_parsed
from ledgerloom.plans.merchant_history import snapshot_merchants
from ledgerloom.plans.schedule import refresh_warehouse, run_warehouse
from ledgerloom.schemas import CATEGORY_RULES, RAW_TRANSACTIONS
from ledgerloom.sources.files import NoStatementsFound
from ledgerloom.sources.scratch import checkpoint
from tests.builders import (
    DEFAULT_DATE,
    at,
    make_debits,
    make_landed_df,
    make_parsed_df,
    make_payments,
    statement,
    table,
    make_uploads_df,
    values,
)
from tests.odd_tables import generate_edge_case_rows
from tests.stopping import Stopped, damage, fail_before_write


def make_seeded_warehouse(path, rules, single_owner=False) -> jobs.Warehouse:
    warehouse = jobs.Warehouse(rules.sparkSession, str(path), single_owner)
    warehouse.rules.replace(rules)
    return warehouse


@pytest.fixture
def warehouse(tmp_path, rules) -> jobs.Warehouse:
    return make_seeded_warehouse(tmp_path, rules)


def test_staging_keeps_earliest_load_and_distinguishes_null_from_zero(spark):
    base_row = {"narration": " POS SHOP\xa0", "debit": 5}
    rows = [
        {**base_row, "_loaded_at": at(2), "ref_no": "later"},
        {**base_row, "ref_no": " \t", "bank_name": None},
        {**base_row, "balance": 1},
        {**base_row, "credit": None},
    ]
    staged_rows = marts.stage(make_landed_df(spark, rows)).orderBy("seq").collect()
    assert [
        (row.seq, row.narration, row.ref_no, row.credit_amount) for row in staged_rows
    ] == [(seq, "POS SHOP", None, 0) for seq in (2, 3, 4)]
    assert staged_rows[0].bank_name == "UNKNOWN"
    assert (
        staged_rows[0].transaction_id
        == staged_rows[1].transaction_id
        != staged_rows[2].transaction_id
    )


def test_loads_are_appended_and_counted_without_reading_previous_loads(
    spark, warehouse, tmp_path
):
    parsed_df = make_parsed_df(
        spark, [{"txn_date": date(2025, 1, 9)}, {"ref_no": " "}, {"txn_date": None}]
    )
    assert load_parsed(parsed_df, warehouse.landing, at(1)) == (2, 2)
    assert load_parsed(parsed_df, warehouse.landing, at(2)) == (2, 4)
    landed_rows = values(warehouse.landing.read(), "ref_no", "statement_period_start")
    assert landed_rows == [(None, date(2025, 1, 9))] * 2 + [(" ", date(2025, 1, 9))] * 2
    damage(tmp_path / "raw_transactions")
    assert load_parsed(parsed_df.filter("false"), warehouse.landing, at(3)) == (0, 4)
    assert load_parsed(
        parsed_df, jobs.Warehouse(spark, warehouse.path).landing, at(4)
    ) == (2, 6)


@pytest.mark.parametrize("column", ["txn_date", "_loaded_at"])
def test_load_with_null_date_is_rejected(spark, warehouse, column):
    with pytest.raises(Exception, match=f"needs its {column}"):
        land(warehouse.landing, make_landed_df(spark, [{}, {column: None}]))
    assert not warehouse.landing.exists()


def facts(spark, column_ddl: str, *rows: tuple):
    """Build a fact DataFrame with a transaction ID, one extra column and a fixed transaction date."""
    return table(spark, f"transaction_id string, {column_ddl}", rows).withColumn(
        "txn_date", lit(DEFAULT_DATE)
    )


def test_merge_inserts_only_new_transaction_ids(spark, warehouse):
    merge_fact(warehouse.fact, facts(spark, "note string", ("a", "first")))
    for _ in range(2):
        merge_fact(
            warehouse.fact,
            facts(spark, "note string", ("a", "changed"), ("b", "one"), ("b", "two")),
        )
    assert values(warehouse.fact.read()) == [
        ("a", "first", DEFAULT_DATE),
        ("b", "one", DEFAULT_DATE),
        ("b", "two", DEFAULT_DATE),
    ]


def test_fact_schema_evolves_without_restoring_dropped_values(spark, warehouse):
    merge_fact(warehouse.fact, facts(spark, "old int", ("a", 1)))
    assert merge_fact(warehouse.fact, facts(spark, "new int", ("a", 2))) == (
        ["new"],
        ["old"],
    )
    reloaded_df = jobs.Warehouse(spark, warehouse.path).fact.read()
    assert (reloaded_df.columns, values(reloaded_df)) == (
        ["transaction_id", "new", "txn_date"],
        [("a", None, DEFAULT_DATE)],
    )
    merge_fact(warehouse.fact, facts(spark, "old string", ("b", "back")))
    assert values(warehouse.fact.read()) == [
        ("a", None, DEFAULT_DATE),
        ("b", "back", DEFAULT_DATE),
    ]
    with pytest.raises(ValueError, match="full refresh"):
        merge_fact(warehouse.fact, facts(spark, "old date"))


def test_re_adding_dropped_column_does_not_read_or_rewrite_existing_files(
    spark, warehouse, tmp_path
):
    warehouse.fact.insert(facts(spark, "note string", ("a", "gone for good")), 1)
    warehouse.fact.insert(facts(spark, "other int", ("b", 2)), 2)
    original_contents = damage(tmp_path / "fct_transactions")
    assert warehouse.fact.insert(facts(spark, "note string", ("c", "back")), 3) == (
        ["note"],
        ["other"],
    )
    warehouse.fact.insert(facts(spark, "note string", ("d", "stays")), 4)
    for path, content in original_contents.items():
        path.write_bytes(content)
    warehouse.namespace.publish({"reshaped": warehouse.fact})
    for fact_df in (
        warehouse.fact.read(),
        spark.newSession().table("analytics.reshaped"),
    ):
        assert values(fact_df, "transaction_id", "note") == [
            ("a", None),
            ("b", None),
            ("c", "back"),
            ("d", "stays"),
        ]
    assert warehouse.fact.refresh() == 0


def test_history_has_one_open_version_per_merchant(spark, warehouse):
    def take_snapshot(day: int, **categories: str) -> None:
        current_df = table(
            spark, "merchant string, category string", categories.items()
        )
        snapshot_merchants(warehouse.history, current_df, at(day))

    take_snapshot(1, moves="A", stays="A", goes="A")
    take_snapshot(3, moves="B", stays="A", comes="B")
    take_snapshot(3, moves="B", stays="A", comes="B")
    take_snapshot(2, moves="out of date")
    take_snapshot(4, moves="A")
    versions_df = warehouse.history.read().selectExpr(
        "merchant", "day(valid_from)", "day(valid_to)", "category"
    )
    assert values(versions_df) == [
        ("comes", 3, None, "B"),
        ("goes", 1, None, "A"),
        ("moves", 1, 3, "A"),
        ("moves", 3, 4, "B"),
        ("moves", 4, None, "A"),
        ("stays", 1, None, "A"),
    ]


def read_warehouse_tables(warehouse: jobs.Warehouse) -> dict:
    tables = {
        **warehouse.marts,
        "history": warehouse.history,
        "tests": warehouse.test_results,
    }
    return {name: values(output_table.read()) for name, output_table in tables.items()}


def test_rule_change_does_not_update_existing_facts_until_full_refresh(
    spark, warehouse
):
    landed_df = make_landed_df(spark, make_debits(5, 7, narration="POS UBER"))
    land(warehouse.landing, landed_df)
    assert jobs.build_warehouse(warehouse, at(1))
    initial_tables = read_warehouse_tables(warehouse)

    land(warehouse.landing, landed_df.withColumn("_loaded_at", lit(at(2))))
    assert jobs.build_warehouse(warehouse, at(2))
    assert read_warehouse_tables(warehouse) == initial_tables

    warehouse.rules.replace(
        table(spark, CATEGORY_RULES, [(1, "Health", "uber", False)])
    )
    assert values(warehouse.views()[jobs.CATEGORISED_VIEW], "category") == [
        "Health",
        "Health",
    ]
    assert not jobs.build_warehouse(warehouse, at(3))
    assert values(spark.table("agg_category_spend"), "category", "total_amount") == [
        ("Transport", 12)
    ]
    failed_checks_df = warehouse.test_results.read().filter("status = 'error'")
    assert values(failed_checks_df, "check_name", "column_name", "failures") == [
        ("relationships", "category_key", 2)
    ]

    assert jobs.build_warehouse(warehouse, at(4), full_refresh=True)
    assert values(spark.table("fct_transactions"), "category") == ["Health", "Health"]
    assert values(spark.table("merchant_history"), "category") == [
        "Health",
        "Transport",
    ]
    assert (
        spark.table("stg_transactions").count(),
        warehouse.landing.read().count(),
    ) == (2, 4)


def test_incremental_builds_match_full_build(spark, warehouse, rulebook):
    raw_df = table(
        spark, RAW_TRANSACTIONS, generate_edge_case_rows(seed=2)["raw_transactions"]
    )
    load_filters = [
        "statement_id < 20",
        "statement_id BETWEEN 15 AND 30 AND account_id != 2",
        "statement_id > 18",
    ]
    expected_fact = jobs.Warehouse(spark, f"{warehouse.path}/expected").fact
    for day, load_filter in enumerate(load_filters, start=1):
        land(warehouse.landing, raw_df.filter(load_filter))
        jobs.build_warehouse(warehouse, at(day))
        full_build = marts.star_schema(
            checkpoint(marts.fct_transactions(warehouse.landing.read(), rulebook))
        )
        merge_fact(expected_fact, full_build[marts.FACT])
        assert values(warehouse.fact.read()) == values(expected_fact.read())
        assert all(
            values(warehouse.marts[name].read()) == values(full_build[name])
            for name in marts.DIMENSIONS
        )
    expected_marts = marts.star_schema(expected_fact.read())
    assert all(
        values(warehouse.marts[name].read()) == values(expected_marts[name])
        for name in marts.AGGREGATES
    )
    assert values(warehouse.test_results.read()) == values(
        quality.run_data_tests(warehouse.read_marts())
    )


def test_incremental_run_does_not_read_previous_landing_or_fact_files(
    spark, warehouse, tmp_path
):
    land(
        warehouse.landing,
        make_landed_df(
            spark,
            [*make_debits(*[10] * 8, 500, txn_date=date(2025, 1, 9)), {"debit": 10}],
        ),
    )
    run_warehouse(warehouse, at(1))
    for table_name in ("raw_transactions", "fct_transactions"):
        damage(tmp_path / table_name)
    land(
        warehouse.landing,
        make_landed_df(spark, [{"debit": 10, "narration": "ROW 10"}, {"debit": 900}]),
    )
    assert run_warehouse(warehouse, at(2))[1:6] == (2, 1, 1, 11, 0)
    assert values(warehouse.marts["agg_monthly_summary"].read(), "expense") == [
        580,
        910,
    ]
    assert all(
        "average payment of Rs. 135.45" in text
        for text in values(warehouse.explanations.read(), "explanation")
    )
    assert warehouse.explanations.read().count() == 2


def test_runs_without_new_rows_are_checked_and_logged(spark, warehouse):
    assert run_warehouse(warehouse, at(1))[1:8] == (0, 0, 0, 0, 0, None, "warn")
    land(warehouse.landing, make_landed_df(spark, [{"balance": None}] * 2))
    for run_at in (at(3), at(3) + timedelta(microseconds=1)):
        run_warehouse(warehouse, run_at)
    logged_runs = values(
        warehouse.run_log.read().filter("fact_rows = 2"),
        "inserted",
        "failed_tests",
        "freshness",
    )
    assert logged_runs == [(0, 1, "warn"), (2, 1, "pass")]


def test_single_owner_mode_shares_history_across_accounts(
    spark, warehouse, rules, tmp_path
):
    single_owner_warehouse = make_seeded_warehouse(
        tmp_path / "owned", rules, single_owner=True
    )
    land(single_owner_warehouse.landing, make_landed_df(spark, make_debits(*[10] * 8)))
    jobs.extend_fact(single_owner_warehouse)
    reopened_warehouse = jobs.Warehouse(spark, single_owner_warehouse.path)
    land(
        reopened_warehouse.landing,
        make_landed_df(spark, make_debits(10, 190, account_id=2)),
    )
    assert run_warehouse(reopened_warehouse, at(1))[1:6] == (2, 1, 1, 9, 0)
    assert (
        "6.3 times your average payment of Rs. 30.00"
        in reopened_warehouse.explanations.read().first().explanation
    )
    jobs.extend_fact(warehouse)
    with pytest.raises(ValueError, match="built per account"):
        jobs.extend_fact(jobs.Warehouse(spark, warehouse.path, single_owner=True))


def test_run_interrupted_at_each_step_matches_uninterrupted_run(spark, tmp_path, rules):
    uploads_df = make_uploads_df(
        spark,
        {1: statement("CUB", make_payments(*[50] * 7, 5000)), 2: b"not a statement"},
    )
    baseline, interrupted = (
        make_seeded_warehouse(tmp_path / name, rules) for name in ("smooth", "bumpy")
    )
    refresh_warehouse(baseline, uploads_df, at(1))
    for step in (
        "load_log",
        "fct_transactions",
        "merchant_activity",
        "merchant_history",
        "run_log",
    ):
        with fail_before_write(step), pytest.raises(Stopped):
            refresh_warehouse(interrupted, uploads_df, at(1))
    refresh_warehouse(interrupted, uploads_df, at(1))
    assert read_warehouse_tables(interrupted) == read_warehouse_tables(baseline)
    assert [
        output_table.read().count()
        for output_table in (
            interrupted.landing,
            interrupted.fact,
            interrupted.explanations,
        )
    ] == [8, 8, 1]
    assert values(interrupted.load_log.read(), "status", "rows_landed") == [
        ("not_pdf", 0),
        ("ok", 8),
    ]
    assert values(interrupted.run_log.read(), "inserted", "new_anomalies") == [(8, 1)]
    assert values(interrupted.run_log.read(), "message") == [
        "The warehouse run of 2025-04-01 succeeded. Rows landed: 8. Files: uploads/1.pdf and 1 more."
    ]


def test_run_ingests_named_file_or_all_new_files(spark, warehouse):
    older_upload = {
        "content": statement("IOB", make_payments(1, first_day=20)),
        "modification_time": at(1, month=1),
    }
    uploads_df = make_uploads_df(
        spark, {1: statement("PNB", make_payments(*[50] * 7, 5000)), 2: older_upload}
    )
    with pytest.raises(NoStatementsFound):
        refresh_warehouse(warehouse, uploads_df, at(1), named_file="uploads/9.pdf")
    with fail_before_write("anomaly_explanations"):
        assert (
            refresh_warehouse(
                warehouse, uploads_df, at(1), named_file="uploads/1.pdf"
            ).failed_tests
            == 0
        )
    assert not warehouse.explanations.exists()
    for day in (2, 3):
        refresh_warehouse(warehouse, uploads_df, at(day))
    assert values(warehouse.run_log.read(), "files", "rows_landed") == [
        (0, 0),
        (1, 1),
        (1, 8),
    ]
    assert warehouse.landing.read().count() == warehouse.fact.read().count() == 9


def test_explanations_are_retained_when_no_anomalies_are_flagged(
    spark, warehouse, rulebook
):
    for amounts in ([*[50] * 7, 5000], [50]):
        warehouse.fact.replace(
            marts.fct_transactions(
                make_landed_df(spark, make_debits(*amounts)), rulebook
            )
        )
        jobs.store_explanations(warehouse)
    assert warehouse.explanations.read().count() == 1


def test_data_quality_checks_count_each_violation_type(spark, rulebook):
    valid_marts = marts.star_schema(
        checkpoint(
            marts.fct_transactions(
                make_landed_df(spark, make_debits(1, 2, 3)), rulebook
            )
        )
    )
    assert values(quality.run_data_tests(valid_marts), "status") == ["pass"] * 36
    invalid_exprs = {
        "balance": "NULL",
        "category": "'Toys'",
        "merchant_key": "'orphan'",
        "credit_amount": "1",
    }
    fact_subset_df = valid_marts[marts.FACT].filter("debit_amount < 3")
    invalid_df = fact_subset_df.withColumns(
        {name: F.expr(expr) for name, expr in invalid_exprs.items()}
    )
    duplicated_dim_df = valid_marts["dim_category"].union(valid_marts["dim_category"])
    results_df = quality.run_data_tests(
        {
            **valid_marts,
            marts.FACT: valid_marts[marts.FACT].union(invalid_df),
            "dim_category": duplicated_dim_df,
        }
    )
    assert values(
        results_df.filter("status = 'error'"), "check_name", "column_name", "failures"
    ) == [
        ("accepted_values", "category", 1),
        ("debit_xor_credit", "", 2),
        ("not_null", "balance", 2),
        ("relationships", "merchant_key", 2),
        ("unique", "category_key", 1),
        ("unique", "category_name", 1),
        ("unique", "transaction_id", 2),
    ]


def test_freshness_warns_only_after_two_full_days(spark):
    load_times = [at(1), at(1) - timedelta(microseconds=1), at(4)]
    landed_df = make_landed_df(
        spark,
        [
            {"account_id": account_id, "_loaded_at": loaded_at}
            for account_id, loaded_at in enumerate(load_times)
        ],
    )
    freshness_df = quality.load_freshness(landed_df, at(3))
    assert values(freshness_df, "account_id", "status") == [
        (None, "pass"),
        (0, "pass"),
        (1, "warn"),
        (2, "pass"),
    ]
