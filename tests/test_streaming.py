from datetime import date
from functools import partial
from statistics import mean, pstdev

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.plans.loading import LandingTable, land
from ledgerloom.plans.report import REPORT_TABLES
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schemas import RAW_TRANSACTIONS
from ledgerloom.streaming import landing
from ledgerloom.streaming.batches import read_table_stream
from ledgerloom.streaming.uploads import (
    stream_reports,
    stream_warehouse,
    streamed_report_table,
)
from tests.builders import (
    DEFAULT_DATE,
    at,
    make_debits,
    make_landed_df,
    make_payments,
    statement,
    table,
    make_uploads_df,
    values,
)
from tests.stopping import (
    Stopped,
    fail_after_write,
    fail_before_rename,
    fail_before_write,
)

LATE_TXN_DATE = date(2020, 1, 31)
FIRST_LOAD = [
    *make_debits(*[10] * 8),
    *make_debits(100, 100, narration="POS SHOP"),
    {"narration": None, "credit": 7, "debit": None},
]
SECOND_LOAD = [
    *(
        {"seq": seq, "narration": f"ROW {seq}", **row, "_loaded_at": at(2)}
        for seq, row in enumerate(FIRST_LOAD, 1)
    ),
    {
        "debit": 90,
        "narration": "POS SHOP",
        "txn_date": LATE_TXN_DATE,
        "_loaded_at": at(2),
    },
    {"debit": 9000, "narration": "", "bank_name": None, "_loaded_at": at(3)},
]
MONTHLY_TOTALS = [
    (1, date(2020, 1, 1), 0, 90, -90, 1),
    (1, date(2025, 3, 1), 7, 9180, -9173, 11),
]


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Return a runner that streams two batches, fails partway through the second, and restarts to replay it."""

    def run(start_query, first_df, second_df, injected_failure) -> None:
        source_path = str(tmp_path / "inbox")

        def process_available() -> None:
            start_query(
                read_table_stream(spark, source_path, first_df.schema), every=None
            ).awaitTermination()

        first_df.write.parquet(source_path)
        process_available()
        second_df.write.parquet(source_path, mode="append")
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            process_available()
        process_available()

    return run


@pytest.fixture
def loads(spark):
    return make_landed_df(spark, FIRST_LOAD), make_landed_df(spark, SECOND_LOAD)


def test_monthly_totals_deduplicate_reloads_and_include_late_data(
    spark, run_with_a_stop, loads, output
):
    run_with_a_stop(
        partial(landing.stream_monthly_summary, output=output),
        *loads,
        fail_after_write("monthly_totals"),
    )
    assert values(landing.monthly_totals_table(spark, output).read()) == MONTHLY_TOTALS


def test_processing_time_trigger_gives_same_totals_for_reversed_loads(
    spark, loads, tmp_path, output
):
    for load_df in reversed(loads):
        load_df.coalesce(1).write.parquet(str(tmp_path / "inbox"), mode="append")
    stream_df = read_table_stream(
        spark, str(tmp_path / "inbox"), loads[0].schema, files_per_batch=1
    )
    query = landing.stream_monthly_summary(stream_df, output, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    totals_table = landing.monthly_totals_table(spark, output)
    assert (totals_table.last_number(), values(totals_table.read())) == (
        1,
        MONTHLY_TOTALS,
    )
    state_dfs = (
        spark.read.load(
            f"{totals_table.path}/_stream", "statestore", operatorId=operator_id
        )
        for operator_id in range(3)
    )
    assert not any("string" in state_df.schema.simpleString() for state_df in state_dfs)


def test_upserts_keep_latest_row_per_key(spark, tmp_path):
    upsert_table = landing.UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id, batch in enumerate(
        ([("a", 9), (None, 9)], [("a", 5), ("", 1)], [(None, 2)], [("", None)]), start=8
    ):
        upsert_table.append(table(spark, "key string, value int", batch), batch_id)
    assert values(upsert_table.read()) == [(None, 2), ("", None), ("a", 5)]


def test_merchants_are_inserted_and_updated(spark, run_with_a_stop, loads, output):
    run_with_a_stop(
        partial(landing.stream_merchant_upsert, output=output),
        *loads,
        fail_before_write("merchants"),
    )
    merchants_df = (
        landing.merchant_table(spark, output)
        .read()
        .filter("(merchant_name LIKE 'Row%') IS NOT TRUE")
    )
    assert values(merchants_df.drop("merchant_key")) == [
        (None, 1, DEFAULT_DATE, DEFAULT_DATE),
        ("", 1, DEFAULT_DATE, DEFAULT_DATE),
        ("Shop", 2, LATE_TXN_DATE, DEFAULT_DATE),
    ]


@pytest.mark.parametrize("last_written", ["alerts", "alert_baselines"])
def test_alerts_are_scored_as_of_load_time_and_emitted_once(
    spark, run_with_a_stop, loads, output, last_written
):
    run_with_a_stop(
        partial(landing.stream_anomaly_alerts, output=output),
        *loads,
        fail_after_write(last_written),
    )
    debit_amounts = [10] * 8 + [100, 90, 9000]
    alerts = landing.alert_table(spark, output).read().orderBy("_loaded_at").collect()
    assert [(alert.seq, alert.debit_amount) for alert in alerts] == [
        (9, 100),
        (13, 9000),
    ]
    assert [alert.threshold for alert in alerts] == pytest.approx(
        [threshold(debit_amounts[:9]), threshold(debit_amounts)]
    )


def threshold(amounts: list[int]) -> float:
    return mean(amounts) + 2 * pstdev(amounts)


def test_load_monitor_counts_each_row_exactly_once(
    spark, run_with_a_stop, loads, output
):
    run_with_a_stop(
        partial(landing.stream_load_monitor, output=output),
        *loads,
        fail_after_write("daily_loads"),
    )
    assert values(
        landing.load_monitor_table(spark, output).read().drop("last_loaded_at")
    ) == [
        (date(2025, 4, 1), "HDFC", 11, 1, DEFAULT_DATE),
        (date(2025, 4, 2), "HDFC", 12, 1, LATE_TXN_DATE),
        (date(2025, 4, 3), "UNKNOWN", 1, 0, DEFAULT_DATE),
    ]


def test_load_monitor_matches_landing_table_after_interrupted_write(
    spark, loads, tmp_path, output
):
    landing_table = LandingTable(spark, str(tmp_path / "landing"))

    def count_monitored_rows() -> int:
        landing.stream_load_monitor(
            read_table_stream(spark, landing_table.path, RAW_TRANSACTIONS), output, None
        ).awaitTermination()
        return sum(
            values(landing.load_monitor_table(spark, output).read(), "rows_landed")
        )

    land(landing_table, loads[0])
    with fail_before_rename(), pytest.raises(Stopped):
        land(landing_table, loads[1])
    assert count_monitored_rows() == landing_table.read().count() == 11
    land(landing_table, loads[1])
    assert count_monitored_rows() == landing_table.read().count() == 24


@pytest.fixture
def arrivals(spark):
    """Return two upload batches: a statement, then its duplicate, a longer one with an older mtime, and an invalid file."""
    original_content = statement("HDFC", make_payments(5, 6))
    second_batch = {
        2: {"content": original_content, "modification_time": at(2)},
        3: {
            "content": statement("HDFC", make_payments(5, 6, 7)),
            "modification_time": at(1, month=1),
        },
        4: b"a photo",
    }
    return make_uploads_df(spark, {1: original_content}), make_uploads_df(
        spark, second_batch
    )


def test_each_upload_is_reported_exactly_once(
    spark, run_with_a_stop, arrivals, output, rules
):
    run_with_a_stop(
        partial(stream_reports, output=output, rules=rules),
        *arrivals,
        fail_before_write("monthly"),
    )
    outcomes_df = streamed_report_table(spark, output, "outcomes").read()
    assert values(outcomes_df, "statement_id", "total_spend") == [
        (1, 11),
        (2, 11),
        (3, 18),
        (4, None),
    ]
    table_names = [*REPORT_TABLES, "headlines", "quarantine"]
    assert [
        streamed_report_table(spark, output, name).read().count()
        for name in table_names
    ] == [3, 7, 3, 3, 3, 0, 3, 1]
    for name in ("summary", "headlines"):
        arrival_days = values(
            streamed_report_table(spark, output, name).read(),
            "statement_id",
            "arrival_day",
        )
        assert arrival_days == [
            (1, date(2025, 4, 1)),
            (2, date(2025, 4, 2)),
            (3, date(2025, 1, 1)),
        ]


def test_duplicate_uploads_add_no_facts(
    spark, run_with_a_stop, arrivals, output, rules
):
    warehouse = Warehouse(spark, output)
    warehouse.rules.replace(rules)
    run_with_a_stop(
        partial(stream_warehouse, warehouse=warehouse),
        *arrivals,
        fail_after_write("fct_transactions"),
    )
    assert values(warehouse.fact.read(), "debit_amount") == [5, 6, 7]
    assert values(warehouse.marts["agg_monthly_summary"].read(), "expense") == [18]
    assert [
        output_table.read().count()
        for output_table in (warehouse.landing, warehouse.history, warehouse.run_log)
    ] == [7, 1, 2]
