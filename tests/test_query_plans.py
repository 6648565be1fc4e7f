"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from ledgerloom.operators.extraction import detect_banks, group_words_by_page
from ledgerloom.plans.reading import StatementReader
from ledgerloom.queries import extraction, insights, quality, reports, warehouse
from ledgerloom.sources.inputs import read_input


@pytest.fixture(autouse=True)
def as_on_large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"- Exchange hashpartitioning\((.*)\)", plan)
    ]


def test_categorise_uses_one_arrow_pass_and_no_shuffle_or_join(spark, data_dir):
    plan = get_physical_plan(reports.categorise(spark, data_dir))
    assert re.findall(r"Exchange|Join|\w*Python", plan) == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "query",
    [
        reports.merchants_report,
        extraction.normalise_dates,
        extraction.normalise_amounts,
    ],
)
def test_row_level_queries_use_no_shuffle_join_or_python_udf(spark, data_dir, query):
    assert not re.search(
        "Exchange|Join|Python", get_physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [warehouse.fct_transactions, reports.statement_ledger, reports.balance_breaks],
)
def test_detail_rows_and_group_aggregates_share_one_scan(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan)


def test_ledger_shuffles_full_rows_twice(spark, data_dir, capsys):
    reports.statement_ledger(spark, data_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search("narration|_start", columns)
            ]
        )
        == 2
    )


def test_stored_words_are_shuffled_once(spark, data_dir, capsys):
    extraction.line_cells(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan)
    word_shuffle_keys = [
        re.findall(r"(\w+)#\d+", keys)
        for columns, keys in shuffles
        if re.search("x0|buf|words", columns)
    ]
    assert word_shuffle_keys == [["statement_id", "page_no"]]
    assert "Python" not in plan


def test_words_from_other_banks_are_filtered_before_shuffle(spark, data_dir):
    statements_df = detect_banks(read_input(spark, data_dir, "page_text")).filter(
        "bank_name = 'CUB'"
    )
    plan = get_physical_plan(
        group_words_by_page(statements_df, read_input(spark, data_dir, "page_words"))
    )
    scan_stage = plan[: plan.rindex("FileScan")].rpartition("Exchange")[2]
    assert "x0" in plan[plan.rindex("FileScan") :].splitlines()[0]
    assert re.search(
        r"\*\(\d+\) BroadcastHashJoin [^\n]*LeftSemi[^\n]*_bits", scan_stage
    )


def test_words_parsed_from_files_are_not_shuffled(spark, data_dir):
    plan = get_physical_plan(
        StatementReader()
        .parse(read_input(spark, data_dir, "statement_files"))
        .transactions
    )
    assert extract_shuffle_keys(plan) == [["statement_id"]]
    assert "words" not in plan.split("Exchange")[0]


def test_fact_query_supports_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(
        warehouse.fct_transactions(spark, data_dir)
        .filter("account_id = 7")
        .select("debit_amount")
    )
    assert not re.search("Join|Python|regexp|md5|ref_no", plan)
    assert "EqualTo(account_id,7)" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.top_merchants,
        insights.account_top_merchants,
        insights.flagged_transactions,
    ],
)
def test_per_group_top_n_is_limited_before_shuffle(spark, data_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(query(spark, data_dir))
    )


def test_global_top_n_avoids_full_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        quality.uncategorised_merchants(spark, data_dir)
    )
