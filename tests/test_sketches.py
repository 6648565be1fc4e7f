"""Compare sketch estimates with exact counts on inputs whose cardinality exceeds the sketch capacity."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ledgerloom.operators import sketches
from ledgerloom.operators.marts import stage, stage_and_categorise
from tests.builders import make_debits, make_landed_df, values


def test_monthly_reach_is_within_five_percent(spark):
    df = spark.range(60_000).selectExpr(
        "make_date(2025, 1 + id div 30000, 1) AS txn_date",
        "string(id % 40000) AS narration",
        "id % 9000 AS account_id",
    )
    reach = {period: counts for period, *counts in sketches.monthly_reach(df).collect()}
    expected = {
        "2025-01": [30_000, 9000],
        "2025-02": [30_000, 9000],
        "all": [40_000, 9000],
    }
    assert reach == {
        period: pytest.approx(counts, rel=0.05) for period, counts in expected.items()
    }


def test_quantiles_are_input_values_within_half_percent_rank_error(spark):
    df = spark.range(100_000).selectExpr(
        "'A' AS category", "cast(1e6 / (1 + id) AS decimal(18, 2)) AS debit_amount"
    )
    amounts = values(df, "debit_amount")
    estimates = sketches.debit_quantiles(df).first()
    for name, quantile in sketches.QUANTILES.items():
        lower_rank = bisect_left(amounts, estimates[name])
        upper_rank = bisect_right(amounts, estimates[name])
        assert (
            lower_rank < upper_rank
            and lower_rank <= (quantile + 0.005) * len(amounts)
            and upper_rank >= (quantile - 0.005) * len(amounts)
        )


def test_frequent_merchants_finds_heavy_hitters_in_long_tailed_data(spark):
    merchant_expr = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 2 = 1 THEN 'half' WHEN id % 250 = 2 THEN 'rare' END"
    df = spark.range(200_000).selectExpr(
        f"coalesce({merchant_expr}, string(id)) AS merchant", "'' AS narration"
    )
    assert dict(values(sketches.frequent_merchants(df))) == pytest.approx(
        {"just": 2000, "half": 100_000}, abs=200
    )


def test_sketches_handle_nulls_empty_strings_and_max_amounts(spark, rulebook):
    max_amount = Decimal("9999999999999999.99")
    landed_df = make_landed_df(
        spark,
        [
            *make_debits(max_amount, max_amount, narration=""),
            *make_debits(0, None, narration=None),
        ],
    )
    assert values(sketches.monthly_reach(landed_df)) == [
        ("2025-03", 1, 1),
        ("all", 1, 1),
    ]
    assert values(sketches.frequent_merchants(stage(landed_df))) == [("", 1)]
    quantiles_df = sketches.debit_quantiles(stage_and_categorise(landed_df, rulebook))
    assert values(quantiles_df) == [("Other Expense", 1, *[max_amount] * 3)]
