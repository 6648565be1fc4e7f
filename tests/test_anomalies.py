import random
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerloom.operators.anomalies import (
    anomaly_sensitivity,
    debit_baselines,
    masked_anomalies,
)
from ledgerloom.operators.ledger import build_ledger
from ledgerloom.operators.marts import fct_transactions, stage, stage_and_flag
from ledgerloom.plans.warehouse import Warehouse, store_explanations
from tests.builders import make_debits, make_landed_df, make_parsed_df, values

MAX_AMOUNT = Decimal("9999999999999999.99")


def brute_force_outliers(amounts: list[Decimal], z: float) -> list[Decimal]:
    """Return the amounts more than `z` standard deviations above the mean, using exact rational arithmetic."""
    exact_amounts = [Fraction(amount) for amount in amounts]
    mean = sum(exact_amounts) / len(exact_amounts)
    variance = sum((amount - mean) ** 2 for amount in exact_amounts) / len(
        exact_amounts
    )
    threshold_sq = Fraction(str(z)) ** 2 * variance
    return [
        amount
        for amount, value in zip(amounts, exact_amounts)
        if value > mean and (value - mean) ** 2 > threshold_sq
    ]


@pytest.fixture(scope="module")
def accounts() -> list[list[Decimal]]:
    """Debit amounts per account, covering long tails, values exactly on a threshold and the maximum decimal value."""
    rng = random.Random(7)
    long_tailed = [
        [Decimal(int(rng.paretovariate(0.7) * 30)) / 100 for _ in range(size)]
        for size in (1, 2, 9, 60, 400)
    ]
    boundary_cases = [
        [Decimal("0.10")] * n_equal + [largest]
        for n_equal in (4, 5, 9, 10)
        for largest in (Decimal("0.30"), MAX_AMOUNT)
    ]
    return [
        *long_tailed,
        *boundary_cases,
        [MAX_AMOUNT] * 150,
        [MAX_AMOUNT - Decimal("0.01")] * 150 + [MAX_AMOUNT],
    ]


@pytest.fixture(scope="module")
def history(spark, accounts):
    rows = [
        row
        for account, amounts in enumerate(accounts)
        for row in make_debits(*amounts, 0, None, account_id=account)
    ]
    return make_landed_df(
        spark, [{**row, "statement_id": index % 5} for index, row in enumerate(rows)]
    )


@pytest.mark.parametrize("z", [0, 2, 2.1, 3])
def test_anomaly_flags_match_brute_force(history, accounts, z):
    expected = sorted(
        (account, amount)
        for account, amounts in enumerate(accounts)
        for amount in brute_force_outliers(amounts, z)
    )
    assert (
        values(
            stage_and_flag(history, z).filter("is_anomaly"),
            "account_id",
            "debit_amount",
        )
        == expected
    )


@pytest.mark.parametrize("lanes, amounts_per_lane", [(256, 1024), (1, 25), (3, 4)])
def test_masked_anomalies_match_iterative_scoring(
    history, accounts, lanes, amounts_per_lane
):
    expected = []
    for account, amounts in enumerate(accounts):
        round_no = 1
        while flagged := brute_force_outliers(amounts, 3):
            expected += [(account, amount, round_no) for amount in flagged]
            amounts, round_no = [
                amount for amount in amounts if amount not in flagged
            ], round_no + 1
    assert len({amount for account, amount, _ in expected if account == 4}) > 25
    masked_df = masked_anomalies(stage(history), 3, lanes, amounts_per_lane)
    assert values(masked_df, "account_id", "debit_amount", "round_no") == sorted(
        expected
    )


def test_empty_scope_scores_all_accounts_together(spark):
    landed_df = make_landed_df(
        spark, [*make_debits(*[10] * 9), *make_debits(500, account_id=2)]
    )
    assert values(stage_and_flag(landed_df).filter("is_anomaly"), "debit_amount") == []
    assert values(
        stage_and_flag(landed_df, scope=[]).filter("is_anomaly"), "debit_amount"
    ) == [500]


def test_flagging_requires_at_least_three_debits_per_statement(spark, rulebook):
    rows = [
        *make_debits(100, 200, 0),
        *make_debits(100, 100, 200, statement_id=2),
        {"credit": 5, "statement_id": 3},
    ]
    ledger_df = build_ledger(make_parsed_df(spark, rows), rulebook, z=0.5)
    assert values(
        ledger_df.filter("is_anomaly IS NOT FALSE"), "statement_id", "debit"
    ) == [(2, 200)]


def test_baseline_stddev_is_zero_for_constant_or_missing_debits(spark):
    rows = [
        *make_debits(*["0.10"] * 7),
        *make_debits(0, statement_id=2),
        *make_debits(10, 30, 0, statement_id=3),
    ]
    baselines_df = debit_baselines(
        make_parsed_df(spark, rows), ["statement_id"], "debit"
    )
    assert values(baselines_df) == [
        (1, 7, 0.1, 0, 0.1),
        (2, 0, 0, 0, 0),
        (3, 2, 20, 10, 40),
    ]


def test_rejects_negative_z(spark):
    with pytest.raises(ValueError, match="zero or more"):
        stage_and_flag(make_landed_df(spark, []), z=-1)


def test_sensitivity_includes_thresholds_with_no_anomalies(spark):
    sensitivity_df = anomaly_sensitivity(
        stage(make_landed_df(spark, make_debits(1, 1, 1, 1, 6))), [1.5, 2]
    )
    assert values(sensitivity_df) == [(1.5, 1, 6, 1), (2, 0, 0, 0)]


def test_explanations_are_deduplicated_by_transaction_id(spark, rulebook, tmp_path):
    duplicates = [
        {"debit": 12_000, "narration": "POS GOLD HOUSE", "balance": balance}
        for balance in (1, 2)
    ]
    fact_df = fct_transactions(
        make_landed_df(spark, [*make_debits(*[1000] * 18), *duplicates]), rulebook
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.fact.append(fact_df)
    assert values(store_explanations(warehouse), "explanation") == [
        "The payment of Rs. 12,000.00 to Gold House on 05 Mar 2025 is about 5.7 times this account's average payment "
        "of Rs. 2,100.00."
    ]
