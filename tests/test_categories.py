import random

import pytest

from ledgerloom.operators.audits import rule_change_impact, rule_coverage
from ledgerloom.operators.categories import RuleSet
from ledgerloom.operators.marts import stage
from ledgerloom.schemas import CATEGORY_RULES
from tests.builders import make_landed_df, table, values

EDGE_CASE_RULES = [
    (2, "Tie B", "both", False),
    (2, "Tie A", "BOTH", None),
    (1, "Credits", "pay ", True),
    (3, "Literal", "a+b's 100%\\", False),
    (3, "Scripts", "CRÊPE", False),
    (3, "Scripts", "CRÊPE", False),
    (4, "Short", "🎂", False),
    (5, "Dead", "never", False),
    (0, None, "both", False),
    (0, "", "both", False),
    (0, "Blank", "", False),
    (0, "Blank", None, False),
]


def categorise_cases(spark, rule_set, cases) -> dict:
    df = table(spark, "narration string, credit decimal(18,2)", cases)
    return {
        (row.narration, row.credit): row.category
        for row in rule_set.categorise(df, "credit").collect()
    }


def test_applies_matching_rule_with_lowest_priority_value(spark, rulebook):
    expected = {
        ("upi-mcdonalds-x", 0): "Food & Dining",
        ("UPI-UBER INDIA-X", 0): "Transport",
        ("upi-netflix-x", 0): "Entertainment",
        ("neft salary acme corp", 50_000): "Salary / Income",
        ("neft salary acme corp", 0): "Finance & EMI",
        ("PVR THEATRE", 0): "Food & Dining",
        ("AJIO", 0): "Shopping",
        ("upi-somebody-x", 0): "Other Expense",
        ("upi-somebody-x", 100): "Other Income",
    }
    assert categorise_cases(spark, rulebook, expected) == expected


def test_edge_case_rules(spark):
    expected = {
        ("unBOTHered", 0): "Tie A",
        ("both pay day", 5): "Credits",
        ("both pay day", 0): "Tie A",
        ("pay day", None): "Other Expense",
        ("payday", 5): "Other Income",
        ("x A+B'S 100%\\", 0): "Literal",
        ("aab's 1000\\", 0): "Other Expense",
        ("z" * 3000 + "\ncrêpe", 0): "Scripts",
        ("🎂", 0): "Short",
        ("", 0): "Other Expense",
        (None, 5): "Other Income",
    }
    assert (
        categorise_cases(
            spark, RuleSet(table(spark, CATEGORY_RULES, EDGE_CASE_RULES)), expected
        )
        == expected
    )


@pytest.mark.parametrize("n_rules", [1, 30, 1500])
def test_overlapping_rules_match_brute_force(spark, n_rules):
    rng = random.Random(n_rules)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("aAbcé🎂 \0", k=rng.randint(1, max_length)))

    rules = [
        (rng.randrange(50), rng.choice("PQR"), random_text(6), rng.random() < 0.4)
        for _ in range(n_rules)
    ]
    rows = [(row_id, random_text(40), rng.randrange(2)) for row_id in range(400)]
    ranked_rules = sorted(
        {
            (priority, category, keyword.lower(), requires_credit)
            for priority, category, keyword, requires_credit in rules
        }
    )
    expected = []
    for row_id, narration, credit in rows:
        matches = [
            rule
            for rule in ranked_rules
            if rule[2] in narration.lower() and (credit or not rule[3])
        ]
        expected.append(
            (
                row_id,
                matches[0][1] if matches else ("Other Expense", "Other Income")[credit],
                matches,
            )
        )
    rule_set = RuleSet(table(spark, CATEGORY_RULES, rules))
    categorised_df = rule_set.categorise(
        table(spark, "number int, narration string, credit int", rows), "credit"
    )
    assert (
        values(
            categorised_df.withColumn("all", rule_set.matches("credit")),
            "number",
            "category",
            "all",
        )
        == expected
    )


def test_categorises_narration_with_more_matches_than_buffer_size(spark):
    rules_df = table(
        spark,
        CATEGORY_RULES,
        [(2, "Many", "a", False), (2, "Many", "aa", False), (1, "Last", "ab", False)],
    )
    expected = {
        ("a" * 200_000 + "b", 0): "Last",
        ("a", 0): "Many",
        ("b", 0): "Other Expense",
    }
    assert categorise_cases(spark, RuleSet(rules_df), expected) == expected


def test_empty_rule_set_uses_default_categories(spark):
    expected = {("a", 0): "Other Expense", ("a", 1): "Other Income"}
    assert (
        categorise_cases(spark, RuleSet(table(spark, CATEGORY_RULES, [])), expected)
        == expected
    )


def test_categorise_overwrites_existing_category(spark, rulebook):
    df = table(
        spark,
        "narration string, credit int, category string, `my note` int",
        [("uber", 0, "Old", 1)],
    )
    assert values(rulebook.categorise(df, "credit")) == [("uber", 0, "Transport", 1)]


def test_large_rule_set_avoids_join_and_enforces_max_rules(spark):
    rules_df = spark.range(20_000).selectExpr(
        "int(id) AS priority",
        "string(id % 7) AS category",
        "id || ' shop' AS keyword",
        "false AS requires_credit",
    )
    df = table(
        spark,
        "narration string, credit int",
        [("POS 19998 SHOP", 0)] * 2 + [("POS SHOP", 0)],
    )
    categorised_df = RuleSet(rules_df).categorise(df, "credit")
    assert values(categorised_df, "category") == ["1", "1", "Other Expense"]
    assert "Join" not in categorised_df._jdf.queryExecution().analyzed().toString()
    with pytest.raises(ValueError, match="at most 19999 rules"):
        RuleSet(rules_df, max_rules=19_999)


def test_coverage_reports_unused_and_shadowed_rules(spark):
    staged_df = stage(
        make_landed_df(
            spark,
            [
                {"narration": text}
                for text in ("both both", "crêpe both", "crêpe", None)
            ],
        )
    )
    coverage_df = rule_coverage(
        staged_df, RuleSet(table(spark, CATEGORY_RULES, EDGE_CASE_RULES))
    )
    assert values(coverage_df, "category", "matched", "decided", "shadowed") == [
        ("Credits", 0, 0, 0),
        ("Dead", 0, 0, 0),
        ("Literal", 0, 0, 0),
        ("Scripts", 2, 1, 1),
        ("Short", 0, 0, 0),
        ("Tie A", 2, 2, 0),
        ("Tie B", 2, 0, 2),
    ]


def test_rule_change_impact_reports_recategorised_transactions(spark, rulebook):
    rows = [
        {"narration": "uber both", **row}
        for row in ({"debit": 5, "credit": 1}, {"credit": 2, "account_id": 2})
    ]
    impact_df = rule_change_impact(
        stage(make_landed_df(spark, rows)),
        rulebook,
        RuleSet(table(spark, CATEGORY_RULES, EDGE_CASE_RULES)),
    )
    assert values(impact_df) == [("Transport", "Tie A", 2, 7, 2)]
