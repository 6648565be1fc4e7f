"""Assign spending categories using prioritised keyword rules."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from ledgerloom.operators.keyword_automaton import KeywordAutomaton
from ledgerloom.schemas import CATEGORY_RULES

OTHER_INCOME = "Other Income"
OTHER_EXPENSE = "Other Expense"
INCOME_CATEGORIES = ("Salary / Income", OTHER_INCOME)

RULE_COLUMNS = tuple(CATEGORY_RULES.names)
MAX_RULES = 100_000


class RuleSet:
    """A set of keyword rules for categorising transactions.

    A rule matches when its keyword is a case-insensitive substring of the narration and, if the rule requires it, the
    row is a credit. The lowest priority value takes precedence, with ties broken by ascending category name. Rules
    without a keyword or category are ignored.

    The rules are broadcast once as an automaton, so categorising needs no join or shuffle, and the cost per row is
    roughly independent of the number of rules. More than ``max_rules`` rules raises ``ValueError``.
    """

    def __init__(self, rules: DataFrame, max_rules: int = MAX_RULES):
        valid_rules = rules.where("keyword != '' AND category != ''").selectExpr(
            "priority",
            "category",
            "lower(keyword) AS keyword",
            "coalesce(requires_credit, false) AS requires_credit",
        )
        rule_rows = valid_rules.limit(max_rules + 1).collect()
        if len(rule_rows) > max_rules:
            raise ValueError(f"A rule table may hold at most {max_rules} rules.")
        self.rules = valid_rules.distinct()
        self.in_order = sorted(set(map(tuple, rule_rows)))

    @cached_property
    def _automaton(self) -> Broadcast:
        # Broadcast a plain tuple so that executors without this package installed can unpickle it.
        automaton = KeywordAutomaton.of(
            pa.array(self.in_order, to_arrow_type(CATEGORY_RULES))
        )
        return self.rules.sparkSession.sparkContext.broadcast(tuple(automaton))

    def matches(self, credit_col: str) -> Column:
        """Return all rules matching a row's ``narration``, best match first. ``credit_col`` holds the credit amount."""
        automaton_bc = self._automaton

        @arrow_udf(ArrayType(CATEGORY_RULES))
        def match_rules(texts: pa.Array, credit_flags: pa.Array) -> pa.Array:
            return KeywordAutomaton(*automaton_bc.value).matches(
                texts, np.asarray(credit_flags)
            )

        return match_rules(*_match_inputs(credit_col))

    def categorise(
        self, df: DataFrame, credit_col: str, output_col: str = "category"
    ) -> DataFrame:
        """Assign each row the category of its best matching rule, or else ``OTHER_INCOME`` or ``OTHER_EXPENSE``."""
        automaton_bc = self._automaton

        @arrow_udf("string")
        def assign_category(texts: pa.Array, credit_flags: pa.Array) -> pa.Array:
            automaton = KeywordAutomaton(*automaton_bc.value)
            is_credit = np.asarray(credit_flags)
            best_rule_idx = automaton.winners(texts, is_credit)
            categories = pa.concat_arrays(
                [
                    automaton.rules.field("category"),
                    pa.array([OTHER_EXPENSE, OTHER_INCOME]),
                ]
            )
            return categories.take(
                best_rule_idx + (is_credit & (best_rule_idx == len(automaton.rules)))
            )

        return df.withColumn(output_col, assign_category(*_match_inputs(credit_col)))


def _match_inputs(credit_col: str) -> tuple[Column, Column]:
    return expr("coalesce(make_valid_utf8(lower(narration)), '')"), expr(
        f"(`{credit_col}` > 0) IS TRUE"
    )


def category_group(category_col: str) -> Column:
    """Classify a category as ``Income`` or ``Expense`` based only on its name."""
    return when(col(category_col).isin(*INCOME_CATEGORIES), "Income").otherwise(
        "Expense"
    )
