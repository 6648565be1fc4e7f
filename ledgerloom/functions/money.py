"""Parsing, aggregation and formatting of monetary amounts. Decimals keep totals independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    format_number,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

from ledgerloom.schemas import MONEY, MONEY_TOTAL


def parse_amount(text: Column | str) -> Column:
    """Parse an amount string using only its digits and dots. Unparseable values default to 0.

    Currency symbols, grouping separators and minus signs are stripped. Dots in a prefix or suffix are not, so
    ``Rs. 700`` parses as 0.70.
    """
    # A failing try_cast throws and catches an exception per row, so only pass it numeric strings.
    numeric_str = regexp_extract(
        regexp_replace(text, "[^0-9.]", ""), r"^[0-9]*+\.?[0-9]*+$", 0
    )
    return coalesce(concat(lit("0"), numeric_str).try_cast(MONEY), lit(0))


def strip_amount_suffix(text: Column | str) -> Column:
    """Keep only digits, commas and non-trailing dots, so a ``Cr.`` or ``Dr.`` suffix can't break ``parse_amount``."""
    return rtrim(regexp_replace(text, "[^0-9,.]", ""), lit("."))


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 for empty input."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def cash_flow_aggregates(
    credit_col: str,
    debit_col: str,
    aliases: tuple[str, str, str] = ("income", "expense", "net"),
) -> list[Column]:
    """Return aggregate expressions for income, expense and net cash flow."""
    income = total(credit_col)
    expense = total(debit_col)
    return [
        agg_expr.alias(alias)
        for agg_expr, alias in zip(
            (income, expense, (income - expense).cast(MONEY_TOTAL)), aliases
        )
    ]


def transaction_amount(debit_col: str, credit_col: str) -> Column:
    """Return the debit amount if it is positive, otherwise the credit amount."""
    return expr(f"if(`{debit_col}` > 0, `{debit_col}`, `{credit_col}`)")


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two positive decimals and round the exact quotient to the nearest integer, with ties to even.

    Spark's decimal division loses precision before ``bround`` could detect a tie.
    """
    quotient = call_function("div", dividend, divisor)
    twice_remainder = dividend % divisor * 2
    return quotient + when(twice_remainder > divisor, 1).when(
        twice_remainder == divisor, quotient % 2
    ).otherwise(0)


def format_whole_rupees(amount: Column | str) -> Column:
    """Format an amount as whole rupees, such as ``12,346``, using half-even rounding."""
    return format_number(amount, 0)
