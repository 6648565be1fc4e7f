"""Data quality tests for the marts. Each check returns its violations; ``run_data_tests`` counts failures per test."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode_outer,
    unix_micros,
    when,
)

from ledgerloom.operators.grand_totals import grouping_sets_with_total
from ledgerloom.operators.marts import FACT
from ledgerloom.operators.skew import filter_by_keys, hash_salt
from ledgerloom.sources.scratch import checkpoint

Marts = Mapping[str, DataFrame]

# Required columns per table. The first column is the key used to identify failing rows.
NOT_NULL = {
    FACT: (
        "transaction_id",
        "txn_date",
        "category",
        "is_anomaly",
        "merchant",
        "debit_amount",
        "credit_amount",
        "balance",
        "merchant_key",
        "category_key",
    ),
    "agg_monthly_summary": ("month", "income", "expense", "net", "txn_count"),
    "agg_category_spend": ("category", "total_amount", "txn_count"),
    "dim_date": ("date_key",),
    "dim_merchant": ("merchant_key", "merchant_name"),
    "dim_category": ("category_key", "category_name", "category_group"),
}
UNIQUE = (
    *((table, columns[0]) for table, columns in NOT_NULL.items()),
    ("dim_category", "category_name"),
)

# The categories and groups that the dashboards support.
ACCEPTED_VALUES = {
    (FACT, "category"): (
        "Food & Dining",
        "Transport",
        "Shopping",
        "Bills & Utilities",
        "Health",
        "Insurance",
        "Entertainment",
        "Finance & EMI",
        "Salary / Income",
        "Other Income",
        "Other Expense",
    ),
    ("dim_category", "category_group"): ("Income", "Expense"),
}
FOREIGN_KEYS = {"merchant_key": "dim_merchant", "category_key": "dim_category"}
MAX_LOAD_AGE = timedelta(days=2)

TEST_COLUMNS = ("check_name", "table_name", "column_name")
TEST_COUNT_KEY = (*TEST_COLUMNS, "key_value")
DATA_TESTS = (
    *(
        ("not_null", table, column)
        for table, columns in NOT_NULL.items()
        for column in columns
    ),
    *(("unique", table, column) for table, column in UNIQUE),
    *(("accepted_values", table, column) for table, column in ACCEPTED_VALUES),
    *(("relationships", FACT, column) for column in FOREIGN_KEYS),
    ("debit_xor_credit", FACT, ""),
)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _non_null_values(marts: Marts, table: str, column: str, alias: str) -> DataFrame:
    non_null_df = marts[table].filter(f"{column} IS NOT NULL")
    return non_null_df.selectExpr(
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        f"string({column}) AS {alias}",
    )


def _find_nulls(marts: Marts) -> DataFrame:
    def find_table_nulls(table: str, columns: tuple[str, ...]) -> DataFrame:
        null_rows = marts[table].filter(
            " OR ".join(f"{column} IS NULL" for column in columns)
        )
        null_columns = ", ".join(
            f"if({column} IS NULL, '{column}', NULL)" for column in columns
        )
        return null_rows.selectExpr(
            f"'{table}' AS table_name",
            f"explode(array_compact(array({null_columns}))) AS column_name",
            f"string({columns[0]}) AS row_key",
        )

    return _union(
        find_table_nulls(table, columns) for table, columns in NOT_NULL.items()
    )


def missing_values(marts: Marts) -> DataFrame:
    """Count nulls in required columns by table, column and row key."""
    return (
        _find_nulls(marts)
        .groupBy("table_name", "column_name", "row_key")
        .agg(count("*").alias("failures"))
    )


def find_duplicate_keys(marts: Marts) -> DataFrame:
    """Return the key values that occur more than once."""
    keys = _union(
        _non_null_values(marts, table, column, "key_value") for table, column in UNIQUE
    )
    return (
        keys.groupBy(*keys.columns)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def unaccepted_values(marts: Marts) -> DataFrame:
    """Return the categories and category groups that are not in ``ACCEPTED_VALUES``."""
    invalid_df = _union(
        _non_null_values(marts, table, column, "bad_value").filter(
            ~col("bad_value").isin(*accepted)
        )
        for (table, column), accepted in ACCEPTED_VALUES.items()
    )
    return invalid_df.groupBy(*invalid_df.columns).agg(count("*").alias("occurrences"))


def _foreign_keys(fact: DataFrame) -> DataFrame:
    return fact.unpivot(
        "transaction_id", list(FOREIGN_KEYS), "column_name", "key_value"
    ).filter("key_value IS NOT NULL")


def _orphan_keys(marts: Marts, fact_keys: DataFrame) -> DataFrame:
    """Return the ``fact_keys`` missing from their dimension. The input is distinct, so a hot key is a single row."""
    dimension_keys = _union(
        _non_null_values(marts, table, column, "key_value")
        for column, table in FOREIGN_KEYS.items()
    )
    return fact_keys.join(dimension_keys, ["column_name", "key_value"], "left_anti")


def orphan_facts(marts: Marts) -> DataFrame:
    """Return the fact rows whose merchant or category key is missing from its dimension."""
    missing_keys = checkpoint(
        _orphan_keys(
            marts, _foreign_keys(marts[FACT]).drop("transaction_id").distinct()
        )
    )
    orphans = filter_by_keys(
        _foreign_keys(marts[FACT]), missing_keys, hash_salt("transaction_id")
    )
    return orphans.groupBy("column_name", "transaction_id", "key_value").agg(
        count("*").alias("fact_rows")
    )


def find_debit_credit_conflicts(fact: DataFrame) -> DataFrame:
    """Return the fact rows with both a positive debit and a positive credit."""
    conflicts = fact.filter("debit_amount > 0 AND credit_amount > 0")
    return conflicts.select("transaction_id", "debit_amount", "credit_amount")


def _tracked_test_value(check: str, table: str, column: str) -> Column:
    """Return the string value that a test counts for a row, or null if the row is irrelevant to the test."""
    if check == "debit_xor_credit":
        return when(expr("debit_amount > 0 AND credit_amount > 0"), "")
    if check == "not_null":
        return when(isnull(column), "")
    value = col(column).cast("string")
    return (
        when(~value.isin(*ACCEPTED_VALUES[table, column]), value)
        if check == "accepted_values"
        else value
    )


def tallies(table: str, rows: DataFrame) -> DataFrame:
    """Count rows per ``TEST_COUNT_KEY`` in a single scan, providing the input for all of a mart's tests.

    The counts cover failing values and every foreign key, since the referenced dimension may change.
    """
    tests = [test for test in DATA_TESTS if test[1] == table]
    tracked_values = posexplode_outer(
        array(*(_tracked_test_value(*test) for test in tests))
    ).alias("test", "key_value")
    counts = rows.select(tracked_values).dropna().groupBy("test", "key_value").count()
    test_cols = (
        lit(list(labels))[col("test")].alias(name)
        for name, labels in zip(TEST_COLUMNS, zip(*tests))
    )
    return counts.select(*test_cols, "key_value", "count").filter(
        "check_name != 'unique' OR count > 1"
    )


def run_data_tests(
    marts: Marts, stored_fact_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per test in ``DATA_TESTS``, with its failure count and a ``pass`` or ``error`` status.

    If ``stored_fact_counts`` (the persisted output of ``tallies``) is given, the fact table is not scanned.
    """
    fact_counts = (
        checkpoint(tallies(FACT, marts[FACT]))
        if stored_fact_counts is None
        else stored_fact_counts
    )
    violations = [
        fact_counts.filter("check_name != 'relationships'"),
        _orphan_keys(marts, fact_counts.filter("check_name = 'relationships'")),
        *(tallies(table, rows) for table, rows in marts.items() if table != FACT),
    ]
    failures_sql = (
        "if(check_name IN ('unique', 'accepted_values'), 1, count) AS failures"
    )
    zero_counts = fact_counts.sparkSession.sql(
        f"SELECT *, 0L FROM VALUES {', '.join(map(str, DATA_TESTS))}"
    )
    failure_counts = _union(
        [
            *(df.selectExpr(*TEST_COLUMNS, failures_sql) for df in violations),
            zero_counts,
        ]
    )
    results = failure_counts.groupBy(*TEST_COLUMNS).agg(
        F.sum("failures").alias("failures")
    )
    return results.selectExpr("*", "if(failures = 0, 'pass', 'error') AS status")


def load_freshness(
    landed: DataFrame, checked_at: datetime, max_age: timedelta = MAX_LOAD_AGE
) -> DataFrame:
    """Return the latest load's age per account and overall, with ``warn`` if it exceeds ``max_age`` or is unknown."""
    latest_loads = grouping_sets_with_total(
        landed,
        ["account_id"],
        expr("if(grouping(account_id) = 1, 'all', 'account') AS scope"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    microsecond = timedelta(microseconds=1)
    age_micros = unix_micros(lit(checked_at)) - unix_micros("last_loaded_at")
    return latest_loads.select(
        "scope",
        "account_id",
        "last_loaded_at",
        (age_micros / (timedelta(hours=1) // microsecond)).alias("age_hours"),
        when(age_micros <= max_age // microsecond, "pass")
        .otherwise("warn")
        .alias("status"),
    )
