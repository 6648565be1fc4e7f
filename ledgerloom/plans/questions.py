"""Read-only SQL on the marts: four predefined queries and support for ad hoc ones."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, posexplode, struct, to_json

from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.scratch import materialise

MAX_ANSWER_ROWS = 100

CATEGORY_SPEND_BY_MONTH = """
    SELECT account_id, trunc(txn_date, 'month') AS month, sum(debit_amount) AS spend, count(*) AS payments
    FROM {fact}
    WHERE category = :category AND debit_amount > 0
    GROUP BY ALL
"""
TOP_MERCHANTS = """
    WITH paid AS (
        SELECT account_id, merchant, sum(debit_amount) AS total_spend, count(*) AS payments
        FROM {fact}
        WHERE debit_amount > 0 AND merchant IS NOT NULL
        GROUP BY ALL
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY total_spend DESC, merchant) AS rank FROM paid
    )
    SELECT account_id, rank, merchant, total_spend, payments FROM ranked WHERE rank <= :limit
"""
INCOME_VS_EXPENSE = """
    SELECT account_id, trunc(txn_date, 'month') AS month, sum(credit_amount) AS income, sum(debit_amount) AS expense,
           cast(sum(credit_amount) - sum(debit_amount) AS decimal(28, 2)) AS net
    FROM {fact}
    GROUP BY ALL
"""
FLAGGED_TRANSACTIONS = """
    WITH ranked AS (
        SELECT *, row_number() OVER largest_first AS rank
        FROM {fact}
        WHERE is_anomaly
        WINDOW largest_first AS (PARTITION BY account_id ORDER BY debit_amount DESC, transaction_id, merchant)
    )
    SELECT account_id, rank, transaction_id, txn_date, merchant, category, debit_amount FROM ranked WHERE rank <= :limit
"""
CURRENT_AND_STORED_CATEGORIES = """
    SELECT statement_id, seq, _loaded_at, account_id, transaction_id, txn_date, merchant, debit_amount, credit_amount,
           category, stored_category
    FROM categorised_transactions
    LEFT JOIN (SELECT DISTINCT transaction_id, category AS stored_category FROM fct_transactions) USING (transaction_id)
"""

# Built-in functions that let a query call arbitrary Java methods.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")


class RejectedQueryError(ValueError):
    """Raised when SQL is not a single valid read-only query on the marts."""


def category_spend_by_month(
    fact_df: DataFrame, category: str = "Food & Dining"
) -> DataFrame:
    """Return each account's monthly spend in a category. Refunds are not subtracted."""
    return fact_df.sparkSession.sql(
        CATEGORY_SPEND_BY_MONTH, {"category": category}, fact=fact_df
    )


def top_merchants(fact_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each account's top merchants by all-time spend."""
    return fact_df.sparkSession.sql(TOP_MERCHANTS, {"limit": limit}, fact=fact_df)


def income_vs_expense(fact_df: DataFrame) -> DataFrame:
    """Return each account's monthly income, expense and net amount."""
    return fact_df.sparkSession.sql(INCOME_VS_EXPENSE, fact=fact_df)


def flagged_transactions(fact_df: DataFrame, limit: int = MAX_ANSWER_ROWS) -> DataFrame:
    """Return each account's anomalous transactions, ranked by descending debit amount."""
    return fact_df.sparkSession.sql(
        FLAGGED_TRANSACTIONS, {"limit": limit}, fact=fact_df
    )


def create_query_session(warehouse: Warehouse) -> SparkSession:
    """Create an isolated session with a snapshot of the warehouse's views and none of the caller's temporary views.

    Querying files by path and Java reflection functions are disabled. Access to shared catalog tables and cluster
    resources must be restricted through the platform's permissions.
    """
    parent_session = warehouse.spark
    session = parent_session.newSession()
    for key, value in {
        **parent_session.conf.getAll,
        "spark.sql.runSQLOnFiles": "false",
    }.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    function_registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _REFLECTION_FUNCTIONS:
        function_registry.dropFunction(
            session._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
    Warehouse(session, warehouse.path).register_views()
    return session


def run_read_only(
    session: SparkSession, sql: str, limit: int | None = MAX_ANSWER_ROWS
) -> DataFrame:
    """Run a single query in a session from ``create_query_session`` and return the first ``limit`` rows.

    The SQL is wrapped in a subquery, so Spark's parser rejects statements that write data or change configuration.
    """
    try:
        result_df = session.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
    except AnalysisException as error:
        raise RejectedQueryError(
            f"Not a valid read-only query: {error.getMessage()}"
        ) from None
    # No config disables SELECT TRANSFORM. A literal cannot match this pattern, as the plan JSON escapes its quotes.
    if (
        '.ScriptTransformation","num-children"'
        in result_df._jdf.queryExecution().logical().toJSON()
    ):
        raise RejectedQueryError("A question may not run a script.")
    return result_df if limit is None else result_df.limit(limit)


def describe_views(session: SparkSession) -> str:
    """Return the view schemas of a session from ``create_query_session`` as text, for a SQL author or generator."""
    view_names = (
        table.name for table in session.catalog.listTables() if table.isTemporary
    )
    return "\n".join(
        f"{name}({', '.join(map(' '.join, session.table(name).dtypes))})"
        for name in view_names
    )


def ask(
    session: SparkSession, question: str, generate_sql: Callable[[str, str], str]
) -> DataFrame:
    """Answer a natural-language question by running generated SQL.

    ``generate_sql``, such as a language model, receives the question and the output of ``describe_views``.
    """
    return run_read_only(session, generate_sql(question, describe_views(session)))


def answer_all(warehouse: Warehouse, sql_by_question: Mapping[str, str]) -> DataFrame:
    """Run each question's query and union the results as ``question``, ``row_no`` and ``answer`` (the row as JSON)."""
    session = create_query_session(warehouse)

    def run_query(question: str, sql: str) -> DataFrame:
        json_df = run_read_only(session, sql).agg(
            collect_list(to_json(struct("*"))).alias("rows")
        )
        indexed_df = json_df.select(
            lit(question).alias("question"), posexplode("rows").alias("index", "answer")
        )
        return indexed_df.selectExpr("question", "index + 1 AS row_no", "answer")

    return materialise(
        reduce(DataFrame.union, (run_query(*item) for item in sql_by_question.items())),
        warehouse.spark,
    )


def current_and_stored_categories(warehouse: Warehouse) -> DataFrame:
    """Return each staged row with its category under the current rules and the one stored in the fact table, if any."""
    return materialise(
        run_read_only(
            create_query_session(warehouse), CURRENT_AND_STORED_CATEGORIES, None
        ),
        warehouse.spark,
    )
