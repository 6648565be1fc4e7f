"""Warehouse models: staging, the transaction fact table, three dimensions and two aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    md5,
    nullif,
    rank,
    struct,
    to_json,
    trunc,
    unhex,
)

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.merchants import extract_warehouse_merchant
from ledgerloom.functions.money import cash_flow_aggregates, transaction_amount, total
from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.functions.text import strip, surrogate_key
from ledgerloom.operators.anomalies import (
    debit_moments,
    flag_anomalies_from_moments,
    flag_anomalies,
    sum_moments,
)
from ledgerloom.operators.categories import RuleSet, category_group
from ledgerloom.operators.layouts import UNKNOWN_BANK
from ledgerloom.operators.pinning import materialise_column
from ledgerloom.operators.skew import keep_first

# Deduplication, IDs and anomaly baselines are computed within a scope: per account, or globally if the scope is empty.
ACCOUNT_SCOPE = ("account_id",)
# Within a scope, raw rows that match on these columns are duplicate loads of the same transaction.
CONTENT_COLUMNS = ("txn_date", "narration", "debit", "credit", "balance")
DEDUP_KEY = (*ACCOUNT_SCOPE, *CONTENT_COLUMNS)
LOAD_ORDER = ("_loaded_at", "statement_id", "seq")
TOTALS_KEY = ("txn_date", "category")

FACT_COLUMNS = (
    "account_id",
    "transaction_id",
    "txn_date",
    "value_date",
    "merchant",
    "narration",
    "ref_no",
    "debit_amount",
    "credit_amount",
    "balance",
    "category",
    "bank_name",
    "statement_period_start",
    "statement_period_end",
    "merchant_key",
    "category_key",
    "is_anomaly",
    "_loaded_at",
)


def deduplicate_loads(
    raw: DataFrame, scope: Sequence[str] = ACCOUNT_SCOPE
) -> DataFrame:
    """Deduplicate raw transactions, keeping the earliest load of each."""
    return keep_first(raw, (*scope, *CONTENT_COLUMNS), LOAD_ORDER)


def dedup_hash(scope: Sequence[str] = ACCOUNT_SCOPE) -> Column:
    """Return a 16-byte hash of the deduplication key. JSON includes field names, so null, empty and zero stay distinct."""
    return unhex(
        md5(to_json(struct(*scope, *CONTENT_COLUMNS), {"ignoreNullFields": "true"}))
    )


def transaction_id(scope: Sequence[str] = ACCOUNT_SCOPE) -> Column:
    """Return the surrogate key of a raw transaction, which excludes the balance."""
    return surrogate_key(*scope, "txn_date", "narration", "debit", "credit")


def _clean_transactions(
    deduplicated: DataFrame, scope: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    return deduplicated.select(
        "statement_id",
        "seq",
        "account_id",
        transaction_id(scope).alias("transaction_id"),
        "txn_date",
        "value_date",
        strip("narration").alias("narration"),
        nullif(strip("ref_no"), lit("")).alias("ref_no"),
        expr("coalesce(debit, 0) AS debit_amount"),
        expr("coalesce(credit, 0) AS credit_amount"),
        "balance",
        extract_warehouse_merchant("narration").alias("merchant"),
        coalesce("bank_name", lit(UNKNOWN_BANK)).alias("bank_name"),
        "statement_period_start",
        "statement_period_end",
        "_loaded_at",
        *passthrough_columns,
    )


def stage(raw: DataFrame, scope: Sequence[str] = ACCOUNT_SCOPE) -> DataFrame:
    """Deduplicate and clean raw rows, adding a merchant and a ``transaction_id`` that is stable across reloads.

    The ID excludes the balance, so two payments that differ only in balance remain separate rows with the same ID.
    """
    return _clean_transactions(deduplicate_loads(raw, scope), scope)


def stage_and_flag(
    raw: DataFrame, z: float = DEFAULT_Z_THRESHOLD, scope: Sequence[str] = ACCOUNT_SCOPE
) -> DataFrame:
    """Stage raw rows and add ``is_anomaly``, scored against the full history of their ``scope`` (default: account)."""
    # Flag before cleaning, so the join moves narrower rows and rows filtered out by the flag are never cleaned.
    return _clean_transactions(
        flag_anomalies(deduplicate_loads(raw, scope), scope, "debit", z),
        scope,
        "is_anomaly",
    )


def stage_and_categorise(
    raw: DataFrame, rule_set: RuleSet, scope: Sequence[str] = ACCOUNT_SCOPE
) -> DataFrame:
    """Stage raw rows and add their ``category``."""
    return rule_set.categorise(stage(raw, scope), "credit_amount")


def _as_facts(
    flagged: DataFrame,
    rule_set: RuleSet,
    scope: Sequence[str],
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    dimension_keys = {
        "merchant_key": surrogate_key("merchant"),
        "category_key": surrogate_key("category"),
    }
    facts = (
        rule_set.categorise(flagged, "credit_amount")
        .withColumns(dimension_keys)
        .selectExpr(*columns)
    )
    return facts if scope else facts.drop(*ACCOUNT_SCOPE)


def fct_transactions(
    raw: DataFrame,
    rule_set: RuleSet,
    z: float = DEFAULT_Z_THRESHOLD,
    scope: Sequence[str] = ACCOUNT_SCOPE,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Build the fact table: one row per staged row, with its category, dimension keys and anomaly flag.

    An empty ``scope`` treats all accounts as belonging to one person and drops ``account_id``.
    """
    return _as_facts(stage_and_flag(raw, z, scope), rule_set, scope, columns)


def account_totals(
    batch: DataFrame, deduplicated: DataFrame, existing_totals: DataFrame | None
) -> DataFrame:
    """Merge a batch into ``existing_totals``: each account's debit ``MOMENT_COLUMNS`` and latest ``_loaded_at``."""
    new_moments = debit_moments(deduplicated, ACCOUNT_SCOPE, "debit")
    partials = new_moments.unionByName(
        batch.select(*ACCOUNT_SCOPE, "_loaded_at"), allowMissingColumns=True
    )
    partials = (
        partials if existing_totals is None else partials.unionByName(existing_totals)
    )
    return sum_moments(partials, ACCOUNT_SCOPE, F.max("_loaded_at").alias("_loaded_at"))


def build_incremental_facts(
    deduplicated: DataFrame,
    totals: DataFrame,
    rule_set: RuleSet,
    z: float,
    scope: Sequence[str],
) -> DataFrame:
    """Build ``fct_transactions`` rows for a persisted, deduplicated batch, scored against cumulative ``account_totals``.

    The output is clustered by date, ready for a write partitioned by month.
    """
    flagged = flag_anomalies_from_moments(deduplicated, totals, scope, "debit", z)
    # Shuffle before the three hex keys double the row size. Weeks balance the tasks more evenly than months would.
    clustered = flagged.withColumn("_week", trunc("txn_date", "week")).hint(
        "rebalance", "_week"
    )
    return _as_facts(
        _clean_transactions(clustered, scope, "is_anomaly"), rule_set, scope
    )


def as_activity(transactions: DataFrame) -> DataFrame:
    """Convert transactions to activity rows, each representing ``txn_count`` transactions over a date range.

    The dimensions and merchant history are built from activity rows. These are mergeable partial aggregates, so the
    warehouse stores them aggregated and updates them incrementally with each run's new transactions.
    """
    return transactions.selectExpr(
        "*",
        "1L AS txn_count",
        "txn_date AS first_seen_date",
        "txn_date AS last_seen_date",
    )


def sum_activity(activity: DataFrame, *keys: str) -> DataFrame:
    """Aggregate activity rows by ``keys``."""
    return activity.groupBy(*keys).agg(
        expr("sum(txn_count) AS txn_count"),
        expr("min(first_seen_date) AS first_seen_date"),
        expr("max(last_seen_date) AS last_seen_date"),
    )


def dim_merchant(activity: DataFrame) -> DataFrame:
    """Build the merchant dimension, with surrogate key, transaction count and first and last seen dates."""
    merchants = sum_activity(activity, "merchant").withColumnRenamed(
        "merchant", "merchant_name"
    )
    return merchants.select(surrogate_key("merchant_name").alias("merchant_key"), "*")


def dim_category(activity: DataFrame) -> DataFrame:
    """Build the category dimension: each category in use, with its surrogate key and group (income or expense)."""
    categories = activity.select("category").distinct()
    return categories.select(
        surrogate_key("category").alias("category_key"),
        col("category").alias("category_name"),
        category_group("category").alias("category_group"),
    )


def dim_date(activity: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first to the last transaction."""
    date_spine = activity.agg(
        expr("sequence(min(first_seen_date), max(last_seen_date)) AS days")
    )
    return date_spine.selectExpr("explode(days) AS date_key").selectExpr(
        "date_key",
        "year(date_key) AS year",
        "quarter(date_key) AS quarter",
        "month(date_key) AS month",
        "date_format(date_key, 'MMMM') AS month_name",
        "trunc(date_key, 'month') AS month_start",
        "dayofmonth(date_key) AS day_of_month",
        "date_format(date_key, 'EEEE') AS day_name",
        "dayofweek(date_key) AS day_of_week",
        "dayofweek(date_key) IN (1, 7) AS is_weekend",
    )


def as_totals(fact: DataFrame) -> DataFrame:
    """Add the additive measures used by the aggregate models. Like activity rows, these can be merged incrementally."""
    return fact.select(
        "*",
        transaction_amount("debit_amount", "credit_amount").alias("moved"),
        expr("1L AS txn_count"),
    )


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Aggregate totals by month and category, with ``txn_date`` truncated to the first day of the month."""
    grouped = (
        as_totals(fact)
        .withColumn("txn_date", month_start("txn_date"))
        .groupBy(*TOTALS_KEY)
    )
    return grouped.agg(
        *(
            F.sum(name).alias(name)
            for name in ("credit_amount", "debit_amount", "moved", "txn_count")
        )
    )


def agg_monthly_summary(totals: DataFrame) -> DataFrame:
    """Compute income, expense, net and transaction count per calendar month across all accounts."""
    months = totals.groupBy(month_start("txn_date").alias("month")).agg(
        *cash_flow_aggregates("credit_amount", "debit_amount"),
        F.sum("txn_count").alias("txn_count"),
    )
    labels = (
        "date_format(month, 'MMMM') AS month_name",
        "quarter(month) AS quarter",
        "year(month) AS year",
    )
    return months.selectExpr("month", *labels, "income", "expense", "net", "txn_count")


def agg_category_spend(totals: DataFrame) -> DataFrame:
    """Compute total amount and transaction count per category across all accounts, ranked by amount.

    The group is derived from the category name rather than a join, so facts whose category was later renamed still count.
    """
    categories = totals.groupBy("category").agg(
        total("moved").alias("total_amount"), F.sum("txn_count").alias("txn_count")
    )
    # The unpartitioned window is safe because there is only one row per category.
    return categories.select(
        "category",
        category_group("category").alias("category_group"),
        "total_amount",
        "txn_count",
        rank().over(Window.orderBy(desc("total_amount"))).alias("rank"),
    )


FACT = "fct_transactions"
DIMENSIONS = {
    "dim_date": dim_date,
    "dim_merchant": dim_merchant,
    "dim_category": dim_category,
}
AGGREGATES = {
    "agg_monthly_summary": agg_monthly_summary,
    "agg_category_spend": agg_category_spend,
}
MODELS = DIMENSIONS | AGGREGATES

# Fact table columns required to build the other marts.
MART_INPUTS = ("txn_date", "merchant", "category", "debit_amount", "credit_amount")


def star_schema(fact: DataFrame) -> dict[str, DataFrame]:
    """Return the fact table and the five marts derived from it, keyed by name."""
    activity = as_activity(fact)
    dimensions = {name: model(activity) for name, model in DIMENSIONS.items()}
    return {
        FACT: fact,
        **dimensions,
        **{name: model(as_totals(fact)) for name, model in AGGREGATES.items()},
    }


def dominant_category(activity: DataFrame) -> DataFrame:
    """Return the most frequent category for each non-null merchant, breaking ties by ascending category name."""
    counts = sum_activity(
        materialise_column(activity, "merchant").filter("merchant IS NOT NULL"),
        "merchant",
        "category",
    )
    return counts.groupBy("merchant").agg(
        expr("min_by(category, struct(-txn_count, category)) AS category"),
        expr("max(txn_count) AS txn_count"),
    )
