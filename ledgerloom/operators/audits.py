"""Pipeline audits: load statistics, rule coverage, and reconciliation between processing paths or builds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from ledgerloom.functions.dates import to_utc_date
from ledgerloom.functions.money import transaction_amount, total
from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.operators.categories import OTHER_EXPENSE, RULE_COLUMNS, RuleSet
from ledgerloom.operators.ledger import (
    DERIVED_COLUMNS,
    build_ledger,
    to_raw_transactions,
)
from ledgerloom.operators.marts import (
    CONTENT_COLUMNS,
    LOAD_ORDER,
    DEDUP_KEY,
    deduplicate_loads,
    fct_transactions,
)
from ledgerloom.operators.pinning import materialise_column, with_materialised_column
from ledgerloom.operators.skew import hash_salt, with_group_totals
from ledgerloom.sources.files import FILE_IDENTITY_COLUMNS
from ledgerloom.sources.scratch import checkpoint

MAX_RULE_CANDIDATES = 100


def load_audit(raw: DataFrame) -> DataFrame:
    """Return each load's landed, new and duplicate row counts, and its delay in days after its last transaction."""
    load_key = ["statement_id", "_loaded_at"]
    loads = raw.groupBy(*load_key).agg(
        count("*").alias("rows_landed"), F.max("txn_date").alias("last_date")
    )
    deduped_counts = (
        deduplicate_loads(raw.select(*DEDUP_KEY, *LOAD_ORDER))
        .groupBy(*load_key)
        .count()
    )
    return loads.join(deduped_counts, load_key, "left").select(
        *load_key,
        "rows_landed",
        expr("coalesce(count, 0) AS rows_kept"),
        expr("rows_landed - coalesce(count, 0) AS rows_dropped"),
        datediff(to_utc_date("_loaded_at"), "last_date").alias("delay_days"),
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Return uploads that are byte-identical to an earlier one, with the first upload's id and the total copy count."""
    digests = files.filter("length(content) > 0").selectExpr(
        *FILE_IDENTITY_COLUMNS, "sha2(content, 256) AS digest"
    )
    aggregates = {
        "first": (F.min, struct("modification_time", "statement_id")),
        "copies": (F.sum, lit(1)),
    }
    return (
        with_group_totals(
            checkpoint(digests), ["digest"], hash_salt("statement_id"), aggregates
        )
        .filter("statement_id != first.statement_id")
        .selectExpr(
            "statement_id",
            "account_id",
            "path",
            "first.statement_id AS first_statement_id",
            "copies",
        )
    )


def misfiled_statements(raw: DataFrame) -> DataFrame:
    """Return statements with rows first loaded under another account, which suggests an upload to the wrong account.

    Only rows with a positive balance are compared, as two accounts can share a date, narration and amount by chance.
    """
    deduped = (
        raw.filter("balance > 0")
        .groupBy("statement_id", *DEDUP_KEY)
        .agg(F.min("_loaded_at").alias("loaded_at"))
    )
    first_load_agg = {
        "first": (F.min, struct("loaded_at", "statement_id", "account_id"))
    }
    return (
        with_group_totals(
            deduped, CONTENT_COLUMNS, hash_salt("statement_id"), first_load_agg
        )
        .groupBy("statement_id", "account_id")
        .agg(
            expr("count(*) AS distinct_rows"),
            expr("count_if(first.account_id != account_id) AS foreign_rows"),
            expr("min(nullif(first.account_id, account_id)) AS other_account_id"),
        )
        .filter("foreign_rows > 0")
    )


def statement_coverage(raw: DataFrame) -> DataFrame:
    """Return the gaps in each account's history that are not covered by any statement's date range."""
    # Keep one range per account and start date, so window partition size is bounded by the number of calendar days.
    date_ranges = (
        raw.groupBy("account_id", "statement_id")
        .agg(F.min("txn_date").alias("first_day"), F.max("txn_date").alias("last_day"))
        .groupBy("account_id", "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    window = (
        Window.partitionBy("account_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_ranges.withColumn("covered_until", F.max("last_day").over(window))
        .selectExpr(
            "account_id",
            "date_add(covered_until, 1) AS gap_start",
            "date_sub(first_day, 1) AS gap_end",
            "datediff(first_day, covered_until) - 1 AS gap_days",
        )
        .filter("gap_days > 0")
    )


def path_reconciliation(
    parsed: DataFrame, rule_set: RuleSet, z: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Run the report and warehouse paths on the same statements and count the mismatches per statement."""
    join_keys = ["statement_id", "seq"]
    derived = struct(*DERIVED_COLUMNS)
    raw = to_raw_transactions(parsed, loaded_at=datetime.fromtimestamp(0, UTC))
    report = build_ledger(parsed, rule_set, z).select(
        *join_keys, derived.alias("report")
    )
    fact = fct_transactions(
        raw, rule_set, z, columns=[*join_keys, *DERIVED_COLUMNS]
    ).select(*join_keys, derived.alias("fact"))
    return (
        report.join(fact, join_keys, "left")
        .groupBy("statement_id")
        .agg(
            expr("count(*) AS ledger_rows"),
            expr("count(fact) AS fact_rows"),
            expr("count_if(report.merchant != fact.merchant) AS merchant_diffs"),
            expr("count_if(report.category != fact.category) AS category_diffs"),
            expr(
                "count_if(report.is_anomaly AND NOT fact.is_anomaly) AS report_only_flags"
            ),
            expr(
                "count_if(fact.is_anomaly AND NOT report.is_anomaly) AS warehouse_only_flags"
            ),
        )
    )


def fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count transactions by their category and anomaly flag in the stored and rebuilt fact tables.

    A single aggregation deduplicates each id and pairs its two sides, so each side is shuffled only once.
    """

    def select_labels(fact: DataFrame, side: str) -> DataFrame:
        labels_expr = f"struct(category AS {side}_category, is_anomaly AS {side}_anomaly) AS {side}"
        return fact.filter("transaction_id IS NOT NULL").selectExpr(
            "transaction_id", labels_expr
        )

    return (
        select_labels(stored, "stored")
        .unionByName(select_labels(rebuilt, "fresh"), allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(collect_set("stored").alias("stored"), collect_set("fresh").alias("fresh"))
        .select(inline("stored"), "fresh")
        .select("*", inline("fresh"))
        .groupBy("stored_category", "fresh_category", "stored_anomaly", "fresh_anomaly")
        .agg(count("*").alias("transactions"))
    )


def rule_coverage(staged: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Count the rows each rule matches, split into those it decides and those shadowed by a higher-precedence rule."""
    matched = with_materialised_column(
        staged, "matches", rule_set.matches("credit_amount")
    )
    counts = (
        matched.selectExpr("get(matches, 0) AS winner", "inline(matches)")
        .groupBy(*RULE_COLUMNS)
        .agg(
            expr("count(*) AS matched"),
            expr(
                "count_if(priority = winner.priority AND category = winner.category) AS decided"
            ),
        )
    )
    coverage = rule_set.rules.join(counts, list(RULE_COLUMNS), "left").fillna(
        0, ["matched", "decided"]
    )
    return coverage.selectExpr("*", "matched - decided AS shadowed")


def rule_change_impact(
    staged: DataFrame, old_rules: RuleSet, new_rules: RuleSet
) -> DataFrame:
    """Return the transaction count, total amount and account count for each (old category, new category) pair."""
    with_old_category = old_rules.categorise(staged, "credit_amount", "old_category")
    return (
        new_rules.categorise(with_old_category, "credit_amount", "new_category")
        .groupBy("old_category", "new_category")
        .agg(
            count("*").alias("txn_count"),
            total(transaction_amount("debit_amount", "credit_amount")).alias(
                "total_amount"
            ),
            count_distinct("account_id").alias("accounts"),
        )
    )


def uncategorised_merchants(
    categorised: DataFrame, limit: int = MAX_RULE_CANDIDATES
) -> DataFrame:
    """Return the top merchants by uncategorised spend, as candidates for new keyword rules."""
    order_by = [desc("total_spend"), asc("merchant")]
    payments = materialise_column(
        categorised.filter("debit_amount > 0 AND narration IS NOT NULL"), "category"
    )
    return (
        payments.filter(col("category") == OTHER_EXPENSE)
        .groupBy("merchant")
        .agg(
            total("debit_amount").alias("total_spend"),
            count("*").alias("payments"),
            count_distinct("account_id").alias("accounts"),
        )
        .orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )
