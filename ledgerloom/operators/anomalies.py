"""Flag and explain unusually large payments, including outliers masked by larger ones."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_format,
    desc,
    expr,
    flatten,
    format_number,
    format_string,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    zeroifnull,
)

from ledgerloom.functions.money import total
from ledgerloom.functions.outliers import (
    DEFAULT_Z_THRESHOLD,
    MOMENT_COLUMNS,
    baseline_columns,
    cutoff_paise,
    exact_cutoff,
    z_to_fraction,
    to_paise,
    moment_terms,
    pack_moments,
    unpack_moments,
)
from ledgerloom.operators.skew import (
    AggregateSpec,
    salted_join,
    hash_salt,
    statement_salt,
    with_group_totals,
    with_row_number_and_totals,
)
from ledgerloom.sources.scratch import checkpoint

SENSITIVITY_Z_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 4.0)
EXPLANATION_COLUMNS = (
    "transaction_id",
    "txn_date",
    "merchant",
    "category",
    "debit_amount",
)

# A rescoring pass holds at most 262,144 distinct amounts per account (about 4 MB) in one task.
RESCORING_SALT_BUCKETS = 256
AMOUNTS_PER_BUCKET = 1_024
# Maximum number of accounts whose cutoffs (three longs each) are broadcast.
MAX_BROADCAST_CUTOFFS = 1_000_000


def _moment_aggregates(amount_col: str) -> dict[str, AggregateSpec]:
    return {name: (F.sum, term) for name, term in moment_terms(amount_col).items()}


def debit_moments(df: DataFrame, scope: Sequence[str], amount_col: str) -> DataFrame:
    """Aggregate each group's debits into ``MOMENT_COLUMNS``."""
    return df.groupBy(*scope).agg(
        *(F.sum(term).alias(name) for name, term in moment_terms(amount_col).items())
    )


def sum_moments(
    moments: DataFrame, scope: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum ``MOMENT_COLUMNS`` by ``scope`` and compute any ``extra_aggs``."""
    return moments.groupBy(*scope).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in MOMENT_COLUMNS), *extra_aggs
    )


def debit_baselines(
    df: DataFrame, scope: Sequence[str], amount_col: str, z: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Return each group's debit count, mean, population standard deviation and anomaly threshold."""
    baselines = debit_moments(df, scope, amount_col).withColumns(baseline_columns(z))
    return baselines.select(
        *scope, "debit_count", "mean_debit", "std_debit", "threshold"
    )


def _threshold_columns(z: float) -> dict[str, Column]:
    return {**baseline_columns(z), "_cutoff": cutoff_paise(z)}


def _with_anomaly_flag(
    scored: DataFrame, amount_col: str, min_debits: int
) -> DataFrame:
    is_anomaly = (col("debit_count") >= min_debits) & (
        to_paise(amount_col) > col("_cutoff")
    )
    return scored.withColumn("is_anomaly", coalesce(is_anomaly, lit(False))).drop(
        "_cutoff"
    )


def flag_anomalies(
    df: DataFrame,
    scope: Sequence[str],
    amount_col: str,
    z: float = DEFAULT_Z_THRESHOLD,
    min_debits: int = 0,
) -> DataFrame:
    """Add ``is_anomaly`` and the ``baseline_columns`` of each row's group; an empty scope makes all rows one group.

    A row is flagged when its group has at least ``min_debits`` debits and its amount strictly exceeds their mean plus
    ``z`` population standard deviations. The computation is skipped if none of these columns is used downstream.
    """
    scored = with_group_totals(
        df,
        scope,
        statement_salt(),
        _moment_aggregates(amount_col),
        _threshold_columns(z),
    )
    return _with_anomaly_flag(scored, amount_col, min_debits)


def flag_anomalies_with_position(
    df: DataFrame,
    slices: Sequence[Column],
    order_by: Sequence[str],
    z: float,
    min_debits: int,
) -> DataFrame:
    """Flag anomalies per statement and add ``position``, the row number by ``order_by``, using a single join."""
    moments = _moment_aggregates("debit")
    scored = with_row_number_and_totals(
        df,
        ["statement_id"],
        slices,
        order_by,
        "position",
        moments,
        _threshold_columns(z),
    )
    return _with_anomaly_flag(scored, "debit", min_debits)


def flag_anomalies_from_moments(
    df: DataFrame, moments: DataFrame, scope: Sequence[str], amount_col: str, z: float
) -> DataFrame:
    """Add ``is_anomaly`` to stored rows, using baselines aggregated from stored ``MOMENT_COLUMNS``.

    A small cutoff table is broadcast so that rows are flagged during the scan. A large one uses a salted join.
    """
    cutoffs = sum_moments(moments, scope).select(
        *scope, "debit_count", cutoff_paise(z).alias("_cutoff")
    )
    if scope and moments.count() <= MAX_BROADCAST_CUTOFFS:
        scored = df.join(broadcast(cutoffs), list(scope))
    else:
        scored = salted_join(df, cutoffs, scope, statement_salt())
    return _with_anomaly_flag(scored, amount_col, 0).drop("debit_count")


def anomaly_sensitivity(
    staged: DataFrame, z_thresholds: Sequence[float] = SENSITIVITY_Z_THRESHOLDS
) -> DataFrame:
    """Return the flagged row count, total amount and account count for each z threshold (0.0 to 9.9), in one pass."""
    cutoffs = array(*(cutoff_paise(z) for z in z_thresholds))
    scored = with_group_totals(
        staged,
        ["account_id"],
        statement_salt(),
        _moment_aggregates("debit_amount"),
        {"cutoffs": cutoffs},
    )
    flagged = (
        scored.select(
            "account_id",
            "debit_amount",
            posexplode_outer("cutoffs").alias("step", "cutoff"),
        )
        .filter(to_paise("debit_amount") > col("cutoff"))
        .groupBy("step")
        .agg(
            F.count("*").alias("flagged"),
            total("debit_amount").alias("flagged_amount"),
            count_distinct("account_id").alias("accounts"),
        )
    )
    all_thresholds = staged.sparkSession.range(1).select(
        posexplode(lit(list(z_thresholds))).alias("step", "z")
    )
    return all_thresholds.join(flagged, "step", "left").selectExpr(
        "cast(z AS decimal(2, 1)) AS z",
        *(
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("flagged", "flagged_amount", "accounts")
        ),
    )


def _rescore_account(
    packed: str, amounts: list[int], counts: list[int], complete_from: int, z: Fraction
) -> dict:
    """Iteratively remove one account's outliers until convergence or until the cutoff falls below ``complete_from``.

    ``amounts`` is in paise, sorted ascending, and includes all of the account's amounts at or above ``complete_from``.
    """
    n, sum_paise, sum_sq = unpack_moments(packed)
    cutoffs = []
    while amounts[-1] > (cutoff := exact_cutoff(n, sum_paise, sum_sq, z)):
        cutoffs.append(cutoff)
        if cutoff < complete_from:
            return {"cutoffs": cutoffs, "settled": False}
        while amounts[-1] > cutoff:
            amount, count = amounts.pop(), counts.pop()
            n = n - count
            sum_paise = sum_paise - count * amount
            sum_sq = sum_sq - count * amount * amount
    return {"cutoffs": cutoffs, "settled": True}


def _run_rescoring_pass(
    amounts: DataFrame, z: Fraction, num_buckets: int, amounts_per_bucket: int
) -> DataFrame:
    """Return each account's cutoffs for its next rounds: at least one, unless it has converged (``settled``)."""
    result_type = pa.struct({"cutoffs": pa.list_(pa.int64()), "settled": pa.bool_()})

    @arrow_udf("cutoffs array<long>, settled boolean")
    def rescore(
        moments: pa.Array, paise: pa.Array, counts: pa.Array, complete_from: pa.Array
    ) -> pa.Array:
        lists = (
            (entry.values.to_numpy().tolist() for entry in column)
            for column in (paise, counts)
        )
        accounts = zip(moments.to_pylist(), *lists, complete_from.to_pylist())
        return pa.array(
            [_rescore_account(*account, z) for account in accounts], result_type
        )

    window = Window.partitionBy(
        "account_id", hash_salt("debit_amount") % num_buckets
    ).orderBy(desc("debit_amount"))
    ranked = amounts.withColumns(
        {"place": row_number().over(window), "amount": to_paise("debit_amount")}
    )
    summaries = ranked.groupBy("account_id").agg(
        *(
            F.sum(term * col("copies")).alias(name)
            for name, term in moment_terms("debit_amount").items()
        ),
        expr(
            f"sort_array(collect_list(if(place <= {amounts_per_bucket}, struct(amount, copies), NULL))) AS largest"
        ),
        expr(f"max(if(place = {amounts_per_bucket}, amount, 0)) AS known_from"),
    )
    rescored = rescore(pack_moments(), "largest.amount", "largest.copies", "known_from")
    return summaries.withColumn("peeled", rescored).select("account_id", "peeled.*")


def masked_anomalies(
    staged: DataFrame,
    z: float = 3.0,
    num_buckets: int = RESCORING_SALT_BUCKETS,
    amounts_per_bucket: int = AMOUNTS_PER_BUCKET,
) -> DataFrame:
    """Iteratively rescore each account, excluding payments already flagged, until no new anomalies are found.

    ``round_no`` is the round that flagged a row. Each round removes only an account's largest amounts, so its moments
    and the top ``amounts_per_bucket`` distinct amounts from each of ``num_buckets`` salt buckets are nearly always
    enough to converge in one pass. An account that exhausts them gets another pass over its remaining amounts, so
    neither parameter affects the result.
    """
    columns = ["statement_id", "seq", "_loaded_at", "account_id", "debit_amount"]
    debits = checkpoint(staged.filter("debit_amount > 0").select(*columns))
    amounts = debits.groupBy("account_id", "debit_amount").agg(
        F.count("*").alias("copies")
    )
    paise = to_paise("debit_amount")
    passes = []
    while True:
        passes.append(
            checkpoint(
                _run_rescoring_pass(
                    amounts, z_to_fraction(z), num_buckets, amounts_per_bucket
                )
            )
        )
        unconverged = passes[-1].filter("NOT settled")
        if unconverged.isEmpty():
            break
        pending = salted_join(
            amounts, unconverged, ["account_id"], hash_salt("debit_amount")
        )
        amounts = checkpoint(
            pending.filter(paise <= array_min("cutoffs")).select(*amounts.columns)
        )
    cutoffs = (
        reduce(DataFrame.unionByName, passes)
        .filter("size(cutoffs) > 0")
        .groupBy("account_id")
        .agg(flatten(collect_list("cutoffs")).alias("cutoffs"))
    )
    unflagged_rounds = size(F.filter("cutoffs", lambda cutoff: paise <= cutoff))
    return (
        salted_join(debits, cutoffs, ["account_id"], statement_salt())
        .filter(paise > array_min("cutoffs"))
        .select(*columns, (unflagged_rounds + 1).alias("round_no"))
    )


def _format_explanation(possessive: str) -> Column:
    return format_string(
        f"The payment of Rs. %s to %s on %s is about %.1f times {possessive} average payment of Rs. %s.",
        format_number("debit_amount", 2),
        expr("if(merchant = '', 'an unnamed merchant', merchant)"),
        date_format("txn_date", "dd MMM yyyy"),
        "times_mean",
        format_number("mean_debit", 2),
    )


def debit_sums(fact: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the sum and count of each group's debits."""
    debits = fact.filter("debit_amount > 0").groupBy(*scope)
    return debits.agg(
        F.sum("debit_amount").alias("debit_total"), F.count("*").alias("debit_count")
    )


def flagged_facts(fact: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return distinct flagged transactions with their row ``count``. A null merchant becomes an empty string."""
    return (
        fact.filter("is_anomaly")
        .fillna("", ["merchant"])
        .groupBy(*scope, *EXPLANATION_COLUMNS)
        .count()
    )


def explain_anomalies(
    flagged: DataFrame, debit_totals: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add the mean debit, derived from ``debit_sums``, and a one-sentence explanation to stored ``flagged_facts``."""
    means = debit_totals.selectExpr(
        *scope, "try_divide(double(debit_total), debit_count) AS mean_debit"
    )
    return (
        salted_join(flagged, means, scope, hash_salt("transaction_id"))
        .select(EXPLANATION_COLUMNS[0], *scope, *EXPLANATION_COLUMNS[1:], "mean_debit")
        .withColumn("times_mean", expr("double(debit_amount) / mean_debit"))
        .withColumn(
            "explanation", _format_explanation("this account's" if scope else "your")
        )
    )
