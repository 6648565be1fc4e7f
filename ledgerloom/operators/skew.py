"""Skew-resistant aggregations, joins and windows that avoid processing a whole group in one task.

One account, statement or set of duplicates can hold a large share of all rows, and a window or join on that hot
key alone would send them all to a single task. These helpers produce the same results using two techniques:

* *Salting*: rows are pre-aggregated by key and salt, only a key's partial results (at most ``SALT_BUCKETS``) are
  merged in one task, and results are joined back on key and salt. Only salts present in the data are used, so small
  groups cost nothing extra.
* *Range bucketing*: a group's sort order is split into contiguous buckets. Windows run within each bucket and are
  combined with the totals of the preceding buckets.

Only ``filter_by_keys`` uses a broadcast hint, after counting its keys; elsewhere Spark decides based on size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    pmod,
    struct,
    zeroifnull,
)

SALT_BUCKETS = 8_192
SALT_COLUMN = "_lane"
ROWS_PER_SALT_BUCKET = 1_024
MAX_BROADCAST_KEYS = 500_000

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def hash_salt(*columns: Column | str) -> Column:
    """Return a deterministic hash-based salt, so a retried task sends each row to the same partition."""
    return pmod(F.hash(*columns), lit(SALT_BUCKETS))


def statement_salt() -> Column:
    """Return a salt shared by adjacent rows of a statement: one for a typical statement, many for a long one."""
    return hash_salt("statement_id", expr(f"seq div {ROWS_PER_SALT_BUCKET}"))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Using an aggregate drops duplicates before the shuffle, and reduces to a plain distinct when only the keys
    are selected.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    first_rows = df.groupBy(*keys).agg(
        expr(f"min(struct({', '.join([*order_by, *other_cols])})) AS _first")
    )
    return first_rows.selectExpr(
        *(column if column in keys else f"_first.{column}" for column in df.columns)
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    aggregates: Mapping[str, AggregateSpec],
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows or, if given, only the columns ``derived`` from them."""
    # A struct join key is never null, so null keys form a group and both join sides share one reusable plan.
    salted_df = df.withColumn(SALT_COLUMN, struct(*keys, salt.alias(SALT_COLUMN)))
    group_window = Window.partitionBy(*(f"{SALT_COLUMN}.{key}" for key in keys))
    totals_df = _merge_partial_totals(
        salted_df, [SALT_COLUMN], aggregates, group_window
    )
    if derived is not None:
        totals_df = totals_df.select(
            SALT_COLUMN, *(column.alias(name) for name, column in derived.items())
        )
    return salted_df.join(totals_df, SALT_COLUMN, "left").drop(SALT_COLUMN)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Inner-join ``df`` to a lookup with one row per key. ``df`` is scanned twice, so it should be materialised."""
    if not keys:
        return df.withColumns(
            {column: lookup_df.select(column).scalar() for column in lookup_df.columns}
        )
    salted_df = df.withColumn(SALT_COLUMN, salt)
    salted_lookup_df = (
        salted_df.select(*keys, SALT_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    salt: Column,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, a table of distinct short keys. Both inputs should be materialised.

    Up to ``max_broadcast`` keys are broadcast, so rows are filtered during the scan. Larger sets use a salted join.
    """
    if keys_df.count() <= max_broadcast:
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return salted_join(df, keys_df, keys_df.columns, salt)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[Column],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add per-group running sums of ``values`` along ``order_by``, including the current row and its ties.

    ``buckets`` must be non-decreasing along ``order_by``, and neither they nor ``keys`` may be null.
    """
    aggregates = {f"_before_{name}": (F.sum, value) for name, value in values.items()}
    bucketed_df, bucket_window, temp_cols = _with_preceding_bucket_totals(
        df, keys, buckets, aggregates
    )
    running_window = bucket_window.orderBy(*order_by)
    sums = {
        name: F.sum(value).over(running_window) + zeroifnull(f"_before_{name}")
        for name, value in values.items()
    }
    return bucketed_df.withColumns(sums).drop(*temp_cols)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[Column],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Number each group's rows from 1. ``order_by`` must have no ties; see ``with_running_sums`` for ``buckets``."""
    return with_running_sums(df, keys, buckets, order_by, {name: lit(1)})


def with_row_number_and_totals(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[Column],
    order_by: Sequence[str],
    name: str,
    aggregates: Mapping[str, AggregateSpec],
    derived: Mapping[str, Column],
) -> DataFrame:
    """Combine ``with_row_number`` and ``with_group_totals`` in one shuffle of ``df``, using the buckets as the salt."""
    bucketed_df = df.withColumn(
        SALT_COLUMN,
        struct(
            *keys, *(column.alias(f"_{index}") for index, column in enumerate(buckets))
        ),
    )
    partial_df = bucketed_df.groupBy(SALT_COLUMN).agg(
        count("*").alias("_rows"),
        *(
            agg_fn(value).alias(agg_name)
            for agg_name, (agg_fn, value) in aggregates.items()
        ),
    )
    running_window = Window.partitionBy(
        *(f"{SALT_COLUMN}.{key}" for key in keys)
    ).orderBy(SALT_COLUMN)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = partial_df.select(
        SALT_COLUMN,
        (F.sum("_rows").over(running_window) - col("_rows")).alias("_before"),
        *(
            agg_fn(agg_name).over(group_window).alias(agg_name)
            for agg_name, (agg_fn, _) in aggregates.items()
        ),
    )
    joined_df = bucketed_df.join(
        totals_df.withColumns(dict(derived)).select(SALT_COLUMN, "_before", *derived),
        SALT_COLUMN,
        "left",
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy(SALT_COLUMN).orderBy(*order_by)
    )
    return joined_df.withColumn(name, row_number).drop(SALT_COLUMN, "_before")


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[Column],
    order_by: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``order_by`` and ``columns``, null for a group's first row."""
    row = struct(order_by, *columns)
    bucketed_df, bucket_window, temp_cols = _with_preceding_bucket_totals(
        df, keys, buckets, {"_before": (F.max, row)}
    )
    return bucketed_df.withColumn(
        "previous", coalesce(lag(row).over(bucket_window.orderBy(order_by)), "_before")
    ).drop(*temp_cols)


def _merge_partial_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    window: WindowSpec,
) -> DataFrame:
    """Aggregate by ``group_cols``, then merge the partial results over ``window``."""
    partial_df = df.groupBy(*group_cols).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    return partial_df.select(
        *group_cols,
        *(
            agg_fn(name).over(window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        ),
    )


def _with_preceding_bucket_totals(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[Column],
    aggregates: Mapping[str, AggregateSpec],
) -> tuple[DataFrame, WindowSpec, list[str]]:
    """Return the rows with their group's preceding bucket totals, the per-bucket window, and the added column names."""
    bucket_cols = {f"_slice_{index}": column for index, column in enumerate(buckets)}
    partition_cols = [*keys, *bucket_cols]
    bucketed_df = df.withColumns(bucket_cols)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*bucket_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.join(
            _merge_partial_totals(
                bucketed_df, partition_cols, aggregates, preceding_window
            ),
            partition_cols,
        ),
        Window.partitionBy(*partition_cols),
        [*bucket_cols, *aggregates],
    )
