"""Queries that replay past warehouse runs using the landing table's load timestamps."""

import math
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from threading import Event
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from ledgerloom.functions.dates import month_start, to_utc_date
from ledgerloom.functions.money import total
from ledgerloom.operators import audits, insights, marts, quality
from ledgerloom.operators.categories import RuleSet
from ledgerloom.plans.loading import land
from ledgerloom.plans.merchant_history import snapshot_merchants
from ledgerloom.plans.questions import current_and_stored_categories
from ledgerloom.plans.schedule import run_warehouse
from ledgerloom.plans.warehouse import Warehouse, build_warehouse, extend_fact
from ledgerloom.queries.common import deliver, empty_warehouse, landed, rulebook, staged
from ledgerloom.queries.warehouse import control_total
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import checkpoint, materialise


class RunConfig(NamedTuple):
    """A run's timestamp, its rule table, and whether it reads all loads or only those before its timestamp."""

    at: datetime
    rules: str
    sees_all: bool = False

    def sees(self) -> Column:
        """Return a predicate that selects the landing rows visible to this run."""
        return lit(True) if self.sees_all else col("_loaded_at") < lit(self.at)


# The initial run, a run after a rule change, and the latest run.
RUNS = (
    RunConfig(datetime(2025, 1, 1, tzinfo=UTC), "category_rules"),
    RunConfig(datetime(2025, 7, 1, tzinfo=UTC), "revised_rules"),
    RunConfig(datetime(2026, 2, 1, tzinfo=UTC), "revised_rules", sees_all=True),
)
# A daily schedule that missed five days.
EVENING_RUNS = tuple(
    RunConfig(datetime(2026, 1, day, 18, 30, tzinfo=UTC), "category_rules")
    for day in (4, 10, 11)
)


def read_run_inputs(
    spark: SparkSession, data_dir: str, run: RunConfig
) -> tuple[DataFrame, RuleSet]:
    """Read the landing rows and the rule set used by a run."""
    return landed(spark, data_dir).filter(run.sees()), rulebook(
        spark, data_dir, run.rules
    )


def _activity(spark: SparkSession, data_dir: str, run: RunConfig) -> DataFrame:
    return marts.as_activity(
        marts.stage_and_categorise(*read_run_inputs(spark, data_dir, run))
    )


def arrivals(
    warehouse: Warehouse, data_dir: str, runs: Sequence[RunConfig]
) -> Iterator[RunConfig]:
    """Yield each run after loading its new rows and its rules into the warehouse."""
    already_loaded, current_rules = lit(False), None
    for run in runs:
        incoming_df = landed(warehouse.spark, data_dir).filter(
            run.sees() & ~already_loaded
        )
        if run.rules == current_rules:
            land(warehouse.landing, incoming_df)
        else:
            deliver(warehouse, data_dir, incoming_df, run.rules)
        already_loaded = run.sees()
        current_rules = run.rules
        yield run


def fct_incremental(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS
) -> DataFrame:
    """Return the fact table after each run has incrementally inserted its new transactions."""
    warehouse = empty_warehouse(spark)
    for _ in arrivals(warehouse, data_dir, runs):
        extend_fact(warehouse)
    return warehouse.fact.read()


def fct_full_refresh(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS
) -> DataFrame:
    """Return the fact table after an initial build in the first run and a full refresh in the last."""
    warehouse = empty_warehouse(spark)
    for run in arrivals(warehouse, data_dir, (runs[0], runs[-1])):
        extend_fact(warehouse, full_refresh=run is runs[-1])
    return warehouse.fact.read()


def scheduled_runs(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = EVENING_RUNS
) -> DataFrame:
    """Return the run log with rows landed and inserted, failed tests and source freshness for each scheduled run."""
    warehouse = empty_warehouse(spark)
    for run in arrivals(warehouse, data_dir, runs):
        run_warehouse(warehouse, run.at)
    return warehouse.run_log.read().drop("files", "message")


def single_owner_warehouse(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS[1:]
) -> DataFrame:
    """Return the fact table of a single-owner warehouse after two builds with the original rules."""
    warehouse = empty_warehouse(spark, single_owner=True)
    for run in arrivals(
        warehouse, data_dir, [run._replace(rules="category_rules") for run in runs]
    ):
        run_warehouse(warehouse, run.at)
    return warehouse.fact.read()


def categorised_view(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS[1:]
) -> DataFrame:
    """Compare current and stored categories after new loads and a rule change since the last build."""
    warehouse = empty_warehouse(spark)
    initial_run = runs[0]._replace(rules="category_rules")
    for run in arrivals(warehouse, data_dir, (initial_run, runs[-1])):
        if run is initial_run:
            build_warehouse(warehouse, run.at)
    return current_and_stored_categories(warehouse)


def published_marts(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS[1:]
) -> DataFrame:
    """Profile the published marts from a separate session over two builds and a full refresh with revised rules."""
    warehouse = empty_warehouse(spark)
    reader_session = spark.newSession()
    profiles = []
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )

    def profile_mart(run_no: int, table_name: str) -> DataFrame:
        return reader_session.table(f"{warehouse.namespace.name}.{table_name}").agg(
            lit(run_no).alias("run_no"),
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(quality.NOT_NULL[table_name][0]).alias("key_count"),
            control_total(table_name),
            (
                count_if("is_anomaly")
                if table_name == marts.FACT
                else lit(None).cast("long")
            ).alias("anomalies"),
        )

    builds = [*(run._replace(rules="category_rules") for run in runs), runs[-1]]
    for run_no, run in enumerate(arrivals(warehouse, data_dir, builds), start=1):
        build_warehouse(
            warehouse,
            run.at + timedelta(hours=run_no),
            full_refresh=run_no == len(builds),
        )
        profiles.append(
            materialise(
                reduce(
                    DataFrame.union, map(partial(profile_mart, run_no), warehouse.marts)
                ),
                spark,
            )
        )
    return reduce(DataFrame.union, profiles)


def concurrent_runs(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS
) -> DataFrame:
    """Summarise landing and fact rows by account and load month after two concurrent loads and two overlapping runs.

    The second run starts while the first holds the lock, and waits for it before loading the remaining rows.
    """
    first_warehouse, landing_df, (early_run, middle_run, last_run) = (
        empty_warehouse(spark),
        landed(spark, data_dir),
        runs,
    )
    second_warehouse = Warehouse(
        spark,
        first_warehouse.path,
        namespace=first_warehouse.namespace.name,
        wait_seconds=math.inf,
    )
    lock_acquired = Event()
    run_concurrently(
        spark,
        partial(
            deliver, first_warehouse, data_dir, landing_df.filter(early_run.sees())
        ),
        partial(
            land,
            second_warehouse.landing,
            landing_df.filter(middle_run.sees() & ~early_run.sees()),
        ),
    )

    def run_first_build() -> None:
        try:
            with first_warehouse.lock.held():
                lock_acquired.set()
                build_warehouse(first_warehouse, middle_run.at)
        finally:
            lock_acquired.set()

    def run_second_build() -> None:
        lock_acquired.wait()
        with second_warehouse.lock.held():
            land(second_warehouse.landing, landing_df.filter(~middle_run.sees()))
            build_warehouse(second_warehouse, last_run.at)

    run_concurrently(spark, run_first_build, run_second_build)
    group_cols = (
        "account_id",
        month_start(to_utc_date("_loaded_at")).alias("load_month"),
    )
    load_counts_df = (
        first_warehouse.landing.read()
        .groupBy(*group_cols)
        .agg(count("*").alias("rows_landed"))
    )
    metrics = {
        "fact_rows": count("*"),
        "anomalies": count_if("is_anomaly"),
        "expense": total("debit_amount"),
    }
    fact_metrics_df = (
        first_warehouse.fact.read()
        .groupBy(*group_cols)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    joined_df = load_counts_df.join(
        fact_metrics_df, ["account_id", "load_month"], "left"
    )
    return joined_df.selectExpr(
        *load_counts_df.columns, *(f"coalesce({name}, 0) AS {name}" for name in metrics)
    )


def fact_drift(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS
) -> DataFrame:
    """Measure the drift in categories and anomaly flags between the incremental fact table and a full refresh."""
    full_refresh_df = marts.fct_transactions(
        *read_run_inputs(spark, data_dir, runs[-1])
    )
    return audits.fact_drift(fct_incremental(spark, data_dir, runs), full_refresh_df)


def check_relationships(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS
) -> DataFrame:
    """Find incremental fact rows whose foreign keys are missing from the dimensions rebuilt by the last run."""
    latest_activity_df = marts.sum_activity(
        _activity(spark, data_dir, runs[-1]), "merchant", "category"
    )
    fact_df, activity_df = run_concurrently(
        spark,
        partial(fct_incremental, spark, data_dir, runs),
        partial(materialise, latest_activity_df),
    )
    dimensions = {name: model(activity_df) for name, model in marts.DIMENSIONS.items()}
    return quality.orphan_facts({marts.FACT: fact_df, **dimensions})


def merchant_scd2(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS
) -> DataFrame:
    """Build the SCD Type 2 history of each merchant's dominant category, taking one snapshot per run."""

    def compute_dominant_categories(run: RunConfig) -> DataFrame:
        return checkpoint(marts.dominant_category(_activity(spark, data_dir, run)))

    history = empty_warehouse(spark).history
    for run, current_df in zip(
        runs,
        run_concurrently(
            spark, *(partial(compute_dominant_categories, run) for run in runs)
        ),
    ):
        snapshot_merchants(history, current_df, run.at)
    return history.read()


def spend_by_historic_category(
    spark: SparkSession, data_dir: str, runs: Sequence[RunConfig] = RUNS
) -> DataFrame:
    """Return monthly spending by each merchant's point-in-time category, alongside its current category."""
    return insights.spend_by_historic_category(
        staged(spark, data_dir), merchant_scd2(spark, data_dir, runs)
    )
