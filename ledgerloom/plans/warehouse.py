"""Warehouse tables and the job that builds, tests and publishes the star schema.

Builds are incremental and read only new batches from the landing table. Reloaded rows are detected with stored keys,
and all other history comes from stored aggregates. Only one build runs at a time, but loads may run concurrently.

Each fact batch is numbered after the last landing batch it covers, and stored aggregates record the batch numbers
they cover. Each table therefore tracks its own watermark, and an interrupted build can simply be rerun.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.operators import anomalies, marts, quality
from ledgerloom.operators.bloom import bloom_semi_join
from ledgerloom.operators.categories import RuleSet
from ledgerloom.plans.incremental import FactTable
from ledgerloom.plans.loading import LandingTable
from ledgerloom.plans.merchant_history import MerchantHistory, snapshot_merchants
from ledgerloom.plans.seen_keys import SeenKeys, split_incoming_rows, with_id_key
from ledgerloom.schemas import ACCOUNT_NAMES, CATEGORY_RULES
from ledgerloom.session import run_concurrently
from ledgerloom.sources.catalog import Namespace
from ledgerloom.sources.locks import RunLock
from ledgerloom.sources.scratch import checkpoint, materialise, own_scratch
from ledgerloom.sources.tables import SnapshotTable, Table

log = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "analytics"
LANDING = "raw_transactions"
CATEGORISED_VIEW = "categorised_transactions"


class Warehouse:
    """The tables stored under one root directory. Each table is created on its first write.

    Reload detection, transaction ids and anomaly baselines are scoped per account, or across all accounts if
    ``single_owner`` is set. The first build fixes the scope, so it can be omitted when reopening the warehouse.

    Builds publish the tables to ``namespace``. If another run holds the lock, a run waits up to ``wait_seconds`` and
    then raises ``RunActive``. ``key_buckets`` defaults to one bucket per core; see ``SeenKeys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        single_owner: bool = False,
        namespace: str = DEFAULT_NAMESPACE,
        wait_seconds: float = 0,
        key_buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.namespace = Namespace(spark, namespace, path)
        self.lock = RunLock(spark, f"{path}/_lock", wait_seconds)
        self._single_owner = single_owner
        self._rulebooks: dict[int, RuleSet] = {}
        self.landing = LandingTable(spark, f"{path}/{LANDING}")
        self.rules = SnapshotTable(spark, f"{path}/category_rules", CATEGORY_RULES)
        self.accounts = Table(spark, f"{path}/accounts", ACCOUNT_NAMES)
        self.fact = FactTable(spark, f"{path}/{marts.FACT}")
        self.marts = {marts.FACT: self.fact} | {
            name: SnapshotTable(spark, f"{path}/{name}") for name in marts.MODELS
        }
        self.history = MerchantHistory(spark, f"{path}/merchant_history")
        self.test_results = SnapshotTable(spark, f"{path}/test_results")
        self.explanations = SnapshotTable(spark, f"{path}/anomaly_explanations")
        self.freshness = SnapshotTable(spark, f"{path}/freshness")
        self.load_log = Table(spark, f"{path}/load_log")
        self.arrival_log = Table(spark, f"{path}/arrival_log")
        self.run_log = Table(spark, f"{path}/run_log")
        self.seen_keys = SeenKeys(
            spark, f"{path}/seen_keys", self.namespace, key_buckets
        )
        self.account_totals = SnapshotTable(spark, f"{path}/sums/account_totals")
        self.activity = SnapshotTable(spark, f"{path}/sums/merchant_activity")
        self.fact_totals = SnapshotTable(spark, f"{path}/sums/fact_totals")
        self.fact_debits = SnapshotTable(spark, f"{path}/sums/fact_debits")
        self.fact_tallies = SnapshotTable(spark, f"{path}/sums/fact_tallies")
        self.flagged = SnapshotTable(spark, f"{path}/sums/flagged_facts")
        self.named = {
            **self.marts,
            "merchant_history": self.history,
            LANDING: self.landing,
        }

    @property
    def scope(self) -> Sequence[str]:
        """The grouping columns within which rows are compared."""
        per_account = (
            "account_id" in columns
            if (columns := self.fact.columns())
            else not self._single_owner
        )
        if per_account and self._single_owner:
            raise ValueError(
                f"{self.path} was built per account; a single owner needs a warehouse of their own."
            )
        return marts.ACCOUNT_SCOPE if per_account else ()

    def rulebook(self, may_be_empty: bool = False) -> RuleSet:
        """Return the stored rules, reloading and rebroadcasting them only when their version changes."""
        version = self.rules.last_number()
        if not version and not may_be_empty:
            raise FileNotFoundError(
                f"{self.path} has no category rules yet; seed them from a rule file first."
            )
        if version not in self._rulebooks:
            self._rulebooks = {version: RuleSet(self.rules.read_batches([version]))}
        return self._rulebooks[version]

    def read_marts(self) -> dict[str, DataFrame]:
        """Return the six stored marts, keyed by name."""
        return {name: table.read() for name, table in self.marts.items()}

    def views(
        self, published: Mapping[str, DataFrame] | None = None
    ) -> dict[str, DataFrame]:
        """Return all SQL views by name. The staging and categorised views reflect the current loads and rules.

        Pass the newly ``published`` tables to avoid listing files.
        """
        views = dict(
            published or {name: table.read() for name, table in self.named.items()}
        )
        staged_df = marts.stage(views.pop(LANDING), self.scope)
        categorised_df = self.rulebook(may_be_empty=True).categorise(
            staged_df, "credit_amount"
        )
        return {
            **views,
            "stg_transactions": staged_df,
            CATEGORISED_VIEW: categorised_df,
        }

    def register_views(self, published: Mapping[str, DataFrame] | None = None) -> None:
        """Register ``views`` as temporary views, so this session can query them without a namespace."""
        for name, df in self.views(published).items():
            df.createOrReplaceTempView(name)


def one_at_a_time[Result](job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to hold the warehouse lock while it runs. The job's first argument must be the warehouse."""

    @wraps(job)
    def run_with_lock(warehouse: Warehouse, *args: object, **kwargs: object) -> Result:
        with warehouse.lock.held():
            return job(warehouse, *args, **kwargs)

    return run_with_lock


def publish_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the marts, merchant history and landing table as ``<namespace>.<table>`` for all sessions.

    Runs at the end of every build. An application with its own catalog can call it to register them without a build.
    """
    optional_tables = (
        {"accounts": warehouse.accounts} if warehouse.accounts.exists() else {}
    )
    return warehouse.namespace.publish(warehouse.named | optional_tables)


class BuildIncrement(NamedTuple):
    """The landing batches processed by a build and their fact rows, excluding reloads."""

    batches: range
    facts: DataFrame | None


@one_at_a_time
def extend_fact(
    warehouse: Warehouse, z: float = DEFAULT_Z_THRESHOLD, full_refresh: bool = False
) -> BuildIncrement:
    """Insert transactions from unprocessed landing batches into the fact table, scored against the full history."""
    fact = warehouse.fact
    landing = warehouse.landing
    scope = warehouse.scope
    rule_set = warehouse.rulebook()
    is_incremental = fact.exists() and not full_refresh
    watermark = fact.last_number() if is_incremental else 0
    latest_batch = landing.last_number()
    batches = range(watermark + 1, latest_batch + 1)
    if is_incremental and not batches:
        return BuildIncrement(batches, None)

    seen_keys = warehouse.seen_keys
    writer = fact.for_clustered_rows()
    incoming_df = landing.read_batches(batches)

    def add_keys(batch_numbers: range) -> None:
        if batch_numbers:
            seen_keys.add(landing.read_batches(batch_numbers), scope, batch_numbers)

    def update_account_totals(new_df: DataFrame) -> DataFrame:
        previous_df = (
            warehouse.account_totals.read_batch(watermark) if watermark else None
        )
        return warehouse.account_totals.replace(
            marts.account_totals(incoming_df, new_df, previous_df), latest_batch
        )

    def build_all_facts() -> DataFrame:
        deduplicated_df = materialise(marts.deduplicate_loads(incoming_df, scope))
        write = writer.replace if full_refresh and fact.exists() else writer.append
        return write(
            marts.build_incremental_facts(
                deduplicated_df,
                update_account_totals(deduplicated_df),
                rule_set,
                z,
                scope,
            ),
            latest_batch,
        )

    if not watermark:
        # Keys do not depend on rules or scores, so they remain valid when the fact table is replaced.
        key_watermark = (
            fact.last_number() if seen_keys.can_keep(fact.last_number()) else 0
        )
        facts_df, _ = run_concurrently(
            fact.spark,
            build_all_facts,
            partial(add_keys, range(key_watermark + 1, latest_batch + 1)),
        )
        return BuildIncrement(batches, facts_df)

    if seen_keys.covering(watermark) is None:
        # Backfill the keys: the first build or a full refresh was interrupted between its fact and key writes.
        add_keys(range(1, batches.start))
    first_loads_df = materialise(
        with_id_key(marts.deduplicate_loads(incoming_df, scope), scope)
    )
    inserted_df, skipped_df = split_incoming_rows(
        first_loads_df, seen_keys.add(first_loads_df, scope, batches), scope
    )
    totals_df = update_account_totals(inserted_df.union(skipped_df))
    writer.insert(
        marts.build_incremental_facts(inserted_df, totals_df, rule_set, z, scope),
        latest_batch,
    )
    return BuildIncrement(
        batches,
        fact.read_batch(latest_batch).union(
            marts.build_incremental_facts(skipped_df, totals_df, rule_set, z, scope)
        ),
    )


def _merchant_activity(
    warehouse: Warehouse, extension: BuildIncrement, rules: int, rule_set: RuleSet
) -> DataFrame:
    """Return merchant activity for all staged rows at rule version ``rules``. Only a rule change forces a full scan."""
    batches = extension.batches
    activity_table = warehouse.activity
    previous_version = (rules, batches.start - 1)
    current_version = (rules, batches.stop - 1)
    if activity_table.has(current_version):
        return activity_table.read_batch(current_version)
    if batches and batches.start == 1:
        activity_df = marts.as_activity(extension.facts)
    elif activity_table.has(previous_version):
        previous_df = activity_table.read_batch(previous_version)
        activity_df = previous_df.union(
            marts.as_activity(extension.facts).select(*previous_df.columns)
        )
    else:
        landing_df = warehouse.landing.read_batches(range(batches.stop))
        activity_df = marts.as_activity(
            marts.stage_and_categorise(landing_df, rule_set, warehouse.scope)
        )
    return activity_table.replace(
        marts.sum_activity(activity_df, "merchant", "category"), current_version
    )


def _update_merchant_history(
    warehouse: Warehouse,
    extension: BuildIncrement,
    rules: int,
    activity_df: DataFrame,
    run_at: datetime,
) -> None:
    """Update the merchant history. If only this increment is missing, look up only the merchants it contains."""
    previous_version = [rules, extension.batches.start - 1]
    current_version = [rules, extension.batches.stop - 1]
    stored_version = warehouse.history.last_snapshot()["covers"]
    if stored_version == current_version:
        return
    if stored_version == previous_version:
        current_df = checkpoint(
            marts.dominant_category(
                bloom_semi_join(activity_df, extension.facts, "merchant")
            )
        )
    else:
        current_df = marts.dominant_category(activity_df)
    snapshot_merchants(
        warehouse.history,
        current_df,
        run_at,
        is_partial=stored_version == previous_version,
        covers=current_version,
    )


def _refresh_fact_aggregates(
    fact: FactTable,
    aggregate_table: SnapshotTable,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Refresh stored sums grouped by ``keys``, reading only the fact batches not yet aggregated."""
    current_version = (fact.refresh(), fact.last_number())
    stored_version = aggregate_table.last_numbers()
    if stored_version == current_version:
        return aggregate_table.read()
    if stored_version[:-1] != current_version[:-1]:
        return aggregate_table.replace(aggregate(fact.read()), current_version)
    increment_df = aggregate(
        fact.read_batches(range(stored_version[-1] + 1, current_version[-1] + 1))
    )
    sum_exprs = (
        F.sum(column).alias(column)
        for column in increment_df.columns
        if column not in keys
    )
    return aggregate_table.replace(
        aggregate_table.read().unionByName(increment_df).groupBy(*keys).agg(*sum_exprs),
        current_version,
    )


def store_marts(
    warehouse: Warehouse, models: dict[str, Callable], source: DataFrame
) -> None:
    """Apply each of ``models`` to ``source`` and overwrite the corresponding marts concurrently."""
    writes = (
        partial(warehouse.marts[name].replace, model(source))
        for name, model in models.items()
    )
    run_concurrently(warehouse.spark, *writes)


@one_at_a_time
def check_warehouse(
    warehouse: Warehouse, fact_test_counts_df: DataFrame | None = None
) -> bool:
    """Run all data tests on the stored marts, save the results, and return whether all passed.

    Scans the full fact table once, unless its test counts from ``quality.tallies`` are provided.
    """
    mart_names = warehouse.marts if fact_test_counts_df is None else marts.MODELS
    mart_dfs = {name: warehouse.marts[name].read() for name in mart_names}
    results_df = warehouse.test_results.replace(
        quality.run_data_tests(mart_dfs, fact_test_counts_df)
    )
    failed_tests = results_df.filter("status != 'pass'").collect()
    for test in failed_tests:
        log.warning(
            "%s failed %d times on %s %s",
            test.check_name,
            test.failures,
            test.table_name,
            test.column_name,
        )
    return not failed_tests


@one_at_a_time
def build_warehouse(
    warehouse: Warehouse,
    run_at: datetime,
    z: float = DEFAULT_Z_THRESHOLD,
    full_refresh: bool = False,
) -> bool:
    """Build the marts from the landing table using the stored rules, then test and publish them.

    Facts are append-only unless ``full_refresh`` is set, which re-categorises and re-scores them all. Test failures
    do not drop rows or abort the build. Returns whether all tests passed.
    """
    with own_scratch(warehouse.spark):
        return _build(warehouse, run_at, z, full_refresh)


def _build(
    warehouse: Warehouse, run_at: datetime, z: float, full_refresh: bool
) -> bool:
    spark, fact = warehouse.spark, warehouse.fact
    rules_version = warehouse.rules.last_number()
    rule_set = warehouse.rulebook()
    increment = extend_fact(warehouse, z, full_refresh)
    if warehouse.rules.last_number() != rules_version:
        raise RuntimeError(
            "The rules were replaced during the build, by a caller without the lock; build again."
        )

    def store_dimensions() -> None:
        activity_df = _merchant_activity(warehouse, increment, rules_version, rule_set)
        update_history = partial(
            _update_merchant_history,
            warehouse,
            increment,
            rules_version,
            activity_df,
            run_at,
        )
        run_concurrently(
            spark,
            partial(store_marts, warehouse, marts.DIMENSIONS, activity_df),
            update_history,
        )

    def store_aggregates() -> None:
        totals_df = _refresh_fact_aggregates(
            fact, warehouse.fact_totals, marts.monthly_totals, marts.TOTALS_KEY
        )
        store_marts(warehouse, marts.AGGREGATES, totals_df)

    def refresh_test_counts() -> DataFrame:
        # The merge ensures no id appears in two batches, so even duplicate id counts are additive across batches.
        return _refresh_fact_aggregates(
            fact,
            warehouse.fact_tallies,
            partial(quality.tallies, marts.FACT),
            quality.TEST_COUNT_KEY,
        )

    def publish() -> None:
        warehouse.register_views(publish_marts(warehouse))

    test_counts_df, *_ = run_concurrently(
        spark, refresh_test_counts, store_dimensions, store_aggregates
    )
    passed, _ = run_concurrently(
        spark, partial(check_warehouse, warehouse, test_counts_df), publish
    )
    return passed


@one_at_a_time
def store_explanations(warehouse: Warehouse) -> DataFrame:
    """Explain the anomalies in the stored fact table and, if there are any, overwrite the explanations table."""
    fact, scope = warehouse.fact, warehouse.scope
    debits_df = _refresh_fact_aggregates(
        fact, warehouse.fact_debits, partial(anomalies.debit_sums, scope=scope), scope
    )
    flagged_key = (*scope, *anomalies.EXPLANATION_COLUMNS)
    flagged_df = _refresh_fact_aggregates(
        fact,
        warehouse.flagged,
        partial(anomalies.flagged_facts, scope=scope),
        flagged_key,
    )
    explanations_df = anomalies.explain_anomalies(flagged_df, debits_df, scope)
    if not flagged_df.isEmpty():
        warehouse.explanations.replace(
            explanations_df.select("transaction_id", "explanation")
        )
    return explanations_df
