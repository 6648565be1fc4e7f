"""Jobs that analyse each uploaded file independently, producing six report tables and a headline, or a nested profile."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.operators import summaries
from ledgerloom.operators.categories import RuleSet
from ledgerloom.operators.ledger import as_shown, build_ledger, numbered_ledger
from ledgerloom.plans.reading import DEFAULT_READER, StatementReader
from ledgerloom.session import run_concurrently
from ledgerloom.sources.catalog import Namespace
from ledgerloom.sources.files import FILE_IDENTITY_COLUMNS
from ledgerloom.sources.scratch import checkpoint
from ledgerloom.sources.storage import Storage, numbered_path
from ledgerloom.sources.tables import SnapshotTable

REPORT_TABLES = {
    "summary": summaries.spending_stats,
    "transactions": as_shown,
    "monthly": summaries.monthly_summary,
    "categories": summaries.category_summary,
    "top_merchants": summaries.top_merchants,
    "anomalies": summaries.ranked_anomalies,
}
OUTCOME_COLUMNS = ("statement_id", "status", "bank_name", *summaries.HEADLINE_METRICS)
# Maps each output to the job that writes it.
OUTPUTS = {
    **dict.fromkeys((*REPORT_TABLES, "outcomes", "headlines", "quarantine"), "report"),
    **dict.fromkeys(("profiles", "unprofiled"), "profile"),
}
DEFAULT_NAMESPACE = "reports"


def report_outputs(
    files: DataFrame, rule_set: RuleSet, z: float, reader: StatementReader
) -> dict[str, DataFrame]:
    """Build all outputs of a report run, keyed by name.

    These are the ``REPORT_TABLES`` plus ``outcomes`` (every file with its status and headline metrics),
    ``headlines`` (successfully parsed files, with a summary message) and ``quarantine`` (all other files).
    """
    parsed = reader.parse(files)
    ledger_df = checkpoint(numbered_ledger(parsed.transactions, rule_set, z))
    outcomes_df = checkpoint(parsed.outcomes(summaries.headlines(ledger_df)))
    return {
        **{
            name: build_report(ledger_df)
            for name, build_report in REPORT_TABLES.items()
        },
        "outcomes": outcomes_df,
        "headlines": summaries.with_message(
            outcomes_df.filter("status = 'ok'").drop("status")
        ),
        "quarantine": outcomes_df.filter("status != 'ok'").select(
            *FILE_IDENTITY_COLUMNS, "status"
        ),
    }


def get_output_format(name: str, file_format: str = "parquet") -> str:
    """Return an output's format: JSON for headlines and profiles, ``file_format`` for report tables, else Parquet."""
    return {
        "headlines": "json",
        "profiles": "json",
        **dict.fromkeys(REPORT_TABLES, file_format),
    }.get(name, "parquet")


class _RunOutput(SnapshotTable):
    """A table versioned by run number. A snapshot becomes visible only after its run has written all outputs."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str, runs_path: str
    ):
        super().__init__(spark, path, file_format=file_format)
        self._runs = runs_path

    def _last_batch(self) -> str | None:
        run_id = self.storage.last_number(f"{self._runs}/finished")
        return f"{run_id:08d}" if run_id else None


def _runs_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/_runs/{OUTPUTS[name]}"


def report_table(
    spark: SparkSession, output_dir: str, name: str, file_format: str = "parquet"
) -> SnapshotTable:
    """Return an output table of the last completed ``analyse_statements`` or ``profile_statements`` run."""
    return _RunOutput(
        spark,
        f"{output_dir}/{name}",
        get_output_format(name, file_format),
        _runs_path(output_dir, name),
    )


def publish_reports(
    spark: SparkSession,
    output: str,
    namespace: str = DEFAULT_NAMESPACE,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Register the last completed run's tables under ``output`` as ``<namespace>.<name>``, without rerunning the job."""
    tables = {name: report_table(spark, output, name, file_format) for name in OUTPUTS}
    if not (
        existing_tables := {
            name: table for name, table in tables.items() if table.exists()
        }
    ):
        raise FileNotFoundError(f"No report has been written to {output}")
    return Namespace(spark, namespace, output).publish(existing_tables)


def _replace_outputs(
    spark: SparkSession,
    output: str,
    output_dfs: dict[str, DataFrame],
    namespace: str,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write a new snapshot of each output, then update the catalog once all writes have completed.

    An interrupted run is invisible to readers. If runs overlap, the one that started last takes precedence.
    """
    catalog_namespace = Namespace(spark, namespace, output)
    tables = {
        name: report_table(spark, output, name, file_format) for name in output_dfs
    }
    storage, (runs_path,) = Storage(spark, output), {
        _runs_path(output, name) for name in output_dfs
    }
    last_version = max(
        storage.last_number(f"{table.path}/state") for table in tables.values()
    )
    run_id = storage.take_number(f"{runs_path}/started", {}, above=last_version)
    stored_dfs = run_concurrently(
        spark,
        *(partial(tables[name].replace, df, run_id) for name, df in output_dfs.items()),
    )
    storage.create(numbered_path(f"{runs_path}/finished", run_id), {})
    catalog_namespace.publish(tables)
    return dict(zip(output_dfs, stored_dfs, strict=True))


def analyse_statements(
    files: DataFrame,
    output: str,
    rules: DataFrame,
    z: float = DEFAULT_Z_THRESHOLD,
    reader: StatementReader = DEFAULT_READER,
    file_format: str = "parquet",
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write reports for ``STATEMENT_FILES`` rows to ``output``, replacing any earlier run, and return the outcomes.

    Any session can then query the current outputs by name, for example ``reports.transactions``.
    """
    output_dfs = report_outputs(files, RuleSet(rules), z, reader)
    return _replace_outputs(
        files.sparkSession, output, output_dfs, namespace, file_format
    )["outcomes"]


def profile_statements(
    files: DataFrame,
    output: str,
    rules: DataFrame,
    z: float = DEFAULT_Z_THRESHOLD,
    reader: StatementReader = DEFAULT_READER,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Return each file's status and nested profile, used to answer questions without a warehouse.

    Overwrites two tables under ``output`` and in ``namespace``: ``profiles`` (one JSON line per successfully parsed
    file) and ``unprofiled`` (all other files).
    """
    spark = files.sparkSession
    parsed = reader.parse(files)
    ledger_df = checkpoint(
        build_ledger(parsed.transactions, RuleSet(rules), z).select(
            *summaries.PROFILE_INPUT
        )
    )
    outcomes_df = checkpoint(
        parsed.outcomes(summaries.statement_profiles(ledger_df).drop("bank_name"))
    )
    output_dfs = {
        "profiles": outcomes_df.filter("status = 'ok'").drop("status"),
        "unprofiled": outcomes_df.filter("status != 'ok'").select(
            *FILE_IDENTITY_COLUMNS, "status"
        ),
    }
    _replace_outputs(spark, output, output_dfs, namespace)
    return outcomes_df
