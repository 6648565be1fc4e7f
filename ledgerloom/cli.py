"""Command-line interface with one subcommand per job, for use from a scheduler or a shell.

The exit status is 0 on success, 1 if the ``test`` command finds failures, 2 if the input is invalid, and 3 if
another run is active on the warehouse.
"""

import argparse
import logging
import sys
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.outliers import DEFAULT_Z_THRESHOLD
from ledgerloom.operators.quality import DATA_TESTS, load_freshness
from ledgerloom.plans import report, schedule
from ledgerloom.plans import warehouse as jobs
from ledgerloom.plans.archive import build_from_archive
from ledgerloom.plans.questions import (
    MAX_ANSWER_ROWS,
    RejectedQueryError,
    create_query_session,
    run_read_only,
)
from ledgerloom.plans.reading import StatementReader
from ledgerloom.session import build_session
from ledgerloom.sources.decoding import json_decoder, pdf_decoder
from ledgerloom.sources.files import DEFAULT_LAYOUT, UploadFolder
from ledgerloom.sources.folder_layout import FolderLayout
from ledgerloom.sources.locks import RunActive
from ledgerloom.sources.rules import read_rule_file, seed_rules
from ledgerloom.streaming.arrivals import ArrivalTracker
from ledgerloom.streaming.batches import EVERY_MINUTE
from ledgerloom.streaming.uploads import (
    stream_landing,
    stream_reports,
    stream_warehouse,
)

_INPUT_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "USER_RAISED_EXCEPTION")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _create_reader(args: argparse.Namespace) -> StatementReader:
    return StatementReader(pdf_decoder() if args.decoder == "pdf" else json_decoder)


def _load_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_rule_file(spark, args.rules)


def _validate_layout(template: str) -> str:
    try:
        return FolderLayout(template).template
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _create_upload_folder(
    spark: SparkSession, args: argparse.Namespace
) -> UploadFolder:
    return UploadFolder(spark, args.statements, layout=args.layout)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> jobs.Warehouse:
    return jobs.Warehouse(
        spark, args.warehouse, args.single_owner, args.namespace, args.wait
    )


def _show_status_counts(results_df: DataFrame) -> None:
    results_df.groupBy("status").count().orderBy("status").show(truncate=False)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write report tables and headlines for statement files."""
    job_args = (
        _create_upload_folder(spark, args).scan(args.only),
        args.output,
        _load_rules(spark, args),
        args.z,
        _create_reader(args),
    )
    _show_status_counts(
        report.analyse_statements(*job_args, args.format, args.report_namespace)
    )


def _cmd_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one nested JSON profile for each statement file."""
    job_args = (
        _create_upload_folder(spark, args).scan(args.only),
        args.output,
        _load_rules(spark, args),
        args.z,
        _create_reader(args),
    )
    _show_status_counts(report.profile_statements(*job_args, args.report_namespace))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append transactions from statement files to the landing table."""
    files = _create_upload_folder(spark, args).scan(args.only)
    label = f"load{uuid.uuid4().hex}"
    _show_status_counts(
        schedule.load_files(
            _create_warehouse(spark, args), files, args.at, label, _create_reader(args)
        )
    )


def _cmd_seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the warehouse's category rules from a CSV file."""
    warehouse = _create_warehouse(spark, args)
    with warehouse.lock.held():
        seed_rules(warehouse.rules, args.rule_file)


def _cmd_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and test the star schema from the landing table."""
    jobs.build_warehouse(
        _create_warehouse(spark, args), args.at, args.z, args.full_refresh
    )


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and test the warehouse, check landing table freshness, explain flagged transactions, and log the run."""
    print(
        schedule.run_warehouse(_create_warehouse(spark, args), args.at, args.z).message
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new statement files, then perform the same steps as the run command."""
    files = _create_upload_folder(spark, args).scan(args.only)
    print(
        schedule.refresh_warehouse(
            _create_warehouse(spark, args), files, args.at, args.z, _create_reader(args)
        ).message
    )


def _cmd_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Seed the rules, ingest an archive's new files, build the warehouse, and show the top accounts by file count."""
    job_args = (
        _create_upload_folder(spark, args),
        _load_rules(spark, args),
        _create_warehouse(spark, args),
        args.at,
        args.only,
        args.z,
    )
    build_from_archive(*job_args, _create_reader(args)).orderBy(
        "files", ascending=False
    ).show(truncate=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the stored marts in the catalog without rebuilding them."""
    table_names = jobs.publish_marts(_create_warehouse(spark, args))
    print("\n".join(f"{args.namespace}.{name}" for name in table_names))


def _cmd_test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run data tests on the stored marts and check landing table freshness."""
    warehouse = _create_warehouse(spark, args)
    passed = jobs.check_warehouse(warehouse)
    warehouse.test_results.read().orderBy("status", "table_name", "column_name").show(
        len(DATA_TESTS), truncate=False
    )
    load_freshness(warehouse.landing.read(), args.at).filter("scope = 'all'").drop(
        "account_id"
    ).show(truncate=False)
    return 0 if passed else 1


def _cmd_explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store an explanation for every flagged transaction, and show those for the largest debits."""
    explanations_df = jobs.store_explanations(_create_warehouse(spark, args))
    explanations_df.orderBy("debit_amount", ascending=False).select(
        "transaction_id", "explanation"
    ).show(truncate=False)


def _cmd_ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one read-only SQL query on the marts."""
    session = create_query_session(_create_warehouse(spark, args))
    run_read_only(session, args.sql).show(MAX_ANSWER_ROWS, truncate=False)


def _cmd_watch_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate reports for statement files as they arrive in a folder."""
    job_args = (
        _create_upload_folder(spark, args),
        args.output,
        _load_rules(spark, args),
        args.z,
        _create_reader(args),
    )
    stream_reports(*job_args, args.every, args.sweep).awaitTermination()


def _cmd_watch_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and log statement files as they arrive in a folder. Builds are scheduled separately."""
    job_args = (
        _create_upload_folder(spark, args),
        _create_warehouse(spark, args),
        _create_reader(args),
    )
    stream_landing(*job_args, args.every, sweep_seconds=args.sweep).awaitTermination()


def _cmd_watch_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the warehouse as statement files arrive in a folder."""
    job_args = (
        _create_upload_folder(spark, args),
        _create_warehouse(spark, args),
        args.z,
        _create_reader(args),
    )
    stream_warehouse(*job_args, args.every, sweep_seconds=args.sweep).awaitTermination()


def _cmd_announce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Notify a watcher of new files so it can find them without listing the folder."""
    ArrivalTracker(_create_upload_folder(spark, args), args.watcher).announce(
        *args.paths
    )


_ARGUMENTS = {
    "statements": {
        "help": "a folder with statement files anywhere below it, or one file"
    },
    "output": {"help": "the folder for the reports"},
    "warehouse": {"help": "the warehouse's folder"},
    "rule_file": {
        "help": "a CSV file with the header priority,category,keyword,requires_credit"
    },
    "sql": {"help": "a SELECT that names the marts as tables"},
    "watcher": {"help": "the output or warehouse folder of the watcher"},
    "paths": {
        "nargs": "+",
        "help": "new files or folders, given from the folder of the statements",
    },
    "--layout": {
        "type": _validate_layout,
        "default": DEFAULT_LAYOUT,
        "help": "the folders above a file (default: %(default)s)",
    },
    "--only": {
        "help": "take just this file or subfolder, given from the folder of the statements"
    },
    "--namespace": {
        "default": jobs.DEFAULT_NAMESPACE,
        "help": "of the published marts (default: %(default)s)",
    },
    "--report-namespace": {
        "default": report.DEFAULT_NAMESPACE,
        "help": "of the outputs (default: %(default)s)",
    },
    "--wait": {
        "type": float,
        "default": 0,
        "help": "seconds to wait for an active run before giving up, or inf",
    },
    "--sweep": {
        "type": float,
        "default": 0,
        "help": "seconds between listings of the whole folder, or inf for none",
    },
    "--rules": {"required": True, "help": "a CSV file of category rules"},
    "--decoder": {
        "choices": ("json", "pdf"),
        "default": "json",
        "help": "what the files hold (default: json)",
    },
    "--format": {
        "choices": ("parquet", "csv", "json"),
        "default": "parquet",
        "help": "of the report tables",
    },
    "--z": {
        "type": float,
        "default": DEFAULT_Z_THRESHOLD,
        "help": "deviations above the mean from which a debit is unusual",
    },
    "--at": {
        "type": _parse_timestamp,
        "default": "now",
        "help": "the run's time, ISO 8601 in UTC; repeat it to retry a run",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "re-categorise and re-score every stored fact",
    },
    "--single-owner": {
        "action": "store_true",
        "help": "treat all accounts of a new warehouse as one person's",
    },
    "--drain": {
        "dest": "every",
        "action": "store_const",
        "const": None,
        "default": EVERY_MINUTE,
        "help": "stop after the files that have arrived, instead of polling each minute",
    },
}
_FILE_OPTIONS = "--layout --only --decoder"
_WATCH_OPTIONS = "--layout --decoder --drain --sweep"
_BUILD_OPTIONS = "--z --single-owner --namespace --wait"
_COMMANDS = {
    "report": (
        _cmd_report,
        f"statements output --rules --z {_FILE_OPTIONS} --format --report-namespace",
    ),
    "profile": (
        _cmd_profile,
        f"statements output --rules --z {_FILE_OPTIONS} --report-namespace",
    ),
    "load": (_load, f"statements warehouse --at {_FILE_OPTIONS}"),
    "seed": (_cmd_seed, "rule_file warehouse --wait"),
    "build": (_cmd_build, f"warehouse --at --full-refresh {_BUILD_OPTIONS}"),
    "run": (_cmd_run, f"warehouse --at {_BUILD_OPTIONS}"),
    "refresh": (
        _refresh,
        f"statements warehouse --at {_FILE_OPTIONS} {_BUILD_OPTIONS}",
    ),
    "archive": (
        _cmd_archive,
        f"statements warehouse --rules --at {_FILE_OPTIONS} --z --namespace --wait",
    ),
    "publish": (_publish, "warehouse --namespace"),
    "test": (_cmd_test, "warehouse --at --wait"),
    "explain": (_cmd_explain, "warehouse --wait"),
    "ask": (_cmd_ask, "warehouse sql"),
    "watch-reports": (
        _cmd_watch_reports,
        f"statements output --rules --z {_WATCH_OPTIONS}",
    ),
    "watch-landing": (_cmd_watch_landing, f"statements warehouse {_WATCH_OPTIONS}"),
    "watch-warehouse": (
        _cmd_watch_warehouse,
        f"statements warehouse {_WATCH_OPTIONS} {_BUILD_OPTIONS}",
    ),
    "announce": (_cmd_announce, "statements watcher paths --layout"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler, single_owner=False, namespace=jobs.DEFAULT_NAMESPACE, wait=0
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        return args.run(build_session(), args) or 0
    except RunActive as error:
        print(error, file=sys.stderr)
        return 3
    except (FileNotFoundError, ModuleNotFoundError, RejectedQueryError) as error:
        print(error, file=sys.stderr)
    except PySparkException as error:
        if error.getCondition() not in _INPUT_ERROR_CONDITIONS:
            raise
        print(error.getMessage(), file=sys.stderr)
    return 2
