"""Tests for concurrent writers and run locking."""

import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from threading import Barrier
from unittest import mock

import pytest

from ledgerloom.plans import schedule
from ledgerloom.plans import warehouse as jobs
from ledgerloom.plans.loading import LandingTable
from ledgerloom.session import run_concurrently
from ledgerloom.sources.locks import LeaseLost, RunActive, RunLock
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.tables import BatchAlreadyExists, Table
from tests.builders import at, make_debits, make_landed_df, make_uploads_df, values

# A separate Spark application that acquires the lock and exits without releasing it when stdin is closed.
OTHER_APPLICATION_SCRIPT = """
import os, sys
from ledgerloom.session import build_session
from ledgerloom.sources.locks import RunLock

with RunLock(build_session("local[1]"), sys.argv[1], lease_seconds=5).held():
    print("holding", flush=True)
    sys.stdin.read()
    os._exit(1)
"""


def force_write_race(n_writers: int):
    """Return a context manager that makes the first `n_writers` writers all write their files before any commits."""
    original_save = Table._save
    barrier = Barrier(n_writers, timeout=120)
    barrier_slots = iter(range(n_writers))

    def save_and_wait(table: Table, *args):
        original_save(table, *args)
        if next(barrier_slots, None) is not None:
            barrier.wait()

    return mock.patch.object(Table, "_save", save_and_wait)


def test_exactly_one_concurrent_writer_creates_folder(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    for trial in range(10):
        folder = f"{tmp_path}/{trial}"
        created = run_concurrently(
            spark,
            *(partial(storage.create, folder, {"by": writer}) for writer in range(8)),
        )
        assert created.count(True) == 1 and storage.note(folder) == {
            "by": created.index(True)
        }
        assert not any(entry.is_dir() for entry in (tmp_path / str(trial)).iterdir())


def test_concurrent_appends_all_commit(spark, tmp_path):
    appends = (
        partial(Table(spark, str(tmp_path)).append, spark.range(start, start + 10))
        for start in (0, 10, 20)
    )
    with force_write_race(3):
        appended_dfs = run_concurrently(spark, *appends)
    assert [values(df, "id")[0] for df in appended_dfs] == [0, 10, 20]
    assert values(spark.read.parquet(str(tmp_path)), "id") == list(range(30))


def test_conflicting_write_to_named_batch_fails_without_side_effects(spark, tmp_path):
    appends = (
        partial(Table(spark, str(tmp_path)).append, spark.range(size), "same")
        for size in (3, 5)
    )
    with force_write_race(2), pytest.raises(BatchAlreadyExists):
        run_concurrently(spark, *appends)
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() in (3, 5)


def test_concurrent_writers_do_not_insert_duplicate_keys(spark, tmp_path):
    overlapping_dfs = (spark.range(0, 4), spark.range(2, 6))
    appends = (
        partial(Table(spark, str(tmp_path)).append_unseen, df, ["id"])
        for df in overlapping_dfs
    )
    with force_write_race(2):
        run_concurrently(spark, *appends)
    assert values(Table(spark, str(tmp_path)).read(), "id") == list(range(6))


def test_concurrent_loads_preserve_row_count_and_are_idempotent_per_label(
    spark, tmp_path
):
    loads = [(1, None), (2, None), (4, "retried"), (4, "retried")]
    open_landing = partial(LandingTable, spark, str(tmp_path))
    with force_write_race(4):
        tasks = (
            partial(
                open_landing().load,
                make_landed_df(spark, make_debits(*[9] * size)),
                label,
            )
            for size, label in loads
        )
        batches = run_concurrently(spark, *tasks)
    assert sorted(batches[:3]) == [1, 2, 3] and batches[2] == batches[3]
    assert (
        open_landing().load(make_landed_df(spark, make_debits(9)), "retried")
        == batches[3]
    )
    assert open_landing().rows_through(3) == open_landing().read().count() == 7


def test_jobs_fail_without_side_effects_while_lock_is_held(spark, rules, tmp_path):
    active_warehouse, blocked_warehouse = (
        jobs.Warehouse(spark, str(tmp_path)) for _ in range(2)
    )
    active_warehouse.rules.replace(rules)
    locking_jobs = (
        jobs.extend_fact,
        jobs.check_warehouse,
        jobs.store_explanations,
        partial(jobs.build_warehouse, run_at=at(1)),
        partial(schedule.run_warehouse, run_at=at(1)),
        partial(
            schedule.refresh_warehouse,
            files=make_uploads_df(spark, {1: b"a photo"}),
            run_at=at(1),
        ),
    )
    with active_warehouse.lock.held():
        paths_before = set(tmp_path.rglob("*"))
        for job in locking_jobs:
            with pytest.raises(RunActive, match=r"held by process \d+ on"):
                job(blocked_warehouse)
        with ThreadPoolExecutor() as pool, pytest.raises(RunActive):
            pool.submit(jobs.extend_fact, active_warehouse).result()
        assert set(tmp_path.rglob("*")) == paths_before
        assert (
            blocked_warehouse.landing.load(make_landed_df(spark, make_debits(1))) == 1
        )


def test_lock_serialises_waiting_runs_even_if_they_fail(spark, tmp_path):
    events = []

    def run() -> None:
        with RunLock(spark, str(tmp_path), wait_seconds=60).held():
            events.append("start")
            time.sleep(0.1)
            events.append("end")
            raise ZeroDivisionError

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, *[run] * 4)
    assert events == ["start", "end"] * 4


def test_lock_held_by_another_process_blocks_until_lease_expires(spark, tmp_path):
    command = [sys.executable, "-c", OTHER_APPLICATION_SCRIPT, str(tmp_path)]
    root = Path(__file__).parents[1]
    with subprocess.Popen(
        command, cwd=root, stdin=subprocess.PIPE, stdout=subprocess.PIPE, text=True
    ) as process:
        assert "holding\n" in process.stdout
        with pytest.raises(RunActive, match=f"process {process.pid} "), RunLock(
            spark, str(tmp_path)
        ).held():
            pass
    with RunLock(spark, str(tmp_path), wait_seconds=60).held():
        assert not list(tmp_path.glob("*/released"))


def test_long_run_renews_lease(spark, tmp_path):
    with RunLock(spark, str(tmp_path), lease_seconds=2).held(), pytest.raises(
        RunActive
    ):
        with RunLock(spark, str(tmp_path), wait_seconds=3).held():
            pass


def test_run_with_expired_lease_loses_lock_and_cannot_write(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    make_lock = partial(RunLock, spark, str(tmp_path / "lock"))
    with mock.patch.object(RunLock, "_renew"), make_lock(lease_seconds=0.5).held():
        with make_lock(wait_seconds=30).held():
            pass
        with pytest.raises(LeaseLost):
            table.append(spark.range(1))
    assert not table.exists()
