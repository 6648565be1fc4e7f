"""Tests for file arrival tracking against a real upload folder."""

import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.files import UploadFolder
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.tables import LogTable
from ledgerloom.streaming.arrivals import ArrivalTracker
from ledgerloom.streaming.uploads import stream_landing
from tests.builders import make_payments, statement, values, write_files
from tests.stopping import damage, fail_after_write


@pytest.fixture
def folder(spark, tmp_path) -> UploadFolder:
    return UploadFolder(spark, str(tmp_path / "uploads"))


def test_files_are_ingested_and_logged_exactly_once_across_restarts(
    spark, folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    content = statement("SBI", make_payments(1, 2))

    def drain_stream() -> None:
        stream_landing(folder, warehouse, every=None).awaitTermination()

    write_files(tmp_path / "uploads", {"1/a.pdf": content, "1/a.txt": content})
    drain_stream()
    write_files(
        tmp_path / "uploads",
        {"1/_old.PDF": content, "2/.empty.pdf": b"", "stray.pdf": content},
    )
    os.utime(tmp_path / "uploads/1/_old.PDF", (0, 0))
    with fail_after_write("raw_transactions"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        drain_stream()
    drain_stream()
    files_before = set(tmp_path.rglob("*.parquet"))
    drain_stream()
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert values(
        warehouse.arrival_log.read(),
        "file_name",
        "size_bytes",
        "watch_run",
        "status",
        "rows_landed",
    ) == [
        (".empty.pdf", 0, 3, "empty", 0),
        ("_old.PDF", len(content), 3, "ok", 2),
        ("a.pdf", len(content), 1, "ok", 2),
        ("stray.pdf", len(content), 3, "misplaced", 0),
    ]
    assert warehouse.landing.read().count() == 4


def test_arrivals_are_deduplicated_and_idle_poll_makes_one_lookup(folder, tmp_path):
    def consume_pending(tracker: ArrivalTracker) -> dict[int, list[bytes]]:
        return {
            batch_no: values(files_df, "content")
            for files_df, batch_no in tracker.pending()
        }

    write_files(
        tmp_path / "uploads", {"1/a.pdf": b"a", "1/b.pdf": b"b", "2/c.pdf": b"c"}
    )
    uploader, watcher = (
        ArrivalTracker(folder, str(tmp_path / "output")) for _ in range(2)
    )
    uploader.announce("1/a.pdf")
    uploader.announce("1/a.pdf", "1", "1/missing.pdf")
    assert consume_pending(watcher) == {1: [b"a"], 2: [b"b"]}
    write_files(tmp_path / "uploads", {"1/a.pdf": b"sent again"})
    restarted_watcher = ArrivalTracker(folder, str(tmp_path / "output"))
    restarted_watcher.sweep()
    assert consume_pending(restarted_watcher) == {3: [b"c", b"sent again"]}

    damage(tmp_path / "output")
    restarted_watcher.sweep()
    storage = restarted_watcher.manifests.storage = mock.Mock(
        Storage, wraps=watcher.manifests.storage
    )
    assert consume_pending(restarted_watcher) == {}
    assert [call[0] for call in storage.method_calls] == ["exists"]


def test_rejects_second_source_folder_for_same_output(spark, folder, tmp_path):
    ArrivalTracker(folder, str(tmp_path / "output"))
    with pytest.raises(ValueError, match="and no other"):
        ArrivalTracker(
            UploadFolder(spark, str(tmp_path / "other")), str(tmp_path / "output")
        )


def test_announce_prunes_manifests_by_modification_time(folder, tmp_path):
    tracker = ArrivalTracker(folder, str(tmp_path / "output"))
    manifest_dir = tmp_path / "output/arrivals"
    mtimes = {
        "1/a.pdf": 100,
        "1/b.pdf": 300,
        "1/late.pdf": 200,
        "1/tied.pdf": 300,
        "1/fresh.pdf": 400,
    }
    write_files(tmp_path / "uploads", dict.fromkeys(mtimes, b"x"))
    for name, mtime in mtimes.items():
        os.utime(tmp_path / "uploads" / name, (mtime, mtime))

    def announce_and_count_manifests(name: str) -> int:
        tracker.announce(f"1/{name}.pdf")
        return tracker.manifests.last_number()

    assert [announce_and_count_manifests(name) for name in ("missing", "a", "a")] == [
        0,
        1,
        1,
    ]
    damage(manifest_dir)
    assert [
        announce_and_count_manifests(name)
        for name in ("b", "late", "late", "b", "tied", "tied")
    ] == [2, 3, 3, 3, 4, 4]
    damage(manifest_dir)
    assert [
        announce_and_count_manifests(name) for name in ("fresh", "fresh", "missing")
    ] == [5, 5, 5]


def test_finds_last_batch_in_logarithmic_lookups_without_listing(spark, tmp_path):
    log = LogTable(spark, str(tmp_path))
    log.storage = mock.Mock(Storage, exists=mock.Mock(side_effect=os.path.exists))
    for n_batches in range(600):
        log.storage.reset_mock()
        assert log.last_number() == n_batches
        assert (
            len(log.storage.method_calls)
            == log.storage.exists.call_count
            <= 2 * n_batches.bit_length() + 1
        )
        os.mkdir(log.folder(n_batches + 1))
