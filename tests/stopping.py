"""Fault injection helpers: simulate a crash mid-job, or corrupt files to verify that a job does not read them."""

from pathlib import Path
from unittest import mock

from ledgerloom.sources.tables import Table


class Stopped(Exception):
    """A job failure injected by a test."""


def _fail_at_write(table_name: str, completes: bool):
    original_publish = Table._publish

    def publish_or_fail(table: Table, *args):
        if table_name not in table.path.split("/")[-2:]:
            return original_publish(table, *args)
        if completes:
            original_publish(table, *args)
        raise Stopped(table_name)

    return mock.patch.object(Table, "_publish", publish_or_fail)


def fail_before_write(table_name: str):
    """Return a context manager that fails a job just before it writes the named table."""
    return _fail_at_write(table_name, completes=False)


def fail_after_write(table_name: str):
    """Return a context manager that fails a job just after it writes the named table."""
    return _fail_at_write(table_name, completes=True)


def fail_before_rename():
    """Return a context manager that fails a job after a batch's files are written but before the commit rename."""
    original_save = Table._save

    def save_and_fail(table: Table, *args):
        original_save(table, *args)
        raise Stopped(table.path)

    return mock.patch.object(Table, "_save", save_and_fail)


def damage(folder: Path) -> dict[Path, bytes]:
    """Corrupt every Parquet file under a folder and return the original contents, keyed by path."""
    original_contents = {file: file.read_bytes() for file in folder.rglob("*.parquet")}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"damaged on purpose for the test")
    return original_contents
