"""A lease-based lock on the shared file system that allows one active run across threads, processes and machines.

A run acquires the next numbered lease, renews it with a heartbeat, and releases it when it ends. A lease that is not
renewed in time expires, so a killed run does not block others for long. If such a run was only paused, it detects the
newer lease before its next write and fails.
"""

import logging
import os
import platform
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import cached_property
from threading import Event, Thread

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from ledgerloom.sources.storage import METADATA_FILE, Storage, numbered_path

log = logging.getLogger(__name__)

LEASE_SECONDS = 300
_POLL_SECONDS = 0.25

# The (lock, lease number) pairs held by the current job.
_held_locks: ContextVar[tuple[tuple["RunLock", int], ...]] = ContextVar(
    "held", default=()
)


class RunActive(RuntimeError):
    """Raised when another run holds the lock. The rejected run has made no changes."""


class LeaseLost(RuntimeError):
    """Raised when a run's lease has expired and another run has acquired the lock."""


def confirm_leases() -> None:
    """Raise ``LeaseLost`` if the current job has lost a lock. Tables call this before committing a batch."""
    for lock, lease_number in _held_locks.get():
        if lock.storage.exists(lock.lease(lease_number + 1)):
            raise LeaseLost(
                f"Another run has taken over {lock.path}, so this one stops without writing."
            )


class RunLock:
    """A directory-backed lock. Acquiring it waits up to ``wait_seconds``, then raises ``RunActive``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        wait_seconds: float = 0,
        lease_seconds: float = LEASE_SECONDS,
    ):
        self.path = path
        self._spark = spark
        self._wait_seconds = wait_seconds
        self._lease_seconds = lease_seconds

    @cached_property
    def storage(self) -> Storage:
        """The file system that holds the leases."""
        return Storage(self._spark, self.path)

    def lease(self, lease_number: int) -> str:
        """Return the directory path of a lease."""
        return numbered_path(f"{self.path}/lease", lease_number)

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lock for the block. Reentrant within a run, including from ``run_concurrently`` threads."""
        if any(lock is self for lock, _ in _held_locks.get()):
            yield
            return
        lease_number = self._acquire()
        stop_event = Event()
        heartbeat = Thread(
            target=self._renew, args=(lease_number, stop_event), daemon=True
        )
        heartbeat.start()
        token = _held_locks.set((*_held_locks.get(), (self, lease_number)))
        try:
            yield
        finally:
            _held_locks.reset(token)
            stop_event.set()
            heartbeat.join()
            self.storage.write(f"{self.lease(lease_number)}/released")

    def _acquire(self) -> int:
        deadline = time.monotonic() + self._wait_seconds
        while True:
            latest = self.storage.last_number(f"{self.path}/lease")
            if (holder := self._holder(latest)) is None:
                owner = f"process {os.getpid()} on {platform.node()} since {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC"
                if self.storage.create(
                    self.lease(latest + 1),
                    {"owner": owner, "seconds": self._lease_seconds},
                ):
                    return latest + 1
            elif time.monotonic() >= deadline:
                raise RunActive(
                    f"Another run is active: {self.path} is held by {holder['owner']}. Try again when it has ended, "
                    f"or {holder['seconds']:g} seconds after it was killed."
                )
            else:
                time.sleep(_POLL_SECONDS)

    def _holder(self, lease_number: int) -> dict | None:
        """Return a lease's metadata, or None if there is no lease yet or it is released or expired."""
        lease = self.lease(lease_number)
        if not lease_number or self.storage.exists(f"{lease}/released"):
            return None
        metadata = self.storage.note(lease)
        marker_file = (
            "renewed" if self.storage.exists(f"{lease}/renewed") else METADATA_FILE
        )
        return (
            metadata
            if time.time() - self.storage.modified(f"{lease}/{marker_file}")
            <= metadata["seconds"]
            else None
        )

    def _renew(self, lease_number: int, stop_event: Event) -> None:
        while not stop_event.wait(self._lease_seconds / 5):
            try:
                self.storage.write(
                    f"{self.lease(lease_number)}/renewed", datetime.now(UTC).isoformat()
                )
            except Py4JError:
                log.warning(
                    "The lease on %s could not be renewed; trying again",
                    self.path,
                    exc_info=True,
                )
