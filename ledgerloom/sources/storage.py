"""Helpers for any file system that the session can access, including the atomic commit that all writers use."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# The JSON metadata file of a committed directory. Spark's readers ignore names that start with an underscore.
METADATA_FILE = "_note"


class Storage:
    """A wrapper around the Hadoop file system for a path, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def modified(self, path: str) -> float:
        """Return a file's modification time in epoch seconds."""
        return self._files.getFileStatus(self._path(path)).getModificationTime() / 1000

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, in path order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match, if any, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def files_under(self, path: str) -> Iterator[tuple[str, int, int]]:
        """Lazily yield the path, modification time in microseconds, and size of every file in a directory tree."""
        statuses = (
            self._files.listFiles(self._path(path), True) if self.exists(path) else None
        )
        while statuses is not None and statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString(), 1000 * status.getModificationTime(), status.getLen()

    def write(self, path: str, text: str = "") -> None:
        """Write a small text file."""
        stream = self._files.create(self._path(path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def note(self, directory: str) -> dict:
        """Read the metadata that a directory was committed with."""
        stream = self._files.open(self._path(f"{directory}/{METADATA_FILE}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def temporary(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary directory under ``parent``, deleted on success and kept for debugging on failure."""
        temp_dir = f"{parent}/_unfinished-{uuid.uuid4().hex}"
        yield temp_dir
        self._files.delete(self._path(temp_dir), True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a ``temporary`` staging path to write to and then commit with ``claim``."""
        with self.temporary(parent) as temp_dir:
            yield f"{temp_dir}/{METADATA_FILE}"

    def claim(self, staging_dir: str, target_dir: str, metadata: Mapping) -> bool:
        """Atomically commit staged files and metadata to ``target_dir``. Exactly one concurrent writer gets True.

        If the target exists, Hadoop's rename would move the staging directory into it. To prevent this, the staging
        directory has the same name as the target's metadata file, so the rename fails without side effects.
        """
        self.write(f"{staging_dir}/{METADATA_FILE}", json.dumps(metadata))
        try:
            if self._files.rename(self._path(staging_dir), self._path(target_dir)):
                return True
        except Py4JJavaError:
            if not self.exists(target_dir):
                raise
        if not self.exists(target_dir):
            raise OSError(f"{staging_dir} could not be renamed to {target_dir}")
        return not self.exists(staging_dir)

    def create(self, directory: str, metadata: Mapping) -> bool:
        """Atomically create a metadata-only directory. Return False if it already exists."""
        with self.staging(directory.rpartition("/")[0]) as staging_dir:
            return self.claim(staging_dir, directory, metadata)

    def remember(self, directory: str, metadata: Mapping) -> dict:
        """Create a directory with ``metadata`` if it is missing, and return the stored metadata (first write wins)."""
        if not self.exists(directory):
            self.create(directory, metadata)
        return self.note(directory)

    def last_number(self, prefix: str) -> int:
        """Return the highest sequence number of any existing ``numbered_path`` with this prefix, or 0."""
        return int((self.last_name(f"{prefix}-*") or "0").rpartition("-")[2])

    def take_number(self, prefix: str, metadata: Mapping, above: int = 0) -> int:
        """Allocate and return a unique sequence number by creating the next ``numbered_path`` directory."""
        candidates = count(max(self.last_number(prefix), above) + 1)
        return next(
            number
            for number in candidates
            if self.create(numbered_path(prefix, number), metadata)
        )


def numbered_path(prefix: str, number: int) -> str:
    """Append a zero-padded sequence number to a prefix, so that paths sort in numeric order."""
    return f"{prefix}-{number:08d}"
