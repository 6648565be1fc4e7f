"""Track incoming files in a directory tree as a log of numbered manifests, which a watcher consumes by offset.

A file is registered when its uploader calls ``announce`` or when a full directory scan (``sweep``) discovers it. Either
way it is registered exactly once, regardless of age, size or name. Polling the log costs one lookup if nothing is new.
"""

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, unix_micros, xxhash64

from ledgerloom.sources.files import UploadFolder
from ledgerloom.sources.storage import numbered_path
from ledgerloom.sources.tables import LogTable

# The deduplication key for files. A re-upload to an existing path counts as a new arrival.
ARRIVAL_COLUMNS = ["path", "modification_time", "length"]


class ManifestLog(LogTable):
    """A log of arrived files. Each manifest stores a high-water mark: the latest modification time seen so far.

    The mark never decreases, and a file can only be in a manifest whose mark is at or after its modification time.
    Deduplication therefore skips all manifests for newer files, and earlier manifests for late-arriving ones. A
    future-dated file slows lookups until that date, but does not affect correctness.
    """

    def newest_through(self, manifest_id: int) -> int:
        """Return the latest modification time up to and including a manifest, in epoch microseconds."""
        return self.note(manifest_id)["newest"]

    def _search(self, rows: DataFrame, last_id: int) -> tuple[DataFrame | None, dict]:
        mtime = unix_micros("modification_time")
        min_mtime, max_mtime = rows.agg(F.min(mtime), F.max(mtime)).first()
        if min_mtime is None or not last_id:
            return None, {"newest": max_mtime}
        first_id = bisect_left(
            range(last_id + 1), min_mtime, lo=1, key=self.newest_through
        )
        metadata = {"newest": max(max_mtime, self.newest_through(last_id))}
        if first_id > last_id:
            return None, metadata
        return (
            self.read()
            if first_id == 1
            else self.read_batches(range(first_id, last_id + 1))
        ), metadata


class ArrivalTracker:
    """Track the manifests and consumer offset of one upload folder, stored under the watcher's ``output`` path."""

    def __init__(self, folder: UploadFolder, output: str):
        self.folder = folder
        self.manifests = ManifestLog(folder.spark, f"{output}/arrivals")
        self._storage = self.manifests.storage
        self._progress = f"{output}/_watch"
        self._last_sweep: Row | None = None
        source = {"root": folder.root, "layout": folder.layout.template}
        if (
            watched := self._storage.remember(f"{self._progress}/source", source)
        ) != source:
            raise ValueError(
                f"{output} follows {watched['root']} in the layout {watched['layout']}, and no other."
            )
        self._offset = self._storage.last_number(f"{self._progress}/offsets/done")

    def announce(self, *paths: str) -> None:
        """Register new files at or under ``paths``, relative to the folder's root. No other paths are listed.

        This is idempotent and safe to call from any process at any time.
        """
        self.manifests.append_unseen(self.folder.listing(*paths), ARRIVAL_COLUMNS)

    def sweep(self) -> None:
        """Scan the whole tree and register new files. The log is not read if nothing changed since the last scan."""
        listing_df = self.folder.listing()
        fingerprint = listing_df.agg(
            count("*"), bit_xor(xxhash64(*ARRIVAL_COLUMNS))
        ).first()
        if fingerprint != self._last_sweep:
            self.manifests.append_unseen(listing_df, ARRIVAL_COLUMNS)
        self._last_sweep = fingerprint

    def begin_watch(self) -> int:
        """Record a watcher start and return its 1-based run number."""
        return self._storage.take_number(
            f"{self._progress}/starts/start", {"offset": self._offset}
        )

    def pending(self) -> Iterator[tuple[DataFrame, int]]:
        """Yield the files and ID of each manifest after the committed offset.

        A manifest's offset is committed only when the next one is requested, so it is redelivered if processing fails.
        """
        while self.manifests.has(manifest_id := self._offset + 1):
            yield self.folder.with_content(
                self.manifests.read_batch(manifest_id)
            ), manifest_id
            self._storage.create(
                numbered_path(f"{self._progress}/offsets/done", manifest_id), {}
            )
            self._offset = manifest_id
