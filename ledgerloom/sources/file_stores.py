"""List and read whole files, including those that Spark's file sources skip for being empty or having special names.

A listing contains the ``path``, ``modification_time`` and ``length`` of each ``.pdf`` file (case-insensitive).
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import reduce
from itertools import batched
from stat import S_ISDIR, S_ISREG
from urllib.parse import quote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.sources.scratch import checkpoint
from ledgerloom.sources.storage import Storage

BYTES_PER_TASK = 128 * 1024 * 1024
FILES_PER_PAGE = 50_000
_MAX_SYMLINKS_PER_MOUNT = 500

_FILE_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modification_time": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "is_file": pa.bool_(),
    }
)
# Matches paths that Spark would treat as hidden files or glob patterns.
_SPARK_UNSAFE_PATH_PATTERN = r"/[_.][^/]*\z|[*?\[\]{}\\]"


def _is_statement_file(path: str) -> bool:
    return path.lower().endswith(".pdf")


def _to_record_batch(entries: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(list(entries), pa.struct(_FILE_ENTRY_SCHEMA))
    )


def _to_dataframe(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_batches([_to_record_batch(entries)]),
        from_arrow_schema(_FILE_ENTRY_SCHEMA),
    )


def _stat_paths(paths: Iterable[str]) -> Iterator[tuple]:
    """Yield metadata for each local path that is a folder or a statement file."""
    for path in paths:
        with suppress(FileNotFoundError):
            status = os.stat(path)
            if S_ISDIR(status.st_mode) or (
                S_ISREG(status.st_mode) and _is_statement_file(path)
            ):
                yield path, status.st_mtime_ns // 1000, status.st_size, S_ISREG(
                    status.st_mode
                )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_child_paths() -> Iterator[str]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            with suppress(FileNotFoundError), os.scandir(folder) as entries:
                yield from (entry.path for entry in entries)

    yield from map(
        _to_record_batch, batched(_stat_paths(iter_child_paths()), FILES_PER_PAGE)
    )


def _read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for path in (path for paths in batches for path in paths.to_pylist()):
        content = None
        if path is not None:
            with suppress(FileNotFoundError), open(path, "rb") as file:
                content = file.read()
        yield pa.array([content], pa.binary())


class SharedDiskStore:
    """A file system mounted on every executor. It needs no configuration, so executors list and read it directly."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def listing(self, paths: Sequence[str]) -> DataFrame:
        """List the files at or under ``paths`` using a breadth-first traversal."""
        levels = [_to_dataframe(self.spark, _stat_paths(paths))]
        num_partitions = self.spark.sparkContext.defaultParallelism
        while not (folders := levels[-1].where("NOT is_file")).isEmpty():
            levels.append(
                checkpoint(
                    folders.repartition(num_partitions, "path").mapInArrow(
                        _list_folders, folders.schema
                    )
                )
            )
        return reduce(DataFrame.union, levels).where("is_file").drop("is_file")

    def with_content(self, listing: DataFrame, should_read: Column) -> DataFrame:
        """Add a ``content`` column, which is null unless ``should_read`` is true and the file still exists."""
        total_bytes = listing.where(should_read).agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            total_bytes // BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        content = arrow_udf(_read_files, "binary")(when(should_read, col("path")))
        return listing.repartition(num_partitions, "path").withColumn(
            "content", content
        )


class HadoopStore:
    """Non-local storage, accessed through the Hadoop FileSystem API with the session's configuration and credentials.

    As with any Spark file source, paths pass through the driver and executors read the contents.
    """

    def __init__(self, spark: SparkSession, storage: Storage):
        self.spark = spark
        self._storage = storage

    def listing(self, paths: Sequence[str]) -> DataFrame:
        """List the files at or under ``paths``, checkpointing each page of results."""
        entries = (
            (*file, True)
            for path in paths
            for file in self._storage.files_under(path)
            if _is_statement_file(file[0])
        )
        pages = (
            checkpoint(_to_dataframe(self.spark, page))
            for page in batched(entries, FILES_PER_PAGE)
        )
        return reduce(DataFrame.union, pages, _to_dataframe(self.spark, ())).drop(
            "is_file"
        )

    def with_content(self, listing: DataFrame, should_read: Column) -> DataFrame:
        """Add a ``content`` column. For non-empty files, it is null unless ``should_read`` is true and the file exists."""
        to_read_df = listing.where(should_read & (col("length") > 0))
        is_unsafe = col("path").rlike(_SPARK_UNSAFE_PATH_PATTERN)
        scan_strategies = (
            (~is_unsafe, self._scan, FILES_PER_PAGE),
            (is_unsafe, self._scan_by_alias, _MAX_SYMLINKS_PER_MOUNT),
        )
        scans = []
        for predicate, scan, page_size in scan_strategies:
            for page in batched(
                (
                    row.path
                    for row in to_read_df.where(predicate)
                    .select("path")
                    .toLocalIterator()
                ),
                page_size,
            ):
                try:
                    scans.append(scan(page))
                except AnalysisException as error:
                    if error.getCondition() != "PATH_NOT_FOUND":
                        raise
                    if existing_paths := list(filter(self._storage.exists, page)):
                        scans.append(scan(existing_paths))
        fallback_df = listing.withColumn("content", when(col("length") == 0, lit(b"")))
        if not scans:
            return fallback_df
        content_df = reduce(DataFrame.union, scans)
        result_df = content_df.join(listing, "path").unionByName(
            fallback_df.join(content_df.select("path"), "path", "left_anti")
        )
        return result_df.select(*fallback_df.columns)

    def _scan(self, paths: Iterable[str], **options: object) -> DataFrame:
        files = self.spark.read.load(
            list(paths), "binaryFile", ignoreMissingFiles=True, **options
        )
        return files.select("path", "content")

    def _scan_by_alias(self, paths: Iterable[str]) -> DataFrame:
        """Read files through a per-scan ViewFs mount table that aliases each file by its hex-encoded path."""
        mount_id = uuid.uuid4().hex
        targets = {path.encode().hex(): quote(path, safe="/:@") for path in paths}
        link_options = {
            f"fs.viewfs.mounttable.m{mount_id}.link./{alias}": target
            for alias, target in targets.items()
        }
        no_cache_options = {
            "fs.viewfs.impl.disable.cache": True,
            "fs.viewfs.enable.inner.cache": False,
        }
        files = self._scan(
            (f"viewfs://m{mount_id}/{alias}" for alias in targets),
            **link_options,
            **no_cache_options,
        )
        return files.withColumn(
            "path", expr("string(unhex(substring_index(path, '/', -1)))")
        )


def resolve_store(
    spark: SparkSession, path: str
) -> tuple[SharedDiskStore | HadoopStore, str]:
    """Return the store for ``path``, along with the path normalised to match that store's listings."""
    storage = Storage(spark, path)
    qualified_path = storage.qualified(path)
    if qualified_path.startswith("file:"):
        return SharedDiskStore(spark), re.sub("^file:/*", "/", qualified_path)
    return HadoopStore(spark, storage), qualified_path
