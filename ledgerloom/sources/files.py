"""Discover statement files and validate them before decoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    substring,
    when,
    xxhash64,
)

from ledgerloom.sources.file_stores import resolve_store
from ledgerloom.sources.folder_layout import FolderLayout, account_id
from ledgerloom.sources.tables import SnapshotTable

MAX_FILE_BYTES = 20 * 1024 * 1024
PDF_SIGNATURE = b"%PDF-"
FILE_IDENTITY_COLUMNS = ("statement_id", "account_id", "path", "modification_time")
DEFAULT_LAYOUT = FolderLayout().template


class NoStatementsFound(FileNotFoundError):
    """Raised when a path contains no statement files."""


class UploadFolder:
    """A folder tree of statement files, or a single file, on any storage that the session can read.

    Accounts are derived solely from ``layout``, a ``FolderLayout`` template. Files larger than ``max_bytes`` get null
    content and are never opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_bytes: int | None = MAX_FILE_BYTES,
        layout: str = DEFAULT_LAYOUT,
    ):
        self.spark = spark
        self.layout = FolderLayout(layout)
        self._store, self.root = resolve_store(spark, path)
        self._max_bytes = max_bytes

    def _located(self, path: str) -> str:
        segments = [segment for segment in path.split("/") if segment not in ("", ".")]
        if path.startswith("/") or ".." in segments:
            raise ValueError(
                f"{path} must be given from the root {self.root} and lie below it."
            )
        return "/".join([self.root.rstrip("/"), *segments])

    def listing(self, *subpaths: str) -> DataFrame:
        """List each statement file's ``FILE_IDENTITY_COLUMNS``, ``length`` and ``account``, within ``subpaths`` if given.

        Files that do not match the layout have a null account. ``statement_id`` is the statement number from the path,
        if it is unique within the listing. Otherwise it is a hash of path, length and modification time, so that a
        re-upload to the same path is treated as a new statement.
        """
        files = self._store.listing(
            [self._located(path) for path in subpaths] or [self.root]
        )
        if len(subpaths) > 1:
            files = files.distinct()
        statement_id = xxhash64("path", "length", "modification_time")
        if "{statement}" in self.layout.template:
            files = files.withColumn(
                "number", coalesce(self.layout.statement(self.root), statement_id)
            )
            files = files.join(
                files.groupBy("number").count().filter("count > 1"), "number", "left"
            )
            statement_id = when(col("count").isNull(), col("number")).otherwise(
                statement_id
            )
        files_with_account = files.withColumn("account", self.layout.account(self.root))
        id_columns = {
            "statement_id": statement_id,
            "account_id": account_id(col("account")),
        }
        return files_with_account.withColumns(id_columns).select(
            *FILE_IDENTITY_COLUMNS, "length", "account"
        )

    def with_content(self, listing: DataFrame) -> DataFrame:
        """Read the files in ``listing`` as ``STATEMENT_FILES`` rows. Files deleted since listing have null content."""
        should_read = (
            lit(True) if self._max_bytes is None else col("length") <= self._max_bytes
        )
        return self._store.with_content(listing, should_read)

    def scan(self, subpath: str | None = None) -> DataFrame:
        """Read every ``.pdf`` file, or only the file or folder at ``subpath``, relative to the root.

        Raises ``NoStatementsFound`` if there are no matching files.
        """
        listing = self.listing() if subpath is None else self.listing(subpath)
        if listing.isEmpty():
            raise NoStatementsFound(
                f"No statement file found: nothing at {self._located(subpath or '')} is named *.pdf"
            )
        return self.with_content(listing)


def scan_statements(
    spark: SparkSession,
    path: str,
    max_bytes: int | None = MAX_FILE_BYTES,
    layout: str = DEFAULT_LAYOUT,
) -> DataFrame:
    """Read a single file, or every ``.pdf`` file under a folder, as ``STATEMENT_FILES`` rows. See ``UploadFolder``."""
    return UploadFolder(spark, path, max_bytes, layout).scan()


def reject_reason(max_bytes: int = MAX_FILE_BYTES) -> Column:
    """Return the reason a file fails validation, or null. Only its name, size and first five bytes are checked."""
    return (
        when(~lower("path").endswith(".pdf"), "extension")
        .when(col("length") > max_bytes, "too_large")
        .when(coalesce(length("content"), lit(0)) == 0, "empty")
        .when(
            substring("content", 1, len(PDF_SIGNATURE)) != lit(PDF_SIGNATURE), "not_pdf"
        )
    )


def validate_statements(
    files: DataFrame, quarantine: SnapshotTable, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Return each file's validation result and overwrite ``quarantine`` with the rejected files, content and reasons."""
    validated_df = files.withColumn("reject_reason", reject_reason(max_bytes))
    quarantine.replace(validated_df.filter("reject_reason IS NOT NULL"))
    return validated_df.selectExpr(
        "statement_id", "path", "reject_reason IS NULL AS admitted", "reject_reason"
    )
