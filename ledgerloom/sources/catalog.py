"""Publish stored tables to the catalog so that any session can query their current state with SQL.

Each table is exposed as a view over an external table partitioned by batch. New batches are registered first, then a
single view update makes them visible. The switch is atomic: readers see either the old state or the new one in full.

Changing the table location would not work, because each session caches a table's file locations until it is
refreshed, whereas views and partitions are resolved on every query.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import run_concurrently
from ledgerloom.sources.locks import confirm_leases
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.tables import Table

_NEXT_BATCH_PROPERTY = "ledgerloom.next_batch"
_PARTITIONS_PER_STATEMENT = 200


def _quote_literal(value: object) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", str(value)) + "'"


class Namespace:
    """A catalog namespace for the tables stored under ``root_path``.

    Entries are permanent with a metastore. Without one, they are shared by all sessions until the application exits.
    The backing external tables are kept in a separate ``<name>_storage`` namespace.
    """

    def __init__(self, spark: SparkSession, name: str, root_path: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A namespace is named by letters, digits and underscores, unlike {name!r}."
            )
        self.spark = spark
        self.name = name
        self._home = root_path
        self._identity: str | None = None

    def _create(self) -> None:
        """Create both namespaces and persist an ID that distinguishes this root from an earlier one at the same path."""
        if self._identity is None:
            storage = Storage(self.spark, self._home)
            for database in (self.name, f"{self.name}_storage"):
                location = storage.qualified(f"{self._home}/_catalog/{database}.db")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_literal(location)}"
                )
            self._identity = storage.remember(
                f"{self._home}/_catalog/home", {"id": uuid.uuid4().hex}
            )["id"]

    def _hidden_name(self, name: str, *hash_inputs: str) -> str:
        digest = hashlib.sha256(
            repr((self._identity, *hash_inputs)).encode()
        ).hexdigest()
        return f"`{self.name}_storage`.`{name}_{digest[:16]}`"

    @contextmanager
    def borrowed_name(self, prefix: str) -> Iterator[str]:
        """Yield a unique name for a temporary external table. The table is dropped on exit, but its files are kept."""
        self._create()
        name = self._hidden_name(prefix, uuid.uuid4().hex)
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def declare(
        self,
        name: str,
        table: Table,
        columns: str,
        batch_type: str = "bigint",
        clustering: str = "",
    ) -> None:
        """Create an external table over a stored table's batches, without registering any partitions."""
        partition_ddl = ", ".join(
            map(" ".join, filter(None, [("batch", batch_type), table.PARTITION]))
        )
        options = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in table.options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {table.format} {options and f'OPTIONS ({options})'} "
            f"PARTITIONED BY ({partition_ddl}) {clustering} LOCATION {_quote_literal(table.storage.qualified(table.path))}"
        )

    def register(
        self, name: str, table: Table, partitions: list[tuple[int | str, str | None]]
    ) -> None:
        """Add partitions to an external table, each given as a (batch, ``PARTITION`` column value) pair."""

        def build_partition_clause(batch: int | str, value: str | None) -> str:
            spec = f"batch = {_quote_literal(batch)}"
            location = table.storage.qualified(table.folder(batch))
            if table.PARTITION is not None:
                spec = f"{spec}, {table.PARTITION[0]} = '{value}'"
                location = f"{location}/{table.PARTITION[0]}={value}"
            return f"PARTITION ({spec}) LOCATION {_quote_literal(location)}"

        for chunk in batched(partitions, _PARTITIONS_PER_STATEMENT):
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(build_partition_clause(*part) for part in chunk)}"
            )

    def publish(self, tables: Mapping[str, Table]) -> dict[str, DataFrame]:
        """Publish each table's current state as a view and return the views as DataFrames, keyed by name.

        Tables must have numbered batches. Only batches not yet in the catalog are listed. Publishing is idempotent.
        """
        self._create()
        view_updates = (
            partial(self._switch, name, table) for name, table in tables.items()
        )
        return dict(
            zip(tables, run_concurrently(self.spark, *view_updates), strict=True)
        )

    def _switch(self, name: str, table: Table) -> DataFrame:
        path = table.path
        batch_range = table.current()
        schema = table.stored_schema()
        backing_table = self._hidden_name(name, path, table.format, schema.json())
        view = f"`{self.name}`.`{name}`"
        if not self.spark.catalog.tableExists(backing_table):
            self.declare(backing_table, table, schema.toDDL())
        next_batch = int(
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {backing_table}").collect()).get(
                _NEXT_BATCH_PROPERTY, 0
            )
        )
        if batches := list(
            filter(
                table.has, range(max(next_batch, batch_range.start), batch_range.stop)
            )
        ):
            self.register(
                backing_table,
                table,
                [
                    (batch, value)
                    for batch in batches
                    for value in _partition_values(table, batch)
                ],
            )
            self.spark.sql(
                f"ALTER TABLE {backing_table} SET TBLPROPERTIES ('{_NEXT_BATCH_PROPERTY}' = '{batch_range.stop}')"
            )
        if table.path != path:
            # A concurrent full refresh in another process moved the table, so retry with the new path.
            return self._switch(name, table)
        select_sql = f"SELECT {', '.join(table.shown(schema))} FROM {backing_table}"
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        confirm_leases()
        self.spark.sql(
            f"{command} VIEW {view} AS {select_sql} WHERE batch >= {batch_range.start} AND batch < {batch_range.stop}"
        )
        return self.spark.table(view)


def _partition_values(table: Table, batch: int) -> list[str | None]:
    if table.PARTITION is None:
        return [None]
    return [
        name.partition("=")[2]
        for name in table.storage.names(f"{table.folder(batch)}/{table.PARTITION[0]}=*")
    ]
