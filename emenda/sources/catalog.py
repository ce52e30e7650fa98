"""Catalog operations that expose a namespace's tables and views to SQL users."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from os.path import commonprefix
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from emenda.functions.text import quote
from emenda.model.spec import check_identifier, to_ddl
from emenda.sources.folders import Folder
from emenda.sources.stored_table import StoredTable

# Ownership marker set on every relation this library creates. Relations without it are never modified.
OWNER_COMMENT = "maintained by emenda"


@dataclass(frozen=True)
class Namespace:
    """A ``catalog.schema`` namespace. Both names must be plain identifiers."""

    spark: SparkSession
    catalog: str
    schema: str

    def __post_init__(self) -> None:
        check_identifier(self.catalog)
        check_identifier(self.schema)

    def __str__(self) -> str:
        return f"`{self.catalog}`.`{self.schema}`"

    def qualify(self, name: str) -> str:
        return f"{self}.`{check_identifier(name)}`"

    def table(self, name: str) -> DataFrame:
        """Read a table or view through its catalog name, as a SQL user would."""
        return self.spark.table(self.qualify(name))

    def create(self, location: str | None) -> Folder:
        """Create the schema if it does not exist, and return its folder."""
        location_clause = (
            f"LOCATION {quote(Folder(self.spark, location).qualified().path)}"
            if location
            else ""
        )
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self} {location_clause}")
        return Folder(self.spark, location or self._location()).qualified()

    def relations(self) -> dict[str, str]:
        """Map each relation name in the schema to its type, ``table`` or ``view``."""
        catalog_tables = self.spark.catalog.listTables(str(self))
        return {
            t.name: "view" if t.tableType == "VIEW" else "table"
            for t in catalog_tables
            if not t.isTemporary
        }

    def create_view(self, name: str, query: str) -> str:
        """Create or replace a view, and return its name."""
        if self.check_ownership(name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.qualify(name)}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualify(name)} COMMENT '{OWNER_COMMENT}' AS {query}"
        )
        return name

    def expose(self, name: str, table: StoredTable, data_folder: Folder) -> None:
        """Create or update the external table ``name`` to point at a stored table's folders.

        Writes must go through jobs, which keep partitions and ledgers consistent and never modify externally owned
        folders. Spark rejects inserts into a table with multiple paths, so the location always includes two empty
        folders under ``data_folder``. Folders on different file systems cannot share a location, so they are exposed
        as a view instead.
        """
        folders = [
            *table.folders,
            *((data_folder / f"empty-{number}").make().path for number in (1, 2)),
        ]
        if len({urlsplit(path)[:2] for path in folders}) > 1:
            self.create_view(name, table.view_sql())
            return
        parent = commonprefix(folders).rpartition("/")[0]
        location = quote(
            f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in folders)}}}"
        )
        relation = self.qualify(name)
        table_type = self.check_ownership(name)
        if table_type == "EXTERNAL" and self.table(name).dtypes == list(
            table.columns.items()
        ):
            self.spark.sql(f"ALTER TABLE {relation} SET LOCATION {location}")
            return
        if table_type:
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {relation}"
            )
        self.spark.sql(
            f"CREATE TABLE {relation} ({to_ddl(table.columns)}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"LOCATION {location} COMMENT '{OWNER_COMMENT}'"
        )

    @contextmanager
    def switched_together(
        self, tables: Mapping[str, tuple[StoredTable, StoredTable]]
    ) -> Iterator[None]:
        """Atomically switch several catalog names from their old table to their new one.

        Each name temporarily becomes a view over both tables, and a shared single-row flag view selects which is read.
        The ``with`` block must register them as tables again.
        """
        switch_view = self.create_view(
            f"switch_{uuid.uuid4().hex}", "SELECT false AS is_on"
        )
        is_on = f"(SELECT is_on FROM {self.qualify(switch_view)})"
        for name, (old, new) in tables.items():
            branches = (
                f"FROM ({old.view_sql()}) WHERE NOT {is_on}",
                f"FROM ({new.view_sql()}) WHERE {is_on}",
            )
            self.create_view(
                name, " UNION ALL ".join(f"SELECT * {branch}" for branch in branches)
            )
        self.create_view(switch_view, "SELECT true AS is_on")
        yield
        self.spark.sql(f"DROP VIEW {self.qualify(switch_view)}")

    def check_ownership(self, name: str) -> str | None:
        """Return the table type of ``name``, or ``None`` if it does not exist. Raise if emenda does not own it."""
        if not self.spark.catalog.tableExists(self.qualify(name)):
            return None
        relation = self.spark.catalog.getTable(self.qualify(name))
        if relation.description != OWNER_COMMENT or relation.tableType not in (
            "EXTERNAL",
            "VIEW",
        ):
            raise RuntimeError(
                f"{self.qualify(name)} exists and is not {OWNER_COMMENT}"
            )
        return relation.tableType

    def _location(self) -> str:
        location_df = self.spark.sql(f"DESCRIBE SCHEMA {self}").filter(
            "info_name = 'Location'"
        )
        return location_df.first().info_value
