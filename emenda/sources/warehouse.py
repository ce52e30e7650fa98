"""Table storage for one namespace: partitioned Parquet, plus a manifest that lists the current directories.

Parquet cannot be overwritten while it is being read, and a job must publish its rows together with its ledger and side
outputs. Spark therefore writes changed partitions to new directories, and one small manifest file publishes them
atomically. A job that stops before that point has no visible effect. The catalog is synced to the manifest, so SQL
users can query every table as ``catalog.schema.name``.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from emenda.model.spec import check_identifier
from emenda.plans.keyed import join_lookup
from emenda.plans.staging import staging_scope
from emenda.sources.catalog import Namespace
from emenda.sources.folders import Folder
from emenda.sources.stored_table import PARTITION, StoredTable

log = logging.getLogger(__name__)

PARALLEL_WRITES = 4


class ConcurrentWriteError(RuntimeError):
    """Another run modified a table after this run started. Nothing was published; retry the job."""


@dataclass(frozen=True)
class Snapshot:
    """All tables in a namespace at one manifest version."""

    spark: SparkSession
    version: int
    tables: Mapping[str, StoredTable]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``only``, a DataFrame of distinct keys."""
        if name not in self:
            raise LookupError(
                f"there is no table {name}; run the job that sets it up first"
            )
        return self.tables[name].read(self.spark, only)

    def read_or_empty(
        self, name: str, like: DataFrame, only: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with the schema of ``like`` if the table does not exist."""
        return self.tables.get(name, StoredTable(dict(like.dtypes))).read(
            self.spark, only
        )


class Warehouse:
    """The tables in ``catalog.schema``. The schema is created if absent, at ``location`` if one is given."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        schema: str,
        location: str | None = None,
    ):
        self.spark = spark
        self.namespace = Namespace(spark, catalog, schema)
        self.root = self.namespace.create(location)
        self._pointers = self.root / "_published"
        self._data = self.root / "_data"
        self._latest = Snapshot(spark, 0, {})
        self._expose(self.snapshot().tables)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Manifests are versioned because a file cannot be safely replaced in place."""
        latest = self._latest
        version = self._pointers.last_number(latest.version, ".json")
        if version != latest.version:
            manifest = json.loads(self._pointers.read_text(f"{version}.json"))
            latest = Snapshot(
                self.spark,
                version,
                {name: StoredTable(**table) for name, table in manifest.items()},
            )
            self._latest = latest
        return latest

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def commit(self, in_step: Sequence[str] = ()) -> Iterator[Commit]:
        """Collect writes and publish them atomically when the block exits. Nothing is published on failure.

        Catalog entries are then updated individually, except for the existing tables in ``in_step``, which switch
        together.
        """
        commit = Commit(self.snapshot(), self._data)
        with staging_scope():
            try:
                yield commit
                changed = commit.finish()
                for name in changed.keys() - commit.before.tables.keys():
                    self.namespace.check_ownership(name)
            except BaseException:
                commit.abandon()
                raise
        if changed:
            self._publish(commit.before, changed)
            swaps = {
                name: (commit.before.tables[name], changed[name])
                for name in in_step
                if name in changed
            }
            with (
                self.namespace.switched_together(swaps)
                if len(swaps) > 1
                else nullcontext()
            ):
                self._expose(changed)
            log.info("%s: rows written: %s", self.namespace.schema, commit.rows_written)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories. They are safe to delete once currently running jobs and readers finish."""
        used = {
            path for table in self.snapshot().tables.values() for path in table.folders
        }
        used_parents = {path.rpartition("/")[0] for path in used}
        write_dirs = self._data.children("w")
        candidates = [
            d.children(f"{PARTITION}=") if d.path in used_parents else [d]
            for d in write_dirs
        ]
        return sorted(
            {folder.path for folders in candidates for folder in folders} - used
        )

    def _publish(
        self, base_snapshot: Snapshot, changed: Mapping[str, StoredTable]
    ) -> None:
        """Write the next manifest with optimistic concurrency: fail if another run modified any of these tables."""
        is_published = False
        while not is_published:
            head = self.snapshot()
            if any(
                head.tables.get(name) != base_snapshot.tables.get(name)
                for name in changed
            ):
                raise ConcurrentWriteError(
                    f"another run has written one of {', '.join(changed)}"
                )
            manifest = json.dumps(
                {
                    name: asdict(table)
                    for name, table in {**head.tables, **changed}.items()
                }
            )
            is_published = self._pointers.create_text(
                f"{head.version + 1}.json", manifest
            )

    def _expose(self, tables: Mapping[str, StoredTable]) -> None:
        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            list(
                pool.map(
                    lambda name: self.namespace.expose(name, tables[name], self._data),
                    tables,
                )
            )


class Commit:
    """The writes of one job run. ``before`` is the snapshot taken when the run started.

    ``number`` increases monotonically across commits to the same table. A table is partitioned by the first of the
    ``keys`` it is written with.

    Writes start immediately and run concurrently. Each returns a future of its input rows as written to storage, so
    later steps can read them back instead of recomputing them.
    """

    def __init__(self, before: Snapshot, data_dir: Folder):
        self.before = before
        self.number = before.version + 1
        self.rows_written: dict[str, int] = {}
        self._spark = before.spark
        self._data = data_dir
        self._pool = ThreadPoolExecutor(PARALLEL_WRITES)
        self._folders: list[Folder] = []
        self._writes: dict[str, Future[DataFrame]] = {}
        self._changed: dict[str, StoredTable] = {}

    def borrow(self, name: str, path: str, columns: Mapping[str, str]) -> None:
        """Register external Parquet files in place, unvalidated, for experiments. The first write copies them."""
        folder = Folder(self._spark, path).qualified()
        self._changed[check_identifier(name)] = StoredTable(
            dict(columns), [folder.path], borrowed=True
        )

    def baseline(self, name: str, source_table: str) -> DataFrame:
        """Read the baseline ``name``, creating it as a zero-copy clone of ``source_table`` on first use."""
        if name in self.before:
            return self.before.read(name)
        df = self.before.read(source_table)
        self._changed[check_identifier(name)] = self.before.tables[source_table]
        return df

    def replace(
        self, name: str, df: DataFrame, keys: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Overwrite the table with ``df``."""
        return self._start(self._add, name, self._empty(dict(df.dtypes), keys), df)

    def append(
        self, name: str, df: DataFrame, keys: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Append ``df`` to the table, creating it if absent. Existing rows are not rewritten."""
        table = self._to_extend(name, dict(df.dtypes), keys)
        if table.borrowed:
            return self._start(self._rewrite, name, table, df, keys, False)
        return self._start(self._add, name, table, df)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> Future[DataFrame]:
        """Upsert ``df``, replacing all existing rows with matching keys. Rows with ``_removed`` set are deletes.

        Only partitions that contain one of the keys are rewritten.
        """
        table = self._to_extend(name, dict(df.drop("_removed").dtypes), keys)
        if table.folders:
            return self._start(self._rewrite, name, table, df, keys, True)
        return self._start(self._add, name, table, _drop_removed_rows(df))

    def finish(self) -> dict[str, StoredTable]:
        """Wait for all writes and return the tables that have changed."""
        self._pool.shutdown()
        for future in self._writes.values():
            future.result()
        return {
            name: table
            for name, table in self._changed.items()
            if table != self.before.tables.get(name)
        }

    def abandon(self) -> None:
        """Abort the commit and delete its unpublished directories."""
        self._pool.shutdown(cancel_futures=True)
        for folder in self._folders:
            folder.remove()

    def _empty(self, columns: dict[str, str], keys: Sequence[str]) -> StoredTable:
        return StoredTable.empty(self._spark, columns, keys[0] if keys else None)

    def _to_extend(
        self, name: str, columns: dict[str, str], keys: Sequence[str]
    ) -> StoredTable:
        table = self.before.tables.get(name) or self._empty(columns, keys)
        if table.columns != columns:
            raise ValueError(f"{name} has the columns {table.columns}, not {columns}")
        return table

    def _start(
        self, write_fn: Callable[..., DataFrame], name: str, *args
    ) -> Future[DataFrame]:
        if check_identifier(name) in self._writes:
            raise ValueError(f"{name} is written twice in one commit")
        write_in_job_group = inheritable_thread_target(self._spark)(write_fn)
        self._writes[name] = self._pool.submit(write_in_job_group, name, *args)
        return self._writes[name]

    def _add(self, name: str, table: StoredTable, df: DataFrame) -> DataFrame:
        """Write ``df`` to new partition directories and add them to the table's existing ones."""
        folder = self._new_folder()
        row_count = folder.write(
            table.placed(df), {"rows": "count(*)"}, partition_by=[PARTITION]
        )["rows"]
        self.rows_written.setdefault(name, row_count)
        new_paths = [partition.path for partition in folder.children(f"{PARTITION}=")]
        if not new_paths:
            folder.remove()
        self._changed[name] = table.with_folders([*table.folders, *new_paths])
        return table.with_folders(new_paths).read(self._spark)

    def _rewrite(
        self,
        name: str,
        table: StoredTable,
        df: DataFrame,
        keys: Sequence[str],
        is_upsert: bool,
    ) -> DataFrame:
        """Rewrite the affected partitions, or the whole table if it is not yet partitioned by the first key."""
        layout = (
            table if keys and table.key == keys[0] else self._empty(table.columns, keys)
        )
        folder = self._new_folder()
        metrics = folder.write(
            df,
            {"rows": "count(*)", "partitions": f"collect_set({layout.partition_sql})"},
        )
        self.rows_written[name] = metrics["rows"]
        if not metrics["rows"]:
            folder.remove()
            return table.with_folders([]).read(self._spark)
        changes = self._spark.read.schema(df.schema).parquet(folder.path)
        affected = (
            table.in_partitions(metrics["partitions"]) if layout is table else table
        )
        retained = affected.read(self._spark)
        retained = (
            join_lookup(retained, changes.select(*keys), keys, "left_anti")
            if is_upsert
            else retained
        )
        unaffected = layout.with_folders(set(table.folders) - set(affected.folders))
        self._add(name, unaffected, retained.unionByName(_drop_removed_rows(changes)))
        return changes.drop("_removed")

    def _new_folder(self) -> Folder:
        folder = self._data / f"w{self.number}-{uuid.uuid4().hex[:8]}"
        self._folders.append(folder)
        return folder


def _drop_removed_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter("NOT _removed").drop("_removed") if "_removed" in df.columns else df
    )
