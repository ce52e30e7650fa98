"""A table stored as Parquet partition folders and read with a plain scan."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from emenda.model.spec import to_ddl
from emenda.plans.keyed import join_lookup

PARTITION = "_part"

PARTITIONS_SETTING = "spark.emenda.partitions"
DEFAULT_PARTITIONS = 8

# Numeric and timestamp keys increase along a log, so with range partitioning a batch touches only the latest few.
_RANGE_PARTITION_EXPRS = {
    "int": "{} DIV 1000000",
    "bigint": "{} DIV 1000000",
    "timestamp": "unix_seconds({}) DIV 2592000",
}
_RANGE_PARTITIONS = 4096

# Up to this many tasks may each write their own file to every range partition. Above that, rows are rebalanced first.
_FEW_WRITERS = 32

# With this many shuffle partitions, table partitions rarely collide, so they are written in parallel.
# Empty shuffle partitions get no task.
_MIN_SLOTS = 256


@dataclass(frozen=True)
class StoredTable:
    """The schema, folders and partitioning of a Parquet table.

    ``partitioning`` is a SQL expression that computes a row's partition from the ``key`` column. A table without a key
    has a single partition. A ``borrowed`` table reads externally owned folders.
    """

    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    key: str | None = None
    partitioning: str = "0"
    borrowed: bool = False

    @classmethod
    def empty(
        cls, spark: SparkSession, columns: dict[str, str], key: str | None
    ) -> StoredTable:
        """Create an empty table. Strings and other keys that do not increase over time are hash-partitioned."""
        if key is None:
            return cls(columns)
        if columns[key] in _RANGE_PARTITION_EXPRS:
            return cls(
                columns,
                [],
                key,
                f"pmod({_RANGE_PARTITION_EXPRS[columns[key]].format(key)}, {_RANGE_PARTITIONS})",
            )
        num_partitions = int(
            spark.conf.get(PARTITIONS_SETTING, str(DEFAULT_PARTITIONS))
        )
        return cls(columns, [], key, f"pmod(xxhash64({key}), {num_partitions})")

    @property
    def is_hashed(self) -> bool:
        return "xxhash64" in self.partitioning

    @property
    def partition_sql(self) -> str:
        return f"int(coalesce({self.partitioning}, 0))"

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance if needed, so file counts scale with data size, not cluster size."""
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        df = df.selectExpr("*", f"{self.partition_sql} AS {PARTITION}")
        if self.is_hashed or (self.key and shuffle_partitions > _FEW_WRITERS):
            return df.hint("rebalance", max(shuffle_partitions, _MIN_SLOTS), PARTITION)
        return df

    def with_folders(self, folders: Iterable[str]) -> StoredTable:
        return replace(self, folders=sorted(folders))

    def in_partitions(self, partition_ids: Collection[int]) -> StoredTable:
        """Return a copy of this partitioned table pruned to the given partitions."""
        folder_names = {f"{PARTITION}={partition_id}" for partition_id in partition_ids}
        return self.with_folders(
            path for path in self.folders if path.rpartition("/")[2] in folder_names
        )

    def read(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the distinct keys in ``only``, pruning partitions where possible."""
        if only is not None:
            table = self
            if self.key in only.columns and len(self.folders) > 1:
                keys = only.selectExpr(
                    f"try_cast({self.key} AS {self.columns[self.key]}) AS {self.key}"
                )
                table = self.in_partitions(
                    keys.selectExpr(f"collect_set({self.partition_sql})").first()[0]
                )
            return join_lookup(table.read(spark), only, only.columns, "left_semi")
        if self.folders:
            return spark.read.schema(to_ddl(self.columns)).parquet(
                *self.folders, recursiveFileLookup=True
            )
        return spark.sql(self.view_sql())

    def view_sql(self) -> str:
        """Return the SQL equivalent of :meth:`read`, for use in a catalog view."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        scans = [
            f"SELECT {', '.join(self.columns)} FROM parquet.`{path.replace('`', '``')}`"
            for path in self.folders
        ]
        return " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"
