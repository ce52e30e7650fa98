"""Helpers for converting rows between Python, Parquet, Spark and DuckDB, and for comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emenda.model.spec import to_ddl
from emenda.queries.dataset import FILE_SCHEMAS


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 2026-03-01 00:00 UTC."""
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def create_arrow_table(schema: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the given schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def create_dataframe(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, value: str) -> dict:
    rows = collect_rows(df.select(key, value))
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row[value] for row in rows}


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. ``expected`` may have extra columns."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    columns = list(actual[0]) if actual else []
    actual_counts, expected_counts = (
        Counter(_to_hashable([row[name] for name in columns]) for row in rows)
        for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"{columns}\nunexpected: {list(actual_counts - expected_counts)[:4]}\nmissing: {list(expected_counts - actual_counts)[:4]}"


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


@dataclass(frozen=True)
class Tables:
    """A directory of workforce Parquet tables, read without Spark."""

    folder: Path

    @classmethod
    def write(cls, folder: Path, tables: Mapping[str, list[dict]]) -> Tables:
        """Write all workforce tables to Parquet. Tables missing from ``tables`` are written empty."""
        for name, schema in FILE_SCHEMAS.items():
            pq.write_table(
                create_arrow_table(schema, tables.get(name, [])),
                folder / f"{name}.parquet",
            )
        return cls(folder)

    def __str__(self) -> str:
        return str(self.folder)

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            connection.sql("SET TimeZone = 'UTC'")
            for name in FILE_SCHEMAS:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            return connection.sql(statement).to_arrow_table().to_pylist()
