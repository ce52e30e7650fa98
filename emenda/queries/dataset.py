"""Reader for a directory of workforce tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from emenda.jobs.tables import create_missing_tables, declared_columns
from emenda.model.spec import ObjectType
from emenda.model.workforce import ASSIGNMENT, DEPARTMENT, EMPLOYEE, PROJECT, WORKFORCE
from emenda.operators.layer import Layer
from emenda.plans.staging import new_scratch_folder
from emenda.sources import schemas
from emenda.sources.warehouse import Warehouse

# Fixed run timestamp for the predefined jobs, so that their results are reproducible.
RUN_TIME = datetime(2026, 4, 1, tzinfo=timezone.utc)

FILE_SCHEMAS = {
    "employee_base": EMPLOYEE.source_columns,
    "employee_write": EMPLOYEE.hot_columns,
    "employee_app_changes": EMPLOYEE.durable_columns,
    "employee_extract": schemas.extract_columns(EMPLOYEE),
    "employee_base_feed": schemas.source_feed_columns(EMPLOYEE),
    "employee_write_feed": schemas.edit_feed_columns(EMPLOYEE),
    "action_requests": schemas.request_columns(ASSIGNMENT),
    "departments": DEPARTMENT.source_columns | {"is_deleted": "boolean"},
    "project_sync": PROJECT.source_columns,
    "project_write": PROJECT.hot_columns,
    "project_requests": schemas.request_columns(PROJECT),
    "project_extract": schemas.extract_columns(PROJECT),
    "assignment_base": ASSIGNMENT.source_columns,
    "assignment_edits": ASSIGNMENT.hot_columns
    | {"synced_at": "timestamp", "tier": "string"},
}

_UNDATED_TOMBSTONE = {"is_new": "false", "editor": "NULL"} | dict.fromkeys(
    ("updated_at", "src_updated_at", "synced_at"), "timestamp_micros(0)"
)

# Core tables derived from another table's file: (source table, filter, expressions for missing columns). Both link
# stores share a file, projects use one store for hot and durable edits, and departments have their edits pre-applied.
DERIVED_TABLES = {
    "assignment_write": ("assignment_edits", "tier = 'hot'", {}),
    "assignment_app_changes": (
        "assignment_edits",
        "tier = 'durable'",
        {"src_updated_at": "updated_at"},
    ),
    "project_app_changes": (
        "project_write",
        "true",
        {"src_updated_at": "updated_at", "synced_at": "updated_at"},
    ),
    "department_sync": ("departments", "true", {}),
    "department_write": ("departments", "is_deleted", _UNDATED_TOMBSTONE),
    "department_app_changes": ("departments", "is_deleted", _UNDATED_TOMBSTONE),
}

_SPEC_BY_TABLE = {
    table: spec for spec in WORKFORCE.values() for table in declared_columns(spec)
}


@dataclass(frozen=True)
class Dataset:
    """Reads a directory's tables with fixed schemas, as DataFrames, streams, layers or a scratch warehouse."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        if table in FILE_SCHEMAS:
            return schemas.read_files(self.spark, self.path(table), FILE_SCHEMAS[table])
        source_table, condition, column_exprs = DERIVED_TABLES[table]
        columns = declared_columns(_SPEC_BY_TABLE[table])[table]
        return (
            self.read(source_table)
            .filter(condition)
            .selectExpr(
                *[
                    f"CAST({column_exprs.get(name, name)} AS {dtype}) AS {name}"
                    for name, dtype in columns.items()
                ]
            )
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream. Uses a glob because the file source rejects a path to a single file."""
        glob_path = f"{self.folder}/{table}[.]parquet"
        return schemas.stream_files(self.spark, glob_path, FILE_SCHEMAS[table])

    def requests(self) -> DataFrame:
        return self.read("action_requests")

    def immediate(self, spec: ObjectType) -> Layer:
        """Return the user-facing layer: source rows overlaid with hot edits."""
        return Layer(spec, self.read(spec.source_table), self.read(spec.hot_table))

    def durable(self, spec: ObjectType) -> Layer:
        """Return the analyst-facing layer: source rows overlaid with durable edits."""
        return Layer(spec, self.read(spec.source_table), self.read(spec.durable_table))

    def trial_warehouse(self, *tables: str) -> Warehouse:
        """Create a scratch namespace with the given core tables under the checkpoint directory. Safe to modify."""
        schema = f"emenda_trial_{uuid.uuid4().hex}"
        warehouse = Warehouse(
            self.spark,
            self.spark.catalog.currentCatalog(),
            schema,
            new_scratch_folder(self.spark).path,
        )
        with warehouse.commit() as commit:
            for table in tables:
                if table in FILE_SCHEMAS:
                    commit.borrow(table, self.path(table), FILE_SCHEMAS[table])
                else:
                    create_missing_tables(
                        commit, _SPEC_BY_TABLE[table], {table: self.read(table)}
                    )
        return warehouse
