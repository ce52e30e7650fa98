"""Materialize intermediate results in the cluster's shared checkpoint directory.

A staged result survives executor loss, truncates the lineage of an iterative job, and gives the planner an accurate
size, which Spark uses to decide whether to broadcast.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from emenda.sources.folders import Folder

# Disabling dictionary encoding speeds up writes and makes file size a better estimate of in-memory size.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# Without this, the shuffle files of a finished query stay on disk until the next garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_folders: ContextVar[list[Folder] | None] = ContextVar(
    "staged_folders", default=None
)


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path under the checkpoint directory, falling back to the session's warehouse directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/emenda-scratch"
    return Folder(spark, root) / f"emenda-{uuid.uuid4().hex}"


class StagedSeries:
    """Staged per-iteration results with a common schema, read in a single scan to keep query plans small."""

    def __init__(self) -> None:
        self._paths: list[str] = []
        self._reader: DataFrameReader | None = None

    def __len__(self) -> int:
        return len(self._paths)

    def add(self, rows: DataFrame, /, **metric_exprs: str) -> dict:
        """Write ``rows`` and return the SQL aggregates in ``metric_exprs``, computed during the write."""
        folder = new_scratch_folder(rows.sparkSession)
        if (scope_folders := _staged_folders.get()) is not None:
            scope_folders.append(folder)
        metrics = folder.write(rows, metric_exprs, _WRITE_OPTIONS)
        self._paths.append(folder.path)
        self._reader = rows.sparkSession.read.schema(rows.schema)
        return metrics

    def read(self, latest: int | None = None) -> DataFrame:
        """Read all staged results, or only the last ``latest`` of them."""
        return self._reader.parquet(*self._paths[-latest if latest else 0 :])


def stage_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` like :func:`stage` and also return the SQL aggregates in ``metric_exprs``."""
    series = StagedSeries()
    metrics = series.add(rows, **metric_exprs)
    return series.read(), metrics


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` so that plans can reuse them without recomputation."""
    return stage_with_metrics(rows)[0]


def stage_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`stage` the result of ``build_df`` and delete its intermediate staged data and shuffle files."""
    outer_context = copy_context()
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with staging_scope():
            return outer_context.run(stage, build_df())
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Track the folders staged inside the block and delete them on exit."""
    scope_folders: list[Folder] = []
    token = _staged_folders.set(scope_folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in scope_folders:
            folder.remove()
