"""Explicit schemas for all external inputs. Schema inference is never used."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from emenda.model.spec import ObjectType, to_ddl


def extract_columns(spec: ObjectType) -> dict[str, str]:
    """Return the schema of the upstream extract for the source table.

    Keys and properties arrive as strings. Mirrored types receive typed rows instead, all of which are refreshes.
    """
    if spec.mirrored:
        return {
            "line_id": "bigint",
            "run_id": "string",
            "batch_ts": "timestamp",
        } | spec.object_columns
    metadata_columns = {
        "line_id": "bigint",
        "run_id": "string",
        "run_mode": "string",
        "batch_ts": "timestamp",
    }
    return metadata_columns | dict.fromkeys(spec.object_columns, "string")


def source_feed_columns(spec: ObjectType) -> dict[str, str]:
    """Return the schema of the source table's change feed."""
    cdc_columns = {
        "_change_type": "string",
        "_commit_version": "bigint",
        "_commit_timestamp": "timestamp",
    }
    return spec.source_columns | cdc_columns


def edit_feed_columns(spec: ObjectType) -> dict[str, str]:
    """Return the edit feed schema: full hot store rows plus the timestamp of the bridge run that pulled them."""
    return spec.hot_columns | {"pulled_at": "timestamp"}


def request_columns(spec: ObjectType) -> dict[str, str]:
    """Return the editing service's request log schema for one object type. Rows sharing a ``seq`` are duplicates."""
    return {
        "seq": "bigint",
        "ts": "timestamp",
        "op": "string",
        **{key: spec[key].type for key in spec.keys},
        "body": "string",
        "search_term": "string",
        "email": "string",
        "user_name": "string",
        "batch_id": "bigint",
        "expected_updated_at": "timestamp",
    }


def read_files(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the Parquet files at ``path`` with the given schema."""
    return spark.read.schema(to_ddl(columns)).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or under a glob pattern."""
    reader = spark.readStream.schema(to_ddl(columns))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def enforce_schema(
    df: DataFrame, columns: Mapping[str, str], required: Iterable[str] = ()
) -> DataFrame:
    """Select and cast exactly the given columns. Reading a null in a ``required`` column fails the job."""
    not_null_exprs = {
        name: f"coalesce({name}, raise_error('{name} must not be null'))"
        for name in required
    }
    return df.selectExpr(
        *[
            f"CAST({not_null_exprs.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
    )
