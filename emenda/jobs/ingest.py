"""Jobs that ingest upstream data into the source table by refresh or append. Neither touches an edit store.

Invalid lines are written to ``<type>_quarantine`` with a reason, in the same commit as the valid ones. With
``audit``, that commit also appends its before and after images to ``<type>_source_feed``, which mirrors can consume.
"""

from pyspark.sql import DataFrame

from emenda.functions.times import instant
from emenda.model.spec import LINEAGE_COLUMNS, DeclarationError, ObjectType
from emenda.operators import ingest
from emenda.operators.feeds import diff_snapshots
from emenda.operators.layer import deduplicate_source
from emenda.plans.keyed import join_lookup, filter_to_batch_range
from emenda.plans.staging import stage
from emenda.sources.warehouse import Commit, Warehouse


def quarantine(commit: Commit, spec: ObjectType, lines_df: DataFrame) -> None:
    """Quarantine the lines in ``lines_df`` that failed validation. Redelivered lines are not duplicated."""
    commit.upsert(
        spec.table("quarantine"), ingest.get_invalid_lines(lines_df), ["line_id"]
    )


def refresh_source(
    warehouse: Warehouse, spec: ObjectType, extract: DataFrame, audit: bool = False
) -> DataFrame:
    """Merge the extract's ``refresh`` runs into the source table. Return each run's row count and timestamp.

    Only partitions containing an incoming key are rewritten. A mirrored source has no lineage columns, so the
    run that last wrote each row is recorded in ``<type>_lineage``.
    """
    lines_df = ingest.validate_lines(spec, extract, "refresh")
    lineage_table = spec.table("lineage") if spec.mirrored else spec.source_table
    with warehouse.commit() as commit:
        quarantine(commit, spec, lines_df)
        batch_df = stage(ingest.get_refresh_rows(spec, lines_df))
        incoming_df = batch_df.select(*spec.source_columns)
        existing_df = _read_existing_rows(commit, spec, batch_df)
        commit.upsert(
            spec.source_table,
            ingest.get_replacement_rows(spec, existing_df, incoming_df),
            spec.keys,
        )
        if spec.mirrored:
            commit.upsert(
                lineage_table, batch_df.select(*spec.keys, *LINEAGE_COLUMNS), spec.keys
            )
        if audit:
            _append_change_feed(
                commit, spec, deduplicate_source(spec, existing_df), incoming_df
            )
    return ingest.refresh_summary(
        spec, _filter_by_run_ids(warehouse.read(lineage_table), lines_df)
    )


def append_source(
    warehouse: Warehouse, spec: ObjectType, extract: DataFrame, audit: bool = False
) -> DataFrame:
    """Append the extract's ``append`` batches to the source table. Return their runs' rows, sorted by run and key."""
    lines_df = ingest.validate_lines(spec, extract, "append")
    with warehouse.commit() as commit:
        appended_df = append_lines(commit, spec, lines_df)
        if audit:
            existing_df = deduplicate_source(
                spec, _read_existing_rows(commit, spec, appended_df)
            )
            _append_change_feed(
                commit,
                spec,
                existing_df,
                deduplicate_source(spec, existing_df.unionByName(appended_df)),
            )
    return _filter_by_run_ids(warehouse.read(spec.source_table), lines_df).orderBy(
        "_etl_run_id", *spec.keys
    )


def append_lines(commit: Commit, spec: ObjectType, lines_df: DataFrame) -> DataFrame:
    """Append the lines that passed validation to the source table, if it exists. Return the appended rows.

    The same commit records them in ``<type>_ingested`` with their ``line_id``, so each line is ingested exactly once,
    even if its batch is split across runs or redelivered.
    """
    if spec.mirrored:
        raise DeclarationError(
            f"{spec.source_table} has one row per key, so it can only be refreshed"
        )
    quarantine(commit, spec, lines_df)
    ingested_table = spec.table("ingested")
    incoming_df = ingest.get_append_rows(spec, lines_df)
    if ingested_table in commit.before:
        incoming_df = incoming_df.join(
            filter_to_batch_range(
                commit.before.read(ingested_table), lines_df, "line_id"
            ),
            "line_id",
            "left_anti",
        )
    appended_df = commit.append(ingested_table, incoming_df).result().drop("line_id")
    if spec.source_table in commit.before:
        commit.append(spec.source_table, appended_df, spec.keys)
    return appended_df


def _read_existing_rows(
    commit: Commit, spec: ObjectType, incoming_df: DataFrame
) -> DataFrame:
    return commit.before.read(
        spec.source_table, only=incoming_df.select(*spec.keys).distinct()
    )


def _append_change_feed(
    commit: Commit, spec: ObjectType, before_df: DataFrame, after_df: DataFrame
) -> None:
    metadata_exprs = [
        f"{commit.number}L AS _commit_version",
        f"{instant(None)} AS _commit_timestamp",
    ]
    commit.append(
        spec.table("source_feed"),
        diff_snapshots(before_df, after_df, spec.keys).selectExpr("*", *metadata_exprs),
    )


def _filter_by_run_ids(df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return join_lookup(
        df,
        lines_df.selectExpr("run_id AS _etl_run_id").distinct(),
        ["_etl_run_id"],
        "left_semi",
    )
