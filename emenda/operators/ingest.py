"""Ingest upstream extracts into the source table, independently of the edit stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from emenda.functions.logic import first_matching_label
from emenda.functions.text import is_full_match, strict_date
from emenda.model.spec import ObjectType, get_digit_limits
from emenda.plans.keyed import (
    aggregate,
    unpivot_properties,
    get_top_row_per_key,
    join_lookup,
)


def validate_lines(spec: ObjectType, extract: DataFrame, run_mode: str) -> DataFrame:
    """Return the lines for ``run_mode`` with their validation error in ``_reason``, which is null for valid lines.

    Columns may arrive typed or as strings. If the extract has no ``run_mode`` column, every line is a refresh.
    """
    error_conditions = {
        f"missing {key}": f"coalesce(string({key}), '') = ''" for key in spec.keys
    }
    for name, cast_expr in _build_cast_exprs(spec, extract).items():
        if cast_expr != name:
            error_conditions[f"unreadable {name}"] = (
                f"{name} IS NOT NULL AND {cast_expr} IS NULL"
            )
    mode = col("run_mode") if "run_mode" in extract.columns else lit("refresh")
    return extract.filter(mode == run_mode).selectExpr(
        "*", f"{first_matching_label(error_conditions)} AS _reason"
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct lines that failed validation, with their raw values, for quarantine."""
    return lines.filter("_reason IS NOT NULL").distinct()


def parse_valid_lines(spec: ObjectType, lines: DataFrame) -> DataFrame:
    """Cast valid lines to the source schema and add ETL run metadata. Duplicates are not removed."""
    typed_cols = [
        f"{cast_expr} AS {name}"
        for name, cast_expr in _build_cast_exprs(spec, lines).items()
    ]
    return lines.filter("_reason IS NULL").selectExpr(
        "line_id", *typed_cols, "run_id AS _etl_run_id", "batch_ts AS _etl_ts"
    )


def get_refresh_rows(spec: ObjectType, lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines to one source row per key, keeping the last line of its latest batch."""
    return get_top_row_per_key(
        parse_valid_lines(spec, lines), spec.keys, ["_etl_ts", "line_id"]
    ).drop("line_id")


def upsert_base(spec: ObjectType, base: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the source table after upserting a refresh batch that has one row per key.

    A batch row fully replaces every existing row with its key, and new keys are inserted. Keys missing from the
    batch are retained, because a refresh may be partial.
    """
    return join_lookup(
        base, batch.select(*spec.keys), spec.keys, "left_anti"
    ).unionByName(get_replacement_rows(spec, base, batch))


def get_replacement_rows(
    spec: ObjectType, base: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return each batch row once per matching source row, or once if its key is new."""
    existing_keys = base.select(*spec.keys)
    inserts = join_lookup(batch, existing_keys.distinct(), spec.keys, "left_anti")
    return inserts.unionByName(join_lookup(existing_keys, batch, spec.keys, "inner"))


def get_append_rows(spec: ObjectType, lines: DataFrame) -> DataFrame:
    """Return one source row per distinct valid line. Appends do not deduplicate by key."""
    return parse_valid_lines(spec, lines).distinct()


def get_latest_run_id(base: DataFrame) -> str | None:
    """Return the ID of the latest upstream run, or ``None`` if no row has a run ID."""
    rows_with_run_id = base.filter("_etl_run_id IS NOT NULL")
    return rows_with_run_id.selectExpr(
        "max(struct(_etl_ts, _etl_run_id))._etl_run_id"
    ).first()[0]


def run_rows(spec: ObjectType, base: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the source rows last written by ``run_id`` (by default the latest run), sorted by key.

    Ties are ordered by value, which lets the sort distribute a skewed key across several tasks.
    """
    target_run_id = get_latest_run_id(base) if run_id is None else run_id
    return base.filter(col("_etl_run_id") == lit(target_run_id)).orderBy(
        *spec.keys, *spec.values
    )


def refresh_summary(
    spec: ObjectType, base: DataFrame, watched_keys: DataFrame | None = None
) -> DataFrame:
    """Return each upstream run's row count, earliest timestamp and, if given, row count for ``watched_keys``."""
    measures = {"row_count": "count(*)"}
    if watched_keys is not None:
        base = join_lookup(
            base,
            watched_keys.selectExpr(*spec.keys, "true AS _watched").distinct(),
            spec.keys,
        )
        measures["bumped_rows"] = "count(_watched)"
    return aggregate(base, ["_etl_run_id"], **measures, refreshed_at="min(_etl_ts)")


def refresh_impact(
    spec: ObjectType, mirror: DataFrame, edits: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return every source value that a refresh would change, and whether readers would see the change.

    The ``effect`` is ``hidden`` by a tombstone, ``masked`` by an override, or otherwise ``shown``.
    """
    keys = spec.keys
    joined = (
        batch.alias("fresh")
        .join(mirror.selectExpr("*", "true AS in_source").alias("source"), keys, "left")
        .join(edits.alias("edit"), keys, "left")
    )
    unpivoted = unpivot_properties(
        joined,
        [*keys, "in_source", "edit.is_deleted"],
        spec.values,
        old_value="CAST(source.{0} AS string)",
        new_value="CAST(fresh.{0} AS string)",
        is_overridden="edit.{0} IS NOT NULL",
    )
    effect = first_matching_label(
        {"hidden": "is_deleted", "masked": "is_overridden"}, "shown"
    )
    return unpivoted.filter("NOT old_value <=> new_value").selectExpr(
        *keys,
        "property",
        "old_value",
        "new_value",
        "in_source IS NULL AS new_to_source",
        f"{effect} AS effect",
    )


def _build_cast_exprs(spec: ObjectType, lines: DataFrame) -> dict[str, str]:
    input_types = dict(lines.dtypes)
    return {
        name: name if input_types[name] == dtype else _safe_cast_sql(name, dtype)
        for name, dtype in spec.object_columns.items()
    }


def _safe_cast_sql(column: str, data_type: str) -> str:
    """Build SQL that casts a string column to ``data_type``, returning null on failure.

    Dates and decimals are never trimmed, rounded or inferred. Arrays, maps and structs are parsed from JSON.
    """
    if "<" in data_type:
        return f"try_variant_get(try_parse_json({column}), '$', '{data_type}')"
    if data_type == "date":
        return strict_date(column)
    if data_type.startswith("decimal"):
        integer_digits, scale = get_digit_limits(data_type)
        pattern = f"-?[0-9]{{1,{max(1, integer_digits)}}}" + (
            f"([.][0-9]{{1,{scale}}})?" if scale else ""
        )
        return f"CASE WHEN {is_full_match(column, pattern)} THEN try_cast({column} AS {data_type}) END"
    return f"try_cast({column} AS {data_type})"
