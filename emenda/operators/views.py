"""The text of the catalog views through which SQL users read reconciled objects.

Neither view is a full join, because a reader's filter on the key could not pass through one to the scans. Both honour
the explicit nulls of a clearable type if asked ``with_nulls``.
"""

from emenda.functions.logic import build_struct
from emenda.model.spec import ObjectType
from emenda.operators.reconcile import values_with_nulls, winning_values


def one_row_per_key(
    spec: ObjectType, source: str, edits: str, with_nulls: bool = False
) -> str:
    """The table ``source``, reduced to the row that upstream wrote last for each key, under the table ``edits``.

    Both sides go through a single aggregate. Leading its key with a hash gives the sort a numeric prefix.
    """
    if spec.mirrored:
        return one_row_per_source_row(spec, source, edits, with_nulls)
    keys = ", ".join(spec.keys)
    values = values_with_nulls if with_nulls else winning_values
    source_row = build_struct(["_etl_ts", *spec.values])
    edit_row = build_struct(
        ["is_deleted", *spec.values, *(["null_overrides"] if with_nulls else [])]
    )
    latest = "max(source)"
    if maps := [name for name in spec.values if "map<" in spec[name].type]:
        comparable = [
            f"to_json(source.{name})" if name in maps else f"source.{name}"
            for name in spec.values
        ]
        latest = f"max_by(source, IF(source IS NULL, NULL, {build_struct(['source._etl_ts', *comparable])}))"
    return f"""
        SELECT {", ".join([keys, *values(spec)])}
        FROM (
            SELECT {keys}, {latest} AS source, any_value(edit, true) AS edit
            FROM (
                SELECT {keys}, {source_row} AS source, NULL AS edit FROM {source}
                UNION ALL SELECT {keys}, NULL, {edit_row} FROM {edits})
            GROUP BY xxhash64({keys}), {keys})
        WHERE edit.is_deleted IS NOT TRUE"""


def one_row_per_source_row(
    spec: ObjectType, source: str, edits: str, with_nulls: bool = False
) -> str:
    """Every row of the table ``source`` under the table ``edits``, and the edits that have no source row.

    In this form a small edit table is broadcast, and a much repeated source key can be split over tasks.
    """
    keys = ", ".join(spec.keys)
    values = values_with_nulls if with_nulls else winning_values
    return f"""
        SELECT {", ".join([keys, *values(spec)])}
        FROM {source} AS source LEFT JOIN {edits} AS edit USING ({keys})
        WHERE edit.is_deleted IS NOT TRUE
        UNION ALL
        SELECT {", ".join([keys, *values(spec, source="edit")])}
        FROM {edits} AS edit LEFT ANTI JOIN (SELECT DISTINCT {keys} FROM {source}) AS known USING ({keys})
        WHERE NOT edit.is_deleted"""


def with_computed_columns(spec: ObjectType, objects: str) -> str:
    """The statement ``objects`` with the type's computed properties."""
    return f"SELECT {', '.join(['*', *spec.computed_sql])} FROM ({objects})"


def with_link_target(objects: str, link: str, target: ObjectType, targets: str) -> str:
    """Each row of the view ``objects`` with the properties of the row of ``targets`` that its ``link`` names.

    The hashes are compared for the same reason as in :func:`emenda.plans.keyed.lookup`.
    """
    shown = ", ".join(f"target.{name}" for name in target.values)
    pointer = f"object.{link}"
    key = f"target.{target.keys[0]}"
    key_type = target[target.keys[0]].type
    return f"""
        SELECT object.*, {shown}
        FROM {objects} AS object LEFT JOIN {targets} AS target
            ON xxhash64(try_cast({pointer} AS {key_type})) = xxhash64({key}) AND {pointer} = {key}"""
