"""Pair an object type's source rows with one of its edit stores, and derive per-key lifecycle state."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from emenda.functions.logic import first_matching_label
from emenda.functions.text import is_one_of
from emenda.model.rules import TOMBSTONE_STATES, VISIBLE_STATES
from emenda.model.spec import ObjectType
from emenda.plans.keyed import aggregate, get_top_row_per_key, join_lookup


@dataclass(frozen=True)
class Layer:
    """``edits`` is unique by key. ``source`` may have duplicate keys unless ``keyed`` or ``spec.mirrored`` is set."""

    spec: ObjectType
    source: DataFrame
    edits: DataFrame
    keyed: bool = False

    def mirror(self) -> DataFrame:
        """Return the latest source row for each key."""
        return self.source if self.keyed else deduplicate_source(self.spec, self.source)

    def side_by_side(self) -> DataFrame:
        """Full outer join source and edits into one row per key, with columns ``source.<name>`` and ``edit.<name>``.

        ``in_source`` and ``has_edit`` are true if that side has a row, and null otherwise.
        """
        source = self.mirror().selectExpr("*", "true AS in_source").alias("source")
        edits = self.edits.selectExpr("*", "true AS has_edit").alias("edit")
        return source.join(edits, self.spec.keys, "full")

    def visible(self) -> DataFrame:
        """Return :meth:`side_by_side` without tombstoned keys."""
        return self.side_by_side().filter("edit.is_deleted IS NOT TRUE")

    def only(self, key_filter: DataFrame | Column) -> Layer:
        """Filter source and edits by a semi join on a DataFrame's key columns, or by a predicate on key columns.

        Spark cannot push this filter down through the full outer join, or a semi join through the source
        deduplication, so it is applied directly to the scans.
        """
        if isinstance(key_filter, Column):
            source, edits = (df.filter(key_filter) for df in (self.source, self.edits))
        else:
            keys = [key for key in self.spec.keys if key in key_filter.columns]
            source, edits = (
                join_lookup(df, key_filter, keys, "left_semi")
                for df in (self.source, self.edits)
            )
        return replace(self, source=source, edits=edits)

    def key_facts(self) -> DataFrame:
        """Return each key's ``source_rows`` and edit flags (null if unedited), in one shuffle without value columns."""
        keys = self.spec.keys
        source = self.source.selectExpr(*keys, "1 AS source_rows")
        edits = self.edits.selectExpr(*keys, "0 AS source_rows", "is_new", "is_deleted")
        return aggregate(
            source.unionByName(edits, allowMissingColumns=True),
            keys,
            source_rows="sum(source_rows)",
            is_new="max(is_new)",
            is_deleted="max(is_deleted)",
        )

    def key_states(self, state_col: str = "state") -> DataFrame:
        """Return the lifecycle state of every known key."""
        state_expr = lifecycle_state_sql(
            "source_rows > 0", "is_new IS NOT NULL", "is_new", "is_deleted"
        )
        return self.key_facts().selectExpr(
            *self.spec.keys, f"{state_expr} AS {state_col}"
        )

    def live_keys(self) -> DataFrame:
        return (
            self.key_facts()
            .filter("is_deleted IS NOT TRUE")
            .selectExpr(*self.spec.keys)
        )


def deduplicate_source(spec: ObjectType, source: DataFrame) -> DataFrame:
    """Keep the row with the latest ``_etl_ts`` per key, breaking ties by the greatest values for determinism."""
    return (
        source if spec.mirrored else get_top_row_per_key(source, spec.keys, ["_etl_ts"])
    )


def lifecycle_state_sql(
    in_source: str, has_edit: str, is_new: str, is_deleted: str
) -> str:
    """Build SQL that derives a key's lifecycle state from four predicates."""
    states = {
        "withdrawn": f"({is_deleted}) AND ({is_new})",
        "deleted": is_deleted,
        "created": is_new,
        "edited": has_edit,
        "source": in_source,
    }
    return first_matching_label(states, "absent")


def visibility_sql(state: str) -> str:
    """Build SQL that maps a lifecycle state to its reader-facing status: ``visible``, ``deleted`` or ``unknown``."""
    conditions = {
        "visible": is_one_of(state, VISIBLE_STATES),
        "deleted": is_one_of(state, TOMBSTONE_STATES),
    }
    return first_matching_label(conditions, "unknown")
