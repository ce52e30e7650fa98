"""CLI commands. Each public method of :class:`Commands` is a subcommand, and its parameters are the options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from emenda.jobs import (
    actions,
    bridge,
    cascade,
    cycle,
    feeds,
    ingest,
    publish,
    setup,
    upkeep,
)
from emenda.jobs.tables import read_durable_layer, read_hot_layer
from emenda.model.spec import Action, ObjectType
from emenda.operators import links, reconcile, search
from emenda.operators.bridge import bridge_status, overlay_gold_drift
from emenda.operators.ingest import run_rows
from emenda.operators.upkeep import (
    SchemaChange,
    edit_store_profile,
    key_integrity_check,
    orphaned_edits,
)
from emenda.sources import schemas
from emenda.sources.database import read_hot_table
from emenda.sources.warehouse import Warehouse
from emenda.streaming.edits import stream_bridge, stream_flag_alerts
from emenda.streaming.gold import stream_gold
from emenda.streaming.requests import (
    stream_actions,
    stream_live_overlay,
    stream_request_rates,
)
from emenda.streaming.source import stream_ingest, stream_mirror

_INPUT_COLUMNS = {
    "extract": schemas.extract_columns,
    "requests": schemas.request_columns,
    "source_feed": schemas.source_feed_columns,
    "edit_feed": schemas.edit_feed_columns,
}


@dataclass(frozen=True)
class Commands:
    """Jobs for the object type ``spec``, one of the declared ``types``.

    Streams use ``every`` as the trigger interval and read at most ``files_per_batch`` files per input per micro-batch.
    """

    warehouse: Warehouse
    types: Mapping[str, ObjectType]
    spec: ObjectType
    every: timedelta | None
    files_per_batch: int | None

    def setup(self, source: str = "", hot: str = "", durable: str = "") -> DataFrame:
        """Create the type's views and any missing tables, loading the tables from Parquet paths."""
        setup.register_object(
            self.warehouse, self.spec, source or None, durable or None
        )
        setup.register_hot_store(self.warehouse, self.spec, hot=hot or None)
        if self.spec.clearable:
            setup.register_null_views(self.warehouse, self.spec)
        return setup.list_relations(self.warehouse)

    def refresh(self, extract: str, audit: bool = False) -> DataFrame:
        """Merge upstream refresh runs into the source table."""
        return ingest.refresh_source(
            self.warehouse, self.spec, *self._read(extract=extract), audit
        )

    def append(self, extract: str, audit: bool = False) -> DataFrame:
        """Append upstream batches of new objects to the source table."""
        return ingest.append_source(
            self.warehouse, self.spec, *self._read(extract=extract), audit
        )

    def mirror(self, source_feed: str = "") -> DataFrame:
        """Apply a change feed to the source's keyed mirror. Defaults to the feed recorded by audited runs."""
        (feed,) = (
            self._read(source_feed=source_feed)
            if source_feed
            else [self._table("source_feed")]
        )
        return feeds.apply_source_feed(self.warehouse, self.spec, feed)

    def validate(self, requests: str, strict: bool = False) -> DataFrame:
        """Validate requests and quarantine the invalid ones, without applying any."""
        validated_df = actions.validate_and_quarantine_requests(
            self.warehouse, self.spec, *self._read(requests=requests), strict
        )
        return validated_df.groupBy("op", "error").count()

    def apply(
        self, requests: str, ops: Sequence[str] = (), strict: bool = False
    ) -> DataFrame:
        """Apply requests for the given ops to the hot store. Defaults to create, edit, revert and delete."""
        actions_by_op = {
            action.op: action
            for action in (*self.spec.actions(), *self.spec.link_actions())
        }
        selected_actions = [actions_by_op[op] for op in ops] or self.spec.actions()
        (requests_df,) = self._read(requests=requests)
        outcomes_df = actions.apply_requests(
            self.warehouse,
            self.spec,
            requests_df,
            selected_actions,
            self._targets(selected_actions),
            strict,
        )
        return outcomes_df.groupBy("op", "outcome").count()

    def apply_exclusive(self, requests: str, link: str) -> DataFrame:
        """Apply requests, including those that set a one-to-one link, and reject targets that are already linked."""
        target = self.types[self.spec[link].target]
        return actions.apply_exclusive_requests(
            self.warehouse, self.spec, link, *self._read(requests=requests), target
        )

    def apply_batches(self, requests: str, serial: bool = False) -> DataFrame:
        """Apply atomic request batches to a link type and its first endpoint type."""
        from_spec, to_spec = self._ends()
        return actions.apply_batches(
            self.warehouse,
            *self._read(requests=requests),
            from_spec,
            self.spec,
            to_spec,
            serial
        )

    def bulk_edit(
        self, action_id: str, where: str, values: Sequence[str], editor: str
    ) -> DataFrame:
        """Set values, each given as property=expression, on all objects that match a condition."""
        return actions.bulk_edit(
            self.warehouse,
            self.spec,
            action_id,
            where,
            _parse_key_value_pairs(values),
            editor,
        )

    def bridge(
        self, audit: bool = False, recent_only: bool = False, jdbc_url: str = ""
    ) -> DataFrame:
        """Copy the hot store, optionally read over JDBC, into the durable edit table."""
        hot_df = (
            read_hot_table(self.warehouse.spark, jdbc_url, self.spec.hot_table)
            if jdbc_url
            else None
        )
        if recent_only:
            hot_df = bridge.extract_new_edits(self.warehouse, self.spec, hot_df)
        return bridge.run_bridge(self.warehouse, self.spec, hot=hot_df, audit=audit)

    def write_through(self, requests: str) -> DataFrame:
        """Apply requests, run the bridge, and publish the reconciled objects."""
        return cycle.requests_to_gold(
            self.warehouse, self.spec, *self._read(requests=requests)
        )

    def write_graph(self, requests: str) -> DataFrame:
        """Apply requests to a link type and its first endpoint type, bridge both, and publish the active links."""
        from_spec, to_spec = self._ends()
        return cycle.graph_requests_to_gold(
            self.warehouse,
            *self._read(requests=requests),
            from_spec,
            self.spec,
            to_spec
        )

    def cycle(self, requests: str, extract: str) -> DataFrame:
        """Apply requests, merge the upstream refresh, and run the bridge."""
        return cycle.run_cycle(
            self.warehouse, self.spec, *self._read(requests=requests, extract=extract)
        )

    def materialize(self, also: Sequence[str] = ()) -> DataFrame:
        """Materialize the reconciled objects of this type and any additional types."""
        return publish.materialize_types(
            self.warehouse, [self.spec, *(self.types[name] for name in also)]
        )

    def history(self, source_feed: str, edit_feed: str) -> DataFrame:
        """Write the full version history of every object."""
        feed_dfs = self._read(source_feed=source_feed, edit_feed=edit_feed)
        return publish.write_history(self.warehouse, self.spec, *feed_dfs)

    def audit_trail(self, edit_feed: str) -> DataFrame:
        """Write an audit trail of who changed each override and when."""
        return publish.write_audit_trail(
            self.warehouse, self.spec, *self._read(edit_feed=edit_feed)
        )

    def search(
        self, term: str, columns: Sequence[str] = (), counts: bool = False
    ) -> DataFrame:
        """Search the key and the given columns for a term, and show the first page of matches or that page's counts."""
        objects_df = reconcile.get_provenance(
            read_hot_layer(self.warehouse.snapshot(), self.spec)
        )
        page_df = search.list_objects(
            search.search_objects(objects_df, term, [*self.spec.keys, *columns]),
            self.spec.keys,
        )
        return reconcile.object_metrics(self.spec, page_df) if counts else page_df

    def get(self, key: Sequence[str]) -> DataFrame:
        """Show one object with its provenance, given a value for each key column."""
        layer = read_hot_layer(self.warehouse.snapshot(), self.spec)
        for column, value in zip(self.spec.keys, key, strict=True):
            layer = layer.only(col(column) == value)
        return reconcile.get_provenance(layer)

    def run_rows(self, run_id: str = "") -> DataFrame:
        """Show the source rows of an upstream run. Defaults to the latest run."""
        return run_rows(
            self.spec, self.warehouse.read(self.spec.source_table), run_id or None
        )

    def as_of(self, instant: str, source_feed: str, edit_feed: str) -> DataFrame:
        """Show the objects visible to analysts as of an ISO timestamp."""
        feed_dfs = self._read(source_feed=source_feed, edit_feed=edit_feed)
        return publish.objects_as_of(
            self.warehouse, self.spec, *feed_dfs, datetime.fromisoformat(instant)
        )

    def traverse(self, direction: str = "forward", starts: str = "") -> DataFrame:
        """Traverse a link type forward or backward from the keys in a Parquet path, or from all objects by default."""
        snapshot = self.warehouse.snapshot()
        endpoint_layers = [
            read_durable_layer(snapshot, endpoint) for endpoint in self._ends()
        ]
        start_keys_df = self.warehouse.spark.read.parquet(starts) if starts else None
        return links.traverse_links(
            read_durable_layer(snapshot, self.spec),
            *endpoint_layers,
            direction,
            start_keys_df
        )

    def check(
        self, what: Literal["backlog", "drift", "keys", "stores", "orphans", "links"]
    ) -> DataFrame:
        """Report bridge backlog, view drift, key violations, edit store profiles, orphaned edits or dangling links."""
        snapshot = self.warehouse.snapshot()
        layer = read_hot_layer(snapshot, self.spec)
        durable_df = snapshot.read(self.spec.durable_table)
        registered_specs = [
            spec for spec in self.types.values() if spec.durable_table in snapshot
        ]
        reports = {
            "backlog": lambda: bridge_status(self.spec, durable_df, layer.edits),
            "drift": lambda: overlay_gold_drift(layer, durable_df),
            "keys": lambda: key_integrity_check(layer),
            "stores": lambda: edit_store_profile(layer, durable_df),
            "orphans": lambda: orphaned_edits(layer),
            "links": lambda: links.dangling_references(
                [read_durable_layer(snapshot, spec) for spec in registered_specs]
            ),
        }
        return reports[what]()

    def cascade_links(self) -> DataFrame:
        """Tombstone the rows of a link type that have a deleted endpoint."""
        return cascade.cascade_to_links(self.warehouse, self.spec, self._ends())

    def cascade_descendants(self, parent: str, link_type: str) -> DataFrame:
        """Tombstone the descendants of deleted objects, found through a parent property, and their links."""
        return cascade.cascade_to_descendants(
            self.warehouse, self.spec, parent, self.types[link_type]
        )

    def purge(self) -> DataFrame:
        """Archive and remove no-op rows from the hot store."""
        return upkeep.purge_edits(self.warehouse, self.spec)

    def service(self) -> DataFrame:
        """Profile both edit stores, dry-run a recovery alongside the hot store, and purge the hot store."""
        return (
            upkeep.run_edit_store_maintenance(self.warehouse, self.spec)
            .groupBy("decision", "recovery")
            .count()
        )

    def rebuild(self) -> DataFrame:
        """Rebuild the hot store from the durable edit table."""
        return (
            upkeep.rebuild_hot_store(self.warehouse, self.spec)
            .groupBy("recovery")
            .count()
        )

    def drop_edits(self) -> DataFrame:
        """Truncate both edit stores so that only source data is visible."""
        return upkeep.drop_all_edits(self.warehouse, self.spec)

    def migrate(
        self,
        drop: Sequence[str] = (),
        rename: Sequence[str] = (),
        widen: Sequence[str] = (),
    ) -> DataFrame:
        """Migrate the edit stores' schema: drop properties, rename them (old=new) or widen them (name=type)."""
        upkeep.migrate_edit_stores(
            self.warehouse,
            self.spec,
            SchemaChange(
                tuple(drop),
                _parse_key_value_pairs(rename),
                _parse_key_value_pairs(widen),
            ),
        )
        return self.warehouse.read(self.spec.hot_table)

    def unused_folders(self) -> DataFrame:
        """List folders that are no longer referenced by any table. Nothing is deleted."""
        return self.warehouse.spark.createDataFrame(
            self.warehouse.unused_folders(), "string"
        ).toDF("path")

    def stream_ingest(self, extract: str) -> StreamingQuery:
        """Append live upstream rows as their files arrive."""
        return stream_ingest(
            self.warehouse, self.spec, *self._stream(extract=extract), self.every
        )

    def stream_mirror(self, source_feed: str) -> StreamingQuery:
        """Continuously update the keyed mirror from the source change feed."""
        return stream_mirror(
            self.warehouse,
            self.spec,
            *self._stream(source_feed=source_feed),
            self.every
        )

    def stream_bridge(self, edit_feed: str) -> StreamingQuery:
        """Continuously update the durable edit table from the hot store's edit feed."""
        return stream_bridge(
            self.warehouse, self.spec, *self._stream(edit_feed=edit_feed), self.every
        )

    def stream_alerts(
        self, edit_feed: str, flag: str, inputs: Sequence[str]
    ) -> StreamingQuery:
        """Emit an alert whenever an edit toggles a computed flag."""
        (edits_df,) = self._stream(edit_feed=edit_feed)
        return stream_flag_alerts(
            self.warehouse, self.spec, edits_df, flag, inputs, self.every
        )

    def stream_gold(self, source_feed: str, edit_feed: str) -> StreamingQuery:
        """Continuously update a materialized reconciled table from the source and edit feeds."""
        feed_dfs = self._stream(source_feed=source_feed, edit_feed=edit_feed)
        return stream_gold(self.warehouse, self.spec, *feed_dfs, self.every)

    def stream_actions(self, requests: str, source_feed: str = "") -> StreamingQuery:
        """Apply requests as they arrive, against the source change feed if given, otherwise the stored source table.

        With the stored table, this includes requests for every many-to-one link whose target type is registered.
        """
        if source_feed:
            input_dfs = self._stream(requests=requests, source_feed=source_feed)
            return stream_live_overlay(
                self.warehouse, self.spec, *input_dfs, self.every
            )
        snapshot = self.warehouse.snapshot()
        link_actions = [
            a
            for a in self.spec.link_actions()
            if self.types[a.properties[0].target].hot_table in snapshot
        ]
        selected_actions, (requests_df,) = [
            *self.spec.actions(),
            *link_actions,
        ], self._stream(requests=requests)
        return stream_actions(
            self.warehouse,
            self.spec,
            requests_df,
            self._targets(selected_actions),
            self.every,
            selected_actions,
        )

    def stream_rates(self, requests: str) -> StreamingQuery:
        """Count write requests per bridge interval as they arrive."""
        return stream_request_rates(
            self.warehouse,
            self.spec,
            *self._stream(requests=requests),
            every=self.every
        )

    def _table(self, suffix: str) -> DataFrame:
        return self.warehouse.read(self.spec.table(suffix))

    def _ends(self) -> list[ObjectType]:
        return [
            self.types[key.target] for key in self.spec.of_kind("key") if key.target
        ]

    def _targets(self, selected_actions: Sequence[Action]) -> list[ObjectType]:
        properties = [
            *self.spec.of_kind("key"),
            *(prop for action in selected_actions for prop in action.supplied),
        ]
        return [
            self.types[name]
            for name in sorted({prop.target for prop in properties if prop.target})
        ]

    def _read(self, **paths: str) -> list[DataFrame]:
        spark = self.warehouse.spark
        return [
            schemas.read_files(spark, path, _INPUT_COLUMNS[kind](self.spec))
            for kind, path in paths.items()
        ]

    def _stream(self, **paths: str) -> list[DataFrame]:
        return [
            schemas.stream_files(
                self.warehouse.spark,
                path,
                _INPUT_COLUMNS[kind](self.spec),
                self.files_per_batch,
            )
            for kind, path in paths.items()
        ]


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)
