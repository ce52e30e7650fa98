"""Source-side streaming jobs: ingest rows into a source table, and apply the source change feed to a keyed mirror."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emenda.jobs.feeds import advance_mirror, create_mirror
from emenda.jobs.ingest import append_lines
from emenda.model.spec import ObjectType
from emenda.operators.ingest import validate_lines
from emenda.sources.warehouse import Commit, Warehouse
from emenda.streaming.runner import start_stream


def stream_mirror(
    warehouse: Warehouse,
    spec: ObjectType,
    feed: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``<type>_mirror`` from the source change feed, bootstrapping it from the stored source table."""
    create_mirror(warehouse, spec)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        advance_mirror(commit, spec, batch)

    return start_stream(warehouse, spec.table("mirror"), feed, process_batch, every)


def stream_ingest(
    warehouse: Warehouse,
    spec: ObjectType,
    extract: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each valid ``append`` line, with its ``line_id``, to ``<type>_ingested`` exactly once.

    If the type has a source table, the same commit appends the rows there too, so they appear in the reconciled views.
    """

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        append_lines(commit, spec, validate_lines(spec, batch, "append"))

    return start_stream(warehouse, spec.table("ingest"), extract, process_batch, every)
