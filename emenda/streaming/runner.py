"""Run streaming queries with one warehouse commit per micro-batch."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emenda.sources.warehouse import Commit, Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Commit, DataFrame], None],
    every: timedelta | None,
) -> StreamingQuery:
    """Run ``process_batch`` at the trigger interval ``every``; if ``None``, process the available input and stop.

    The checkpoint is stored under ``name`` in the warehouse directory. Spark may replay the last batch after a
    restart, so ``process_batch`` must be idempotent.
    """

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        with warehouse.commit() as commit:
            process_batch(commit, batch)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return (
        stream_df.writeStream.queryName(f"{warehouse.namespace.schema}_{name}")
        .option("checkpointLocation", (warehouse.root / "_streams" / name).path)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
