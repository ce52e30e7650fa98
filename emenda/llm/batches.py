"""Running Python over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def map_texts(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Call ``compute`` on about a megabyte of the column ``text`` at a time. It returns the columns of ``schema``."""
    result = StructType.fromDDL(schema)
    arrow = to_arrow_schema(result)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                yield _to_record_batch(compute(batch.slice(first, end - first)), arrow)

    return rows.mapInArrow(run, result)


def map_rows(
    rows: DataFrame,
    compute: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    at_once: int = 256,
) -> DataFrame:
    """Stream each partition through ``compute`` as tuples, converting no more than ``at_once`` rows at a time."""
    result = StructType.fromDDL(schema)
    arrow = to_arrow_schema(result)

    def tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for first in range(0, len(batch), at_once):
                yield from zip(
                    *[
                        column.to_pylist()
                        for column in batch.slice(first, at_once).columns
                    ]
                )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in batched(compute(tuples(batches)), at_once):
            yield _to_record_batch(list(zip(*made)), arrow)

    return rows.mapInArrow(run, result)


def split_by_size(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive runs ``(first, end)`` of at most ``limit`` in all. A larger item is a run alone."""
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(ends):
        end = max(
            first + 1,
            int(np.searchsorted(ends, ends[first] - sizes[first] + limit, "right")),
        )
        yield first, end
        first = end


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, without a copy, and the offsets of their starts and of the last end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )
