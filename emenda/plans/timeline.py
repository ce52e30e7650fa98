"""Skew-tolerant running aggregates over each key's history.

A window partitioned by key sends all rows of a key to one task. This module first detects hot keys and splits
each one's history into slices at per-key quantiles. The window is partitioned by key and slice, and each slice
carries over the totals of the preceding slices. Other keys have a single slice, so a log without hot keys needs
only one regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.staging import stage_with_metrics

SLICE_ROWS_SETTING = "spark.emenda.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# This many samples estimate a slice's size with a relative error of about 1/8.
SAMPLES_PER_SLICE = 64

STRICTLY_PRECEDING = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# A running aggregate as (function name, input SQL expression). "last" returns the last non-null value.
RunningAggregate = tuple[str, str]


class _AggregateTemplates(NamedTuple):
    """SQL templates for one aggregate: over a window, over a whole slice, and merged with preceding slice totals."""

    window: str
    total: str
    continued: str


_AGGREGATE_TEMPLATES = {
    "min": _AggregateTemplates(
        "min({value})", "min({value})", "least({carry}, {value})"
    ),
    "max": _AggregateTemplates(
        "max({value})", "max({value})", "greatest({carry}, {value})"
    ),
    "sum": _AggregateTemplates(
        "sum({value})", "sum({value})", "coalesce({carry} + {value}, {carry}, {value})"
    ),
    "last": _AggregateTemplates(
        "last({value}, true)",
        "max_by({value}, IF({value} IS NULL, NULL, {order}))",
        "coalesce({value}, {carry})",
    ),
}


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key's history."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class Timeline:
    """A scheme for partitioning a log by ``keys``. ``order`` is an integer expression that is unique within a key.

    If there are hot keys, ``cuts`` has one row for each: ``_history`` holds its ``key_hash`` value, and ``_cuts``
    holds the lower bounds of all slices after the first.
    """

    keys: tuple[str, ...]
    order: str
    key_hash: str
    cuts: DataFrame | None = None
    most_slices: int = 1

    @classmethod
    def of(cls, log: DataFrame, keys: Sequence[str], order_by: str) -> Timeline:
        """Detect the hot keys in ``log`` and compute their slice boundaries, reading only the key and order columns.

        Like Spark's range partitioning, this uses a sample, which affects partitioning but never the results.
        """
        rows_per_slice = get_rows_per_slice(log.sparkSession)
        key_hash = f"xxhash64({', '.join(keys)})"
        samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample = log.selectExpr(
            f"{key_hash} AS _history", f"bigint({order_by}) AS place"
        ).sample(samples_per_slice / rows_per_slice, seed=0)
        boundaries_expr = f"filter(sort_array(collect_set(place)), (place, i) -> i > 0 AND i % {samples_per_slice} = 0)"
        hot_keys = aggregate(sample, ["_history"], _cuts=boundaries_expr).filter(
            "size(_cuts) > 0"
        )
        hot_keys, metrics = stage_with_metrics(
            hot_keys, most_slices="max(size(_cuts)) + 1"
        )
        return cls(
            tuple(keys),
            order_by,
            key_hash,
            *((hot_keys, metrics["most_slices"]) if metrics["most_slices"] else ()),
        )

    @property
    def is_sliced(self) -> bool:
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        return [*self.keys, "_slice"] if self.is_sliced else list(self.keys)

    def narrowed(self, *extra_keys: str) -> Timeline:
        """Return a timeline with additional key columns, for rows that this timeline has already sliced."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def with_cuts(self, rows: DataFrame) -> DataFrame:
        """Add ``_cuts``, the slice boundaries for each row's key. The column is null unless the key is hot."""
        return join_lookup(
            rows.selectExpr("*", f"{self.key_hash} AS _history"),
            self.cuts,
            ["_history"],
        ).drop("_history")

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` if there are hot keys: a 1-based slice index for hot keys, and 0 for all other keys.

        The binary search is unrolled so that it runs in generated code and avoids copying the boundaries per row.
        """
        if not self.is_sliced or "_slice" in rows.columns:
            return rows
        sliced_rows = self.with_cuts(rows).selectExpr(
            "*", "IF(_cuts IS NULL, 0, 1) AS _slice"
        )
        for step in (
            1 << bit for bit in reversed(range((self.most_slices - 1).bit_length()))
        ):
            slice_expr = f"IF(get(_cuts, _slice + {step - 2}) <= {self.order}, _slice + {step}, _slice) AS _slice"
            sliced_rows = sliced_rows.selectExpr(*rows.columns, "_cuts", slice_expr)
        return sliced_rows.drop("_cuts")

    def attach(self, rows: DataFrame, lookup_table: DataFrame) -> DataFrame:
        """Left-join a lookup table with one row per key, replicating each hot key's row across its slices.

        The result has the partitioning that :meth:`with_earlier` requires, so both steps share one shuffle of the log.
        """
        if self.is_sliced:
            slice_ids = "coalesce(sequence(1, array_size(_cuts) + 1), array(0))"
            lookup_table = self.with_cuts(lookup_table).selectExpr(
                *lookup_table.columns, f"explode({slice_ids}) AS _slice"
            )
        return self.sliced(rows).join(lookup_table, self.partition, "left")

    def with_earlier(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over the strictly preceding rows of each key. They are null if there are no values."""
        return self.with_neighbours(rows, aggregates, {})

    def with_neighbours(
        self,
        rows: DataFrame,
        earlier: Mapping[str, RunningAggregate],
        later: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Like :meth:`with_earlier`, but also compute min, max or sum over strictly ``later`` rows in the same pass."""
        rows = self.sliced(rows)
        aggregates = {**earlier, **later}
        templates = {
            name: _AGGREGATE_TEMPLATES[function]
            for name, (function, _) in aggregates.items()
        }
        columns = rows.columns

        def build_window_expr(
            name: str, expr: str, partition_by: Sequence[str], order_by: str
        ) -> str:
            window_spec = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {'DESC' if name in later else 'ASC'}"
            return f"{templates[name].window.format(value=expr)} OVER ({window_spec} {STRICTLY_PRECEDING})"

        running_exprs = {
            name: build_window_expr(name, expr, self.partition, self.order)
            for name, (_, expr) in aggregates.items()
        }
        if self.is_sliced:
            total_exprs = {
                name: templates[name].total.format(
                    value=aggregates[name][1], order=self.order
                )
                for name in aggregates
            }
            carryover = aggregate(
                rows.filter("_slice > 0"), self.partition, **total_exprs
            ).selectExpr(
                *self.partition,
                *[
                    f"{build_window_expr(name, name, self.keys, '_slice')} AS _carry{name}"
                    for name in aggregates
                ],
            )
            rows = rows.join(carryover, self.partition, "left")
            running_exprs = {
                name: templates[name].continued.format(
                    carry=f"_carry{name}", value=running_exprs[name]
                )
                for name in aggregates
            }
        return rows.selectExpr(
            *columns, *[f"{expr} AS {name}" for name, expr in running_exprs.items()]
        )
