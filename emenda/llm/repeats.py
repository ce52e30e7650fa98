"""Find and remove long repeated byte strings with a sparse enhanced suffix array, partitioned by anchor.

Equal windows have equal anchors (see :mod:`emenda.llm.suffix_array`), so only the suffixes that start at an anchor
need sorting, and each anchor's part of the array can be sorted and scanned independently:

1. Split the texts into segments, writing only their locations and digests.
2. Drop anchors that occur once and deduplicate segments, so a million copies cost a single suffix.
3. Partition the bytes of the distinct segments by anchor, and scan each anchor's longest common prefix (LCP) interval
   tree for maximal repeats. Join each repeat back to every location of every segment that contains it.
4. Skip the scan for skewed anchors, which have too many distinct segments. Instead, recurse on those segments with
   longer anchors. The recursion ends when the anchor is a whole window, which has only itself as a segment.

Segments are deduplicated by a 128-bit digest. Every other comparison is on bytes.

Word-level passages are found by the same steps, after encoding each word as a 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest, xxh3_128_digest

from emenda.llm.batches import get_bytes_and_offsets, map_rows, map_texts
from emenda.llm.corpus import broadcast_if_small, bind_once, select_texts
from emenda.llm.suffix_array import (
    Repeat,
    Segment,
    common_prefix,
    split_at_anchors,
    find_maximal_repeats,
)
from emenda.plans.keyed import aggregate, get_top_row_per_key, join_lookup
from emenda.plans.staging import stage, stage_with_cleanup, stage_with_metrics

MIN_LENGTH = 400

# Maximum number of distinct segments to scan for a single anchor.
MAX_SEGMENTS = 2000

_CODE_BYTES = 8


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_segments: int = MAX_SEGMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    shared_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the ``kept`` bytes of each row.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another position, including
    an overlapping one in the same text. All occurrences are removed, including those in duplicate rows. Spans are
    maximal and sorted, and may split a multi-byte character. Texts shorter than ``min_length`` are unchanged. A row
    with a null id, or an id shared with a different text, is processed by its own bytes like any other.

    A copied passage is not removed if its words are short or spaced differently. With ``shared_words``, the ``shared``
    column reports all passages of at least that many words that also occur in another document, removed or not. These
    are maximal spans, measured in words. Words are split on ASCII whitespace, and rows with the same id and text count
    as one document.
    """
    texts = _select_text_bytes(docs, id_col, text_col)
    result, extra_cols = texts, []
    if shared_words is not None:
        passages = stage_with_cleanup(
            docs.sparkSession,
            lambda: _find_shared_passages(texts, shared_words, max_segments),
        )
        result = _with_spans(texts, passages, "shared")
        extra_cols = ["shared"]
    repeat_ranges = _RepeatSearch(min_length, max_segments, by_group=False).occurrences(
        texts
    )
    result = _with_spans(result, _collect_spans(repeat_ranges), "spans")
    gap_start = "coalesce(get(spans, i - 1).end, 0)"
    gap = f"substring(data, {gap_start} + 1, coalesce(get(spans, i).start, length(data)) - {gap_start})"
    kept_expr = bind_once(
        "data",
        "text",
        f"binary(array_join(transform(sequence(0, size(spans)), i -> string({gap})), ''))",
    )
    return result.selectExpr(
        "text_id.doc_id",
        "bigint(length(text)) AS n_bytes",
        "spans",
        f"{kept_expr} AS kept",
        *extra_cols,
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_segments: int = MAX_SEGMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per occurrence of the maximal repeats that cover what :func:`remove_repeats` removes.

    The columns are ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``. A maximal repeat can be
    missing only if it consists entirely of overlapping, more frequent repeats of ``min_length``. Many near-duplicates
    of a text produce far more occurrences than input rows; :func:`remove_repeats` never enumerates them.
    """
    texts = _select_text_bytes(docs, id_col, text_col)
    occurrences = stage(
        _RepeatSearch(min_length, max_segments, by_group=True).occurrences(texts)
    )
    merged = stage(_merge_across_segments(occurrences))
    extensions = _compute_repeat_extensions(
        merged, _merge_ranges(occurrences, ["text_id"]), texts
    )
    repeat_stats = aggregate(
        merged,
        ["repeat"],
        first="min(struct(text_id, start, end))",
        n_occurrences="count(*)",
    )
    groups = repeat_stats.join(extensions, "repeat").selectExpr(
        "*",
        "first.end - first.start + before + after AS length",
        "concat_ws(':', first.text_id.doc_id, first.text_id.hash, first.start - before, first.end + after) AS group_id",
    )
    return join_lookup(
        merged, get_top_row_per_key(groups, ["group_id"], []), ["repeat"], "inner"
    ).selectExpr(
        "group_id",
        "length",
        "n_occurrences",
        "text_id.doc_id",
        "start - before AS start",
    )


def _find_shared_passages(
    texts: DataFrame, min_words: int, max_segments: int
) -> DataFrame:
    """Return the word ``spans`` covered by a sequence of ``min_words`` words that also occurs in another text."""
    if min_words < 1:
        raise ValueError("shared_words must be positive")
    search = _RepeatSearch(
        min_words,
        max_segments,
        by_group=False,
        owner="xxhash64(text_id)",
        code=_hash_words,
        width=8,
    )
    return _collect_spans(search.occurrences(texts))


def _hash_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(map(xxh3_64_digest, text.split())) for text in texts.to_pylist()],
        pa.binary(),
    )


def _merge_across_segments(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats with the same relative positions, since a scan stops at segment boundaries."""
    with_first = join_lookup(
        occurrences,
        aggregate(occurrences, ["repeat"], first="min(struct(text_id, start, end))"),
        ["repeat"],
    )
    layout_hashes = [
        f"bit_xor(xxhash64({seed}, text_id, start - first.start))" for seed in range(2)
    ]
    parts = aggregate(
        with_first.distinct(),
        ["repeat", "first"],
        layout=f"struct({', '.join(layout_hashes)})",
    )
    merged = _merge_ranges(
        parts.select("repeat", "layout", "first.*"),
        ["text_id", "layout"],
        repeat="min_by(repeat, start)",
    )
    lengths = merged.selectExpr("repeat", "end - start AS length")
    return join_lookup(occurrences, lengths, ["repeat"], "inner").selectExpr(
        "repeat", "text_id", "start", "start + length AS end"
    )


def _compute_repeat_extensions(
    repeats: DataFrame, spans: DataFrame, texts: DataFrame
) -> DataFrame:
    """Count the bytes ``before`` and ``after`` each repeat that match across all its occurrences.

    Such bytes exist where the repeat extends into a more frequent one, so they lie within the removed ``spans``. The
    longest common prefix of a set of strings is that of its lexicographic minimum and maximum.
    """
    spans = spans.selectExpr("text_id", "start AS low", "end AS high")
    repeats_in_spans = repeats.join(spans, "text_id").filter(
        "low <= start AND end <= high"
    )
    locations = aggregate(
        repeats_in_spans,
        ["text_id"],
        places="collect_set(struct(repeat, low, start, end, high))",
    )

    def extract_contexts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, text_locations in rows:
            for repeat, low, start, end, high in (
                location.values() for location in text_locations
            ):
                yield repeat, text[low:start][::-1], text[end:high]

    def compute_prefix_lengths(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (repeat, common_prefix(*before), common_prefix(*after))
            for repeat, before, after in rows
        )

    texts_with_locations = texts.join(locations, "text_id").drop("text_id")
    contexts = map_rows(
        texts_with_locations,
        extract_contexts,
        "repeat binary, before binary, after binary",
    )
    min_max = {side: f"array(min({side}), max({side}))" for side in ("before", "after")}
    return map_rows(
        aggregate(contexts, ["repeat"], **min_max),
        compute_prefix_lengths,
        "repeat binary, before int, after int",
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed search for repeated substrings.

    Unless ``by_group`` is set, a segment's repeats are merged into ranges before being joined to its locations.
    Lengths and positions are measured in symbols of ``width`` bytes. If given, ``code`` encodes texts as such symbols.
    ``owner`` is a SQL expression over ``text_id``. Repeats with a single owner are dropped; null means multiple owners.
    """

    min_length: int
    max_segments: int
    by_group: bool
    owner: str = "bigint(NULL)"
    code: Callable[[pa.Array], pa.Array] | None = None
    width: int = 1

    def occurrences(
        self, texts: DataFrame, anchor_length: int | None = None
    ) -> DataFrame:
        """Return ``text_id``, ``repeat``, ``start`` and ``end`` for the repeated ranges in ``texts``.

        ``texts`` has the columns ``text_id``, ``text`` and optionally ``copies``, which defaults to 1.
        """
        if self.min_length < 1:
            raise ValueError("min_length must be positive")
        anchor_length = anchor_length or max(1, self.min_length // 3)
        all_locations = self._places(texts, anchor_length)
        locations = stage_with_cleanup(
            texts.sparkSession, lambda: _filter_repeated_anchors(stage(all_locations))
        )
        first_location = "min(struct(text_id, start, length, lead))"
        sole_owner = (
            "IF(every({0} IS NOT NULL) AND min({0}) = max({0}), min({0}), NULL)".format(
                self.owner
            )
        )
        segments = stage(
            aggregate(
                locations,
                ["anchor", "segment"],
                copies="sum(copies)",
                at=first_location,
                owner=sole_owner,
            )
        )
        limit = self.max_segments if anchor_length < self.min_length else "NULL"
        skewed_anchors = aggregate(segments, ["anchor"], n="count(*)").filter(
            f"n > {limit}"
        )
        skewed_anchors, metrics = stage_with_metrics(skewed_anchors, segments="sum(n)")

        if metrics["segments"]:
            skewed = self._with_bytes(
                join_lookup(segments, skewed_anchors, ["anchor"], "left_semi"),
                texts,
                metrics["segments"],
            )
            skewed = stage(
                skewed.selectExpr("struct(segment, owner) AS text_id", "text", "copies")
            )
            next_anchor_length = (
                self.min_length - (self.min_length - anchor_length) // 17
            )
            skewed_repeats = replace(
                self, owner="text_id.owner", code=None
            ).occurrences(skewed, next_anchor_length)
            skewed_repeats = skewed_repeats.select(
                "text_id.segment", "repeat", "start", "end"
            )
            non_skewed = join_lookup(segments, skewed_anchors, ["anchor"], "left_anti")
            segment_repeats = self._scan(
                self._with_bytes(non_skewed, texts)
            ).unionByName(skewed_repeats)
        else:
            segment_repeats = self._scan(self._with_bytes(segments, texts))

        joined = join_lookup(
            locations.withColumnRenamed("start", "at"),
            segment_repeats,
            ["segment"],
            "inner",
        )
        stride = f"(length - {self.min_length} + 1)"
        if self.by_group:
            joined = joined.selectExpr(
                "*",
                f"explode(sequence(at, at + (times - 1) * {stride}, {stride})) AS each",
            )
            return joined.selectExpr(
                "text_id", "repeat", "each + start AS start", "each + end AS end"
            )
        last_start = f"at + (times - 1) * {stride}"
        return joined.selectExpr(
            "text_id", "repeat", "at + start AS start", f"{last_start} + end AS end"
        )

    def _places(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return segment locations. Consecutive copies in periodic text collapse into one row, counted in ``times``."""

        def split_batch(batch: pa.RecordBatch) -> list:
            data, offsets = get_bytes_and_offsets(
                self.code(batch["text"]) if self.code else batch["text"]
            )
            data = data.view(f"<u{self.width}")
            offsets = offsets // self.width
            segments = split_at_anchors(data, offsets, self.min_length, anchor_length)
            view = memoryview(data)
            digests = [
                xxh3_128_digest(view[start:end])
                for start, end in zip(segments.starts.tolist(), segments.ends.tolist())
            ]
            digests = np.array(digests, object)
            run_starts = np.flatnonzero(
                (np.diff(segments.rows, prepend=-1) != 0)
                | (digests != np.roll(digests, 1))
            )
            run_lengths = np.diff(run_starts, append=len(digests))
            rows, starts, ends, anchors, hashes = (
                values[run_starts] for values in segments
            )
            copies = (
                batch["copies"].to_numpy()[rows] * run_lengths
                if "copies" in batch.schema.names
                else run_lengths
            )
            location_cols = [
                starts - offsets[rows],
                ends - starts,
                anchors - starts,
                run_lengths,
            ]
            return [
                batch["text_id"].take(rows),
                hashes,
                digests[run_starts],
                copies,
                *location_cols,
            ]

        segment_schema = "anchor long, segment binary, copies long, start int, length int, lead int, times int"
        return map_texts(
            texts,
            split_batch,
            f"text_id {dict(texts.dtypes)['text_id']}, {segment_schema}",
        )

    def _with_bytes(
        self, segments: DataFrame, texts: DataFrame, num_segments: int | None = None
    ) -> DataFrame:
        """Extract each segment's ``text`` from its first location, joining a text to all its segments in one row."""
        slice_expr = "struct(anchor, segment, owner, copies, at.start, at.length, at.lead) AS cut"
        slices = aggregate(
            segments.selectExpr("at.text_id", slice_expr),
            ["text_id"],
            cuts="collect_list(cut)",
        )
        joined = texts.join(
            (
                slices
                if num_segments is None
                else broadcast_if_small(slices, num_segments)
            ),
            "text_id",
        )
        numbered = joined.selectExpr(
            "*", "row_number() OVER (PARTITION BY text_id ORDER BY text_id) AS copy"
        )
        deduplicated = numbered.filter("copy = 1").select("text", "cuts")
        if self.code:
            schema = f"text binary, cuts {dict(deduplicated.dtypes)['cuts']}"
            deduplicated = map_texts(
                deduplicated,
                lambda batch: [self.code(batch["text"]), batch["cuts"]],
                schema,
            )
        text_expr = f"substring(data, c.start * {self.width} + 1, c.length * {self.width}) AS text"
        struct_expr = (
            f"struct(c.anchor, c.segment, c.owner, c.copies, c.lead, {text_expr})"
        )
        segments_expr = bind_once(
            "data", "text", f"transform(cuts, c -> {struct_expr})"
        )
        return deduplicated.selectExpr(
            f"inline({segments_expr}) AS (anchor, segment, owner, copies, lead, text)"
        )

    def _scan(self, segments: DataFrame) -> DataFrame:
        """Find the repeats within each ``segment``.

        Ranges are trimmed to whole symbols, since different symbols may share leading or trailing bytes.
        """
        iter_ranges = _iter_occurrences if self.by_group else _covered_ranges

        def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, anchor_rows in groupby(rows, itemgetter(0)):
                _, digests, owners, *fields = zip(*anchor_rows)
                members = [
                    Segment(data, lead * self.width, copies)
                    for data, lead, copies in zip(*fields)
                ]
                repeats = _filter_cross_document_repeats(
                    find_maximal_repeats(members, self.min_length * self.width), owners
                )
                for index, repeat_id, start, end in iter_ranges(members, repeats):
                    yield digests[index], repeat_id, ceil(
                        start / self.width
                    ), end // self.width

        by_anchor = segments.select(
            "anchor", "segment", "owner", "text", "lead", "copies"
        ).repartition("anchor")
        schema = "segment binary, repeat binary, start int, end int"
        return map_rows(
            by_anchor.sortWithinPartitions("anchor"),
            scan_partition,
            schema,
            at_once=4096,
        )


def _filter_repeated_anchors(locations: DataFrame) -> DataFrame:
    repeated_anchors = (
        aggregate(locations, ["anchor"], copies="sum(copies)")
        .filter("copies > 1")
        .select("anchor")
    )
    return join_lookup(locations, repeated_anchors, ["anchor"], "inner")


def _filter_cross_document_repeats(
    repeats: Iterator[Repeat], owners: tuple[int | None, ...]
) -> Iterator[Repeat]:
    for repeat in repeats:
        repeat_owners = {owners[index] for index in repeat.members}
        if len(repeat_owners) > 1 or None in repeat_owners:
            yield repeat


def _iter_occurrences(
    segments: list[Segment], repeats: Iterator[Repeat]
) -> Iterator[tuple]:
    """Yield each repeat's range in every segment that contains it, using a digest of its bytes as the repeat id."""
    for left, right, members in repeats:
        data, lead, _ = segments[min(members)]
        repeat_id = xxh3_128_digest(data[lead - left : lead + right])
        yield from (
            (
                index,
                repeat_id,
                segments[index].lead - left,
                segments[index].lead + right,
            )
            for index in members
        )


def _covered_ranges(
    segments: list[Segment], repeats: Iterator[Repeat]
) -> Iterator[tuple]:
    """Yield the range covered by repeats in each segment. It is contiguous, since every repeat touches the anchor."""
    max_left = [0] * len(segments)
    max_right = [0] * len(segments)
    for left, right, members in repeats:
        for index in members:
            max_left[index], max_right[index] = max(max_left[index], left), max(
                max_right[index], right
            )
    for index, (segment, left, right) in enumerate(zip(segments, max_left, max_right)):
        if left + right:
            yield index, None, segment.lead - left, segment.lead + right


def _select_text_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select binary ``text`` and a non-null ``text_id``, whose hash distinguishes texts with the same ``doc_id``."""
    texts = select_texts(docs, id_col, text_col)
    return texts.selectExpr(
        "struct(doc_id, xxhash64(text) AS hash) AS text_id", "binary(text) AS text"
    )


def _collect_spans(ranges: DataFrame) -> DataFrame:
    return aggregate(
        _merge_ranges(ranges, ["text_id"]),
        ["text_id"],
        spans="sort_array(collect_list(struct(start, end)))",
    )


def _with_spans(texts: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    joined = texts.join(spans.withColumnRenamed("spans", output_col), "text_id", "left")
    return joined.selectExpr(
        *texts.columns, f"coalesce({output_col}, array()) AS {output_col}"
    )


def _merge_ranges(ranges: DataFrame, keys: list[str], **aggregations: str) -> DataFrame:
    """Merge adjacent or overlapping ranges (``start``, ``end``) per key. Each key must belong to a single text."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged = ranges.selectExpr(
        "*", f"IF(start <= max(end) OVER ({window_prefix} 1 PRECEDING), 0, 1) AS opens"
    )
    runs = flagged.selectExpr(
        "*", f"sum(opens) OVER ({window_prefix} CURRENT ROW) AS run"
    )
    return aggregate(
        runs, [*keys, "run"], **aggregations, start="min(start)", end="max(end)"
    )
