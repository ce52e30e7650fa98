"""Exact deduplication using an extendible hash index on shared storage, built from DataFrame operations only.

Each text is keyed by its hash. A directory maps key prefixes to buckets, and doubles whenever an overflowing bucket's
local depth equals the global depth. Each task owns a range of buckets, compares the texts under each key byte by byte,
and writes one index entry per distinct text; hash collisions are resolved by chaining. Texts are never treated as equal
based on a hash alone.

:func:`find_exact_duplicates` builds a temporary index for a single corpus. :func:`extend_index` persists the index, one
folder per bucket, so that a later batch reads, splits and rewrites only the buckets that its keys map to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, posexplode, split

from emenda.llm.corpus import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    get_shuffle_partitions,
    select_texts,
)
from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.staging import stage, stage_with_metrics
from emenda.sources.folders import Folder

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots. Beyond that, buckets grow and tasks spill.
MAX_DEPTH = 18

# Texts with more duplicates than this are pre-aggregated before the shuffle to limit skew.
HOT_COPIES = 1000

_INDEX_FILE = "index.json"
_STORED_ENTRY = "key long, text string, bytes long, keep_id long, group_size long, earlier_id long, is_chained boolean"
_ENTRY_BYTES = "octet_length(text) + 32L AS bytes"


@dataclass(frozen=True)
class BucketDirectory:
    """An extendible hash directory that stores the bucket's local depth for each ``depth``-bit key prefix."""

    local_depths: tuple[int, ...] = (0,)

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @classmethod
    def grown(
        cls,
        prefix_bytes: list[int],
        capacity: int,
        earlier: BucketDirectory | None = None,
    ) -> BucketDirectory:
        """Build a directory by repeatedly splitting buckets that exceed ``capacity``.

        ``prefix_bytes`` holds the size under each maximum-length prefix. Splits in ``earlier`` are preserved.
        """
        offsets, local_depths, depth = [0, *accumulate(prefix_bytes)], [0], 0
        old_depths = (earlier or cls()).local_depths
        while (width := len(prefix_bytes) >> depth) > 1:
            splits = [
                offsets[start + width] - offsets[start] > capacity
                or old_depths[start * len(old_depths) // len(prefix_bytes)] > depth
                for start in range(0, len(prefix_bytes), width)
            ]
            if not any(splits):
                break
            local_depths = [
                bits + is_split
                for bits, is_split in zip(local_depths, splits)
                for _ in range(2)
            ]
            depth += 1
        return cls(tuple(local_depths))

    def buckets(self) -> list[int]:
        """Return the bucket id of each slot. Buckets are numbered in key order."""
        is_bucket_start = [
            slot % (1 << (self.depth - bits)) == 0
            for slot, bits in enumerate(self.local_depths)
        ]
        return [count - 1 for count in accumulate(is_bucket_start)]


@dataclass(frozen=True)
class StoredIndex:
    """Metadata of a persisted index: its directory and each slot's bucket folder (``None`` for an empty bucket)."""

    key_bits: int
    directory: BucketDirectory = BucketDirectory()
    folders: tuple[str | None, ...] = (None,)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> StoredIndex:
        metadata = json.loads(Folder(spark, folder).read_text(_INDEX_FILE))
        return cls(
            metadata["key_bits"],
            BucketDirectory(tuple(metadata["directory"]["local_depths"])),
            tuple(metadata["folders"]),
        )

    def folders_of(self, keys: DataFrame) -> set[str]:
        """Return the folders of the existing buckets that ``keys`` map to."""
        slots = keys.selectExpr(
            f"shiftright(key, {self.key_bits - self.directory.depth})"
        ).distinct()
        return {self.folders[slot] for (slot,) in slots.collect()} - {None}

    def replaced(
        self, old: Collection[str], directory: BucketDirectory, new: dict[int, str]
    ) -> StoredIndex:
        """Return a copy with the expanded ``directory``, replacing ``old`` folders with ``new`` (keyed by bucket)."""
        retained = [None if folder in old else folder for folder in self.folders]
        doublings = directory.depth - self.directory.depth
        folders = (
            new.get(bucket, retained[slot >> doublings])
            for slot, bucket in enumerate(directory.buckets())
        )
        return StoredIndex(self.key_bits, directory, tuple(folders))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 2 << 20,
    key_bits: int = 63,
) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Among rows with identical text, the one with the largest id is kept. Null and empty texts form one group. Repeated
    rows each count towards ``group_size`` and get the same result, and null ids rank last. ``bucket_bytes`` is the
    bucket capacity and ``key_bits`` the hash key width; neither affects the results.
    """
    batch = _IndexBatch(select_texts(docs, id_col, text_col), key_bits)
    directory = batch.directory(batch.keys, bucket_bytes, BucketDirectory())
    # Later runs do not reuse this index, so only entries with a hash collision need to store their text.
    index = _build_index(batch.entries, directory, key_bits).withColumn(
        "text", expr("IF(is_chained, text, NULL)")
    )
    index, metrics = stage_with_metrics(
        index.drop("earlier_id"), chained="count_if(is_chained)"
    )
    return batch.verdicts(index, metrics["chained"])


def extend_index(
    docs: DataFrame,
    folder: str,
    earlier: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 128 << 20,
    key_bits: int = 63,
) -> DataFrame:
    """Merge ``docs`` with the index in ``earlier`` and write the resulting index to the new ``folder``.

    For each row of ``docs``, return the result of :func:`find_exact_duplicates` over all batches so far, plus
    ``earlier_id``: the id kept for its text before this batch, if any. A row that is ingested again is counted
    again. ``key_bits`` is fixed when the index is first created.

    The earlier index is not modified, and the new one still references its unchanged buckets, so keep both. The
    directory is written last, so a run that fails before then is safe to retry.
    """
    spark = docs.sparkSession
    index_dir = Folder(docs.sparkSession, folder).qualified()
    if (index_dir / _INDEX_FILE).exists():
        raise FileExistsError(f"{folder} already holds an index")
    base_index = StoredIndex.read(spark, earlier) if earlier else StoredIndex(key_bits)
    batch = _IndexBatch(select_texts(docs, id_col, text_col), base_index.key_bits)
    entries, key_sizes = batch.entries, batch.keys
    if affected_folders := base_index.folders_of(batch.keys):
        existing_entries = _read_buckets(spark, affected_folders).withColumn(
            "earlier_id", col("keep_id")
        )
        entries, key_sizes = (
            df.unionByName(existing_entries.select(df.columns))
            for df in (entries, key_sizes)
        )
    directory = batch.directory(key_sizes, bucket_bytes, base_index.directory)

    buckets_dir = index_dir / f"buckets-{uuid.uuid4().hex}"
    metrics = buckets_dir.write(
        _build_index(entries, directory, base_index.key_bits).selectExpr(
            "*", _ENTRY_BYTES
        ),
        {"buckets": "collect_set(bucket)", "chained": "count_if(is_chained)"},
        partition_by=["bucket"],
    )
    new_folders = {
        bucket: (buckets_dir / f"bucket={bucket}").path for bucket in metrics["buckets"]
    }
    if not index_dir.create_text(
        _INDEX_FILE,
        json.dumps(
            asdict(base_index.replaced(affected_folders, directory, new_folders))
        ),
    ):
        raise FileExistsError(f"another run has stored an index in {folder}")
    return batch.verdicts(
        _read_buckets(spark, [buckets_dir.path]), metrics["chained"], "earlier_id"
    )


class _IndexBatch:
    """A batch of texts to index. ``entries`` holds their index entries and ``keys`` the size in bytes per key."""

    def __init__(self, texts: DataFrame, key_bits: int):
        self._key_bits = key_bits
        self._texts = texts.selectExpr(
            "*", f"shiftrightunsigned(xxhash64(text), {64 - key_bits}) AS key"
        )
        probes, self._totals = stage_with_metrics(
            self._texts.selectExpr(
                "doc_id", "key", _ENTRY_BYTES, "unhex(sha2(text, 256)) AS digest"
            ),
            rows="count(*)",
            bytes="coalesce(sum(bytes), 0)",
        )
        # The second term keeps the number of hot keys within the broadcast limit.
        is_hot = (
            f"count(*) > {max(HOT_COPIES, self._totals['rows'] // MAX_BROADCAST_ROWS)}"
        )
        keys, metrics = stage_with_metrics(
            aggregate(
                probes,
                ["key"],
                is_hot=is_hot,
                bytes=f"IF({is_hot}, max(bytes), sum(bytes))",
            ),
            hot="count_if(is_hot)",
        )
        entries = self._texts.selectExpr(
            "key",
            "text",
            "doc_id AS keep_id",
            "1L AS group_size",
            "bigint(NULL) AS earlier_id",
        )
        if metrics["hot"]:
            hot_keys = broadcast(keys.filter("is_hot").select("key"))
            merged = _merge_duplicate_entries(
                entries.join(hot_keys, "key", "left_semi"), ["key"]
            )
            entries = entries.join(hot_keys, "key", "left_anti").unionByName(merged)
        self.keys = keys.select("key", "bytes")
        self.entries = entries
        self._probes = probes.drop("bytes")

    def directory(
        self, key_sizes: DataFrame, bucket_bytes: int, earlier: BucketDirectory
    ) -> BucketDirectory:
        """Build the directory from prefixes three bits longer than uniform keys would need, to allow for skew."""
        uniform_depth = max(
            earlier.depth, (self._totals["bytes"] // bucket_bytes).bit_length()
        )
        depth = min(MAX_DEPTH, self._key_bits, uniform_depth + 3)
        prefixes = key_sizes.selectExpr(
            f"shiftright(key, {self._key_bits - depth}) AS prefix", "bytes"
        )
        prefix_bytes = dict(
            aggregate(prefixes, ["prefix"], bytes="sum(bytes)").collect()
        )
        return BucketDirectory.grown(
            [prefix_bytes.get(prefix, 0) for prefix in range(1 << depth)],
            bucket_bytes,
            earlier,
        )

    def verdicts(self, index: DataFrame, chained: int, *extra_cols: str) -> DataFrame:
        """Join each row to its entry. Indexing already compared the texts, so only colliding keys also join on text."""
        columns = ["doc_id", "keep_id", "group_size"]
        matches = join_lookup(
            self._probes, index.filter("NOT is_chained"), ["key"], "inner"
        ).select(*columns, *extra_cols, "digest")
        if chained:
            chains = index.filter("is_chained")
            colliding = self._texts.join(
                broadcast_if_small(chains.select("key"), chained), "key", "left_semi"
            )
            text_matches = join_lookup(colliding, chains, ["key", "text"], "inner")
            matches = matches.unionByName(
                text_matches.selectExpr(
                    *columns, *extra_cols, "unhex(sha2(text, 256)) AS digest"
                )
            )
        return matches.selectExpr(
            *columns,
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
            *extra_cols,
        )


def _read_buckets(spark: SparkSession, folders: Collection[str]) -> DataFrame:
    return spark.read.schema(_STORED_ENTRY).parquet(*folders, recursiveFileLookup=True)


def _merge_duplicate_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    return aggregate(
        entries,
        [*keys, "text"],
        keep_id="max(keep_id)",
        group_size="sum(group_size)",
        earlier_id="max(earlier_id)",
    )


def _build_index(
    entries: DataFrame, directory: BucketDirectory, key_bits: int
) -> DataFrame:
    """Return one entry per distinct text, in key order, with one partition per bucket range."""
    spark = entries.sparkSession
    buckets = directory.buckets()
    n_buckets = buckets[-1] + 1
    n_partitions = min(n_buckets, get_shuffle_partitions(spark))
    bucket_array = split(lit(" ".join(map(str, buckets))), " ").cast("array<bigint>")
    slots = stage(
        spark.range(1, numPartitions=1).select(
            posexplode(bucket_array).alias("slot", "bucket")
        )
    )
    partitioned = (
        entries.selectExpr(
            "*", f"int(shiftright(key, {key_bits - directory.depth})) AS slot"
        )
        .join(broadcast(slots), "slot")
        .selectExpr(
            *entries.columns,
            "bucket",
            f"int(bucket * {n_partitions} DIV {n_buckets}) AS owner",
        )
        .repartitionById(n_partitions, "owner")
    )
    is_chained = "count(*) OVER (PARTITION BY owner, bucket, key) > 1 AS is_chained"
    return (
        _merge_duplicate_entries(partitioned, ["owner", "bucket", "key"])
        .selectExpr("*", is_chained)
        .drop("owner")
    )
