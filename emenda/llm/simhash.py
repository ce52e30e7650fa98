"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Covering LSH (Pagh, "Locality-sensitive hashing without false negatives", 2016) assigns every bit position a non-zero
vector of ``radius + 1`` bits. Each hash table also has such a vector, and masks out the positions whose vectors are
orthogonal to it. Any ``radius`` vectors have a common orthogonal vector, so two fingerprints within the radius collide
in at least one table: there are no false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode_outer, lit, struct, when
from xxhash import xxh64_intdigest

from emenda.llm.batches import map_texts, split_by_size
from emenda.llm.corpus import broadcast_if_small, select_texts
from emenda.plans.components import remap_values, smallest_connected
from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.staging import stage, stage_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Buckets with more fingerprints than this are split into blocks, and each pair of blocks is compared independently.
BLOCK_SIZE = 2048

_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")
_MEMBERS_PER_BATCH = 1 << 17


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters are lowercased. A text
    with fewer than ``shingle_words`` words is a single shingle, and one without words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def covering_masks(radius: int, allowed_bits: int = -1) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` signed masks over ``allowed_bits``.

    For any set of ``radius`` bits, at least one mask has all of them cleared.
    """
    vectors = range(1, 2 ** (radius + 1))
    positions = list(
        zip((bit for bit in range(64) if allowed_bits >> bit & 1), cycle(vectors))
    )
    masks = [
        sum((vector & table).bit_count() % 2 << bit for bit, vector in positions)
        for table in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` per row; see :func:`cluster_fingerprints`.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Only fingerprints are shuffled.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [simhash(text, shingle_words) for text in batch["text"].to_pylist()],
        ]

    texts = select_texts(docs, id_col, text_col).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    fingerprints = map_texts(
        texts, compute_fingerprints, "doc_id long, fingerprint long"
    )
    return cluster_fingerprints(fingerprints, max_distance, block_size)


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster (``doc_id``, ``fingerprint``) rows, adding ``component_id`` and a ``kept`` flag for the representative.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each component is labeled with
    its smallest id. Fingerprints are deduplicated before the search. Duplicate rows get the same result. Rows with a
    null id are assigned their fingerprint's component if it has one, and add no edges.
    """
    df = stage(df)
    vertices = stage(
        aggregate(df.filter("doc_id IS NOT NULL"), ["fingerprint"], node="min(doc_id)")
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for start, end in split_by_size(sizes, _MEMBERS_PER_BATCH):
                fingerprints, nodes = (
                    field.to_numpy()
                    for field in batch["members"][start:end].flatten().flatten()
                )
                yield pa.record_batch(
                    _find_spanning_edges(
                        fingerprints, nodes, sizes[start:end], max_distance
                    ),
                    ["a", "b"],
                )

    edges = _build_candidate_cells(vertices, max_distance, block_size).mapInArrow(
        find_edges, "a long, b long"
    )
    components = remap_values(
        vertices, "node", smallest_connected(edges)
    ).withColumnRenamed("node", "component_id")
    return join_lookup(df, components, ["fingerprint"]).selectExpr(
        "*", "doc_id <=> component_id AS kept"
    )


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles in batches, one per roughly 64 KB of text."""
    words, is_short = [], True
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = words[max(0, len(words) - length + 1) :] + chunk[0].lower().split()
        if len(words) >= length:
            is_short = False
            yield map(b" ".join, zip(*[words[offset:] for offset in range(length)]))
    if words and is_short:
        yield [b" ".join(words)]


def _build_candidate_cells(
    vertices: DataFrame, radius: int, block_size: int
) -> DataFrame:
    """Group fingerprints into cells so that every pair within the radius shares at least one cell.

    Each cell lists at most about two blocks of ``members``. Pairing the blocks of a bucket replicates each member once
    per block. If applying covering LSH to the bucket's remaining bits causes less replication, that is done first. It
    leaves about 16 bits unconstrained, which bounds both bucket size and replication.
    """
    masks = covering_masks(radius)
    bucket_exprs = [
        f"xxhash64({table}, fingerprint & {mask}L)" for table, mask in enumerate(masks)
    ]
    entries = vertices.selectExpr(
        "*", f"posexplode(array({', '.join(bucket_exprs)})) AS (mask_no, cell)"
    )
    entries, max_blocks = _with_block_counts(entries, block_size)
    if max_blocks > len(masks):
        secondary_masks = lit([covering_masks(radius, ~mask) for mask in masks]).cast(
            "array<array<bigint>>"
        )[col("mask_no")]
        rebucketed = entries.withColumn(
            "mask", explode_outer(when(col("blocks") > len(masks), secondary_masks))
        )
        rebucketed = rebucketed.selectExpr(
            *vertices.columns, "xxhash64(cell, mask, fingerprint & mask) AS cell"
        )
        entries, max_blocks = _with_block_counts(rebucketed, block_size)
    if max_blocks > 1:
        entries = (
            entries.selectExpr(
                "*", "int(pmod(xxhash64(fingerprint), coalesce(blocks, 1))) AS own"
            )
            .selectExpr("*", "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other")
            .selectExpr(
                *vertices.columns,
                "xxhash64(cell, least(own, other), greatest(own, other)) AS cell",
            )
        )
    # Repartition first to avoid map-side aggregation, since members of a cell rarely share an input partition.
    cells = (
        entries.repartition("cell")
        .groupBy("cell")
        .agg(collect_list(struct(*vertices.columns)).alias("members"))
    )
    return cells.select("members").filter("size(members) > 1")


def _with_block_counts(entries: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Add a ``blocks`` count for cells larger than ``block_size``, if any. Also return the maximum block count."""
    block_counts = aggregate(
        entries, ["cell"], blocks=f"int(ceil(count(*) / {block_size}))"
    )
    oversized, metrics = stage_with_metrics(
        block_counts.filter("blocks > 1"),
        cells="count(*)",
        most="coalesce(max(blocks), 1)",
    )
    if metrics["cells"]:
        entries = join_lookup(
            entries, broadcast_if_small(oversized, metrics["cells"]), ["cell"]
        )
    return entries, metrics["most"]


def _find_spanning_edges(
    fingerprints: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Compare fingerprints within each cell and return edges from each node to the smallest node in its component.

    Cells are consecutive slices of the given ``sizes``. There is at most one edge per node, however many pairs match.
    """
    fingerprints, (node_ids, node_indices) = fingerprints.view(np.uint64), np.unique(
        nodes, return_inverse=True
    )
    roots = np.arange(len(node_ids))
    cell_ends = np.repeat(np.cumsum(sizes), sizes)
    left = np.arange(len(nodes))
    for offset in range(1, sizes.max()):
        left = left[left + offset < cell_ends[left]]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset]) <= radius
        ]
        roots = _union_sets(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    is_non_root = roots != np.arange(len(node_ids))
    return [node_ids[is_non_root], node_ids[roots[is_non_root]]]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge sets with vectorized union-find. On input and output, ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
