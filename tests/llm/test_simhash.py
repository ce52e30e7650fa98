import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from emenda.llm import queries
from emenda.llm.simhash import (
    cluster_fingerprints,
    covering_masks,
    find_near_duplicates,
)
from tests.llm.support import (
    sort_rows,
    make_dataframe,
    make_edge_case_rows,
    read_table_rows,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def brute_force_components(fingerprints):
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4 and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_every_difference_within_hamming_radius(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = np.array(covering_masks(radius)).view(np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize("block_size", [2048, 8, 1])
def test_chained_and_dense_clusters_match_brute_force(spark, block_size):
    rng = random.Random(block_size)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64)]
    for _ in range(100):
        values.append(flip_random_bits(values[-1], rng.choice([4] * 9 + [5])))
    values += [flip_random_bits(values[0], rng.randint(0, 6)) for _ in range(300)]
    fingerprints = dict(zip(rng.sample(range(1000), len(values)), values))
    rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    result = cluster_fingerprints(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"),
        block_size=block_size,
    )
    assert {
        row.doc_id: row.component_id for row in result.collect()
    } == brute_force_components(fingerprints)


def test_find_near_duplicates_handles_edge_cases(spark):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in make_edge_case_rows()]
    component_ids = brute_force_components(
        {doc_id: value for doc_id, value in rows if doc_id is not None}
    )
    result = find_near_duplicates(
        make_dataframe(spark, make_edge_case_rows())
    ).collect()
    expected = [
        (doc_id, value, component_ids.get(doc_id), component_ids.get(doc_id) == doc_id)
        for doc_id, value in rows
    ]
    assert sort_rows(
        (doc_id, value % 2**64, *rest) for doc_id, value, *rest in result
    ) == sort_rows(expected)


def test_near_copies_query_matches_brute_force_on_sample(spark, corpus):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(fingerprints).items()
    ]
    assert sort_rows(queries.near_copies(spark, corpus).drop("kept")) == sort_rows(
        expected
    )
