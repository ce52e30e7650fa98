from collections import defaultdict
from hashlib import sha256

import pytest

from emenda.llm import exact_dedup, queries, queries_sql
from emenda.llm.exact_dedup import (
    BucketDirectory,
    StoredIndex,
    extend_index,
    find_exact_duplicates,
)
from emenda.sources.folders import Folder
from tests.llm.support import (
    sort_rows,
    run_duckdb_query,
    make_dataframe,
    make_edge_case_rows,
)


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                sha256(text.encode()).hexdigest(),
            )
            for doc_id in ids
        )


@pytest.mark.parametrize("key_bits", [63, 2])
def test_groups_by_exact_bytes_despite_hash_collisions(spark, monkeypatch, key_bits):
    monkeypatch.setattr(exact_dedup, "HOT_COPIES", 40)
    rows = make_edge_case_rows() + [
        (100 + i, "hot" if i % 3 == 0 else f"text {i % 50}") for i in range(200)
    ]
    actual = find_exact_duplicates(
        make_dataframe(spark, rows), bucket_bytes=500, key_bits=key_bits
    )
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))


def test_splits_only_buckets_over_capacity():
    directory = BucketDirectory.grown([9, 9, 1, 1, 1, 1, 1, 1], capacity=10)
    assert (directory.depth, directory.local_depths) == (3, (3, 3, 2, 2, 1, 1, 1, 1))
    assert directory.buckets() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert BucketDirectory.grown([1, 1, 1, 1], capacity=10).buckets() == [0]


def test_preserves_existing_bucket_splits():
    directory = BucketDirectory.grown(
        [0, 0, 0, 0, 6, 0, 6, 0], capacity=10, earlier=BucketDirectory((2, 2, 1, 1))
    )
    assert directory.local_depths == (2, 2, 2, 2)


@pytest.mark.parametrize("key_bits", [63, 2])
def test_deduplicates_each_batch_against_all_ingested_rows(
    spark, tmp_path, monkeypatch, key_bits
):
    monkeypatch.setattr(exact_dedup, "HOT_COPIES", 20)
    first = [(200 + i, f"text {i % 10}") for i in range(15)] + [(199, "")]
    second = make_edge_case_rows() + [
        (100 + i, "hot" if i % 3 == 0 else f"text {i % 25}") for i in range(90)
    ]
    last = [(300, "hot"), (301, "text 1"), (302, "new"), (70, None)]
    seen, previous_dir = [], None
    for batch_id, rows in enumerate([first, [], second, last]):
        index_dir, previous_keep_ids = str(tmp_path / str(batch_id)), {
            row[-1]: row[1] for row in brute_force_dedup(seen)
        }
        actual = extend_index(
            make_dataframe(spark, rows),
            index_dir,
            previous_dir,
            bucket_bytes=500,
            key_bits=key_bits,
        )
        seen, previous_dir = seen + rows, index_dir
        assert sort_rows(actual) == sort_rows(
            (*row, previous_keep_ids.get(row[-1]))
            for row in brute_force_dedup(seen)
            if row[0] in dict(rows)
        )
    bucket_paths = set(StoredIndex.read(spark, previous_dir).folders) - {None}
    indexed = spark.read.parquet(*bucket_paths, recursiveFileLookup=True).select("text")
    assert sort_rows(indexed) == sort_rows({(text or "",) for _, text in seen})


def test_batch_rewrites_only_affected_buckets_and_doubles_directory_on_overflow(
    spark, tmp_path
):
    def ingest_batch(name, ids, previous=None):
        df = make_dataframe(spark, [(i, f"text {i}") for i in ids])
        extend_index(
            df,
            str(tmp_path / name),
            previous and str(tmp_path / previous),
            bucket_bytes=1000,
        )
        return StoredIndex.read(spark, str(tmp_path / name))

    first = ingest_batch("a", range(100))
    second = ingest_batch("b", [7], "a")
    third = ingest_batch("c", range(100, 500), "b")
    assert (
        len(set(first.folders)) >= 4
        and len(set(first.folders) - set(second.folders)) == 1
    )
    assert third.directory.depth > second.directory.depth


def test_failed_batch_can_be_retried_but_existing_index_is_not_overwritten(
    spark, tmp_path
):
    docs = make_dataframe(spark, [(1, "a"), (2, "a")])
    index_dir = str(tmp_path / "index")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *_: 1 / 0)
        extend_index(docs, index_dir)
    assert sort_rows(
        extend_index(docs, index_dir).select("doc_id", "keep_id", "group_size")
    ) == [(1, 2, 2), (2, 2, 2)]
    with pytest.raises(FileExistsError):
        extend_index(docs, index_dir)


def test_query_matches_reference_sql(spark, corpus):
    assert sort_rows(queries.exact_copies(spark, corpus)) == run_duckdb_query(
        queries_sql.EXACT_DUPLICATES, corpus
    )
