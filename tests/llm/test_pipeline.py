import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

import corpus_pipeline
from emenda.llm import queries
from emenda.llm.corpus import replicate_documents
from emenda.plans.staging import stage
from tests.llm.support import (
    sort_rows,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

COLUMNS = {
    queries.document_languages: "doc_id bigint, language string, confidence double, text_language string, kept boolean",
    queries.page_languages: "page_id bigint, language string, confidence double, text_language string, kept boolean",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string, "
    "rate double, copies int",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint, partner_id bigint, "
    "n_shared_lines int",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
    "n_shared_words bigint, shares_passage boolean",
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.document_licenses: "doc_id bigint, license string, licenses array<string>, "
    "findings array<struct<paragraph:int,family:string,probability:double,similarity:double,confirmed:boolean>>",
    queries.near_copies: "doc_id bigint, fingerprint string, component_id bigint, kept boolean",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    corpus_pipeline.run: "doc_id bigint, token_ids array<int>, n_tokens bigint, decoded_sha256 string",
}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    make_dataframe(spark, [], SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    make_dataframe(spark, [], "page_id long, url string, html string").write.parquet(
        f"{corpus_dir}/pages.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [*queries.QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_empty_result_with_expected_schema(
    spark, vocabularies, empty_folder, query
):
    result = query(spark, empty_folder)
    assert (", ".join(map(" ".join, result.dtypes)), result.collect()) == (
        COLUMNS[query],
        [],
    )


def test_each_stage_processes_previous_stage_output(spark, vocabularies):
    rng = random.Random(1)
    original = generate_text(rng, 3000)
    injected_rows = [
        (60, original),
        (61, original.upper()),
        (62, original + " ta"),
        (63, "12 34 56"),
    ]
    clean_rows = [(100 + i, generate_text(rng, 80)) for i in range(20)]
    texts = make_edge_case_rows() + injected_rows + clean_rows
    rows = [
        (i, text, "ta" if (i or 0) >= 5 else None, [None, "a"][(i or 0) % 2], None)
        for i, text in texts
    ]
    docs = make_dataframe(spark, rows, SCHEMA)
    results = []
    for _, transform in corpus_pipeline.STAGES:
        results.append(
            stage(transform(spark, results[-1] if results else docs, "unused"))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    language_filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in result.collect()) for result in results[:-1]
    )
    assert not {-2, -1, 0, 63} & language_filtered.keys() and language_filtered[50] == 2
    assert (language_filtered - exact_deduped, exact_deduped - near_deduped) == (
        {5: 1, 50: 1},
        {61: 1, 62: 1},
    )
    assert {None, *dict(clean_rows)} <= near_deduped.keys()
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 3
    digests = [
        (row.doc_id, sha256(row.text.encode()).hexdigest())
        for row in results[-2].collect()
    ]
    assert sort_rows(results[-1].select("doc_id", "decoded_sha256")) == sort_rows(
        digests
    )


def test_replicates_documents_according_to_plan(spark):
    docs = make_dataframe(spark, [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")])
    plan = spark.createDataFrame(
        [(1, 0), (2, 3), (3, 1), (3, 2), (None, 0)], "doc_id long, copies int"
    )
    assert Counter(row.text for row in replicate_documents(docs, plan).collect()) == {
        "b": 3,
        "c": 3,
        "d": 1,
    }


def test_distributes_replication_of_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("emenda.llm.corpus.COPIES_AT_ONCE", 100)
    docs = make_dataframe(spark, [(1, "a"), (2, "b"), *1001 * [(3, "c")]])
    plan = spark.createDataFrame(
        [(1, 100), (2, 101), *1001 * [(3, 3)]], "doc_id long, copies int"
    )
    replicated_rows = (
        replicate_documents(docs, plan)
        .select("text", spark_partition_id().alias("task"))
        .collect()
    )
    assert Counter(row.text for row in replicated_rows) == {
        "a": 100,
        "b": 101,
        "c": 3003,
    }
    assert (
        max(Counter(row.task for row in replicated_rows).values())
        < len(replicated_rows) / 3
    )
