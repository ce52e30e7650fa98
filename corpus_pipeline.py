"""Prepare training tokens from raw documents: language filtering, deduplication, source mixing and BPE encoding.

Run it as ``python corpus_pipeline.py FOLDER OUTPUT``, where ``FOLDER`` contains ``documents.parquet``.

Each stage takes ``(spark, docs, sf_dir)`` and computes its result from ``docs`` alone. All but the last return complete
rows of ``docs``. See :mod:`emenda.llm` for how nulls, empty tables and duplicate rows are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from emenda.llm.bpe import encode_documents, resolve_tokenizer_path
from emenda.llm.corpus import filter_documents, replicate_documents
from emenda.llm.exact_dedup import find_exact_duplicates
from emenda.llm.mixing import mix_sources, cyclic_weights
from emenda.llm.queries import (
    RANK_FILE,
    SOURCE_WEIGHTS,
    identify_document_languages,
    read_documents,
)
from emenda.llm.simhash import find_near_duplicates
from emenda.plans.staging import new_scratch_folder, staging_scope
from emenda.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that contain letters and are confidently identified as a language in the ``lang`` column."""
    return filter_documents(docs, identify_document_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return filter_documents(docs, find_exact_duplicates(docs), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words=4, max_distance=4), once=True
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled rows keep their id, and null counts as a source."""
    return replicate_documents(docs, mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and the SHA-256 of the decoded text. Null text has no tokens."""
    return encode_documents(
        docs, resolve_tokenizer_path(RANK_FILE), decode=True
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is written to the shared checkpoint folder and read back, and its intermediate data is deleted.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        folder = new_scratch_folder(spark)
        with staging_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(folder.path)
        docs = spark.read.parquet(folder.path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder")
    parser.add_argument("output", help="a new folder for the token ids")
    given = parser.parse_args()
    run(build_session(), given.folder).write.parquet(given.output)
