"""Ready-made runs of the corpus operators over a folder with ``documents.parquet`` and ``pages.parquet``.

Each takes ``(spark, folder)``, reads its whole table and returns one row per row of it. Where an operator's real output
is as large as the corpus, the run reports sizes and digests of it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from emenda.llm.bpe import encode_documents, resolve_tokenizer_path
from emenda.llm.exact_dedup import find_exact_duplicates
from emenda.llm.html_extraction import extract_main_text
from emenda.llm.language import (
    extract_declared_language,
    identify_languages,
    train_language_model,
)
from emenda.llm.licenses import sample_paragraphs, scan_licenses, train_license_model
from emenda.llm.mixing import mix_sources, cyclic_weights
from emenda.llm.quality import BASE_RULES, apply_quality_rules
from emenda.llm.repeats import remove_repeats
from emenda.llm.simhash import find_near_duplicates
from emenda.llm.token_counts import count_tokens

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PASSAGE_WORDS = 51
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def identify_document_languages(docs: DataFrame) -> DataFrame:
    """Identify languages, using ``source`` as the host and reading the declared language from markup in the text.

    The ``lang`` column is only used to train the text model.
    """
    signals = docs.select(
        "doc_id",
        "text",
        "source",
        extract_declared_language(col("text")).alias("declared"),
    )
    return identify_languages(
        signals,
        train_language_model(docs),
        address_col="source",
        declared_col="declared",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language and whether the prediction is confident enough to keep the document."""
    return identify_document_languages(read_documents(spark, folder))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language from its main text, markup and URL. The text model is trained on the documents."""
    pages = read_pages(spark, folder)
    declared = pages.select(
        "page_id", extract_declared_language(col("html")).alias("declared")
    ).distinct()
    signals = extract_main_text(pages).join(declared, "page_id", "left")
    model = train_language_model(read_documents(spark, folder))
    predictions = identify_languages(
        signals, model, address_col="url", declared_col="declared", id_col="page_id"
    )
    return predictions.withColumnRenamed("doc_id", "page_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2, 1."""
    return mix_sources(read_documents(spark, folder), cyclic_weights(SOURCE_WEIGHTS))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_pages(spark, folder)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(char_length(text)) AS n_chars",
        "partner_id",
        "n_shared_lines",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing all 400-byte substrings that occur more than once.

    The last two columns report passages of over 50 words shared with other documents, whether or not they are removed.
    """
    return remove_repeats(
        read_documents(spark, folder), shared_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(shared, 0L, (total, span) -> total + span.end - span.start) AS n_shared_words",
        "size(shared) > 0 AS shares_passage",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and of their decoded bytes."""
    return encode_documents(
        read_documents(spark, folder), resolve_tokenizer_path(RANK_FILE), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and whether it exceeds a 512-token context window."""
    counts = count_tokens(
        read_documents(spark, folder), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    docs = read_documents(spark, folder)
    return scan_licenses(docs, train_license_model(sample_paragraphs(docs)))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic measures, whether it fails a base rule, and whether it passes all rules."""
    measure_cols = {name: name for name in REPORTED_MEASURES}
    base_failed = " OR ".join(
        rule.rejects.format_map(measure_cols) for rule in BASE_RULES
    )
    evaluated = apply_quality_rules(
        read_documents(spark, folder), report=REPORTED_MEASURES
    )
    return evaluated.selectExpr(
        "doc_id", *REPORTED_MEASURES, f"{base_failed} AS base_failed", "kept"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(read_documents(spark, folder))


QUERIES = (
    document_languages,
    page_languages,
    source_mix,
    page_texts,
    repeated_passages,
    token_digests,
    token_counts,
    document_licenses,
    near_copies,
    quality_verdicts,
    exact_copies,
)
