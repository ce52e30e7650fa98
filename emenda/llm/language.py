"""Bayesian language identification from a document's text and source metadata. The posterior is proportional to:

    P(text | language) * P(declared language | language) * P(language | host)

The text likelihood comes from a byte trigram model. The other factors are estimated from the corpus itself by grouped
aggregation, using each document's text-only probabilities as a soft vote. Priors are smoothed hierarchically: host
towards domain, domain towards domain suffix, and suffix towards the whole corpus. Hosts with little data therefore back
off to their suffix, and the prior dominates for short texts while the likelihood dominates for long ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)

from emenda.llm.addresses import extract_domain, extract_host, extract_domain_suffix
from emenda.llm.batches import get_bytes_and_offsets, map_texts
from emenda.llm.corpus import bind_once, quoted_col, select_texts
from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.staging import stage, stage_with_metrics

# Label for a text that has no letters, or that fits a uniform trigram distribution better than any known language.
UNKNOWN = "und"

# The model has one weight per language and hashed trigram. These two limits cap its broadcast size at 64 MB.
MAX_LANGUAGES = 255
TRIGRAM_BITS = 16

_NUM_TRIGRAM_BUCKETS = 1 << TRIGRAM_BITS
_UNSEEN_SHARE = 0.01
_WINDOW_BYTES = 1 << 17
_SPACE_BYTE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each hashed trigram in each of ``languages``, the last of which is :data:`UNKNOWN`."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log likelihood per language, and whether it contains letters."""
        scores = np.zeros((len(texts), len(self.languages)))
        for row_indices, trigrams in _hash_trigrams(texts):
            starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
            for language, weights in enumerate(self.log_probabilities):
                scores[row_indices[starts], language] += np.add.reduceat(
                    weights.take(trigrams), starts, dtype=np.float64
                )
        # Each byte appears in three trigrams but should count only once.
        return scores / 3, scores[:, -1] < 0


def extract_declared_language(markup: Column) -> Column:
    """Return the primary language tag from a page's ``<html lang>`` or content-language ``<meta>``, or null."""
    tag = r"""\s*=\s*["']?\s*([a-z]{2,3})\b"""
    patterns = (
        rf"(?i)<html\s[^<>]*?\blang{tag}",
        rf"(?i)<meta\s(?=[^<>]*content-language)[^<>]*?\bcontent{tag}",
    )
    return lower(
        coalesce(
            *[
                nullif(regexp_extract(markup, pattern, 1), lit(""))
                for pattern in patterns
            ]
        )
    )


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    rows_per_language: int = 10_000,
) -> LanguageModel:
    """Train a trigram model on about ``rows_per_language`` labelled texts per language, sampled by text hash.

    Rows whose label is null, empty or :data:`UNKNOWN` are ignored. Without labels, the model has no known languages.
    """
    labelled = docs.select(
        quoted_col(label_col).cast("string").alias("label"),
        quoted_col(text_col).cast("string").alias("text"),
    )
    labelled = labelled.filter(~col("label").isin("", UNKNOWN))
    label_counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")

    def count_trigrams(batch: pa.RecordBatch) -> list:
        languages = batch["language"].to_numpy()
        counts = np.zeros(len(label_counts) * _NUM_TRIGRAM_BUCKETS, np.int64)
        for row_indices, trigrams in _hash_trigrams(batch["text"]):
            np.add.at(
                counts, languages[row_indices] * _NUM_TRIGRAM_BUCKETS + trigrams, 1
            )
        return [np.flatnonzero(counts), counts[counts > 0]]

    counts = np.zeros((len(label_counts), _NUM_TRIGRAM_BUCKETS))
    if label_counts:
        language = (array_position(lit(list(label_counts)), col("label")) - 1).cast(
            "int"
        )
        is_sampled = (
            pmod(xxhash64("text"), get(lit(list(label_counts.values())), language))
            < rows_per_language
        )
        sample = labelled.filter(col("text").isNotNull() & is_sampled)
        sample = sample.select(
            language.alias("language"), make_valid_utf8("text").alias("text")
        )
        totals = aggregate(
            map_texts(sample, count_trigrams, "cell long, n long"), ["cell"], n="sum(n)"
        ).toArrow()
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _NUM_TRIGRAM_BUCKETS
    probabilities = np.vstack(
        [smoothed, np.full(_NUM_TRIGRAM_BUCKETS, 1 / _NUM_TRIGRAM_BUCKETS)]
    )
    return LanguageModel(
        (*label_counts, UNKNOWN), np.log(probabilities).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    address_col: str | None = None,
    declared_col: str | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 5.0,
    declared_accuracy: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``confidence``, ``text_language`` (text-only prediction) and ``kept`` per row.

    ``address_col`` holds a URL or a host name, and ``declared_col`` a tag, e.g. from :func:`extract_declared_language`.
    Either may be omitted or null. ``smoothing`` is the weight of the parent prior, as a pseudo-count of documents.
    ``declared_accuracy`` is the prior probability that a declared language is correct, which the corpus then updates.

    A document is kept if it is in a known language with at least ``min_confidence``. Documents without letters are
    labelled :data:`UNKNOWN` with confidence 0 and rejected; a model with no known languages rejects only those. Ties go
    to the language that sorts first.
    """
    n_languages = len(model.languages)
    empty_string = lit("")
    texts = select_texts(
        docs,
        id_col,
        text_col,
        host=extract_host(quoted_col(address_col)) if address_col else empty_string,
        declared=(
            coalesce(quoted_col(declared_col), empty_string)
            if declared_col
            else empty_string
        ),
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        scores, has_letters = broadcast_model.value.score(batch["text"])
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes = (
            likelihoods / likelihoods.sum(axis=1, keepdims=True) * has_letters[:, None]
        )
        return [batch["doc_id"], batch["host"], batch["declared"], list(votes)]

    texts = texts.withColumn("text", make_valid_utf8("text"))
    scored = stage(
        map_texts(
            texts,
            score_batch,
            "doc_id long, host string, declared string, vote array<double>",
        )
    )
    df = join_lookup(
        scored,
        _aggregate_language_votes(scored, n_languages),
        ["host", "declared"],
        "inner",
    )
    df = df.withColumn("languages", lit(list(model.languages)))

    def map_languages(expr: str) -> str:
        return f"transform(vote, (own, i) -> {expr})"

    def subtract_votes(parent_col: str, child_col: str) -> str:
        return f"greatest(0D, {parent_col}[i] - {child_col}[i])"

    def normalise(values: str) -> str:
        total = "greatest(1E-300, aggregate(xs, 0D, (a, x) -> a + x))"
        return bind_once(
            "xs", values, bind_once("total", total, "transform(xs, x -> x / total)")
        )

    # Each level excludes its child level's votes to avoid counting a document twice.
    prior = normalise(map_languages(f"{subtract_votes('by_corpus', 'by_suffix')} + 1"))
    for parent_col, child_col in (
        ("by_suffix", "by_domain"),
        ("by_domain", "by_host"),
        ("by_host", "vote"),
    ):
        prior = normalise(
            bind_once(
                "wider",
                prior,
                map_languages(
                    f"{subtract_votes(parent_col, child_col)} + {smoothing}D * wider[i]"
                ),
            )
        )
    is_declared = (
        f"languages[i] = IF(array_contains(languages, declared), declared, '{UNKNOWN}')"
    )
    declared_prior = f"IF({is_declared}, {declared_accuracy}D, {(1 - declared_accuracy) / max(1, n_languages - 1)}D)"
    declared_likelihood = f"""IF(declared = '', 1D, ({subtract_votes("by_declared", "vote")} + {smoothing}D * {declared_prior})
        / ({subtract_votes("by_declaring", "vote")} + {smoothing}D))"""
    posterior = normalise(
        bind_once(
            "prior", prior, map_languages(f"own * {declared_likelihood} * prior[i]")
        )
    )

    def get_top_language(values: str) -> str:
        argmax = f"int(array_position({values}, array_max({values})))"
        return (
            f"IF(array_max({values}) > 0, element_at(languages, {argmax}), '{UNKNOWN}')"
        )

    prediction = f"struct({get_top_language('posterior')} AS language, round(array_max(posterior), 6) AS confidence)"
    df = df.selectExpr(
        "doc_id",
        f"inline(array({bind_once('posterior', posterior, prediction)}))",
        f"{get_top_language('vote')} AS text_language",
    )
    is_known = f"language != '{UNKNOWN}'" if n_languages > 1 else "confidence > 0"
    return df.selectExpr("*", f"{is_known} AND confidence >= {min_confidence}D AS kept")


def _aggregate_language_votes(scored: DataFrame, n_languages: int) -> DataFrame:
    """Return the vote totals at every aggregation level for each (host, declared language) pair."""

    def sum_votes(condition: str = "true") -> str:
        sums = [
            f"coalesce(sum(IF({condition}, vote[{i}], 0D)), 0D)"
            for i in range(n_languages)
        ]
        return f"array({', '.join(sums)})"

    grouped = aggregate(scored, ["host", "declared"], vote=sum_votes())
    grouped = grouped.withColumns(
        {
            "domain": extract_domain(col("host")),
            "suffix": extract_domain_suffix(col("host")),
        }
    )
    grouped, corpus_totals = stage_with_metrics(
        grouped, by_corpus=sum_votes(), by_declaring=sum_votes("declared != ''")
    )
    level_totals = grouped.drop("vote")
    for level in ("host", "domain", "suffix", "declared"):
        level_totals = join_lookup(
            level_totals,
            aggregate(grouped, [level], **{f"by_{level}": sum_votes()}),
            [level],
            "inner",
        )
    return stage(level_totals).withColumns(
        {name: lit(list(votes)) for name, votes in corpus_totals.items()}
    )


def _hash_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of the trigrams centred on each letter byte, one byte window at a time."""
    space = pa.scalar(" ", texts.type)
    empty_string = pa.scalar("", texts.type)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty_string)
    )
    for start in range(0, len(data) - 2, _WINDOW_BYTES):
        window = _LETTERS_ONLY.take(data[start : start + _WINDOW_BYTES + 2])
        is_letter = window[1:-1] != _SPACE_BYTE
        packed = (window[:-2] << 16 | window[1:-1] << 8 | window[2:])[is_letter]
        if len(packed):
            row_indices = np.repeat(
                np.arange(len(texts)),
                np.diff(np.clip(offsets - start - 1, 0, len(is_letter))),
            )
            yield row_indices[is_letter], (
                packed * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)
            ).astype(np.intp)
