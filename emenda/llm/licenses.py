"""License detection using a trained paragraph classifier.

A multinomial logistic regression over sparse word unigrams and bigrams assigns each paragraph to a license family or
to the :data:`UNKNOWN` class. Probabilities are calibrated on a holdout set. A prediction is confirmed only if the
paragraph also contains most of one of that family's templates.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from emenda.llm.batches import get_bytes_and_offsets, map_texts
from emenda.llm.corpus import select_texts
from emenda.llm.license_templates import (
    HARD_NEGATIVES,
    NAMES,
    PASSAGES,
    PHRASINGS,
    UNKNOWN_NAMES,
)
from emenda.llm.ngrams import Features, Vocabulary, packed

UNKNOWN = "unknown"

# A line in this length range that ends mid-sentence is treated as hard-wrapped: its paragraph continues on the next line.
MIN_WRAPPED_BYTES, MAX_WRAPPED_BYTES = 10, 120

_BACKGROUND_CHARS = 2000
_EXAMPLES_PER_FAMILY = 200
_FINDING_SCHEMA = "struct<paragraph:int,family:string,probability:double,similarity:double,confirmed:boolean>"


class Finding(NamedTuple):
    """A candidate license notice, identified by the byte offset of its paragraph."""

    start: int
    family: str
    probability: float
    similarity: float


@dataclass(frozen=True)
class Templates:
    """The normalized weight of each n-gram (row) in each template (column), and each template's license family."""

    shares: np.ndarray
    families: np.ndarray

    def similarity(self, features: Features, n_paragraphs: int) -> np.ndarray:
        """Return, per paragraph and family, the highest weighted fraction of a template found in the paragraph."""
        max_similarity = np.zeros((self.families.max() + 1, n_paragraphs))
        np.maximum.at(
            max_similarity, self.families, features.times(self.shares, n_paragraphs).T
        )
        return max_similarity.T


@dataclass(frozen=True)
class LicenseModel:
    """A license classifier whose size depends only on the templates. ``families[0]`` is :data:`UNKNOWN`."""

    families: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray
    biases: np.ndarray
    templates: Templates

    def probabilities(self, features: Features, n_paragraphs: int) -> np.ndarray:
        return _softmax(features.times(self.weights, n_paragraphs) + self.biases)

    def classify(
        self, data: np.ndarray, starts: np.ndarray, min_probability: float
    ) -> Iterator[Finding]:
        """Yield a finding for each paragraph at offsets ``starts`` where a family reaches ``min_probability``."""
        features = self.vocabulary.features(data, starts)
        probabilities = self.probabilities(features, len(starts))
        is_match = probabilities[:, 1:].max(axis=1) >= min_probability
        similarities = self.templates.similarity(
            features.only(is_match), is_match.sum()
        )
        for start, probability, similarity in zip(
            starts[is_match].tolist(), probabilities[is_match], similarities
        ):
            family_index = probability[1:].argmax() + 1
            scores = (
                round(float(values[family_index]), 4)
                for values in (probability, similarity)
            )
            yield Finding(start, self.families[family_index], *scores)


def sample_paragraphs(
    docs: DataFrame, limit: int = 3000, id_col: str = "doc_id", text_col: str = "text"
) -> list[str]:
    """Sample up to ``limit`` paragraphs by hash as background training data, truncated to 2,000 characters each."""
    texts = select_texts(docs, id_col, text_col)
    sampled = texts.filter(f"pmod(xxhash64(doc_id), {max(1, texts.count())}) < {limit}")
    paragraphs = sampled.selectExpr(r"explode(split(text, '\n')) AS text").filter(
        "trim(text) != ''"
    )
    truncated = paragraphs.selectExpr(
        f"make_valid_utf8(left(text, {_BACKGROUND_CHARS})) AS text"
    )
    return [row.text for row in truncated.orderBy(xxhash64("text")).take(limit)]


def train_license_model(
    background: Sequence[str] = (),
    names: Mapping[str, Sequence[str]] = NAMES,
    passages: Mapping[str, Sequence[str]] = PASSAGES,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on each family's ``names`` and ``passages``, with ``background`` text labeled unknown.

    Each name is expanded into the standard phrasings. Examples are augmented by randomly dropping words and adding
    surrounding prose. Background paragraphs that match a template are excluded, since they are license notices
    themselves. A quarter of the examples is held out to calibrate the temperature and the unknown class's bias.
    """
    families = (UNKNOWN, *sorted({*names, *passages}))
    variants = {
        family: _add_spelling_variants(
            [*names.get(family, ()), *passages.get(family, ())]
        )
        for family in families[1:]
    }
    notices = {
        family: _expand_phrasings(names.get(family, ()))
        + len(PHRASINGS) // 2 * variants[family]
        for family in variants
    }
    negatives = _expand_phrasings(UNKNOWN_NAMES) + list(HARD_NEGATIVES)
    vocabulary = Vocabulary(
        [text for texts in (*notices.values(), negatives) for text in texts]
    )
    templates = _build_templates(vocabulary, list(variants.values()), negatives)
    is_notice = (
        templates.similarity(
            vocabulary.features(*packed(background)), len(background)
        ).max(axis=1)
        >= 0.6
    )
    prose = [
        text for text, is_excluded in zip(background, is_notice) if not is_excluded
    ] + _EXAMPLES_PER_FAMILY * [""]

    rng = random.Random(seed)
    examples = [(text, 0) for text in prose]
    for label, texts in enumerate([4 * negatives, *notices.values()]):
        n_repeats = -(-_EXAMPLES_PER_FAMILY // len(texts))
        examples += [
            (_augment_example(text, prose, rng), label) for text in n_repeats * texts
        ]
    rng.shuffle(examples)
    texts, labels = zip(*examples)
    features = vocabulary.features(*packed(texts))
    labels = np.array(labels)
    is_holdout = np.arange(len(texts)) % 4 == 0
    weights, biases = _fit_classifier(
        features.only(~is_holdout), labels[~is_holdout], len(vocabulary), len(families)
    )
    logits = features.only(is_holdout).times(weights, is_holdout.sum()) + biases
    temperature, shifts = _calibrate(logits, labels[is_holdout])
    return LicenseModel(
        families,
        vocabulary,
        weights / temperature,
        (biases + shifts) / temperature,
        templates,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the most likely ``license``, all ``licenses`` and the supporting ``findings`` for each row.

    A paragraph is a single line or a run of wrapped lines, numbered by the zero-based index of its first line. It
    becomes a finding if a family reaches ``min_probability``, and is ``confirmed`` if its template similarity reaches
    ``min_similarity``. Only confirmed findings determine licenses; ties go to the earlier paragraph. Texts without a
    confirmed finding, including null and empty ones, get the license :data:`UNKNOWN`. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(batch: pa.RecordBatch) -> list:
        data, offsets = get_bytes_and_offsets(batch["text"])
        line_starts = np.append(0, np.flatnonzero(data == ord("\n"))[:-1] + 1)
        paragraph_starts = np.union1d(
            offsets[:-1], line_starts[1:][~_is_wrapped(data, line_starts)[:-1]]
        )
        first_lines = np.searchsorted(line_starts, offsets)
        findings = [[] for _ in range(len(batch))]
        for finding in _find_license_notices(
            broadcast_model.value, data, paragraph_starts, line_starts, min_probability
        ):
            row = offsets.searchsorted(finding.start, "right") - 1
            line_number = int(
                line_starts.searchsorted(finding.start) - first_lines[row]
            )
            findings[row].append(
                (line_number, *finding[1:], finding.similarity >= min_similarity)
            )
        return [batch["doc_id"], findings]

    texts = select_texts(docs, id_col, text_col).selectExpr(
        "doc_id", r"binary(concat(text, '\n')) AS text"
    )
    confirmed = "filter(findings, f -> f.confirmed)"
    top_finding = f"array_min(transform({confirmed}, f -> struct(-f.probability, f.paragraph, f.family AS family)))"
    return map_texts(
        texts, scan_batch, f"doc_id long, findings array<{_FINDING_SCHEMA}>"
    ).selectExpr(
        "doc_id",
        f"coalesce({top_finding}.family, '{UNKNOWN}') AS license",
        f"sort_array(array_distinct({confirmed}.family)) AS licenses",
        "findings",
    )


def _is_wrapped(data: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the lines at offsets ``line_starts`` that continue on the next line."""
    ends = np.append(line_starts[1:], len(data)) - 1
    ends -= data[ends - 1] == ord("\r")
    has_wrap_length = (ends - line_starts >= MIN_WRAPPED_BYTES) & (
        ends - line_starts <= MAX_WRAPPED_BYTES
    )
    return has_wrap_length & ~np.isin(data[ends - 1], list(b".!?"))


def _find_license_notices(
    model: LicenseModel,
    data: np.ndarray,
    paragraph_starts: np.ndarray,
    line_starts: np.ndarray,
    min_probability: float,
) -> list[Finding]:
    """Return the findings for all paragraphs, sorted by offset.

    Lines that look wrapped may be a list of separate notices, so each line is also classified on its own. A line's
    finding is dropped if its paragraph has the same family, or a higher similarity, in which case the line is a
    fragment of a longer license name.
    """
    paragraph_findings = {
        finding.start: finding
        for finding in model.classify(data, paragraph_starts, min_probability)
    }
    notices = list(paragraph_findings.values())
    if len(line_starts) > len(paragraph_starts):
        for finding in model.classify(data, line_starts, min_probability):
            parent = paragraph_findings.get(
                paragraph_starts[
                    paragraph_starts.searchsorted(finding.start, "right") - 1
                ]
            )
            if parent is None or (
                parent.family != finding.family
                and parent.similarity <= finding.similarity
            ):
                notices.append(finding)
    return sorted(notices)


def _add_spelling_variants(texts: Sequence[str]) -> list[str]:
    british = [
        text.replace("icense", "icence").replace("icenced", "icensed") for text in texts
    ]
    return list(dict.fromkeys([*texts, *british]))


def _expand_phrasings(names: Sequence[str]) -> list[str]:
    return _add_spelling_variants(
        [phrasing.format(name) for name in names for phrasing in PHRASINGS]
    )


def _augment_example(text: str, prose: Sequence[str], rng: random.Random) -> str:
    words = text.split()
    retained_words = [
        word
        for word in words
        if len(words) < 12 or word != word.lower() or rng.random() > 0.1
    ]
    prefix, suffix = (rng.choice(prose) if rng.random() < 0.4 else "" for _ in range(2))
    return " ".join([prefix, *retained_words, suffix])


def _build_templates(
    vocabulary: Vocabulary, by_family: list[list[str]], negatives: list[str]
) -> Templates:
    """Weight n-grams by inverse family frequency, so that a notice cannot match on boilerplate alone."""
    texts = [text for texts in by_family for text in texts]
    families = np.repeat(np.arange(1, len(by_family) + 1), list(map(len, by_family)))
    weights = np.zeros((len(vocabulary), len(texts)), np.float32)
    in_family = np.zeros((len(vocabulary), len(by_family) + 1))
    template_ids, feature_ids = vocabulary.features(*packed(texts))
    weights[feature_ids, template_ids] = in_family[
        feature_ids, families[template_ids]
    ] = 1
    in_family[vocabulary.features(*packed(negatives)).features, 0] = 1
    weights /= np.maximum(1, in_family.sum(axis=1, keepdims=True))
    return Templates(weights / weights.sum(axis=0), families)


def _fit_classifier(
    features: Features, labels: np.ndarray, n_features: int, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize log loss with a small L2 penalty using Adam. The biases are fitted as the last row of the weights."""
    weights = np.zeros((n_features + 1, n_classes), np.float32)
    one_hot = np.eye(n_classes, dtype=np.float32)[labels]
    features_t = features.transposed()
    moment1 = 0
    moment2 = 0
    for step in range(1, 121):
        errors = (
            _softmax(features.times(weights, len(labels)) + weights[-1]) - one_hot
        ) / len(labels)
        gradient = np.vstack(
            [
                features_t.times(errors, n_features) + 1e-4 * weights[:-1],
                errors.sum(axis=0),
            ]
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            0.2
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    return weights[:-1], weights[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid search for the temperature and unknown-class logit shift that minimize log loss."""
    is_unknown = np.eye(logits.shape[1], dtype=np.float32)[0]

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        temperature, shifts = params
        return -np.log(
            _softmax((logits + shifts) / temperature)[np.arange(len(labels)), labels]
            + 1e-9
        ).mean()

    return min(
        product(
            (0.5, 0.7, 1.0, 1.4, 2.0),
            [shift / 2 * is_unknown for shift in range(-6, 7)],
        ),
        key=log_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
