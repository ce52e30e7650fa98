"""Compute exact token counts for a byte-level BPE ``tokenizer.json`` by compiling it to finite-state transducers.

Tokens are never materialized; see :mod:`emenda.llm.transducers`. The file is read on the driver and broadcast.
"""

import json
import re
import sys
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from emenda.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    map_texts,
    split_by_size,
)
from emenda.llm.bpe import split_at_safe_boundaries
from emenda.llm.corpus import select_texts
from emenda.llm.transducers import CharClass, MergeTransducer, find_pretoken_starts

# Tokenizer files encode these bytes as their own code points, and the rest as consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_NAMED_CLASSES = {
    " ": CharClass.BLANK,
    "'": CharClass.APOSTROPHE,
    "stmd": CharClass.STMD,
    "rv": CharClass.RV,
    "e": CharClass.E,
    "l": CharClass.L,
}
_UNCLASSIFIED = 255


class TokenCounter:
    """Token counter compiled from a tokenizer file. Rejects files with steps that the transducers do not support."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merges = [
            [part.translate(_CODEPOINT_TO_BYTE).encode("latin-1") for part in pair]
            for pair in pairs
        ]
        self._merges = MergeTransducer(merges)
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._classes = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)
        for chars, char_class in _NAMED_CLASSES.items():
            self._classes[list(map(ord, chars))] = char_class

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. Texts are split on added tokens, which count as one token each."""
        counts = np.zeros(len(texts), np.int64)
        text_indices = []
        chunks = []
        for index, text in enumerate(texts):
            parts = self._added.split(text)
            counts[index] = len(parts) - 1
            chunks.extend(
                chunk for part in parts for chunk in split_at_safe_boundaries(part)
            )
            text_indices.extend([index] * (len(chunks) - len(text_indices)))
        for start, end in split_by_size(list(map(len, chunks)), SLICE_BYTES):
            np.add.at(
                counts, text_indices[start:end], self._count_chunks(chunks[start:end])
            )
        return counts

    def _count_chunks(self, chunks: list[str]) -> np.ndarray:
        """Count tokens per chunk by processing all chunks as one text, with a sentinel after each.

        Each sentinel is its own pre-token and adds one token, which is subtracted from the count.
        """
        text = "\0".join(chunks) + "\0"
        sentinel_positions = np.cumsum([len(chunk) + 1 for chunk in chunks]) - 1
        classes = self._classify(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        classes[sentinel_positions] = CharClass.END
        starts = find_pretoken_starts(classes)
        data = text.encode()
        offsets = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[starts],
            len(data),
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        totals = np.cumsum(
            self._merges.count(*get_bytes_and_offsets(pretokens.dictionary))[
                pretokens.indices.to_numpy()
            ]
        )
        return (
            np.diff(totals[np.searchsorted(starts, sentinel_positions)], prepend=0) - 1
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        if (is_unclassified := classes == _UNCLASSIFIED).any():
            for code_point in np.unique(code_points[is_unclassified]).tolist():
                self._classes[code_point] = _classify_char(chr(code_point))
            classes[is_unclassified] = self._classes[code_points[is_unclassified]]
        return classes


@lru_cache(maxsize=1)
def _load_token_counter(tokenizer_json: bytes) -> TokenCounter:
    """Compile the token counter, caching it on each worker for reuse across tasks."""
    return TokenCounter(tokenizer_json)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, without BOS/EOS tokens, truncation or padding.

    Null and empty texts have zero tokens. Invalid UTF-8 is replaced with U+FFFD. No shuffle is required.
    """
    tokenizer_json = Path(tokenizer_file).read_bytes()
    _check_supported(json.loads(tokenizer_json))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["n_bytes"],
            _load_token_counter(tokenizer_bc.value).count(batch["text"].to_pylist()),
        ]

    texts = select_texts(docs, id_col, text_col)
    texts = texts.selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "make_valid_utf8(text) AS text",
    )
    return map_texts(texts, count_batch, "doc_id long, n_bytes long, n_tokens long")


def _classify_char(char: str) -> CharClass:
    """Classify a character by probing the library's pre-tokenizer, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    probes = {"a": CharClass.LETTER, "1": CharClass.NUMBER, "!": CharClass.OTHER}
    matches = (
        kind
        for probe, kind in probes.items()
        if len(pre_tokenizer.pre_tokenize_str(probe + char)) == 1
    )
    return next(matches, CharClass.SPACE)


def _check_supported(spec: dict) -> None:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        spec.get("normalizer")
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE can be compiled: no normalizer, prefix space or word markers"
        )
