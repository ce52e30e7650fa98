"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file is read on the driver and broadcast, so executors do not need a local copy.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from emenda.llm.batches import map_texts
from emenda.llm.corpus import select_texts

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a character that always ends a pre-token: the last one before whitespace, or a letter or digit
# before punctuation. Only characters whose category is stable across Unicode versions are listed.
_PRETOKEN_BOUNDARY = re.compile(
    r"\S(?=[ \t\r\n])|[0-9A-Za-zぁ-んァ-ン一-龥](?=[!-/:-@、。，])"
)

CHUNK_CHARS = 1 << 15


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def split_at_safe_boundaries(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``size`` characters, preserving its pre-tokenization."""
    start = 0
    while len(text) - start > size and (
        boundary := _PRETOKEN_BOUNDARY.search(text, start + size - 1)
    ):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class BpeTokenizer:
    """A BPE tokenizer with no special tokens, built from the contents of a rank file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        """Encode text of any length into token ids."""
        return np.concatenate(
            [
                np.array(self._encode(chunk), np.int32)
                for chunk in split_at_safe_boundaries(text, chunk_chars)
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to raw bytes rather than a string, since a token sequence may start or end mid-character."""
        chunks = (
            ids[start : start + CHUNK_CHARS].tolist()
            for start in range(0, len(ids), CHUNK_CHARS)
        )
        return b"".join(map(self._splitting.decode_bytes, chunks))

    def _encode(self, chunk: str) -> list[int]:
        if len(chunk) <= 4 * CHUNK_CHARS:
            return self._splitting.encode_ordinary(chunk)
        # Pre-tokenize here, since a very long pre-token would overflow the stack in tiktoken's regex engine.
        return [
            token
            for pretoken in regex.findall(SPLIT_PATTERN, chunk)
            for token in self._whole.encode_ordinary(pretoken)
        ]

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=2)
def _load_tokenizer(rank_file: bytes) -> BpeTokenizer:
    return BpeTokenizer(rank_file)


def encode_documents(
    docs: DataFrame,
    rank_file: str | Path,
    decode: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row without a shuffle. Return ``doc_id``, ``token_ids`` and, with ``decode``, ``decoded`` bytes.

    Null or empty text yields no tokens. Strings that look like special tokens are encoded as ordinary text. Invalid
    UTF-8 is replaced with U+FFFD. ``chunk_chars`` limits how much text is encoded at once and does not affect the ids.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        tokenizer = _load_tokenizer(broadcast_ranks.value)
        ids = [
            tokenizer.encode(text, chunk_chars) for text in batch["text"].to_pylist()
        ]
        return [
            batch["doc_id"],
            ids,
            *([list(map(tokenizer.decode, ids))] if decode else []),
        ]

    texts_df = select_texts(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    return map_texts(
        texts_df,
        encode_batch,
        "doc_id long, token_ids array<int>" + (", decoded binary" if decode else ""),
    )


def decode_tokens(
    spark: SparkSession, token_ids: Column | str, rank_file: str | Path
) -> Column:
    """Decode a column of token id arrays to raw bytes. Nulls are preserved; an out-of-vocabulary id fails the job."""
    broadcast_ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    @arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        tokenizer = _load_tokenizer(broadcast_ranks.value)
        return pa.array(
            [
                tokenizer.decode(row.values.to_numpy()) if row.is_valid else None
                for row in rows
            ],
            pa.binary(),
        )

    return decoded(token_ids)
