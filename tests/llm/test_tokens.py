import base64
import random
from hashlib import sha256

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from emenda.llm import queries
from emenda.llm.bpe import (
    SPLIT_PATTERN,
    BpeTokenizer,
    decode_tokens,
    encode_documents,
    split_at_safe_boundaries,
)
from emenda.llm.token_counts import TokenCounter, count_tokens
from emenda.llm.transducers import MergeTransducer, compute_chunk_start_states
from tests.llm.support import (
    sort_rows,
    make_dataframe,
    make_edge_case_rows,
    read_table_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"stmdrvelS'' \n\t\r\x1c\x85\xa0 \0!.1٣²é語。🙂́",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "the",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def ranked(vocabularies):
    lines = map(
        bytes.split, (vocabularies / queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library_count(vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / queries.TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(vocabularies):
    return TokenCounter((vocabularies / queries.TOKENIZER_FILE).read_bytes())


@given(edge_case_texts, st.integers(1, 5))
def test_chunking_preserves_pretokenization(text, chunk_size):
    pretokens = [
        pretoken
        for chunk in split_at_safe_boundaries(text, chunk_size)
        for pretoken in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)


def test_chunked_encoding_matches_tiktoken_and_round_trips_on_edge_cases(
    spark, vocabularies, ranked
):
    rank_file = vocabularies / queries.RANK_FILE
    encoded = encode_documents(
        make_dataframe(spark, make_edge_case_rows()), rank_file, chunk_chars=50
    )
    result = encoded.withColumn("bytes", decode_tokens(spark, "token_ids", rank_file))
    assert sort_rows(result) == sort_rows(
        (i, ranked.encode_ordinary(text or ""), (text or "").encode())
        for i, text in make_edge_case_rows()
    )


def test_decoding_partial_utf8_character_returns_raw_bytes(spark, vocabularies, ranked):
    df = spark.createDataFrame(
        [([ranked.encode_single_token(b"\xf0")],), (None,)], "ids array<int>"
    )
    assert sort_rows(
        df.select(decode_tokens(spark, "ids", vocabularies / queries.RANK_FILE))
    ) == [(None,), (b"\xf0",)]


@pytest.mark.parametrize("unit", [" ", "a", "\n ", "語"])
def test_very_long_pretoken_round_trips(vocabularies, unit):
    tokenizer = BpeTokenizer((vocabularies / queries.RANK_FILE).read_bytes())
    text = unit * 1_100_000 + "x"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_token_digests_query_matches_tiktoken(spark, corpus, ranked):
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    encoded = [(doc_id, text, ranked.encode_ordinary(text)) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in encoded
    ]
    assert sort_rows(queries.token_digests(spark, corpus)) == sort_rows(expected)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts, max_size=8))
def test_token_counter_matches_reference_tokenizer(counter, library_count, texts):
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_token_counter_matches_reference_tokenizer_on_repetitive_and_random_text(
    counter, library_count
):
    rng = random.Random(1)
    texts = [
        unit * repetitions
        for unit in ("a", "=", "-", " ", "\n", "0", "ab", ".")
        for repetitions in (*range(1, 140), 50_001)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("ab", "aeinrst", "01", "=-*.", "ÃÂ", EDGE_CASE_FRAGMENTS)
    ]
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_merge_transducer_counts_correctly_after_state_cache_eviction():
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("a", "b"),
        ("aa", "a"),
        ("ba", "b"),
        ("aa", "ba"),
        ("b", "aaa"),
        ("ab", "ab"),
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", *map("".join, merges)])
    }
    reference_bpe = BPE(vocabulary, merges)
    rng = random.Random(2)
    transducer = MergeTransducer(
        [(left.encode(), right.encode()) for left, right in merges], max_states=3
    )
    for _ in range(5):
        pretokens = [
            "".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(200)
        ]
        counts = transducer.count(
            np.frombuffer("".join(pretokens).encode(), np.uint8),
            np.cumsum([0, *map(len, pretokens)]),
        )
        assert counts.tolist() == [
            len(reference_bpe.tokenize(pretoken)) for pretoken in pretokens
        ]


@given(st.lists(st.permutations(range(4)), min_size=1, max_size=40))
def test_prefix_scan_matches_sequential_state_transitions(transitions):
    states = [2]
    for transition in transitions[:-1]:
        states.append(transition[states[-1]])
    assert (
        compute_chunk_start_states(np.array(transitions, np.uint8), 2).tolist()
        == states
    )


def test_count_tokens_handles_edge_cases(spark, vocabularies, library_count):
    result = count_tokens(
        make_dataframe(spark, make_edge_case_rows()),
        vocabularies / queries.TOKENIZER_FILE,
    )
    assert sort_rows(result) == sort_rows(
        (i, len((text or "").encode()), library_count(text))
        for i, text in make_edge_case_rows()
    )


def test_count_tokens_rejects_unsupported_tokenizer(spark, vocabularies):
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        count_tokens(make_dataframe(spark, []), vocabularies / "word_bpe_49k.json")


def test_token_counts_query_matches_reference_tokenizer(spark, corpus, library_count):
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    counts = [(i, len(text.encode()), library_count(text)) for i, text in rows]
    assert sort_rows(queries.token_counts(spark, corpus)) == sort_rows(
        (*row, row[2] > 512) for row in counts
    )
