import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emenda.llm import queries, suffix_array
from emenda.llm.repeats import remove_repeats, find_repeat_groups
from emenda.llm.suffix_array import split_at_anchors, iter_lcp_intervals
from tests.llm.support import (
    sort_rows,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def brute_force_repeated_spans(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(data):
        return [hash(data[i : i + length]) for i in range(len(data) - length + 1)]

    counts = Counter(
        window_hash for _, data in rows for window_hash in hash_windows(data)
    )
    for doc_id, data in rows:
        spans = []
        for start in (
            start
            for start, window_hash in enumerate(hash_windows(data))
            if counts[window_hash] > 1
        ):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + length))
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        yield doc_id, len(data), spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


def brute_force_shared_spans(rows, length):
    def hash_windows(text):
        words = (text or "").encode().split()
        return [
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]

    doc_frequencies = Counter(
        window_hash for _, text in set(rows) for window_hash in set(hash_windows(text))
    )
    for doc_id, text in rows:
        spans = []
        for start in (
            start
            for start, window_hash in enumerate(hash_windows(text))
            if doc_frequencies[window_hash] > 1
        ):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + length))
        yield doc_id, spans


def shared(docs, **options):
    return sort_rows(
        (row.doc_id, list(map(tuple, row.shared)))
        for row in remove_repeats(docs, **options).collect()
    )


def collect_removal_results(docs, **options):
    result = remove_repeats(docs, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


def collect_repeat_groups(docs, **options):
    occurrences_by_group = defaultdict(list)
    for row in find_repeat_groups(docs, **options).collect():
        occurrences_by_group[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert all(
        count == len(occurrences)
        for (_, _, count), occurrences in occurrences_by_group.items()
    )
    return sorted(
        (length, sorted(occurrences))
        for (_, length, _), occurrences in occurrences_by_group.items()
    )


def test_remove_repeats_handles_edge_cases_and_min_length_boundary(spark):
    passage = generate_text(random.Random(1), 300)
    rows = make_edge_case_rows() + [
        (60, f"<{passage[:400]}>"),
        (61, f"({passage[:400]})"),
        (62, "é" * 201),
        (63, "z" * 400),
    ]
    rows += [(64, f"<{passage[500:899]}>"), (65, f"({passage[500:899]})")]
    rows += [(66, f"ä{passage[900:]}"), (67, f"Ĥ{passage[900:]}")]
    assert collect_removal_results(make_dataframe(spark, rows)) == sort_rows(
        brute_force_repeated_spans(rows, 400)
    )


def test_distinguishes_documents_with_null_or_duplicate_ids_by_content(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 150)
    other_passage = generate_text(rng, 150)
    rows = [
        (None, f"<{passage}>"),
        (1, f"(({passage}))"),
        (None, generate_text(rng, 150)),
        (1, generate_text(rng, 200)),
    ]
    rows += [
        (2, f"[{other_passage}]"),
        (2, f"{generate_text(rng, 90)}!{other_passage}?"),
        (2, None),
        *2 * [(None, generate_text(rng, 100))],
    ]
    assert collect_removal_results(make_dataframe(spark, rows)) == sort_rows(
        brute_force_repeated_spans(rows, 400)
    )


@pytest.mark.parametrize("length, max_segments", [(14, 2000), (40, 2)])
def test_overlapping_repeats_match_brute_force_even_with_skewed_anchors(
    spark, length, max_segments
):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(25)]
    rows = [(i, "".join(rng.choices(blocks, k=rng.randint(0, 9)))) for i in range(80)]
    assert collect_removal_results(
        make_dataframe(spark, rows), min_length=length, max_segments=max_segments
    ) == sort_rows(brute_force_repeated_spans(rows, length))


def test_repeated_passages_query_reports_shared_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    def make_numbered_words(prefix, count, separator=" "):
        return separator.join(f"{prefix}{i}" for i in range(count))

    texts = [
        f"one {make_numbered_words('a', 51)} two",
        make_numbered_words("a", 51, "\r\n"),
        f"three {make_numbered_words('b', 50)}",
        make_numbered_words("b", 50),
    ]
    texts += [
        f"{make_numbered_words('c', 60)} four {make_numbered_words('c', 60)}",
        make_numbered_words("d", 200),
        None,
    ]
    make_dataframe(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.repeated_passages(spark, str(tmp_path))
    expected = [
        (0, 0, 51, True),
        (1, 0, 51, True),
        *((i, 0, 0, False) for i in range(2, 7)),
    ]
    assert (
        sort_rows(
            result.select("doc_id", "n_removed", "n_shared_words", "shares_passage")
        )
        == expected
    )


def test_shared_passages_match_brute_force_on_edge_cases(spark):
    passage = generate_text(random.Random(6), 55)
    rows = make_edge_case_rows() + [
        (None, f"< {passage}"),
        (60, f"{passage} >"),
        (60, "ab " * 51),
        (61, "cd " * 500),
    ]
    assert shared(make_dataframe(spark, rows), shared_words=51) == sort_rows(
        brute_force_shared_spans(rows, 51)
    )


@pytest.mark.parametrize("length, max_segments", [(9, 2000), (14, 2)])
def test_overlapping_shared_passages_match_brute_force_even_with_skewed_anchors(
    spark, length, max_segments
):
    rng = random.Random(length)
    blocks = [" ".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(25)]
    rows = [(i, " ".join(rng.choices(blocks, k=rng.randint(0, 9)))) for i in range(80)]
    rows += [(80, " ".join(rng.choices(blocks, k=60)).upper())]
    result = shared(
        make_dataframe(spark, rows), shared_words=length, max_segments=max_segments
    )
    assert result == sort_rows(brute_force_shared_spans(rows, length))


def test_groups_are_maximal_and_list_every_occurrence(spark):
    passage = generate_text(random.Random(2), 500)[:2000]
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D{passage}"),
        (3, "EEE" + passage + "F"),
        (4, "unrelated"),
    ]
    assert collect_repeat_groups(make_dataframe(spark, rows)) == [
        (2000, [(1, 1), (2, 2), (2, 2003), (3, 3)])
    ]


def test_nested_groups_are_maximal_complete_and_cover_removed_spans(spark):
    rng = random.Random(3)
    blocks = [generate_text(rng, rng.randint(2, 30)) for _ in range(7)] + ["ab" * 20]
    texts = {i: "".join(rng.choices(blocks, k=rng.randint(1, 5))) for i in range(25)}
    covered = set()
    groups = collect_repeat_groups(
        make_dataframe(spark, list(texts.items())), min_length=20
    )
    for length, occurrences in groups:
        repeat = texts[occurrences[0][0]][occurrences[0][1] :][:length]
        assert occurrences == [
            (i, pos)
            for i in texts
            for pos in range(len(texts[i]))
            if texts[i].startswith(repeat, pos)
        ]
        for shift in (-1, length):
            adjacent_chars = {
                texts[i][pos + shift : pos + shift + 1] for i, pos in occurrences
            }
            assert len(adjacent_chars) > 1 or adjacent_chars == {""}
        covered |= {
            (i, pos + offset) for i, pos in occurrences for offset in range(length)
        }
    expected = brute_force_repeated_spans(texts.items(), 20)
    assert covered == {
        (i, pos)
        for i, _, spans, _ in expected
        for span in spans
        for pos in range(*span)
    }
    assert len(set(map(repr, groups))) == len(groups)


def test_repeated_passages_query_matches_brute_force_on_sample(spark, corpus):
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    expected = brute_force_repeated_spans(rows, 400)
    digests = [
        (
            i,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for i, size, spans, retained_bytes in expected
    ]
    shared_word_counts = [
        sum(end - start for start, end in spans)
        for _, spans in brute_force_shared_spans(rows, 51)
    ]
    digests = [
        (*digest, count, count > 0)
        for digest, count in zip(digests, shared_word_counts)
    ]
    assert sort_rows(queries.repeated_passages(spark, corpus)) == sort_rows(digests)


@given(st.lists(st.text("ab", max_size=5).map(str.encode), max_size=10).map(sorted))
def test_iter_lcp_intervals_yields_every_interval_tree_node(sorted_suffixes):
    nodes = {}
    for depth in range(6):
        for prefix, group in groupby(
            range(len(sorted_suffixes)), key=lambda rank: sorted_suffixes[rank][:depth]
        ):
            if len(ranks := list(group)) > 1 and len(prefix) == depth:
                nodes[ranks[0], ranks[-1] + 1] = depth
    assert sorted(iter_lcp_intervals(sorted_suffixes)) == sorted(
        (depth, *ranks) for ranks, depth in nodes.items()
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=60), max_size=4), st.integers(1, 12))
def test_segments_contain_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length
):
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_WINDOWS_AT_ONCE", 7)
        segments = split_at_anchors(
            np.frombuffer(data, np.uint8), offsets, 12, anchor_length
        )
    window_starts, anchors = [], {}
    for _, start, end, position, anchor_hash in zip(*segments):
        for window_start in range(start, end - 11):
            window_starts.append(window_start)
            anchor = position - window_start, anchor_hash
            assert (
                anchors.setdefault(data[window_start : window_start + 12], anchor)
                == anchor
            )
    assert window_starts == [
        window_start
        for start, end in zip(offsets, offsets[1:])
        for window_start in range(start, end - 11)
    ]
