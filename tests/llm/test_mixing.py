import math
import random
from collections import Counter, defaultdict

import pytest

from emenda.llm import mixing, queries
from emenda.llm.mixing import fixed_weights, mix_sources, cyclic_weights
from emenda.plans.keyed import aggregate
from tests.llm.support import (
    sort_rows,
    make_dataframe,
    make_edge_case_rows,
    read_table_rows,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def check_mix(mix_rows, input_rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in input_rows:
        sizes[source] += len((text or "").encode().split())
    for row in mix_rows:
        rows_by_source[row.source].append(row)
    assert len(mix_rows) == len(input_rows)
    for source, target in compute_expected_targets(sizes).items():
        docs = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in docs
        )
        assert all(
            row.copies in range(4) and row.taken == row.copies * row["size"]
            for row in docs
        )
        assert all(abs(row.copies - row.rate) < 1 for row in docs)
        assert sum(row.rate * row["size"] for row in docs) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(row.taken for row in docs) - target)
            <= max(row["size"] for row in docs) / 2 + 1
        )
        log_rates_per_word = [
            math.log(row.rate) / row["size"]
            for row in docs
            if row["size"] and 1e-200 < row.rate < 3
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word), rel=1e-6
        )


def test_caps_redistributes_and_meets_targets_on_edge_cases(spark):
    rows = [
        (*row, [None, "", "é", "Z"][i % 4])
        for i, row in enumerate(make_edge_case_rows())
    ]
    rows += [
        (60, None, "no words"),
        *[(70 + i, "w " * (1 + i * i), "a") for i in range(60)],
    ]
    check_mix(
        mix_sources(
            make_dataframe(spark, rows, SCHEMA), cyclic_weights([5, 2, 1])
        ).collect(),
        rows,
    )


def test_source_mix_query_meets_targets_on_sample(spark, corpus):
    check_mix(
        queries.source_mix(spark, corpus).collect(),
        read_table_rows(corpus, "documents", "doc_id", "text", "source"),
    )


def test_bucketed_rounding_of_skewed_source_is_deterministic_and_meets_targets(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "LANE_ROWS", 100)
    rng = random.Random(1)
    rows = [
        (i, "w " * rng.randint(1, 40), rng.choice(["hot", "hot", "b", "c"]))
        for i in range(3000)
    ]
    weight_fn = fixed_weights({"hot": 1, "b": 1})
    first_run, second_run = (
        mix_sources(
            make_dataframe(spark, rows, SCHEMA, partitions), weight_fn
        ).collect()
        for partitions in (1, 5)
    )
    assert sort_rows(first_run) == sort_rows(second_run)
    for source in ("hot", "b", "c"):
        docs = [row for row in first_run if row.source == source]
        assert sum(row.taken for row in docs) == pytest.approx(
            docs[0].target, rel=0.001
        )


@pytest.mark.parametrize(
    "doc_id, longest", [(None, 40), (7, 1)], ids=["without an id", "one repeated row"]
)
def test_distributes_rows_with_null_or_duplicate_ids_across_buckets(
    spark, monkeypatch, doc_id, longest
):
    monkeypatch.setattr(mixing, "LANE_ROWS", 100)
    monkeypatch.setattr("emenda.llm.corpus.COPIES_AT_ONCE", 50)
    bucket_sizes = []

    def aggregate_spy(df, keys, **aggregations):
        if "lane" in keys:
            bucket_sizes.extend(
                bucket["count"] for bucket in df.groupBy(*keys).count().collect()
            )
        return aggregate(df, keys, **aggregations)

    monkeypatch.setattr(mixing, "aggregate", aggregate_spy)
    rng = random.Random(2)
    rows = [(doc_id, "w w " * rng.randint(1, longest), "hot") for _ in range(2000)]
    rows += [
        (100 + i, "w " * rng.randint(1, 2 * longest), rng.choice(["hot", "b"]))
        for i in range(2000)
    ]
    weight_fn = fixed_weights({"hot": 1, "b": 1})
    first_run, second_run = (
        mix_sources(
            make_dataframe(spark, rows, SCHEMA, partitions), weight_fn
        ).collect()
        for partitions in (1, 5)
    )
    assert max(bucket_sizes) < 200
    assert sort_rows(first_run) == sort_rows(second_run)
    assert sort_rows((row.doc_id, row["size"]) for row in first_run) == sort_rows(
        (i, len(text.split())) for i, text, _ in rows
    )
    for source in ("hot", "b"):
        docs = [row for row in first_run if row.source == source]
        assert sum(row.taken for row in docs) == pytest.approx(
            docs[0].target, rel=0.005
        )
