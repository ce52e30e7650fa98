import random
from collections import Counter

from emenda.llm import queries, queries_sql
from emenda.llm.quality import DEFAULT_RULES, Rule, apply_quality_rules, order_rules
from tests.llm.support import (
    sort_rows,
    run_duckdb_query,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def compute_expected_metrics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_chars, num_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in data
    )
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (100 + i, "".join(rng.choices("ab#é  \n\r", k=i))) for i in range(120)
    ]
    result = apply_quality_rules(
        make_dataframe(spark, rows), report=queries.REPORTED_MEASURES
    ).drop("kept", "rejected_by")
    assert sort_rows(result) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_default_rules_reject_matching_low_quality_text_and_accept_prose(spark):
    rng = random.Random(3)
    lines = [generate_text(rng, 12) for _ in range(10)]
    words = " ".join(lines).split()
    # Each text deliberately violates the rule named by its key; None maps to clean prose.
    text_by_rule = {
        None: "\n".join(lines),
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines[:3] * 3),
        "symbols": "$ ".join(words),
        "odd_word_length": " ".join(word * 5 for word in words),
        "repeated_lines": "\n".join([" ".join(words), *["again"] * 5]),
        "few_letters": " ".join(
            f"{word} {number}" for number, word in enumerate(words)
        ),
        "shouting": " ".join(words).upper(),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "teasers": "...\n".join(lines),
    }
    assert set(text_by_rule) == {None, *(rule.name for rule in DEFAULT_RULES)}
    result = apply_quality_rules(
        make_dataframe(spark, list(enumerate(text_by_rule.values())))
    )
    assert sort_rows(result) == sort_rows(
        (doc_id, rule is None, rule) for doc_id, rule in enumerate(text_by_rule)
    )


def test_orders_rules_by_rejection_rate_per_unit_cost(spark):
    rng = random.Random(4)
    docs = make_dataframe(
        spark, [(i, generate_text(rng, 400 + i % 2)) for i in range(600)]
    )
    slow_rule = Rule("slow", "{n_repeat_words} >= 0 AND {n_words} = 400")
    ranked = order_rules(
        docs,
        [Rule("never", "{n_words} < 0"), slow_rule, Rule("cheap", "{n_words} = 400")],
    )
    estimates = {estimate.rule.name: estimate for estimate in ranked}
    assert (
        ranked[0].rule.name,
        ranked[0].rejection_rate,
        estimates["slow"].rejection_rate,
    ) == ("cheap", 0.5, 0)
    assert estimates["slow"].nanoseconds > estimates["cheap"].nanoseconds


def test_rule_evaluation_short_circuits_on_rejection(spark):
    rules = [
        Rule("empty", "{n_words} = 0"),
        Rule("fails_on_empty", "1 / {n_words} > 5"),
    ]
    result = apply_quality_rules(
        make_dataframe(spark, [(1, ""), (2, "a b")]), rules, sample_rows=0
    )
    assert sort_rows(result) == [(1, False, "empty"), (2, True, None)]


def test_quality_verdicts_query_matches_reference_sql_and_labels(spark, corpus):
    result = queries.quality_verdicts(spark, corpus).collect()
    assert sort_rows(result) == run_duckdb_query(queries_sql.QUALITY_VERDICTS, corpus)
    labels = dict(read_table_rows(corpus, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in result
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 0
