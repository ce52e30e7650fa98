import random

import pytest
from pyspark.sql.functions import col, struct

from emenda.llm import queries
from emenda.llm.addresses import extract_domain, extract_host, extract_domain_suffix
from emenda.llm.language import (
    UNKNOWN,
    LanguageModel,
    extract_declared_language,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    sort_rows,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

AMBIGUOUS_TEXT = "qqq vvv qqq vvv"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Train a model on two synthetic languages in which the words of AMBIGUOUS_TEXT are about equally frequent."""
    rng = random.Random(1)
    rows = [
        (f"{generate_text(rng, 60, language)} {AMBIGUOUS_TEXT}", language)
        for language in SYLLABLES
        for _ in range(50)
    ]
    return train_language_model(
        make_dataframe(
            spark,
            [*rows, (None, "ta"), ("unlabelled", None)],
            "text string, lang string",
        )
    )


def test_metadata_signals_resolve_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    rng = random.Random(2)
    language_by_host = dict.fromkeys(["a.one.com", "a.three.com", "a.x.ta"], "ta")
    language_by_host |= dict.fromkeys(["b.one.com", "a.two.com", "a.x.ul"], "ul")
    corpus = [
        (generate_text(rng, 30, language), host, None, language)
        for host, language in language_by_host.items()
        for _ in range(20)
    ]
    cases = [
        (AMBIGUOUS_TEXT, host, None, language)
        for host, language in language_by_host.items()
    ]
    cases += [
        (AMBIGUOUS_TEXT, "https://new.two.com/x", None, "ul"),
        (AMBIGUOUS_TEXT, "new.three.com", None, "ta"),
    ]
    cases += [
        (AMBIGUOUS_TEXT, f"unseen.{language}", None, language) for language in SYLLABLES
    ]
    cases += [(AMBIGUOUS_TEXT, None, language, language) for language in SYLLABLES]
    cases += [(generate_text(rng, 30, "ul"), "a.x.ta", "ta", "ul")]
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(corpus + cases)]
    docs = make_dataframe(
        spark, rows, "doc_id long, text string, url string, tag string"
    )
    result = identify_languages(
        docs, model, address_col="url", declared_col="tag", min_confidence=0.6
    )
    expected = [(doc_id, case[3], True) for doc_id, case in enumerate(corpus + cases)]
    assert sort_rows(result.select("doc_id", "language", "kept")) == sort_rows(expected)


def test_identify_languages_handles_edge_cases(spark, model):
    rows = [*make_edge_case_rows(), (60, "12 + 34"), (61, "совсем другой язык")]
    result = identify_languages(make_dataframe(spark, rows), model).collect()
    assert len(result) == len(rows)
    predictions = {row.doc_id: (row.language, row.kept) for row in result}
    assert {predictions[doc_id] for doc_id in (-2, -1, 0, 3, 60, 61)} == {
        (UNKNOWN, False)
    }
    assert {predictions[doc_id] for doc_id in (5, 6, 7, 50, None)} == {("ta", True)}


def test_model_trained_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_dataframe(
        spark,
        [(1, "some words", None), (2, "...", None)],
        "doc_id long, text string, lang string",
    )
    assert sort_rows(
        identify_languages(docs, train_language_model(docs)).select("doc_id", "kept")
    ) == [(1, True), (2, False)]


def test_extracts_url_parts_and_declared_language(spark):
    expected_url_parts = {
        "https://me@Blog.Example.co.uk:80/a?b": (
            "blog.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        "example.de": ("example.de", "example.de", "de"),
        "http://10.0.0.1/": ("10.0.0.1", "10.0.0.1", ""),
        "feed7": ("feed7", "feed7", ""),
        None: ("", "", ""),
    }
    host = extract_host(col("value"))
    df = make_dataframe(
        spark, [(value,) for value in expected_url_parts], "value string"
    )
    url_parts = df.select(
        "value", struct(host, extract_domain(host), extract_domain_suffix(host))
    )
    assert dict(url_parts.collect()) == expected_url_parts
    expected_languages = {
        "<HTML class=x LANG='de-AT'>": "de",
        '<meta content="fr" http-equiv="Content-Language">': "fr",
    }
    expected_languages["<p lang=es>"] = None
    df = make_dataframe(
        spark, [(value,) for value in expected_languages], "value string"
    )
    assert (
        dict(df.select("value", extract_declared_language(col("value"))).collect())
        == expected_languages
    )


def test_identifies_language_of_held_out_documents(spark, corpus):
    docs = queries.read_documents(spark, corpus)
    held_out = docs.filter("doc_id % 2 = 1")
    result = identify_languages(
        held_out,
        train_language_model(docs.filter("doc_id % 2 = 0")),
        address_col="source",
    )
    assert (
        result.join(held_out, "doc_id")
        .selectExpr("avg(int(kept AND language = lang))")
        .first()[0]
        >= 0.98
    )


def test_page_languages_query_matches_language_in_url_path(spark, corpus):
    expected = {
        page_id: url.split("/")[3]
        for page_id, url in read_table_rows(corpus, "pages", "page_id", "url")
    }
    result = queries.page_languages(spark, corpus).collect()
    assert len(result) == len(expected)
    assert sum(row.language == expected[row.page_id] for row in result) >= 0.98 * len(
        result
    )
