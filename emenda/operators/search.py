"""Look up objects by key or search term, including batch search over a request log."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    like,
    lit,
    lower,
    regexp_replace,
)

from emenda.functions.text import WHITE_SPACE, quote, trim_whitespace
from emenda.operators.layer import Layer, visibility_sql
from emenda.operators.reconcile import get_provenance
from emenda.plans.keyed import aggregate, join_lookup, union_all
from emenda.plans.staging import stage, stage_with_metrics

PAGE_SIZE = 200
NGRAM_LENGTH = 3


def objects_exist(layer: Layer, requests: DataFrame) -> DataFrame:
    """Return the state (visible, deleted or unknown) and request count of each key in ``requests``."""
    keys = layer.spec.keys
    request_counts = aggregate(
        requests.dropna(subset=keys), keys, requests="count(DISTINCT seq)"
    )
    visibility = visibility_sql("state")
    return request_counts.join(layer.key_states(), keys, "left").selectExpr(
        *keys,
        f"{visibility} AS state",
        f"{visibility} = 'visible' AS is_visible",
        "requests",
    )


def get_objects(layer: Layer, requests: DataFrame) -> DataFrame:
    """Join each row of ``requests`` to its object's provenance. ``object_origin`` is null for unmatched keys."""
    keys = layer.spec.keys
    return join_lookup(
        requests,
        get_provenance(layer.only(requests.selectExpr(*keys).distinct())),
        keys,
    )


def search_objects(objects: DataFrame, term: str, columns: Sequence[str]) -> DataFrame:
    """Return the objects that contain the trimmed ``term`` in any of ``columns``, ignoring case.

    Terms use LIKE syntax: ``%`` matches any sequence of characters, ``_`` matches a single character, and a backslash
    escapes the next character.
    """
    term = term.strip(WHITE_SPACE)
    return (
        objects.filter(
            _matches_any_column(
                [lower(name) for name in columns], _build_like_pattern(lit(term))
            )
        )
        if term
        else objects
    )


def list_objects(
    objects: DataFrame, keys: Sequence[str], limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of objects in key order. Spark uses a per-task top-k instead of a full sort."""
    return objects.orderBy(*keys).limit(limit)


def extract_search_terms(requests: DataFrame) -> DataFrame:
    """Return each distinct trimmed search ``term`` in a request log. A null term becomes the empty string."""
    term = trim_whitespace("coalesce(search_term, '')")
    return requests.filter("op = 'search'").selectExpr(f"{term} AS term").distinct()


def get_search_pages(
    objects: DataFrame,
    terms: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of results for each ``term``, with ``page_position`` and ``total_matches``.

    Candidates are prefiltered by joining on the term's anchor, the last n-gram of its longest literal substring.
    Matches are staged as keys rather than full rows, and at most one page per task and term is shuffled.
    """
    text_columns = [f"_lower_{name}" for name in columns]
    order_by = ", ".join(keys)
    lowercased = objects.selectExpr(
        *keys, *[f"lower({name}) AS _lower_{name}" for name in columns]
    )
    patterns, metrics = stage_with_metrics(
        _with_pattern_and_anchor(terms), bare="count_if(anchor IS NULL)"
    )
    search_text = f"concat_ws('%', {', '.join(text_columns)})"
    ngram_exprs = [
        f"regexp_extract_all({search_text}, '(?s)(?=(.{{{n}}})).', 1)"
        for n in range(1, NGRAM_LENGTH + 1)
    ]
    anchor_expr = f"explode(array_distinct(concat({', '.join(ngram_exprs)}))) AS anchor"
    object_ngrams = lowercased.selectExpr("*", "1L AS _stands_for", anchor_expr)
    candidates = [join_lookup(object_ngrams, patterns, ["anchor"], "inner")]
    if metrics["bare"]:
        candidates.append(
            _get_wildcard_candidates(
                lowercased,
                patterns.filter("anchor IS NULL"),
                text_columns,
                order_by,
                limit,
            )
        )
    matches = stage(
        union_all(candidates)
        .filter(_matches_any_column(text_columns, col("pattern")))
        .select("term", *keys, "_stands_for")
    )

    position = (
        f"row_number() OVER (PARTITION BY term ORDER BY {order_by}) AS page_position"
    )
    pages = matches.selectExpr("term", position, *keys).filter(
        f"page_position <= {limit}"
    )
    totals = aggregate(matches, ["term"], total_matches="sum(_stands_for)")
    pages = join_lookup(pages.join(totals, "term"), objects, keys, "inner")
    return pages.select("term", "page_position", *objects.columns, "total_matches")


def _build_like_pattern(term: Column) -> Column:
    """Build a term's LIKE pattern, dropping backslashes before ordinary characters because Spark rejects them."""
    contains_pattern = lower(format_string("%%%s%%", term))
    return regexp_replace(contains_pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def _matches_any_column(columns: Sequence[Column | str], pattern: Column) -> Column:
    return reduce(or_, [like(column, pattern) for column in columns])


def _with_pattern_and_anchor(terms: DataFrame) -> DataFrame:
    """Add each term's ``pattern`` and ``anchor``. The anchor is null for wildcard-only terms."""
    literal_segments = (
        f"regexp_extract_all(pattern, {quote(r'(?s)(?:[^%_\\]|\\.)++')}, 0)"
    )
    unescaped = f"regexp_replace(run, {quote(r'(?s)\\(.)')}, '$1')"
    longest_literal = f"array_max(transform({literal_segments}, run -> struct(length({unescaped}), {unescaped} AS run))).run"
    patterns = terms.withColumn("pattern", _build_like_pattern(col("term")))
    return patterns.selectExpr(
        "*", f"right({longest_literal}, {NGRAM_LENGTH}) AS anchor"
    )


def _get_wildcard_candidates(
    objects: DataFrame,
    terms: DataFrame,
    text_columns: Sequence[str],
    order_by: str,
    limit: int,
) -> DataFrame:
    """Return candidates for wildcard-only terms, which only require a minimum text length.

    One page of objects per length is sufficient. Its first row holds the total count for that length in ``_stands_for``.
    """
    length_exprs = [f"coalesce(length({column}), -1)" for column in text_columns]
    with_length = objects.selectExpr(
        "*", f"greatest(-1, {', '.join(length_exprs)}) AS _length"
    )
    ranked = with_length.selectExpr(
        "*", f"row_number() OVER (PARTITION BY _length ORDER BY {order_by}) AS _rank"
    )
    pages = ranked.filter(f"_rank <= {limit}").join(
        aggregate(with_length, ["_length"], _all="count(*)"), "_length"
    )
    pages = pages.selectExpr(
        *objects.columns, "_length", "IF(_rank = 1, _all, 0) AS _stands_for"
    )
    term_lengths = terms.selectExpr("*", "length(replace(pattern, '%')) AS _needed")
    min_lengths = term_lengths.selectExpr("collect_set(_needed)").scalar()
    candidates = pages.withColumn("_needed", explode(min_lengths)).filter(
        "_length >= _needed"
    )
    return join_lookup(candidates, term_lengths, ["_needed"], "inner")
