"""Extract the main text of web pages by diffing each page against those with the nearest URLs on the same host.

Pages are sorted by host and path. Each page's lines are aligned with its neighbours' by longest common subsequence, and
shared lines are removed as the site template. Boilerplate that varies between pages, such as rotating adverts and
comments, is then detected from the markup. For a host with a single page, extraction relies on markup alone.

Pages are range-partitioned evenly regardless of host boundaries, so a large host is spread over many tasks. The first
and last page of each partition are replicated to the adjacent one, so the result is independent of the partitioning.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from emenda.llm.addresses import extract_host, extract_path
from emenda.llm.batches import map_rows
from emenda.llm.corpus import quoted_col, get_shuffle_partitions
from emenda.llm.html_lines import (
    BODY,
    FURNITURE,
    HEADING,
    IN_ARTICLE,
    IN_MAIN,
    LINK,
    TITLE,
    Line,
    parse_html_lines,
    find_shared_lines,
)
from emenda.plans.keyed import aggregate

_PAGE_SORT_KEYS = ["host", "path", "tie"]


class _Page(NamedTuple):
    host: str
    path: str
    page_id: int | None
    url: str | None
    is_guest: bool
    lines: list[Line]


def extract_main_text(
    pages: DataFrame,
    n_partitions: int | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``partner_id`` (the page diffed against) and ``n_shared_lines`` per row.

    The text is the article's blocks in page order, joined by newlines. Null or empty HTML gives an empty text, and a
    page without a host has no partner. Equal URLs are ordered by id. A neighbour with an identical article, such as a
    duplicate row, is not used as a partner. ``n_partitions`` defaults to the session's shuffle partitions.
    """
    url = make_valid_utf8(quoted_col(url_col).cast("string"))
    keyed_pages = pages.select(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        coalesce(quoted_col(id_col).cast("long"), lit(0)).alias("tie"),
        quoted_col(id_col).cast("long").alias("page_id"),
        url.alias("url"),
        make_valid_utf8(coalesce(quoted_col(html_col).cast("string"), lit(""))).alias(
            "html"
        ),
    )
    min_keys, max_keys = _compute_range_bounds(
        keyed_pages, n_partitions or get_shuffle_partitions(pages.sparkSession)
    )

    def parse_and_route(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *page, html in rows:
            key = tuple(page[: len(_PAGE_SORT_KEYS)])
            lines = parse_html_lines(html)
            texts, flags, containers = zip(*lines) if lines else ((), (), ())
            partition_id = min(bisect_left(max_keys, key), len(max_keys) - 1)
            for offset, should_emit in (
                (0, True),
                (-1, key == min_keys[partition_id]),
                (1, key == max_keys[partition_id]),
            ):
                if should_emit and 0 <= partition_id + offset < len(max_keys):
                    yield partition_id + offset, *page, offset != 0, "\n".join(
                        texts
                    ), bytes(flags), containers

    page_schema = (
        "host string, path string, tie long, page_id long, url string, is_guest boolean"
    )
    parsed = map_rows(
        keyed_pages,
        parse_and_route,
        f"part int, {page_schema}, texts string, marks binary, boxes array<int>",
        at_once=64,
    )
    ordered = (
        parsed.repartitionById(max(1, len(max_keys)), "part")
        .sortWithinPartitions(*_PAGE_SORT_KEYS)
        .drop("part", "tie")
    )
    schema = (
        "page_id long, url string, text string, partner_id long, n_shared_lines int"
    )
    return map_rows(ordered, _diff_adjacent_pages, schema, at_once=64)


def extract_article_lines(
    lines: Sequence[Line], shared: set[int], shared_with_all: set[int]
) -> list[str]:
    """Return the article's lines, given the positions ``shared`` with the nearest page and with all neighbours.

    Shared lines are removed. Articles can quote one another, however, so a shared line is kept if it is marked up as
    article body. In the container with the most unshared text, a line is removed only if every neighbour has it.
    """
    container_sizes = Counter()
    for position, line in enumerate(lines):
        if position not in shared and not line.marks & (FURNITURE | LINK):
            container_sizes[line.box] += len(line.text)
    body_container = max(container_sizes, key=container_sizes.get, default=None)

    def is_content(position: int, line: Line) -> bool:
        is_template = not line.marks & BODY and position in (
            shared_with_all if line.box == body_container else shared
        )
        is_menu = line.marks & (LINK | HEADING | BODY) == LINK
        return not (is_template or is_menu or line.marks & FURNITURE)

    segments = groupby(enumerate(lines), lambda indexed_line: is_content(*indexed_line))
    segments = [[line for _, line in group] for is_kept, group in segments if is_kept]
    return [
        line.text
        for line in _find_semantic_article_lines(list(chain(*segments)))
        or _trim_to_article(segments, body_container)
    ]


def _find_semantic_article_lines(lines: list[Line]) -> list[Line]:
    """Return the lines in ``<article>``, falling back to ``<main>``. Short, untitled content is skipped as a teaser."""
    for region_flag in (IN_ARTICLE, IN_MAIN):
        region_lines = [line for line in lines if line.marks & region_flag]
        has_title = any(
            line.marks & (HEADING | LINK) == HEADING or line.marks & TITLE
            for line in region_lines
        )
        if has_title or 5 * sum(len(line.text) for line in region_lines) > sum(
            len(line.text) for line in lines
        ):
            return region_lines
    return []


def _trim_to_article(
    segments: list[list[Line]], body_container: int | None
) -> list[Line]:
    """Drop leading and trailing template-delimited segments with no title or body text, such as advert slots."""
    article_indices = [
        i
        for i, lines in enumerate(segments)
        if any(line.box == body_container or line.marks & TITLE for line in lines)
    ]
    return list(
        chain(
            *(
                segments[article_indices[0] : article_indices[-1] + 1]
                if article_indices
                else segments
            )
        )
    )


def _compute_range_bounds(
    keyed_pages: DataFrame, n_partitions: int
) -> tuple[list[tuple], list[tuple]]:
    """Return the minimum and maximum key of each range partition, reading only the sort key columns."""
    key = f"struct({', '.join(_PAGE_SORT_KEYS)})"
    partitioned = (
        keyed_pages.select(*_PAGE_SORT_KEYS)
        .repartitionByRange(n_partitions, *_PAGE_SORT_KEYS)
        .selectExpr("*", "spark_partition_id() AS part")
    )
    bounds = sorted(
        aggregate(
            partitioned, ["part"], first=f"min({key})", last=f"max({key})"
        ).collect()
    )
    return [tuple(row["first"]) for row in bounds], [
        tuple(row["last"]) for row in bounds
    ]


def _diff_adjacent_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Diff each page in a sorted partition against its neighbours, using a sliding window of three pages."""
    pages = (
        _Page(*page, list(map(Line, texts.split("\n"), flags, containers)))
        for *page, texts, flags, containers in rows
    )
    prev_page = page = None
    for next_page in chain(pages, [None]):
        if page and not page.is_guest:
            yield _extract_page_text(
                page,
                [
                    other
                    for other in (prev_page, next_page)
                    if other and other.host == page.host != ""
                ],
            )
        prev_page, page = page, next_page


def _extract_page_text(page: _Page, neighbours: list[_Page]) -> tuple:
    texts = [line.text for line in page.lines]
    content_positions = {
        position
        for position, line in enumerate(page.lines)
        if not line.marks & FURNITURE
    }
    neighbours.sort(key=lambda other: -len(commonprefix([page.path, other.path])))
    alignments = [
        (other.page_id, find_shared_lines(texts, [line.text for line in other.lines]))
        for other in neighbours
    ]
    partners = [
        (partner_id, shared)
        for partner_id, shared in alignments
        if not content_positions <= shared
    ] or [(None, set())]
    (partner_id, shared), (_, shared_with_farthest) = partners[0], partners[-1]
    text = "\n".join(
        extract_article_lines(page.lines, shared, shared & shared_with_farthest)
    )
    return page.page_id, page.url, text, partner_id, len(shared)
