"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from emenda.llm import queries
from emenda.llm.html_extraction import extract_article_lines, extract_main_text
from emenda.llm.html_lines import parse_html_lines, find_shared_lines
from tests.llm.support import sort_rows, make_dataframe, generate_text, read_table_rows

SCHEMA = "page_id long, url string, html string"


def make_page_without_markup_hints(site, paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Welcome to {site}</div><div>{body}<p>Thanks for reading {site}</p></div><div>Imprint of {site}</div>"


def test_page_diff_alone_removes_boilerplate_regardless_of_range_partitioning(spark):
    rng = random.Random(1)
    articles = {
        i: [generate_text(rng, 20) for _ in range(rng.randint(1, 4))] for i in range(45)
    }
    sites = {i: "hot.example" if i % 3 else f"site{i % 9}.example" for i in articles}
    rows = [
        (
            i,
            f"https://{sites[i]}/{i % 7}",
            make_page_without_markup_hints(sites[i], articles[i]),
        )
        for i in sites
    ]
    pages = make_dataframe(spark, rows, SCHEMA)
    baseline, *partitioned = (
        sort_rows(extract_main_text(pages, num_ranges)) for num_ranges in (1, 4, 45)
    )
    assert {page_id: text for page_id, _, text, *_ in baseline} == {
        i: "\n".join(lines) for i, lines in articles.items()
    }
    assert partitioned == [baseline, baseline]


def test_removes_template_slots_with_page_specific_text(spark):
    page = """<div class=a1>Buy {0}</div><div class=b2>Site name</div><h1>Title {0}</h1><div class=c3>Print this</div>
        <div class=d4>The first paragraph of {0}</div><div class=e5>Join us</div><div class=d4>The second of {0}</div>
        <div class=f6>What readers say</div><div class=g7>Reader {0} agrees</div>"""
    result = extract_main_text(
        make_dataframe(
            spark, [(i, f"//a.example/{i}", page.format(i)) for i in range(3)], SCHEMA
        )
    )
    expected = [
        (i, f"Title {i}\nThe first paragraph of {i}\nThe second of {i}")
        for i in range(3)
    ]
    assert sort_rows(result.select("page_id", "text")) == expected


def test_pairs_pages_by_nearest_path_on_same_host(spark):
    urls = [
        "http://a.example/blog/1",
        "https://A.example:8080/blog/2#top",
        "//a.example/shop/1",
        "a.example/shop/2",
    ]
    rows = [
        (i, url, make_page_without_markup_hints("a", [f"text {i}"]))
        for i, url in enumerate([*urls, "http://b.example/shop/3"])
    ]
    result = extract_main_text(make_dataframe(spark, rows, SCHEMA)).select(
        "page_id", "partner_id", "n_shared_lines"
    )
    assert sort_rows(result) == [
        (0, 1, 3),
        (1, 0, 3),
        (2, 3, 3),
        (3, 2, 3),
        (4, None, 0),
    ]


def test_extract_main_text_handles_edge_cases(spark):
    many_lines = [f"line {i}" for i in range(30_000)]
    cases = [
        (1, None, None, ""),
        (2, "http://a.example/1", "", ""),
        (None, "::no url::", "plain &lt; text", "plain < text"),
        *2
        * [
            (
                3,
                "http://b.example/",
                "<div>a repeated row keeps its text</div>",
                "a repeated row keeps its text",
            )
        ],
        (
            4,
            "http://c.example/1",
            "<div>top</div><div>" + "<p><b>".join(many_lines),
            "\n".join(many_lines),
        ),
        (5, "http://c.example/2", "<div>top</div><div><p>short", "short"),
    ]
    result = extract_main_text(
        make_dataframe(spark, [case[:3] for case in cases], SCHEMA)
    ).select("page_id", "url", "text")
    assert sort_rows(result) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a  <b>b</b>\n c&amp;d &#233;<i>e</i><br>f<p>g", ["a b c&d ée", "f", "g"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><p hidden>h</p>kept",
            ["kept"],
        ),
        (f"<![odd]>a&#{'9' * 5000};b", ["a\N{REPLACEMENT CHARACTER}b"]),
        (
            "<form><nav>n</nav><div class='post share-on'><h1>T</h1>a text</div><p class=ad>a</form>",
            ["T", "a text"],
        ),
        (
            "<header>h</header><nav>n</nav><p>kept</p><aside>a</aside><form>f</form><footer>f</footer>",
            ["kept"],
        ),
        (
            "<div class='has-sidebar'><p>kept</p><div id='cookieBanner'>c</div><div class='ad'>a</div></div>",
            ["kept"],
        ),
        (
            "<article><header><h1>T</h1>by me</header><ul><li>x<li>y</ul><article>reply</article></article>z",
            [*"Txy"],
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>see <a href=/>this</a></p><div class=comments><p>no</div>",
            ["see this"],
        ),
    ],
)
def test_extracts_article_from_markup_without_partner_page(page, expected):
    assert extract_article_lines(parse_html_lines(page), set(), set()) == expected


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", "<a b='", "</", "<script>"])
def test_parser_preserves_text_before_truncated_markup(unfinished):
    assert [line.text for line in parse_html_lines("R&D" + unfinished * 50_000)] == [
        "R&D"
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<![",
                "<!--",
                "p",
                "div",
                "a",
                "li",
                " ",
                "&#",
                "9",
                "=",
                "'",
            ]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(
        line.text == " ".join(line.text.split()) != ""
        for line in parse_html_lines("".join(fragments))
    )


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_shared_lines_are_a_longest_common_subsequence(page, other):
    @cache
    def lcs_length(a, b):
        if not (a and b):
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    shared_positions = sorted(find_shared_lines(page, other))
    other_iter = iter(other)
    assert len(shared_positions) == lcs_length(page, other) and all(
        page[position] in other_iter for position in shared_positions
    )


def test_page_texts_query_matches_sample_articles(spark, corpus):
    expected = []
    for page_id, url, page in read_table_rows(
        corpus, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(
        queries.page_texts(spark, corpus).drop("partner_id", "n_shared_lines")
    ) == sort_rows(expected)
