"""Tests for main text extraction on synthetic sites with known article content."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.jobs import read_table
from tillhouse.llm.page_outline import parse_outline
from tillhouse.llm.style_tree import extract_main_text

SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <b> </b> <svg> </svg> <!-- <script> < > & ' \" = x".split()


def collect_main_texts(spark, pages, **options):
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&copy 1 < 2", ["<p> &amp; éA © 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><a title="a>b">link</a><style>p{}',
            ["link"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e<hr>f", ["a", "b", "c", "d", "e", "f"]),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button><svg/>e', ["ce"]),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for _, text in parse_outline(html).blocks] == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_parses_arbitrary_html_into_valid_tree(html):
    assert all(
        element.parent < index
        for index, element in enumerate(parse_outline(html).elements)
    )


def test_style_tree_removes_boilerplate_without_markup_hints(spark):
    def build_page(site, page_id, article):
        sidebar = prose(15, page_id // 3 % 3)
        paragraphs = "".join(f"<p>{block}</p>" for block in article[1:])
        return (
            f"https://{site}.example/{page_id}",
            f"<div>{prose(20, site)}</div><div><div><h1>{article[0]}</h1>{paragraphs}<div>Tell a friend</div></div>"
            f"<div>{sidebar}</div></div><div>{prose(150, 'legal')}<div>Visitor {page_id}</div></div>",
        )

    # All articles share one paragraph, and a third of the large site's pages are duplicates.
    articles = [
        [prose(4, n), prose(60, -n), "A line in every article.", prose(30, n / 2)]
        for n in range(1, 24)
    ]
    articles += [articles[-1]] * 10
    pages = [
        build_page("small" if page_id < 3 else "large", page_id, article)
        for page_id, article in enumerate(articles)
    ]
    actual = collect_main_texts(spark, pages, use_markup=False)
    assert actual[3:] == ["\n\n".join(article) for article in articles[3:]]
    assert [text.split("\n\nVisitor")[0] for text in actual[:3]] == [
        "\n\n".join(article) for article in articles[:3]
    ]


def test_single_page_hosts_use_markup_hints(spark):
    article = f"<h1>Title</h1><p>{prose(30, 0)}</p>"
    comment = prose(200, 1)
    layouts = [
        f"<header><h1>Site</h1></header><nav>Home</nav><article>{article}</article><p>Unmarked</p><footer>©</footer>",
        f'<div class="page has-sidebar"><div id="post-7">{article}</div><div class="side-bar widget">More</div></div>',
        f'<main><div>{article}</div><section id="comments"><article><p>{comment}</article></section></main>',
        f'<form><ul><li><a href="/">Home</a></ul><div>{article}<p class="ad">Buy<form>Search</form></div></form>',
        f"<article><header><h1>Title</h1></header><aside>Quote</aside><p>{prose(30, 0)}<footer>Tags</footer></article>",
    ]
    pages = [
        (f"http://site{index}.example", html) for index, html in enumerate(layouts)
    ]
    assert collect_main_texts(spark, pages) == [f"Title\n\n{prose(30, 0)}"] * len(
        layouts
    )


def test_handles_edge_case_pages_and_duplicate_rows(spark):
    long_text = prose(80_000, 0)
    duplicate_html = "<nav>Home</nav><p>Only article</p>"
    rows = [
        (1, None, "<p>a"),
        (2, "no host", "a"),
        (3, "http://a.example", None),
        (4, "http://a.example", ""),
    ]
    rows += [
        (5, "http://b.example", "<div>" * 5000 + long_text),
        (6, "http://c.example", "<nav>Home</nav>"),
    ]
    rows += [(7, "http://d.example", duplicate_html)] * 3 + [
        (None, "HTTP://D.example:80/", duplicate_html)
    ]
    actual = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    expected = ["a", "a", "", "", long_text, "", *["Only article"] * 4]
    assert sorted(actual, key=lambda row: row.page_id or 8) == [
        (*row[:2], text) for row, text in zip(rows, expected)
    ]


def test_extracts_articles_from_sample_pages(spark, test_data):
    def parse_article(html):
        blocks = re.split(
            "<p>|<h1>", html[html.index("<article>") : html.index("</article>")]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    data_dir = str(test_data / "sf0.1")
    pages = [
        (page_id, url, parse_article(html))
        for page_id, url, html in read_table(spark, data_dir, "pages").collect()
    ]
    assert sorted(queries.page_main_text(spark, data_dir).collect()) == sorted(
        (*page, len(page[2])) for page in pages
    )
