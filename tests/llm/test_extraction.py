"""Tests for HTML text extraction. All pages defined in this file are synthetic."""

import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from tablemirror.llm.extraction import extract_main_text, extract_host
from tablemirror.llm.html_blocks import ParsedPage
from tablemirror.llm.queries import extract_page_texts, read
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset, make_df

PAGE_SCHEMA = "page_id long, url string, html string"

CASES = {
    "references": (
        "<p>a &amp; b&nbsp;&#x1F600; &lt;i&gt; 1 < 2</p>",
        "a & b 😀 <i> 1 < 2",
    ),
    "long references": (
        f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65; &#{'0' * 5_000};",
        "� A �",
    ),
    "white space": (
        "<p> one\n\t<b>t</b>wo<br>three </p><p> </p>four",
        "one two three\nfour",
    ),
    "code": (
        '<title>t</title><SCRIPT>"</p>"</Script><style>p{}</style>x<!-- <p>y -->',
        "x",
    ),
    "slashes": (
        '<script src=/code/>x = 1</script>a<script src="b.js"/>b<svg/>c',
        "abc",
    ),
    "attributes": ("""<p title="a > b" data-x='>'>one</p>""", "one"),
    "unclosed": (
        "<article><p><b>one<br><p>two<ul><li>a<li>b</article>end",
        "one\ntwo\na\nb",
    ),
    "cut off": ("<p>one</div></p></p><p>two<script>never closed", "one\ntwo"),
    "furniture": (
        "<nav>a</nav><p>text</p><aside>b</aside><form>c</form><footer>d",
        "text",
    ),
    "named": (
        '<article><p>a</p><div class="ad-slot">buy</div><p>b<span hidden>c</span>',
        "a\nb",
    ),
    "nested": (
        '<p>a <span class="ad"><span>x</span> buy</span> b<svg><svg></svg>y</svg>',
        "a b",
    ),
    "comments": (
        '<main><article>story</article><div id="comments"><article>a far longer reply</article>',
        "story",
    ),
    "headline": (
        "<article><header><h1>Title</h1>by me</header><p>text</article>",
        "Title\ntext",
    ),
    "wrapper": (
        '<form><div class="has-sidebar"><main>story</main><aside>x</aside>',
        "story",
    ),
    "unmarked": (
        '<div><a href="/">home</a></div><div><h1>Title</h1><p>a long story</p></div><div>end</div>',
        "Title\na long story",
    ),
    "unmarked comments": (
        "<main><div><h2>Title</h2><p>the story<p>goes on</div><div>"
        + "<div><p>me too</div>" * 5,
        "Title\nthe story\ngoes on",
    ),
    "sections": (
        '<div><h1>Title</h1><div><p>a long first part</div><div><h2 id="social-life">b</h2>c</div>',
        "Title\na long first part\nb\nc",
    ),
    "table layout": (
        "<table><tr><td>side<td><h1>Title</h1><p>see <a href=x>this long link</a><tr><td>end",
        "Title\nsee this long link",
    ),
    "named article": (
        '<p>some other text<article class="comments-open"><h1>T</h1>a',
        "T\na",
    ),
    "deep": ("<div>" * 20_000 + "deep", "deep"),
    "long": ("<article>" + "<p>same</p>" * 20_000, "\n".join(["same"] * 20_000)),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text_from_single_page(case):
    html, expected = CASES[case]
    assert ParsedPage(html).main_text()[0] == expected


def make_templated_page(article, *extra_paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article text."""
    paragraphs = "".join(f"<p>{text}</p>" for text in (article, *extra_paragraphs))
    return (
        f'<div class="c{len(article)}"><div>Welcome to the site</div></div>'
        f"<div>{paragraphs}<div><p>Join us</p></div></div><p>All rights reserved</p>"
    )


@pytest.mark.parametrize("joined_by_shuffle", [False, True])
def test_removes_only_per_host_boilerplate(spark, request, joined_by_shuffle):
    if joined_by_shuffle:
        request.getfixturevalue("no_broadcasts")
    articles = {
        n: ["story " + "x" * n, *["a common quote"] * (n % 2)] for n in range(1, 11)
    }
    articles |= {n: articles[2] for n in range(11, 100)}
    rows = [
        (n, f"https://Site.example/{n}", make_templated_page(*article))
        for n, article in articles.items()
    ]
    rows.append((0, "https://other.example/", make_templated_page("alone")))
    actual = dict(
        extract_main_text(make_df(spark, PAGE_SCHEMA, *rows))
        .select("page_id", "text")
        .collect()
    )
    assert actual.pop(0) == "Welcome to the site\nalone\nJoin us\nAll rights reserved"
    assert actual == {n: "\n".join(article) for n, article in articles.items()}


def make_dynamic_page(page_id, article, comment="me too"):
    """Build a page with page-specific boilerplate text and non-semantic class names and IDs."""
    comments = f'<div class="u"><p>{comment} {page_id}</p></div>' * (1 + page_id % 3)
    return (
        f'<body><div class="x"><p>offer {page_id}</p></div>'
        f'<div class="y"><h1>Title {page_id}</h1><p>{article}</p></div>'
        f'<div class="z" id="t{page_id}">{comments}</div></body>'
    )


def extract_single_host_texts(spark, pages):
    rows = [(n, f"//site.example/{n}", html) for n, html in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(make_df(spark, PAGE_SCHEMA, *rows)).collect()
        )
    ]


def test_removes_structural_boilerplate_with_varying_text(spark):
    articles = ["short", *(f"story {n}, which has some length" for n in range(19))]
    pages = [make_dynamic_page(n, article) for n, article in enumerate(articles)]
    pages[0] = make_dynamic_page(
        0, "short", "a comment that is far longer than the story"
    )
    assert "comment" in ParsedPage(pages[0]).main_text()[0]
    assert extract_single_host_texts(spark, pages) == [
        f"Title {n}\n{text}" for n, text in enumerate(articles)
    ]


def test_preserves_article_resembling_boilerplate_in_rare_layout(spark):
    common_pages = [
        make_dynamic_page(n, f"story {n}, which has some length") for n in range(19)
    ]
    rare_page = (
        '<body><h1>Title</h1><div class="x"><p>the story</p><p>goes on</p></div></body>'
    )
    assert (
        extract_single_host_texts(spark, [rare_page, *common_pages])[0]
        == "Title\nthe story\ngoes on"
    )


def test_preserves_teaser_like_block_inside_article_tag(spark):
    def make_page(n, extra_html=""):
        teaser = f"<article><div><p>more {n}</p></div></article>"
        return f"<article><h1>Title {n}</h1><p>story {n} of some length</p>{extra_html}</article>{teaser}"

    pages = [make_page(0, "<div><p>a fact</p></div>"), *map(make_page, range(1, 20))]
    assert (
        extract_single_host_texts(spark, pages)[0]
        == "Title 0\nstory 0 of some length\na fact"
    )


def test_extracts_host_from_url(spark):
    expected = {
        "HTTP://me:pw@A.example:80/b?c#d": "a.example",
        "//a.example?q=http://b.example": "a.example",
        "a.example:8080/path": "a.example",
        "/only/a/path": None,
        "": None,
    }
    urls_df = make_df(spark, "url string", *[(url,) for url in expected])
    assert dict(urls_df.select("url", extract_host(F.col("url"))).collect()) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (None, None, "a"),
        *[(3, "//h", "b")] * 9,
    ]
    result_df = extract_main_text(
        with_clashing_columns(make_df(spark, PAGE_SCHEMA, *rows))
    )
    assert to_multiset(result_df) == to_multiset(
        (n, url, html or "", 0) for n, url, html in rows
    )
    assert extract_main_text(make_df(spark, PAGE_SCHEMA)).collect() == []


def test_extracts_complete_articles_from_corpus(spark, given_export):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.S)[1]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read(spark, given_export, "pages").collect()
    expected = [
        (n, url, extract_article(html), len(extract_article(html)))
        for n, url, html in pages
    ]
    result_df = extract_page_texts(spark, given_export)
    assert to_multiset(result_df.drop("n_template_blocks")) == to_multiset(expected)
    assert result_df.filter("n_template_blocks > 0").count() > len(pages) / 2
