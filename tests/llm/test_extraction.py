"""Tests for main text extraction from HTML pages. All sites are synthetic."""

from __future__ import annotations

import html
import re
from functools import cache
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import generate_text, stored, table
from wayline.llm import plans
from wayline.llm.extraction import find_common_lines, extract_main_text
from wayline.llm.markup import extract_outline

PAGES_SCHEMA = "page_id bigint, url string, html string"


def run_extraction(spark, rows):
    return {
        row.page_id: row.text
        for row in extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect()
    }


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if a[i] == b[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    aligned = [key for key, is_common in zip(a, find_common_lines(a, b)) if is_common]
    b_iter = iter(b)
    assert len(aligned) == lcs_length(0, 0) and all(key in b_iter for key in aligned)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a &amp;\n\t b&#33;<p><b>c<br>d</b> e<script>'</p>x'</script><style>y</style><!-- z -->",
            ["a & b!", "c", "d e"],
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>a<footer>f</footer></article><p>x",
            ["T", "a"],
        ),
        (
            "<article><h1>T</h1>a<div class='adSlot'>x</div><form>y</form><article>z</article>b</article>",
            ["T", "a", "b"],
        ),
        (
            "<form><div id=sidebar-wrap><article class='has-comments'><h1>T</h1>a</article></div></form>",
            ["T", "a"],
        ),
        (
            "<h1>T</h1><article>a</article><section id=comments><article>x</article></section>",
            ["T", "a"],
        ),
        (
            "<div>x</div><main><ul><li>a<li><a>menu</a></ul><p hidden>y<p role=alert>z<p>b</main>",
            ["a", "b"],
        ),
        (
            "<p>x<article class='post comments-open'><p>a</article><article class=comment>y</article>",
            ["a"],
        ),
        (
            "<div class=content-sidebar-wrap><p>The text<div class=sidebar>A far longer aside</div></div>",
            ["The text"],
        ),
        (
            "<form><p>The whole story<div class=cookie-law>Agree</div></form>",
            ["The whole story"],
        ),
        ("<p>The whole story<form>Search</form>", ["The whole story"]),
        (
            "<article><h2 id=related-work>R</h2><section id=social-impact>s</section><ul class=related-posts>x",
            ["R", "s"],
        ),
        (
            "<main><p>See <a>the full report of the committee</a>.<p><a>Next page</a>",
            ["See the full report of the committee."],
        ),
        (
            "<![odd[ x ]]>a &#" + "9" * 5000 + ";" + "<div>" * 5000 + "</span>b",
            ["a �", "b"],
        ),
    ],
)
def test_extracts_content_lines_from_html(page, lines):
    assert extract_outline(page).lines == lines


def test_detects_boilerplate_without_semantic_markup_by_comparing_pages(strained):
    def make_page(site, i):
        return f"<title>{i}</title><div>Welcome to {site}</div><div class=c><p>{generate_text(9, i)}<p>Rate this!<p>{generate_text(9, 1000 + i)}</div><div>Bye"

    rows = [
        (
            i,
            f"https://{'ab'[i % 10 == 0]}.example/news/{i}",
            make_page("ab"[i % 10 == 0], i),
        )
        for i in range(100)
    ]
    single_page_site_row = (100, "https://c.example/", make_page("a", 100))
    texts = run_extraction(strained, [*rows, single_page_site_row])
    assert texts.pop(100).startswith("Welcome to a\n")
    assert texts == {
        i: f"{generate_text(9, i)}\n{generate_text(9, 1000 + i)}" for i in range(100)
    }


def test_keeps_shared_phrases_and_removes_boilerplate_within_articles(spark):
    def make_page(*lines):
        return f"<article><h1>{lines[0]}</h1>{''.join(f'<p>{line}' for line in lines[1:])}<p class=k>Follow us</article>"

    articles = [
        ("One", "A stock phrase.", generate_text(30, 1)),
        ("Two", "A stock phrase.", generate_text(30, 2)),
    ]
    articles += [articles[1], ("Three", generate_text(30, 3))]
    texts = run_extraction(
        spark,
        [
            (i, f"http://a.example/{i}", make_page(*lines))
            for i, lines in enumerate(articles)
        ],
    )
    assert texts == {i: "\n".join(lines) for i, lines in enumerate(articles)}


@pytest.mark.parametrize("n_words", [3, 40])
def test_removes_boilerplate_from_short_and_duplicate_articles(strained, n_words):
    boilerplate = "<p class=k>Follow us for more of the stories that you like best"
    rows = [
        (
            i,
            f"http://a.example/{i}",
            f"<article><h1>T{i}</h1><p>{generate_text(n_words, i)}{boilerplate}",
        )
        for i in (1, 2, 2, 2, 3)
    ]
    actual = (
        extract_main_text(table(strained, rows, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert sorted(actual) == [
        (i, f"T{i}\n{generate_text(n_words, i)}") for i, *_ in rows
    ]


def test_page_pairing_and_boilerplate_removal_match_reference_implementation(strained):
    rng = Random(1)
    page_counts = {"big": 90, "small": 6, "pair": 2, "alone": 1}
    # Each block in a page has a unique CSS class, so the longest common subsequence of two pages is their shared blocks.
    pages = {
        (site, f"/{rng.random()}"): [
            (n, rng.choice([f"stock {n}", generate_text(6, rng.random())]))
            for n in range(5)
        ]
        + [(5, generate_text(8, rng.random()))]
        for site, n_pages in page_counts.items()
        for _ in range(n_pages)
    }
    sorted_keys = sorted(pages)
    rows = []
    expected = {}
    for page_id, (site, path) in enumerate(pages):
        index, blocks = sorted_keys.index((site, path)), pages[site, path]
        neighbours = [
            pages[key]
            for key in sorted_keys[max(index - 1, 0) : index + 2]
            if key[0] == site and key[1] != path
        ]
        expected[page_id] = "\n".join(
            block[1]
            for block in blocks
            if not any(block in neighbour for neighbour in neighbours)
        )
        rows.append(
            (
                page_id,
                f"https://{site}.example{path}",
                "".join(f"<div class=b{n}>{text}</div>" for n, text in blocks),
            )
        )
    assert run_extraction(strained, rows) == expected


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(5, i) for i in range(20_000)]
    rows = [
        (1, None, "<p>same<p>one"),
        (2, "no url", "<p>same<p>two"),
        (3, "http://a.example/x", None),
        (None, "http://a.example/y", ""),
        (4, "http://a.example/z", "<p>twice"),
        (4, "http://a.example/z", "<p>twice"),
        (5, "http://b.example/1", "<p>".join(["top", *paragraphs[:10_000], "end"])),
        (6, "http://B.example/2", "<p>".join(["top", *paragraphs[10_000:], "end"])),
    ]
    expected_long_texts = {
        5: "\n".join(paragraphs[:10_000]),
        6: "\n".join(paragraphs[10_000:]),
    }
    assert run_extraction(spark, rows) == {
        1: "same\none",
        2: "same\ntwo",
        3: "",
        None: "",
        4: "twice",
        **expected_long_texts,
    }
    assert run_extraction(spark, []) == {}


def test_plan_returns_exact_article_text(spark, small_dir):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        (
            row["page_id"],
            row["url"],
            text := extract_article_text(row["html"]),
            len(text),
        )
        for row in stored(small_dir, "pages")
    }
    assert set(plans.page_texts(spark, small_dir).collect()) == expected
