"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import jobs
from quayside.llm.html_extraction import (
    extract_main_text,
    host_of,
    extract_page_text,
    select_content_paths,
)
from quayside.operators import joins
from tests.llm.corpus import make_dataframe, get_query_plan, read
from tests.support import evaluate, collect_sorted_rows, sort_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
FILLER_TEXT = "Chatter that goes on and on. " * 20

BOILERPLATE_HTML = f"""
<header><h1>Site</h1>{FILLER_TEXT}</header><nav><ul><li><a href="/">Home<li>{FILLER_TEXT}</ul></nav>
<div class="cookieBanner">{FILLER_TEXT}</div><div id="left-sidebar"><div>{FILLER_TEXT}</div></div>
<aside>{FILLER_TEXT}</aside><form><label>Mail<input></label><textarea><p>x</textarea></form>
<section class="comments"><article>{FILLER_TEXT}</article></section><div hidden>{FILLER_TEXT}</div>
<script>var t = "</p><p>";</script><STYLE>p {{}}</style><!-- <p>old</p> --><footer>Foot</footer>
"""


def render_page(class_suffix, article, comments):
    return (
        f'<div class="page n{class_suffix}"><div class="story s{class_suffix}"><p>{article}</div>'
        f'<div class="talk"><p>{comments}</div></div>'
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"{BOILERPLATE_HTML}<article><h1>A</h1><p>B</article>{BOILERPLATE_HTML}",
            "A\nB",
        ),
        (
            f'{BOILERPLATE_HTML}<div class="has-sidebar"><h1>A</h1><div><p>Story</div></div>',
            "A\nStory",
        ),
        (BOILERPLATE_HTML, ""),
        (
            "<form><div class=nav>N</div><div><h1>A</h1><p>Wrapped</div></form>",
            "A\nWrapped",
        ),
        (
            "<article><header><h1>A</h1></header>B<div class=ad-2>C</div>D</article>",
            "A\nB\nD",
        ),
        (
            "<main><p>A<div><a>x</a> | <a>y</a> | <a>z</a></div><h2 id=menu>B</main>",
            "A\nB",
        ),
        (
            "<p> A\n\t<b>b</b>c <a title='>'>d</a><br>E<p><b>F<p>G</b>",
            "A bc d\nE\nF\nG",
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;1 < 2",
            "<p> &amp; ééé 1 < 2",
        ),
        (
            "<table><tr><td><a>Menu item</a><td><p>Story<ul><li>A<li>B</table>",
            "Story\nA\nB",
        ),
        (
            "<div class=part>One</div><div class=ad>x</div><div class=part>Two</div>",
            "One\nTwo",
        ),
        ("</div>No markup</p><title>T</title><a href='cut off", "No markup"),
        (
            f"<article class=share-on><h1>A</h1>B</article><ol id=commentlist>{FILLER_TEXT}",
            "A\nB",
        ),
        (
            "<div class=commentary><h1>A</h1><p>A story</div><div><p>Longer talk</div>",
            "A\nA story",
        ),
        ("<div>" * 5000 + "Deep", "Deep"),
    ],
    ids=range(14),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_text(page, [])[0] == text


@pytest.mark.parametrize(
    "unseen",
    [
        "<video src=a.mp4><source src=b>No video here</video>",
        "<object><p>Install the plug-in</p></object>",
        "<noframes><p>No frames</p></noframes>",
        "<label>Your name<input></label>",
        '<span aria-hidden="true">#</span>',
        '<div style="DISPLAY : none">Secret</div>',
        '<div style="color: red; visibility: hidden">Secret</div>',
        '<div role="Navigation region">Back</div>',
    ],
)
def test_excludes_hidden_and_non_content_elements(unseen):
    visible = '<p style="backface-visibility: hidden">B</p>'
    assert (
        extract_page_text(f"<article><h1>A</h1>{visible}{unseen}<p>C</article>", [])[0]
        == "A\nB\nC"
    )


@pytest.mark.parametrize("role", ["article", "main"])
def test_aria_role_is_equivalent_to_matching_tag(role):
    content = "<header><h2>Title</h2></header><div><div><p>The story itself</div></div>"
    by_tag = f"<{role}>{content}</{role}>"
    by_role = f"<div role={role}>{content}</div>"
    assert (
        extract_page_text(by_role, [])[0]
        == extract_page_text(by_tag, [])[0]
        == "Title\nThe story itself"
    )


@pytest.mark.parametrize("depth", [300, 50_000])
def test_text_after_deep_nesting_stays_in_its_container(depth):
    page = f"<div class=post><p>Before{'<div>In' * depth}{'</span></div>' * depth}<p>After</div>Out"
    lines = ["Before", *["In"] * depth, "After"]
    assert extract_page_text(page, ["body>div.post"]) == (
        "\n".join(lines),
        "body>div.post",
    )


def test_detects_articles_and_boilerplate_at_any_depth():
    page = f"{'<div>' * 300}{BOILERPLATE_HTML}<article><header><h1>A</h1></header>B<nav>C</nav></article>"
    assert extract_page_text(page, []) == ("A\nB", f"body{'>div' * 300}>article")


def test_decodes_character_references_of_any_length():
    page = f"<p>a&#{'9' * 5000};b&#{'0' * 5000}233;&#{'0' * 5000};"
    assert extract_page_text(page, [])[0] == "a\ufffdbé\ufffd"


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &x", "<p>", "<div ", "</div>", "<!--", "<a>", "<h1>"]
        )
    )
)
def test_malformed_html_produces_trimmed_lines(fragments):
    text, _ = extract_page_text("".join(fragments), ["body>div"])
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_host_from_url(spark):
    urls = ["HTTP://me@A.example:80/x", "//b.example?c", "no url", "", None]
    assert evaluate(spark, urls, "string", host_of) == [
        "a.example",
        "b.example",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_host_content_path_overrides_page_heuristic(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    url = "https://news.example/"
    long_article = "Word " * 200_000 + "end"
    comment_heavy_page = render_page(77, "Brief", FILLER_TEXT)
    cases = [
        (n, url, render_page(n, f"Story {n}", "Hm"), f"Story {n}") for n in range(20)
    ]
    cases += [
        (20, url, comment_heavy_page, "Brief"),
        (21, None, comment_heavy_page, FILLER_TEXT.strip()),
        (22, "https://alone.example/", comment_heavy_page, FILLER_TEXT.strip()),
        (23, url, "<section>Another template</section>", "Another template"),
        (24, url, render_page(5, "", FILLER_TEXT), ""),
        (25, url, render_page(6, long_article, ""), long_article),
        (26, url, None, ""),
        (None, url, "", ""),
        cases[0],
    ]
    pages = make_dataframe(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    assert collect_sorted_rows(select_content_paths(pages)) == [
        ("news.example", ["body>div.n*.page>div.s*.story"])
    ]
    actual = collect_sorted_rows(extract_main_text(pages), "page_id", "url", "text")
    assert actual == sort_rows((page_id, url, text) for page_id, url, _, text in cases)


def test_distinguishes_classes_by_numeric_suffix(spark):
    def render_grid_page(article, comments):
        return (
            f"<div class=col-8><p>{article}</div><div class=col-4><p>{comments}</div>"
        )

    pages = [
        render_grid_page("Brief", FILLER_TEXT),
        *[render_grid_page("A story", "Hm")] * 9,
    ]
    rows = [(n, "http://h.example", page) for n, page in enumerate(pages)]
    actual = collect_sorted_rows(
        extract_main_text(make_dataframe(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert actual == list(enumerate(["Brief", *["A story"] * 9]))


def test_content_path_ties_are_broken_alphabetically(spark):
    rows = [
        (n, "http://h.example", f"<div class={'ba'[n % 2]}>x</div>") for n in range(4)
    ]
    assert select_content_paths(
        make_dataframe(spark, rows, PAGE_SCHEMA)
    ).first().paths == ["body>div.a", "body>div.b"]


def test_empty_input(spark):
    assert extract_main_text(make_dataframe(spark, [], PAGE_SCHEMA)).collect() == []


def test_job_extracts_articles_without_shuffling_pages(spark, medium_dir, capsys):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = read(medium_dir, "pages", "page_id", "html")
    result_df = jobs.extract_articles(spark, medium_dir)
    assert "hashpartitioning" not in get_query_plan(result_df, capsys)
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == sorted(
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    )
