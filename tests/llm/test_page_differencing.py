"""Tests for main text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanstrata.llm.alignment import longest_common_subsequence
from loanstrata.llm.html_lines import extract_text_lines
from loanstrata.llm.page_differencing import extract_main_text
from tests.llm.corpora import documents, prose, text
from tests.support.compare import assert_rows_equal

SCHEMA = "page_id BIGINT, url STRING, html STRING"
LINES = st.lists(st.integers(0, 4), max_size=25)


def make_unmarked_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [
        "Example Times",
        f"More from {section}",
        *paragraphs,
        "Printed on electrons",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@given(LINES, LINES, st.sampled_from([4, 10**6]))
def test_alignment_is_a_longest_common_subsequence(left, right, max_cells):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths = list(lengths)
        for j, right_line in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_line == right_line
                else max(prev_lengths[j + 1], lengths[j])
            )
    positions = longest_common_subsequence(left, right, max_cells)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lengths[-1]
    assert all(left[position] in remaining for position in positions)


@pytest.mark.parametrize(
    ("html", "kept"),
    [
        (
            "<title>t</title><script>x='</p>'</script><p> a\n &amp;amp; <b>b</b>c<br>d<p>&#233;&lt;p&gt;",
            ["a &amp; bc d", "é<p>"],
        ),
        (
            "<header>Site</header><nav>m</nav><div class='top-ad'>buy</div><div class=read>text</div><form>f</form>",
            ["text"],
        ),
        (
            "<div>x</div><article><header><h1>T</h1></header>b<aside>s</aside><div id=comments>c</div></article>",
            ["T", "b"],
        ),
        (
            "<body class='sidebar'><div class='has-sidebar'><ul><li>a<li><a href=/>home</a><li>b</ul>",
            ["a", "b"],
        ),
        (
            "<form><main><p>inside<span class=ad>buy</span></p></main></form>",
            ["inside"],
        ),
        ("<p>one<![if x]><![1]><p hidden>no<p>1 < 2 AT&T", ["one", "1 < 2 AT&T"]),
        ("</div></p>cut off <a href='x", ["cut off"]),
        ("text<!-- never closed <p>x", ["text"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "page",
)
def test_separates_content_from_boilerplate_using_markup_only(html, kept):
    assert [
        line.text for line in extract_text_lines(html) if not line.furniture
    ] == kept


def test_differencing_removes_unmarked_boilerplate_and_preserves_duplicates_and_articles(
    large_scale_spark,
):
    articles = {page_id: text(prose(page_id, 12)) for page_id in range(120)}
    sections = {
        page_id: ("news", "sport", "travel")[page_id % 3] for page_id in articles
    }
    rows = [
        (
            n,
            f"https://Hot.example:8080/{sections[n]}/{n}?a=b",
            make_unmarked_page(sections[n], articles[n]),
        )
        for n in articles
    ]
    expected = list(articles.items())

    long_page_lines = [text(prose(("line", i), 8)) for i in range(20_000)]
    full_text = "Example Times\n\nMore from x\n\nsame\n\nPrinted on electrons"
    for page_id, url, html, expected_text in [
        (200, "http://copies.example/a/1", make_unmarked_page("x", "same"), full_text),
        (
            201,
            "http://copies.example/a/1-print",
            make_unmarked_page("x", "same"),
            "same",
        ),
        (
            202,
            "http://copies.example/b",
            make_unmarked_page("x", "other", "Example Times"),
            "other\n\nExample Times",
        ),
        (
            203,
            "http://quotes.example/1",
            "<article><p>quote<p>one</article>",
            "quote\n\none",
        ),
        (
            204,
            "http://quotes.example/2",
            "<article><p>quote<p>two</article>",
            "quote\n\ntwo",
        ),
        (205, "http://alone.example/", make_unmarked_page("x", "same"), full_text),
        (205, "http://alone.example/", make_unmarked_page("x", "same"), full_text),
        (
            206,
            "http://long.example/1",
            make_unmarked_page("x", *long_page_lines),
            "\n\n".join(long_page_lines),
        ),
        (None, "http://long.example/2", make_unmarked_page("x", "short"), "short"),
        (207, "http://long.example/15", None, ""),
        (208, None, make_unmarked_page("x", "same"), full_text),
        (209, "::not a url", "", ""),
    ]:
        rows.append((page_id, url, html))
        expected.append((page_id, expected_text))
    assert_rows_equal(
        extract_main_text(documents(large_scale_spark, rows, SCHEMA)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []
