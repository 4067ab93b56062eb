"""Tests for HTML-to-text rendering. The malformed markup is synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm import queries
from farelens.llm.html_text import extract_text, render_html
from tests.llm.support import (
    read_sample_rows,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.support import assert_rows, frame, collect_rows

CASES = {
    "blocks": (
        "<h1>A</h1><p>b\n c<p>d<div>e</div><div>f</div>g",
        "A\n\nb c\n\nd\n\ne\nf\ng",
    ),
    "inline": (
        "a<b>b </b> <i> c</i>&nbsp;&amp;d<br>e<br><br>f",
        "ab c\u00a0&d\ne\n\nf",
    ),
    "implied head": ("<head><title>T</title><meta charset=x><p>a</body></html>b", "ab"),
    "raw text": (
        "<script>x='</p><p>'</script>a<style>p{}</STYLE >b<xmp><i></xmp>",
        "ab\n<i>",
    ),
    "comments": ("<!DOCTYPE html><?x?>a<!-- <p> -->b<!-->c < d<!-- open", "abc < d"),
    "attributes": ("<a title='>' href=\"x>\">a</a><img alt=it's>b", "ab"),
    "preformatted": ("a<pre>\n  b\n\n  <b>c</b></pre>d", "a\n\n  b\n\n  c\n\nd"),
    "lists": (
        "<ul><li>a<br>b<li>c<ol start=9><li>d<li>e<li value=2>f</ol><li>g</ul>h",
        "- a\n  b\n- c\n  9. d\n  10. e\n  2. f\n- g\n\nh",
    ),
    "hidden items": (
        "<ol><li hidden>a<li>b</ol><dl><dt hidden>c<dd>d</dl>",
        "1. b\n\nd",
    ),
    "table": (
        "<table><caption>T</caption><th>Name<th>N<tr><td>第七<td>1<tr><td>a<td>22</table>",
        "T\nName  N\n第七  1\na     22",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>",
        "a  bb  c\n   d   e\nf      g",
    ),
    "nested table": (
        "<table>stray<td>a<br>b<td><table><td>c<td>d</table><td>e</table>",
        "stray\na  c  d  e\nb",
    ),
    "wide cell": (
        f"<table><td>{'w' * 99}<td>a<tr><td>b<td>c</table>",
        f"{'w' * 99}  a\nb  c",
    ),
    "hidden": (
        "<p hidden>a<p style='color:red; DISPLAY : none'>b<p>c<template><p>d</template>e",
        "ce",
    ),
    "visibility": (
        "<p style=visibility:hidden>a<b style=visibility:visible>b</b>c",
        "b",
    ),
    "style rules": (
        "<style>/* } */ .x, #y {display:none} @media print {i {display:none}}</style>"
        "<b class='w x'>a</b><b id=y>b</b><i>c</i><b class=x style=display:block>d</b>",
        "c\nd",
    ),
    "closed boxes": (
        "<details><summary>a</summary>b</details><dialog>c</dialog><dialog open>d</dialog>",
        "a\nd",
    ),
    "misnested": (
        "<b><p>a</b>b</p>c</i></p>d<svg><title/><desc>e</desc></svg>f",
        "ab\n\nc\n\ndf",
    ),
    "references": (f"&#x41;&#{'0' * 5000}66;&#{'9' * 5000};&copy &am", "AB\ufffd© &am"),
}


@pytest.mark.parametrize("case", CASES)
def test_renders_expected_text(case):
    markup, expected = CASES[case]
    assert render_html(markup) == expected


@pytest.mark.parametrize(
    "tag", ["<div>", "<b>", "<ul><li>", "<table><td>", "<a ", '<a b="', "<"]
)
def test_handles_deep_nesting_and_unclosed_markup(tag):
    text = render_html(f"{tag}x" * 20_000)
    assert text.count("x") == (20_000 if tag.endswith(">") else 0)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|b|a|h1|ul|li|pre|table|tbody|tr|td|br)>|x", fullmatch=True
        )
    )
)
def test_preserves_text_for_any_tag_order(tokens):
    assert render_html("".join(tokens)).count("x") == tokens.count("x")


def test_sample_pages_preserve_visible_words_in_order(spark, data_dir):
    texts = dict(collect_rows(queries.page_texts(spark, data_dir)))
    pages = read_sample_rows(data_dir, "pages", "page_id", "html")
    assert len(texts) == len(pages)
    for page_id, markup in pages:
        body = re.sub("</?[ab]( [^>]*)?>", "", markup.partition("</head>")[2])
        words = html.unescape(
            re.sub("<[^>]*>", " ", body.replace("<li>", " - "))
        ).split()
        assert texts[page_id].split() == words


def test_extract_text_preserves_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>c" * 50_000),
    ]
    pages_df = add_colliding_columns(
        frame(spark, "page_id long, html string", rows)
    ).selectExpr("*", "1 text")
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "\n\n".join("c" * 50_000)),
    ]
    assert_rows(
        check_and_drop_colliding_columns(extract_text(pages_df.coalesce(1))), expected
    )
