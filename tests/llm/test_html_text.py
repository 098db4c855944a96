"""Tests for HTML-to-text rendering. The inline pages are synthetic, and many are deliberately malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import jobs
from formcast.llm.html_text import LayoutLimits, extract_text, render_html
from tests.league import read_rows
from tests.llm.corpus import make_corpus, reference_html_lines
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    sample_data_dir,
)

PAGES_SCHEMA = "page_id long, url string, html string"

RENDERING_CASES = {
    "spacing": (
        "<h1>T</h1><p>a\n  <b>b</b>c </p><div>d</div><div>e<br>f</div>",
        "T\n\na bc\n\nd\ne\nf",
    ),
    "implied paragraph ends": (
        "<p><b>a<br><p>b<div>c</div>d</p>e",
        "a\n\nb\n\nc\nd\n\ne",
    ),
    "no head end": (
        "<html><head><title>t</title><meta charset=x>a</body></html>b",
        "ab",
    ),
    "raw text": (
        'a<script>if (a<b) t="</p><!--"</script><STYLE>p{}</STYLE ><!-- <p> -->b',
        "ab",
    ),
    "references": ("&lt;p&gt; &amp;amp; &copy &#x41;&nbsp;&nbsp;b", "<p> &amp; © A  b"),
    "bare brackets": ("1 < 2 <3 > 0 <a title='>'>x</a>", "1 < 2 <3 > 0 x"),
    "hidden": (
        'a<p hidden>x<p style="color:red; DISPLAY : none">x<p class=hidden>b<template>x</template>',
        "a\n\nb",
    ),
    "visibility": (
        '<div style="visibility:hidden">x<i style="visibility:visible">a</i></div>',
        "a",
    ),
    "hidden item": ("<ul><li hidden>x<li>a</ul>", "* a"),
    "dialog and inputs": (
        "<dialog>x</dialog><input type=hidden value=x><input value=a><dialog open>b",
        "a\nb",
    ),
    "display": (
        'a<span style="display:block">b</span>c<div style="display:inline">d</div>',
        "a\nb\ncd",
    ),
    "preformatted": ("<pre>\n  a\n\n b</pre>c  d", "  a\n\n b\n\nc d"),
    "lists": (
        "x<ol start=9><li>a<br>b<li>c<ul><li>d<li><p>e</ul><li value=2>f</ol>y",
        "x\n\n9. a\n   b\n10. c\n    * d\n\n    * e\n\n2. f\n\ny",
    ),
    "reversed list": ("<ol reversed><li>a<li></li><li>b</ol>", "3. a\n1. b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>q</blockquote>",
        "a\n  b\nc\n\n  q",
    ),
    "table": (
        "<table><tr><th>name<th>n<tr><td>a<td>10<tr><td><td>2</table>z",
        "name  n\na     10\n      2\n\nz",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>long one<td>f",
        "a  b      c\n   dd     e\nlong one  f",
    ),
    "tall and wide cells": (
        "<table><td>雨雨<br>a<td>b<br>c<br>d</table>",
        "雨雨  b\na     c\n      d",
    ),
    "table parts": (
        "<table><tfoot><td>f<tbody><td>b</tr>stray<caption>c</table>",
        "stray\nc\nb\nf",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
    "stray tags": ("</div></b><td>a</td></table>b<b><p>c</b>d", "ab\n\ncd"),
    "details": (
        "<details>x<summary>a</summary>x</details><details open><summary>b</summary>c</details>",
        "a\nb\nc",
    ),
    "hidden body": ("<html><body hidden><p>x", ""),
    "style sheet": (
        "<style>/* b{display:none} */ .off, I#x {display: none} b.off{display:inline} @media print{b{display:none}}"
        " p b{display:none}</style><i class='a off'>x</i><i id=x>x</i><b class=off>a</b><b>b</b>"
        "<i class=off style='display:inline'>c</i>",
        "abc",
    ),
    "list types": (
        "<ol type=a start=26><li>x<li>y</ol><ol type=I start=1949><li>z",
        "z. x\naa. y\n\nMCMXLIX. z",
    ),
    "cut short": ('a<p class="x', "a"),
}


@pytest.mark.parametrize(
    ("html", "text"), RENDERING_CASES.values(), ids=RENDERING_CASES
)
def test_rendering(html, text):
    assert render_html(html) == text


TAGS = "p div b a ul ol li table tbody tr td th caption h1 h2 pre dl dd select option svg br col body".split()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*[f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")], *[None] * 12]
        ),
        max_size=60,
    )
)
def test_arbitrary_tag_sequences_render_each_word_exactly_once(parts):
    html = "".join(part or f" w{i} " for i, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", render_html(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>w", "<b>w</i>", "<ul><li>w", "<table><td>w", "<td colspan=999>w", "w<a x='"],
)
def test_output_size_is_bounded_for_deeply_nested_and_long_pages(unit):
    html = "<table><td>" + unit * 5_000
    text = render_html(html)
    assert text.count("w") == (1 if "'" in unit else 5_000)
    assert len(text) < 6 * len(html)


def test_cell_alignment_respects_column_width_limit():
    html = f"<table><tr><td>{'w' * 200}<td>a<tr><td>w<td>b"
    for limits, expected_offsets in (
        (LayoutLimits(), [202, 82]),
        (LayoutLimits(column_width=500), [202, 202]),
    ):
        assert [
            len(line) - 1 for line in render_html(html, limits).splitlines()
        ] == expected_offsets


def test_extract_text_returns_one_row_per_input_row(spark):
    rows = [
        (1, "u", "<p>a"),
        (1, "u", "<p>a"),
        (None, None, None),
        (2, "", ""),
        (3, "v", f"&#{'9' * 5000};"),
    ]
    expected = [
        (1, "u", "a"),
        (1, "u", "a"),
        (None, None, ""),
        (2, "", ""),
        (3, "v", "�"),
    ]
    assert_rows_equal(extract_text(make_corpus(spark, rows, PAGES_SCHEMA)), expected)
    assert_rows_equal(extract_text(make_corpus(spark, [], PAGES_SCHEMA)), [])


def test_job_strips_markup_from_sample_pages_without_shuffle(spark):
    texts_df = jobs.page_texts(spark, sample_data_dir("sf0.001"))
    assert all(text and "</" not in text for *_, text in collect_rows(texts_df))
    pages = read_rows(sample_data_dir("sf0.001"), "pages")
    actual = [
        (page_id, re.findall(r"(?m)^ *(?:\* )?(.+)$", text))
        for page_id, _, text in collect_rows(texts_df)
    ]
    assert_rows_equal(
        actual,
        [(page["page_id"], reference_html_lines(page["html"])) for page in pages],
    )
    assert "Exchange" not in get_physical_plan(texts_df)
