import random
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from formcast.llm import jobs
from formcast.llm.boilerplate import (
    MAX_RATIO,
    MIN_PAGES,
    drop_site_boilerplate,
    extract_host,
)
from formcast.llm.markup import extract_text_lines
from tests.league import read_rows
from tests.llm.corpus import make_corpus, reference_html_lines, random_text
from tests.support import assert_rows_equal, collect_rows, sample_data_dir, table

PAGES_SCHEMA = "page_id long, url string, text string"


def make_pages():
    rng = random.Random(1)
    rows = []
    for page_id in range(90):
        host = rng.choice(
            ["hot.example"] * 5 + ["HOT.example:8080", "a.example", "b.example"]
        )
        boilerplate = [
            line
            for line, prob in (("Home", 0.9), (" Home\r", 0.2), ("Sale", 0.5))
            if rng.random() < prob
        ]
        lines = (
            [*boilerplate, "", random_text(rng, 5), "twice", "twice"]
            if page_id % 3 == 0
            else [random_text(rng, 5), *boilerplate, " "]
        )
        rows.append((page_id, f"https://{host}/{page_id}", "\n".join(lines)))
    long_page = "\n".join(["Home", "own"] * 20_000)
    return rows + [
        (90, "http://lone.example", "Home\nHome"),
        *[(91, "http://half.example", "tie")] * 2,
        *[(92, "http://half.example", text) for text in (None, "")],
        *[(None, url, "Home") for url in (None, None, "")],
        *[(93, "http://twins.example", "all\ngone")] * 2,
        (94, "http://hot.example", long_page),
    ]


def by_hand(rows, max_ratio, min_pages):
    pages = [
        (page_id, url, urlsplit(url or "").hostname, text.split("\n") if text else [])
        for page_id, url, text in rows
    ]
    pages_per_host = Counter(host for _, _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, _, host, lines in pages
        if host
        for line in {*map(str.strip, lines)} - {""}
    )
    boilerplate = {
        (host, line)
        for (host, line), n in pages_per_line.items()
        if n / pages_per_host[host] > max_ratio and n >= min_pages
    }
    for page_id, url, host, lines in pages:
        content_lines = [
            line for line in lines if (host, line.strip()) not in boilerplate
        ]
        yield page_id, url, host, "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


@pytest.mark.parametrize("limits", [(0.5, 2), (MAX_RATIO, MIN_PAGES)])
def test_drops_lines_above_per_host_frequency_threshold(spark, limits):
    rows = make_pages()
    assert_rows_equal(
        drop_site_boilerplate(make_corpus(spark, rows, PAGES_SCHEMA), *limits),
        by_hand(rows, *limits),
    )


def test_handles_skewed_host_without_broadcast(spark, beyond_bounds):
    rows = make_pages()
    assert_rows_equal(
        drop_site_boilerplate(make_corpus(spark, rows, PAGES_SCHEMA), 0.5, 2),
        by_hand(rows, 0.5, 2),
    )


def test_empty_input(spark):
    assert_rows_equal(drop_site_boilerplate(make_corpus(spark, [], PAGES_SCHEMA)), [])


def test_extracts_normalized_host(spark):
    expected_hosts = {
        "HTTPS://someone@WWW.Example.org.:443/a@b?c": "www.example.org",
        "example.org/a": "example.org",
        "//[::1]:80": "[::1]",
        "/only/a/path": None,
        "no url": None,
        None: None,
    }
    urls_df = table(spark, "url string", zip(expected_hosts))
    assert (
        dict(collect_rows(urls_df.select("url", extract_host(F.col("url")))))
        == expected_hosts
    )


def test_extracts_text_lines_from_html(spark):
    html = (
        '<title>t</title><script>x="</p>"</script><ul><li><a href="/">A</a> b<LI>c</ul>'
    )
    html += "<!-- <p> --> &amp;lt; <br/>1 < 2"
    lines_df = table(spark, "html string", [(html,), (None,)]).select(
        extract_text_lines(F.col("html"))
    )
    assert_rows_equal(lines_df, [("A b\nc\n&lt;\n1 < 2",), (None,)])


def test_preserves_visible_text_in_edge_case_html(spark):
    # Synthetic pages, some deliberately malformed.
    cases = {
        "<title-bar>Hi</title-bar><p>body text</p><style-guide>more": "Hi\nbody text\nmore",
        """<a title="a>b">link</a><p class='>'>next""": "link\nnext",
        "caf&eacute; &mdash; it&#8217;s &#x1F600; &#146;": "café — it’s 😀 ’",
        "&#xD800; AT&T &nope; &": "\ufffd AT&T &nope; &",
        "<p>one\n  sentence</p><PRE>a\n b</PRE>c\nd": "one sentence\na\nb\nc d",
        "a<div hidden>x<div>x</div>x</div> b<span style='color:red; display : none'>x</span>": "a b",
        '<ul><li hidden>x<li class="is hidden">a</ul><input hidden>b<div hidden>never closed': "a\nb\nnever closed",
        "<div hidden>"
        + "<b>x</b> " * 50_000
        + "</div>"
        + "w " * 50_000: "w " * 49_999
        + "w",
    }
    result_df = table(spark, "html string", zip(cases)).select(
        "html", extract_text_lines(F.col("html"))
    )
    assert list(dict(collect_rows(result_df)).values()) == list(cases.values())


def test_job_strips_site_template_and_matches_reference_parser(spark, tmp_path):
    rng = random.Random(2)
    bodies = [
        f"<h1>{random_text(rng, 5)}</h1><p>{random_text(rng, 20)} &amp; more"
        for _ in range(30)
    ]
    pages = [
        tuple(page.values()) for page in read_rows(sample_data_dir("sf0.01"), "pages")
    ]
    for i, body in enumerate(bodies):
        html = f'<nav><a href="/">Home</a>\n| <a href="/shop">Shop</a></nav>{body}<footer>&copy; Shop</footer>'
        pages.append((-1 - i, f"https://shop.example/{i}", html))
    table(spark, "page_id long, url string, html string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    cleaned_df = jobs.pages_without_boilerplate(spark, str(tmp_path))
    parsed_pages = [
        (page_id, url, "\n".join(reference_html_lines(html)))
        for page_id, url, html in pages
    ]
    assert_rows_equal(cleaned_df, by_hand(parsed_pages, MAX_RATIO, MIN_PAGES))
    assert_rows_equal(
        cleaned_df.filter("page_id < 0").select("text"),
        [("\n".join(reference_html_lines(body)),) for body in bodies],
    )
