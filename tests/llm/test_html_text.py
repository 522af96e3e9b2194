"""Visible page text on small pages whose rendering is known."""

from __future__ import annotations

import os
import re
import time
import html

import pytest

from faultlens.llm.html_text import extract_text, visible_text

CASES = [
    (None, ""), ("", ""), ("plain  text\n here", "plain text here"), ("a < b &lt; c &amp; d", "a < b < c & d"),
    ("<p>one<p>two</p><div>three</div>four", "one\n\ntwo\n\nthree\nfour"),
    ("a<br>b<br><br>c", "a\nb\n\nc"),
    ("<title>t</title><body>x<script>var a='</p><b>';</script>y<!-- no --><style>p{}</style>", "xy"),
    ("<div hidden>a</div><p style='display: none'>b</p><span style=\"visibility:hidden\">c</span><i class='hidden'>d</i>", "d"),
    ("<ul><li>a<li>b<ol><li>c</li><li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>", "name       n\nlong name  1"),
    ("<table><tbody><tr><td>a<br>b</td><td>c</td></tr></tbody></table>x", "a  c\nb\n\nx"),
    ("<nav><ul><li>a</ul></nav><div>b</div>c", "- a\n\nb\nc"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("<b>bold</b><i>and</i> not <a href='>'>link</a>", "boldand not link"),
    ("</p></div>x</table>", "x"), ("<p>open <b>never closed", "open never closed"),
    ("<" * 2000, "<" * 2000), ("<div>" * 3000 + "deep", "deep"),
    ("<head><title>t</title><p>hello", "hello"), ("<html><head>\n<meta charset=utf-8><title>t</title>\nhello <b>you</b>", "hello you"),
    ("<head><noscript><p>a</p></noscript><style>b</style><!-- c --></head>d", "d"), ("<head><title>t</title><body>hello", "hello"),
    ("a <svg><title>t</title><desc/><defs><text>no</text></defs><path d='M0'/><text>b</text><text>c</text></svg>d", "a b c d"),
    ("<svg><style/><text><tspan x='0'>two</tspan><tspan x='0'>lines</tspan></text></svg><p>after", "two lines\n\nafter"),
    ("<svg><foreignObject><div>in</div></foreignObject></svg>", "in"), ("<svg/><text>a</text>b", "ab"),
    ("<a href=foo'bar>two</a> <p>it's three</p>", "two\n\nit's three"), ("<p title=5\">one", "one"), ("<p title = '>'>one", "one"),
    ("<a x=\">\" b <i>two</i>", "two"), ("x <b y=a?b=\"c>bold</b> \"z\"", "x bold \"z\""), ("end <b", "end <b"),
    ("<b>out<table><tr><td>in</b>side</td></tr></table>", "out\n\ninside"),
    ("so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x = 1</annotation></math>", "so x=1"),
]


@pytest.mark.parametrize("page, text", CASES)
def test_rendering(page, text):
    assert visible_text(page) == text


HOSTILE = {
    "tags that never end": "<a " * 350_000,
    "tags that end once": "<a " * 350_000 + ">x",
    "ends inside quotes": '<a x=">" ' * 110_000,
    "unmatched end tags": "<i>" * 50_000 + "x" + "</b>" * 200_000,
    "end tags held by a cell": "<b><table><tr><td>" + "<i>" * 100_000 + "</b>" * 150_000,
    "nested blocks": "<div>x" * 150_000,
    "nested lists": "<ul><li>x" * 100_000,
    "nested tables": "<table><tr><td>x" * 50_000,
    "one wide cell": "<table><tr><td>" + "word " * 40_000 + "".join(f"<tr><td>{i}<td>b" for i in range(40_000)),
    "one long word": "<table><tr><td>" + "w" * 200_000 + "".join(f"<tr><td>{i}<td>b" for i in range(40_000)),
    "a tall cell behind wide ones": "<table><tr>" + f"<td>{'x' * 79}" * 1000 + "<tr>" + "<td>" * 1000 + "a<br>" * 150_000,
    "unclosed comments": "<!--" * 250_000, "open angles": "<" * 1_000_000, "ampersands": "&" * 1_000_000,
}


@pytest.mark.parametrize("name", HOSTILE)
def test_any_page_takes_seconds_and_grows_little(name):
    began = time.process_time()
    text = visible_text(HOSTILE[name])
    assert time.process_time() - began < 20
    assert len(text) < 30 * len(HOSTILE[name])


def test_wide_cells_keep_every_word():
    words = [f"w{i}" for i in range(500)]
    page = f"<table><tr><td>a<td>{' '.join(words)}<tr><td>b<td>c</table>"
    lines = visible_text(page).split("\n")
    assert " ".join(lines).split() == ["a", *words, "b", "c"]
    assert max(map(len, lines)) < 100 and lines[1].startswith("   w") and lines[-1] == "b  c"


def test_sample_pages_lose_no_word(spark, tiny):
    pages = spark.read.parquet(os.path.join(tiny, "pages.parquet"))
    source = {r.page_id: r.html for r in pages.collect()}
    rows = extract_text(pages.withColumnRenamed("url", "text")).collect()
    assert len(rows) == len(source)
    for page_id, text in rows:
        body = re.sub(r"(?s)<head>.*?</head>|<script>.*?</script>|<!--.*?-->", "", source[page_id])
        expected = html.unescape(re.sub(r"<[^>]*>", " ", body)).split()
        assert "".join(t for t in text.split() if t != "-") == "".join(t for t in expected if t != "-")
    assert extract_text(pages.limit(0)).collect() == []
