"""Tests for HTML text extraction. All markup here, including the malformed HTML, is synthetic."""

import random
import re
from html import unescape

from civicframe.llm.html_text import extract_text
from civicframe.llm.queries import page_texts
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows

SCHEMA = "page_id bigint, html string"


def extract_page_texts(spark, pages):
    return [
        row.text
        for row in extract_text(
            spark.createDataFrame(enumerate(pages), SCHEMA).coalesce(1)
        ).collect()
    ]


def assert_extracted_text(spark, cases):
    assert dict(zip(cases, extract_page_texts(spark, cases))) == cases


def test_renders_block_elements_and_whitespace(spark):
    cases = {
        "<h1>Title</h1><p> one\n <b>tw</b>o <i> three</i><p>four<br>five<br><br>six": (
            "Title\n\none two three\n\nfour\nfive\n\nsix"
        ),
        "<div>a<div><div>b</div></div>c</div><span>d</span>": "a\nb\nc\nd",
        "<pre>\n a  b\n\n  c</pre>d<textarea><b>e</b></textarea>": " a  b\n\n  c\n\nd<b>e</b>",
        "<blockquote><p>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n\n  b\n\nc\n  d\ne",
        "1 < 2 &amp;&nbsp;&ntilde; &lt;p&gt; <": "1 < 2 & ñ <p> <",
        f"&#{'9' * 5000};&#{'0' * 5000}65;": "\N{REPLACEMENT CHARACTER}A",
    }
    assert_extracted_text(spark, cases)


def test_extracts_only_visible_text(spark):
    cases = {
        "<!DOCTYPE html><head><title>x</title><meta a=b><style>p{}</style><p>a<script>'</p><!--'</script>b": "ab",
        "a<!-- <p>x --><template><p>x</template><noscript>x</noscript><svg><path/><text>x</text></svg>b": "ab",
        "<p hidden>x<p style='color:red; DISPLAY : none'>x<p title='hidden > x' data-hidden>a": "a",
        "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b></div>": "a",
        "<details><summary>a</summary>x<p>x</details><details open>b</details><dialog>x</dialog>": "a\nb",
        "a<select><option>x</select><img alt=x><input value=x><svg/>b<!-- never closed": "ab",
        "a<a href='cut": "a",
    }
    assert_extracted_text(spark, cases)


def test_renders_lists_with_implied_end_tags(spark):
    cases = {
        "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li><p>f</ul>g": "- a\n- b\n  9. c\n  10. d\n      e\n- f\n\ng",
        "<ol><li hidden>x<li>a<li value=7>b<li></li><li>c": "1. a\n7. b\n9. c",
        "<ul><li><b>a<li>b</b></ul></ul></div>c": "- a\n- b\n\nc",
    }
    assert_extracted_text(spark, cases)


def test_ordered_lists_respect_numbering_attributes(spark):
    cases = {
        "<ol reversed><li>a<li hidden>x<li>b<ul><li>c</ul><li>d": "3. a\n2. b\n   - c\n1. d",
        "<ol reversed start=1 type=a><li>p<li>q<li>r": "a. p\n0. q\n-1. r",
        "<ol type=A start=26><li>p<li>q<ol type=i><li>r<li value=4>s</ol><li>t": (
            "Z. p\nAA. q\n    i. r\n    iv. s\nAB. t"
        ),
        "<ol type=I><li value=1994>p<li value=3999>q<li>r": "MCMXCIV. p\nMMMCMXCIX. q\n4000. r",
        "<ol type><li>p</ol><ul type=a reversed><li>q": "1. p\n\n- q",
    }
    assert_extracted_text(spark, cases)


def test_inline_styles_control_display_and_whitespace(spark):
    cases = {
        "<span style='display:block'>a</span><a style='DISPLAY: flex !important'>b</a>c": "a\nb\nc",
        "<b style='display:none;display:inline'>a</b><b style='display:block;display:none'>x</b>": "a",
        "<div style='white-space:pre-wrap'>a  b\n<i>c  d</i><b style='white-space:normal'>\n\ne</b>": "a  b\nc  d e",
        "<pre>\n<span>a = 1</span><span>\nb = 2</span></pre>": "a = 1\nb = 2",
    }
    assert_extracted_text(spark, cases)


def test_table_cells_are_aligned(spark):
    cases = {
        "<table><caption>T<tr><th>Name<th>N<tbody><tr><td>Jo<td>12<tr><td><td>3</table>": (
            "T\nName  N\nJo    12\n      3"
        ),
        "<table><td colspan=2>wide one<td>c<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e": (
            "wide one  c\na  b      c\n   d      e"
        ),
        "<table><tr><td>a<br>long<td>b<td hidden>x<tr><td><table><td>c<td>d</table><td>e": "a     b\nlong\nc  d  e",
        "<table>stray<tr><td>a</td></tr></table><td>b": "stray\na\n\nb",
        "<table><tr><td colspan=999999999999>a<td>b": "a  b",
    }
    assert_extracted_text(spark, cases)


def test_malformed_html_does_not_drop_or_duplicate_visible_text(spark):
    rng = random.Random(0)
    tag_names = "p div b a ul ol li table tr td th tbody caption pre h1 h2 dl dd br body button".split()
    tags = [f"<{slash}{name}>" for name in tag_names for slash in ("", "", "/")] + [
        "<td rowspan=2 colspan=2>"
    ]
    pages = [
        "".join(f"{rng.choice(tags)} w{i} " for i in range(40)) for _ in range(1500)
    ]
    for text in extract_page_texts(spark, pages):
        assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(40))


def test_handles_edge_case_rows(spark):
    nested_html = "<div><b>" * 50_000 + "a" + "</i>" * 50_000
    long_html = "<p>word" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>"),
        (3, nested_html),
        (3, nested_html),
        (4, long_html),
        (5, "<table><td>" * 5000 + "a"),
    ]
    result_df = extract_text(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "text")
    )
    expected = [
        (1, None),
        (2, ""),
        (None, ""),
        (3, "a"),
        (3, "a"),
        (4, "\n\n".join(["word"] * 100_000)),
        (5, "a"),
    ]
    assert_rows_equal(result_df.select("page_id", "text"), expected)
    assert_columns_preserved(result_df)
    assert collect_rows(extract_text(spark.createDataFrame([], SCHEMA))) == []


def test_full_dataset_matches_visible_body_text(spark, data):
    def extract_visible_text(html):
        visible_html = re.sub(
            r"(?s)<script.*?</script>|<head>.*?</head>|<!--.*?-->", "", html
        )
        return "".join(
            unescape(
                re.sub(r"<[a-zA-Z/!][^>]*>", "", visible_html.replace("<li>", "-"))
            ).split()
        )

    actual = {
        row.page_id: row.text and "".join(row.text.split())
        for row in page_texts(spark, data.path).collect()
    }
    assert actual == {
        row["page_id"]: row["html"] and extract_visible_text(row["html"])
        for row in data.rows("pages")
    }
