"""Tests for HTML parsing. All markup is synthetic, including the malformed cases."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from civicframe.functions.html_tables import (
    extract_table_bodies,
    table_grid,
    table_rows,
)
from civicframe.functions.markup import (
    extract_anchor_tags,
    anchor_target,
    decode_entities,
)
from tests.support import brute_force
from tests.support.columns import (
    assert_maps,
    apply_column_function,
    fast_hypothesis_settings,
)


def grids(html):
    return transform(
        extract_table_bodies(html), lambda body: table_grid(table_rows(body))
    )


def hrefs(html):
    return transform(extract_anchor_tags(html), anchor_target)


def test_decodes_entities(spark):
    cases = {
        "Ri&ntilde;a p&#250;blica &#xF1;&#X1F333;": "Riña pública ñ\N{DECIDUOUS TREE}",
        "&Ntilde; &apos; &lpar; &#241": "Ñ ' ( ñ",
        "&amp;lt;": "&lt;",
        "a & b &unknown; &# &#; &#x; ?a=1&copy=2": "a & b &unknown; &# &#; &#x; ?a=1&copy=2",
        "&#0;&#xD800;&#99999999999;": "\N{REPLACEMENT CHARACTER}" * 3,
        "&#150;": "\N{EN DASH}",
        "7&nbsp &amp b": "7\xa0 & b",
    }
    assert_maps(spark, decode_entities, cases)


def test_parses_tables_in_malformed_markup(spark):
    cases = {
        "<TABLE BORDER=1><TR><TD>a<Td>b<tr><th>c": [[["a", "b"], ["c", None]]],
        "<table><caption>x</caption><tr></tr><tr>y<td>a</td>z</tr></table>": [[["a"]]],
        "<table><thead><td>a<tbody><td>b</table>": [[["a"], ["b"]]],
        """<table><tr><td title="1 > 0 <td>" x='</table>'>a</td></tr></table>""": [
            [["a"]]
        ],
        "<table><tr><td> \n<b> a </b> b&nbsp;</td><td>\xa0</td><td></td></tr></table>": [
            [["a  b", "", ""]]
        ],
        "<table><tr><td>1 < 2 <</td><td>&lt;td&gt;</td><td><track>x<time>y</time></td></table>": [
            [["1 < 2 <", "<td>", "xy"]]
        ],
        "</table><td>x<table></table><table><td>a</table>b": [[], [["a"]]],
        '<table><tr><td>a</td><td class="n': [[["a"]]],
        "<table><tr><td>a</t": [[["a"]]],
        "no table": [],
        "": [],
        None: None,
    }
    assert_maps(spark, grids, cases)


def test_ignores_tables_in_comments_and_scripts(spark):
    ignored_table = "<table><tr><td>x</td></tr></table>"
    cases = {
        f"<!-- {ignored_table} --><SCRIPT>t='{ignored_table}<!--'</SCRIPT><table><td>a<!-- <td> -->b</table>": [
            [["ab"]]
        ],
        f"<table><td>a<!-- never closed {ignored_table}": [[["a"]]],
        '<p title="<!--"><table><td>a</table>-->': [[["a"]]],
    }
    assert_maps(spark, grids, cases)


def test_expands_rowspan_and_colspan(spark):
    cases = {
        "<table><tr><td rowspan=2 COLSPAN='2'>a<td>b<tr><td>c<tr><td>d": [
            [["a", "a", "b"], ["a", "a", "c"], ["d", None, None]]
        ],
        '<table><tr><td>a<td>b<td rowspan="9">c<tr></tr><tr><td>d': [
            [["a", "b", "c"], ["d", None, "c"]]
        ],
        "<table><tr><td>a<td rowspan=2>b<tr><td colspan=3>c<td>d": [
            [["a", "b", None, None], ["c", "b", "c", "d"]]
        ],
        "<table><tr><td colspan=0>a<td colspan=-2>b<td colspan=2x>c<td colspan>d<td colspan=2.0>e": [
            [list("abcde")]
        ],
        '<table><tr><td data-colspan=2 title=" colspan=2">a<td>colspan=2': [
            [["a", "colspan=2"]]
        ],
        '<table><tr><td class="n"colspan="2">a': [[["a", "a"]]],
        "<table><tr><td rowspan=99999999999>a<tr><td>b": [[["a", None], ["a", "b"]]],
    }
    assert_maps(spark, grids, cases)


def test_large_spans_are_not_capped(spark):
    tall_html = "<table><tr><td rowspan=70000>a" + "<tr><td>b" * 66_000
    [[wide_grid], [tall_grid]] = apply_column_function(
        spark, grids, ["<table><td colspan=1500>a<td>b", tall_html]
    )
    assert wide_grid == [["a"] * 1500 + ["b"]]
    assert tall_grid == [["a", None]] + [["a", "b"]] * 66_000


def test_parses_cell_text_resembling_markup(spark):
    cases = {
        "<table><td>x <<i>tope</i> y<td><<b></b>/table>": [[["x <tope y", "</table>"]]],
        "<table><td>&nbsp7<td>Ri&ntildea<td>&notin; &notit;": [
            [["7", "Riña", "\N{NOT AN ELEMENT OF} ¬it;"]]
        ],
    }
    assert_maps(spark, grids, cases)


def test_nested_tables_are_extracted_separately_and_as_parent_cell_text(spark):
    html = "<table><tr><td>a<table><tr><td>b<td><table><td>c</table></table>d<td>e</table><table><td>f"
    assert apply_column_function(spark, grids, [html]) == [
        [[["abcd", "e"]], [["b", "c"]], [["c"]], [["f"]]]
    ]


def test_long_documents_are_not_truncated(spark):
    words = "word " * 200_000
    attributes = " a=b" * 50_000
    html = (
        f"<!--{words}--><table{attributes}><tr><td>{words}" + "<tr><td>1<td>2" * 20_000
    )
    [[grid]] = apply_column_function(spark, grids, [html])
    assert grid == [[words.strip(), None]] + [["1", "2"]] * 20_000


def test_document_with_many_tables_is_fully_parsed(spark):
    html = "".join(f"<table><tr><td>{number}</table>" for number in range(50_000))
    nested_html = "<table><td>a<table><td>b</table></table>"
    flat_grids = [[[str(number)]] for number in range(50_000)]
    assert apply_column_function(spark, grids, [html, nested_html + html]) == [
        flat_grids,
        [[["ab"]], [["b"]], *flat_grids],
    ]


def test_extracts_anchor_hrefs(spark):
    cases = {
        """<a href="/1"><A HREF='/2'><a href=/3?x=1><a\nhref = " /4 ">""": [
            "/1",
            "/2",
            "/3?x=1",
            " /4 ",
        ],
        '<a href=""><a href><a name="top"><a>': ["", "", None, None],
        """<a title="x > y href='/no'" data-href="/no" hreflang=es href="/yes" href="/no">""": [
            "/yes"
        ],
        """<a href="?a=1&amp;b=2&copy=3"><a href='say "x"'><a href="'">""": [
            "?a=1&b=2&copy=3",
            'say "x"',
            "'",
        ],
        """<!-- <a href=/no> --><script>'<a href=/no>'</script><area href=/no><abbr><p title="<a href=/no>">""": [],
        '<a href="/cut': [],
        None: None,
    }
    assert_maps(spark, hrefs, cases)


def documents(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), min_size=5, max_size=30).map("".join),
        min_size=60,
        max_size=60,
    )


TEXT_TOKENS = (
    "a",
    "é",
    " ",
    "\n",
    "&nbsp;",
    "&lt;",
    "1 < 2",
    "<b>",
    "</b>",
    "<br/>",
    "<!-- <td> -->",
    "<script><tr></script>",
)
STRUCTURE_TOKENS = (
    "<table>",
    "<TABLE id=t>",
    "</table>",
    "<tr>",
    "</tr>",
    "<td>",
    "<td title='>'>",
    "</td>",
    "<th>",
    "<tbody>",
)


@fast_hypothesis_settings
@given(
    documents(*TEXT_TOKENS, *STRUCTURE_TOKENS, "<td colspan=2>"),
    documents("a", "b", "<table>", "<tr>", "<td>", "<td rowspan=3>"),
)
def test_grids_match_stdlib_parser(spark, with_colspans, with_rowspans):
    pages = with_colspans + with_rowspans
    assert apply_column_function(spark, grids, pages) == [
        [list(grid.values()) for grid in brute_force.parse_table_grids(page)]
        for page in pages
    ]


@fast_hypothesis_settings
@given(
    documents(
        "a",
        "b",
        "<tr>",
        "<td>",
        "<td rowspan=3>",
        "<td colspan=3>",
        "<td colspan=2 rowspan=4>",
    )
)
def test_overlapping_spans_match_stdlib_parser(spark, bodies):
    pages = [f"<table>{body}" for body in bodies]
    assert apply_column_function(spark, grids, pages) == [
        [list(brute_force.parse_table_grids(page)[0].values())] for page in pages
    ]


CELLS = st.sampled_from(
    [
        "",
        "7",
        " 7",
        "7 ",
        "a b",
        "a  b",
        "a > b",
        "é\xa0",
        "&amp;",
        "<b>7</b>",
        "\x1f",
        "<!--</td><td>-->",
    ]
)
CELL_BOUNDARIES = st.sampled_from(
    [
        "</td><td>",
        "</TD>\n<TD>",
        '</td><td class="n" id=x>',
        "</td><td colspan=2>",
        "<td>",
    ]
)


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(CELL_BOUNDARIES, st.lists(st.lists(CELLS, max_size=4), max_size=4)),
        min_size=60,
        max_size=60,
    )
)
def test_tables_with_uniform_cell_boundaries_match_stdlib_parser(spark, tables):
    pages = [
        "<table>"
        + "".join(f"<tr><td>{boundary.join(cells)}</td></tr>\n" for cells in rows)
        for boundary, rows in tables
    ]
    assert apply_column_function(spark, grids, pages) == [
        [list(brute_force.parse_table_grids(page)[0].values())] for page in pages
    ]
