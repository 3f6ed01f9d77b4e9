"""Tests for delimited text parsing. All inputs are synthetic, including those with malformed encoding or quoting."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import flatten, transform

from civicframe.functions.delimited import (
    decode_text,
    detect_encoding,
    split_blocks,
    split_fields,
    split_records,
)
from civicframe.functions.text import trim_blanks
from tests.support import brute_force
from tests.support.columns import (
    assert_maps,
    apply_column_function,
    fast_hypothesis_settings,
)


def parse(text):
    records = flatten(transform(split_blocks(text, 2), split_records))
    return transform(
        records, lambda record: transform(split_fields(record), trim_blanks)
    )


def test_encoding_is_detected_per_file(spark):
    cases = {
        "año".encode(): "año",
        "año".encode("utf-8-sig"): "año",
        "año".encode("latin-1"): "año",
        "ñ".encode() + "ñ".encode("latin-1"): "Ã±ñ",
        b"": "",
    }
    assert_maps(
        spark,
        lambda content: decode_text(content, detect_encoding(content)),
        cases,
        "binary",
    )


def test_parses_quotes_and_line_endings(spark):
    cases = {
        'a;"b;c"\r\n\r\n\n"d\r\ne";"f ""g"""': [["a", "b;c"], ["d\r\ne", 'f "g"']],
        '5" pipe;x\n"";\n': [['5" pipe', "x"], ["", ""]],
        "a\rb\n \n": [["a\rb"], [""]],
        'a;"never closed\nb': [["a", "never closed\nb"]],
        "\n\r\n": [],
    }
    assert_maps(spark, parse, cases)


def test_long_field_is_not_truncated(spark):
    field = 'x"\n;' * 100_000
    escaped = field.replace('"', '""')
    assert apply_column_function(spark, parse, [f'"{escaped}";end']) == [
        [[field, "end"]]
    ]


@fast_hypothesis_settings
@given(st.lists(st.text('ab ;"\n\r', max_size=16), min_size=200, max_size=200))
def test_records_match_stdlib_parser(spark, texts):
    assert apply_column_function(spark, parse, texts) == [
        brute_force.parse_csv_records(text) for text in texts
    ]
