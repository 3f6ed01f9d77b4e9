"""Semicolon CSV syntax as native expressions.

LF or CRLF ends a record. Double quotes at the start of a field protect separators and line breaks, and a doubled
quote inside them is one quote; anywhere else a quote is an ordinary character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from civicframe.functions.arrays import let
from civicframe.functions.text import trim_blanks

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"?+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^;\n]){_QUOTED}|"|\r(?!\n))++'
_ALL_QUOTES_CLOSED = rf'\A(?:[^"]++|(?<![^;\n])"{_QUOTED_CONTENT}"|(?<=[^;\n])")*+\z'
_FIELD = rf";((?:{_QUOTED})?+[^;]*+)"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'


def detect_encoding(content: Column) -> Column:
    """UTF-8 if all of the bytes are valid in it, otherwise Latin-1."""
    return when(is_valid_utf8(content.cast("string")), UTF_8).otherwise(LATIN_1)


def decode_text(
    content: Column, encoding: Column, starts_file: Column | bool = True
) -> Column:
    """Bytes of a file as text in its detected encoding, without a UTF-8 byte order mark at the start of the file."""
    text = content.cast("string")
    return (
        when(encoding == LATIN_1, decode(content.cast("binary"), LATIN_1))
        .when(text.startswith(_BYTE_ORDER_MARK) & starts_file, substr(text, lit(2)))
        .otherwise(text)
    )


def parse_header(text: Column) -> Column:
    """The trimmed fields of the first record, or null if the text has only empty lines."""
    return transform(let(regexp_substr(text, lit(_RECORD)), split_fields), trim_blanks)


def count_records(text: Column) -> Column:
    """The number of records, the header included."""
    return regexp_count(text, lit(_RECORD))


def ends_in_quotes(text: Column) -> Column:
    """Whether the text stops inside a quoted field."""
    return ~text.rlike(_ALL_QUOTES_CLOSED)


def first_record_length(text: Column) -> Column:
    """The length of the record that starts the text, with its line end; null if the text stops before that."""
    return length(regexp_substr(text, lit(rf"\A{_RECORD}\r?\n")))


def drop_incomplete_record(text: Column) -> Column:
    """The text without a last record that it stops in the middle of."""
    return regexp_extract(text, rf"\A(?:(?:{_RECORD})?+\r?\n)*+", 0)


def split_blocks(text: Column, records_per_block: int) -> Column:
    """The text cut at record boundaries. Every block but the last holds exactly ``records_per_block`` records."""
    return regexp_extract_all(
        text, lit(rf"(?:{_RECORD}(?:\r?\n)*+){{1,{records_per_block}}}+"), 0
    )


def split_records(text: Column) -> Column:
    """The records of a text, without line ends and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """The fields of a record, unquoted but not trimmed."""
    quoted = transform(
        regexp_extract_all(concat(lit(";"), record), lit(_FIELD), 1), _unquote
    )
    return when(record.contains('"'), quoted).otherwise(split(record, ";"))


def _unquote(field: Column) -> Column:
    inside = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(inside, regexp_extract(field, _QUOTED_FIELD, 2))
    ).otherwise(field)
