"""Parse numeric strings, returning null for invalid input, and format numbers for export."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    replace,
    rpad,
    substr,
    substring_index,
    when,
)

_DECIMAL_POINT_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Matches a number with "." as the thousands separator and "," as the decimal separator.
_DECIMAL_COMMA_NUMBER = r"-?(?:\d[\d.]*(?:,\d*)?|,\d+)(?:[eE][+-]?\d+)?"
_INFINITY = float("inf")
_EXACT_INTEGER_LIMIT = float(2**53)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < _INFINITY, number)


def plain_number(text: Column) -> Column:
    """Parse the entire string as a decimal-point number: ``1.234`` is 1.234, while ``1,5`` and ``7 t`` are null."""
    return when(text.rlike(_DECIMAL_POINT_NUMBER), finite(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse an integer code: ``05602`` and ``5602.0`` are 5602, while ``5602.5`` is null."""
    number = text.try_cast("double")
    is_integer = (
        text.rlike(_DECIMAL_POINT_NUMBER)
        & (F.abs(number) < _EXACT_INTEGER_LIMIT)
        & (number % 1 == 0)
    )
    return when(is_integer, number.try_cast("bigint"))


def year_number(text: Column) -> Column:
    """Parse a year with :func:`whole_number` and cast it to a 32-bit integer, returning null on overflow."""
    return whole_number(text).try_cast("int")


def comma_number(text: Column) -> Column:
    """Extract the first decimal-comma number: ``1.234,56`` is 1234.56, ``7 t`` is 7 and ``12.5`` is 125."""
    ungrouped = replace(regexp_substr(text, lit(_DECIMAL_COMMA_NUMBER)), lit("."))
    number = replace(ungrouped, lit(","), lit(".")).try_cast("double")
    # Unlike finite(), nullif evaluates the regex only once.
    return nullif(nullif(number, lit(_INFINITY)), lit(-_INFINITY))


def decimal_text(
    number: Column, decimal_mark: str = ".", decimals: int | None = None
) -> Column:
    """Format a number without an exponent, thousands separators or trailing decimal zeros.

    If ``decimals`` is set, round half up first. Otherwise, the string round-trips to exactly the same number.
    """
    rounded = number if decimals is None else F.round(number, decimals)
    # Adding zero turns -0.0 into 0.0.
    text = (rounded + lit(0.0).cast("float")).cast("string")
    expanded = when(text.contains("E"), _expand_scientific_notation(text)).otherwise(
        text
    )
    return replace(
        regexp_replace(expanded, r"\.?0*+\z", ""), lit("."), lit(decimal_mark)
    )


def _expand_scientific_notation(text: Column) -> Column:
    """Convert scientific notation such as ``-1.25E7`` to plain decimal notation."""
    sign = regexp_extract(text, "^-?", 0)
    digits = regexp_replace(text, r"^-|\.|E.*", "")
    point_position = substring_index(text, "E", -1).try_cast("int") + 1
    right_padded = concat(
        rpad(digits, point_position, "0"), lit("."), substr(digits, point_position + 1)
    )
    left_padded = concat(lit("0."), repeat(lit("0"), -point_position), digits)
    return concat(sign, when(point_position > 0, right_padded).otherwise(left_padded))
