import re
from functools import partial

from hypothesis import given
from hypothesis import strategies as st

from civicframe.functions.numbers import (
    comma_number,
    decimal_text,
    finite,
    plain_number,
    whole_number,
    year_number,
)
from tests.support import brute_force
from tests.support.columns import (
    assert_maps,
    apply_column_function,
    fast_hypothesis_settings,
)


def test_plain_number_requires_full_decimal_match(spark):
    valid = {
        "1.234": 1.234,
        ".5": 0.5,
        "5.": 5.0,
        "05602": 5602.0,
        " \t-3e2\r\n": -300.0,
        "+7": 7.0,
    }
    invalid = [
        "1,5",
        "7 t",
        "1d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "-",
        ".",
        "",
        "\xa07",
        "\x017",
        "٣",
        None,
    ]
    assert_maps(spark, plain_number, valid | dict.fromkeys(invalid))


def test_whole_number_accepts_only_double_safe_integers(spark):
    cases = {
        "12.0": 12,
        "1e3": 1000,
        "-0": 0,
        "12.5": None,
        str(2**53 - 1): 2**53 - 1,
        str(2**53): None,
        "1e999": None,
    }
    assert_maps(spark, whole_number, cases)


def test_year_number_is_limited_to_int32(spark):
    assert_maps(
        spark,
        year_number,
        {
            " 2020.0": 2020,
            str(2**31 - 1): 2**31 - 1,
            str(2**31): None,
            "2020-2021": None,
        },
    )


def test_comma_number_extracts_first_number(spark):
    amounts = {
        "1.234,56": 1234.56,
        "12.5": 125.0,
        "-3,2": -3.2,
        "7 t": 7.0,
        ",5": 0.5,
        "5,": 5.0,
        "1,20E+03": 1200.0,
    }
    free_text = {"aprox. 41,2": 41.2, "3,5 (2 retiros)": 3.5}
    assert_maps(
        spark,
        comma_number,
        amounts | free_text | dict.fromkeys(["s/i", "-", "", "1e999", "-1e999", None]),
    )


def test_finite_returns_null_for_nan_and_infinity(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert apply_column_function(spark, finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


@fast_hypothesis_settings
@given(
    st.lists(st.text("0123456789.,-+eE \tdx", max_size=7), min_size=300, max_size=300)
)
def test_parsers_match_python_reference(spark, texts):
    assert apply_column_function(spark, plain_number, texts) == [
        brute_force.plain(text) for text in texts
    ]
    assert apply_column_function(spark, whole_number, texts) == [
        brute_force.whole(text) for text in texts
    ]
    assert apply_column_function(spark, comma_number, texts) == [
        brute_force.comma(text) for text in texts
    ]


def test_decimal_text_rounds_half_up_without_scientific_notation(spark):
    cases = {
        1500.5: "1500,5",
        100.0: "100",
        12345678.0: "12345678",
        -1e7: "-10000000",
        1e30: "1" + "0" * 30,
        None: None,
    }
    small_values = {
        -0.0: "0",
        1e-7: "0,0000001",
        5e-11: "0,0000000001",
        -4e-11: "0",
        0.1 + 0.2: "0,3",
    }
    assert_maps(
        spark,
        partial(decimal_text, decimal_mark=",", decimals=10),
        cases | small_values,
        "double",
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=200, max_size=200
    )
)
def test_decimal_text_round_trips(spark, numbers):
    texts = apply_column_function(
        spark, partial(decimal_text, decimal_mark=","), numbers, "double"
    )
    assert all(re.fullmatch(r"-?\d+(,\d*[1-9])?", text) for text in texts)
    assert apply_column_function(spark, comma_number, texts) == numbers
