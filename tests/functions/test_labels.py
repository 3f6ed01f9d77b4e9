from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month

from civicframe.functions.forms import build_form_body, encode_form_pairs
from civicframe.functions.months import (
    month_index,
    month_number,
    month_from_index,
    month_start,
)
from civicframe.functions.text import field_value, fold
from civicframe.plans.waste.treatments import RECOVERY_RULE
from tests.support.columns import assert_maps


def test_parses_month_labels(spark):
    months = {"Enero": 1, "DICIEMBRE": 12, "septiembre": 9, "3": 3, "03": 3, "12": 12}
    assert_maps(
        spark,
        month_number,
        months
        | dict.fromkeys(
            ["Setiembre", "Ene", "0", "13", "012", "3\n", "Total", "", None]
        ),
    )


def test_month_start_is_null_for_out_of_range_years(spark):
    cases = {
        1: date(1, 3, 1),
        9999: date(9999, 3, 1),
        0: None,
        10_000: None,
        2**31 - 1: None,
        None: None,
    }
    assert_maps(spark, lambda year: month_start(year, lit(3)), cases, "int")


def test_month_index_handles_year_rollover(spark):
    def next_month(day):
        return month_from_index(month_index(F.year(day), month(day)) + 1)

    assert_maps(
        spark,
        next_month,
        {date(2019, 12, 31): date(2020, 1, 1), date(2020, 1, 1): date(2020, 2, 1)},
        "date",
    )


def test_field_value_trims_only_spaces_and_tabs(spark):
    assert_maps(
        spark,
        field_value,
        {
            " a\t": "a",
            "a\n": "a\n",
            "\xa0a": "\xa0a",
            "na": "na",
            " NA ": None,
            "\t": None,
        },
    )


def test_fold_normalizes_accents_case_and_whitespace(spark):
    cases = {
        " Estación \t CENTRAL\n": "estacion central",
        "Alhue\N{COMBINING ACUTE ACCENT}": "alhue",
        "ÑUÑOA": "nunoa",
    }
    assert_maps(spark, fold, cases | {"Łódź": "łodz", "": "", None: None})


def test_recovery_rule_classifies_by_list_pattern_or_default(spark):
    list_matches = [
        "Compostaje",
        "Preparación para reutilización",
        "Reciclaje",
        "Valorización",
    ]
    pattern_matches = ["Reciclaje de papel", "Pre-reciclado", "No reciclable"]
    unmatched = [
        "compostaje",
        "RECICLAJE",
        "Valorización energética",
        "Relleno sanitario",
        None,
    ]
    reasons = (
        dict.fromkeys(list_matches, "list")
        | dict.fromkeys(pattern_matches, "pattern")
        | dict.fromkeys(unmatched, "default")
    )
    assert_maps(spark, RECOVERY_RULE.matched_by, reasons)
    classes = dict.fromkeys(
        list_matches + pattern_matches, "Valorización"
    ) | dict.fromkeys(unmatched, "Eliminación")
    assert_maps(spark, RECOVERY_RULE.classify, classes)


def test_rule_fields_can_be_overridden(spark):
    rule = replace(
        RECOVERY_RULE, labels=(), pattern="(?i)^recicl", default_class="Otro"
    )
    assert_maps(
        spark,
        rule.classify,
        {
            "RECICLAJE": "Valorización",
            "No reciclable": "Otro",
            "Compostaje": "Otro",
            None: "Otro",
        },
    )


def test_form_encoding_preserves_order_and_duplicates_and_skips_nulls(spark):
    def build_body(values):
        return build_form_body(
            encode_form_pairs("a b", [1, None]), encode_form_pairs("v[]", values)
        )

    cases = {
        (
            "ñ ~*-._&=+",
            None,
            "x",
            "x",
        ): "a+b=1&v%5B%5D=%C3%B1+%7E*-._%26%3D%2B&v%5B%5D=x&v%5B%5D=x",
        (): "a+b=1",
    }
    assert_maps(spark, build_body, cases, "array<string>")
