from datetime import date
from urllib.parse import parse_qs

import pytest

from civicframe.plans.crime.audit import (
    report_label_check,
    report_layouts,
    report_revisions,
    report_subtotal_check,
)
from civicframe.plans.crime.harvest import (
    missing_reports,
    refetch_manifest,
    request_manifest,
    build_requests,
)
from civicframe.plans.crime.presets import default_presets, expand_presets
from tests.support.compare import assert_rows_equal
from tests.support.samples import make_crime_report_row, timestamp_at_minute, report

PRESETS = [
    ("incivilidades y robos", 2, [(7, "Intento")], [(30, "Intento"), (4, "Hurtos")]),
    (
        "incivilidades y robos",
        1,
        [(4, "Incivilidades"), None],
        [(22, "Riña"), (None, None), (4, "Hurtos")],
    ),
    ("nothing", 1, [], []),
]


@pytest.fixture
def one_key(spark):
    return spark.createDataFrame([(13502, 2022)], "cut_comuna bigint, anio int")


def test_default_presets_produce_expected_content_lengths(one_key):
    lengths = {
        "incivilidades": 1605,
        "delitos sexuales": 785,
        "robos": 1348,
        "incivilidades y robos": 2349,
    }
    assert_rows_equal(
        build_requests(one_key).select("preset", "content_length"), lengths.items()
    )


def test_request_body_decodes_to_expected_fields(one_key):
    [request] = build_requests(one_key, names=["robos"]).collect()
    assert request.body.startswith(
        "medida=1&tipoVal=2&anio%5B%5D=2022&trimestre%5B%5D=1&"
    )
    assert request.body.endswith(
        "&delitos_nombres%5B%5D=Hurtos&comuna%5B%5D=13502&seleccion=2&descarga=false"
    )
    assert parse_qs(request.body)["delitos_agrupados_nombres[]"] == [
        "Delitos de mayor connotación social",
        "Robo frustrado",
    ]


def test_unknown_preset_is_rejected(one_key):
    with pytest.raises(ValueError, match="Unknown presets .'todo'.*robos"):
        build_requests(one_key, names=["robos", "todo"])


def test_presets_expand_in_request_order(spark):
    entries = (
        expand_presets(default_presets(spark))
        .filter("preset = 'robos' AND kind = 'delitos'")
        .orderBy("position")
    )
    assert [row.code for row in entries.collect()] == [8, 10, 9, 11, 12, 30, 13, 7, 4]


def test_manifest_handles_null_entries_empty_presets_and_duplicate_codes(spark, tables):
    data_dir = tables.put(
        communes=[(1, "a", 1, "r"), (1, "b", 1, "r"), (None, "c", 1, "r")],
        request_presets=PRESETS,
    )
    assert_rows_equal(
        request_manifest(spark, data_dir), tables.stated("request_manifest")
    )
    assert_rows_equal(
        request_manifest(spark, data_dir, [1999], ["nothing"]).select("anio", "preset"),
        [(1999, "nothing")],
    )


def test_missing_reports_excludes_keys_with_usable_response(spark, tables):
    resolved_rows = [
        make_crime_report_row(1, report(("Hurtos", 1)), 1, 2020),
        make_crime_report_row(2, None, 1, 2020),
    ]
    unresolved_rows = [
        make_crime_report_row(3, None, 1, 2021),
        make_crime_report_row(3, None, 1, 2021),
        make_crime_report_row(4, "", 1, 2022),
        make_crime_report_row(5, None, 1, 2022),
    ]
    data_dir = tables.put(
        communes=[(1, None, None, None)] * 2,
        crime_reports=[
            *resolved_rows,
            *unresolved_rows,
            make_crime_report_row(6, None, 2, 2023),
        ],
    )
    expected = [
        (1, 2021, "failed", 1, timestamp_at_minute(3)),
        (1, 2022, "unusable", 2, timestamp_at_minute(5)),
        (1, 2023, "never_fetched", 0, None),
    ]
    assert_rows_equal(missing_reports(spark, data_dir, range(2020, 2024)), expected)


def test_refetch_manifest_matches_full_manifest_for_missing_keys(spark, tables):
    reports = [
        make_crime_report_row(year, report(("Hurtos", 1)), 1, year)
        for year in range(2010, 2022)
    ]
    data_dir = tables.put(
        communes=[(1, "a", 1, "r")], request_presets=PRESETS, crime_reports=reports
    )
    expected = [
        row
        for row in tables.stated("request_manifest")
        if row["anio"] >= 2022 and row["preset"] != "nothing"
    ]
    assert_rows_equal(
        refetch_manifest(spark, data_dir).drop("reason", "n_attempts", "last_attempt"),
        expected,
    )


def test_layouts_count_unrecognized_month_headers(spark, tables):
    html = report(("Hurtos", 1, 2, 3, 4), header=("ENERO", "Feb", "03"))
    data_dir = tables.put(
        crime_reports=[
            make_crime_report_row(2, html),
            make_crime_report_row(2, html),
            make_crime_report_row(1, html),
            make_crime_report_row(3, report()),
        ]
    )
    assert_rows_equal(
        report_layouts(spark, data_dir),
        [(2022, ["ENERO", "Feb", "03", None], 2, 1, 1, 1, 1, 2, [2, *range(4, 13)])],
    )


def test_labels_are_expected_once_as_group_and_once_as_offence(spark, tables):
    html = report(
        *[(label, 0) for label in ("Incivilidades", "Hurtos", "Hurtos", "Intento", "")]
    )
    expected = [("Hurtos", 1, 2), ("Intento", 2, 1), ("Riña", 1, 0), ("", 0, 1)]
    data_dir = tables.put(
        crime_reports=[make_crime_report_row(1, html)], request_presets=PRESETS
    )
    assert_rows_equal(
        report_label_check(spark, data_dir), [(13901, 2022, *row) for row in expected]
    )


def test_subtotal_covers_rows_until_next_group(spark, tables):
    rows = [
        ("Hurtos", 9, 9),
        ("Incivilidades", 3, 3),
        ("Riña", 1, "-"),
        ("Riña", 2, 2),
        ("Intento", 9, 9),
        ("Incivilidades", 1, "-"),
    ]
    data_dir = tables.put(
        crime_reports=[make_crime_report_row(1, report(*rows))], request_presets=PRESETS
    )
    expected = [
        (2, 2, "Incivilidades", "Febrero", 3.0, 2.0, 1),
        (6, 1, "Incivilidades", "Enero", 1.0, 0.0, 0),
    ]
    assert_rows_equal(
        report_subtotal_check(spark, data_dir),
        [(13901, 2022, *row) for row in expected],
    )


def test_revisions_compare_consecutive_usable_responses_for_hot_key(
    spark, tables, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    responses = [
        make_crime_report_row(
            2 * n, report(("Hurtos", n // 2, f"<i id={n}>7</i>"), ("Hurtos", n, n))
        )
        for n in range(40)
    ]
    data_dir = tables.put(
        crime_reports=responses * 2
        + [make_crime_report_row(2 * n + 1, None) for n in range(40)]
    )
    expected = [
        (4 * n, date(2022, 1, 1), "Hurtos", 13901, 4 * n - 2, n - 1.0, float(n))
        for n in range(1, 20)
    ]
    assert_rows_equal(report_revisions(spark, data_dir), expected)
