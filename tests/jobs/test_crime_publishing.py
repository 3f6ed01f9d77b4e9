import hashlib
from datetime import date

import pyarrow.parquet as pq
import pytest

from civicframe.functions.numbers import comma_number
from civicframe.plans.crime.history import crime_history_upsert, crime_sorted_export
from civicframe.plans.crime.publish import (
    build_by_year,
    crime_facts,
    crime_facts_resume,
    crime_lookup,
    open_yearly_table,
)
from civicframe.plans.crime.reports import (
    ReportLayout,
    get_latest_responses,
    explode_monthly_counts,
)
from civicframe.plans.crime.snapshot import raw_snapshot, read_snapshot
from civicframe.sources.tables import read_table
from tests.support.compare import (
    assert_rows_equal,
    get_file_mtimes,
    get_final_plan,
    collect_rows,
    read_csv_output,
)
from tests.support.samples import (
    COMMUNES,
    make_crime_report_row,
    timestamp_at_minute,
    report,
)
from tests.support.stops import stop_before_commit

JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_facts_use_latest_valid_response(spark, tables, output, caplog):
    latest_html = report(
        ("Incivilidades", 9, 9), ("Hurtos", "1.234", "-"), ("Hurtos", 5)
    )
    responses = [
        make_crime_report_row(1, report(("Old", 1, 1))),
        make_crime_report_row(2, report(("Tied", 1, 1)), at=3),
        make_crime_report_row(3, latest_html),
        make_crime_report_row(3, latest_html),
    ]
    failures = [
        make_crime_report_row(4, None),
        make_crime_report_row(5, report()),
        make_crime_report_row(6, "<p>down", code=5602),
    ]
    facts_df = crime_facts(
        spark,
        tables.put(communes=COMMUNES, crime_reports=responses + failures),
        str(output),
    )

    counts = [(JANUARY, 1.234), (FEBRUARY, None), (JANUARY, 5.0), (FEBRUARY, None)]
    assert_rows_equal(
        facts_df,
        [(day, 13901, "Hurtos", count, *COMMUNES[2][1:]) for day, count in counts],
    )
    assert_rows_equal(spark.read.parquet(f"{output}/crime/unusable"), [(5602, 2022)])
    assert "5602/2022" in caplog.text
    levels = [
        ("delito", "Hurtos"),
        ("comuna", "Estación Central"),
        ("region", "Región Metropolitana"),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output}/crime/levels"),
        [(*level, 1, 4) for level in levels],
    )
    assert spark.read.parquet(f"{output}/crime/raw").count() == 7


def test_fact_files_are_sorted_by_commune_date_and_report_row(
    spark, tables, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    html = report(("Z", 1, 1, 1), ("A", 1, 1, 1), header=("Total", "Febrero", "Enero"))
    keys = [(code, year) for code in (100, 20, 3) for year in (2022, 2021)]
    crime_facts(
        spark,
        tables.put(
            communes=[],
            crime_reports=[
                make_crime_report_row(fetch_id, html, *key)
                for fetch_id, key in enumerate(keys)
            ],
        ),
        str(output),
    )

    files = sorted(output.glob("crime/facts/*.parquet"))
    written_rows = [
        (row["cut_comuna"], row["fecha"], row["delito"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    days = [date(2021, 1, 1), date(2021, 2, 1), JANUARY, FEBRUARY, None, None]
    assert len(files) > 1 and written_rows == [
        (code, day, label) for code in (3, 20, 100) for day in days for label in "ZA"
    ]


def test_parses_custom_report_layout(spark, tables):
    html = "<table></table><table><tr><td><td>Enero<tr><td>Suma<td>9<tr><td>Hurtos<td>1.234</table>"
    layout = ReportLayout(
        table_no=2, header_row=1, subtotal_labels=("Suma",), read_figure=comma_number
    )
    responses_df = get_latest_responses(
        read_table(
            spark,
            tables.put(crime_reports=[make_crime_report_row(1, html)]),
            "crime_reports",
        ),
        layout,
    )
    assert_rows_equal(
        explode_monthly_counts(responses_df, layout).select(
            "fecha", "delito", "delito_n"
        ),
        [(JANUARY, "Hurtos", 1234.0)],
    )


def test_lookup_matches_all_codes_for_name_and_pushes_down_filter(spark, tables):
    communes = [
        (1, "Buin", None, None),
        (2, "Buin", None, None),
        (2, "Buin", None, None),
        (3, "BUIN", None, None),
    ]
    reports = [
        make_crime_report_row(code, report(("Hurtos", 1), header=["Enero"]), code)
        for code in (1, 2, 3, 4)
    ]
    result_df = crime_lookup(
        spark, tables.put(communes=communes, crime_reports=reports), "Buin"
    )
    assert_rows_equal(result_df.select("cut_comuna"), [(1,), (2,), (2,)])
    assert "EqualTo(comuna,Buin)" in get_final_plan(result_df)


def test_interrupted_build_resumes_without_reprocessing_or_duplicating_years(
    spark, tables, output
):
    html = report(("Hurtos", 1, 2))
    data_dir = tables.put(
        communes=COMMUNES,
        crime_reports=[
            make_crime_report_row(1, html, year=2015),
            make_crime_report_row(2, html),
            make_crime_report_row(3, None, year=2023),
        ],
    )

    def run_build(run_no, **options):
        inputs = [
            read_table(spark, data_dir, name) for name in ("crime_reports", "communes")
        ]
        build_by_year(*inputs, str(output), run_no, **options)
        return get_file_mtimes(output)

    initial_mtimes = run_build(1, last_year=2016)
    with stop_before_commit():
        run_build(2)
    final_mtimes = run_build(2)
    assert (
        initial_mtimes.items() <= final_mtimes.items() and run_build(3) == final_mtimes
    )
    table = open_yearly_table(spark, str(output))
    assert_rows_equal(
        table.ledger(),
        [(2015, 1, 1, 2, 3.0), (2022, 2, 1, 2, 3.0), (2023, 2, 0, 0, None)],
    )
    assert table.read().count() == 4


def test_query_interrupted_in_third_year_keeps_first_two_commits(spark, tables, output):
    reports = [
        make_crime_report_row(year, report(("Hurtos", 1, 2)), year=year)
        for year in range(2012, 2016)
    ]
    data_dir = tables.put(communes=COMMUNES, crime_reports=reports)
    with stop_before_commit(n_finished=2):
        crime_facts_resume(spark, data_dir, output_dir=str(output))
    ledger_df = open_yearly_table(spark, f"{output}/crime/by_year").ledger()
    assert_rows_equal(ledger_df, [(2012, 1, 1, 2, 3.0), (2013, 1, 1, 2, 3.0)])


def test_run_number_increments_after_empty_first_run(spark, tables):
    data_dir = tables.put(
        communes=COMMUNES, crime_reports=[make_crime_report_row(1, None)]
    )
    assert_rows_equal(crime_facts_resume(spark, data_dir), [(2022, 2, 0, 0, None)])


def test_snapshot_is_compressed_lossless_and_filterable(spark, tables, output):
    html = " <p>año\r\n"
    responses = [
        make_crime_report_row(1, html),
        make_crime_report_row(1, html),
        make_crime_report_row(2, "", year=2021),
        make_crime_report_row(3, None, code=5602),
    ]
    snapshot_df = raw_snapshot(
        spark, tables.put(crime_reports=responses), str(output)
    ).select("fetch_id", "n_bytes", "digest")
    html_digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (html, "")
    )
    assert_rows_equal(
        snapshot_df,
        [
            (1, 10, html_digest),
            (1, 10, html_digest),
            (2, 0, empty_digest),
            (3, None, None),
        ],
    )
    assert (
        pq.read_metadata(next(output.rglob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "GZIP"
    )

    path = f"{output}/crime/raw"
    assert_rows_equal(read_snapshot(spark, path, commune=13901), responses[:3])
    assert_rows_equal(
        read_snapshot(spark, path, commune=13901, year=2021),
        [(2, 13901, 2021, timestamp_at_minute(2), "")],
    )
    keys_df = spark.createDataFrame(
        [(5602, 2022), (5602, 2022), (13901, 2021)], "cut_comuna bigint, anio int"
    )
    assert_rows_equal(read_snapshot(spark, path, keys=keys_df), responses[2:])


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark, tables, output):
    unchanged_rows = [(13901, FEBRUARY, "Hurtos", 7.0)] * 2 + [
        (13901, None, "Hurtos", None),
        (13901, date(2018, 1, 1), "Hurtos", 1.0),
    ]
    data_dir = tables.put(
        crime_history=[
            (13901, JANUARY, "Hurtos", 1.0),
            (13901, JANUARY, "Hurtos", 2.0),
            *unchanged_rows,
        ],
        crime_reports=[
            make_crime_report_row(
                1,
                report(("Hurtos", "-", "-"), ("Hurtos", 3), ("Hurtos", 4), ("Riña", 5)),
            )
        ],
    )
    expected_unchanged = [(*row, "kept") for row in unchanged_rows]
    for action in ("inserted", "updated"):
        expected_upserted = [
            (13901, JANUARY, "Hurtos", 3.0, "updated"),
            (13901, JANUARY, "Riña", 5.0, action),
        ]
        assert_rows_equal(
            crime_history_upsert(spark, data_dir, str(output)),
            expected_unchanged + expected_upserted,
        )


def test_export_is_sorted_across_files_with_nulls_last(
    spark, tables, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_rows = [
        (9, JANUARY, " b;", -0.5),
        (9, JANUARY, "NA", 1e7),
        (9, JANUARY, "NA", 1e7),
        (9, JANUARY, "NA", None),
    ]
    sorted_rows += [(9, None, "", 0.1), (10, JANUARY, "a", 2.0)]
    history = [
        (*row[:3], float("nan") if row[3] is None else row[3])
        for row in reversed(sorted_rows)
    ]
    exported_df = crime_sorted_export(
        spark, tables.put(crime_history=history), str(output)
    )

    assert sorted(collect_rows(exported_df)) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
    csv_text = read_csv_output(output / "crime/export")
    assert csv_text.count("cut_comuna;fecha;delito;delito_n\n") > 1
    assert (
        '\n9;2022-01-01;" b;";-0,5\n' in csv_text
        and "\n9;2022-01-01;NA;10000000\n" in csv_text
    )
