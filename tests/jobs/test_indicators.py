import pytest

from civicframe.cli import discover_entry_points
from civicframe.operators.columns import MissingColumnsError
from civicframe.plans.indicators.current import IndicatorTable, get_current_figures
from civicframe.plans.indicators.green_areas import green_area_panels, publish
from civicframe.sources.tables import SCHEMAS, read_table
from tests.support.compare import assert_rows_equal, get_final_plan, read_csv_output
from tests.support.samples import timestamp_at_minute

HEADER = "cut_comuna;comuna;año;valor\n"


def figure(variable_id, commune_code, year, value, commune_name="BUIN", at=0):
    return (
        variable_id,
        commune_code,
        commune_name,
        year,
        None if value is None else float(value),
        timestamp_at_minute(at),
    )


EDGE_CASE_FIGURES = [
    *[
        figure(9001, code, 2020, residents)
        for code, residents in enumerate([10, 10, 30, 0, -1, 50])
    ],
    *[
        figure(512, code, 2020, area)
        for code, area in enumerate([0, 0, 90, 7, 7, "inf"])
    ],
    *[figure(4037, code, 2020, 5) for code in range(5)],
    *[figure(4039, 1, year, area) for year, area in [(2014, 1), (2020, -1), (2021, 8)]],
    *[figure(4039, 2, year, area) for year, area in [(2021, 3), (2030, 0.1)]],
    figure(9001, 0, 2021, 10),
    figure(512, 9, 2019, 3, at=0),
    figure(512, 9, 2019, "nan", at=1),
    figure(512, None, 2020, 1e6),
]


@pytest.mark.parametrize(
    "name",
    "indicator_current indicator_catalogue_lookup green_area_panels green_area_per_resident green_area_inequality "
    "indicator_gap_fill indicator_histograms indicator_correlations indicator_restatements".split(),
)
def test_edge_cases_match_reference_sql(spark, tables, name):
    data_dir = tables.put(
        indicator_values=EDGE_CASE_FIGURES * 2,
        communes=[(0, "a", 1, "r"), (1, "b", 1, "r")],
        indicator_catalogue=[
            (512, 376, "a", None),
            (512, 376, "a", None),
            (512, 376, "b", "m²"),
            (7, 376, None, None),
            (4037, 1, "c", ""),
        ],
    )
    assert_rows_equal(
        discover_entry_points()[name](spark, data_dir), tables.stated(name)
    )


def test_panels_are_written_with_decimal_commas(spark, tables, tmp_path):
    rows = [
        figure(4037, 1, 2019, 1500.5, 'A;"B" '),
        figure(4039, 2, 2022, 12345678, None),
        figure(512, 3, 2020, None, "C\nD"),
    ]
    rows += [figure(512, 3, 2018, 10), figure(999, 3, 2020, 10)]
    data_dir = tables.put(indicator_values=rows)
    output_dir = tmp_path / "green_areas"
    green_area_panels(spark, data_dir, output_dir=str(tmp_path))
    expected_lines = {
        "plazas": '1;"A;""B"" ";2019;1500,5\n',
        "parques": "2;NA;2022;12345678\n",
        "mantenida": '3;"C\nD";2020;NA\n',
    }
    assert {
        panel_dir.name: read_csv_output(panel_dir) for panel_dir in output_dir.iterdir()
    } == {name: HEADER + line for name, line in expected_lines.items()}

    green_area_panels(spark, data_dir, {"mantenida": 512}, [2018], str(tmp_path))
    assert read_csv_output(output_dir / "mantenida") == HEADER + "3;BUIN;2018;10\n"


def test_publish_raises_when_column_to_rename_is_missing(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="municipality"):
        publish(
            spark.createDataFrame([], SCHEMAS["indicator_values"]).drop("municipality"),
            str(tmp_path),
        )


def test_variable_and_year_filters_are_pushed_down(spark, tables):
    extracts_df = read_table(
        spark, tables.put(indicator_values=EDGE_CASE_FIGURES), "indicator_values"
    )
    plan = get_final_plan(get_current_figures(extracts_df, [512], [2020]))
    assert "EqualTo(variable_id,512)" in plan and "EqualTo(year,2020)" in plan


@pytest.mark.parametrize("order", [1, -1])
def test_merge_is_independent_of_extract_order(spark, tmp_path, order):
    superseded_rows = [
        figure(1, 1, 2020, 9, at=0),
        figure(1, 2, 2020, None),
        figure(1, 3, 2020, 1, "A"),
        figure(1, 4, 2021, 1, None),
    ]
    current_rows = [
        figure(1, 1, 2020, None, at=1),
        figure(1, 2, 2020, -1),
        figure(1, 3, 2020, 2, "B"),
        figure(1, 4, 2021, 1, "Z"),
    ]
    table = IndicatorTable(spark, str(tmp_path))
    for extract in [superseded_rows, current_rows][::order]:
        table.merge(spark.createDataFrame(extract, SCHEMAS["indicator_values"]))
    assert_rows_equal(
        table.read().select(
            "variable_id", "cut_comuna", "comuna", "anio", "valor", "extracted_at"
        ),
        current_rows,
    )
