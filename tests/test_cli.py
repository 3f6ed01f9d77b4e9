from pathlib import Path

import pytest

from civicframe.cli import main
from civicframe.plans.combined.refresh import refresh_all
from tests.support.compare import (
    assert_rows_equal,
    get_file_mtimes,
    collect_rows,
    read_csv_output,
)
from tests.support.samples import (
    COMMUNES,
    make_crime_report_row,
    timestamp_at_minute,
    report,
    make_waste_file_row,
)


@pytest.fixture
def inputs(tables):
    return tables.put(
        communes=COMMUNES,
        crime_reports=[make_crime_report_row(1, report(("Hurtos", 3, "-")))],
        waste_files=[
            make_waste_file_row(
                "gm-sinader-1.csv", "2015;13902;1,5;Reciclaje", "2016;5602;2;Vertedero"
            )
        ],
        indicator_values=[
            (4037, 13902, "BUIN", 2019, 10.5, timestamp_at_minute(0)),
            (512, 13902, "BUIN", 2020, None, timestamp_at_minute(0)),
        ],
    )


def test_refresh_all_is_idempotent(spark, inputs, tmp_path):
    expected = [("crime", 2, 1, 1, 3.0), ("waste", 2, 2, 0, 3.5)]
    expected += [
        ("plazas", 1, 1, 0, 10.5),
        ("parques", 0, 0, 0, None),
        ("mantenida", 1, 1, 1, None),
    ]
    for _ in range(2):
        assert_rows_equal(refresh_all(spark, inputs, str(tmp_path / "out")), expected)


def test_refresh_all_reads_communes_from_csv(spark, inputs, tmp_path):
    Path(inputs, "communes.parquet").unlink()
    Path(inputs, "communes.csv").write_text(
        "cut_comuna;comuna;cut_region;region\n13902;Buin;13;Metropolitana\n"
    )
    summary_df = refresh_all(spark, inputs, str(tmp_path / "out"))
    assert {("crime", 2, 1, 1, 3.0), ("waste", 1, 1, 0, 1.5)} < set(
        collect_rows(summary_df)
    )


def test_manifest_for_selected_years_does_not_require_preset_table(
    spark, inputs, tmp_path
):
    settings = ["--set", "years=2015,2020-2021", "--set", "presets=robos"]
    assert (
        main(
            [
                "run",
                "request_manifest",
                "--input",
                inputs,
                *settings,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    manifest_df = spark.read.parquet(str(tmp_path / "out/results/request_manifest"))
    assert_rows_equal(
        manifest_df.groupBy("anio", "preset").count(),
        [(year, "robos", 4) for year in (2015, 2020, 2021)],
    )


def test_label_check_rejects_unknown_preset(inputs):
    with pytest.raises(
        SystemExit, match="Unknown presets .'robo'.; known ones include .*'robos'"
    ):
        main(["run", "report_label_check", "--input", inputs, "--set", "preset=robo"])


def test_missing_column_fails_only_affected_job_before_writing(
    spark, inputs, tmp_path, caplog, capsys
):
    output_dir = tmp_path / "out"
    command = [
        "refresh",
        "--input",
        inputs,
        "--output",
        str(output_dir),
        "--jobs",
        "green_areas",
    ]
    assert main(command) == 0
    assert [path.name for path in output_dir.iterdir()] == ["green_areas"]
    mtimes_before = get_file_mtimes(output_dir / "green_areas")

    path = f"{inputs}/indicator_values.parquet"
    spark.read.parquet(path).drop("municipality").toPandas().to_parquet(
        path, coerce_timestamps="us"
    )
    assert main([*command, "waste"]) == 1
    assert "green_areas job failed" in caplog.text and "municipality" in caplog.text
    assert get_file_mtimes(output_dir / "green_areas") == mtimes_before
    assert "|waste  |2 " in capsys.readouterr().out


def test_runs_query_by_name_with_parameters(inputs, tmp_path):
    settings = ["--set", "commune=Algarrobo", "--set", "year=2016"]
    assert (
        main(
            [
                "run",
                "waste_lookup",
                "--input",
                inputs,
                *settings,
                "--output",
                str(tmp_path / "out"),
                "--format",
                "csv2",
            ]
        )
        == 0
    )
    assert read_csv_output(tmp_path / "out/results/waste_lookup").endswith(
        "\n2016;5602;Vertedero;2;Algarrobo;5;Región de Valparaíso;Eliminación\n"
    )


@pytest.mark.parametrize("setting", ["colour=red", "year=soon", "year"])
def test_invalid_parameter_error_lists_valid_parameters(setting):
    with pytest.raises(SystemExit, match="'commune': 'Buin'"):
        main(["run", "waste_lookup", "--input", "unused", "--set", setting])


def test_reports_missing_table_without_traceback(tables):
    with pytest.raises(SystemExit, match="crime_history.parquet"):
        main(["run", "crime_trends", "--input", tables.path])


def test_lists_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "crime_forecast [year=2022]\n    A year of monthly forecasts"
        in capsys.readouterr().out
    )
