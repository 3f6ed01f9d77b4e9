from pathlib import Path

import pytest

from civicframe.plans.waste.files import (
    waste_duplicate_files,
    waste_file_profile,
    waste_union_scan,
)
from civicframe.plans.waste.header_mapping import waste_header_mapping
from civicframe.plans.waste.publish import (
    open_incremental_table,
    load_new_files,
    waste_facts,
    waste_lookup,
)
from civicframe.sources.tables import read_files, read_table
from tests.support.compare import assert_rows_equal, get_file_mtimes, read_csv_output
from tests.support.samples import (
    COMMUNES,
    WASTE_HEADER,
    timestamp_at_minute,
    make_waste_file_row,
)
from tests.support.stops import stop_before_commit

RECORDS_2015 = [
    "2015;13902;1.234,56;Relleno sanitario",
    '2015;13902;12,5;"Reciclaje de papel; ""cartón"",\notros"',
    "2015;05602;7 t;Compostaje",
    "2015;99999;3;Reciclaje",
    "2015;s/i;4;Reciclaje",
]
FILES = [
    make_waste_file_row("gm-sinader-2015.csv", *RECORDS_2015),
    make_waste_file_row(
        "gm-sinader-2016 (1).csv",
        "13502;Preparación para reutilización;2016;0,75;x",
        "13902;NA;2016",
        header="id_comuna;tratamiento_nivel_3;año;cantidad_toneladas;nota",
        encoding="latin-1",
    ),
    make_waste_file_row("otros.csv", *RECORDS_2015),
    ("gm-sinader-empty.csv", timestamp_at_minute(0), b""),
    # Dummy bytes that simulate an XLSX file.
    ("gm-sinader-2017.xlsx", timestamp_at_minute(0), b"PK\x03\x04\xff\n\x00"),
]
EXPECTED_FACTS = [
    (2015, 13902, "Relleno sanitario", 1234.56, *COMMUNES[3][1:], "Eliminación"),
    (
        2015,
        13902,
        'Reciclaje de papel; "cartón",\notros',
        12.5,
        *COMMUNES[3][1:],
        "Valorización",
    ),
    (2015, 5602, "Compostaje", 7.0, *COMMUNES[0][1:], "Valorización"),
    (
        2016,
        13502,
        "Preparación para reutilización",
        0.75,
        *COMMUNES[1][1:],
        "Valorización",
    ),
    (2016, 13902, None, None, *COMMUNES[3][1:], "Eliminación"),
]


@pytest.fixture(params=["table", "folder"])
def downloads(request, tables):
    """Return a helper that writes waste files to the data directory, either as a table or as raw files."""

    def write_files(files):
        if request.param == "table":
            return tables.put(communes=COMMUNES, waste_files=files)
        files_dir = Path(tables.path, "waste_files")
        files_dir.mkdir(exist_ok=True)
        for name, _, content in files:
            (files_dir / name).write_bytes(content)
        return tables.put(communes=COMMUNES)

    return write_files


def test_publishes_matching_files_and_rejects_spreadsheets(
    spark, downloads, tmp_path, caplog
):
    assert_rows_equal(
        waste_facts(spark, downloads(FILES), str(tmp_path / "out")), EXPECTED_FACTS
    )
    assert (
        "Spreadsheets are not loaded" in caplog.text
        and "gm-sinader-2017.xlsx" in caplog.text
    )
    csv_text = read_csv_output(tmp_path / "out/waste/facts")
    assert csv_text.startswith(
        "año,cut_comuna,tratamiento,toneladas,comuna,cut_region,region,tipo_tratamiento\n"
    )
    assert (
        "\n2016,13902,NA,NA,Buin,13,Región Metropolitana,Eliminación\n" in csv_text
        and ",1234.56," in csv_text
    )


def test_lookup_returns_rows_from_reloaded_files(spark, tables):
    data_dir = tables.put(communes=COMMUNES, waste_files=FILES)
    assert_rows_equal(waste_lookup(spark, data_dir), EXPECTED_FACTS[:2])
    assert_rows_equal(waste_lookup(spark, data_dir, "Alhue", 2016), [])


def test_union_scan_includes_extra_columns_when_requested(spark, downloads):
    records_df = waste_union_scan(spark, downloads(FILES), with_other_columns=True)
    assert_rows_equal(
        records_df.dropna(subset="nota").select("file_name", "record_no", "nota"),
        [("gm-sinader-2016 (1).csv", 1, "x")],
    )


def test_file_profile_reports_status_encoding_and_counts(spark, downloads):
    files = [
        *FILES,
        make_waste_file_row("gm-sinader-caps.csv", header=WASTE_HEADER.capitalize()),
    ]
    statuses = [
        ("ok", "UTF-8", 5, 0),
        ("ok", "ISO-8859-1", 2, 1),
        *[(status, None, None, None) for status in ("ignored", "empty", "spreadsheet")],
        ("incomplete", "UTF-8", 0, 0),
    ]
    expected = [
        (name, len(content), *status)
        for (name, _, content), status in zip(files, statuses)
    ]
    assert_rows_equal(
        waste_file_profile(spark, downloads(files)).drop("header"), expected
    )


def test_interrupted_load_ingests_each_file_exactly_once(spark, downloads, tmp_path):
    output_dir = tmp_path / "out"

    def run_load(files, run_no):
        data_dir = downloads(files)
        inputs = read_files(spark, data_dir, "waste_files"), read_table(
            spark, data_dir, "communes"
        )
        load_new_files(*inputs, str(output_dir), run_no)
        return get_file_mtimes(output_dir)

    initial_mtimes = run_load(FILES[:1], 1)
    with stop_before_commit():
        run_load(FILES, 2)
    final_mtimes = run_load(FILES, 2)
    assert (
        initial_mtimes.items() <= final_mtimes.items()
        and run_load(FILES, 3) == final_mtimes
    )
    table = open_incremental_table(spark, str(output_dir))
    assert_rows_equal(table.read().drop("file_name"), EXPECTED_FACTS)
    assert_rows_equal(
        table.ledger(),
        [
            (FILES[0][0], 1, 5, 3, 1254.06),
            (FILES[1][0], 2, 2, 2, 0.75),
            (FILES[3][0], 2, 0, 0, None),
        ],
    )


def test_duplicate_detection_ignores_format_and_order_but_not_repeated_rows_or_nulls(
    spark, tables
):
    reordered_header = "x;tratamiento_nivel_3;cantidad_toneladas;id_comuna;año"
    files = [
        make_waste_file_row("gm-sinader-b.csv", "1;2;;ñ", "1;2;;ñ", "5;6;7;8", at=0),
        make_waste_file_row(
            "gm-sinader-a.csv",
            "y;8;7;6;5",
            'y;"ñ";NA;2;1',
            "z; ñ;;2;1",
            header=reordered_header,
            encoding="latin-1",
            at=1,
        ),
        make_waste_file_row("gm-sinader-repeats.csv", "1;2;;ñ", "5;6;7;8", "5;6;7;8"),
        make_waste_file_row("gm-sinader-shifted.csv", "1;;2;ñ", "1;;2;ñ", "5;6;7;8"),
        make_waste_file_row("gm-sinader-none.csv"),
        make_waste_file_row("gm-sinader-none-again.csv"),
    ]
    expected = [(f"gm-sinader-{name}.csv", "gm-sinader-b.csv", 2, 3) for name in "ab"]
    assert_rows_equal(
        waste_duplicate_files(spark, tables.put(waste_files=files)), expected
    )


def test_header_mapping_infers_from_values_and_falls_back_to_column_names(
    spark, downloads
):
    files = [
        make_waste_file_row(
            "gm-sinader-misleading.csv",
            "Buin;13902;2015;1,5;70001",
            header="comuna;año;id_comuna;x;cantidad",
        ),
        make_waste_file_row(
            "gm-sinader-no-records.csv", header="Destino;PERÍODO;id_comuna;Peso (t)"
        ),
        make_waste_file_row("gm-sinader-unreadable.csv", "s/i;s/i;s/i;s/i"),
    ]
    mapping_df = waste_header_mapping(spark, downloads(files)).select(
        "file_name", "field", "status", "column_no"
    )
    expected_mappings = [
        [("renamed", 3), ("renamed", 2), ("renamed", 4), ("absent", None)]
    ]
    expected_mappings += [[("renamed", 2), ("same", 3), ("renamed", 4), ("renamed", 1)]]
    expected_mappings += [[("same", 1), ("same", 2), ("same", 3), ("same", 4)]]
    fields = WASTE_HEADER.split(";")
    assert_rows_equal(
        mapping_df,
        [
            (file[0], field, *mapping)
            for file, file_mappings in zip(files, expected_mappings)
            for field, mapping in zip(fields, file_mappings)
        ],
    )
