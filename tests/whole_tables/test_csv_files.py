"""Validate the jobs that read raw CSV files against the standard library's CSV parser."""

from collections import Counter
from datetime import datetime
from itertools import groupby

import pytest

from civicframe.plans.communes.amendments import commune_file_scan, commune_versions
from civicframe.plans.waste.files import (
    waste_duplicate_files,
    waste_file_profile,
    waste_union_scan,
)
from civicframe.plans.waste.header_mapping import (
    waste_header_mapping,
    waste_mapped_scan,
)
from civicframe.plans.waste.publish import (
    open_incremental_table,
    waste_facts,
    waste_files_incremental,
    waste_lookup,
)
from civicframe.plans.waste.summaries import waste_region_cube, waste_source_merge
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, group_rows_by, sum_or_none

FIELDS = ["año", "id_comuna", "cantidad_toneladas", "tratamiento_nivel_3"]


@pytest.fixture(scope="module")
def chosen(data):
    return [
        file
        | {
            "records": brute_force.parse_csv_columns(
                file["content"], [*FIELDS, "observación"]
            )
        }
        for file in data.rows("waste_files")
        if "gm-sinader" in file["file_name"]
        and not file["file_name"].endswith((".xls", ".xlsx"))
    ]


@pytest.fixture(scope="module")
def named(data):
    return group_rows_by(
        [
            row
            for row in data.rows("communes")
            if None not in (row["cut_comuna"], row["comuna"])
        ],
        "cut_comuna",
    )


@pytest.fixture(scope="module")
def facts_by_file(chosen, named):
    return {
        file["file_name"]: [
            (
                year,
                code,
                treatment,
                tonnes,
                commune["comuna"],
                commune["cut_region"],
                commune["region"],
                treatment_type,
            )
            for year, code, treatment, tonnes, treatment_type in map(
                typed, file["records"]
            )
            for commune in named.get(code, [])
        ]
        for file in chosen
    }


@pytest.fixture(scope="module")
def facts(facts_by_file):
    return [fact for file_facts in facts_by_file.values() for fact in file_facts]


@pytest.fixture(scope="module")
def amendments(data):
    return [
        (
            file["file_name"],
            record_no,
            file["issued_on"],
            brute_force.whole(code),
            name,
            brute_force.whole(region_code),
            region,
        )
        for file in data.rows("commune_files")
        for record_no, (code, name, region_code, region) in enumerate(
            brute_force.parse_csv_columns(
                file["content"].encode(),
                ["cut_comuna", "comuna", "cut_region", "region"],
            ),
            1,
        )
    ]


def typed(record):
    year, code, amount, treatment, _ = record
    treatment_type = brute_force.classify_treatment(treatment)
    return (
        brute_force.year(year),
        brute_force.whole(code),
        treatment,
        brute_force.comma(amount),
        treatment_type,
    )


def test_union_scan(spark, data, chosen):
    expected = [
        (file["file_name"], record_no, *record)
        for file in chosen
        for record_no, record in enumerate(file["records"], 1)
    ]
    assert_rows_equal(waste_union_scan(spark, data.path), expected)


def test_file_profile(spark, data):
    def profile_file(name, content):
        if "gm-sinader" not in name:
            return "ignored", None, None, None, None
        if name.endswith((".xls", ".xlsx")):
            return "spreadsheet", None, None, None, None
        encoding, text = brute_force.decode(content)
        header, *records = brute_force.parse_csv_records(text) or [None]
        if header is None:
            return "empty", None, None, None, None
        status = "ok" if set(FIELDS) <= set(header) else "incomplete"
        return (
            status,
            encoding,
            header,
            len(records),
            sum(len(record) != len(header) for record in records),
        )

    files = [(file["file_name"], file["content"]) for file in data.rows("waste_files")]
    assert_rows_equal(
        waste_file_profile(spark, data.path),
        [(name, len(content), *profile_file(name, content)) for name, content in files],
    )


def test_duplicate_files(spark, data, chosen):
    fingerprinted_files = [
        file
        | {
            "multiset": frozenset(
                Counter(record[:4] for record in file["records"]).items()
            )
        }
        for file in chosen
    ]
    expected = [
        (
            file["file_name"],
            min((file["modified_at"], file["file_name"]) for file in group)[1],
            len(group),
            len(file["records"]),
        )
        for multiset, group in group_rows_by(fingerprinted_files, "multiset").items()
        if multiset and len(group) > 1
        for file in group
    ]
    assert_rows_equal(waste_duplicate_files(spark, data.path), expected)


def test_published_table(spark, data, facts):
    assert_rows_equal(waste_facts(spark, data.path), facts)


def test_lookup(spark, data, facts):
    def simulate_csv_round_trip(value):
        trimmed = value.strip(" \t") if isinstance(value, str) else value
        return None if trimmed in ("", "NA") else trimmed

    rows = [tuple(map(simulate_csv_round_trip, fact)) for fact in facts]
    assert_rows_equal(
        waste_lookup(spark, data.path),
        [row for row in rows if (row[4], row[0]) == ("Buin", 2015)],
    )


def test_incremental_load(spark, data, chosen, facts_by_file, facts, tmp_path):
    expected = []
    for file in chosen:
        run_no, file_facts = (
            1 if file["modified_at"] < datetime(2024, 5, 1) else 2
        ), facts_by_file[file["file_name"]]
        expected.append(
            (
                file["file_name"],
                run_no,
                len(file["records"]),
                len(file_facts),
                sum_or_none(fact[3] for fact in file_facts),
            )
        )
    assert_rows_equal(
        waste_files_incremental(spark, data.path, output_dir=str(tmp_path)), expected
    )
    assert_rows_equal(
        open_incremental_table(spark, f"{tmp_path}/waste/by_file")
        .read()
        .drop("file_name"),
        facts,
    )


def test_region_cube(spark, data, facts):
    expanded_rows = [
        (
            (
                grouping_id,
                None if grouping_id & 4 else region,
                None if grouping_id & 2 else year,
                None if grouping_id & 1 else treatment_type,
            ),
            code,
            tonnes,
        )
        for year, code, _, tonnes, _, region, _, treatment_type in facts
        for grouping_id in range(8)
    ]
    expected = [
        (
            *key,
            len(rows),
            len({row[1] for row in rows}),
            sum_or_none(row[2] for row in rows),
        )
        for key, rows in group_rows_by(expanded_rows, 0).items()
    ]
    assert_rows_equal(waste_region_cube(spark, data.path), expected)


def test_source_merge(spark, data, chosen, named):
    def group_valid_rows(rows):
        return group_rows_by(
            [
                row
                for row in rows
                if None not in (row[0], row[3]) and row[3] >= 0 and row[1] in named
            ],
            1,
            0,
        )

    columns = ("anio", "cut_comuna", "tratamiento", "toneladas", "tipo_tratamiento")
    declared = group_valid_rows(
        tuple(row[name] for name in columns)
        for row in data.stated("waste_records_current")
    )
    historical = group_valid_rows(
        typed(record) for file in chosen for record in file["records"]
    )
    expected = []
    for key in declared.keys() | historical.keys():
        source, rows, superseded_rows = (
            ("records", declared[key], historical[key])
            if declared[key]
            else ("files", historical[key], [])
        )
        recovered_tonnes = sum(
            (row[3] for row in rows if row[4] == "Valorización"), 0.0
        )
        expected.append(
            (
                *key,
                source,
                len(rows),
                sum(row[3] for row in rows),
                recovered_tonnes,
                len(superseded_rows),
            )
        )
    assert_rows_equal(waste_source_merge(spark, data.path), expected)


def test_commune_file_scan(spark, data, amendments):
    assert_rows_equal(commune_file_scan(spark, data.path), amendments)


def test_commune_versions(spark, data, amendments):
    expected = []
    for code, rows in group_rows_by(
        [row for row in amendments if row[3] is not None], 3
    ).items():
        daily_snapshots = sorted({row[2]: row[4:] for row in sorted(rows)}.items())
        versions = [
            next(run)
            for _, run in groupby(daily_snapshots, key=lambda snapshot: snapshot[1])
        ]
        end_dates = [valid_from for valid_from, _ in versions[1:]] + [None]
        expected += [
            (code, valid_from, valid_to, *values)
            for (valid_from, values), valid_to in zip(versions, end_dates)
        ]
    assert_rows_equal(commune_versions(spark, data.path), expected)


@pytest.fixture(scope="module")
def true_columns(chosen):
    """Map (file name, field) to its ground-truth column number, or None if absent. Skips files without records."""
    headers = {
        file["file_name"]: brute_force.parse_csv_records(
            brute_force.decode(file["content"])[1]
        )[0]
        for file in chosen
        if file["records"]
    }
    column_numbers = {
        name: {text.lower(): column_no for column_no, text in enumerate(header, 1)}
        for name, header in headers.items()
    }
    return {
        (name, field): column_numbers[name].get(field)
        for name in headers
        for field in FIELDS
    }


def compute_mapping_accuracy(mapping_df, true_columns):
    predicted_columns = {
        (row.file_name, row.field): row.column_no for row in mapping_df.collect()
    }
    return sum(
        predicted_columns[key] == column_no for key, column_no in true_columns.items()
    ) / len(true_columns)


def test_header_mapping_identifies_columns_with_original_headers(
    spark, data, true_columns
):
    assert (
        compute_mapping_accuracy(waste_header_mapping(spark, data.path), true_columns)
        == 1
    )


def test_header_mapping_identifies_columns_with_masked_headers(
    spark, data, chosen, true_columns, tables
):
    def mask_header(content):
        header, _, records = content.partition(b"\n")
        return (
            b";".join(b"c%d" % index for index in range(header.count(b";") + 1))
            + b"\n"
            + records
        )

    folder = tables.put(
        waste_files=[
            (file["file_name"], file["modified_at"], mask_header(file["content"]))
            for file in chosen
        ],
        communes=[tuple(row.values()) for row in data.rows("communes")],
    )
    assert (
        compute_mapping_accuracy(waste_header_mapping(spark, folder), true_columns)
        >= 0.98
    )


def test_mapped_scan_handles_capitalised_year_header(spark, data, chosen):
    expected = [
        (file["file_name"], record_no, year or fallback_year, *other_fields)
        for file in chosen
        for record_no, (fallback_year, year, *other_fields) in enumerate(
            brute_force.parse_csv_columns(file["content"], ["Año", *FIELDS]), 1
        )
    ]
    assert_rows_equal(waste_mapped_scan(spark, data.path), expected)
