from datetime import date

from civicframe.plans.communes.amendments import commune_versions
from civicframe.plans.communes.directory import commune_directory
from civicframe.plans.communes.names import resolve_names
from civicframe.sources.commune_lists import read_commune_list
from civicframe.sources.tables import SCHEMAS
from tests.support.compare import assert_rows_equal


def test_directory_deduplicates_by_code_without_merging_rows(spark, tables):
    rows = [
        (1, None, 1, "x"),
        (1, "b", 2, "y"),
        (1, "a", None, None),
        (1, "a", None, None),
    ]
    rows += [
        (2, "a", 3, "z"),
        (3, None, None, None),
        (4, None, None, None),
        (5, "b", 1, "x"),
        (None, "b", 1, "x"),
    ]
    expected = [
        (1, "a", None, None, 4, 3, True),
        (2, "a", 3, "z", 1, 1, True),
        (5, "b", 1, "x", 1, 1, False),
    ]
    expected += [(code, None, None, None, 1, 1, False) for code in (3, 4)]
    assert_rows_equal(commune_directory(spark, tables.put(communes=rows)), expected)


def test_read_commune_list_accepts_file_or_folder_and_logs_missing_columns(
    spark, tmp_path, caplog
):
    (tmp_path / "full.csv").write_text(
        'region;cut_comuna;comuna;cut_region;x\nR;05602;"A;B";5.0;y\nR;5602.5;NA\n',
        "utf-8-sig",
    )
    (tmp_path / "codes.csv").write_text("cut_comuna\n7\n")
    full_csv_rows = [(5602, "A;B", 5, "R"), (None, None, None, "R")]
    assert_rows_equal(
        read_commune_list(spark, str(tmp_path / "full.csv")), full_csv_rows
    )
    assert not caplog.messages
    assert_rows_equal(
        read_commune_list(spark, str(tmp_path)), [*full_csv_rows, (7, None, None, None)]
    )
    assert caplog.messages == [
        "Commune files that lack cut_comuna or comuna: codes.csv"
    ]


def test_creates_new_version_only_on_change(spark, tables):
    def make_amendment(file_name, day, *names):
        return (
            file_name,
            date(2020, 1, day),
            "cut_comuna;comuna\n" + "".join(f"1;{text}\n" for text in names),
        )

    files = [
        make_amendment("b", 1, "lost", "A"),
        make_amendment("a", 1, "lost"),
        make_amendment("c", 2, "A"),
        make_amendment("d", 3),
    ]
    files += [
        make_amendment("e", 4, "NA"),
        make_amendment("f", 5, ""),
        make_amendment("g", 6, "A"),
    ]
    periods = [(1, date(2020, 1, 4), "A"), (4, date(2020, 1, 6), None), (6, None, "A")]
    expected = [
        (1, date(2020, 1, start), end, name, None, None) for start, end, name in periods
    ]
    assert_rows_equal(
        commune_versions(spark, tables.put(commune_files=files)), expected
    )


def test_names_resolve_to_closest_match_and_ties_to_null(spark):
    commune_rows = [
        (1, "Estación Central"),
        (1, "Estacion Central"),
        (2, "Buin"),
        (3, "Buen"),
        (4, "Alhué"),
        (5, "ALHUE"),
        (None, "Lota"),
    ]
    communes = spark.createDataFrame(
        [(*row, None, None) for row in commune_rows], SCHEMAS["communes"]
    )
    expected = [
        (" ESTACION  central", 0, 1, 1),
        ("Estasion Sentral", 2, 1, 1),
        ("Buin", 0, 1, 2),
        ("Buinn", 1, 1, 2),
        ("Bun", 1, 2, None),
        ("Alhué", 0, 2, None),
        ("Lota", None, 0, None),
        ("", None, 0, None),
    ]
    names = spark.createDataFrame(
        [row[:1] for row in expected * 2] + [(None,)], "name string"
    )
    assert_rows_equal(resolve_names(names, communes), expected)
