"""Tests for CSV ingestion. All file contents are synthetic, including those with encoding and quoting errors."""

import gzip
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from civicframe.sources.csv_files import (
    build_column_mapping,
    scan_by_name,
    split_into_records,
)
from civicframe.sources.raw_files import open_files, read_folder
from tests.support.compare import assert_rows_equal, get_final_plan, collect_rows


def files(spark, **contents):
    return spark.createDataFrame(
        list(contents.items()), "file_name string, content binary"
    )


def test_resolves_columns_by_name_per_file(spark):
    files_df = files(
        spark,
        plain="año;b\n1;2\n\n3\n4;5;6\n".encode("utf-8-sig"),
        reordered=' b ;x;"año";año\r\n NA ;y;ñ;z'.encode("latin-1"),
        other_case="Año;b\n7;8\n".encode(),
        header_only=b"b\n",
        empty=b"",
    )
    expected = [("plain", 1, "1", "2"), ("plain", 2, "3", None), ("plain", 3, "4", "5")]
    expected += [("reordered", 1, "ñ", None), ("other_case", 1, None, "8")]
    assert_rows_equal(scan_by_name(files_df, {"año": "anio", "b": "b"}), expected)


def test_record_numbers_are_consecutive_across_blocks(spark):
    content = "\n\nn;note\n" + "".join(
        f'{number};"two\nlines"\r\n\n' for number in range(1, 24)
    )
    records_df = scan_by_name(
        files(spark, big=content.encode()), {"n": "n"}, records_per_block=4
    )
    assert_rows_equal(
        records_df, [("big", number, str(number)) for number in range(1, 24)]
    )


def test_column_mapping_includes_unmapped_columns(spark):
    files_df = files(spark, one=b"a;x.y;Nota\n1;2;3", two=b"nota;;file_name\n4;5;6")
    records_df = scan_by_name(files_df, build_column_mapping(files_df, {"a": "first"}))
    assert records_df.columns == [
        "file_name",
        "record_no",
        "first",
        "Nota",
        "file_name_",
        "nota_",
        "x.y",
    ]
    assert_rows_equal(
        records_df,
        [("one", 1, "1", "3", None, None, "2"), ("two", 1, None, None, "6", "4", None)],
    )


def test_read_folder_preserves_file_names(spark, tmp_path):
    texts = {
        "plain.csv": "a",
        "copy (1) + 50%.csv": "ÿ",
        "año.csv": "c",
        "empty.csv": "",
        "_first": "d",
        ".dot": "e",
    }
    folder = tmp_path / "año 1"
    folder.mkdir()
    for name, text in {**texts, ".plain.csv.crc": "checksum"}.items():
        (folder / name).write_text(text, "latin-1")
    assert_rows_equal(
        open_files(read_folder(spark, str(folder))).select("file_name", "text"),
        texts.items(),
    )
    assert_rows_equal(
        open_files(read_folder(spark, str(folder / "_first"))).select(
            "file_name", "text"
        ),
        [("_first", "d")],
    )


def test_skips_filtered_out_files_and_reads_large_files_in_chunks(spark, tmp_path):
    for name, n_records in {"small.csv": 1, "other.csv": 10, "large.csv": 100}.items():
        (tmp_path / name).write_text("a\n" + "1\n" * n_records)
    selected_df = read_folder(spark, str(tmp_path)).filter(
        col("file_name") != "other.csv"
    )
    (tmp_path / "other.csv").unlink()
    chunks_df = open_files(selected_df, piece_bytes=50)
    assert_rows_equal(chunks_df.agg(F.max(length("text"))), [(50,)])
    records_df = split_into_records(chunks_df).filter("record_no > 0")
    assert_rows_equal(
        records_df.groupBy("file_name").count(), [("small.csv", 1), ("large.csv", 100)]
    )
    assert "Exchange" not in get_final_plan(records_df).partition("MapInArrow")[0]


def parse_records(files_df, **options):
    records_df = split_into_records(
        open_files(files_df, **options), records_per_block=2
    ).dropna(subset="record_no")
    return records_df.select("file_name", "encoding", "header", "record_no", "fields")


@pytest.mark.parametrize("piece_bytes", [1, 60, 10**6])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, piece_bytes):
    rng = random.Random(0)
    fields = ["", "ñ", '5" pipe', '"a;b"', '"two\nlines"', '"\n\n""\n;""x\r\n"', '"\n"']
    contents = {
        "late_accent.csv": "ñ\n".encode() * 500 + b"\xf1",
        "mark_then_latin.csv": b'\xef\xbb\xbf"a\nb";c\n\xf1;2\n',
        "mark_then_quote.csv": '"a\nb";c\n\ufeff1;2\n'.encode("utf-8-sig"),
        "ends_in_quote.csv": b'a;b\n1;"cut\nshort',
        "packed.csv.gz": gzip.compress(b"a;b\n1;2\n", mtime=0),
    }
    for name, encoding in {
        "bom.csv": "utf-8-sig",
        "[odd] name.csv": "utf-8",
        "latin.csv": "latin-1",
    }.items():
        records = [
            ";".join(rng.choices(fields, k=rng.randrange(4))) for _ in range(300)
        ]
        contents[name] = "\r\n".join(["", '"a\nb";c', *records]).encode(encoding)
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = collect_rows(parse_records(files(spark, **contents)))
    assert_rows_equal(
        parse_records(read_folder(spark, str(tmp_path)), piece_bytes=piece_bytes),
        expected,
    )


def test_unclosed_quote_in_large_file_does_not_affect_other_files(
    spark, tmp_path, caplog
):
    (tmp_path / "open.csv").write_text('a\n1\n"' + "2\n" * 500)
    (tmp_path / "sound.csv").write_text("a\n" + "3\n" * 500)
    records_df = parse_records(
        read_folder(spark, str(tmp_path)), piece_bytes=20, max_record_bytes=100
    )
    assert_rows_equal(
        records_df.groupBy("file_name").count(), [("open.csv", 2), ("sound.csv", 501)]
    )
    assert "too long to be read, check the quotes: open.csv" in caplog.text
