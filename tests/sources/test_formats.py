from datetime import date
from decimal import Decimal

import pytest

from civicframe.sources.formats import COMMA_CSV, SEMICOLON_CSV
from tests.support.compare import assert_rows_equal, read_csv_output

SCHEMA = "`año` int, day date, name string, amount double, price decimal(5, 2)"
ROWS = [
    (2020, date(2020, 1, 2), 'a;b "c"', 12345678.0, Decimal("1.50")),
    (None, None, " d,e ", 0.75, None),
]


def test_comma_format(spark, tmp_path):
    COMMA_CSV.write(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), str(tmp_path))
    assert read_csv_output(tmp_path).splitlines(keepends=True) == [
        "año,day,name,amount,price\n",
        '2020,2020-01-02,"a;b ""c""",12345678,1.50\n',
        'NA,NA," d,e ",0.75,NA\n',
    ]


def test_semicolon_format(spark, tmp_path):
    SEMICOLON_CSV.write(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), str(tmp_path))
    assert read_csv_output(tmp_path).splitlines(keepends=True) == [
        "año;day;name;amount;price\n",
        '2020;2020-01-02;"a;b ""c""";12345678;1,50\n',
        "NA;NA; d,e ;0,75;NA\n",
    ]


@pytest.mark.parametrize("csv_format", [COMMA_CSV, SEMICOLON_CSV])
def test_edge_case_strings_and_numbers_round_trip(spark, tmp_path, csv_format):
    texts = ["", " ", '"', "#x", "a\\", '\\"', "a\r\nb", "a\rb", "a\nb", "ñ\t"]
    rows = [*ROWS, *((1, None, text, 1e-300 / 3, None) for text in texts)]
    csv_format.write(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert_rows_equal(csv_format.read(spark, str(tmp_path), SCHEMA), rows)


def test_write_overwrites_output_and_keeps_header_when_empty(spark, tmp_path):
    for n_rows in (5, 0):
        COMMA_CSV.write(spark.range(n_rows), str(tmp_path))
    assert read_csv_output(tmp_path) == "id\n"


def test_infers_schema_except_for_text_columns(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        'year,amount,code,name\n2020,1.5,007," a "\nNA,2,12, NA\n'
    )
    df = COMMA_CSV.read_inferred(spark, str(tmp_path), text_columns=("code",))
    assert [dtype for _, dtype in df.dtypes] == ["int", "double", "string", "string"]
    assert_rows_equal(df, [(2020, 1.5, "007", "a"), (None, 2.0, "12", None)])
