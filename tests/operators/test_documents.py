import pytest
from pyspark.sql.functions import col

from civicframe.operators.documents import (
    crosstab_rows,
    has_crosstab,
    links,
    read_crosstabs,
    table_cells,
    unpivot_rows,
)
from tests.support.compare import assert_rows_equal


def documents(spark, *pages):
    return spark.createDataFrame(list(enumerate(pages, 1)), "id int, html string")


def test_leading_header_row_is_numbered_zero(spark):
    pages = documents(
        spark, "<table><tr><th>h<tr><td>a</table><table><tr><th>h<td>b", None
    )
    assert_rows_equal(
        table_cells(pages),
        [(1, 1, 0, 1, "h"), (1, 1, 1, 1, "a"), (1, 2, 1, 1, "h"), (1, 2, 1, 2, "b")],
    )


def test_headers_are_resolved_per_document(spark):
    pages = documents(
        spark,
        "<table><td>t<tr><td><td>x<td>x<tr><td>a<td>1",
        "<table><th>h<tr><td>t<tr><td><td>y<tr><td>b<td>2<td>3",
    )
    rows = crosstab_rows(read_crosstabs(pages))
    assert_rows_equal(
        rows,
        [(1, 1, "a", ["x", "x"], ["1", None]), (2, 1, "b", ["y", None], ["2", "3"])],
    )
    expected_cells = [
        (1, 1, "a", 1, "x", "1"),
        (1, 1, "a", 2, "x", None),
        (2, 1, "b", 1, "y", "2"),
        (2, 1, "b", 2, None, "3"),
    ]
    assert_rows_equal(unpivot_rows(rows), expected_cells)


@pytest.mark.parametrize(
    ("table_no", "header_row", "crosstab"),
    [
        (1, 1, [["a"], ["b"]]),
        (1, 2, None),
        (1, 0, None),
        (2, 0, [["h"], ["c"]]),
        (2, 1, None),
        (3, 1, None),
    ],
)
def test_table_and_header_row_are_configurable(spark, table_no, header_row, crosstab):
    pages = documents(
        spark, "<table><td>a<tr><td>b</table><table><th>h<tr><td>c</table>", None
    )
    assert_rows_equal(
        read_crosstabs(pages, table_no, header_row), [(1, crosstab), (2, None)]
    )
    has_crosstab_df = pages.select(
        "id", has_crosstab(col("html"), table_no, header_row)
    )
    assert_rows_equal(has_crosstab_df, [(1, crosstab is not None), (2, False)])


def test_links_are_numbered_in_document_order(spark):
    assert_rows_equal(
        links(documents(spark, "<a href=x><a><a href=x>", None, "")),
        [(1, 1, "x"), (1, 2, None), (1, 3, "x")],
    )


def test_large_colspan_expands_to_one_cell_per_column(spark):
    pages = spark.createDataFrame(
        [("<table><tr><td colspan=3000000>a<td>b<tr><td>c",)], "html string"
    )
    max_col_df = table_cells(pages).groupBy("row_no", "cell").agg({"col_no": "max"})
    assert_rows_equal(
        max_col_df,
        [(1, "a", 3_000_000), (1, "b", 3_000_001), (2, "c", 1), (2, None, 3_000_001)],
    )
