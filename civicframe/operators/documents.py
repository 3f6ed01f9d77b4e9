"""Extraction of tables and links from stored HTML.

Each operator takes a DataFrame with one document per row in its ``html`` column and passes the other columns through.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from civicframe.functions.arrays import let, skip
from civicframe.functions.html_tables import (
    block_starts,
    first_row_number,
    expand_row_block,
    extract_table_bodies,
    table_grid,
    table_layout,
    table_rows,
    table_width,
)
from civicframe.functions.markup import extract_anchor_tags, anchor_target
from civicframe.operators.columns import columns_except


def table_cells(documents: DataFrame) -> DataFrame:
    """Explode every table into one row per grid position: ``table_no``, ``row_no``, ``col_no`` and ``cell``.

    Numbering is 1-based, except that a first row containing only ``th`` cells is row 0. Rows are expanded in
    blocks, so a cell's column span can exceed the maximum array size.
    """
    keys = [*columns_except(documents, "html"), "table_no"]
    row, width = col("row"), col("width")
    is_expanded = (array_size(row["texts"]) == width) & (
        array_size(block_starts(width)) == 1
    )
    block = when(is_expanded, row["texts"]).otherwise(
        expand_row_block(row, col("first_col"), width)
    )
    return (
        documents.select(
            *keys[:-1], posexplode(_table_layouts()).alias("table_no", "table")
        )
        .withColumn("table_no", col("table_no") + 1)
        .select(
            *keys,
            "table.first_no",
            table_width(col("table.layout")).alias("width"),
            "table.layout",
        )
        .select(*keys, "first_no", "width", posexplode("layout").alias("row_no", "row"))
        .withColumns({"row_no": col("row_no") + col("first_no")})
        .withColumn("first_col", explode(block_starts(width)))
        .select(*keys, "row_no", "first_col", posexplode(block).alias("index", "cell"))
        .select(
            *keys,
            "row_no",
            (col("first_col") + col("index") + 1).cast("int").alias("col_no"),
            "cell",
        )
    )


def has_crosstab(html: Column, table_no: int = 1, header_row: int = 2) -> Column:
    """Check whether the table has data rows below its header, without parsing cells. Never returns null."""
    has_data = let(
        _extract_table_rows(html, table_no),
        lambda rows: _has_data_rows(rows, header_row),
    )
    return coalesce(has_data, lit(False))


def read_crosstabs(
    documents: DataFrame, table_no: int = 1, header_row: int = 2
) -> DataFrame:
    """Replace ``html`` with ``crosstab``: one table's grid from its header row down, or null if it has no data rows."""
    crosstab = _crosstab_expr(table_no, header_row)
    # Wrap the expression in a generator so that predicate pushdown does not parse the HTML a second time.
    return documents.select(
        *columns_except(documents, "html"), explode(array(crosstab)).alias("crosstab")
    )


def crosstab_header(crosstab: Column) -> Column:
    """Return the header cells, excluding the first."""
    return skip(get(crosstab, 0), 1)


def crosstab_rows(crosstabs: DataFrame) -> DataFrame:
    """Explode ``crosstab`` into its data rows: ``row_pos``, ``label``, ``header`` and ``values``."""
    keys = columns_except(crosstabs, "crosstab")
    return (
        crosstabs.withColumn("header", crosstab_header(col("crosstab")))
        .select(
            *keys,
            "header",
            posexplode(skip(col("crosstab"), 1)).alias("index", "cells"),
        )
        .select(
            *keys,
            (col("index") + 1).alias("row_pos"),
            get("cells", 0).alias("label"),
            "header",
            skip(col("cells"), 1).alias("values"),
        )
    )


def unpivot_rows(df: DataFrame) -> DataFrame:
    """Unpivot ``header`` and ``values`` into one row per cell: ``col_pos``, ``heading`` and ``value``.

    Unlike ``DataFrame.unpivot``, this lets every document have its own columns. Null cells are preserved.
    """
    keys = columns_except(df, "header", "values")
    cells = df.select(*keys, "header", posexplode("values").alias("index", "value"))
    return cells.select(
        *keys,
        (col("index") + 1).alias("col_pos"),
        get("header", col("index")).alias("heading"),
        "value",
    )


def links(documents: DataFrame) -> DataFrame:
    """Return one row per anchor: ``link_no`` (1-based, in document order) and ``href`` (null if missing)."""
    keys = columns_except(documents, "html")
    anchors = documents.select(
        *keys, posexplode(transform(extract_anchor_tags(col("html")), anchor_target))
    )
    return anchors.select(
        *keys, (col("pos") + 1).alias("link_no"), col("col").alias("href")
    )


@cache
def _table_layouts() -> Column:
    def build_layout_struct(rows: Column) -> Column:
        return struct(
            first_row_number(rows).alias("first_no"), table_layout(rows).alias("layout")
        )

    return transform(
        transform(extract_table_bodies(col("html")), table_rows), build_layout_struct
    )


@cache
def _crosstab_expr(table_no: int, header_row: int) -> Column:
    """Build the crosstab expression. Cached because each of its hundreds of nodes takes a JVM call to construct."""

    def slice_from_header(rows: Column) -> Column:
        return when(
            _has_data_rows(rows, header_row),
            skip(table_grid(rows), header_row - first_row_number(rows)),
        )

    return let(_extract_table_rows(col("html"), table_no), slice_from_header)


def _extract_table_rows(html: Column, table_no: int) -> Column:
    if table_no < 1:
        raise ValueError(f"Tables are numbered from 1, not {table_no}.")
    return table_rows(get(extract_table_bodies(html), table_no - 1))


def _has_data_rows(rows: Column, header_row: int) -> Column:
    n_above_header = header_row - first_row_number(rows)
    return (n_above_header >= 0) & (array_size(rows) > n_above_header + 1)
