"""Categorical encoding of string columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType

from civicframe.operators.columns import column
from civicframe.operators.ordering import number_rows


def string_levels(df: DataFrame) -> DataFrame:
    """Return the categorical levels of every string column: ``column_name``, ``label``, ``level_no`` and ``n_rows``.

    A column's distinct non-null values are numbered from 1 in code point order. Free-text columns can have as many
    levels as rows, so the numbering is distributed.
    """
    string_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, label string, level_no bigint, n_rows bigint"
        )
    unpivoted = df.unpivot([], string_cols, "column_name", "label").filter(
        col("label").isNotNull()
    )
    counts = unpivoted.groupBy("column_name", "label").agg(count("*").alias("n_rows"))
    return number_rows(counts, ["column_name"], ["label"], "level_no").select(
        "column_name", "label", "level_no", "n_rows"
    )
