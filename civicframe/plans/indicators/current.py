"""Current indicator figures, derived from extracts that may restate earlier values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    max_by,
    min_by,
    try_divide,
    when,
)

from civicframe.functions.numbers import finite
from civicframe.operators.columns import rename_columns
from civicframe.operators.latest import first_per_key
from civicframe.operators.loads import split_into_batches
from civicframe.sources.stored import VersionedTable
from civicframe.sources.tables import read_table
from civicframe.workspace import resolve_output_path

# Indicator ids: square metres of squares, parks and maintained green area; residents; municipal income.
SQUARES = 4037
PARKS = 4039
MAINTAINED = 512
RESIDENTS = 9001
INCOME = 9002

PANEL_YEARS = range(2019, 2023)
FIGURE_KEY = ["variable_id", "cut_comuna", "anio"]
_SCHEMA = "variable_id bigint, cut_comuna bigint, anio int, comuna string, valor double, extracted_at timestamp_ntz"
_COLUMN_RENAMES = {
    "code": "cut_comuna",
    "municipality": "comuna",
    "year": "anio",
    "value": "valor",
}


def clean_extracts(extracts: DataFrame) -> DataFrame:
    """Standardise column names, drop rows without a commune code, and replace NaN and infinite values with null."""
    renamed = rename_columns(extracts, _COLUMN_RENAMES).filter(
        col("cut_comuna").isNotNull()
    )
    return renamed.select(
        *FIGURE_KEY, "comuna", finite(col("valor")).alias("valor"), "extracted_at"
    )


def _keep_latest_figures(figures: DataFrame) -> DataFrame:
    order_by = [
        desc("extracted_at"),
        desc_nulls_last("valor"),
        asc_nulls_last("comuna"),
    ]
    return first_per_key(figures, FIGURE_KEY, order_by)


def get_current_figures(
    extracts: DataFrame,
    variables: Iterable[int] | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Return the latest figure per variable, commune and year, optionally filtered by variable and year.

    Ties are broken by value descending, then commune name ascending. A later null overwrites an earlier value.
    """
    figures = clean_extracts(extracts)
    if variables is not None:
        figures = figures.filter(col("variable_id").isin(*variables))
    if years is not None:
        figures = figures.filter(col("anio").isin(*years))
    return _keep_latest_figures(figures)


def pivot_variables(
    extracts: DataFrame,
    variables: Mapping[str, int],
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Pivot to one row per commune and year with a column per named variable, treating negative values as null.

    ``present`` lists the variables that have a row, even if its value is null.
    """
    valid_value = when(col("valor") >= 0, col("valor"))
    values = [
        F.max(when(col("variable_id") == id_, valid_value)).alias(name)
        for name, id_ in variables.items()
    ]
    figures = get_current_figures(extracts, variables.values(), years)
    return figures.groupBy("cut_comuna", "anio").agg(
        *values, collect_set("variable_id").alias("present")
    )


def find_restatements(extracts: DataFrame) -> DataFrame:
    """Find figures that changed between extracts, including those that were reverted or became null.

    Each row has the first and current values, their ``ratio``, and the ``lowest`` and ``highest`` across all extracts.
    Duplicates within an extract resolve to the largest value.
    """
    per_extract = (
        clean_extracts(extracts)
        .groupBy(*FIGURE_KEY, "extracted_at")
        .agg(F.max("valor").alias("value"))
    )
    return (
        per_extract.groupBy(*FIGURE_KEY)
        .agg(
            F.min("extracted_at").alias("first_extracted_at"),
            min_by("value", "extracted_at").alias("first_valor"),
            F.max("extracted_at").alias("extracted_at"),
            max_by("value", "extracted_at").alias("valor"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            count("value").between(1, count("*") - 1).alias("partly_null"),
        )
        .filter((col("lowest") < col("highest")) | col("partly_null"))
        .drop("partly_null")
        .withColumn("ratio", try_divide("valor", "first_valor"))
    )


class IndicatorTable:
    """A stored table of current figures, partitioned by year. Extracts can be merged in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, partition=col("anio"))

    def merge(self, extract: DataFrame) -> None:
        """Upsert ``extract``, keeping the latest figure for each key."""
        self._table.merge(
            clean_extracts(extract),
            lambda stored, new: _keep_latest_figures(stored.unionByName(new)),
        )

    def read(self) -> DataFrame:
        """Return the current figures."""
        return self._table.read()


def indicator_current(
    spark: SparkSession, data_dir: str, n_loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extracts in batches into a stored table with one figure per variable, commune and year."""
    table = IndicatorTable(spark, resolve_output_path(spark, output_dir, "indicators"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "indicator_values"), "extracted_at", n_loads
    ):
        table.merge(batch)
    return table.read()


def indicator_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator figures restated by a later extract, which are stale in previously published panels."""
    return find_restatements(read_table(spark, data_dir, "indicator_values"))
