"""Profile raw declaration values so that the cleaning rules can be reviewed against real input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode

from civicframe.functions.numbers import comma_number, plain_number, whole_number
from civicframe.operators.levels import string_levels
from civicframe.sources.tables import read_table

NUMERIC_FIELDS = ("anio", "id_comuna", "cantidad_toneladas")


def parse_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct ``raw_text`` in ``columns`` and parse it in decimal-point, integer and decimal-comma format."""
    text = col("raw_text")
    return (
        df.select(explode(array(*columns)).alias("raw_text"))
        .filter(text.isNotNull())
        .groupBy(text)
        .agg(count("*").alias("n_cells"))
        .withColumns(
            {
                "plain": plain_number(text),
                "whole": whole_number(text),
                "comma": comma_number(text),
            }
        )
    )


def number_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the declarations' numeric strings as decimal-point numbers, integer codes and decimal-comma amounts."""
    return parse_numeric_values(
        read_table(spark, data_dir, "waste_records"), NUMERIC_FIELDS
    )


def category_levels(
    spark: SparkSession, data_dir: str, table: str = "waste_records"
) -> DataFrame:
    """Return the categorical levels of each string column: its sorted distinct values, indexed from 1."""
    return string_levels(read_table(spark, data_dir, table))
