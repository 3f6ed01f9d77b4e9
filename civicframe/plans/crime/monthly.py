"""Aggregate the crime history to one value per commune, offence and month for downstream analyses.

Only rows with a date and a finite, non-negative count are included, and duplicates are summed. Each series then has
at most one row per month, so window functions over it are safe however skewed the input is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    expr,
    posexplode_outer,
    when,
    year,
)

from civicframe.functions.months import MONTH_NUMBERS, month_index

SERIES_KEY = ["cut_comuna", "delito"]


def filter_valid_counts(history: DataFrame) -> DataFrame:
    """Keep rows with a date and a finite, non-negative count, replacing the date with ``anio`` and ``mes``."""
    is_valid_count = (col("delito_n") >= 0) & (col("delito_n") < float("inf"))
    valid = history.filter(col("fecha").isNotNull() & is_valid_count)
    return valid.select(
        *SERIES_KEY,
        year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        "delito_n"
    )


def build_yearly_series(history: DataFrame) -> DataFrame:
    """Return one row per series and year with twelve ``months`` (null if missing), their ``total`` and ``n_months``.

    Packing each year into one row cuts downstream shuffles to about a tenth of the size.
    """
    monthly_sums = [
        F.sum(when(col("mes") == month, col("delito_n"))) for month in MONTH_NUMBERS
    ]
    return (
        filter_valid_counts(history)
        .groupBy(*SERIES_KEY, "anio")
        .agg(
            array(*monthly_sums).alias("months"),
            F.sum("delito_n").alias("total"),
            count_distinct_months().alias("n_months"),
        )
    )


def monthly_series(history: DataFrame) -> DataFrame:
    """Return one row per series and ``month`` (a month index) with a non-null count, partitioned by series."""
    yearly = build_yearly_series(history).repartition(*SERIES_KEY)
    monthly = yearly.select(
        *SERIES_KEY, "anio", posexplode_outer("months").alias("index", "delito_n")
    )
    return monthly.filter(col("delito_n").isNotNull()).select(
        *SERIES_KEY,
        month_index(col("anio"), col("index") + 1).alias("month"),
        "delito_n"
    )


def count_distinct_months() -> Column:
    """Count distinct ``mes`` values with a bitmask aggregate, avoiding the extra shuffle of a distinct count."""
    return bit_count(bit_or(expr("shiftleft(1, mes)")))
