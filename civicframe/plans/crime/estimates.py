"""Imputation of missing monthly crime counts, and year-ahead forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from civicframe.functions.months import month_from_index
from civicframe.operators.lookup import join_dimension
from civicframe.plans.crime.monthly import SERIES_KEY, monthly_series
from civicframe.sources.tables import read_table
from civicframe.workspace import materialize, temporary_tables

# Spike threshold: a month's square root is capped at this multiple of the higher adjacent month's square root, plus 1.
_MAX_RISE = 1.2


def estimate_missing_counts(history: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Impute an ``estimate`` for every missing commune-month of each offence.

    A count is modelled as the commune's level times the month's factor, estimated by iterative proportional fitting.
    Each series is stored as one row, so computing its level needs no shuffle: each iteration is one scan that shuffles
    only partial sums per offence and month.
    """
    observed = collect_list(struct("month", "delito_n")).alias("observed")
    series = materialize(
        monthly_series(history)
        .groupBy(*SERIES_KEY)
        .agg(observed, F.sum("delito_n").alias("total"))
    )

    levels = series.withColumn("level", col("total") / array_size("observed"))
    with temporary_tables() as materialize_temp:
        for n_left in reversed(range(n_iterations - 1)):
            # The result depends on the final levels, so their factors must outlive the temporary tables.
            levels = _fit_commune_levels(
                series,
                (materialize_temp if n_left else materialize)(
                    _fit_month_factors(levels)
                ),
            )
    factors = materialize(_fit_month_factors(levels))

    missing_month = explode(array_except(map_keys("factors"), col("observed.month")))
    gaps = join_dimension(levels, factors, "delito").withColumn("month", missing_month)
    estimate = col("level") * col("factors")[col("month")]
    return gaps.select(
        *SERIES_KEY,
        month_from_index(col("month")).alias("fecha"),
        estimate.alias("estimate"),
    )


def _fit_commune_levels(series: DataFrame, factors: DataFrame) -> DataFrame:
    factor_sum = aggregate(
        "observed.month", lit(0.0), lambda acc, month: acc + col("factors")[month]
    )
    return (
        join_dimension(series, factors, "delito")
        .withColumn("level", _divide_or_zero(col("total"), factor_sum))
        .drop("factors")
    )


def _fit_month_factors(levels: DataFrame) -> DataFrame:
    """Return one row per offence with a month-to-factor map, whose size is bounded by the number of months."""
    return (
        levels.select("delito", "level", inline("observed"))
        .groupBy("delito", "month")
        .agg(_divide_or_zero(F.sum("delito_n"), F.sum("level")).alias("factor"))
        .groupBy("delito")
        .agg(map_from_entries(collect_list(struct("month", "factor"))).alias("factors"))
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def forecast(
    history: DataFrame, year: int, min_months: int = 12, half_life: float = 6.0
) -> DataFrame:
    """Forecast the twelve months of ``year`` for each series, training only on earlier months.

    Counts are square-root transformed to stabilise their variance, and single-month spikes are capped before fitting.
    The model multiplies each series' exponentially weighted level, with a half-life of ``half_life`` months, by a
    per-offence seasonal factor shared by all communes. ``actual`` and ``baseline`` (the value a year earlier) are
    included for backtesting.
    """
    monthly_counts = materialize(
        monthly_series(history).withColumn("mes", pmod("month", lit(12)))
    )
    start_month = year * 12
    series_window = Window.partitionBy(*SERIES_KEY)
    ordered_window = series_window.orderBy("month")
    adjacent_sqrt = sqrt(
        greatest(
            lag("delito_n").over(ordered_window), lead("delito_n").over(ordered_window)
        )
    )
    training_data = (
        monthly_counts.filter(col("month") < start_month)
        .withColumn("root", least(sqrt("delito_n"), _MAX_RISE * adjacent_sqrt + 1))
        .withColumn("usual", avg("root").over(series_window))
        .withColumn(
            "weight",
            0.5 ** ((F.max("month").over(series_window) - col("month")) / half_life),
        )
    )
    # Add-one smoothing shrinks the factors of rare offences towards 1 (no seasonality).
    seasonal_factor = (F.sum("root") + 1) / (F.sum("usual") + 1)
    seasonality = materialize(
        training_data.groupBy("delito", "mes").agg(seasonal_factor.alias("season"))
    )
    level = F.sum(col("weight") * col("root")) / F.sum(col("weight") * col("season"))
    horizon = (
        join_dimension(training_data, seasonality, "delito", "mes")
        .groupBy(*SERIES_KEY)
        .agg(level.alias("level"), count("*").alias("n_months"))
        .filter(col("n_months") >= min_months)
        .withColumn("mes", explode(sequence(lit(0), lit(11))))
    )
    actuals = (
        monthly_counts.filter(col("month").between(start_month - 12, start_month + 11))
        .groupBy(*SERIES_KEY, "mes")
        .agg(
            F.max(when(col("month") >= start_month, col("delito_n"))).alias("actual"),
            F.max(when(col("month") < start_month, col("delito_n"))).alias("baseline"),
        )
    )
    return join_dimension(
        horizon.join(actuals, [*SERIES_KEY, "mes"], "left"),
        seasonality,
        "delito",
        "mes",
    ).select(
        *SERIES_KEY,
        month_from_index(col("mes") + start_month).alias("fecha"),
        "actual",
        "baseline",
        ((col("level") * coalesce("season", lit(1.0))) ** 2).alias("forecast"),
    )


def crime_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly counts from each commune's level and the national monthly pattern."""
    return estimate_missing_counts(read_table(spark, data_dir, "crime_history"))


def crime_forecast(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """A year of monthly forecasts for every commune and offence, beside what was reported."""
    return forecast(read_table(spark, data_dir, "crime_history"), year)
