"""Statistics over the current figures of all indicators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    least,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    when,
)

from civicframe.functions.arrays import int_array
from civicframe.operators.histogram import DEFAULT_BINS, histogram
from civicframe.operators.lookup import join_dimension
from civicframe.operators.ordering import count_preceding
from civicframe.plans.indicators.current import (
    FIGURE_KEY,
    PANEL_YEARS,
    get_current_figures,
)
from civicframe.sources.tables import read_table
from civicframe.workspace import materialize


def fill_gaps(figures: DataFrame, years: Iterable[int] = PANEL_YEARS) -> DataFrame:
    """Fill gaps across ``years`` in each series that has at least one non-negative value.

    ``origin`` is ``observed``, ``interpolated`` (linearly, between the nearest observed years), ``carried``
    (forward-filled from the last observation) or ``missing`` (before the first observation).
    """
    observed = figures.filter(col("valor") >= 0).withColumnRenamed("anio", "known_year")
    year = col("anio")
    known_year = col("known_year")
    at_or_before = when(known_year <= year, known_year)
    after = when(known_year > year, known_year)
    bounds = (
        observed.withColumn("anio", explode(int_array(years)))
        .groupBy(*FIGURE_KEY)
        .agg(
            F.max(at_or_before).alias("start_year"),
            max_by("valor", at_or_before).alias("start"),
            F.min(after).alias("end_year"),
            min_by("valor", after).alias("end"),
        )
    )
    start_year, start, end_year, end = map(
        col, ("start_year", "start", "end_year", "end")
    )
    interpolated = start + (end - start) * (year - start_year) / (end_year - start_year)
    origin = (
        when(start_year == year, "observed")
        .when(start_year.isNull(), "missing")
        .when(end_year.isNull(), "carried")
        .otherwise("interpolated")
    )
    return bounds.select(
        *FIGURE_KEY,
        coalesce(interpolated, start).alias("valor"),
        origin.alias("origin")
    )


def compute_rank_correlations(figures: DataFrame, min_communes: int = 3) -> DataFrame:
    """Compute Spearman's ``rho`` for each variable pair and year, over the communes that have both values.

    A value is ranked once for each other variable in its commune-year, since each pair covers its own set of
    communes. Cost is linear in the number of communes: they are never cross-joined, and ranking is distributed.
    """
    observed = materialize(
        figures.filter(col("valor") >= 0).select(*FIGURE_KEY, "valor")
    )
    other_variables = observed.select(
        "cut_comuna", "anio", col("variable_id").alias("other_id")
    )
    pairs = observed.join(other_variables, ["cut_comuna", "anio"]).filter(
        col("variable_id") != col("other_id")
    )
    group_keys = ["anio", "variable_id", "other_id"]
    mean_rank = col("n_ahead") + (col("n_equal") + 1) / 2
    ranks = count_preceding(pairs, group_keys, "valor").select(
        *group_keys, "valor", mean_rank.alias("rank")
    )
    is_first = col("variable_id") < col("other_id")
    first_id = least("variable_id", "other_id")
    second_id = greatest("variable_id", "other_id")
    return (
        join_dimension(pairs, ranks, *group_keys, "valor")
        .groupBy(
            "anio",
            first_id.alias("variable_a"),
            second_id.alias("variable_b"),
            "cut_comuna",
        )
        .agg(
            F.max(when(is_first, col("rank"))).alias("a"),
            F.max(when(~is_first, col("rank"))).alias("b"),
        )
        .groupBy("anio", "variable_a", "variable_b")
        .agg(
            count("*").alias("n_communes"),
            try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b")).alias(
                "rho"
            ),
        )
        .filter(col("n_communes") >= min_communes)
    )


def indicator_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each commune's indicator series over the panel years, flagging imputed values."""
    return fill_gaps(
        get_current_figures(read_table(spark, data_dir, "indicator_values"))
    )


def indicator_histograms(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram per indicator and year, sharing bin edges across years to make them comparable."""
    figures = get_current_figures(read_table(spark, data_dir, "indicator_values"))
    return histogram(
        figures, "valor", [bins], scale_by=["variable_id"], count_by=["anio"]
    ).drop("n_bins")


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation across communes for each indicator pair and year."""
    return compute_rank_correlations(
        get_current_figures(read_table(spark, data_dir, "indicator_values"))
    )
