"""Monthly time series analyses per commune and offence. Missing months are skipped, never treated as 0."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    regr_slope,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.window import WindowSpec

from civicframe.functions.months import month_index, month_from_index
from civicframe.plans.crime.monthly import (
    SERIES_KEY,
    monthly_series,
    filter_valid_counts,
)
from civicframe.sources.tables import read_table

# Splits whose gains differ by less than this are treated as ties.
_GAIN_TOLERANCE = 1e-9


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("month")


def compute_rolling_totals(history: DataFrame) -> DataFrame:
    """Return each monthly count with its trailing twelve-month and year-to-date totals."""
    rolling_window = _series_window().rangeBetween(-11, 0)
    ytd_window = Window.partitionBy(*SERIES_KEY, floor(col("month") / 12)).orderBy(
        "month"
    )
    return monthly_series(history).select(
        *SERIES_KEY,
        month_from_index(col("month")).alias("fecha"),
        "delito_n",
        F.sum("delito_n").over(rolling_window).alias("rolling_n"),
        count("*").over(rolling_window).cast("int").alias("n_months"),
        F.sum("delito_n").over(ytd_window).alias("year_to_date"),
    )


def detect_spikes(
    history: DataFrame, threshold: float = 3.000001, min_months: int = 9
) -> DataFrame:
    """Return the months whose z-score against the previous twelve months exceeds ``threshold``.

    The standard deviation has a floor of 1, so one extra case in a flat series is not flagged as a spike.
    """
    baseline_window = _series_window().rangeBetween(-12, -1)
    return (
        monthly_series(history)
        .select(
            *SERIES_KEY,
            month_from_index(col("month")).alias("fecha"),
            "delito_n",
            count("*").over(baseline_window).cast("int").alias("n_months"),
            avg("delito_n").over(baseline_window).alias("baseline_mean"),
            greatest(stddev_samp("delito_n").over(baseline_window), lit(1.0)).alias(
                "spread"
            ),
        )
        .withColumn("score", (col("delito_n") - col("baseline_mean")) / col("spread"))
        .filter((col("n_months") >= min_months) & (col("score") > threshold))
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing months in each series, within the date range of the whole history."""
    month = month_index(col("anio"), col("mes"))
    bounds = (
        filter_valid_counts(history)
        .agg(struct(F.min(month).alias("first"), F.max(month).alias("last")))
        .scalar()
    )
    adjacent_months = monthly_series(history).select(
        *SERIES_KEY,
        "month",
        bounds.alias("span"),
        lag("month").over(_series_window()).alias("previous"),
        lead("month").over(_series_window()).alias("next"),
    )

    def build_gap(start, end, kind):
        return struct(start.alias("first"), end.alias("last"), lit(kind).alias("kind"))

    candidate_gaps = array(
        when(
            col("previous").isNull(),
            build_gap(col("span.first"), col("month") - 1, "leading"),
        ),
        build_gap(col("month") + 1, col("next") - 1, "inner"),
        when(
            col("next").isNull(),
            build_gap(col("month") + 1, col("span.last"), "trailing"),
        ),
    )
    return (
        adjacent_months.select(*SERIES_KEY, inline(candidate_gaps))
        .filter(col("first") <= col("last"))
        .select(
            *SERIES_KEY,
            month_from_index(col("first")).alias("gap_start"),
            month_from_index(col("last")).alias("gap_end"),
            (col("last") - col("first") + 1).alias("n_months"),
            "kind",
        )
    )


def detect_level_shifts(
    history: DataFrame, min_months: int = 24, min_segment_size: int = 6
) -> DataFrame:
    """Find the change point in each series that minimizes the sum of squared deviations, taking the earliest on ties.

    ``gain`` is the fraction of variance explained by giving each segment its own mean, or 0 for a constant series.
    """
    preceding_window = _series_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = _series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = monthly_series(history).select(
        *SERIES_KEY,
        "month",
        count("*").over(preceding_window).alias("n_before"),
        F.sum("delito_n").over(preceding_window).alias("sum_before"),
        count("*").over(full_window).alias("n"),
        F.sum("delito_n").over(full_window).alias("total"),
        var_pop("delito_n").over(full_window).alias("variance"),
    )
    n, n_before = col("n"), col("n_before")
    n_after = n - n_before
    mean_before = col("sum_before") / n_before
    mean_after = (col("total") - col("sum_before")) / n_after
    variance_between = n_before * n_after * ((mean_after - mean_before) / n) ** 2
    scored = splits.filter(
        (n >= min_months) & (least(n_before, n_after) >= min_segment_size)
    ).select(
        *SERIES_KEY,
        "month",
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        coalesce(try_divide(variance_between, "variance"), lit(0.0)).alias("gain"),
    )
    return (
        scored.withColumn("best", F.max("gain").over(full_window))
        .filter(col("gain") >= col("best") - _GAIN_TOLERANCE)
        .groupBy(*SERIES_KEY)
        .agg(
            month_from_index(F.min("month")).alias("shift_month"),
            *[
                min_by(name, "month").alias(name)
                for name in ("mean_before", "mean_after", "gain")
            ],
        )
    )


def fit_trends(history: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit a least-squares line per series, returning the intercept at its first month, the monthly slope and ``r2``."""
    slope = regr_slope("delito_n", "month")
    r2 = try_divide(slope**2 * var_pop("month"), var_pop("delito_n"))
    return (
        monthly_series(history)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").cast("int").alias("n_months"),
            (avg("delito_n") - slope * (avg("month") - F.min("month"))).alias(
                "intercept"
            ),
            slope.alias("slope"),
            r2.alias("r2"),
        )
        .filter(col("n_months") >= min_months)
    )


def crime_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month and year-to-date counts for every commune and offence."""
    return compute_rolling_totals(read_table(spark, data_dir, "crime_history"))


def crime_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a commune's offence count is far above its baseline for the previous twelve months."""
    return detect_spikes(read_table(spark, data_dir, "crime_history"))


def crime_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing months in each commune's offence series."""
    return find_gaps(read_table(spark, data_dir, "crime_history"))


def crime_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of each offence series' strongest level shift, e.g. after a change in recording practice."""
    return detect_level_shifts(read_table(spark, data_dir, "crime_history"))


def crime_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the monthly series of each commune and offence."""
    return fit_trends(read_table(spark, data_dir, "crime_history"))
