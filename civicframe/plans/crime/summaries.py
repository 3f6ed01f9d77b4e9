"""Yearly crime summaries: pivots, rollups, comparisons and rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    grouping,
    lag,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from civicframe.functions.months import MONTH_NAMES
from civicframe.operators.histogram import histogram
from civicframe.operators.lookup import join_dimension
from civicframe.operators.ordering import count_preceding
from civicframe.plans.communes.directory import with_region
from civicframe.plans.crime.monthly import SERIES_KEY, build_yearly_series
from civicframe.plans.crime.reports import (
    REPORT_KEY,
    get_latest_responses,
    deduplicate_counts,
    explode_monthly_counts,
    repartition_responses,
)
from civicframe.plans.indicators.current import RESIDENTS, pivot_variables
from civicframe.sources.tables import read_table, read_tables
from civicframe.workspace import materialize

SLIDER_BINS = range(1, 51)


def pivot_by_month(history: DataFrame) -> DataFrame:
    """Pivot to one row per commune, year and offence with a column per month. Missing months are null, not 0."""
    month_cols = [
        get("months", index).alias(name.lower())
        for index, name in enumerate(MONTH_NAMES)
    ]
    return build_yearly_series(history).select(
        "cut_comuna", "anio", "delito", *month_cols, "total", "n_months"
    )


def roll_up_by_region(history: DataFrame, communes: DataFrame) -> DataFrame:
    """Aggregate yearly totals per offence at each level (``nivel``): ``comuna``, ``region`` and ``pais``."""
    country_keys = ["anio", "delito"]
    region_keys = [*country_keys, "cut_region"]
    commune_keys = [*region_keys, "cut_comuna"]
    level = get(
        lit(["comuna", "region", "pais"]),
        grouping("cut_comuna") + grouping("cut_region"),
    )
    return (
        with_region(build_yearly_series(history), communes)
        .groupingSets([commune_keys, region_keys, country_keys], *commune_keys)
        .agg(
            level.alias("nivel"),
            F.sum("total").alias("total"),
            count("*").alias("n_communes"),
        )
        .select("nivel", *commune_keys, "total", "n_communes")
    )


def compute_year_over_year_change(history: DataFrame) -> DataFrame:
    """Compare each year of a series with the previous year, using only months that are non-null in both."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("anio")
    previous_year = when(
        lag("anio").over(series_window) == col("anio") - 1,
        lag("months").over(series_window),
    )
    pairs = F.filter(
        arrays_zip("months", "year_before"),
        lambda pair: pair["months"].isNotNull() & pair["year_before"].isNotNull(),
    )
    return (
        build_yearly_series(history)
        .withColumn("year_before", previous_year)
        .withColumn("pairs", pairs)
        .select(
            *SERIES_KEY,
            "anio",
            "total",
            coalesce(array_size("pairs"), lit(0)).alias("n_paired"),
            _sum_or_null(col("pairs.months")).alias("current_n"),
            _sum_or_null(col("pairs.year_before")).alias("previous_n"),
        )
        .withColumn("ratio", try_divide("current_n", "previous_n"))
    )


def _sum_or_null(values: Column) -> Column:
    return aggregate(
        values, lit(None).cast("double"), lambda acc, x: coalesce(acc + x, x)
    )


def compute_seasonality(history: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute the total and seasonal index (mean 1) per region, offence and calendar month, over complete years."""
    complete_years = with_region(
        build_yearly_series(history).filter(col("n_months") == 12), communes
    )
    month_totals = array(*[F.sum(get("months", index)) for index in range(12)])
    return (
        complete_years.groupBy("cut_region", "delito")
        .agg(
            count("*").alias("n_years"),
            F.sum("total").alias("all_months"),
            month_totals.alias("months"),
        )
        .select("*", posexplode("months").alias("index", "total"))
        .select(
            "cut_region",
            "delito",
            (col("index") + 1).alias("mes"),
            "n_years",
            "total",
            try_divide(12 * col("total"), "all_months").alias("season_index"),
        )
    )


def rank_by_crime_rate(
    history: DataFrame, indicators: DataFrame, communes: DataFrame
) -> DataFrame:
    """Rank communes nationally and regionally by cases per 100,000 residents in each complete year, highest first."""
    totals = (
        build_yearly_series(history)
        .filter(col("n_months") == 12)
        .withColumn("total", F.round("total", 6))
    )
    residents = pivot_variables(indicators, {"residents": RESIDENTS}).filter(
        col("residents") > 0
    )
    rates = materialize(
        totals.join(with_region(residents, communes), ["cut_comuna", "anio"])
        .select("cut_comuna", "anio", "delito", "cut_region", "total", "residents")
        .withColumn("rate", col("total") * 100_000 / col("residents"))
    )

    # Treat the country as an extra region to compute both rankings in a single pass.
    scoped_rates = rates.withColumn(
        "is_national", explode(lit([True, False]))
    ).withColumn("cut_region", when(~col("is_national"), col("cut_region")))
    counts = count_preceding(
        scoped_rates,
        ["anio", "delito", "is_national", "cut_region"],
        "rate",
        descending=True,
    )
    join_keys = ["anio", "delito", "rate"]
    rank = col("n_ahead") + 1
    national = counts.filter(col("is_national")).select(
        *join_keys, rank.alias("national_rank")
    )
    regional = counts.filter(~col("is_national")).select(
        *join_keys, "cut_region", rank.alias("regional_rank")
    )
    return join_dimension(
        join_dimension(rates, national, *join_keys),
        regional,
        *join_keys,
        "cut_region",
        null_safe=True,
    )


def get_top_offences(facts: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` offences with a positive total per commune and year, with their share of all cases."""
    counts = deduplicate_counts(
        facts.withColumn("delito_n", when(col("delito_n") >= 0, col("delito_n")))
    )
    totals = counts.groupBy(*REPORT_KEY, "delito").agg(
        F.round(F.sum("delito_n"), 6).alias("total")
    )
    # Each window partition is bounded by the size of a single report.
    report_window = Window.partitionBy(*REPORT_KEY)
    return (
        totals.filter(col("total") > 0)
        .select(
            *REPORT_KEY,
            row_number()
            .over(report_window.orderBy(desc("total"), "delito"))
            .alias("place"),
            "delito",
            "total",
            (col("total") / F.sum("total").over(report_window)).alias("share"),
        )
        .filter(col("place") <= n)
    )


def crime_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format crime history into offence-by-month tables for each commune and year."""
    return pivot_by_month(read_table(spark, data_dir, "crime_history"))


def crime_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly offence counts from communes to regions and the whole country."""
    return roll_up_by_region(*read_tables(spark, data_dir, "crime_history", "communes"))


def crime_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each commune's offence counts, using months reported in both years."""
    return compute_year_over_year_change(read_table(spark, data_dir, "crime_history"))


def crime_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each offence across calendar months, per region."""
    return compute_seasonality(
        *read_tables(spark, data_dir, "crime_history", "communes")
    )


def crime_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communes by yearly cases per 100,000 residents for each offence, nationally and by region."""
    return rank_by_crime_rate(
        *read_tables(spark, data_dir, "crime_history", "indicator_values", "communes")
    )


def crime_top_offences(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each commune's most frequent offences per year, computed directly from the stored reports."""
    responses = get_latest_responses(read_table(spark, data_dir, "crime_reports"))
    return get_top_offences(explode_monthly_counts(repartition_responses(responses)), n)


def histogram_slider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute histograms of the monthly counts for 1 to 50 bins, so that moving a UI slider needs no new job."""
    return histogram(
        read_table(spark, data_dir, "crime_history"), "delito_n", SLIDER_BINS
    )
