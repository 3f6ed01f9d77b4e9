"""Panel data on crime, waste and green areas per commune and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, log, try_divide, when

from civicframe.functions.arrays import int_array
from civicframe.operators.regression import least_squares
from civicframe.plans.communes.directory import (
    filter_named_communes,
    deduplicate_communes,
)
from civicframe.plans.crime.monthly import count_distinct_months, filter_valid_counts
from civicframe.plans.indicators.current import (
    INCOME,
    MAINTAINED,
    PANEL_YEARS,
    RESIDENTS,
    pivot_variables,
)
from civicframe.plans.indicators.green_areas import per_resident
from civicframe.plans.waste.cleaning import COMMUNE_YEAR_KEY, compute_yearly_totals
from civicframe.plans.waste.declarations import get_current_records
from civicframe.plans.waste.summaries import recycling_rate
from civicframe.sources.formats import replace_parquet
from civicframe.sources.tables import read_table, read_tables
from civicframe.workspace import resolve_output_path


def build_commune_panel(
    communes: DataFrame,
    history: DataFrame,
    declarations: DataFrame,
    extracts: DataFrame,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Return one row per named commune and year, aggregating each source to that grain before joining.

    Missing metrics are null. ``crime_rate`` is cases per 100,000 residents and requires counts for all twelve months.
    """
    panel = filter_named_communes(deduplicate_communes(communes)).withColumn(
        "anio", explode(int_array(years))
    )
    crime = (
        filter_valid_counts(history)
        .groupBy(*COMMUNE_YEAR_KEY)
        .agg(
            F.sum("delito_n").alias("crime_n"),
            count_distinct_months().alias("crime_months"),
        )
    )
    for metrics in (
        per_resident(extracts, years),
        compute_yearly_totals(get_current_records(declarations)),
        crime,
    ):
        panel = panel.join(
            metrics.filter(col("anio").isin(*years)), COMMUNE_YEAR_KEY, "left"
        )
    return panel.select(
        *COMMUNE_YEAR_KEY,
        "comuna",
        "cut_region",
        "residents",
        "maintained_per_resident",
        "toneladas",
        try_divide("recovered", "toneladas").alias("recovery_rate"),
        "crime_n",
        coalesce("crime_months", lit(0)).alias("crime_months"),
        when(
            col("crime_months") == 12, try_divide(col("crime_n") * 100_000, "residents")
        ).alias("crime_rate"),
    )


def fit_recovery_regression(rates: DataFrame, extracts: DataFrame) -> DataFrame:
    """Regress recovery rates on the logs of population, income per resident and green area per resident."""
    indicators = pivot_variables(
        extracts, {"residents": RESIDENTS, "income": INCOME, "green": MAINTAINED}
    )
    # log(0) is null, which excludes that commune-year from the fit.
    terms = {
        "log_residents": log("residents"),
        "log_income": log(try_divide("income", "residents")),
        "log_green": log(try_divide("green", "residents")),
    }
    return least_squares(
        rates.join(indicators, COMMUNE_YEAR_KEY).withColumns(terms), "rate", list(terms)
    )


def commune_year_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a table of crime, waste and green-area metrics per commune and year."""
    tables = read_tables(
        spark,
        data_dir,
        "communes",
        "crime_history",
        "waste_records",
        "indicator_values",
    )
    return replace_parquet(
        build_commune_panel(*tables),
        resolve_output_path(spark, output_dir, "commune_year_panel"),
    )


def recycling_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress commune recovery rates on population, income and green area."""
    return fit_recovery_regression(
        recycling_rate(spark, data_dir), read_table(spark, data_dir, "indicator_values")
    )
