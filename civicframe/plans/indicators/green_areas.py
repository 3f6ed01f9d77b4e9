"""Green-area panel datasets and per-resident metrics."""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from civicframe.operators.ordering import add_row_number_across_slices
from civicframe.plans.communes.directory import with_region
from civicframe.plans.indicators.current import (
    MAINTAINED,
    PANEL_YEARS,
    PARKS,
    RESIDENTS,
    SQUARES,
    get_current_figures,
    pivot_variables,
)
from civicframe.sources.formats import SEMICOLON_CSV
from civicframe.sources.tables import read_table
from civicframe.workspace import materialize, new_folder_path

PANELS = {"plazas": SQUARES, "parques": PARKS, "mantenida": MAINTAINED}
_PANEL_FORMAT = replace(SEMICOLON_CSV, decimals=10)
_PANEL_SCHEMA = "cut_comuna bigint, comuna string, `año` int, valor double"


def publish(
    extracts: DataFrame,
    output_dir: str,
    panels: Mapping[str, int] = PANELS,
    years: Iterable[int] = PANEL_YEARS,
) -> DataFrame:
    """Overwrite one semicolon-delimited CSV output per variable under ``green_areas``; return the figures written."""
    figures = materialize(
        get_current_figures(extracts, panels.values(), years).drop("extracted_at")
    )
    for name, variable_id in panels.items():
        panel = figures.filter(col("variable_id") == variable_id).select(
            "cut_comuna", "comuna", "anio", "valor"
        )
        _PANEL_FORMAT.write(
            panel.withColumnRenamed("anio", "año"), f"{output_dir}/green_areas/{name}"
        )
    return figures


def read_panel(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published panel by name."""
    return _PANEL_FORMAT.read(
        spark, f"{output_dir}/green_areas/{name}", _PANEL_SCHEMA
    ).withColumnRenamed("año", "anio")


def per_resident(extracts: DataFrame, years: Iterable[int] = PANEL_YEARS) -> DataFrame:
    """Return the three green-area figures for commune-years with any, plus public and maintained area per resident."""
    pivoted = pivot_variables(extracts, {**PANELS, "residents": RESIDENTS}, years)
    return (
        pivoted.filter(
            arrays_overlap("present", lit(list(PANELS.values())).cast("array<bigint>"))
        )
        .drop("present")
        .withColumn(
            "public_per_resident",
            try_divide(col("plazas") + col("parques"), "residents"),
        )
        .withColumn("maintained_per_resident", try_divide("mantenida", "residents"))
    )


def compute_inequality(areas: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute the population-weighted mean and Gini of maintained area per resident, by region and nationally.

    The Gini coefficient is defined over all pairs of communes. To avoid a self-join, communes are sorted by area per
    resident and each one's contribution is derived from the cumulative population before and after it.
    """
    group_keys = ["nivel", "anio", "cut_region"]
    areas_with_region = with_region(
        areas.filter(col("maintained_per_resident").isNotNull()), communes
    )
    areas_by_level = areas_with_region.withColumn(
        "nivel", explode(lit(["region", "pais"]))
    ).select(
        "nivel",
        "anio",
        when(col("nivel") == "region", col("cut_region")).alias("cut_region"),
        "cut_comuna",
        "residents",
        col("maintained_per_resident").alias("x"),
    )
    area = col("residents") * col("x")
    residents_before = col("sum_before")
    residents_after = col("group_sum") - residents_before - col("residents")
    return (
        add_row_number_across_slices(
            areas_by_level, group_keys, ["x", "cut_comuna"], "residents"
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_communes"),
            (F.sum(area) / F.sum("residents")).alias("per_resident"),
            try_divide(
                F.sum(area * (residents_before - residents_after)),
                F.sum(area) * F.sum("residents"),
            ).alias("gini"),
        )
    )


def green_area_panels(
    spark: SparkSession,
    data_dir: str,
    panels: Mapping[str, int] = PANELS,
    years: Iterable[int] = PANEL_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the green-area indicators as semicolon-delimited CSV panels; return the rows with formatted values."""
    extracts = read_table(spark, data_dir, "indicator_values")
    figures = publish(extracts, output_dir or new_folder_path(spark), panels, years)
    valor_text = _PANEL_FORMAT.number_text(col("valor")).alias("valor_text")
    return figures.select(
        "variable_id", "cut_comuna", "comuna", "anio", "valor", valor_text
    )


def green_area_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three green-area indicators in wide format, with each commune's area per resident."""
    return per_resident(read_table(spark, data_dir, "indicator_values"))


def green_area_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inequality in maintained green area per resident, by region and nationally."""
    return compute_inequality(
        green_area_per_resident(spark, data_dir),
        read_table(spark, data_dir, "communes"),
    )
