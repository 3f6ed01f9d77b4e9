"""The catalogue of indicator variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from civicframe.plans.indicators.current import clean_extracts
from civicframe.sources.tables import read_table

# The catalogue category of the green-area variables.
GREEN_AREA_CATEGORY = 376


def compute_category_coverage(
    catalogue: DataFrame, extracts: DataFrame, category: int
) -> DataFrame:
    """Summarise the commune-years, communes and years with a value in any extract, for each variable in a category."""
    in_category = catalogue.filter(col("category_id") == category)
    variables = in_category.select("variable_id", "variable_name", "unit").distinct()
    coverage = (
        clean_extracts(extracts)
        .filter(col("valor").isNotNull())
        .select("variable_id", "cut_comuna", "anio")
        .distinct()
        .join(variables, "variable_id", "left_semi")
        .groupBy("variable_id")
        .agg(
            count("*").alias("n_figures"),
            count_distinct("cut_comuna").alias("n_communes"),
            F.min("anio").alias("first_year"),
            F.max("anio").alias("last_year"),
        )
    )
    return variables.join(coverage, "variable_id", "left").fillna(
        0, ["n_figures", "n_communes"]
    )


def indicator_catalogue_lookup(
    spark: SparkSession, data_dir: str, category: int = GREEN_AREA_CATEGORY
) -> DataFrame:
    """Return the variables in a catalogue category with their data coverage."""
    catalogue = read_table(spark, data_dir, "indicator_catalogue")
    return compute_category_coverage(
        catalogue, read_table(spark, data_dir, "indicator_values"), category
    )
