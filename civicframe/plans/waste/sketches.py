"""Approximate statistics over all declaration rows, using fixed-size sketches that can be merged across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    map_from_arrays,
    percentile_approx,
)

from civicframe.functions.arrays import int_array
from civicframe.functions.numbers import comma_number, whole_number, year_number
from civicframe.plans.communes.directory import with_region
from civicframe.sources.tables import read_table, read_tables

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# Limits the relative rank error to 1/10,000.
_QUANTILE_ACCURACY = 10_000
# 2^14 registers give a standard error of 0.8%, so a 5% error corresponds to six standard errors.
_HLL_PRECISION = 14


def estimate_tonnage_quantiles(
    declarations: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate tonnage percentiles per waste type. Each ``estimate`` is a declared amount, not an interpolation."""
    amounts = declarations.select(
        "residuo", comma_number(col("cantidad_toneladas")).alias("amount")
    )
    quantiles = percentile_approx(
        "amount", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        amounts.groupBy("residuo")
        .agg(count("amount").alias("n"), quantiles.alias("quantiles"))
        .select(
            "*",
            explode(map_from_arrays(int_array(percentiles), "quantiles")).alias(
                "pct", "estimate"
            ),
        )
        .select("residuo", "pct", "n", "estimate")
    )


def estimate_distinct_establishments(
    declarations: DataFrame, communes: DataFrame
) -> DataFrame:
    """Count rows and estimate distinct establishments per region and year; null denotes all regions or all years."""
    records = declarations.filter(col("id_establecimiento").isNotNull())
    # Pre-aggregate on the raw strings so that parsing and the join run once per group instead of once per row.
    sketches = (
        records.groupBy("id_comuna", "anio")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("id_establecimiento", _HLL_PRECISION).alias("sketch"),
        )
        .withColumns(
            {
                "cut_comuna": whole_number(col("id_comuna")),
                "anio": year_number(col("anio")),
            }
        )
    )
    return (
        with_region(sketches, communes)
        .dropna(subset=["cut_region", "anio"])
        .cube("cut_region", "anio")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_establishments"),
        )
    )


def find_frequent_establishments(
    declarations: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find establishments that account for at least ``min_support`` of the rows with a non-null establishment ID.

    A fixed-size frequent-items sketch generates candidates with no false negatives, and a second pass counts only
    those candidates. The long tail of infrequent establishments is never shuffled.
    """
    ids = declarations.select("id_establecimiento").filter(
        col("id_establecimiento").isNotNull()
    )
    candidates = (
        ids.freqItems(["id_establecimiento"], support=min_support / 2)
        .toDF("ids")
        .select(explode("ids"))
    )
    n_total = ids.agg(count("*")).scalar()
    # Safe to broadcast: the sketch holds at most 2 / min_support candidates.
    return (
        ids.join(
            broadcast(candidates.toDF("id_establecimiento")),
            "id_establecimiento",
            "left_semi",
        )
        .groupBy("id_establecimiento")
        .agg(count("*").alias("n_estimate"))
        .withColumn("n_total", n_total)
        .filter(col("n_estimate") / col("n_total") >= min_support)
    )


def approx_tonnage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of declared tonnage for each waste type."""
    return estimate_tonnage_quantiles(read_table(spark, data_dir, "waste_records"))


def approx_distinct_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of declaring establishments per region and year, with subtotals and a grand total."""
    return estimate_distinct_establishments(
        *read_tables(spark, data_dir, "waste_records", "communes")
    )


def approx_frequent_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the establishments that submit a large share of all waste declarations."""
    return find_frequent_establishments(read_table(spark, data_dir, "waste_records"))
