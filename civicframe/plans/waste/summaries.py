"""Totals and rankings of waste tonnage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    exp,
    grouping_id,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from civicframe.operators.lookup import join_dimension
from civicframe.operators.ordering import exact_median, add_row_number_across_slices
from civicframe.plans.communes.directory import (
    filter_named_communes,
    deduplicate_communes,
)
from civicframe.plans.waste.cleaning import (
    COMMUNE_YEAR_KEY,
    clean_records,
    is_countable,
    compute_yearly_totals,
)
from civicframe.plans.waste.declarations import get_current_records
from civicframe.plans.waste.files import select_data_files, read_file_records
from civicframe.plans.waste.publish import facts
from civicframe.sources.tables import read_files, read_table
from civicframe.workspace import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_NORMAL_MAD = 0.6745
_SHARE_TOLERANCE = 1e-9


def compute_recovery_rates(records: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute yearly totals for each named commune, with the recovered fraction as ``rate``."""
    named_communes = filter_named_communes(deduplicate_communes(communes)).select(
        "cut_comuna", "comuna", "cut_region"
    )
    return join_dimension(
        compute_yearly_totals(records), named_communes, "cut_comuna", how="inner"
    ).select(
        *COMMUNE_YEAR_KEY,
        "comuna",
        "cut_region",
        "n_records",
        "toneladas",
        "recovered",
        try_divide("recovered", "toneladas").alias("rate"),
    )


def merge_sources(
    declared: DataFrame, historical: DataFrame, communes: DataFrame
) -> DataFrame:
    """Merge totals per named commune and year, preferring declarations and falling back to the historical files."""
    measures = struct("n_records", "toneladas", "recovered")
    declared_totals = compute_yearly_totals(declared).select(
        *COMMUNE_YEAR_KEY, measures.alias("records")
    )
    historical_totals = compute_yearly_totals(historical).select(
        *COMMUNE_YEAR_KEY, measures.alias("files")
    )
    has_declarations = col("records").isNotNull()
    return (
        declared_totals.join(historical_totals, COMMUNE_YEAR_KEY, "full")
        .join(
            filter_named_communes(communes).select("cut_comuna").distinct(),
            "cut_comuna",
            "left_semi",
        )
        .withColumn("used", coalesce("records", "files"))
        .select(
            *COMMUNE_YEAR_KEY,
            when(has_declarations, "records").otherwise("files").alias("origin"),
            "used.*",
            coalesce(when(has_declarations, col("files.n_records")), lit(0)).alias(
                "n_superseded"
            ),
        )
    )


def build_region_cube(fact_table: DataFrame) -> DataFrame:
    """Aggregate the waste table over all eight grouping sets of region, year and treatment class.

    ``rolled`` is the grouping ID bitmask (region 4, year 2, class 1), which distinguishes subtotal from data nulls.
    """
    dimensions = ["cut_region", "anio", "tipo_tratamiento"]
    # Pre-aggregate so that the cube's 8x row expansion applies to commune totals instead of individual records.
    commune_totals = fact_table.groupBy(*dimensions, "cut_comuna").agg(
        count("*").alias("n"), F.sum("toneladas").alias("sum")
    )
    return (
        commune_totals.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled"),
            F.sum("n").alias("n_records"),
            count_distinct("cut_comuna").alias("n_communes"),
            F.sum("sum").alias("toneladas"),
        )
        .select("rolled", *dimensions, "n_records", "n_communes", "toneladas")
    )


def get_top_establishments(records: DataFrame, target_share: float = 0.8) -> DataFrame:
    """Return the largest establishments that cumulatively reach ``target_share`` of each commune's yearly tonnage."""
    totals = (
        records.filter(is_countable() & col("id_establecimiento").isNotNull())
        .groupBy(*COMMUNE_YEAR_KEY, "id_establecimiento")
        .agg(F.round(F.sum("toneladas"), 6).alias("toneladas"))
        .filter(col("toneladas") > 0)
    )
    ranked = add_row_number_across_slices(
        totals, COMMUNE_YEAR_KEY, [desc("toneladas"), "id_establecimiento"], "toneladas"
    )
    return ranked.filter(
        col("sum_before") / col("group_sum") < target_share - _SHARE_TOLERANCE
    ).select(
        *COMMUNE_YEAR_KEY,
        "id_establecimiento",
        (col("n_before") + 1).cast("int").alias("place"),
        "toneladas",
        (col("toneladas") / col("group_sum")).alias("share"),
        ((col("sum_before") + col("toneladas")) / col("group_sum")).alias(
            "running_share"
        ),
    )


def detect_outliers(records: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return records whose log tonnage has an absolute modified z-score above ``threshold`` within their waste type.

    The median and MAD are exact. Both use value counts to avoid collecting an entire waste type in one task.
    """
    positive_records = materialize(
        records.filter(col("toneladas") > 0).select("record_id", "residuo", "toneladas")
    )
    value_counts = positive_records.groupBy("residuo", log("toneladas").alias("x")).agg(
        count("*").alias("n")
    )
    medians = materialize(
        exact_median(value_counts, ["residuo"], "x", "n").withColumnRenamed(
            "median", "centre"
        )
    )
    deviations = (
        join_dimension(value_counts, medians, "residuo", null_safe=True)
        .groupBy(
            "residuo", "centre", F.abs(col("x") - col("centre")).alias("deviation")
        )
        .agg(F.sum("n").alias("n"))
    )
    mad_by_type = exact_median(deviations, ["residuo", "centre"], "deviation", "n")
    z_score = try_divide(_NORMAL_MAD * (log("toneladas") - col("centre")), "median")
    return (
        join_dimension(positive_records, mad_by_type, "residuo", null_safe=True)
        .select(
            *positive_records.columns,
            exp("centre").alias("typical"),
            z_score.alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def recycling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's yearly waste tonnage and recovery rate."""
    records = get_current_records(read_table(spark, data_dir, "waste_records"))
    return compute_recovery_rates(records, read_table(spark, data_dir, "communes"))


def waste_source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer declarations and the historical files into one yearly tonnage series without double counting."""
    declared = get_current_records(read_table(spark, data_dir, "waste_records"))
    historical = clean_records(
        read_file_records(select_data_files(read_files(spark, data_dir, "waste_files")))
    )
    return merge_sources(declared, historical, read_table(spark, data_dir, "communes"))


def waste_region_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the waste table by every combination of region, year and treatment class."""
    return build_region_cube(
        facts(
            read_files(spark, data_dir, "waste_files"),
            read_table(spark, data_dir, "communes"),
        )
    )


def waste_main_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest establishments that together produce 80% of each commune's yearly waste."""
    return get_top_establishments(
        get_current_records(read_table(spark, data_dir, "waste_records"))
    )


def waste_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declarations whose tonnage is an outlier for their waste type, such as kilograms entered as tonnes."""
    return detect_outliers(
        get_current_records(read_table(spark, data_dir, "waste_records"))
    )
