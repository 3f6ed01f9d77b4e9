"""Deduplicate and audit the manually maintained commune list for use as a lookup table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from civicframe.functions.numbers import whole_number
from civicframe.operators.latest import first_per_key
from civicframe.operators.lookup import join_dimension
from civicframe.sources.tables import read_table

ATTRIBUTE_COLUMNS = ["comuna", "cut_region", "region"]


def deduplicate_communes(communes: DataFrame) -> DataFrame:
    """Keep the first row per code, ordered by name, region code and region (nulls last), to prevent join fan-out."""
    with_code = communes.filter(col("cut_comuna").isNotNull()).select(
        "cut_comuna", *ATTRIBUTE_COLUMNS
    )
    return first_per_key(
        with_code, ["cut_comuna"], [asc_nulls_last(name) for name in ATTRIBUTE_COLUMNS]
    )


def filter_named_communes(communes: DataFrame) -> DataFrame:
    """Keep the communes with a non-null name. The waste jobs treat any other code as unknown."""
    return communes.filter(col("comuna").isNotNull())


def with_region(facts: DataFrame, communes: DataFrame) -> DataFrame:
    """Add ``cut_region``, which is null for unknown communes and those without a region."""
    return join_dimension(
        facts,
        deduplicate_communes(communes).select("cut_comuna", "cut_region"),
        "cut_comuna",
    )


def audit_communes(communes: DataFrame) -> DataFrame:
    """Extend :func:`deduplicate_communes` with ``n_rows`` and ``n_variants`` per code, and flag shared names."""
    deduped = deduplicate_communes(communes)
    code_counts = communes.groupBy("cut_comuna").agg(
        count("*").alias("n_rows"),
        count_distinct(struct(*ATTRIBUTE_COLUMNS)).alias("n_variants"),
    )
    name_flags = deduped.groupBy("comuna").agg((count("*") > 1).alias("name_shared"))
    return join_dimension(
        deduped.join(code_counts, "cut_comuna"), name_flags, "comuna"
    ).fillna({"name_shared": False})


def count_unmatched_codes(
    codes: dict[str, DataFrame], communes: DataFrame
) -> DataFrame:
    """Count rows with no matching commune name by source and code. ``codes`` maps each source to a one-column table."""
    source_dfs = [
        df.toDF("cut_comuna").withColumn("source_table", lit(name))
        for name, df in codes.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy("source_table", "cut_comuna")
        .count()
    )
    known_codes = communes.groupBy("cut_comuna").agg(
        bool_or(col("comuna").isNotNull()).alias("has_name")
    )
    reason = (
        when(col("cut_comuna").isNull(), "no_code")
        .when(col("has_name").isNull(), "unknown")
        .when(~col("has_name"), "unnamed")
    )
    return (
        join_dimension(counts, known_codes, "cut_comuna")
        .select(
            "source_table",
            "cut_comuna",
            reason.alias("reason"),
            col("count").alias("n_rows"),
        )
        .filter(col("reason").isNotNull())
    )


def commune_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commune list with one row per code, reporting duplicate codes and shared names."""
    return audit_communes(read_table(spark, data_dir, "communes"))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source that the commune lookup would drop or leave unnamed, with the reason."""
    code_columns = {
        "crime_reports": col("cut_comuna"),
        "crime_history": col("cut_comuna"),
        "indicator_values": col("code"),
        "waste_records": whole_number(col("id_comuna")),
    }
    codes = {
        name: read_table(spark, data_dir, name).select(code)
        for name, code in code_columns.items()
    }
    return count_unmatched_codes(codes, read_table(spark, data_dir, "communes"))
