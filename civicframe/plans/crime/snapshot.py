"""Archive raw responses so that the crime fact table can be rebuilt without refetching them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from civicframe.plans.crime.reports import REPORT_KEY, repartition_fetches
from civicframe.sources.tables import read_table
from civicframe.workspace import resolve_output_path


def write_snapshot(reports: DataFrame, path: str) -> None:
    """Overwrite the snapshot with ``reports`` as gzip-compressed Parquet.

    Each file is sorted by commune and year to enable data skipping on lookups. Large tables are range-partitioned
    first, so that no scan task has to sort all the HTML it decompresses.
    """
    repartition_fetches(reports).sortWithinPartitions(*REPORT_KEY).write.parquet(
        path, mode="overwrite", compression="gzip"
    )


def read_snapshot(
    spark: SparkSession,
    path: str,
    commune: int | None = None,
    year: int | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Read archived responses, optionally filtered by commune, year or a table of ``cut_comuna`` and/or ``anio``."""
    responses = spark.read.parquet(path)
    if commune is not None:
        responses = responses.filter(col("cut_comuna") == commune)
    if year is not None:
        responses = responses.filter(col("anio") == year)
    if keys is not None:
        responses = responses.join(keys, keys.columns, "left_semi").select(
            *responses.columns
        )
    return responses


def raw_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all responses, read them back and return the size and SHA-256 digest of each."""
    path = resolve_output_path(spark, output_dir, "crime/raw")
    write_snapshot(read_table(spark, data_dir, "crime_reports"), path)
    return read_snapshot(spark, path).select(
        "fetch_id",
        *REPORT_KEY,
        "fetched_at",
        octet_length("html").cast("bigint").alias("n_bytes"),
        sha2("html", 256).alias("digest"),
    )
