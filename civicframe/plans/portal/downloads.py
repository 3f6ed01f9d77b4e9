"""The portal's file manifest and download backlog. This module does not download anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    regexp_extract,
    when,
)

from civicframe.operators.documents import links
from civicframe.plans.portal.site import WASTE_PORTAL, Portal
from civicframe.sources.tables import read_files, read_table


def build_file_manifest(pages: DataFrame, portal: Portal = WASTE_PORTAL) -> DataFrame:
    """Return each distinct ``file_url`` and its local ``file_name`` from the resource pages linked by index pages."""
    href = col("href")
    resource_urls = (
        links(pages.filter(portal.is_index(col("url"))))
        .filter(href.rlike(portal.resource_link))
        .select(concat(lit(portal.host), href).alias("url"))
        .distinct()
    )
    # Extract file links before the join to avoid shuffling the HTML.
    file_links = (
        links(pages)
        .filter(href.rlike(portal.file_link))
        .select("url", href.alias("file_url"))
        .distinct()
    )
    return (
        file_links.join(resource_urls, "url", "left_semi")
        .select("file_url")
        .distinct()
        .withColumn(
            "file_name",
            nullif(regexp_extract("file_url", portal.file_name, 1), lit("")),
        )
    )


def get_download_status(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Label each file ``stored``, ``pending`` or ``unlisted``. Downloads sharing a file name overwrite each other."""
    listed = (
        manifest.filter(col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(count("*").alias("n_urls"), F.min("file_url").alias("file_url"))
    )
    stored = files.select("file_name", "n_bytes")
    status = (
        when(col("n_bytes").isNull(), "pending")
        .when(col("n_urls").isNull(), "unlisted")
        .otherwise("stored")
    )
    return listed.join(stored, "file_name", "full").select(
        "file_name",
        status.alias("status"),
        coalesce("n_urls", lit(0)).alias("n_urls"),
        "file_url",
        "n_bytes",
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct data files to download, with their local names."""
    return build_file_manifest(read_table(spark, data_dir, "portal_pages"))


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file manifest with the download directory to find pending downloads and name collisions."""
    return get_download_status(
        file_manifest(spark, data_dir), read_files(spark, data_dir, "waste_files")
    )
