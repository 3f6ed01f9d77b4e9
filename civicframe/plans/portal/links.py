"""The link graph of the stored portal pages, including all stored versions of each page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from civicframe.operators.documents import links
from civicframe.operators.graph import breadth_first_search
from civicframe.operators.lookup import join_dimension
from civicframe.operators.ordering import number_rows
from civicframe.plans.portal.site import WASTE_PORTAL, Portal
from civicframe.sources.tables import read_table


def get_distinct_links(pages: DataFrame, portal: Portal = WASTE_PORTAL) -> DataFrame:
    """Return each distinct link with its first-seen order (``seq_no``), counts, and whether its target is stored."""
    occurrences = (
        links(pages)
        .filter(col("href") != "")
        .withColumn("link", portal.resolve(col("href")))
    )
    link_stats = occurrences.groupBy("link").agg(
        F.min(struct("url", "fetched_at", "link_no")).alias("first"),
        count("*").alias("n_links"),
        count_distinct("url").alias("n_pages"),
    )
    stored = pages.filter(col("html").isNotNull()).select(
        col("url").alias("link"), lit(True).alias("is_stored")
    )
    flagged = link_stats.join(stored.distinct(), "link", "left").fillna(
        {"is_stored": False}
    )
    numbered = number_rows(flagged, [], ["first", "link"], "seq_no")
    return numbered.select("link", "seq_no", "n_links", "n_pages", "is_stored")


def compute_crawl_depth(pages: DataFrame, portal: Portal = WASTE_PORTAL) -> DataFrame:
    """Compute each stored URL's link ``depth`` from an index page (null if unreachable) and its parent page."""
    urls = pages.select("url").distinct()
    edges = links(pages).select(
        col("url").alias("source"), portal.resolve(col("href")).alias("target")
    )
    edges_to_stored = join_dimension(edges, urls.toDF("target"), "target", how="inner")
    reachable = breadth_first_search(
        edges_to_stored, urls.filter(portal.is_index(col("url")))
    )
    return urls.join(reachable, col("url") == col("node"), "left").select(
        "url", "depth", col("parent").alias("parent_url")
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target of every anchor in the stored portal pages, in document order."""
    return links(
        read_table(spark, data_dir, "portal_pages").select("url", "fetched_at", "html")
    )


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links across all pages, numbering them by first appearance and flagging targets not yet stored."""
    return get_distinct_links(read_table(spark, data_dir, "portal_pages"))


def portal_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored pages are reachable from the index pages, and at what depth."""
    return compute_crawl_depth(read_table(spark, data_dir, "portal_pages"))
