"""Queries that run each operator on a full table in a data directory and return a per-row report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from civicframe.llm.decontamination import find_contamination
from civicframe.llm.embeddings import link_embeddings
from civicframe.llm.html_text import extract_text
from civicframe.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from civicframe.llm.lines import remove_common_blocks
from civicframe.llm.mixing import cyclic_weights, plan_mix
from civicframe.llm.repeats import remove_duplicate_substrings
from civicframe.llm.rows import configure_arrow_batch_size, text_or_empty, word_count
from civicframe.llm.secret_scan import ENTROPY, SECRET_PATTERNS, find_secrets
from civicframe.llm.sharding import assign_shards
from civicframe.llm.spans import total_length
from civicframe.llm.toxicity import ToxicityModel, fit_toxicity
from civicframe.operators.columns import require_columns
from civicframe.workspace import materialize

TABLES = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "html"),
    "embeddings": ("vec_id", "embedding", "label"),
}
N_SHARDS = 8
SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, failing fast if a required column is missing."""
    configure_arrow_batch_size(spark)
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLES[name], f"Table {name}"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to evaluate the toxicity model."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the span of the closest match."""
    with_matches = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    closest = array_min(
        transform("matches", lambda match: struct(match.distance, match.alias("match")))
    ).match
    return with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        closest.item_id.alias("item_id"),
        closest.distance.alias("edit_distance"),
        closest.start.alias("match_start"),
        closest.end.alias("match_end"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ bytes of an earlier one, with a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_length(col("removed")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across eight size-balanced shards, with a checksum of its text."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks found in an earlier document, returning the remaining text and removal counts."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", length(text_or_empty()).alias("n_chars")
    )
    n_chars_removed = (
        (col("n_chars") - length(text_or_empty()))
        .cast("bigint")
        .alias("n_chars_removed")
    )
    return remove_common_blocks(docs).select(
        "doc_id", "n_lines_removed", n_chars_removed, "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2, 1 and a three-epoch cap."""
    sizes = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mix_plan = plan_mix(sizes, SOURCE_WEIGHTS, size=col("size"))
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of the known-pattern findings, and all finding spans."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda s: s.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in SECRET_PATTERNS],
        sha2(format_spans(F.filter("secrets", lambda s: s.kind != ENTROPY)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(ENTROPY),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=3, percent=90),
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving block, list and table layout."""
    pages = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", length("text").cast("bigint").alias("n_chars"), "text"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors linked by cosine similarity >= 0.98 and flag which to keep in each cluster."""
    linked = link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")
