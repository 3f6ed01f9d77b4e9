"""Represent raw CSV files as rows of a table, and decode their text.

A file table has ``file_name``, either the ``content`` or the ``location`` and ``n_bytes`` of each file, and any other
columns, which are passed through. A file with a ``location`` is read in splits, with parallelism scaled to its size.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from civicframe.functions import delimited
from civicframe.operators.bounded import warn_with_values
from civicframe.operators.columns import columns_except
from civicframe.operators.lookup import join_dimension
from civicframe.sources.byte_ranges import list_files, read_ranges
from civicframe.sources.large_files import compute_file_splits
from civicframe.workspace import materialize

logger = logging.getLogger(__name__)

SPLIT_BYTES = 8 * 2**20
# Spark limits a single value to 2 GB, and decoding can double the size of the text.
MAX_RECORD_BYTES = 2**29


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return a file table with ``modified_at`` and ``n_bytes`` for a file, or a folder's files regardless of name.

    This only lists the files, so those that are later filtered out are never opened.
    """
    return materialize(list_files(spark, path))


def get_metadata_columns(files_df: DataFrame) -> list[str]:
    """Return the names of the file metadata columns: all except ``content`` and ``location``."""
    return columns_except(files_df, "content", "location")


def mark_as_empty(files_df: DataFrame, condition: Column) -> DataFrame:
    """Null out the content or location of files matching ``condition``, so they stay in the table but are not read."""
    source_cols = columns_except(files_df, *get_metadata_columns(files_df))
    return files_df.withColumns(
        {name: when(~condition, col(name)) for name in source_cols}
    )


def open_files(
    files_df: DataFrame,
    piece_bytes: int = SPLIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read each file's ``encoding``, ``header`` (trimmed column names, or null for an empty file) and ``text``.

    A large file with a ``location`` yields one row per split, each with the text of complete records and
    ``n_earlier``, the number of preceding records. The records do not depend on the split size. A record too large for
    Spark, as when a quote early in a huge file is never closed, is logged as a warning instead of failing the job.
    """
    if "location" in files_df.columns:
        splits_df = _read_splits(files_df, piece_bytes, max_record_bytes)
    else:
        splits_df = _as_single_splits(files_df).withColumn("offset", lit(0))
    text = delimited.decode_text(col("content"), col("encoding"), col("offset") == 0)
    decoded_df = splits_df.withColumn(
        "encoding", coalesce("encoding", delimited.detect_encoding(col("content")))
    )
    decoded_df = decoded_df.withColumn(
        "text",
        when(col("is_cut"), delimited.drop_incomplete_record(text)).otherwise(text),
    )
    header = coalesce("header", delimited.parse_header(col("text"))).alias("header")
    result_df = decoded_df.select(
        *get_metadata_columns(files_df), "encoding", header, "text", "n_earlier"
    )
    return result_df.withMetadata("text", {"in_pieces": "location" in files_df.columns})


def is_split(decoded_df: DataFrame) -> bool:
    """Return whether the output of :func:`open_files` is already distributed in evenly sized splits."""
    return decoded_df.schema["text"].metadata.get("in_pieces", False)


def _as_single_splits(files_df: DataFrame) -> DataFrame:
    null_cols = {
        "encoding": lit(None).cast("string"),
        "header": lit(None).cast("array<string>"),
    }
    return files_df.withColumns(
        {**null_cols, "n_earlier": lit(0).cast("bigint"), "is_cut": lit(False)}
    )


def _read_splits(
    files_df: DataFrame, piece_bytes: int, max_record_bytes: int
) -> DataFrame:
    is_large = col("location").isNotNull() & (col("n_bytes") > piece_bytes)
    total_bytes, has_large_files = files_df.agg(
        F.sum("n_bytes"), bool_or(is_large)
    ).first()
    n_tasks = (total_bytes or 0) // (
        4 * SPLIT_BYTES
    ) + files_df.sparkSession.sparkContext.defaultParallelism
    splits_df = _as_single_splits(files_df.filter(~is_large)).withColumns(
        {"start": lit(0), "end": col("n_bytes")}
    )
    if has_large_files:
        large_file_splits_df = compute_file_splits(
            files_df.filter(is_large), piece_bytes, n_tasks
        )
        splits_df = splits_df.unionByName(
            _with_headers(
                _enforce_record_size_limit(large_file_splits_df, max_record_bytes),
                n_tasks,
            )
        )
    return read_ranges(splits_df.repartition(n_tasks), col("start"), col("end"))


def _enforce_record_size_limit(
    splits_df: DataFrame, max_record_bytes: int
) -> DataFrame:
    is_truncated = col("end") - col("chunk_end") > max_record_bytes
    end = when(is_truncated, col("chunk_end")).otherwise(col("end"))
    capped_df = materialize(
        splits_df.withColumns({"is_cut": is_truncated, "end": end}).drop("chunk_end")
    )
    warn_with_values(
        capped_df.filter("is_cut").select("file_name"),
        logger,
        "A record is too long to be read, check the quotes",
    )
    return capped_df


def _with_headers(splits_df: DataFrame, n_tasks: int) -> DataFrame:
    first_splits_df = read_ranges(
        splits_df.filter(col("n_earlier") == 0).repartition(n_tasks),
        col("start"),
        col("end"),
    )
    text = delimited.decode_text(col("content"), col("encoding"), col("offset") == 0)
    headers_df = first_splits_df.groupBy("location").agg(
        F.max(delimited.parse_header(text)).alias("header")
    )
    return join_dimension(splits_df, materialize(headers_df), "location")
