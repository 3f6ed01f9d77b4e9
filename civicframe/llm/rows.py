"""Helpers for building document keys and joining per-document results back to the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_count,
    spark_partition_id,
    struct,
    xxhash64,
)

from civicframe.operators.ordering import add_row_number
from civicframe.workspace import materialize

MAX_DOC_ID = 2**63 - 1
DOCUMENT_KEY = ["doc_id", "text_hash"]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since a task holds several copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8, which Python cannot decode, replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def document_key_columns() -> dict[str, Column]:
    """Return a composite document key that handles null or duplicate ids: the id (nulls last) and a text hash."""
    return {
        "doc_id": coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)),
        "text_hash": xxhash64(text_or_empty()),
    }


def select_with_document_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the document key and the given columns."""
    return docs.select(
        *[
            column.alias(name)
            for name, column in {**document_key_columns(), **columns}.items()
        ]
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def number_duplicates(
    df: DataFrame, condition: Column, group_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: a 1-based row number per ``group_col`` for rows matching ``condition``, and 0 otherwise.

    Order within a group is arbitrary. Matching rows are numbered in their existing partitions and materialized, so
    groups can be any size and the result is stable across retries.
    """
    packed = df.filter(condition).select(
        col(group_col).alias("group"), struct("*").alias("row")
    )
    position_cols = {
        "slice": spark_partition_id(),
        "counter": monotonically_increasing_id(),
    }
    with_positions = materialize(
        packed.sortWithinPartitions("group").withColumns(position_cols)
    )
    numbered = add_row_number(
        with_positions, ["group"], "slice", "counter", "number"
    ).select("row.*", "number")
    return (
        df.filter(~condition.eqNullSafe(True))
        .withColumn(output_col, lit(0))
        .union(numbered)
    )


def left_join_results(
    df: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``results``, which must have at most one row per key, onto ``df``.

    ``join_keys`` maps each key column of ``results`` to an expression over ``df``. Key comparison is null-safe, and
    unmatched rows get nulls.
    """
    # Compute keys before the join to avoid shuffling text that is only needed to derive them.
    left_aliases = {name: unique_column_name(df, f"_own_{name}") for name in join_keys}
    right_aliases = {
        name: unique_column_name(df, f"_found_{name}") for name in results.columns
    }
    keyed = df.withColumns(
        {left_aliases[name]: value for name, value in join_keys.items()}
    )
    join_condition = [
        col(left_aliases[name]).eqNullSafe(col(right_aliases[name]))
        for name in join_keys
    ]
    result_cols = {
        name: col(right_aliases[name])
        for name in right_aliases
        if name not in join_keys
    }
    joined = keyed.join(results.toDF(*right_aliases.values()), join_condition, "left")
    return joined.withColumns(result_cols).drop(
        *left_aliases.values(), *right_aliases.values()
    )
