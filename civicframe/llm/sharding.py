"""Size-balanced sharding using range partitioning with sampled boundaries.

Rows are sorted by a key prefixed with a hash of the text, which randomizes corpus order and keeps identical texts
adjacent. Range boundaries are the quantiles of a size-weighted sample of keys. Each range is then measured, and
oversized ranges are resampled and split again. Each shard consists of many ranges, so shards are balanced and no
single task has to number the rows of an entire shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from civicframe.llm.rows import (
    left_join_results,
    document_key_columns,
    number_duplicates,
    unique_column_name,
    text_or_empty,
)
from civicframe.workspace import materialize, temporary_copy, temporary_tables

# A key consists of a 38-bit text hash and a 24-bit salt that distinguishes duplicates.
_TEXT_KEYS, _COPY_KEYS = 2**38, 2**24
_MAX_RANGES = 2**20
_RANGES_PER_SHARD = 128
_SAMPLES_PER_RANGE = 32
_MAX_PARTS = 1024
_WHOLE_GROUPS_PER_SHARD = 16


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, range_bytes: int = 64 * 2**20
) -> DataFrame:
    """Add ``size`` (UTF-8 text length plus 1), ``shard`` (0-based) and ``slot`` (0-based position in the shard).

    Shards have nearly equal total size. Identical texts share a shard unless together they exceed 1/16 of one. In that
    case balance takes priority, even for rows with duplicate or null ids. Null text is treated as empty.
    Rows are never split, so very few or very large rows can leave shards skewed or empty. The result depends on the
    rows and ``seed``, not on input partitioning, except that rows with the same id and text may swap positions.
    Empty input yields empty output. Added columns overwrite existing columns of the same name.
    """
    if n_shards < 1:
        raise ValueError("There must be a shard at least.")
    key_col = unique_column_name(docs, "_key")
    range_col = unique_column_name(docs, "_range")
    keyed = docs.withColumns(
        {"size": octet_length(text_or_empty()).cast("bigint") + 1, key_col: _key(seed)}
    )
    with temporary_tables() as materialize_temp:
        key_stats = materialize_temp(_aggregate_by_key(keyed, key_col))
        total_size = key_stats.agg(F.sum("size")).first()[0] or 1
        target_size = max(
            min(total_size / (n_shards * _RANGES_PER_SHARD), range_bytes),
            total_size / _MAX_RANGES,
        )
        is_oversized = (
            col("size") > target_size * _RANGES_PER_SHARD / _WHOLE_GROUPS_PER_SHARD
        )
        if not (
            hot_keys := key_stats.filter((col("n_rows") > 1) & is_oversized)
        ).isEmpty():
            keyed = _salt_hot_keys(keyed, key_col, hot_keys)
            key_stats = materialize_temp(_aggregate_by_key(keyed, key_col))
        boundaries = _find_range_boundaries(key_stats, target_size, seed)
        layout = materialize(
            _assign_ranges_to_shards(
                _compute_range_stats(_assign_ranges(key_stats, boundaries)),
                total_size,
                n_shards,
            )
        )
    # Safe to broadcast: the target size bounds the range count to a small multiple of _MAX_RANGES.
    sharded = left_join_results(
        _assign_ranges(keyed, boundaries, key_col, range_col),
        broadcast(layout),
        {"range": col(range_col)},
    )
    range_window = Window.partitionBy(range_col).orderBy(
        key_col, *document_key_columns().values()
    )
    return sharded.withColumn(
        "slot", col("slot") + row_number().over(range_window) - 1
    ).drop(key_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new directory. Reading files in name order yields rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _key(seed: int) -> Column:
    text_hash = xxhash64(lit(seed), text_or_empty())
    id_hash = xxhash64(lit(seed), "doc_id")
    return pmod(text_hash, lit(_TEXT_KEYS)) * _COPY_KEYS + pmod(
        id_hash, lit(_COPY_KEYS)
    )


def _aggregate_by_key(keyed: DataFrame, key_col: str) -> DataFrame:
    return (
        keyed.groupBy(key_col)
        .agg(F.sum("size"), count("*"))
        .toDF("key", "size", "n_rows")
    )


def _salt_hot_keys(keyed: DataFrame, key_col: str, hot_keys: DataFrame) -> DataFrame:
    """Assign consecutive salts to each hot key's rows, keeping the text hash. There are fewer hot keys than ranges."""
    is_hot_col = unique_column_name(keyed, "_crowded")
    salt_col = unique_column_name(keyed, "_number")
    hot_key_flags = broadcast(
        materialize(hot_keys.select("key", lit(True).alias(is_hot_col)))
    )
    numbered = number_duplicates(
        left_join_results(keyed, hot_key_flags, {"key": col(key_col)}),
        col(is_hot_col),
        key_col,
        salt_col,
    )
    return numbered.withColumn(
        key_col, _unsalted_key(key_col) + (col(key_col) + col(salt_col)) % _COPY_KEYS
    ).drop(is_hot_col, salt_col)


def _unsalted_key(key_col: str) -> Column:
    return col(key_col) - col(key_col) % _COPY_KEYS


def _assign_ranges(
    df: DataFrame, boundaries: set[int], key_col: str = "key", output_col: str = "range"
) -> DataFrame:
    sorted_boundaries = np.array(sorted(boundaries), np.int64)

    @arrow_udf("bigint")
    def lookup_range(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(sorted_boundaries, keys, "right"))

    return df.withColumn(output_col, lookup_range(key_col))


def _compute_range_stats(key_stats: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(f"range_{name}") for name in ("size", "n_rows")]
    return key_stats.groupBy("range").agg(
        *sums, F.min("key").alias("low"), F.max("key").alias("high")
    )


def _find_range_boundaries(
    key_stats: DataFrame, target_size: float, seed: int
) -> set[int]:
    """Find a bounded number of boundaries such that only single-key ranges exceed twice the target size."""
    boundaries = set()
    while True:
        with_ranges = _assign_ranges(key_stats, boundaries)
        oversized = _compute_range_stats(with_ranges).filter(
            (col("range_size") > 2 * target_size) & (col("low") < col("high"))
        )
        with temporary_copy(oversized) as ranges:
            if ranges.isEmpty():
                return boundaries
            boundaries |= {
                row[0]
                for row in _quantile_boundaries(
                    with_ranges.join(ranges, "range"), target_size, seed
                ).collect()
            }


def _quantile_boundaries(
    key_stats: DataFrame, target_size: float, seed: int
) -> DataFrame:
    """Return boundaries that split every range at least once, into subranges of about the target size."""
    subrange_size = greatest(lit(target_size), col("range_size") / _MAX_PARTS)
    sample_interval = subrange_size / _SAMPLES_PER_RANGE
    uniform_draw = pmod(xxhash64(lit(seed), "key"), lit(_TEXT_KEYS)) / _TEXT_KEYS
    is_last = col("key") == col("high")
    sample = key_stats.filter(
        (uniform_draw * sample_interval < col("size")) | is_last
    ).withColumn("weight", greatest("size", sample_interval))
    cumulative = sample.withColumn(
        "reached", F.sum("weight").over(Window.partitionBy("range").orderBy("key"))
    )
    crosses_quantile = floor(col("reached") / subrange_size) > floor(
        (col("reached") - col("weight")) / subrange_size
    )
    # Place boundaries around a group of identical texts; split the group only once it is alone in its range.
    group_bounds = array(_unsalted_key("key"), _unsalted_key("key") + _COPY_KEYS)
    boundaries = when(
        _unsalted_key("low") == _unsalted_key("high"), array("key")
    ).otherwise(group_bounds)
    return cumulative.filter(crosses_quantile | is_last).select(explode(boundaries))


def _assign_ranges_to_shards(
    ranges: DataFrame, total_size: int, n_shards: int
) -> DataFrame:
    """Assign each range a ``shard`` by its midpoint, and a starting ``slot``. All ranges fit in a single task."""
    group_window = Window.partitionBy(_unsalted_key("low"))
    with_end_offsets = ranges.withColumn(
        "end", F.sum("range_size").over(Window.orderBy("range"))
    )
    group_size = F.sum("range_size").over(group_window)
    group_end = F.max("end").over(group_window)
    should_colocate = group_size <= total_size / (n_shards * _WHOLE_GROUPS_PER_SHARD)
    midpoint = when(should_colocate, group_end - group_size / 2).otherwise(
        col("end") - col("range_size") / 2
    )
    sharded = with_end_offsets.withColumn(
        "shard", floor(midpoint * n_shards / total_size).cast("int")
    )
    start_slot = F.sum("range_n_rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("range_n_rows")
    return sharded.select("range", "shard", start_slot.alias("slot"))
