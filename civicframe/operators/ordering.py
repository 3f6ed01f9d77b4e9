"""Row numbers, running sums, ranks and medians within groups of any size.

A window function processes a whole group in one task. These operators instead range-partition the rows evenly by
group and sort key, and work within each partition. Offsets from preceding partitions come from a summary table with
one row per group and partition, so no task sees more than one summary row per shuffle partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.window import WindowSpec

from civicframe.operators.lookup import join_dimension
from civicframe.workspace import materialize


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``. ``order_by`` should leave no ties."""
    position_cols = {
        "_slice": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    partitioned = materialize(df.orderBy(*keys, *order_by).withColumns(position_cols))
    return add_row_number(partitioned, keys, "_slice", "_id", output_col).drop(
        "_slice", "_id"
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    seq_col: str,
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 across ordered partitions. ``seq_col`` must be consecutive within a partition."""
    partition_stats = df.groupBy(*keys, partition_col).agg(
        count("*").alias("_size"), F.min(seq_col).alias("_first")
    )
    offset = (
        _sum_before("_size", Window.partitionBy(*keys).orderBy(partition_col))
        - col("_first")
        + 1
    )
    offsets = partition_stats.select(*keys, partition_col, offset.alias("_shift"))
    with_offsets = join_dimension(df, offsets, *keys, partition_col, null_safe=True)
    return with_offsets.withColumn(output_col, col(seq_col) + col("_shift")).drop(
        "_shift"
    )


def add_row_number_across_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add running totals and the overall sum of ``value_col`` (``group_sum``) within each group.

    ``n_before`` counts the preceding rows and ``sum_before`` sums their values. ``order_by`` should leave no ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    stats = partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("_size"), F.sum(value_col).alias(value_col)
    )
    group_window = Window.partitionBy(*keys)
    offsets = stats.select(
        *keys,
        "_slice",
        _sum_before("_size", group_window.orderBy("_slice")).alias("n_before"),
        _sum_before(value_col, group_window.orderBy("_slice")).alias("sum_before"),
        F.sum(value_col).over(group_window).alias("group_sum"),
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    cumulative = {
        "n_before": col("n_before") + row_number().over(partition_window) - 1,
        "sum_before": col("sum_before") + _sum_before(value_col, partition_window),
    }
    return (
        join_dimension(partitioned, offsets, *keys, "_slice", null_safe=True)
        .withColumns(cumulative)
        .drop("_slice")
    )


def count_preceding(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Count the rows equal to (``n_equal``) and sorted before (``n_ahead``) each distinct value in a group.

    Any kind of rank can be derived from these counts. Values are pre-aggregated, so frequent ones do not cause skew.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n_equal"))
    totals = add_row_number_across_slices(
        counts, keys, [desc(value_col) if descending else asc(value_col)], "n_equal"
    )
    return totals.select(
        *keys, value_col, "n_equal", col("sum_before").alias("n_ahead")
    )


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from a frequency table, averaging the middle two values for an even count."""
    totals = add_row_number_across_slices(counts, keys, [value_col], count_col)
    midpoint = col("group_sum") / 2
    median_rows = totals.filter(
        midpoint.between(col("sum_before"), col("sum_before") + col(count_col))
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias("median"))


def _sum_before(value_col: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
