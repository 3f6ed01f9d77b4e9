"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from civicframe.functions.arrays import int_array
from civicframe.functions.numbers import finite
from civicframe.operators.columns import column, column_name
from civicframe.operators.lookup import join_dimension
from civicframe.workspace import materialize

DEFAULT_BINS = 30
# Values within this fraction of the bin width above an edge are treated as lying on the edge.
_EDGE_TOLERANCE = 1e-7


def histogram(
    df: DataFrame,
    value_col: str | int,
    bins: Sequence[int] = (DEFAULT_BINS,),
    scale_by: Sequence[str] = (),
    count_by: Sequence[str] = (),
) -> DataFrame:
    """Count the finite values in equal-width bins between their minimum and maximum, for each bin count in ``bins``.

    ``value_col`` is a column name or position. Each ``scale_by`` group has its own bin edges, shared by the
    ``count_by`` groups within it. Bins are right-closed, the first also includes the minimum, empty bins have a count
    of 0, and a constant column produces a single bin.
    The result has the group columns, then ``n_bins``, ``bin``, ``lower``, ``upper`` and ``n``.
    """
    if not bins or min(bins) < 1:
        raise ValueError(f"Bin counts must be 1 or more, not {list(bins)}.")
    group_cols = [*scale_by, *count_by]
    n_bins = explode(int_array(bins)).alias("n_bins")

    measure = column(column_name(df, value_col)).cast("double")
    values = df.select(*group_cols, finite(measure).alias("x")).dropna(subset="x")
    counts = materialize(values.groupBy(*group_cols, "x").agg(count("*").alias("n")))
    ranges = (
        counts.groupBy(*scale_by)
        .agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        .select("*", n_bins)
    )

    histogram_keys = [*group_cols, "n_bins", "lo", "hi"]
    binned = (
        join_dimension(
            counts.select("*", n_bins), ranges, *scale_by, "n_bins", null_safe=True
        )
        .groupBy(*histogram_keys, _bin_number(col("x")).alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*histogram_keys)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("n_by_bin"))
    )
    last_bin = when(col("lo") == col("hi"), 1).otherwise(col("n_bins"))
    return binned.withColumn("bin", explode(sequence(lit(1), last_bin))).select(
        *group_cols,
        "n_bins",
        "bin",
        _bin_edge(col("bin") - 1).alias("lower"),
        when(col("bin") == last_bin, col("hi"))
        .otherwise(_bin_edge(col("bin")))
        .alias("upper"),
        coalesce(try_element_at("n_by_bin", "bin"), lit(0)).alias("n"),
    )


def _bin_width() -> Column:
    return (col("hi") - col("lo")) / col("n_bins")


def _bin_edge(index: Column) -> Column:
    return col("lo") + index * _bin_width()


def _bin_number(x: Column) -> Column:
    """Return the 1-based bin of ``x``: the number of lower edges it exceeds, with a minimum of 1.

    Division locates the nearest edge; comparing directly against it keeps the bin consistent with the output edges.
    """
    nearest_edge = rint(try_divide(x - col("lo"), _bin_width())).try_cast("int")
    exceeds_edge = x - _bin_edge(nearest_edge) > _EDGE_TOLERANCE * _bin_width()
    return least(
        greatest(nearest_edge + exceeds_edge.cast("int"), lit(1)), col("n_bins")
    )
