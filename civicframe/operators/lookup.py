"""Dimension joins for fact tables whose join keys may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from civicframe.operators.columns import column, columns_except
from civicframe.operators.sizes import fits_broadcast, should_use_shuffle_hash_join
from civicframe.workspace import materialize


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    *join_keys: str,
    how: str = "left",
    null_safe: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Join on ``join_keys``, keeping the fact columns first and in order. Duplicate dimension keys fan out fact rows.

    Null keys match only if ``null_safe`` is set. Dimensions grow with the data, so they are broadcast only when under
    the session's broadcast threshold. Spark's size estimate ignores filters and aggregations, so a dimension that
    appears too large is first materialized and measured. If it is still too large, both sides are shuffled, which is
    also the only kind of join where Spark's skew handling splits hot keys in the fact table.

    By default the shuffle join is a sort-merge join. With ``hashed``, a shuffle hash join is used if the dimension's
    partitions fit in memory: each task holds only its dimension partition and streams the fact rows, however many
    share a key. Use it when the fact table is much larger than the dimension.
    """
    lookup = dimension.withColumnsRenamed({name: f"_key_{name}" for name in join_keys})
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        lookup = broadcast(lookup)
    elif hashed and should_use_shuffle_hash_join(lookup):
        lookup = lookup.hint("shuffle_hash")
    key_pairs = [(col(name), col(f"_key_{name}")) for name in join_keys]
    condition = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return facts.join(lookup, condition, how).select(
        *map(column, [*facts.columns, *columns_except(dimension, *join_keys)])
    )
