"""An exact edit-distance join that uses blocking to avoid a cross join.

Each text is assigned blocking keys such that any two texts within the distance share at least one, and only texts
that share a key are compared:

* A text is split into ``max_distance + 1`` segments, so at least one is unaffected by the edits. The other side
  probes for it at every position the edits could have shifted it to (Li, Deng, Wang and Feng, 2011).
* When many texts share a segment, such as a common prefix, it is removed from them. The remainders of two matching
  texts are still within the distance, so they are used to refine the keys in the same way until no hot keys remain.
* Texts too short to split are keyed by their variants with up to ``max_distance`` characters deleted. Texts that
  share such a key differ by only a few characters.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from civicframe.workspace import Materializer, materialize, temporary_tables

_MIN_SEGMENT_LENGTH = 4
# Split any blocking key that would generate more than this many candidate pairs per text.
_PAIRS_PER_TEXT = 4


def find_fuzzy_matches(
    left: DataFrame, right: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find all pairs of non-identical texts within Levenshtein distance ``max_distance``, measured in code points.

    Both inputs have one string column. The result has one row per pair, with ``left``, ``right`` and ``distance``.
    """
    with temporary_tables() as checkpoint:
        candidates = candidate_pairs(left, right, max_distance, checkpoint)
        scored = candidates.withColumn(
            "distance", levenshtein("left", "right", max_distance)
        )
        return materialize(scored.filter(col("distance") > 0).distinct())


def candidate_pairs(
    left: DataFrame, right: DataFrame, max_distance: int, checkpoint: Materializer
) -> DataFrame:
    """Generate the ``left``/``right`` pairs that :func:`find_fuzzy_matches` compares, once per shared blocking key."""
    sides = [
        side.toDF("text").withColumn("is_left", lit(i == 0))
        for i, side in enumerate([left, right])
    ]
    texts = (
        sides[0]
        .union(sides[1])
        .dropna()
        .withColumns({"key": lit(0).cast("bigint"), "rest": col("text")})
    )
    n_left = count_if("is_left")
    n_right = count_if(~col("is_left"))
    is_hot_key = (n_left * n_right > _PAIRS_PER_TEXT * (n_left + n_right)).alias(
        "is_crowded"
    )
    finalized_keys = []
    while True:
        keys = checkpoint(_blocking_keys(texts.distinct(), max_distance))
        hot_keys = checkpoint(
            keys.filter(col("rest").isNotNull())
            .groupBy("key")
            .agg(is_hot_key)
            .filter("is_crowded")
        )
        if hot_keys.isEmpty():
            break
        finalized_keys.append(keys.join(hot_keys, "key", "left_anti"))
        texts = keys.join(hot_keys, "key", "left_semi")
    keys = reduce(DataFrame.unionByName, finalized_keys, keys)
    probes = keys.filter("is_left").select("key", col("text").alias("left"))
    index = keys.filter(~col("is_left")).select("key", col("text").alias("right"))
    return (
        probes.join(index, "key")
        .filter(col("left") != col("right"))
        .select("left", "right")
    )


def _blocking_keys(texts: DataFrame, max_distance: int) -> DataFrame:
    """Refine each ``key`` using the remaining text in ``rest``. Left-side keys allow for matches of other lengths."""
    length_threshold = _MIN_SEGMENT_LENGTH * (max_distance + 1)
    with_length = texts.withColumns(
        {"length": length("rest"), "slack": col("is_left").cast("int") * max_distance}
    )
    short_text_keys = _deletion_keys(
        with_length.filter(col("length") <= length_threshold + col("slack")),
        max_distance,
    )
    long_text_keys = _segment_keys(
        with_length.filter(col("length") > length_threshold - col("slack")),
        max_distance,
    )
    return short_text_keys.unionByName(long_text_keys, allowMissingColumns=True)


def _deletion_keys(texts: DataFrame, n_deletions: int) -> DataFrame:
    variants = texts.withColumn("position", lit(1))
    for _ in range(n_deletions):
        # Deletions are applied left to right. The position past the end is a no-op.
        position = explode(sequence("position", length("rest") + 1))
        shortened = overlay("rest", lit(""), "position", 1)
        variants = variants.withColumn("position", position).withColumn(
            "rest", shortened
        )
    return variants.select("text", "is_left", xxhash64("key", "rest").alias("key"))


def _segment_keys(texts: DataFrame, max_distance: int) -> DataFrame:
    segment = col("segment")
    shift = col("shift")
    length_diff = col("surplus")
    target_length = col("length") - length_diff
    start, end = (
        floor(target_length * (segment + step) / (max_distance + 1)).cast("int") + shift
        for step in (0, 1)
    )
    key = xxhash64(
        "key", target_length, segment, substr("rest", start + 1, end - start)
    )
    remainder = overlay("rest", lit(""), start + 1, end - start)
    offsets = explode(sequence(-col("slack"), "slack"))
    return (
        texts.withColumn("surplus", offsets)
        .withColumn("shift", offsets)
        .withColumn("segment", explode(sequence(lit(0), lit(max_distance))))
        # Safe to prune: at least one unedited segment has no more edits than segments on each side of it.
        .filter(
            (F.abs(shift) <= segment)
            & (F.abs(length_diff - shift) <= max_distance - segment)
        )
        .select("text", "is_left", key.alias("key"), remainder.alias("rest"))
    )
