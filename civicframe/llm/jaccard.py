"""Near-duplicate clustering by an exact Jaccard similarity join on word shingles, using prefix filtering.

Shingles are ordered by frequency class and then by hash. Two sets that meet the threshold must overlap in a prefix of
that order: in one rare shingle, or in two or three shingles of a frequent class that fall into the same hash bucket
(after Wang et al., 2016). Each set is indexed under those *signatures*. Combinations of frequent shingles are far
rarer than the individual shingles, so boilerplate produces few false candidates.

To avoid generating all pairs per signature, each set is first compared with one representative of the signature, which
connects a cluster of duplicates with one comparison per member. Only cross-component pairs remain to check after that.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
)

from civicframe.llm.arrays import HASH_MULTIPLIERS, run_starts
from civicframe.llm.rows import (
    DOCUMENT_KEY,
    MAX_DOC_ID,
    left_join_results,
    select_with_document_key,
    document_key_columns,
    unique_column_name,
    text_or_empty,
)
from civicframe.operators.graph import connected_components
from civicframe.workspace import Materializer, materialize, temporary_tables

_N_COUNTERS = 2**22
_N_COUNTER_BLOCKS = 256
_PROFILE_SCHEMA = "digest binary, size bigint, parity binary, signature array<bigint>, reach array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle uses all its
    words as a single shingle. A text without words has no shingles and matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the similarity must be from 1 to 100 percent."
            )

    def links(self, one: bytes, other: bytes) -> bool:
        """Check whether two texts meet the threshold, comparing the exact shingles rather than their hashes."""
        left = self._shingles(one)
        right = self._shingles(other)
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles of a UTF-8 text."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * HASH_MULTIPLIERS[0] + word_hashes[offset:]
        hashes.sort()
        return hashes[run_starts(hashes)]

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return -(-self.percent * size // 100)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component of matches.

    A row without words (including null or empty text) gets its own id. Rows that share an id are each matched on their
    own text. Rows with a null id are matched normally, and ``component_id`` is null if the component has no id.
    Empty input produces empty output. Added columns overwrite existing columns of the same name.
    """
    component_id = nullif(col("first.doc_id"), lit(MAX_DOC_ID)).alias("component_id")
    clusters = _cluster_documents(docs, similarity).select(
        *DOCUMENT_KEY, col("size").alias("n_shingles"), component_id
    )
    return left_join_results(docs, clusters, document_key_columns())


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster, choosing the smallest id and then text hash.

    Exact duplicate rows are reduced to one. Rows without words belong to no cluster, so they are kept.
    """
    canonical = _cluster_documents(docs, similarity).filter(
        col("first") == struct(*DOCUMENT_KEY)
    )
    keys = {
        unique_column_name(docs, f"_{name}"): value
        for name, value in document_key_columns().items()
    }
    row_num_col = unique_column_name(docs, "_copy")
    numbered = docs.withColumns(keys).withColumn(
        row_num_col, row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    )
    deduplicated = numbered.filter(col(row_num_col) == 1).join(
        canonical.select(*DOCUMENT_KEY).toDF(*keys), list(keys), "left_semi"
    )
    return deduplicated.drop(*keys, row_num_col)


def compute_signatures(
    hashes: np.ndarray, classes: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and each one's *reach*: the maximum size of a match that shares no earlier signature.

    Shingles of class k are indexed in k-combinations. The prefix is extended until a set that shares none of its
    signatures is missing too many shingles to match. Such a set can still share k - 1 shingles per hash bucket.
    """
    size = len(hashes)
    min_overlap = similarity.least_overlap(len(hashes))
    max_missing = size - min_overlap
    signatures = hashes[classes == 1][: max_missing + 1].view(np.int64)
    n_missing = np.arange(len(signatures))
    if size and len(signatures) <= max_missing:
        # Larger sets use more buckets to limit combinations. A pair joins on the bucket count of its smaller set.
        min_tier, max_tier = (
            ((overlap - 1) // 3).bit_length()
            for overlap in (similarity.least_overlap(min_overlap), min_overlap)
        )
        combination_entries = [
            entry
            for tier in range(min_tier, max_tier + 1)
            for entry in _combination_signatures(
                hashes, classes, 2**tier // 2, len(signatures), max_missing
            )
        ]
        signatures, n_missing = np.concatenate(
            [
                [signatures, n_missing],
                np.array(combination_entries, np.int64).reshape(-1, 2).T,
            ],
            axis=1,
        )
    return (
        signatures,
        (size - n_missing) * (100 + similarity.percent) // similarity.percent - size,
    )


def _combination_signatures(
    hashes: np.ndarray,
    classes: np.ndarray,
    n_buckets: int,
    n_missing: int,
    max_missing: int,
) -> Iterator[tuple[int, int]]:
    """Yield each frequent-shingle signature, with the number of shingles a set misses if it shares no earlier one."""
    for frequency_class in (2, 3):
        k = frequency_class if n_buckets else 1
        for _, members in groupby(
            hashes[classes == frequency_class].tolist(),
            lambda token: token * n_buckets >> 64,
        ):
            bucket = list(members)
            for last in range(k - 1, len(bucket)):
                if n_missing > max_missing:
                    return
                for preceding in combinations(bucket[:last], k - 1):
                    yield hash((n_buckets, *preceding, bucket[last])), n_missing
                n_missing += 1


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct document's shingle set ``size`` and the smallest document key in its cluster, ``first``."""
    texts = select_with_document_key(docs, data=text_or_empty().cast("binary"))
    classes = docs.sparkSession.sparkContext.broadcast(
        _frequency_classes(texts, similarity)
    )
    with temporary_tables() as keep:
        profiles = keep(
            _build_profiles(texts, classes, similarity).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        # Deduplicate identical sets into one node, using the id of the copy that has the signatures.
        identical_sets = profiles.filter(col("size") > 0).groupBy("digest", "parity")
        sets = keep(
            identical_sets.agg(
                F.min("node").alias("node"), F.min(struct(*DOCUMENT_KEY)).alias("first")
            )
        )
        entries = _build_pruned_index(profiles.join(sets, "node", "left_semi"), keep)

        initial_pairs = keep(_best_candidate_pairs(entries, keep))
        edges = _verified(initial_pairs, sets, texts, similarity, keep)
        components = connected_components(edges)
        cross_pairs = _cross_component_pairs(
            keep(_with_component(entries, components)), keep
        )
        remaining_pairs = keep(
            cross_pairs.join(initial_pairs, initial_pairs.columns, "left_anti")
        )
        if not (
            new_edges := _verified(remaining_pairs, sets, texts, similarity, keep)
        ).isEmpty():
            components = connected_components(edges.union(new_edges))

        members = keep(_with_component(sets.drop("parity"), components))
        canonical = keep(
            members.groupBy("component").agg(F.min("first").alias("first"))
        )
        canonical_by_set = members.select("digest", "component").join(
            canonical, "component"
        )
        documents = (
            profiles.select(*DOCUMENT_KEY, "digest", "size")
            .distinct()
            .join(canonical_by_set, "digest", "left")
        )
        return materialize(
            documents.select(
                *DOCUMENT_KEY,
                "size",
                coalesce("first", struct(*DOCUMENT_KEY)).alias("first"),
            )
        )


def _frequency_classes(texts: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Hash all shingles into a fixed number of counters and return each counter's class, 1 (rare) to 3 (frequent)."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_COUNTERS, np.uint32)
        for batch in batches:
            for text in batch["data"]:
                counts[_counter_indices(similarity.hashes(text.as_py()))] += 1
        blocks = [block.tobytes() for block in np.split(counts, _N_COUNTER_BLOCKS)]
        yield pa.record_batch({"block": np.arange(_N_COUNTER_BLOCKS), "counts": blocks})

    def classify_counters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            np.frombuffer(part.as_py(), np.uint32)
            for batch in batches
            for part in batch["counts"]
        )
        counts = sum(partial_counts, np.int64(0))
        # Rare shingles fill all counters about evenly; a frequent one exceeds that baseline by several deviations.
        p16, median = np.percentile(counts, [16, 50])
        excess = (counts - median) / max(4 * (median - p16), 8)
        classes = np.digitize(excess, [1, 16]).astype(np.uint8) + 1
        yield pa.record_batch(
            {"block": [key[0].as_py()], "classes": [classes.tobytes()]}
        )

    partition_counts = texts.select("data").mapInArrow(
        count_shingles, "block bigint, counts binary"
    )
    blocks = sorted(
        partition_counts.groupBy("block")
        .applyInArrow(classify_counters, "block bigint, classes binary")
        .collect()
    )
    return np.frombuffer(b"".join(block.classes for block in blocks), np.uint8)


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) >> 8 & _N_COUNTERS - 1


def _build_profiles(
    texts: DataFrame, classes: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Summarize each document's shingle set as a ``digest``, ``size`` and ``parity`` bitmap.

    Only the first copy of a set in each batch gets signatures.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows, seen = [], set()
            for text in batch["data"]:
                hashes = similarity.hashes(text.as_py())
                digest = xxhash.xxh3_128_digest(hashes)
                to_index = hashes[:0] if digest in seen else hashes
                seen.add(digest)
                entries = compute_signatures(
                    to_index, classes.value[_counter_indices(to_index)], similarity
                )
                rows.append(
                    (
                        digest,
                        len(hashes),
                        _parity_bitmap(hashes),
                        *[column.copy() for column in entries],
                    )
                )
            names = [*DOCUMENT_KEY, "digest", "size", "parity", "signature", "reach"]
            yield pa.record_batch(
                [*batch.select(DOCUMENT_KEY).columns, *map(pa.array, zip(*rows))], names
            )

    return texts.mapInArrow(
        profile_batches, f"doc_id bigint, text_hash bigint, {_PROFILE_SCHEMA}"
    )


def _parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit, so Hamming distance lower-bounds the symmetric difference."""
    n_bits = max(2 ** len(hashes).bit_length(), 512)
    return np.packbits(
        np.bincount(hashes.view(np.int64) >> 30 & n_bits - 1, minlength=n_bits) & 1
    ).tobytes()


def _hamming_distance(one: bytes, other: bytes) -> int:
    width, diff_bits = min(len(one), len(other)), 0
    for bitmap in (one, other):
        for start in range(0, len(bitmap), width):
            diff_bits ^= int.from_bytes(bitmap[start : start + width])
    return diff_bits.bit_count()


def _build_pruned_index(profiles: DataFrame, keep: Materializer) -> DataFrame:
    """Build the inverted index, dropping signatures that cannot produce a match."""
    entries = profiles.select("node", "size", inline(arrays_zip("signature", "reach")))
    can_match = (count("*") > 1) & bool_or(_is_within_own_reach())
    shared_signatures = keep(
        entries.groupBy("signature")
        .agg(can_match.alias("promising"))
        .filter("promising")
    )
    return keep(entries.join(shared_signatures, "signature", "left_semi"))


def _is_within_own_reach() -> Column:
    """Check whether an entry can be the smaller set of a pair, which requires a reach of at least its own size."""
    return col("reach") >= col("size")


def _join_with_size_filter(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Join on ``key`` where each size is within the other side's reach, prefixing non-key right columns ``other_``."""
    right = right.toDF(
        *[name if name in key else f"other_{name}" for name in right.columns]
    )
    size_filter = (col("size") <= col("other_reach")) & (
        col("other_size") <= col("reach")
    )
    return left.join(right, list(key)).filter(size_filter)


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    endpoints = least("node", "other_node").alias("source"), greatest(
        "node", "other_node"
    ).alias("target")
    non_self_pairs = joined.filter(col("node") != col("other_node"))
    return non_self_pairs.select(
        *endpoints, (col("size") + col("other_size")).alias("total_size")
    ).distinct()


def _best_candidate_pairs(entries: DataFrame, keep: Materializer) -> DataFrame:
    """Pair each set with the representative of each of its signatures: the set with the largest ``reach - size``."""
    sort_key = struct(
        (col("size") - col("reach")).alias("place"), "node", "size", "reach"
    )
    best = (
        entries.filter(_is_within_own_reach())
        .groupBy("signature")
        .agg(F.min(sort_key).alias("best"))
    )
    return _distinct_pairs(
        _join_with_size_filter(
            entries, keep(best.select("signature", "best.*")), "signature"
        )
    )


def _cross_component_pairs(entries: DataFrame, keep: Materializer) -> DataFrame:
    """Return all candidate pairs from different components.

    Joining against per-component bounds first avoids generating pairs within a component.
    """
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    component_bounds = keep(entries.groupBy("signature", "component").agg(*bounds))
    candidates = _join_with_size_filter(
        entries.filter(_is_within_own_reach()), component_bounds, "signature"
    )
    cross_component = candidates.filter(
        col("component") != col("other_component")
    ).drop("other_size", "other_reach")
    members = entries.withColumnRenamed("component", "other_component")
    joined = _join_with_size_filter(
        cross_component, members, "signature", "other_component"
    )
    return _distinct_pairs(
        joined.filter(struct("size", "node") < struct("other_size", "other_node"))
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _verified(
    pairs: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return the pairs that meet the threshold. A bitmap filter prunes nearly all others, so few texts are fetched."""

    @arrow_udf("bigint")
    def bitmap_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_hamming_distance, left.to_pylist(), right.to_pylist()), pa.int64()
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["source_value"], batch["target_value"])
            is_match = pa.array(
                (
                    similarity.links(left.as_py(), right.as_py())
                    for left, right in text_pairs
                ),
                pa.bool_(),
            )
            yield batch.select(["source", "target"]).filter(is_match)

    min_difference = bitmap_distance("source_value", "target_value")
    can_match = min_difference * (100 + similarity.percent) <= col("total_size") * (
        100 - similarity.percent
    )
    candidates = keep(
        _join_both_endpoints(pairs, sets.select("node", "parity"))
        .filter(can_match)
        .select("source", "target")
    )
    if candidates.isEmpty():
        return candidates
    candidate_sets = sets.join(
        candidates.select(explode(array("source", "target")).alias("node")).distinct(),
        "node",
    )
    candidate_texts = texts.join(
        keep(candidate_sets.select("node", "first.*")), DOCUMENT_KEY
    )
    is_first_row = (
        row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)) == 1
    )
    node_texts = keep(
        candidate_texts.withColumn("once", is_first_row)
        .filter("once")
        .select("node", "data")
    )
    return keep(
        _join_both_endpoints(candidates, node_texts).mapInArrow(
            verify_pairs, "source bigint, target bigint"
        )
    )


def _join_both_endpoints(pairs: DataFrame, values: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        pairs = pairs.join(values.toDF(endpoint, f"{endpoint}_value"), endpoint)
    return pairs
