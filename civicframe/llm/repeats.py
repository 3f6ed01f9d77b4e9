"""Exact substring deduplication across documents, using suffix arrays over shards of the corpus.

A *window* is a substring of ``min_bytes`` bytes. Identical windows must land in the same shard, and most text is
unique, so candidates are filtered first:

1. Fingerprint each window by its *anchor* (minimizer), the minimum hash of its half-length substrings. Only anchors
   are shuffled.
2. Give each anchor shared by two documents a partition key, ``home``, identifying the text block it first occurs in.
3. Extract consecutive windows with the same partition key as a *chunk*. Deduplicate the chunks and shard them by key.
4. Use each shard's suffix array and longest common prefix (LCP) lengths to find the first document for every window.

Hashes only determine where a window is compared, never whether it is a duplicate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from civicframe.functions.arrays import let
from civicframe.llm.arrays import (
    HASH_MULTIPLIERS,
    bytes_and_offsets,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    run_starts,
    hash_integers,
    sliding_uint64_view,
)
from civicframe.llm.induced_sort import MAX_DEPTH, PADDING, sorted_suffixes
from civicframe.llm.rows import (
    DOCUMENT_KEY,
    MAX_DOC_ID,
    left_join_results,
    select_with_document_key,
    document_key_columns,
    text_or_empty,
)
from civicframe.llm.spans import extract_gaps, merge_spans
from civicframe.llm.spill import BucketQueue, Scratch
from civicframe.operators.latest import first_per_key
from civicframe.sources.filesystem import Folder
from civicframe.workspace import (
    Materializer,
    materialize,
    new_folder_path,
    temporary_tables,
)

_HOME_BYTES = 512
_PIECE_WINDOWS = 2 * _HOME_BYTES
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_HASH_BATCH_BYTES = 2**16
_SAMPLE_BYTES = _N_SLOTS = 2**22
_COMMON_FLAG = np.uint64(2**63)
_PACKED_RUNS_SCHEMA = "bucket bigint, key array<bigint>, holder array<bigint>, start array<int>, n_windows array<int>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2 * 2**20,
    memory_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Adds ``removed``, the maximal removed spans as UTF-8 byte offsets (``start``, ``end``), and ``kept``, the remaining
    bytes, which may begin or end mid-character. Substrings are matched on the original input and never cross documents.

    Nothing is removed from null, empty or short texts. Duplicates within a text, or between rows with the same id, are
    ignored. Null ids sort last, so those rows can lose text but never cause removals from others. Any per-shard queue
    or array that exceeds ``memory_bytes`` spills to the shared directory.
    Empty input yields empty output. Added columns overwrite existing columns of the same name.
    """
    if not 8 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 8 and {MAX_DEPTH}.")
    spill_dir = Folder(
        docs.sparkSession, new_folder_path(docs.sparkSession, "spill")
    ).uri()
    scratch_factory = partial(Scratch, spill_dir, memory_bytes)
    with temporary_tables() as materialize_temp:
        texts = _distinct_texts(docs, materialize_temp)
        n_bytes = _total_bytes(texts)
        anchoring = _Anchoring.fitted(texts, n_bytes, min_bytes)
        runs = materialize_temp(
            _find_candidate_runs(
                texts, anchoring, n_bytes // _TEXT_BYTES_PER_BUCKET + 1, scratch_factory
            )
        )
        chunks = materialize_temp(_cut(texts, runs, min_bytes))
        unique_chunks = materialize_temp(
            chunks.groupBy("home", "data").agg(F.min("doc_id").alias("doc_id"))
        )
        n_shards = (
            _total_bytes(unique_chunks) // shard_bytes
            + docs.sparkSession.sparkContext.defaultParallelism
        )
        first_occurrences = materialize_temp(
            _find_first_occurrences(unique_chunks, n_shards, min_bytes, scratch_factory)
        )
        removed_spans = materialize(_find_spans_to_remove(chunks, first_occurrences))
    with_spans = left_join_results(
        docs, removed_spans, document_key_columns()
    ).withColumn("removed", coalesce("removed", array()))
    return with_spans.withColumn(
        "kept", _remove_spans(text_or_empty().cast("binary"), col("removed"))
    )


def _distinct_texts(docs: DataFrame, materialize_temp: Materializer) -> DataFrame:
    """Return the document key, ``data`` and a unique surrogate id (``holder``) for each distinct document."""
    texts = select_with_document_key(docs, data=text_or_empty().cast("binary"))
    if texts.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return texts.withColumn("holder", col("doc_id"))
    return materialize_temp(
        first_per_key(texts, DOCUMENT_KEY, DOCUMENT_KEY).withColumn(
            "holder", monotonically_increasing_id()
        )
    )


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("data"))).first()[0] or 0


@dataclass(frozen=True)
class _Anchoring:
    """Assigns anchors to windows while avoiding hot keys shared by a large part of the corpus.

    ``homes`` is a fixed-size hash table mapping substrings that are frequent in a sample to the sample block where
    they first occur. A frequent substring becomes an anchor only if the window has no alternative, and then maps
    directly to that block's partition key. Identical windows get identical anchors regardless of the table's contents,
    so the sample only reduces skew and never affects the result.
    """

    min_bytes: int
    homes: np.ndarray

    @classmethod
    def fitted(cls, texts: DataFrame, n_bytes: int, min_bytes: int) -> "_Anchoring":
        def index_common_substrings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sample = np.empty(0, np.uint8)
            for batch in batches:
                sample = np.append(
                    sample,
                    bytes_and_offsets(batch["data"])[0][: _SAMPLE_BYTES - len(sample)],
                )
            hashes, first_offsets, counts = np.unique(
                _substring_hashes(sample, min_bytes), True, return_counts=True
            )
            block_ids = np.zeros(_N_SLOTS, np.uint16)
            block_ids[hashes[counts >= 3] % _N_SLOTS] = (
                first_offsets[counts >= 3] // _HOME_BYTES + 1
            )
            yield pa.record_batch({"homes": [block_ids.tobytes()]})

        sampled = texts.select("data").sample(
            _SAMPLE_BYTES / max(n_bytes, _SAMPLE_BYTES), seed=0
        )
        row = (
            sampled.repartition(1)
            .mapInArrow(index_common_substrings, "homes binary")
            .first()
        )
        return cls(
            min_bytes,
            (
                np.frombuffer(row.homes, np.uint16)
                if row
                else np.zeros(_N_SLOTS, np.uint16)
            ),
        )

    def runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield anchor, text index, start and length arrays for runs of same-anchor windows in concatenated texts."""
        for batch_start in range(0, len(data) - self.min_bytes + 1, _HASH_BATCH_BYTES):
            anchors = self._anchors(
                data[batch_start : batch_start + _HASH_BATCH_BYTES + self.min_bytes - 1]
            )
            text_starts = offsets[
                slice(
                    *np.searchsorted(offsets, [batch_start, batch_start + len(anchors)])
                )
            ]
            starts = np.sort(np.append(run_starts(anchors) + batch_start, text_starts))
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            stops = np.minimum(
                np.append(starts[1:], batch_start + len(anchors)),
                offsets[text_idx + 1] - self.min_bytes + 1,
            )
            starts, stops, text_idx = (
                column[stops > starts] for column in (starts, stops, text_idx)
            )
            yield anchors[starts - batch_start], text_idx, *np.array(
                [starts - offsets[text_idx], stops - starts], np.int32
            )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        min_hashes = _substring_hashes(data, self.min_bytes)
        block_ids = self.homes.take(min_hashes.view(np.int64) & _N_SLOTS - 1)
        common_idx = np.flatnonzero(block_ids > 0)
        min_hashes[common_idx] = block_ids[common_idx] | _COMMON_FLAG
        n_windows = len(data) - self.min_bytes + 1
        width = 1
        while step := min(width, len(min_hashes) - n_windows):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes


def _substring_hashes(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute a 63-bit hash of each substring of about half the window length."""
    hashes = word_hashes = hash_integers(sliding_uint64_view(data))
    for offset in range(8, min_bytes // 16 * 8, 8):
        hashes = hashes[:-8] * HASH_MULTIPLIERS[0] + word_hashes[offset:]
    return hashes >> 1


class _Runs(NamedTuple):
    """Runs of consecutive windows, keyed by anchor or partition key. There is about one run per 12 bytes of text."""

    key: np.ndarray
    holder: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def unpacked(cls, bucket: pa.Table | pa.RecordBatch) -> "_Runs":
        key, *other_columns = (
            pc.list_flatten(bucket[name]).to_numpy() for name in cls._fields
        )
        return cls(key.view(np.uint64), *other_columns)

    def take(self, rows: np.ndarray) -> "_Runs":
        return self._make(column[rows] for column in self)

    def packed(self, bucket_keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
        """Pack runs into one row of arrays per bucket, which shuffles far less data than one row per run."""
        buckets = (hash_integers(bucket_keys) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bucket_starts = run_starts(buckets[order])
        lists = [
            _to_list_array(bucket_starts, column)
            for column in self._replace(key=self.key.view(np.int64)).take(order)
        ]
        return pa.record_batch(
            [buckets[order[bucket_starts]].astype(np.int64), *lists],
            ["bucket", *self._fields],
        )


class _Anchors(NamedTuple):
    """Distinct anchors, each with its min (``first``) and max (``last``) text id and min ``start`` in the first."""

    key: np.ndarray = np.empty(0, np.uint64)
    first: np.ndarray = np.empty(0, np.int64)
    last: np.ndarray = np.empty(0, np.int64)
    start: np.ndarray = np.empty(0, np.int32)

    def including(self, runs: _Runs) -> "_Anchors":
        columns = list(
            map(np.append, self, (runs.key, runs.holder, runs.holder, runs.start))
        )
        order = np.argsort(columns[0])
        keys, first_ids, last_ids, starts = (column[order] for column in columns)
        group_starts = run_starts(keys)
        min_ids = np.minimum.reduceat(first_ids, group_starts)
        in_first_text = first_ids == min_ids.repeat(
            np.diff(group_starts, append=len(keys))
        )
        min_starts = np.minimum.reduceat(
            np.where(in_first_text, starts, starts.max()), group_starts
        )
        return _Anchors(
            keys[group_starts],
            min_ids,
            np.maximum.reduceat(last_ids, group_starts),
            min_starts,
        )

    def with_homes(self) -> tuple[pa.Array, np.ndarray]:
        """Return the anchors that may occur in multiple documents, along with their partition keys."""
        is_common = self.key >= _COMMON_FLAG
        partition_keys = np.where(
            is_common,
            self.key,
            hash_integers(self.first) + self.start.astype(np.uint64) // _HOME_BYTES,
        )
        is_shared = is_common | (self.last > self.first)
        return pa.array(self.key[is_shared]), partition_keys[is_shared]


def _to_list_array(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _find_candidate_runs(
    texts: DataFrame,
    anchoring: _Anchoring,
    n_buckets: int,
    scratch_factory: Callable[[], Scratch],
) -> DataFrame:
    """Find, per ``holder``, the ``runs`` of windows that share a partition key and may occur in another document.

    A task holds only its bucket's distinct anchors in memory. Runs are buffered in a spillable queue, so frequent
    anchors do not exhaust memory.
    """

    def compute_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(
                pc.binary_length(batch["data"]).to_numpy(), _TEXT_BYTES_PER_BUCKET
            ):
                if run_batches := list(
                    anchoring.runs(*bytes_and_offsets(batch["data"][rows]))
                ):
                    anchors, text_idx, starts, n_windows = map(
                        np.concatenate, zip(*run_batches)
                    )
                    ids = batch["holder"][rows].to_numpy()[text_idx]
                    bucket_keys = np.where(
                        anchors < _COMMON_FLAG, anchors, ids.view(np.uint64)
                    )
                    yield _Runs(anchors, ids, starts, n_windows).packed(
                        bucket_keys, n_buckets
                    )

    def assign_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with scratch_factory() as scratch:
            pending, anchors = BucketQueue(scratch), _Anchors()
            for batch in batches:
                pending.push(0, batch)
                anchors = anchors.including(_Runs.unpacked(batch))
            shared_anchors, partition_keys = anchors.with_homes()
            for runs in map(_Runs.unpacked, pending.pop(0)):
                anchor_idx = (
                    pc.index_in(runs.key, shared_anchors).fill_null(-1).to_numpy()
                )
                candidates = runs.take(anchor_idx >= 0)._replace(
                    key=partition_keys[anchor_idx[anchor_idx >= 0]]
                )
                yield candidates.packed(candidates.holder, n_buckets)

    def merge_adjacent_runs(bucket: pa.Table) -> pa.Table:
        runs = _Runs.unpacked(bucket)
        partition_keys, ids, starts, n_windows = runs.take(
            np.lexsort((runs.start, runs.holder))
        )
        group_starts = run_starts(
            ids, partition_keys, starts - lengths_to_offsets(n_windows)[:-1]
        )
        fields = [
            partition_keys[group_starts].view(np.int64),
            starts[group_starts],
            np.add.reduceat(n_windows, group_starts, dtype=np.int32),
        ]
        doc_starts = run_starts(ids[group_starts])
        lists = _to_list_array(
            doc_starts,
            pa.StructArray.from_arrays(fields, ["home", "start", "n_windows"]),
        )
        return pa.table({"holder": ids[group_starts][doc_starts], "runs": lists})

    return (
        texts.select("holder", "data")
        .mapInArrow(compute_anchor_runs, _PACKED_RUNS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(assign_partition_keys, _PACKED_RUNS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            merge_adjacent_runs,
            "holder bigint, runs array<struct<home: bigint, start: int, n_windows: int>>",
        )
    )


def _cut(texts: DataFrame, runs: DataFrame, min_bytes: int) -> DataFrame:
    """Split each document's candidate runs into chunks with ``home``, ``start`` and ``data`` columns."""

    def split_run(text: Column, run: Column) -> Column:
        stop = run.start + run.n_windows

        def build_chunk(start: Column) -> Column:
            data = substring(
                text,
                start + 1,
                least(stop - start, lit(_PIECE_WINDOWS)) + min_bytes - 1,
            )
            return struct(
                run.home.alias("home"), start.alias("start"), data.alias("data")
            )

        return transform(
            sequence(run.start, stop - 1, lit(_PIECE_WINDOWS)), build_chunk
        )

    # Bind the binary column once, since every reference would copy the entire value.
    chunks_by_run = let(
        col("data"), lambda text: transform("runs", lambda run: split_run(text, run))
    )
    return texts.join(runs, "holder").select(
        *DOCUMENT_KEY, inline(flatten(chunks_by_run))
    )


def _find_first_occurrences(
    chunks: DataFrame,
    n_shards: int,
    min_bytes: int,
    scratch_factory: Callable[[], Scratch],
) -> DataFrame:
    """Return, per chunk (keyed by ``home`` and ``digest``), the spans of windows first seen in ``first_id``."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with scratch_factory() as scratch:
            input_queue, offset_queue, length = (
                BucketQueue(scratch),
                BucketQueue(scratch),
                0,
            )
            for batch in batches:
                input_queue.push(0, batch)
                length += pc.sum(pc.binary_length(batch["data"])).as_py()
            text, ids, length = (
                scratch.array(length + PADDING, np.uint8),
                scratch.array(length, np.int64),
                0,
            )
            ids[:] = MAX_DOC_ID
            for batch in input_queue.pop(0):
                data, offsets = bytes_and_offsets(batch["data"])
                starts, n_windows = offsets[:-1] + length, np.diff(offsets) - min_bytes
                text[length : length + len(data)], length = data, length + len(data)
                ids[concat_ranges(starts, n_windows)] = (
                    batch["doc_id"].to_numpy().repeat(n_windows)
                )
                columns = {
                    "home": batch["home"],
                    "digest": batch["digest"],
                    "start": starts,
                    "n_windows": n_windows,
                }
                offset_queue.push(0, pa.record_batch(columns))
            _propagate_min_ids(ids, text, min_bytes, scratch)
            for batch in offset_queue.pop(0):
                yield _spans_by_id(batch, ids, min_bytes)

    # Terminate each chunk with a sentinel byte that never occurs in UTF-8, to keep single-byte runs short.
    terminated_data = concat("data", lit(b"\xff")).alias("data")
    shard = pmod(xxhash64("home"), lit(n_shards)).alias("shard")
    shards = chunks.select(shard, "home", _digest(), terminated_data, "doc_id").groupBy(
        "shard"
    )
    return shards.applyInArrow(
        search_shard,
        "home bigint, digest binary, span_start int, span_end int, first_id bigint",
    )


def _digest() -> Column:
    return unhex(sha2("data", 224)).alias("digest")


def _propagate_min_ids(
    ids: np.ndarray, text: np.ndarray, min_bytes: int, scratch: Scratch
) -> None:
    """Set each id to the minimum among suffixes sharing its ``min_bytes`` prefix, which are adjacent when sorted."""
    group_by_position = scratch.array(len(ids), np.int64)
    min_ids = scratch.array(len(ids), np.int64)
    n_groups = 0
    min_ids[:] = MAX_DOC_ID
    for positions, lcp in sorted_suffixes(text, min_bytes, scratch):
        group_by_position[positions] = groups = (
            n_groups - 1 + np.cumsum(lcp < min_bytes)
        )
        np.minimum.at(min_ids, groups, ids[positions])
        n_groups = groups[-1] + 1
    for block in scratch.blocks(len(ids)):
        ids[block] = min_ids[group_by_position[block]]


def _spans_by_id(
    chunks: pa.RecordBatch, ids: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    n_windows = chunks["n_windows"].to_numpy()
    chunk_idx = np.arange(len(chunks)).repeat(n_windows)
    first_ids = ids[concat_ranges(chunks["start"].to_numpy(), n_windows)]
    group_starts = run_starts(chunk_idx, first_ids)
    starts = group_starts - lengths_to_offsets(n_windows)[chunk_idx[group_starts]]
    ends = starts + np.diff(group_starts, append=len(chunk_idx)) + min_bytes - 1
    spans = {
        "span_start": starts.astype(np.int32),
        "span_end": ends.astype(np.int32),
        "first_id": first_ids[group_starts],
    }
    return pa.record_batch(
        {
            name: chunks[name].take(chunk_idx[group_starts])
            for name in ("home", "digest")
        }
        | spans
    )


def _find_spans_to_remove(chunks: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return, per document, the union of the spans that also occur in an earlier document."""
    spans = (
        chunks.select(*DOCUMENT_KEY, "home", _digest(), "start")
        .join(first_occurrences, ["home", "digest"])
        .filter(col("first_id") < col("doc_id"))
        .select(
            *DOCUMENT_KEY,
            *[
                (col("start") + col(f"span_{bound}")).alias(bound)
                for bound in ("start", "end")
            ],
        )
    )
    return merge_spans(spans, "removed")


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_remaining(value: Column) -> Column:
        return extract_gaps(
            spans,
            octet_length(value),
            lambda start, length: substring(value, start, length),
        )

    # Casting between binary and string preserves every byte, even in a partial character.
    return array_join(let(data, extract_remaining).cast("array<string>"), "").cast(
        "binary"
    )
