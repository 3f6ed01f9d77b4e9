import zlib

import pyarrow.parquet as pq
import pytest

from civicframe.llm.queries import balanced_shards
from civicframe.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


def get_shard_sizes(assignments):
    """Assert that each shard's slots are contiguous from zero and return the total size per shard."""
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    return assignments.groupby("shard")["size"].sum()


def test_shards_are_balanced_with_skewed_text(spark):
    texts = [
        prose(0, 40) if i % 3 == 0 else prose(i // 4, 1 + i // 4 % 90)
        for i in range(9000)
    ]
    df = documents(spark, texts)
    result = assign_shards(df, 8).toPandas()
    sizes = get_shard_sizes(result)
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.05 * sizes.min()
    shards_per_text = result.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == [prose(0, 40)]
    assert_rows_equal(
        assign_shards(df.repartition(5), 8), result.itertuples(index=False)
    )


def test_shards_are_balanced_with_many_duplicate_rows(spark):
    rows = [
        (None, prose(0, 40)) if i % 3 == 0 else (i, prose(i, 40)) for i in range(3000)
    ]
    df = with_conflicting_columns(documents(spark, rows), "number", "group", "_number")
    result = assign_shards(df, 8)
    assignments = result.select("doc_id", "size", "shard", "slot").toPandas()
    sizes = get_shard_sizes(assignments)
    assert (
        len(assignments) == len(rows)
        and list(sizes.index) == list(range(8))
        and sizes.max() < 1.05 * sizes.min()
    )
    assert_columns_preserved(result, "SIZE")
    assert_rows_equal(assign_shards(df.repartition(5), 8), collect_rows(result))


def test_edge_case_rows_are_each_assigned_a_slot(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, None),
        (None, "ñ"),
        (3, "same"),
        (3, "same"),
        (3, "other"),
        (4, "x" * 10**6),
    ]
    result = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "slot", "_range"), 3
    )
    assert_rows_equal(
        result.select("doc_id", "size"),
        [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows],
    )
    assert set(
        get_shard_sizes(result.select("shard", "slot", "size").toPandas()).index
    ) <= {0, 1, 2}
    assert_columns_preserved(result, "SIZE")


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [prose(seed, 9) for seed in range(200)]), 2),
        str(tmp_path / "out"),
    )
    shard_dirs = sorted(tmp_path.glob("out/shard=*"))
    slots = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert [list(range(len(shard_slots))) for shard_slots in slots] == slots and (
        len(slots),
        sum(map(len, slots)),
    ) == (2, 200)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(assign_shards(documents(spark, []), 8)) == []


def test_full_dataset_shards_are_balanced(spark, data):
    result = balanced_shards(spark, data.path)
    encoded_docs = [
        (row["doc_id"], (row["text"] or "").encode()) for row in data.rows("documents")
    ]
    assert_rows_equal(
        result.drop("shard", "slot"),
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
            for doc_id, text in encoded_docs
        ],
    )
    sizes = get_shard_sizes(result.toPandas())
    assert list(sizes) == pytest.approx(
        [sizes.sum() / 8] * 8, abs=max(len(text) for _, text in encoded_docs)
    )
