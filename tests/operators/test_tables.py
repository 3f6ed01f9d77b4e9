"""Tests for column validation, dimension joins, deduplication, categorical levels, batching and bounded collection."""

import logging
from datetime import datetime

import pytest
from pyspark.sql.functions import asc_nulls_last, col, when

from civicframe.operators.bounded import collect_bounded, warn_with_values
from civicframe.operators.columns import MissingColumnsError, rename_columns
from civicframe.operators.latest import first_per_key, latest_per_key
from civicframe.operators.levels import string_levels
from civicframe.operators.loads import split_into_batches
from civicframe.operators.lookup import join_dimension
from tests.support.compare import assert_rows_equal, get_final_plan, collect_rows


def test_columns_are_renamed_by_name_or_position(spark):
    df = spark.createDataFrame([], "a int, b int, c int")
    assert rename_columns(df, {1: "first", "c": "año"}).columns == ["first", "b", "año"]


@pytest.mark.parametrize("absent", ["z", 0, 2])
def test_renaming_missing_column_raises(spark, absent):
    with pytest.raises(MissingColumnsError, match=str(absent)):
        rename_columns(spark.range(1), {absent: "new"})


def test_join_dimension_preserves_column_order_and_fans_out_on_duplicate_keys(spark):
    facts = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", None)], "fact string, key int"
    )
    dimension = spark.createDataFrame(
        [(1, "x"), (1, "y"), (None, "z")], "key int, name string"
    )
    matched = [("a", 1, "x"), ("a", 1, "y")]
    assert_rows_equal(
        join_dimension(facts, dimension, "key"),
        [*matched, ("b", 2, None), ("c", None, None)],
    )
    assert_rows_equal(join_dimension(facts, dimension, "key", how="inner"), matched)
    assert_rows_equal(
        join_dimension(facts, dimension, "key", how="inner", null_safe=True),
        [*matched, ("c", None, "z")],
    )


@pytest.mark.parametrize("n_source_rows", [10, 10_000_000])
def test_small_dimension_is_broadcast_regardless_of_source_size(spark, n_source_rows):
    dimension = spark.range(n_source_rows).groupBy((col("id") % 10).alias("id")).count()
    plan = get_final_plan(join_dimension(spark.range(1000), dimension, "id"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning(id#" not in plan


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts = spark.range(20_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    )
    dimension = spark.range(1000).groupBy(col("id").alias("key")).count()
    assert "skew=true" in get_final_plan(join_dimension(facts, dimension, "key"))


def test_deduplication_keeps_one_whole_row_per_key(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, None), (1, None, "b"), (2, None, None)],
        "key int, at int, text string",
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["at"]), [(1, 2, None), (2, None, None)]
    )
    assert_rows_equal(
        first_per_key(df, ["key"], [asc_nulls_last("at")]),
        [(1, 1, "a"), (2, None, None)],
    )


def test_levels_are_sorted_by_code_point_and_cover_only_string_columns(spark):
    labels = [
        "b",
        "b",
        "B",
        "",
        "NA",
        "é",
        "\N{DECIDUOUS TREE}",
        "\N{FULLWIDTH TILDE}",
        None,
    ]
    df = spark.createDataFrame(
        [(label, None, 1) for label in labels],
        "`a.b` string, unused string, number int",
    )
    sorted_labels = sorted(set(labels) - {None})
    assert_rows_equal(
        string_levels(df),
        [
            ("a.b", label, level_no, labels.count(label))
            for level_no, label in enumerate(sorted_labels, 1)
        ],
    )
    assert_rows_equal(string_levels(df.select("number")), [])


@pytest.mark.parametrize("n_loads", [1, 3])
def test_batches_contain_each_row_once_in_arrival_order(spark, n_loads):
    timestamps = [(None,), *((datetime(2024, 1, day),) for day in range(1, 10))]
    batches = split_into_batches(
        spark.createDataFrame(timestamps, "at timestamp_ntz"), "at", n_loads
    )
    assert len(batches) == n_loads and all(batch.count() >= 3 for batch in batches)
    assert [row for batch in batches for row in collect_rows(batch)] == timestamps


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")


def test_warn_with_values_reports_all_values_and_skips_empty_input(spark, caplog):
    for n in (0, 2, 25):
        warn_with_values(spark.range(n), logging.getLogger("test"), "Odd ids")
    short_message, truncated_message = caplog.messages
    preview, output_path = truncated_message.split(" and more, all listed in ")
    assert (short_message, preview) == (
        "Odd ids: 0, 1",
        f"Odd ids: {', '.join(map(str, range(20)))}",
    )
    assert_rows_equal(spark.read.parquet(output_path), [(n,) for n in range(25)])
