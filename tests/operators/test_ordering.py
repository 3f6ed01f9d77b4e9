import random
from collections import Counter
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql.functions import desc

from civicframe.operators.ordering import (
    count_preceding,
    exact_median,
    number_rows,
    add_row_number_across_slices,
)
from tests.support.compare import assert_rows_equal, group_rows_by

SCHEMA = "kind string, id int, value double"


@pytest.fixture(autouse=True)
def many_slices(configure):
    """Disable AQE partition coalescing so that groups in these small tables span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    kinds = ["hot"] * 300 + [None] * 101 + ["pair"] * 2 + ["single"]
    records = [
        (kind, i, float(rng.choice([0, rng.randrange(50)])))
        for i, kind in enumerate(kinds)
    ]
    return rng.sample(records, len(records))


def test_rows_are_numbered_within_groups(spark, rows):
    sorted_groups = group_rows_by(sorted(rows, key=lambda row: (-row[2], row[1])), 0)
    expected = [
        (*row, row_number)
        for group in sorted_groups.values()
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows_equal(
        number_rows(
            spark.createDataFrame(rows, SCHEMA),
            ["kind"],
            [desc("value"), "id"],
            "place",
        ),
        expected,
    )


def test_rows_are_numbered_globally_without_group_keys(spark, rows):
    assert_rows_equal(
        number_rows(spark.createDataFrame(rows, SCHEMA), [], ["id"], "place"),
        [(*row, row[1] + 1) for row in rows],
    )


def test_running_sum(spark, rows):
    expected = []
    for group in group_rows_by(sorted(rows, key=lambda row: row[1]), 0).values():
        prefix_sums = list(accumulate((row[2] for row in group), initial=0.0))
        expected += [
            (*row, index, prefix_sums[index], prefix_sums[-1])
            for index, row in enumerate(group)
        ]
    assert_rows_equal(
        add_row_number_across_slices(
            spark.createDataFrame(rows, SCHEMA), ["kind"], ["id"], "value"
        ),
        expected,
    )


def test_count_preceding(spark, rows):
    counts = Counter((kind, value) for kind, _, value in rows)
    expected = [
        (*key, n, sum(row[0] == key[0] and row[2] > key[1] for row in rows))
        for key, n in counts.items()
    ]
    assert_rows_equal(
        count_preceding(
            spark.createDataFrame(rows, SCHEMA), ["kind"], "value", descending=True
        ),
        expected,
    )


def test_exact_median_of_odd_and_even_counts(spark, rows):
    counts = spark.createDataFrame(rows, SCHEMA).groupBy("kind", "value").count()
    expected = [
        (kind, median(row[2] for row in group))
        for kind, group in group_rows_by(rows, 0).items()
    ]
    assert_rows_equal(exact_median(counts, ["kind"], "value", "count"), expected)
