"""Tests for histograms and least-squares regression."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from civicframe.operators.histogram import histogram
from civicframe.operators.regression import least_squares
from tests.support.columns import fast_hypothesis_settings
from tests.support.compare import assert_rows_equal


def make_numbers_df(spark, values):
    return spark.createDataFrame(
        [(value if value is None else float(value),) for value in values], "x double"
    )


@pytest.mark.parametrize(
    ("values", "n_bins", "bins"),
    [
        (
            [0, 10, 10.5, 20, 30, 40],
            4,
            [(0, 10, 2), (10, 20, 2), (20, 30, 1), (30, 40, 1)],
        ),
        (
            [0, 40, None, "nan", "inf"],
            4,
            [(0, 10, 1), (10, 20, 0), (20, 30, 0), (30, 40, 1)],
        ),
        ([0, 10.0000001, 10.001, 20], 2, [(0, 10, 2), (10, 20, 2)]),
        ([-5, -5], 30, [(-5, -5, 2)]),
        ([None], 30, []),
    ],
)
def test_bins_are_right_closed(spark, values, n_bins, bins):
    expected = [
        (n_bins, bin_no, *bounds_and_count)
        for bin_no, bounds_and_count in enumerate(bins, 1)
    ]
    assert_rows_equal(
        histogram(make_numbers_df(spark, values), "x", [n_bins]), expected
    )


def test_groups_with_same_scale_key_share_bin_edges(spark):
    df = spark.createDataFrame(
        [("a", 1, 0.0), ("a", 2, 4.0), (None, 1, 7.0)],
        "variable string, year int, x double",
    )
    expected = [
        ("a", 1, 1, 0, 2, 1),
        ("a", 1, 2, 2, 4, 0),
        ("a", 2, 1, 0, 2, 0),
        ("a", 2, 2, 2, 4, 1),
        (None, 1, 1, 7, 7, 1),
    ]
    assert_rows_equal(
        histogram(df, 3, [2], ["variable"], ["year"]).drop("n_bins"), expected
    )


def test_histogram_rejects_zero_bins(spark):
    with pytest.raises(ValueError, match="1 or more"):
        histogram(make_numbers_df(spark, [1]), "x", [0])


@fast_hypothesis_settings
@given(
    st.lists(
        st.integers(-300, 300).map(lambda tenths: tenths / 10),
        min_size=50,
        max_size=50,
        unique=True,
    )
)
def test_values_are_binned_by_highest_edge_exceeded(spark, values):
    lo, hi = min(values), max(values)
    expected = []
    for n_bins in range(1, 51):
        width = (hi - lo) / n_bins
        bins = [
            max(
                1, sum(x - (lo + edge * width) > 1e-7 * width for edge in range(n_bins))
            )
            for x in values
        ]
        expected += [
            (n_bins, bin_no, bins.count(bin_no)) for bin_no in range(1, n_bins + 1)
        ]
    assert_rows_equal(
        histogram(make_numbers_df(spark, values), "x", range(1, 51)).select(
            "n_bins", "bin", "n"
        ),
        expected,
    )


def make_observations_df(spark, rows):
    return spark.createDataFrame(
        np.array(rows, float).reshape(-1, 3).tolist(), "a double, b double, y double"
    )


def test_least_squares_recovers_exact_coefficients(spark):
    rows = [(a, b, 1 + 2 * a - 3 * b) for a, b in [(0, 0), (1, 0), (1, 1), (5, 2)]]
    expected = [("intercept", 1.0, 4, 1.0), ("a", 2.0, 4, 1.0), ("b", -3.0, 4, 1.0)]
    assert_rows_equal(
        least_squares(make_observations_df(spark, rows), "y", ["a", "b"]), expected
    )


def test_r2_is_null_for_constant_target(spark):
    fit = least_squares(
        make_observations_df(spark, [(0, 0, 0.1), (1, 0, 0.1), (1, 1, 0.1)]),
        "y",
        ["a", "b"],
    )
    assert_rows_equal(
        fit, [("intercept", 0.1, 3, None), ("a", 0.0, 3, None), ("b", 0.0, 3, None)]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, 1, 2), (1, 0, 3)],
        [(a, 0.1 * a + 0.7, a * a) for a in range(9)],
        [(a, 0.3, a * a) for a in range(9)],
    ],
    ids=["no rows", "too few rows", "collinear terms", "constant term"],
)
def test_least_squares_returns_no_rows_when_rank_deficient(spark, rows):
    assert_rows_equal(
        least_squares(make_observations_df(spark, rows), "y", ["a", "b"]), []
    )
