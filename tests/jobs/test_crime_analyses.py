from datetime import date

import pytest

from civicframe.cli import discover_entry_points
from civicframe.plans.crime.estimates import (
    crime_forecast,
    crime_gap_estimates,
    estimate_missing_counts,
)
from civicframe.plans.crime.profiles import (
    approx_commune_peers,
    commune_clusters,
    build_offence_profiles,
)
from civicframe.plans.crime.series import (
    crime_level_shifts,
    crime_series_gaps,
    crime_trends,
)
from civicframe.sources.tables import SCHEMAS
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.samples import timestamp_at_minute


def make_series(code, values, offence="Hurtos", day=1):
    """Build monthly history rows starting in January 2020, skipping months whose value is None."""
    months = (
        date(2020 + index // 12, index % 12 + 1, day) for index in range(len(values))
    )
    return [
        (code, month, offence, float(value))
        for month, value in zip(months, values)
        if value is not None
    ]


EDGE_CASE_HISTORY = [
    *make_series(1, [0.1] * 36),
    *make_series(2, [0] * 36, offence=""),
    *make_series(3, [1, 2] * 12 + [None] * 12 + [90] * 12, day=15),
    *make_series(3, [1, "nan", -1, "inf"] * 3, day=28),
    *make_series(4, [1] * 11 + [50] + [1] * 12),
    *make_series(5, [1] * 11 + [50] + [None, 1] * 9),
    (1, None, "Hurtos", 5.0),
    (6, date(2020, 1, 1), "Hurtos", None),
]


@pytest.mark.parametrize(
    "name",
    "crime_month_pivot crime_region_rollup crime_yearly_change crime_seasonality crime_rate_ranking histogram_slider "
    "crime_rolling_year crime_spikes crime_series_gaps crime_level_shifts crime_trends".split(),
)
def test_edge_case_series_match_reference_sql(spark, tables, name):
    data_dir = tables.put(
        crime_history=EDGE_CASE_HISTORY,
        communes=[
            (1, "b", 1, "r"),
            (1, "a", 2, "r"),
            (2, None, 2, "r"),
            (3, "c", None, None),
        ],
        indicator_values=[
            (
                9001,
                code,
                None,
                2020,
                0.0 if code == 1 else 1000.0,
                timestamp_at_minute(0),
            )
            for code in range(1, 6)
        ],
    )
    assert_rows_equal(
        discover_entry_points()[name](spark, data_dir), tables.stated(name)
    )


def test_gaps_are_detected_over_global_date_range(spark, tables):
    data_dir = tables.put(
        crime_history=make_series(1, [0] * 7)
        + make_series(2, [None, 1, None, None, 1, -1, None])
    )
    gaps = [(1, 1, 1, "leading"), (3, 4, 2, "inner"), (6, 7, 2, "trailing")]
    expected = [
        (2, "Hurtos", date(2020, first, 1), date(2020, last, 1), n, kind)
        for first, last, n, kind in gaps
    ]
    assert_rows_equal(crime_series_gaps(spark, data_dir), expected)


def test_level_shifts_detect_step_change_and_use_earliest_split_for_constant_series(
    spark, tables
):
    data_dir = tables.put(
        crime_history=make_series(1, [2] * 14 + [5] * 10)
        + make_series(2, [3] * 24)
        + make_series(3, [1, 9] * 11)
    )
    expected = [
        (1, "Hurtos", date(2021, 3, 1), 2.0, 5.0, 1.0),
        (2, "Hurtos", date(2020, 7, 1), 3.0, 3.0, 0.0),
    ]
    assert_rows_equal(crime_level_shifts(spark, data_dir), expected)


def test_trend_uses_calendar_months_since_first_observation(spark, tables):
    data_dir = tables.put(
        crime_history=make_series(1, [None, 5, None, *range(9, 31, 2)])
    )
    assert_rows_equal(crime_trends(spark, data_dir), [(1, "Hurtos", 12, 5.0, 2.0, 1.0)])


def test_gap_estimates_use_level_and_month_factors_and_handle_zero_totals(
    spark, tables
):
    proportional_rows = make_series(1, [10, 20, 30]) + make_series(2, [1, 2, None])
    zero_rows = make_series(1, [0, None], "Riña") + make_series(2, [None, 0], "Riña")
    expected = [
        (2, "Hurtos", date(2020, 3, 1), 3.0),
        (1, "Riña", date(2020, 2, 1), 0.0),
        (2, "Riña", date(2020, 1, 1), 0.0),
    ]
    assert_rows_equal(
        crime_gap_estimates(
            spark, tables.put(crime_history=proportional_rows + zero_rows)
        ),
        expected,
    )


def test_estimate_uses_level_computed_before_final_factor_update(spark):
    history = spark.createDataFrame(
        make_series(1, [10, 30]) + make_series(2, [4, None]), SCHEMAS["crime_history"]
    )
    assert_rows_equal(
        estimate_missing_counts(history, n_iterations=1),
        [(2, "Hurtos", date(2020, 2, 1), 4 * 30 / 20)],
    )


def test_forecast_is_robust_to_single_outlier(spark, tables):
    forecasts = crime_forecast(
        spark, tables.put(crime_history=make_series(1, [100] * 20 + [1e9] + [100] * 3))
    )
    assert all(90 < row.forecast < 140 for row in forecasts.collect())


def test_forecast_has_no_leakage_from_holdout_year(spark, tables):
    def run_forecast(future_values):
        history = (
            make_series(1, [1, 9, None] * 8 + future_values)
            + make_series(2, [0] * 24 + future_values)
            + make_series(3, [None] * 13 + [4] * 11 + future_values)
        )
        return crime_forecast(spark, tables.put(crime_history=history)).drop("actual")

    baseline = collect_rows(run_forecast([]))
    assert len(baseline) == 24 and all(row[-1] >= 0 for row in baseline)
    assert_rows_equal(run_forecast([500] * 15), baseline)


@pytest.mark.parametrize("n_distinct", [1, 3, 4])
def test_few_distinct_profiles_form_separate_clusters(spark, tables, n_distinct):
    counts = [1] * 200 + list(range(2, n_distinct + 1))
    history = [
        row
        for code, count in enumerate(counts)
        for row in make_series(code, [count]) + make_series(code, [1], "Riña")
    ]
    expected = [(code, count + 1.0, count, 0.0) for code, count in enumerate(counts)]
    assert_rows_equal(
        commune_clusters(
            spark, tables.put(crime_history=history + make_series(999, [0]))
        ),
        expected,
    )


def test_label_unique_to_commune_adds_one_sparse_entry_and_affects_distances(
    spark, tables
):
    history = [
        row
        for code in range(3)
        for row in make_series(code, [3])
        + make_series(code, [1], offence=f"Hurto {code}")
    ]
    profiles = build_offence_profiles(
        spark.createDataFrame(history, SCHEMAS["crime_history"])
    )
    assert_rows_equal(
        profiles, [(code, 4.0, [code, 3], [0.25, 0.75]) for code in range(3)]
    )
    peers = approx_commune_peers(spark, tables.put(crime_history=history))
    assert_rows_equal(peers.select("distance"), [(0.125**0.5,)] * 6)
    clusters = commune_clusters(
        spark,
        tables.put(crime_history=history + make_series(9, [1], offence="Riña")),
        k=2,
    )
    assert_rows_equal(
        clusters,
        [(code, 4.0, 1, (1 / 24) ** 0.5) for code in range(3)] + [(9, 1.0, 2, 0.0)],
    )
