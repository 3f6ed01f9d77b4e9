"""Validate approximate aggregations against exact results, and models against reference or held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest

from civicframe.plans.combined.panel import recycling_drivers
from civicframe.plans.crime.estimates import crime_forecast, crime_gap_estimates
from civicframe.plans.crime.profiles import approx_commune_peers, commune_clusters
from civicframe.plans.waste.models import tonnage_imputation, treatment_classifier
from civicframe.plans.waste.sketches import (
    approx_distinct_establishments,
    approx_frequent_establishments,
    approx_tonnage_quantiles,
)
from tests.support.compare import assert_rows_equal, group_rows_by, collect_rows

TRAINING_CUTOFF = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def declarations(data):
    return data.stated("typed_declarations")


@pytest.fixture(scope="module")
def latest(declarations):
    return {
        row["record_id"]: row
        for row in sorted(declarations, key=lambda row: row["received_at"])
    }


@pytest.fixture(scope="module")
def monthly(data):
    return data.stated("monthly_series")


@pytest.fixture(scope="module")
def offence_totals(monthly):
    totals = pd.DataFrame(monthly).pivot_table(
        "delito_n", "cut_comuna", "delito", "sum", fill_value=0
    )
    return totals[totals.sum(axis=1) > 0]


@pytest.fixture(scope="module")
def profiles(offence_totals):
    return offence_totals.div(offence_totals.sum(axis=1), axis=0)


def test_quantiles_are_within_rank_error_bounds(spark, data, declarations):
    rows_by_waste_type = group_rows_by(
        [row for row in declarations if row["toneladas"] is not None], "residuo"
    )
    estimates = group_rows_by(
        collect_rows(approx_tonnage_quantiles(spark, data.path).orderBy("pct")), 0
    )
    assert estimates.keys() == rows_by_waste_type.keys()
    for waste_type, rows in estimates.items():
        values = sorted(row["toneladas"] for row in rows_by_waste_type[waste_type])
        assert [(pct, n) for _, pct, n, _ in rows] == [
            (pct, len(values)) for pct in (1, 10, 25, 50, 75, 90, 99)
        ]
        assert rows == sorted(rows, key=lambda row: row[3])
        for _, pct, n, estimate in rows:
            rank_lo = bisect_left(values, estimate)
            rank_hi = bisect_right(values, estimate)
            tolerance = 0.001 * n + 1
            assert (
                rank_lo < rank_hi
                and rank_lo - tolerance <= n * pct / 100 <= rank_hi + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data, declarations):
    region_by_commune = {
        row["cut_comuna"]: row["cut_region"] for row in data.stated("commune_directory")
    }
    groups = defaultdict(list)
    for row in declarations:
        region = region_by_commune.get(row["cut_comuna"])
        if None not in (region, row["anio"], row["id_establecimiento"]):
            for key in product((region, None), (row["anio"], None)):
                groups[key].append(row["id_establecimiento"])
    estimates_df = approx_distinct_establishments(spark, data.path)
    assert_rows_equal(
        estimates_df.drop("n_establishments"),
        [(*key, len(ids)) for key, ids in groups.items()],
    )
    for region, year, _, estimate in collect_rows(estimates_df):
        assert estimate == pytest.approx(
            len(set(groups[region, year])), rel=0.05, abs=2
        )


def test_frequent_establishments_match_exact_counts(spark, data, declarations):
    counts = Counter(
        row["id_establecimiento"]
        for row in declarations
        if row["id_establecimiento"] is not None
    )
    total = counts.total()
    expected = [
        (establishment, n, total)
        for establishment, n in counts.items()
        if 500 * n >= total
    ]
    assert_rows_equal(approx_frequent_establishments(spark, data.path), expected)


def test_approx_peers_have_high_nearest_neighbour_recall(spark, data, profiles):
    peers_by_commune = group_rows_by(
        sorted(collect_rows(approx_commune_peers(spark, data.path))), 0
    )
    n_peers = min(5, len(profiles) - 1)
    assert peers_by_commune.keys() == set(profiles.index)
    hits = []
    for code, rows in peers_by_commune.items():
        exact_distances = ((profiles.drop(code) - profiles.loc[code]) ** 2).sum(
            axis=1
        ) ** 0.5
        _, ranks, peers, reported_distances = zip(*rows)
        assert ranks == tuple(range(1, n_peers + 1)) and len(set(peers)) == n_peers
        assert list(zip(reported_distances, peers)) == sorted(
            zip(reported_distances, peers)
        )
        assert reported_distances == pytest.approx(
            exact_distances[list(peers)].tolist(), abs=1e-12
        )
        hits += [
            distance <= exact_distances.nsmallest(n_peers).max() + 1e-9
            for distance in reported_distances
        ]
    assert np.mean(hits) >= 0.97


def test_clusters_converge_and_meet_explained_variance_threshold(
    spark, data, offence_totals, profiles
):
    result_pdf = (
        commune_clusters(spark, data.path)
        .toPandas()
        .set_index("cut_comuna")
        .sort_index()
    )
    assert result_pdf.total.to_dict() == pytest.approx(
        offence_totals.sum(axis=1).to_dict()
    )
    assert result_pdf.cluster_no.unique().tolist() == list(
        range(1, min(4, len(profiles.drop_duplicates())) + 1)
    )
    centroids = profiles.groupby(result_pdf.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert result_pdf.distance.tolist() == pytest.approx(
        distances[np.arange(len(result_pdf)), result_pdf.cluster_no - 1], abs=1e-12
    )
    assert np.mean(result_pdf.distance <= distances.min(axis=1) + 1e-12) >= 0.99
    assert (result_pdf.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_gap_estimates(spark, data, monthly):
    expected = []
    for offence, rows in group_rows_by(monthly, "delito").items():
        counts = pd.DataFrame(rows).pivot(
            index="cut_comuna", columns="fecha", values="delito_n"
        )
        observed, month_factors = counts.notna().astype(float), pd.Series(
            1.0, counts.columns
        )
        for _ in range(10):
            commune_levels = (
                counts.sum(axis=1) / (observed @ month_factors).replace(0, np.nan)
            ).fillna(0)
            month_factors = (
                counts.sum(axis=0) / (commune_levels @ observed).replace(0, np.nan)
            ).fillna(0)
        gaps = [
            (counts.index[row], counts.columns[column])
            for row, column in np.argwhere(counts.isna())
        ]
        expected += [
            (int(code), offence, day, float(commune_levels[code] * month_factors[day]))
            for code, day in gaps
        ]
    assert_rows_equal(crime_gap_estimates(spark, data.path), expected)


def test_forecast_beats_seasonal_naive_baseline(spark, data, monthly):
    counts = {
        (row["cut_comuna"], row["delito"], row["fecha"]): row["delito_n"]
        for row in monthly
    }
    history_lengths = Counter(key[:2] for key in counts if key[2].year < 2022)
    expected = [
        (
            *series_key,
            date(2022, month, 1),
            *(counts.get((*series_key, date(year, month, 1))) for year in (2022, 2021)),
        )
        for series_key, n_months in history_lengths.items()
        if n_months >= 12
        for month in range(1, 13)
    ]
    result_df = crime_forecast(spark, data.path)
    assert_rows_equal(result_df.drop("forecast"), expected)
    rows = [row[3:] for row in collect_rows(result_df)]
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    actual, baseline, forecast = np.sqrt([row for row in rows if None not in row]).T
    assert np.abs(forecast - actual).mean() < 0.9 * np.abs(baseline - actual).mean()


def test_classifier_beats_rule_baseline_on_held_out_records(spark, data, latest):
    expected = []
    for record_id, row in latest.items():
        label = (
            row["tratamiento_nivel_1"]
            if row["tratamiento_nivel_1"] in ("Valorización", "Eliminación")
            else None
        )
        expected.append(
            (
                record_id,
                label,
                bool(label) and row["received_at"] < TRAINING_CUTOFF,
                row["tipo_tratamiento"],
            )
        )
    result_df = treatment_classifier(spark, data.path)
    assert_rows_equal(result_df.drop("probability", "predicted"), expected)
    result_pdf = result_df.toPandas()
    assert result_pdf.probability.between(0, 1).all()
    assert (
        (result_pdf.probability > 0.5) == (result_pdf.predicted == "Valorización")
    ).all()
    held_out = result_pdf[result_pdf.declared.notna() & ~result_pdf.is_training]
    accuracy = (held_out.predicted == held_out.declared).mean()
    assert (
        accuracy >= 0.92
        and accuracy > (held_out.rule_class == held_out.declared).mean()
    )


def test_imputation_beats_median_baseline_on_held_out_records(spark, data, latest):
    expected = [
        (
            record_id,
            row["toneladas"],
            (row["toneladas"] or 0) > 0 and row["received_at"] < TRAINING_CUTOFF,
        )
        for record_id, row in latest.items()
    ]
    result_df = tonnage_imputation(spark, data.path)
    assert_rows_equal(result_df.drop("predicted", "filled"), expected)
    rows = result_df.collect()
    assert all(0 < row.predicted < math.inf for row in rows)
    assert all(
        row.filled == (row.predicted if row.toneladas is None else row.toneladas)
        for row in rows
    )
    training_median = median(row.toneladas for row in rows if row.is_training)
    held_out = [row for row in rows if not row.is_training and (row.toneladas or 0) > 0]
    log_mae = mean(abs(math.log(row.predicted / row.toneladas)) for row in held_out)
    assert log_mae <= 0.5 * mean(
        abs(math.log(training_median / row.toneladas)) for row in held_out
    )


def test_recycling_drivers_match_least_squares_fit(spark, data):
    indicators = {
        (row["cut_comuna"], row["anio"], row["variable_id"]): row["valor"]
        for row in data.stated("indicator_current")
    }
    design_matrix, rates = [], []
    for row in data.stated("recycling_rate"):
        population, income, green_area = (
            indicators.get((row["cut_comuna"], row["anio"], variable_id)) or 0
            for variable_id in (9001, 9002, 512)
        )
        if row["rate"] is not None and min(population, income, green_area) > 0:
            design_matrix.append(
                [1, *np.log([population, income / population, green_area / population])]
            )
            rates.append(row["rate"])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, rates)
    r2 = float(1 - rss / (len(rates) * np.var(rates)))
    terms = ("intercept", "log_residents", "log_income", "log_green")
    assert_rows_equal(
        recycling_drivers(spark, data.path),
        [(*pair, len(rates), r2) for pair in zip(terms, coefficients.tolist())],
    )
