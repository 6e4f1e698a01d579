"""Evaluate the models on held-out days, held-out stations and injected faults."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from swelter import models
from swelter.models.homogenization import adjust_history, explode_breaks, find_breaks
from swelter.models.linear import TRAINING_CUTOFF
from swelter.models.surface import (
    Grid,
    estimate_at_locations,
    train_surface_model,
    aggregate_by_cell,
)
from swelter.models.zones import assign_zones
from swelter.operators.nearest import find_nearest_neighbours
from tests.awkward import generate_edge_case_tables
from tests.rows import make_df, to_sorted_tuples, write_tables

CLIMATE_SCHEMA = "station_code string, mean_temp double, mean_humidity double"
PREDICTION_COLUMNS = {
    models.learn_mean_temperature: "predicted_mean",
    models.learn_missing_humidity: "predicted_humidity",
    models.forecast_next_day_heat: "forecast_index",
    models.predict_hot_day_risk: "probability",
}
MEAN, HUMIDITY = 4, 7


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_predictions(job, spark, data_dir, end_date=date.max, **options) -> dict:
    rows = to_sorted_tuples(
        job(spark, data_dir, **options),
        "station_code",
        "obs_day",
        PREDICTION_COLUMNS[job],
    )
    return {(code, day): value for code, day, value in rows if day <= end_date}


def to_long_format(values: np.ndarray, value_col: str) -> pd.DataFrame:
    """Unpivot a day-by-station matrix into one row per station and day."""
    day_idx, station_idx = np.indices(values.shape).reshape(2, -1)
    obs_days = [date(2022, 1, 1) + timedelta(int(offset)) for offset in day_idx]
    codes = station_idx.astype(str)
    return pd.DataFrame(
        {"station_code": codes, "obs_day": obs_days, value_col: values.flat}
    )


def test_mean_temperature_model_outperforms_midpoint_baseline(spark, sample_dir):
    predictions = as_pandas(models.learn_mean_temperature(spark, sample_dir))

    def mae(estimate):
        return (estimate - predictions.measured_mean).abs().mean()

    assert predictions.obs_day.min() == TRAINING_CUTOFF
    assert mae(predictions.predicted_mean) <= 0.7 * mae(predictions.midpoint)


def test_humidity_model_outperforms_station_mean_baseline(spark, sample_dir):
    predictions = as_pandas(models.learn_missing_humidity(spark, sample_dir))

    def mae(estimate):
        return (estimate - predictions.humidity).abs().mean()

    assert predictions.predicted_humidity.between(0, 100).all()
    assert mae(predictions.predicted_humidity) <= 0.85 * mae(
        predictions.baseline_humidity
    )


def test_unseen_station_baseline_falls_back_to_global_training_mean(spark, tmp_path):
    readings = [("A", "01-01", 10), ("A", "01-02", 20), ("B", "01-01", 90)]
    readings += [("A", "09-01", 99), ("NEW", "09-01", None)]
    rows = [
        (i, code, None, f"2023-{day}", 25.0, None, None, humidity, None)
        for i, (code, day, humidity) in enumerate(readings)
    ]

    predictions_df = models.learn_missing_humidity(
        spark, write_tables(tmp_path, observations=rows)
    )

    assert to_sorted_tuples(predictions_df, "station_code", "baseline_humidity") == [
        ("A", 15),
        ("NEW", 40),
    ]


def test_forecast_outperforms_persistence_baseline(spark, sample_dir):
    predictions = as_pandas(models.forecast_next_day_heat(spark, sample_dir))

    def mse(estimate):
        return ((estimate - predictions.next_index) ** 2).mean()

    assert mse(predictions.forecast_index) < mse(predictions.corrected_index)


def test_hot_day_risk_outperforms_persistence_baseline(spark, sample_dir):
    predictions = as_pandas(models.predict_hot_day_risk(spark, sample_dir))

    def brier_score(estimate):
        return (
            (estimate.astype(float) - predictions.hot_tomorrow.astype(float)) ** 2
        ).mean()

    assert predictions.probability.between(0, 1).all()
    assert brier_score(predictions.probability) <= 0.9 * brier_score(
        predictions.hot_today
    )


@pytest.mark.parametrize(
    ("job", "column", "changed_from", "compared_until"),
    [
        (models.learn_mean_temperature, MEAN, "2023-09-01", date.max),
        (models.learn_missing_humidity, HUMIDITY, "2023-09-01", date.max),
        (models.forecast_next_day_heat, MEAN, "2023-09-02", date(2023, 9, 1)),
        (models.predict_hot_day_risk, MEAN, "2023-09-02", date(2023, 9, 1)),
    ],
)
def test_models_have_no_target_leakage(
    spark, awkward_dir, tmp_path, job, column, changed_from, compared_until
):
    altered_rows = [
        (
            (*row[:column], 12.0, *row[column + 1 :])
            if (row[3] or "") >= changed_from
            else row
        )
        for row in generate_edge_case_tables()["observations"]
    ]

    before = collect_predictions(job, spark, awkward_dir, compared_until)
    after = collect_predictions(
        job, spark, write_tables(tmp_path, observations=altered_rows), compared_until
    )

    assert before and np.isfinite(list(before.values())).all()
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_saved_model_scores_without_retraining(
    spark, awkward_dir, tmp_path, output, job
):
    recent_rows = [
        row
        for row in generate_edge_case_tables()["observations"]
        if (row[3] or "") >= "2024"
    ]
    recent_dir = write_tables(tmp_path, observations=recent_rows)

    trained = collect_predictions(job, spark, awkward_dir, output=output)
    reloaded = collect_predictions(job, spark, recent_dir, output=output, retrain=False)
    untrained = collect_predictions(job, spark, recent_dir)

    feb_keys = [key for key in reloaded if key[1].month == 2]
    assert feb_keys and [reloaded[key] for key in feb_keys] == [
        trained[key] for key in feb_keys
    ]
    assert np.isfinite(list(untrained.values())).all() and untrained != reloaded


def test_climate_zones_are_compact_converged_and_ordered_by_temperature(
    spark, sample_dir
):
    stations = as_pandas(models.climate_zones(spark, sample_dir))
    features = stations[["mean_temp", "mean_humidity"]]
    points = (features - features.mean()) / features.std()

    centroids = points.groupby(stations.zone_no).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), stations.zone_no - 1]

    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.mean_temp.is_monotonic_increasing
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.4 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("points", "zones"),
    [
        ([], []),
        ([(25.1, 60.1)] * 3, [1, 1, 1]),
        ([(25, 80), (25, 60), (25, 80)], [2, 1, 2]),
        (
            [(20, 50)] * 500 + [(20.001, 50), (21, 50), (30, 9), (30, 90)],
            [1] * 500 + [2, 3, 4, 5],
        ),
    ],
)
def test_assigns_one_zone_per_distinct_climate_when_enough_zones(spark, points, zones):
    climates_df = make_df(
        spark, CLIMATE_SCHEMA, [(f"{i:03d}", *point) for i, point in enumerate(points)]
    )

    assignments = to_sorted_tuples(
        assign_zones(climates_df, zones=5), "station_code", "zone_no"
    )

    assert [zone for _, zone in assignments] == zones


def test_homogenization_detects_injected_breaks_without_false_positives(spark):
    rng = np.random.default_rng(5)
    day_idx = np.arange(730)[:, None]
    seasonality = rng.uniform(1, 3, 30) * np.cos(day_idx / 58.1)
    ground_truth = 25 + rng.normal(0, 2, 30) + seasonality + rng.normal(0, 2, (730, 1))
    ground_truth += rng.normal(0, 0.6, ground_truth.shape)
    injected_breaks = {
        (0, 200): 2.0,
        (0, 500): -3.0,
        (1, 365): 1.5,
        (2, 300): 2.5,
        (2, 380): -2.5,
    }
    injected_breaks |= {(3, 250): 15.0, (4, 450): -20.0}
    observed = ground_truth.copy()
    for (station, break_day), shift in injected_breaks.items():
        observed[:break_day, station] -= shift
    observed[rng.random(observed.shape) < 0.002] += 25
    daily_pdf = to_long_format(observed, "temp_mean").assign(
        imputed=False, humidity=50.0, truth=ground_truth.flat
    )
    daily_pdf = daily_pdf.sample(frac=0.9, random_state=5)
    daily_df = spark.createDataFrame(daily_pdf)
    locations = [(str(station), *rng.random(2).tolist()) for station in range(29)]
    stations_df = make_df(
        spark, "station_code string, latitude double, longitude double", locations
    )

    breaks_df = find_breaks(daily_df, find_nearest_neighbours(stations_df, 8), passes=3)

    break_rows = to_sorted_tuples(explode_breaks(breaks_df))
    detected_breaks = [
        (int(code), (day - date(2022, 1, 1)).days, shift)
        for code, day, shift in break_rows
    ]
    assert detected_breaks == [
        (station, pytest.approx(break_day, abs=5), pytest.approx(shift, abs=0.3))
        for (station, break_day), shift in injected_breaks.items()
    ]
    adjusted = as_pandas(adjust_history(daily_df, breaks_df)).merge(
        daily_pdf, on=["station_code", "obs_day"]
    )
    assert len(adjusted) == len(daily_pdf) and adjusted.segment_no.max() == 3
    assert set(adjusted.station_code[~adjusted.checked]) == {"29"}
    assert (adjusted.adjusted_mean - adjusted.truth).abs().quantile(0.99) < 0.3


def test_homogenization_does_not_adjust_latest_day_per_station(spark, data_dir):
    homogenized = as_pandas(models.homogenize_station_series(spark, data_dir))

    latest = homogenized.sort_values("obs_day").groupby("station_code").tail(1)
    assert (latest.adjustment == 0).all() and (homogenized.adjustment != 0).any()
    assert not homogenized.duplicated(["station_code", "obs_day"]).any()


def estimate_held_out(spark, known_stations: int):
    """Train a surface model on synthetic data and score 100 held-out stations.

    Return the model, its estimates joined to the ground truth, and the mean daily
    standard deviation of the heat index across all stations.
    """
    rng, num_stations = np.random.default_rng(8), 500
    latitude, lon_offset = rng.uniform(-4, 4, (2, num_stations))
    altitude = rng.uniform(0, 1200, num_stations)
    distance_km = 111.2 * np.hypot(
        latitude[:, None] - latitude, lon_offset[:, None] - lon_offset
    )
    anomalies = rng.multivariate_normal(
        np.zeros(num_stations), 9 * np.exp(-distance_km / 300), 40
    )
    heat_index = 33 - 0.006 * altitude + anomalies + rng.normal(0, 0.7, anomalies.shape)
    daily_pdf = to_long_format(heat_index, "corrected_index")
    # The station network straddles the date line.
    stations = pd.DataFrame(
        {
            "latitude": latitude,
            "longitude": lon_offset % 360 - 180,
            "altitude_m": altitude,
        }
    ).assign(station_code=np.arange(num_stations).astype(str))
    train_df, held_out_df = map(
        spark.createDataFrame, (stations[:known_stations], stations[400:])
    )

    cell_days_df = aggregate_by_cell(spark.createDataFrame(daily_pdf), train_df, Grid())
    model = train_surface_model(cell_days_df)
    estimates = as_pandas(
        estimate_at_locations(held_out_df, cell_days_df, model, Grid())
    )
    return (
        model,
        estimates.merge(stations).merge(daily_pdf),
        heat_index.std(axis=1).mean(),
    )


def test_surface_recovers_lapse_rate_and_intervals_cover_held_out_stations(spark):
    model, scored, daily_std = estimate_held_out(spark, known_stations=400)

    errors = scored.estimated_index - scored.corrected_index
    assert model.lapse == pytest.approx(-0.006, rel=0.1)
    assert len(scored) == 100 * 40 and errors.std() < 0.5 * daily_std
    assert (
        0.92
        < scored.corrected_index.between(scored.lower_95, scored.upper_95).mean()
        < 0.98
    )


def test_surface_intervals_cover_held_out_stations_with_sparse_network(spark):
    _, scored, _ = estimate_held_out(spark, known_stations=25)

    assert len(scored) == 100 * 40
    assert (
        0.9
        < scored.corrected_index.between(scored.lower_95, scored.upper_95).mean()
        < 0.99
    )


def test_grid_covers_bounding_box_across_date_line(spark):
    centres = to_sorted_tuples(
        Grid(degrees=1).centres_in(spark, (0.2, 179.2, 1.2, -179.8))
    )

    assert centres == [
        (lat, lon, None) for lat in (0.5, 1.5) for lon in (-179.5, 179.5)
    ]


def test_surface_has_one_finite_interval_per_cell_and_day(spark, awkward_dir, output):
    cells = as_pandas(
        models.heat_surface_with_uncertainty(spark, awkward_dir, output=output)
    )
    rescored_df = models.heat_surface_with_uncertainty(
        spark, awkward_dir, output=output, retrain=False
    )

    assert len(cells) == rescored_df.count() > 0
    assert (
        len(cells)
        == cells.obs_day.nunique() * cells.groupby(["latitude", "longitude"]).ngroups
    )
    assert not cells.duplicated(["latitude", "longitude", "obs_day"]).any()
    assert (
        cells.latitude.between(-90, 90).all()
        and cells.longitude.between(-180, 180).all()
    )
    assert ((cells.lower_95 < cells.estimated_index) & (cells.upper_95 < np.inf)).all()
