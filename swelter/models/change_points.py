"""Change point detection for one station's series, run within tasks on a few years of data."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from swelter.functions.dates import DAYS_PER_YEAR

# With fewer neighbours on a day, a shift at the station is indistinguishable from a neighbour's.
MIN_REFERENCE_STATIONS = 3
# Anomalies more than this many °C from the running median are treated as spikes.
SPIKE_LIMIT = 10.0
RUNNING_MEDIAN_DAYS = 15


@dataclass(frozen=True)
class BreakCriteria:
    """Change point thresholds: days on each side, shift in °C, and shift in standard errors."""

    min_days: int = 30
    min_shift: float = 0.8
    min_significance: float = 5.0


class Series(NamedTuple):
    days: np.ndarray
    readings: np.ndarray


class _ChangePoint(NamedTuple):
    position: int
    shift: float
    strength: float


def find_change_points(
    target: Series, neighbours: list[Series], criteria: BreakCriteria
) -> list[tuple] | None:
    """Return the first day and size of each level shift in ``target`` relative to ``neighbours``.

    Returns None if the series have too few overlapping days.
    """
    readings = np.full((len(target.days), len(neighbours)), np.nan)
    for column, neighbour in enumerate(neighbours):
        _, target_idx, neighbour_idx = np.intersect1d(
            target.days, neighbour.days, assume_unique=True, return_indices=True
        )
        readings[target_idx, column] = neighbour.readings[neighbour_idx]
    has_reference = np.isfinite(readings).sum(axis=1) >= MIN_REFERENCE_STATIONS
    if has_reference.sum() < 2 * criteria.min_days:
        return None

    days = target.days[has_reference]
    angle = days * (2 * np.pi / DAYS_PER_YEAR)
    harmonics = np.column_stack([np.ones(len(days)), np.cos(angle), np.sin(angle)])
    anomalies = target.readings[has_reference] - _build_reference_series(
        readings[has_reference], harmonics
    )
    anomalies = _clip_spikes(anomalies)
    change_points = sorted(_segment_series(anomalies, harmonics, criteria))
    return [(days[point.position], point.shift) for point in change_points]


def _clip_spikes(values: np.ndarray) -> np.ndarray:
    """Clip values around a running median, which tracks a sustained shift of any size without lag."""
    windows = sliding_window_view(
        np.pad(values, RUNNING_MEDIAN_DAYS // 2, mode="reflect"), RUNNING_MEDIAN_DAYS
    )
    running_median = np.sort(windows, axis=1)[:, RUNNING_MEDIAN_DAYS // 2]
    return np.clip(values, running_median - SPIKE_LIMIT, running_median + SPIKE_LIMIT)


def _build_reference_series(readings: np.ndarray, harmonics: np.ndarray) -> np.ndarray:
    """Return the daily median of the neighbours after removing each one's offset and seasonality.

    These effects are fitted jointly, so a station opening or closing causes no spurious shift.
    """
    is_observed = np.isfinite(readings)
    deviations = readings - _row_medians(readings)[:, None]
    for column, mask in zip(deviations.T, is_observed.T):
        if mask.any():
            column[mask] = _clip_spikes(column[mask])
    deviations = np.nan_to_num(
        deviations - np.nanmean(deviations, axis=1, keepdims=True)
    )
    design = (is_observed[:, :, None] * harmonics[:, None, :]).reshape(
        len(readings), -1
    )
    same_neighbour = np.kron(
        np.eye(readings.shape[1]), np.ones((harmonics.shape[1],) * 2)
    )
    daily_mean_term = design.T @ (design / is_observed.sum(axis=1, keepdims=True))
    # Only differences between neighbours are identifiable. A ridge term makes the solution unique.
    normal_matrix = (
        design.T @ design * same_neighbour - daily_mean_term + np.eye(design.shape[1])
    )
    station_effects = np.linalg.solve(normal_matrix, (deviations.T @ harmonics).ravel())
    return _row_medians(
        readings - harmonics @ station_effects.reshape(readings.shape[1], -1).T
    )


def _segment_series(
    anomalies: np.ndarray, harmonics: np.ndarray, criteria: BreakCriteria
) -> list[_ChangePoint]:
    """Add change points using a loose threshold, then prune the weakest until all meet the criteria.

    Adding only individually significant change points would miss a shift that is later reversed.
    """
    entry_threshold = max(
        criteria.min_significance * np.std(np.diff(anomalies)) / 2, criteria.min_shift
    )
    change_points = []
    while (
        candidate := _find_best_change_point(
            anomalies, harmonics, change_points, criteria.min_days
        )
    ).strength > entry_threshold:
        change_points.append(candidate)
    while change_points:
        for _ in range(2 * len(change_points)):
            change_points = [
                *change_points[1:],
                _find_best_change_point(
                    anomalies, harmonics, change_points[1:], criteria.min_days
                ),
            ]
        _, residuals = _fit_seasons_and_steps(anomalies, harmonics, change_points)
        min_strength = criteria.min_significance * _long_run_std(residuals)
        weak = [
            point
            for point in change_points
            if point.strength < min_strength or abs(point.shift) < criteria.min_shift
        ]
        if not weak:
            break
        weakest = sorted(weak, key=lambda point: point.strength)[
            : max(len(weak) // 3, 1)
        ]
        change_points = [point for point in change_points if point not in weakest]
    return change_points


def _find_best_change_point(
    anomalies: np.ndarray,
    harmonics: np.ndarray,
    change_points: list[_ChangePoint],
    min_days: int,
) -> _ChangePoint:
    """Find the step that best explains the residuals after fitting seasonality and existing steps."""
    basis, residuals = _fit_seasons_and_steps(anomalies, harmonics, change_points)
    positions = np.arange(len(anomalies))
    bounds = np.array([0, len(anomalies), *(point.position for point in change_points)])
    candidates = positions[np.abs(positions[:, None] - bounds).min(axis=1) >= min_days]
    if len(candidates) == 0:
        return _ChangePoint(0, 0.0, 0.0)
    # Cumulative sums give the squared norms of all candidate steps after projecting out the basis.
    squared_norms = np.maximum(
        candidates - (np.cumsum(basis, axis=0)[candidates - 1] ** 2).sum(axis=1), 1e-6
    )
    shifts = -np.cumsum(residuals)[candidates - 1] / squared_norms
    strengths = np.abs(shifts) * np.sqrt(squared_norms)
    best = np.argmax(strengths)
    return _ChangePoint(candidates[best], shifts[best], strengths[best])


def _fit_seasons_and_steps(
    anomalies: np.ndarray, harmonics: np.ndarray, change_points: list[_ChangePoint]
) -> tuple[np.ndarray, np.ndarray]:
    """Return an orthonormal basis of the seasonal and step terms, and the least-squares residuals."""
    steps = [np.arange(len(anomalies)) >= point.position for point in change_points]
    basis, _ = np.linalg.qr(np.column_stack([harmonics, *steps]))
    return basis, anomalies - basis @ (basis.T @ anomalies)


def _row_medians(matrix: np.ndarray) -> np.ndarray:
    """Return each row's median, ignoring NaNs. Equivalent to ``np.nanmedian`` but much faster."""
    sorted_values = np.sort(matrix, axis=1)
    counts = np.isfinite(matrix).sum(axis=1)
    row_idx = np.arange(len(matrix))
    return (
        sorted_values[row_idx, (counts - 1) // 2] + sorted_values[row_idx, counts // 2]
    ) / 2


def _long_run_std(residuals: np.ndarray) -> float:
    """Return the residual standard deviation, inflated to account for lag-1 autocorrelation."""
    sum_squares = residuals @ residuals
    autocorr = (
        np.clip(residuals[1:] @ residuals[:-1] / sum_squares, 0, 0.95)
        if sum_squares
        else 0
    )
    return np.sqrt(sum_squares / len(residuals) * (1 + autocorr) / (1 - autocorr))
