"""Variogram fitting and batched local kriging for the heat surface."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from swelter.functions.geo import AXES, EARTH_RADIUS_KM

CANDIDATE_RANGES_KM = np.geomspace(20, 5000, 30)

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class SurfaceModel:
    """Spatial model of the heat index, with conservative defaults for a network too sparse to fit.

    Two stations at the same altitude and h km apart have the semivariance
    ``nugget + sill * (1 - exp(-h / range_km))``, in °C². Each metre of altitude adds ``lapse`` °C,
    and an unknown target altitude adds ``relief_variance`` to the prediction variance.
    """

    lapse: float = 0.0
    nugget: float = 25.0
    sill: float = 0.0
    range_km: float = 100.0
    relief_variance: float = 0.0


def fit_surface_model(block_stats: Arrays) -> SurfaceModel:
    """Fit the model to within-block covariances, given in ascending order of block width."""
    dof = block_stats["freedom"]
    altitude_var = block_stats["altitude_altitude"]
    cross_cov = block_stats["heat_altitude"]
    # Adding one square metre keeps the lapse rate at zero when all stations have the same altitude.
    lapse = np.average(cross_cov, weights=dof) / (
        np.average(altitude_var, weights=dof) + 1
    )
    semivariance = np.maximum(
        block_stats["heat_heat"] - 2 * lapse * cross_cov + lapse**2 * altitude_var, 1e-6
    )
    weights = np.sqrt(dof) / semivariance

    # Fall back to a pure nugget model if no increasing variogram fits.
    fits = [
        (
            np.inf,
            np.average(semivariance, weights=weights**2),
            0.0,
            SurfaceModel.range_km,
        )
    ]
    for range_km in CANDIDATE_RANGES_KM:
        sill_fraction = 1 - np.exp(-block_stats["distance_km"] / range_km)
        design = np.column_stack([weights, weights * sill_fraction])
        coefficients, residuals, _, _ = np.linalg.lstsq(design, weights * semivariance)
        if len(residuals) and (coefficients > 0).all():
            fits.append((residuals[0], *coefficients, range_km))
    _, nugget, sill, range_km = min(fits)
    return SurfaceModel(
        *map(float, (lapse, nugget, sill, range_km, lapse**2 * altitude_var[0]))
    )


def krige(
    model: SurfaceModel, targets: Arrays, donors: Arrays
) -> dict[str, np.ndarray]:
    """Run ordinary kriging for a batch of targets. Each ``donors`` array has one row per target."""
    target_count, donor_count = donors["stations"].shape
    donor_vectors = np.stack([donors[axis] for axis in AXES], axis=-1)
    target_vectors = np.stack([targets[axis] for axis in AXES], axis=-1)

    def covariance(dot_products: np.ndarray) -> np.ndarray:
        """Return the covariance at the RMS station distance implied by two mean unit vectors."""
        distance_km = EARTH_RADIUS_KM * np.sqrt(np.maximum(2 - 2 * dot_products, 0))
        return model.sill * np.exp(-distance_km / model.range_km)

    # The extra row and column of ones constrain the weights to sum to 1.
    matrix = np.ones((target_count, donor_count + 1, donor_count + 1))
    matrix[:, donor_count, donor_count] = 0
    donor_cov = covariance(donor_vectors @ donor_vectors.mT)
    noise_var = (model.nugget + model.sill - donor_cov) / donors["stations"][:, None, :]
    matrix[:, :donor_count, :donor_count] = donor_cov + np.eye(donor_count) * noise_var
    rhs = np.ones((target_count, donor_count + 1))
    rhs[:, :donor_count] = covariance(
        (donor_vectors * target_vectors[:, None]).sum(axis=-1)
    )
    solution = np.linalg.solve(matrix, rhs[..., None])[..., 0]
    weights = solution[:, :donor_count]

    unadjusted_estimate = (weights * donors["heat"]).sum(axis=1)
    altitude_diff = targets["altitude_m"] - (weights * donors["altitude"]).sum(axis=1)
    variance = model.nugget + model.sill - (solution * rhs).sum(axis=1)
    return {
        "station_count": donors["stations"].sum(axis=1),
        "estimated_index": unadjusted_estimate
        + model.lapse * np.nan_to_num(altitude_diff),
        "standard_error": np.sqrt(
            variance + model.relief_variance * np.isnan(altitude_diff)
        ),
    }
