"""Jobs that fit a model to the station-day history.

The predictive jobs train on the days before ``cutoff`` and score the days on or after it, returning
the actual value alongside each prediction. They save their model to ``output``; with
``retrain=False`` they score with the saved model instead.
"""

from swelter.models.forecast import forecast_next_day_heat, predict_hot_day_risk
from swelter.models.homogenization import homogenize_station_series
from swelter.models.humidity import learn_missing_humidity
from swelter.models.mean_temperature import learn_mean_temperature
from swelter.models.offsets import station_heat_offsets
from swelter.models.seasons import station_seasonal_curves
from swelter.models.surface import heat_surface_with_uncertainty
from swelter.models.zones import climate_zones

__all__ = [
    "climate_zones",
    "forecast_next_day_heat",
    "heat_surface_with_uncertainty",
    "homogenize_station_series",
    "learn_mean_temperature",
    "learn_missing_humidity",
    "predict_hot_day_risk",
    "station_heat_offsets",
    "station_seasonal_curves",
]
