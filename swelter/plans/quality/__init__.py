"""Data quality checks for station observations."""

from swelter.plans.quality.coverage import interpolate_short_gaps, station_completeness
from swelter.plans.quality.screening import reading_quality_flags
from swelter.plans.quality.sensitivity import imputation_error, revision_alert_changes
from swelter.plans.quality.sensors import sensor_level_shifts, stuck_sensors

__all__ = [
    "imputation_error",
    "interpolate_short_gaps",
    "reading_quality_flags",
    "revision_alert_changes",
    "sensor_level_shifts",
    "station_completeness",
    "stuck_sensors",
]
