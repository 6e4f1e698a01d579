"""Curated tables: the station directory, station-day history and derived tables."""

from swelter.plans.history.catalog import catalog_history
from swelter.plans.history.directory import station_directory
from swelter.plans.history.export import export_dashboard_history
from swelter.plans.history.restatement import restate_alerts
from swelter.plans.history.revisions import merge_observations
from swelter.plans.history.station_days import station_day_table

__all__ = [
    "catalog_history",
    "export_dashboard_history",
    "merge_observations",
    "restate_alerts",
    "station_day_table",
    "station_directory",
]
