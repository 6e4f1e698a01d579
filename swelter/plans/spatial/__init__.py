"""Spatial jobs: grid aggregation, nearest-neighbour analysis and regional heat episodes."""

from swelter.plans.spatial.episodes import regional_heat_episodes
from swelter.plans.spatial.grid import heat_map_grid
from swelter.plans.spatial.neighbours import (
    fill_humidity_from_neighbours,
    nearest_stations,
    neighbour_outliers,
)

__all__ = [
    "fill_humidity_from_neighbours",
    "heat_map_grid",
    "nearest_stations",
    "neighbour_outliers",
    "regional_heat_episodes",
]
