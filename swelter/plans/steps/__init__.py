"""Individual steps of the ingest and streaming jobs, each run as a batch over a whole table.

They expose intermediate values, for tracing the lineage of a figure on the dashboard.
"""

from swelter.plans.steps.arithmetic import (
    alerts_under_each_rule,
    heat_index_in_celsius,
    heat_index_in_fahrenheit,
    impute_mean_temperature,
    round_measurements,
    temperatures_in_fahrenheit,
)
from swelter.plans.steps.consuming import (
    cast_measurements,
    encode_enriched,
    fill_missing,
    preview_records,
    route_to_device,
    send_telemetry,
)
from swelter.plans.steps.producing import (
    encode_envelope,
    filter_observation_day,
    filter_state,
    first_observation,
    join_station_observations,
    project_observation,
    publish_archive,
    publish_when_writable,
    union_station_catalogs,
)

__all__ = [
    "alerts_under_each_rule",
    "cast_measurements",
    "encode_enriched",
    "encode_envelope",
    "fill_missing",
    "filter_observation_day",
    "filter_state",
    "first_observation",
    "heat_index_in_celsius",
    "heat_index_in_fahrenheit",
    "impute_mean_temperature",
    "join_station_observations",
    "preview_records",
    "project_observation",
    "publish_archive",
    "publish_when_writable",
    "round_measurements",
    "route_to_device",
    "send_telemetry",
    "temperatures_in_fahrenheit",
    "union_station_catalogs",
]
