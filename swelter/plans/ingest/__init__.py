"""Jobs that ingest weather service data into the record stream."""

from swelter.plans.ingest.replies import (
    fetch_failures,
    read_daily_responses,
    read_station_catalog,
)
from swelter.plans.ingest.runs import previous_local_day
from swelter.plans.ingest.saved import ingest_daily_observations
from swelter.plans.ingest.stored import ingest_stored_day

__all__ = [
    "fetch_failures",
    "ingest_daily_observations",
    "ingest_stored_day",
    "previous_local_day",
    "read_daily_responses",
    "read_station_catalog",
]
