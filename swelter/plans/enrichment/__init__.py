"""Heat index, alert and dashboard request for stored observations and records."""

from swelter.plans.enrichment.observations import (
    enrich_observations,
    heat_formula_audit,
    state_daily_heat,
)
from swelter.plans.enrichment.records import telemetry_requests, validate_stream_records

__all__ = [
    "enrich_observations",
    "heat_formula_audit",
    "state_daily_heat",
    "telemetry_requests",
    "validate_stream_records",
]
