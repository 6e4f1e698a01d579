"""Monitoring reports for ingestion, streaming and delivery."""

from swelter.plans.monitoring.delivery import (
    approx_delivery_delay,
    delivery_health,
    route_coverage,
)
from swelter.plans.monitoring.downtime import device_downtime
from swelter.plans.monitoring.funnel import delivery_funnel
from swelter.plans.monitoring.intake import approx_noisy_senders, ingest_run_report
from swelter.plans.monitoring.staleness import stale_dashboard_alerts
from swelter.plans.monitoring.traffic import shard_load, wire_field_profile

__all__ = [
    "approx_delivery_delay",
    "approx_noisy_senders",
    "delivery_funnel",
    "delivery_health",
    "device_downtime",
    "ingest_run_report",
    "route_coverage",
    "shard_load",
    "stale_dashboard_alerts",
    "wire_field_profile",
]
