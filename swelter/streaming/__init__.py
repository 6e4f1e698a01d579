"""The Structured Streaming jobs.

Each ``start_...`` function takes a streaming DataFrame of records, from files or from shards, and
returns the running query. Each job taking ``(spark, data_dir)`` runs a query over all available
stored records and returns its output; with an ``interval`` it keeps polling for new records instead.
When restarted with the same ``output``, a job resumes where it stopped.
"""

from swelter.streaming.archive import archive_stream_records
from swelter.streaming.chain import catalog_to_dashboard
from swelter.streaming.confirmation import stream_delivery_confirmation
from swelter.streaming.current import stream_alert_changes, stream_latest_per_station
from swelter.streaming.delivery import stream_enrich_and_deliver
from swelter.streaming.enrichment import stream_enrich_records
from swelter.streaming.first_records import (
    stream_drop_repeats,
    stream_heat_wave_warnings,
)
from swelter.streaming.replay import replay_history_in_order
from swelter.streaming.silence import stream_silent_stations
from swelter.streaming.windows import stream_hourly_alert_counts, stream_three_day_peak

__all__ = [
    "archive_stream_records",
    "catalog_to_dashboard",
    "replay_history_in_order",
    "stream_alert_changes",
    "stream_delivery_confirmation",
    "stream_drop_repeats",
    "stream_enrich_and_deliver",
    "stream_enrich_records",
    "stream_heat_wave_warnings",
    "stream_hourly_alert_counts",
    "stream_latest_per_station",
    "stream_silent_stations",
    "stream_three_day_peak",
]
