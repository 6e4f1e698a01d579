"""Detection of periods when the dashboard did not show a station's current alert."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.dates import seconds_between
from swelter.functions.wire import is_success
from swelter.operators.records import enrich_records, is_accepted
from swelter.operators.running import with_preceding_max, with_preceding_maxima
from swelter.sources.tables import read_table
from swelter.workspace import checkpoint


def stale_dashboard_alerts(
    spark: SparkSession, data_dir: str, *, tolerated_minutes: float = 10.0
) -> DataFrame:
    """Find periods when lost, delayed or out-of-order posts left a stale alert on the dashboard.

    The expected alert comes from the last record of the station's latest observation day, and the
    displayed alert from its last successful post. Periods that exceed ``tolerated_minutes`` or are
    still open are returned, with both alerts as of the start of the period.
    """
    accepted = enrich_records(read_table(spark, data_dir, "stream_records")).where(
        is_accepted()
    )
    alerts = accepted.select(
        "sequence_no", "station_code", "arrived_at", "obs_day", "alert"
    )
    routed = checkpoint(
        alerts.join(read_table(spark, data_dir, "routes"), "station_code", "semi")
    )
    periods = find_stale_periods(routed, read_table(spark, data_dir, "telemetry_posts"))
    stale_seconds = seconds_between(F.col("stale_from"), F.col("stale_until"))
    return periods.where(
        stale_seconds.isNull() | (stale_seconds > 60 * tolerated_minutes)
    )


def find_stale_periods(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Return stale periods of any duration. ``stale_until`` is exclusive, or null if still open."""
    transitions = with_preceding_max(
        _find_staleness_transitions(_build_alert_timeline(records, posts)),
        key="station_code",
        order=["at"],
        value="onset",
        name="last_onset",
    )
    periods = transitions.groupBy(
        "station_code", F.coalesce("onset", "last_onset").alias("period")
    ).agg(F.max(F.when(F.col("onset").isNull(), F.col("at"))).alias("stale_until"))
    return periods.select(
        "station_code",
        "period.stale_from",
        "stale_until",
        "period.due_alert",
        "period.shown_alert",
    )


def _build_alert_timeline(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the candidate ``due`` and ``shown`` alerts for each station and timestamp.

    Both structs sort by precedence, so their running maxima give the alerts in effect at any time.
    """
    arrival_events = records.where(F.col("obs_day").isNotNull()).select(
        "station_code",
        F.col("arrived_at").alias("at"),
        F.struct("obs_day", "sequence_no", "alert").alias("due"),
    )
    successes = posts.where(is_success(F.col("http_status"))).join(
        records, "sequence_no"
    )
    display_events = successes.select(
        "station_code",
        F.col("posted_at").alias("at"),
        F.struct("posted_at", "post_id", "alert").alias("shown"),
    )
    events = arrival_events.unionByName(display_events, allowMissingColumns=True)
    return events.groupBy("station_code", "at").agg(
        F.max("due").alias("due"), F.max("shown").alias("shown")
    )


def _find_staleness_transitions(timeline: DataFrame) -> DataFrame:
    """Find when each station becomes stale (``onset`` is set) or recovers (``onset`` is null)."""
    with_previous = with_preceding_maxima(
        timeline,
        key="station_code",
        order=["at"],
        values={"was_due": "due", "was_shown": "shown"},
    )
    due = F.greatest("due", "was_due")["alert"]
    shown = F.greatest("shown", "was_shown")["alert"]
    is_stale = _is_stale(due, shown)
    was_stale = _is_stale(F.col("was_due.alert"), F.col("was_shown.alert"))
    onset = F.struct(
        F.col("at").alias("stale_from"),
        due.alias("due_alert"),
        shown.alias("shown_alert"),
    )
    return with_previous.where(is_stale != was_stale).select(
        "station_code", "at", F.when(is_stale, onset).alias("onset")
    )


def _is_stale(due_alert: Column, shown_alert: Column) -> Column:
    return due_alert.isNotNull() & ~due_alert.eqNullSafe(shown_alert)
