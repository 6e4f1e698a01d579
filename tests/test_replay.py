import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from swelter import sql
from swelter.operators import selection
from swelter.plans.enrichment.delivery import delivery_log
from swelter.sinks.dashboard import DashboardSink, SendPolicy
from swelter.sinks.output import JobOutput, read_rejects
from swelter.streaming import queries, replay, replay_history_in_order
from tests.comparison import assert_same_rows, run_sql
from tests.fakes import FakeDashboard
from tests.rows import to_sorted_tuples, parse_utc, write_tables

# Dummy tokens for testing.
ROUTES = [("A1", "fake-shared"), ("A2", "fake-shared")]


def make_observation(position: int, station_code: str, obs_date: str) -> tuple:
    fetched_at = parse_utc("2024-03-01") + timedelta(minutes=position)
    return (
        position,
        station_code,
        station_code,
        obs_date,
        30.0,
        25.0,
        35.0,
        50.0,
        fetched_at,
    )


def get_received_dates(dashboard: FakeDashboard, station_code: str) -> list[str]:
    bodies = [json.loads(call["body"])[0] for call in dashboard.calls]
    return [body["DT_MEDICAO"] for body in bodies if body["DC_NOME"] == station_code]


def test_replay_matches_sql_definition(spark, data_dir):
    replayed_df = replay_history_in_order(spark, data_dir, shards=3)

    expected = run_sql(sql.load_definition("replayed_station_days"), data_dir)
    assert_same_rows(replayed_df.drop("shard_id"), expected)
    shard_assignments = to_sorted_tuples(
        replayed_df.select("station_code", "shard_id").distinct()
    )
    assert len(dict(shard_assignments)) == len(shard_assignments)
    assert set(dict(shard_assignments).values()) == {"shard-0", "shard-1", "shard-2"}


def test_dashboard_receives_station_days_in_order_without_duplicates(
    spark, tmp_path, output
):
    days = [f"2024-01-{day:02d}" for day in range(2, 30)]
    newest_first = [(code, day) for day in reversed(days) for code in ("A1", "A2")]
    invalid_rows = [("A1", "2024-02-30"), ("UNROUTED", days[0])]
    observations = [
        make_observation(i, *row) for i, row in enumerate(newest_first + invalid_rows)
    ]
    data_dir = write_tables(
        tmp_path / "data", observations=observations * 2, routes=ROUTES
    )
    fake_dashboard = FakeDashboard(tmp_path)
    sink = DashboardSink(fake_dashboard.connect, policy=SendPolicy(max_in_flight=64))

    replay_history_in_order(spark, data_dir, dashboard=sink, output=output)
    late_and_new_rows = [
        make_observation(900, "A1", "2024-01-01"),
        make_observation(901, "A1", "2024-01-30"),
    ]
    write_tables(tmp_path / "data", observations=late_and_new_rows)
    replayed_df = replay_history_in_order(
        spark, data_dir, dashboard=sink, output=output
    )

    assert get_received_dates(fake_dashboard, "A1") == [*days, "2024-01-30"]
    assert get_received_dates(fake_dashboard, "A2") == days
    received_rows = to_sorted_tuples(
        replayed_df.where(F.col("station_code") == "A1"), "received_no", "obs_day"
    )
    assert [day.isoformat() for _, day in received_rows] == get_received_dates(
        fake_dashboard, "A1"
    )
    assert to_sorted_tuples(read_rejects(spark, output), "reason", "station_code") == [
        ("bad_date", "A1"),
        ("superseded", "A1"),
        ("unknown_station", "UNROUTED"),
    ]


def test_large_replay_runs_in_batches_without_copying_stream(
    spark, tmp_path, output, monkeypatch
):
    codes = [f"A{i}" for i in range(200 * spark.sparkContext.defaultParallelism)]
    station_days = [(code, f"2024-01-0{day}") for day in (3, 2, 1) for code in codes]
    observations = [
        make_observation(i, *row)
        for i, row in enumerate(station_days + station_days[:1] * 50)
    ]
    routes = [(code, f"fake-{code}") for code in codes]
    data_dir = write_tables(tmp_path / "data", observations=observations, routes=routes)
    monkeypatch.setattr(queries, "RECORDS_PER_CORE", 500)
    monkeypatch.setattr(replay, "RECORDS_PER_TASK", 400)
    monkeypatch.setattr(selection, "CROWDED_ROWS", 10)
    monkeypatch.delattr(queries, "_cut")

    replayed_df = replay_history_in_order(spark, data_dir, output=output)

    sequence_df = replayed_df.select(
        "station_code", F.day("obs_day"), "stream_no", "received_no"
    )
    assert to_sorted_tuples(sequence_df) == sorted(
        (code, *[day] * 3) for code in codes for day in (1, 2, 3)
    )
    log = delivery_log(JobOutput(spark, output, "replay_history_in_order.dry-run"))
    assert log.last_batch_id() == 1


def test_resumed_replay_delivers_pending_days_before_newer_ones(
    spark, tmp_path, output, monkeypatch
):
    def simulate_crash(*_, **__):
        raise OSError("power cut")

    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    observations = [make_observation(i, "A1", day) for i, day in enumerate(days)]
    data_dir = write_tables(
        tmp_path / "data", observations=observations[:2], routes=ROUTES
    )
    fake_dashboard = FakeDashboard(tmp_path)
    options = {"dashboard": DashboardSink(fake_dashboard.connect), "output": output}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(replay, "deliver_stream", simulate_crash)
        replay_history_in_order(spark, data_dir, **options)

    write_tables(tmp_path / "data", observations=observations[2:])
    replayed_df = replay_history_in_order(spark, data_dir, **options)

    assert get_received_dates(fake_dashboard, "A1") == days
    assert to_sorted_tuples(replayed_df, "stream_no", "received_no") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
