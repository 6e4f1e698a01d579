"""Tests for telemetry delivery to the dashboard. All device tokens are fake."""

import json
from collections import Counter
from datetime import timedelta

import pytest

from swelter.plans.enrichment import telemetry_requests
from swelter.plans.enrichment.delivery import delivery_log
from swelter.plans.steps import send_telemetry
from swelter.sinks.dashboard import DashboardSink, SendPolicy
from swelter.sinks.output import JobOutput, read_rejects
from swelter.streaming import stream_enrich_and_deliver
from tests.fakes import FakeDashboard
from tests.rows import (
    envelope,
    record,
    make_daily_summary,
    to_sorted_tuples,
    parse_utc,
    write_tables,
)

TOKEN = "fake-secret"
ROUTES = [("A1", TOKEN)]


def write_stream_tables(
    folder, *values: str, first_number: int = 1, routes=ROUTES
) -> str:
    records = [
        record(sequence_no, value)
        for sequence_no, value in enumerate(values, first_number)
    ]
    return write_tables(folder, stream_records=records, routes=routes)


def test_posts_routed_records_once_and_rejects_others(spark, tmp_path, output):
    server = FakeDashboard(tmp_path)
    data_dir = write_stream_tables(tmp_path, envelope(), envelope("a1"), "oops")

    result_df = stream_enrich_and_deliver(
        spark,
        data_dir,
        dashboard=DashboardSink(server.connect, "https://host.test/"),
        output=output,
    )

    [call] = server.calls
    assert call["url"] == f"https://host.test/api/v1/{TOKEN}/telemetry"
    assert json.loads(call["body"]) == [
        make_daily_summary(TEMP_MED=26.5, HI=28.04, HI_ALERTA="CAUTELA")
    ]
    assert to_sorted_tuples(result_df, "sequence_no", "body") == [
        (1, call["body"]),
        (2, None),
        (3, None),
    ]
    assert to_sorted_tuples(
        read_rejects(spark, output), "stage", "reason", "value"
    ) == [
        ("decode", "malformed_json", "oops"),
        ("route", "unknown_station", envelope("a1")),
    ]


def test_restart_sends_only_new_records(spark, tmp_path, output):
    server = FakeDashboard(tmp_path)
    options = {"dashboard": DashboardSink(server.connect), "output": output}

    stream_enrich_and_deliver(spark, write_stream_tables(tmp_path), **options)
    stream_enrich_and_deliver(
        spark, write_stream_tables(tmp_path, envelope(), routes=[]), **options
    )
    data_dir = write_stream_tables(tmp_path, envelope(), first_number=2, routes=[])
    result_df = stream_enrich_and_deliver(spark, data_dir, **options)

    assert [call["sequence_no"] for call in server.calls] == [1, 2]
    assert to_sorted_tuples(result_df, "sequence_no") == [(1,), (2,)]


def test_retries_are_bounded_and_scheduled_from_arrival_time(spark, tmp_path, output):
    server = FakeDashboard(
        tmp_path, {1: [204], 2: [None, 503], 3: [500, 429, None], 4: [301] * 3}
    )
    delays = tuple(timedelta(minutes=minutes) for minutes in (0, 10, 60))
    dashboard = DashboardSink(
        server.connect, policy=SendPolicy(delays, timeout_seconds=2.5)
    )

    log_df = send_telemetry(
        spark,
        write_stream_tables(tmp_path, *[envelope()] * 4),
        dashboard=dashboard,
        output=output,
    )

    assert to_sorted_tuples(
        log_df, "sequence_no", "attempts", "http_status", "outcome"
    ) == [
        (1, 1, 204, "delivered"),
        (2, 3, 200, "delivered"),
        (3, 3, None, "post_failed"),
        (4, 3, 301, "post_failed"),
    ]
    assert to_sorted_tuples(read_rejects(spark, output), "stage", "source_id") == [
        ("post", 3),
        ("post", 4),
    ]
    assert log_df.count() == 4 and len(server.calls) == 10
    assert {call["timeout_seconds"] for call in server.calls} == {2.5}
    assert [
        call["due_unix_micros"] for call in server.calls if call["sequence_no"] == 3
    ] == [(parse_utc("2024-01-16 10:00") + delay).timestamp() * 1e6 for delay in delays]


def test_real_run_after_dry_run_posts_all_records(spark, tmp_path, output):
    server = FakeDashboard(tmp_path)
    data_dir = write_stream_tables(tmp_path, envelope())

    stream_enrich_and_deliver(spark, data_dir, output=output)
    stream_enrich_and_deliver(
        spark, data_dir, dashboard=DashboardSink(server.connect), output=output
    )

    assert [call["sequence_no"] for call in server.calls] == [1]


@pytest.mark.parametrize("max_in_flight", [None, 4])
def test_skewed_device_is_split_into_bounded_tasks_and_gets_latest_record_last(
    spark, tmp_path, monkeypatch, max_in_flight
):
    monkeypatch.setattr("swelter.operators.python_tasks.ROWS_PER_TASK", 20)
    server = FakeDashboard(tmp_path)
    dashboard = DashboardSink(
        server.connect, policy=SendPolicy(max_in_flight=max_in_flight)
    )

    send_telemetry(
        spark, write_stream_tables(tmp_path, *[envelope()] * 400), dashboard=dashboard
    )

    sequence_numbers = [call["sequence_no"] for call in server.calls]
    assert sequence_numbers[-1] == 400 and sorted(sequence_numbers) == list(
        range(1, 401)
    )
    assert max(Counter(call["task"] for call in server.calls).values()) <= 40


def test_batch_attempts_once_and_retries_skip_superseded_records(
    spark, tmp_path, output
):
    server = FakeDashboard(tmp_path, {1: [500], 3: [401] * 3, 4: [None]})
    routes = [(code, f"fake-{code}") for code in ("A1", "DEAD", "SLOW")]
    values = map(envelope, ("A1", "A1", "DEAD", "SLOW"))
    data_dir = write_stream_tables(tmp_path, *values, routes=routes)
    dashboard = DashboardSink(server.connect)

    for _ in range(2):
        result_df = stream_enrich_and_deliver(
            spark, data_dir, dashboard=dashboard, output=output
        )

    batch_log_df = delivery_log(
        JobOutput(spark, output, "stream_enrich_and_deliver")
    ).read()
    assert to_sorted_tuples(batch_log_df, "attempts") == [(1,)] * 4
    assert Counter(call["sequence_no"] for call in server.calls) == {
        1: 1,
        2: 1,
        3: 3,
        4: 2,
    }
    expected_outcomes = {
        1: "superseded",
        2: "delivered",
        3: "post_failed",
        4: "delivered",
    }
    assert to_sorted_tuples(result_df, "sequence_no", "outcome") == list(
        expected_outcomes.items()
    )
    assert to_sorted_tuples(
        read_rejects(spark, output), "stage", "source_id", "value"
    ) == [
        ("post", 1, envelope("A1")),
        ("post", 3, envelope("DEAD")),
    ]


def test_task_retry_resends_but_logs_once(spark, tmp_path):
    server = FakeDashboard(tmp_path, lose_first_task_attempt=True)
    data_dir = write_stream_tables(tmp_path, envelope())

    log_df = send_telemetry(spark, data_dir, dashboard=DashboardSink(server.connect))

    assert [call["sequence_no"] for call in server.calls] == [1, 1]
    assert to_sorted_tuples(log_df, "sequence_no", "outcome") == [(1, "delivered")]


def test_tokens_do_not_leak_to_files_or_console(spark, tmp_path, output, capfd):
    server = FakeDashboard(tmp_path, {2: [None] * 3})
    data_dir = write_stream_tables(tmp_path, envelope(), envelope(), envelope("B2"))

    stream_enrich_and_deliver(
        spark, data_dir, dashboard=DashboardSink(server.connect), output=output
    )
    telemetry_requests(spark, data_dir, output=output)

    written_rows = spark.read.parquet(
        output, recursiveFileLookup=True, pathGlobFilter="*.parquet", mergeSchema=True
    ).collect()
    n_logged = 3
    n_pending = 1
    n_retried = 2
    n_rejected = 2 + 1
    assert len(written_rows) == n_logged + n_pending + n_retried + n_rejected
    assert TOKEN not in str(written_rows) + "".join(capfd.readouterr())


def test_prints_first_ten_raw_and_enriched_records(spark, tmp_path, capsys):
    stream_enrich_and_deliver(
        spark, write_stream_tables(tmp_path, "oops", *[envelope()] * 14)
    )

    raw, enriched = capsys.readouterr().out.split("Batch 0, enriched")
    assert [line.split()[0] for line in raw.splitlines()[1:]] == [
        str(n) for n in range(1, 11)
    ]
    assert [line.split()[0] for line in enriched.splitlines()[1:]] == [
        str(n) for n in range(2, 12)
    ]
    assert "HI_ALERTA" in enriched and "HI_ALERTA" not in raw


@pytest.mark.parametrize("job", [telemetry_requests, stream_enrich_and_deliver])
def test_job_fails_on_duplicate_station_routes(spark, tmp_path, job):
    data_dir = write_stream_tables(
        tmp_path, envelope(), routes=[*ROUTES, ("A1", "fake-other")]
    )

    with pytest.raises(ValueError, match="^station 'A1' has 2 routes$"):
        job(spark, data_dir)
