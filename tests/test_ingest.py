import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from swelter.plans.history import station_day_table
from swelter.plans.ingest import (
    fetch_failures,
    ingest_daily_observations,
    ingest_stored_day,
    read_station_catalog,
)
from swelter.plans.ingest.live import fetch_summaries, ingest_from_service
from swelter.plans.monitoring import ingest_run_report
from swelter.plans.recovery import backfill_requests, republish_lost_records
from swelter.plans.steps import publish_when_writable
from swelter.sinks.output import JobOutput, read_rejects
from swelter.sinks.record_stream import (
    RECORDS_PER_PUT,
    FolderStream,
    RecordsRefusedError,
    ServiceStream,
)
from swelter.streaming import (
    catalog_to_dashboard,
    stream_alert_changes,
    stream_enrich_records,
)
from tests.fakes import FakeStreamService, FakeWeatherService
from tests.rows import (
    ABSENT,
    envelope,
    make_df,
    make_daily_summary,
    to_sorted_tuples,
    parse_utc,
    write_tables,
)

RUN_TIME = parse_utc("2024-01-16 09:00")
DAY = date(2024, 1, 15)
DAILY_PATH = "/estacao/diaria/2024-01-15/2024-01-15/"
OUTGOING_SCHEMA = "source_id bigint, station_code string, value string"


def catalog(*codes: str | None, state: str = "PE") -> str:
    return json.dumps([{"CD_ESTACAO": code, "SG_ESTADO": state} for code in codes])


def published(spark, output: str, job_name: str) -> list[tuple[str, dict]]:
    records_df = FolderStream(JobOutput(spark, output, job_name)).read()
    return [
        (key, json.loads(value))
        for key, value in to_sorted_tuples(records_df, "partition_key", "value")
    ]


@pytest.fixture
def saved_run(tmp_path) -> str:
    """Write the tables for one ingest run and return the data directory.

    GOOD and JUNK are published, LATE arrives when the stream is not writable,
    DOWN returns an HTTP error, and MUTE has no response.
    """
    late_response_time = parse_utc("2024-01-16 10:00")
    return write_tables(
        tmp_path,
        ingest_runs=[(1, RUN_TIME)],
        catalog_responses=[
            (1, 1, "T", RUN_TIME, 200, catalog("GOOD", "JUNK", "LATE", "DOWN", "MUTE")),
            (2, 1, "M", RUN_TIME, 200, "<html>"),
        ],
        daily_responses=[
            (
                11,
                1,
                "GOOD",
                DAY,
                RUN_TIME,
                200,
                json.dumps([make_daily_summary(DC_NOME=ABSENT, UF="PE")]),
            ),
            (
                12,
                1,
                "JUNK",
                DAY,
                RUN_TIME,
                200,
                json.dumps([make_daily_summary(UMID_MED="7,5")]),
            ),
            (
                13,
                1,
                "LATE",
                DAY,
                late_response_time,
                200,
                json.dumps([make_daily_summary()]),
            ),
            (14, 1, "DOWN", DAY, RUN_TIME, 503, "try later"),
        ],
        stream_status=[
            (1, RUN_TIME, "UPDATING"),
            (2, late_response_time, "ACTIVE"),
            (3, late_response_time, "DELETING"),
        ],
        stream_records=[],
        # Dummy token used only for testing.
        routes=[("GOOD", "fake-token")],
    )


def test_saved_run_publishes_six_fields_and_rejects_failures(spark, saved_run, output):
    ingest_daily_observations(spark, saved_run, output=output)

    assert published(spark, output, "ingest_daily_observations") == [
        ("GOOD", {"GOOD": make_daily_summary(DC_NOME=None)}),
        ("JUNK", {"JUNK": make_daily_summary(UMID_MED="7,5")}),
    ]
    rejects_df = read_rejects(spark, output)
    assert to_sorted_tuples(rejects_df, "stage", "reason", "station_code") == [
        ("catalog", "bad_body", None),
        ("daily", "http_error", "DOWN"),
        ("daily", "no_response", "MUTE"),
        ("publish", "stream_not_writable", "LATE"),
    ]
    assert json.loads(rejects_df.where("stage = 'publish'").first().value) == {
        "LATE": make_daily_summary()
    }


def test_time_zone_determines_target_day_and_matching_responses(spark, saved_run):
    listings_df = ingest_daily_observations(
        spark, saved_run, time_zone="Pacific/Honolulu"
    )

    assert set(to_sorted_tuples(listings_df, "target_day", "outcome")) == {
        (date(2024, 1, 14), "no_response")
    }


def test_failed_requests_are_rejected_with_response_body(spark, saved_run, output):
    fetch_failures(spark, saved_run, output=output)
    read_station_catalog(spark, saved_run, output=output)

    assert to_sorted_tuples(
        read_rejects(spark, output), "job", "stage", "source_id", "value"
    ) == [
        ("fetch_failures", "catalog", 2, "<html>"),
        ("fetch_failures", "daily", 14, "try later"),
        ("read_station_catalog", "catalog", 2, "<html>"),
    ]


def test_producer_and_consumer_share_rejects_table(spark, saved_run, output):
    deliveries_df = catalog_to_dashboard(spark, saved_run, output=output)

    assert to_sorted_tuples(deliveries_df, "station_code", "outcome") == [
        ("GOOD", "delivered"),
        ("JUNK", "bad_number"),
    ]
    stages = {
        stage for (stage,) in to_sorted_tuples(read_rejects(spark, output), "stage")
    }
    assert stages == {"catalog", "daily", "publish", "decode"}


def test_pipeline_restart_does_not_publish_duplicates(spark, saved_run, output):
    for _ in range(2):
        deliveries_df = catalog_to_dashboard(spark, saved_run, output=output)

    assert to_sorted_tuples(deliveries_df, "station_code") == [("GOOD",), ("JUNK",)]
    assert len(published(spark, output, "ingest_daily_observations")) == 2


def test_rejected_records_are_not_reported_as_published(
    spark, saved_run, awkward_dir, tmp_path
):
    unwritable_stream = ServiceStream(FakeStreamService(tmp_path, "DELETING").connect)

    listings_df = ingest_daily_observations(spark, saved_run, stream=unwritable_stream)
    responses_df = publish_when_writable(spark, saved_run, stream=unwritable_stream)

    assert (
        to_sorted_tuples(listings_df, "outcome", "value")[2:]
        == [("stream_not_writable", None)] * 3
    )
    assert to_sorted_tuples(responses_df, "reason") == [("stream_not_writable",)] * 3
    for job, data_dir in (
        (republish_lost_records, saved_run),
        (ingest_stored_day, awkward_dir),
    ):
        with pytest.raises(RecordsRefusedError):
            job(spark, data_dir, stream=unwritable_stream)


@pytest.mark.parametrize("partitions", [1, 16])
def test_publish_assigns_one_shard_per_station_and_preserves_order(
    spark, output, settings, partitions
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    messages = [
        (
            code,
            envelope(
                code, TEMP_MED=20 + 15 * (day % 2), DT_MEDICAO=f"2024-01-{day:02d}"
            ),
        )
        for day in range(1, 21)
        for code in "ABCDE"
    ]
    records_df = make_df(
        spark,
        OUTGOING_SCHEMA,
        [(7 * i, *message) for i, message in enumerate(messages)],
    )
    job_output = JobOutput(spark, output, "producer")

    FolderStream(job_output).publish(records_df.repartition(partitions))

    stream_df = FolderStream(job_output).read()
    assert to_sorted_tuples(stream_df, "sequence_no", "value") == [
        (i, message[1]) for i, message in enumerate(messages)
    ]
    assert stream_df.select("partition_key", "shard_id").distinct().count() == 5
    changes_df = stream_alert_changes(spark, job_output.path(""))
    assert to_sorted_tuples(changes_df, "sequence_no") == [(i,) for i in range(100)]


def test_duplicate_json_keys_parse_regardless_of_session_config(spark, tmp_path):
    body = '[{"CD_ESTACAO": "A1", "SG_ESTADO": "PE", "UF": 1, "UF": 2}, {"CD_ESTACAO": "B2"}]'
    data_dir = write_tables(
        tmp_path, catalog_responses=[(1, 1, "T", RUN_TIME, 200, body)]
    )
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")

    assert to_sorted_tuples(read_station_catalog(spark, data_dir), "station_code") == [
        ("A1",),
        ("B2",),
    ]


def test_lost_records_are_republished(spark, saved_run, output):
    republish_lost_records(spark, saved_run, output=output)

    keys = [key for key, _ in published(spark, output, "republish_lost_records")]
    assert keys == ["GOOD", "JUNK", "LATE"]


def test_each_stored_run_appends_its_target_day_to_stream(spark, awkward_dir, output):
    for run_time in (
        parse_utc("2024-01-16 02:59"),
        parse_utc("1990-01-01"),
        parse_utc("2024-01-16 03:00"),
    ):
        ingest_stored_day(spark, awkward_dir, run_time=run_time, output=output)

    stream_df = FolderStream(JobOutput(spark, output, "ingest_stored_day")).read()
    sequence_numbers, days = zip(
        *(
            (sequence_no, json.loads(value)[key]["DT_MEDICAO"])
            for sequence_no, key, value in to_sorted_tuples(
                stream_df, "sequence_no", "partition_key", "value"
            )
        )
    )
    assert len(set(sequence_numbers)) == len(sequence_numbers)
    assert list(days) == sorted(days) and set(days) == {"2024-01-14", "2024-01-15"}


def test_run_time_requires_utc_offset(spark, awkward_dir):
    with pytest.raises(ValueError, match="UTC offset"):
        ingest_stored_day(spark, awkward_dir, run_time=datetime(2024, 1, 16))


def test_live_run_tolerates_failures_and_sends_one_request_per_listing(
    spark, tmp_path, output
):
    service = FakeWeatherService(
        tmp_path,
        {
            "/estacoes/T": (200, catalog("BOTH", "EMPTY", "DOWN", None)),
            "/estacoes/M": (200, catalog("BOTH")),
            "/estacoes/B": (200, catalog("ELSEWHERE", state="BA")),
            DAILY_PATH
            + "BOTH": (
                200,
                json.dumps([make_daily_summary(), make_daily_summary(TEMP_MED="99")]),
            ),
            DAILY_PATH + "EMPTY": (200, "[]"),
        },
    )

    rejects_df = ingest_from_service(
        service.connect,
        JobOutput(spark, output, "ingest"),
        RUN_TIME,
        station_types=list("TMBX"),
    )

    assert (
        published(spark, output, "ingest")
        == [("BOTH", {"BOTH": make_daily_summary()})] * 2
    )
    assert to_sorted_tuples(rejects_df, "stage", "reason", "station_code") == [
        ("catalog", "no_reply", None),
        ("catalog", "no_station_code", None),
        ("daily", "empty_response", "EMPTY"),
        ("daily", "no_reply", "DOWN"),
    ]
    assert len(service.calls) == 4 + 4


def test_live_run_output_is_readable_by_downstream_jobs(spark, tmp_path, output):
    responses = {
        "/estacoes/T": (200, catalog("A1")),
        DAILY_PATH + "A1": (200, json.dumps([make_daily_summary()])),
    }
    service = FakeWeatherService(tmp_path, responses)
    job_output = JobOutput(spark, output, "ingest")

    for run_time in (RUN_TIME, parse_utc("2024-01-17 09:00")):
        ingest_from_service(service.connect, job_output, run_time)

    data_dir = job_output.path("")
    next_day = date(2024, 1, 16)
    runs = to_sorted_tuples(
        ingest_run_report(spark, data_dir), "target_day", "stations_served"
    )
    assert runs == [(DAY, 1), (next_day, 0)]
    assert (
        len(set(to_sorted_tuples(fetch_failures(spark, data_dir), "stage", "call_id")))
        == 3
    )
    assert to_sorted_tuples(backfill_requests(spark, data_dir), "first_day") == [
        (next_day,)
    ]
    for downstream_job in (station_day_table, stream_enrich_records):
        assert to_sorted_tuples(
            downstream_job(spark, data_dir), "obs_day", "heat_index"
        ) == [(DAY, 28.04)]


@pytest.mark.parametrize("calls_per_core", [0.25, 3])
def test_fetch_runs_concurrently_up_to_max_in_flight(
    spark, tmp_path, output, calls_per_core
):
    limit = max(2, int(calls_per_core * spark.sparkContext.defaultParallelism))
    service = FakeWeatherService(tmp_path, {}, seconds_per_call=0.3)
    stations_df = spark.range(4 * limit).selectExpr(
        "id AS catalog_pos", "'SAME' AS station_code"
    )

    job_output = JobOutput(spark, output, "fetch")
    responses_df = fetch_summaries(
        stations_df, F.lit(DAY), service.connect, job_output, max_in_flight=limit
    )

    assert (
        responses_df.count() == responses_df.count() == len(service.calls) == 4 * limit
    )
    intervals = [(call["started"], call["ended"]) for call in service.calls]
    peak_concurrency = max(
        sum(start <= timestamp < end for start, end in intervals)
        for timestamp, _ in intervals
    )
    assert limit / 2 < peak_concurrency <= limit


@pytest.mark.parametrize("state", ["CREATING", "DELETING", None])
def test_publish_skips_puts_when_stream_is_not_writable(spark, tmp_path, state):
    service = FakeStreamService(tmp_path, state)

    rejects_df = ServiceStream(service.connect).publish(
        make_df(spark, OUTGOING_SCHEMA, [(1, "A1", "{}")])
    )

    assert to_sorted_tuples(rejects_df, "reason", "value") == [
        ("stream_not_writable", "{}")
    ]
    assert service.calls == []


def test_failed_puts_are_retried_then_rejected(spark, tmp_path):
    service = FakeStreamService(tmp_path, "UPDATING", refusals={"SLOW": 2, "DEAD": 99})
    records_df = make_df(
        spark, OUTGOING_SCHEMA, [(1, "FINE", "a"), (2, "SLOW", "b"), (3, "DEAD", "c")]
    )

    rejects_df = ServiceStream(service.connect, pauses_seconds=(0, 0, 0)).publish(
        records_df
    )

    assert to_sorted_tuples(rejects_df, "station_code", "reason") == [
        ("DEAD", "put_failed")
    ]
    stored_records = sorted(
        record for call in service.calls for record in call["stored"]
    )
    assert stored_records == [["FINE", "a"], ["SLOW", "b"]]


def test_put_batch_size_stays_within_service_limit(spark, tmp_path):
    service = FakeStreamService(tmp_path)
    record_count = 2 * RECORDS_PER_PUT * spark.sparkContext.defaultParallelism
    records_df = make_df(
        spark, OUTGOING_SCHEMA, [(i, "A1", "{}") for i in range(record_count)]
    )

    ServiceStream(service.connect).publish(records_df)

    batch_sizes = [len(call["stored"]) for call in service.calls]
    assert sum(batch_sizes) == record_count and max(batch_sizes) == RECORDS_PER_PUT


def test_hot_key_is_published_in_order_with_bounded_task_size(spark, tmp_path):
    service = FakeStreamService(tmp_path)
    rows = [(i, "A1", str(i)) for i in range(90)]

    ServiceStream(service.connect, records_per_round=40).publish(
        make_df(spark, OUTGOING_SCHEMA, rows).repartition(7)
    )

    assert [
        int(value) for call in service.calls for _, value in call["stored"]
    ] == list(range(90))
    assert len({call["task"] for call in service.calls}) == 3
