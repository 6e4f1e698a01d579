"""Check that streaming results are independent of batch boundaries, restarts and replays."""

from datetime import date
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from swelter import sql, streaming
from swelter.sinks.output import JobOutput, read_rejects
from swelter.sinks.tables import DeltaTable
from swelter.sources.sharded_stream import ShardReader, read_shards
from swelter.streaming.archive import read_archived_records, start_archiving
from swelter.streaming.first_records import warnings_log
from swelter.streaming.windows import late_records_log
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_same_rows, run_sql
from tests.fakes import FakeShards
from tests.rows import envelope, record, to_sorted_tuples, parse_utc, write_tables

STREAM_JOBS = [name for name in streaming.__all__ if name.startswith("stream_")]
ORDERED_JOBS = [
    "stream_alert_changes",
    "stream_drop_repeats",
    "stream_heat_wave_warnings",
]
ORDER_INDEPENDENT_JOBS = [
    "stream_delivery_confirmation",
    "stream_hourly_alert_counts",
    "stream_latest_per_station",
    "stream_silent_stations",
    "stream_three_day_peak",
]


def fail_before_committing(monkeypatch) -> None:
    """Make each query fail after writing its micro-batch but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handle_batch):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, handle_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def make_daily_record(
    sequence_no: int, day: int, mean: float = 35, arrived_at: str = "2024-01-16"
) -> tuple:
    return record(
        sequence_no,
        envelope(TEMP_MED=mean, DT_MEDICAO=f"2024-01-{day:02d}"),
        arrived_at,
    )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_restarts_and_batch_replay_do_not_change_results(
    spark, tmp_path, output, monkeypatch, name
):
    job = getattr(streaming, name)
    tables = generate_edge_case_tables(seed=1)
    records = tables["stream_records"]
    posts = tables["telemetry_posts"]
    if name in ORDER_INDEPENDENT_JOBS:
        records = records[::-2] + records[::2]
    data_dir = write_tables(
        tmp_path, stations=tables["stations"], routes=tables["routes"]
    )

    write_tables(tmp_path, stream_records=records[:300], telemetry_posts=posts[:900])
    job(spark, data_dir, output=output)
    write_tables(
        tmp_path, stream_records=records[300:550], telemetry_posts=posts[900:1000]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        fail_before_committing(patch)
        job(spark, data_dir, output=output)
    write_tables(tmp_path, stream_records=records[550:], telemetry_posts=posts[1000:])

    assert_same_rows(
        job(spark, data_dir, output=output),
        run_sql(sql.load_definition(name), data_dir),
    )


def write_interleaved_backlog(data_dir) -> str:
    records = generate_edge_case_tables()["stream_records"]
    for offset in range(3):
        write_tables(data_dir, stream_records=records[offset::3])
    return str(data_dir)


def test_order_independent_backlog_is_batched_by_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("swelter.sources.tables.BATCH_BYTES_PER_CORE", 1)
    data_dir = write_interleaved_backlog(tmp_path)

    result_df = streaming.stream_enrich_records(spark, data_dir, output=data_dir)

    assert len(list(tmp_path.glob("stream_enrich_records/*/batch_id=*"))) == 3
    assert_same_rows(
        result_df, run_sql(sql.load_definition("stream_enrich_records"), data_dir)
    )


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_ordered_backlog_commits_each_range_separately(
    spark, tmp_path, monkeypatch, name
):
    data_dir = write_interleaved_backlog(tmp_path)
    cores = spark.sparkContext.defaultParallelism
    records_per_core = len(generate_edge_case_tables()["stream_records"]) / cores / 2.5
    monkeypatch.setattr("swelter.streaming.queries.RECORDS_PER_CORE", records_per_core)
    original_add = DeltaTable.add
    attempted_batch_ids = []

    def fail_on_second_range(table, changes, batch_id):
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            raise RuntimeError("power cut")
        original_add(table, changes, batch_id)

    monkeypatch.setattr(DeltaTable, "add", fail_on_second_range)
    with pytest.raises(StreamingQueryException, match="power cut"):
        getattr(streaming, name)(spark, data_dir, output=data_dir)
    result_df = getattr(streaming, name)(spark, data_dir, output=data_dir)

    assert attempted_batch_ids == [0, 1, 1, 2]
    assert_same_rows(result_df, run_sql(sql.load_definition(name), data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_per_station",
        "stream_silent_stations",
        "stream_delivery_confirmation",
    ],
)
def test_small_batch_does_not_rewrite_history(spark, tmp_path, output, name):
    def run_and_measure_output(sequence_nos: range, day: str) -> int:
        codes = (
            sha256(b"%d" % (sequence_no % 20_000)).hexdigest()
            for sequence_no in sequence_nos
        )
        records = [
            record(sequence_no, envelope(code), day)
            for sequence_no, code in zip(sequence_nos, codes)
        ]
        data_dir = write_tables(tmp_path, stream_records=records, telemetry_posts=[])
        getattr(streaming, name)(spark, data_dir, output=output)
        return sum(file.stat().st_size for file in Path(output).rglob("*.parquet"))

    history_bytes = run_and_measure_output(range(20_000), "2024-01-16")

    assert (
        run_and_measure_output(range(20_000, 20_100), "2024-01-17") - history_bytes
        < history_bytes / 50
    )


def test_warning_is_written_by_batch_that_completes_heat_wave(spark, tmp_path, output):
    batches = [
        [make_daily_record(1, 3), make_daily_record(2, 1)],
        [
            make_daily_record(3, 2, mean=33),
            make_daily_record(4, 2, mean=20),
            make_daily_record(5, 4, mean=20),
        ],
        [make_daily_record(6, 2), make_daily_record(7, 4)],
    ]
    for batch in batches:
        data_dir = write_tables(tmp_path, stream_records=batch)
        streaming.stream_heat_wave_warnings(spark, data_dir, output=output)

    warnings_df = warnings_log(
        JobOutput(spark, output, "stream_heat_wave_warnings")
    ).read()
    assert to_sorted_tuples(warnings_df, "obs_day", "completed_by", "batch_id") == [
        (date(2024, 1, 3), 3, 1)
    ]


def test_records_without_valid_date_are_rejected(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, stream_records=[make_daily_record(1, 32), record(2, "{}")]
    )

    assert streaming.stream_drop_repeats(spark, data_dir, output=output).isEmpty()
    rejects = to_sorted_tuples(read_rejects(spark, output), "source_id", "reason")
    assert rejects == [(1, "bad_date"), (2, "empty_envelope")]


def test_lateness_depends_only_on_per_record_arrival_delay(spark, tmp_path, output):
    future_record = record(1, envelope("B2", DT_MEDICAO="2099-01-01"))
    boundary_records = [
        make_daily_record(2, 1, 30, "2024-01-08 23:59"),
        make_daily_record(3, 1, 40, "2024-01-09"),
    ]
    for batch in ([future_record], boundary_records):
        data_dir = write_tables(tmp_path, stream_records=batch)
        peaks_df = streaming.stream_three_day_peak(spark, data_dir, output=output)

    assert (
        to_sorted_tuples(peaks_df.where("station_code = 'A1'"), "record_count")
        == [(1,)] * 3
    )
    late_df = late_records_log(JobOutput(spark, output, "stream_three_day_peak")).read()
    assert to_sorted_tuples(late_df, "sequence_no") == [(3,)]


def test_post_timestamped_before_arrival_does_not_mask_later_posts(
    spark, tmp_path, output
):
    def make_post(post_id: int, time_of_day: str) -> tuple:
        return post_id, 1, parse_utc(f"2024-01-16 {time_of_day}"), 200, 5

    batches = [
        ([], [make_post(1, "10:29"), make_post(2, "10:38")]),
        ([record(1, envelope(), "2024-01-16 10:30")], []),
        ([], [make_post(3, "10:41"), make_post(4, "10:33")]),
    ]
    confirmations = []
    for records, posts in batches:
        data_dir = write_tables(tmp_path, stream_records=records, telemetry_posts=posts)
        result_df = streaming.stream_delivery_confirmation(
            spark, data_dir, output=output
        )
        confirmations.append(to_sorted_tuples(result_df, "confirmed_at"))

    assert confirmations == [
        [],
        [(parse_utc("2024-01-16 10:38"),)],
        [(parse_utc("2024-01-16 10:33"),)],
    ]


@pytest.mark.parametrize(
    "name", ["stream_hourly_alert_counts", "stream_delivery_confirmation"]
)
def test_late_records_are_not_dropped(spark, tmp_path, output, name):
    write_tables(
        tmp_path, stations=[], telemetry_posts=[(1, 1, parse_utc("2024-01-20"), 200, 5)]
    )
    for sequence_no, arrived_at in enumerate(
        ("2024-01-20", "2024-01-21", "2020-01-02")
    ):
        data_dir = write_tables(
            tmp_path, stream_records=[record(sequence_no, envelope(), arrived_at)]
        )
        result_df = getattr(streaming, name)(spark, data_dir, output=output)

    assert result_df.count() == 3


def test_existing_output_without_checkpoint_raises(spark, tmp_path, output):
    job_output = JobOutput(spark, output, "stream_enrich_records")
    job_output.log("enriched_records", "id bigint").append(spark.range(1))
    data_dir = write_tables(tmp_path, stream_records=[])

    with pytest.raises(FileExistsError, match="no saved position"):
        streaming.stream_enrich_records(spark, data_dir, output=output)


def test_starting_query_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll

    data_dir = write_tables(tmp_path, stream_records=[], stations=[])
    streaming.stream_hourly_alert_counts(spark, data_dir)

    assert spark.conf.getAll == original_conf


def test_consumer_starts_at_latest_offset_then_resumes_from_checkpoint(
    spark, tmp_path, output
):
    service = FakeShards(tmp_path)
    job_output = JobOutput(spark, output, "archive")
    stream_df = read_shards(spark, service.connect, max_positions_per_task=2)

    def run_until_caught_up() -> list[tuple]:
        query = start_archiving(stream_df, job_output, interval="100 milliseconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return to_sorted_tuples(
            read_archived_records(job_output), "sequence_no", "value"
        )

    service.arrive("old", 1, 2)
    assert run_until_caught_up() == []

    service.arrive("old", 3, 4, 5)
    service.arrive("new", 6)
    assert run_until_caught_up() == [
        (sequence_no, f"v\n{sequence_no}") for sequence_no in (3, 4, 5, 6)
    ]


def test_backlog_is_partitioned_from_earliest_offset(tmp_path):
    service = FakeShards(tmp_path)
    service.arrive("hot", *range(5))
    reader = ShardReader(service.connect, from_oldest=True, max_positions_per_task=2)

    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())

    assert [partition.value for partition in partitions] == [
        ("hot", 0, 2),
        ("hot", 2, 4),
        ("hot", 4, 5),
    ]
    assert reader.partitions(reader.latestOffset(), reader.latestOffset()) == []
