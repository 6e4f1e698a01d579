"""Test the real clients against in-process fakes of the libraries they call. No ports are opened."""

import io
import time
from datetime import timedelta
from types import SimpleNamespace

import pyarrow as pa
import pytest
import requests

from swelter.connectors import aws
from swelter.connectors.aws import AwsDataStream
from swelter.connectors.web import HttpDashboard, HttpWeatherService
from swelter.sinks.dashboard import Request
from swelter.sources.sharded_stream import ShardReader
from tests.rows import parse_utc

START = parse_utc("2024-01-16 10:00")
START_MILLIS = int(START.timestamp()) * 1000


class RecordingAdapter(requests.adapters.BaseAdapter):
    def __init__(self, status: int, content: bytes = b""):
        self.status = status
        self.content = content
        self.sent = []

    def send(self, request, timeout=None, **_):
        self.sent.append(
            SimpleNamespace(request=request, timeout=timeout, at=time.time())
        )
        response = requests.Response()
        response.status_code, response.raw = self.status, io.BytesIO(self.content)
        return response

    def session(self) -> requests.Session:
        session = requests.Session()
        session.mount("https://", self)
        return session


class PagedStreamApi:
    """Fake Kinesis API that pages shards singly and records in pairs, with an empty page after each pair."""

    def __init__(self, arrivals: dict[str, list[int]]):
        self.arrivals = arrivals

    def close(self):
        pass

    def describe_stream_summary(self, **_):
        return {"StreamDescriptionSummary": {"StreamStatus": "ACTIVE"}}

    def put_records(self, **request):
        results = [
            {} if entry["Data"] else {"ErrorCode": "Busy"}
            for entry in request["Records"]
        ]
        return {"Records": results}

    def list_shards(self, **request):
        page = int(request.get("NextToken", 0))
        pagination = (
            {"NextToken": str(page + 1)} if page + 1 < len(self.arrivals) else {}
        )
        return {"Shards": [{"ShardId": list(self.arrivals)[page]}]} | pagination

    def get_shard_iterator(self, **request):
        records = [
            {
                "ApproximateArrivalTimestamp": arrived_at,
                "PartitionKey": "k",
                "Data": f"ç{index}".encode(),
            }
            for index, millis in enumerate(self.arrivals[request["ShardId"]])
            if (arrived_at := START + timedelta(milliseconds=millis))
            >= request["Timestamp"]
        ]
        pages = [
            page
            for offset in range(0, len(records), 2)
            for page in (records[offset : offset + 2], [])
        ]
        return {"ShardIterator": pages or [[]]}

    def get_records(self, **request):
        page, *remaining_pages = request["ShardIterator"]
        return {
            "Records": page,
            "NextShardIterator": remaining_pages,
            "MillisBehindLatest": len(remaining_pages),
        }


def test_weather_client_decodes_utf8_and_sets_timeout():
    adapter = RecordingAdapter(503, '["CHÃ"]'.encode("utf-8-sig"))

    response = HttpWeatherService("https://host.test/", 4, adapter.session()).get(
        "/estacoes/T"
    )

    [call] = adapter.sent
    assert response == (503, '["CHÃ"]')
    assert (call.request.url, call.timeout) == ("https://host.test/estacoes/T", 4)


def test_dashboard_request_waits_until_scheduled_time():
    adapter = RecordingAdapter(202)
    due_at = time.time() + 0.2
    request = Request(7, "https://host.test/telemetry", '["CHÃ"]', int(due_at * 1e6))

    status = HttpDashboard(adapter.session()).post(request, timeout_seconds=3)

    [call] = adapter.sent
    assert (status, call.request.body, call.timeout) == (202, '["CHÃ"]'.encode(), 3)
    assert call.request.headers["Idempotency-Key"] == "7"
    assert call.at >= due_at - 0.001


def test_overdue_retry_respects_minimum_backoff():
    adapter = RecordingAdapter(401)
    client = HttpDashboard(adapter.session(), least_pause=timedelta(seconds=0.5))

    start_time = time.time()
    for sequence_no in (1, 2, 1):
        client.post(
            Request(sequence_no, "https://host.test/telemetry", "[]", 0),
            timeout_seconds=3,
        )

    _, other_elapsed, retry_elapsed = (call.at - start_time for call in adapter.sent)
    assert other_elapsed < 0.5 <= retry_elapsed


def test_shard_backlog_is_partitioned_from_first_record(monkeypatch):
    monkeypatch.setattr(aws, "READ_PAUSE_SECONDS", 0)
    arrivals = [*range(0, 300_000, 10_000), 86_400_000]
    client = AwsDataStream(
        "name", "region", api=PagedStreamApi({"shardId-000": arrivals})
    )
    reader = ShardReader(lambda: client, True, aws.MILLIS_PER_TASK)

    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())

    assert [sum(map(len, reader.read(partition))) for partition in partitions] == [
        12,
        12,
        6,
        1,
    ]


def test_adjacent_ranges_return_each_record_once_with_stable_sequence_no(monkeypatch):
    monkeypatch.setattr(aws, "READ_PAUSE_SECONDS", 0)
    arrivals = {"shardId-000": [0, 5, 5, 5, 9, 20, 9000], "shardId-001": [5, 10]}
    client = AwsDataStream("name", "region", api=PagedStreamApi(arrivals))

    def read_range(start: int, end: int) -> list[dict]:
        batches = [
            batch
            for shard_id in client.shard_ranges()
            for batch in client.read(shard_id, START_MILLIS + start, START_MILLIS + end)
        ]
        return pa.Table.from_batches(batches).sort_by("sequence_no").to_pylist()

    all_rows = read_range(0, 21)
    assert read_range(0, 5) + read_range(5, 10) + read_range(10, 21) == all_rows
    assert [row["value"] for row in all_rows] == [
        "ç0",
        "ç1",
        "ç2",
        "ç3",
        "ç0",
        "ç4",
        "ç1",
        "ç5",
    ]
    assert len({row["sequence_no"] for row in all_rows}) == 8


def test_rejects_colliding_shard_numbers():
    api = PagedStreamApi({"shardId-000001": [], "shardId-004097": []})

    with pytest.raises(RuntimeError, match="shard numbers"):
        AwsDataStream("name", "region", api=api).shard_ranges()


def test_put_reports_success_per_record():
    client = AwsDataStream("name", "region", api=PagedStreamApi({}))

    assert client.status() == "ACTIVE"
    assert client.put([("A1", "{}"), ("B2", "")]) == [True, False]
