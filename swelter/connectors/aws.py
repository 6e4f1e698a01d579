"""Client for Amazon Kinesis Data Streams. Requires ``boto3``.

Kinesis has no API for a shard's latest sequence number, so offsets are arrival timestamps in
milliseconds. Its sequence numbers don't fit in a bigint, so ``sequence_no`` is derived from the
record's arrival time, its shard, and its index among that shard's records in the same millisecond.
"""

import time
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa

from swelter.sources.sharded_stream import RECORD_SCHEMA

# Lag behind the current time to allow for clock skew and the delay before a record is readable.
SETTLE_DELAY_MILLIS = 2000
# Each shard is limited to five reads per second.
READ_PAUSE_SECONDS = 0.2
# Each shard ingests up to 1 MB/s, so this caps a task at 120 MB.
MILLIS_PER_TASK = 120_000

_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MILLISECOND = timedelta(milliseconds=1)
# A 41-bit millisecond timestamp with a 2020 epoch overflows in 2089.
_SEQUENCE_EPOCH_MILLIS = (
    datetime(2020, 1, 1, tzinfo=timezone.utc) - _UNIX_EPOCH
) // _MILLISECOND
_SHARD_SLOTS = 1 << 12
_RECORDS_PER_MILLI = 1 << 10


class AwsDataStream:
    """Kinesis client implementing ``ShardClient`` (consumer) and ``StreamClient`` (producer)."""

    def __init__(self, stream: str, region: str, endpoint: str | None = None, api=None):
        self._stream = stream
        self._api = api or _create_kinesis_client(region, endpoint)

    def status(self) -> str:
        summary = self._api.describe_stream_summary(StreamName=self._stream)
        return summary["StreamDescriptionSummary"]["StreamStatus"]

    def put(self, records: Sequence[tuple[str, str]]) -> list[bool]:
        entries = [
            {"PartitionKey": key, "Data": value.encode()} for key, value in records
        ]
        response = self._api.put_records(StreamName=self._stream, Records=entries)
        return ["ErrorCode" not in result for result in response["Records"]]

    def shard_ranges(self) -> dict[str, tuple[int, int]]:
        # Compute the cutoff before listing shards, so a shard created later has no older records.
        cutoff_millis = time.time_ns() // 1_000_000 - SETTLE_DELAY_MILLIS
        pages = [self._api.list_shards(StreamName=self._stream)]
        while pages[-1].get("NextToken"):
            pages.append(self._api.list_shards(NextToken=pages[-1]["NextToken"]))
        shard_ids = [shard["ShardId"] for page in pages for shard in page["Shards"]]
        if len({_shard_slot(shard_id) for shard_id in shard_ids}) < len(shard_ids):
            raise RuntimeError(f"shard numbers must differ modulo {_SHARD_SLOTS}")
        return dict.fromkeys(shard_ids, (_SEQUENCE_EPOCH_MILLIS, cutoff_millis))

    def skip_gap(self, shard_id: str, start: int, end: int) -> int:
        page = next(filter(None, self._pages(shard_id, start)), None)
        if page is None:
            return end
        resume_millis = (
            _unix_millis(page[0]["ApproximateArrivalTimestamp"]) - SETTLE_DELAY_MILLIS
        )
        return min(max(resume_millis, start), end)

    def read(self, shard_id: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
        counts_by_millis = Counter()
        for page in self._pages(shard_id, start):
            rows = []
            timestamps = [
                _unix_millis(record["ApproximateArrivalTimestamp"]) for record in page
            ]
            for millis, record in zip(timestamps, page):
                if start <= millis < end:
                    rows.append(
                        _record_to_row(
                            record, shard_id, millis, counts_by_millis[millis]
                        )
                    )
                    counts_by_millis[millis] += 1
            if rows:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            # Arrival timestamps can be slightly out of order, so read a little past the end offset.
            if timestamps and timestamps[-1] >= end + SETTLE_DELAY_MILLIS // 2:
                return

    def close(self) -> None:
        self._api.close()

    def _pages(self, shard_id: str, start: int) -> Iterator[list[dict]]:
        shard_iterator = self._api.get_shard_iterator(
            StreamName=self._stream,
            ShardId=shard_id,
            ShardIteratorType="AT_TIMESTAMP",
            Timestamp=_UNIX_EPOCH + start * _MILLISECOND,
        )["ShardIterator"]
        while True:
            response = self._api.get_records(ShardIterator=shard_iterator)
            yield response["Records"]
            shard_iterator = response.get("NextShardIterator")
            if shard_iterator is None or (
                not response["Records"] and response["MillisBehindLatest"] == 0
            ):
                return
            time.sleep(READ_PAUSE_SECONDS)


def _record_to_row(record: dict, shard_id: str, millis: int, record_index: int) -> dict:
    sequence_prefix = (millis - _SEQUENCE_EPOCH_MILLIS) * _SHARD_SLOTS + _shard_slot(
        shard_id
    )
    return {
        "sequence_no": sequence_prefix * _RECORDS_PER_MILLI + record_index,
        "shard_id": shard_id,
        "partition_key": record["PartitionKey"],
        "arrived_at": record["ApproximateArrivalTimestamp"],
        "value": record["Data"].decode(errors="replace"),
    }


def _shard_slot(shard_id: str) -> int:
    return int(shard_id.rsplit("-", 1)[1]) % _SHARD_SLOTS


def _unix_millis(timestamp: datetime) -> int:
    return (timestamp - _UNIX_EPOCH) // _MILLISECOND


def _create_kinesis_client(region: str, endpoint: str | None):
    try:
        import boto3
    except ImportError as error:
        raise ImportError("the AWS stream client needs the boto3 package") from error
    return boto3.client("kinesis", region_name=region, endpoint_url=endpoint)
