"""Publish station records to a folder or a streaming service.

Input records have ``source_id``, ``station_code`` and ``value`` columns, and may have others. The
station code is the partition key: all records for a station go to one shard, ordered by
``source_id``. Each publish call appends after the previous one.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.operators.python_tasks import ParallelMap, call_service, call_or_default
from swelter.operators.running import with_row_index, with_row_index_per_key
from swelter.sinks.output import JobOutput, as_rejects
from swelter.sources.tables import SCHEMAS, stream_folder
from swelter.workspace import checkpoint

# Stream states that accept writes.
WRITABLE_STATES = ("ACTIVE", "UPDATING")
NOT_WRITABLE = "stream_not_writable"
PUT_FAILED = "put_failed"

RECORDS_PER_PUT = 500


class RecordsRefusedError(RuntimeError):
    """Some records failed to publish. The full records are saved in the rejects table."""


class RecordStream(Protocol):
    def publish(self, records: DataFrame) -> DataFrame:
        """Write all records synchronously and return the rejected ones with a ``reason``."""


class StreamClient(Protocol):
    def status(self) -> str | None: ...

    def put(self, records: Sequence[tuple[str, str]]) -> Sequence[bool]:
        """Append (partition key, value) pairs and return a success flag for each."""

    def close(self) -> None: ...


def publish_valid_records(
    stream: RecordStream, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Publish the stored rows with a null ``reason``, and set ``reason`` on any that are rejected.

    ``key_columns`` must uniquely identify each row.
    """
    valid_df = df.where(F.col("reason").isNull())
    columns = dict.fromkeys([*key_columns, "source_id", "station_code", "value"])
    rejected_df = stream.publish(valid_df.select(*columns))
    reasons_df = rejected_df.select(*key_columns, F.col("reason").alias("refusal"))
    joined_df = df.join(reasons_df, list(key_columns), "left")
    return joined_df.withColumn("reason", F.coalesce("reason", "refusal")).select(
        *df.columns
    )


def publish_or_raise(
    stream: RecordStream, records: DataFrame, output: JobOutput
) -> None:
    """Publish records; save any rejects and raise. For jobs whose result cannot report rejects."""
    rejected_df = as_rejects(stream.publish(records), "publish", "source_id")
    if not rejected_df.isEmpty():
        count = output.rejects.append(rejected_df).count()
        raise RecordsRefusedError(
            f"{count} records were refused; see {output.rejects.path}"
        )


class FolderStream:
    """A record stream backed by a job's ``stream_records`` table, with one batch per publish call.

    With ``skip_published``, records whose ``source_id`` was already published are skipped, so a
    restarted job appends only new records.
    """

    def __init__(
        self, output: JobOutput, *, shards: int = 16, skip_published: bool = False
    ):
        if shards < 1:
            raise ValueError("a stream needs at least one shard")
        self._spark = output.spark
        self._log = output.table_log("stream_records", "source_id bigint")
        self._shards = shards
        self._skip_published = skip_published

    def publish(self, records: DataFrame, *, files: int | None = None) -> DataFrame:
        """Append the records as one batch, optionally hash-partitioned into ``files`` files.

        With ``files``, each station's records are sorted within one file, so the batch can be read
        a few files at a time. Sequence numbers then have gaps, and follow ``source_id`` order only
        within a station.
        """
        new_df = records.select("source_id", "station_code", "value")
        first_sequence_no = self._next_sequence_no()
        if self._skip_published and first_sequence_no:
            new_df = new_df.join(
                self._log.read().select("source_id"), "source_id", "left_anti"
            )
        shard = F.pmod(F.hash("station_code"), F.lit(self._shards))
        if files is None:
            indexed_df = with_row_index(new_df, ["source_id", "station_code"])
        else:
            indexed_df = (
                new_df.repartition(files, "station_code")
                .sortWithinPartitions("station_code", "source_id")
                .withColumn("position", F.monotonically_increasing_id())
            )
        sequenced_df = indexed_df.withColumns(
            {
                "sequence_no": F.col("position") + first_sequence_no,
                "shard_id": F.format_string("shard-%d", shard),
                "partition_key": F.col("station_code"),
                "arrived_at": F.current_timestamp(),
            }
        )
        self._log.append(sequenced_df)
        return records.limit(0).withColumn("reason", F.lit(PUT_FAILED))

    def read(self) -> DataFrame:
        return self._log.read().drop("batch_id", "source_id")

    def places(self) -> DataFrame:
        """Return the shard and sequence number for each ``station_code`` and ``source_id``."""
        station_code = F.col("partition_key").alias("station_code")
        return self._log.read().select(
            station_code, "source_id", "shard_id", "sequence_no"
        )

    def read_stream(self, *, files_per_batch: int | None = None) -> DataFrame:
        return stream_folder(
            self._spark,
            self._log.path,
            SCHEMAS["stream_records"],
            whole_backlog=files_per_batch is None,
            files_per_batch=files_per_batch,
        )

    def _next_sequence_no(self) -> int:
        for batch_id in range(self._log.last_batch_id(), -1, -1):
            max_sequence_no = (
                self._log.read_batch(batch_id).agg(F.max("sequence_no")).first()[0]
            )
            if max_sequence_no is not None:
                return max_sequence_no + 1
        return 0


@dataclass(frozen=True)
class ServiceStream:
    """A record stream backed by a service client. Status is checked before each group of records.

    A station's records must be sent sequentially to preserve their order. To bound task size, they
    are sent in rounds of at most ``records_per_round`` per station. A retried record may be stored
    after later records in its group.
    """

    connect: Callable[[], StreamClient]
    pauses_seconds: tuple[float, ...] = (0.0, 0.5, 2.0)
    records_per_round: int = 100_000

    def publish(self, records: DataFrame) -> DataFrame:
        indexed_df = with_row_index_per_key(records, ["station_code"], ["source_id"])
        round_no = F.floor(F.col("position") / self.records_per_round)
        queued_df = checkpoint(
            indexed_df.select(*records.columns, round_no.alias("round"))
        )
        last_round = queued_df.agg(F.max("round")).first()[0] or 0
        rejected_dfs = [
            self._put(queued_df.where(F.col("round") == i))
            for i in range(last_round + 1)
        ]
        return reduce(DataFrame.union, rejected_dfs).select(*records.columns, "reason")

    def _put(self, records: DataFrame) -> DataFrame:
        results_df = call_service(
            records,
            self.connect,
            partial(_put_batch, self.pauses_seconds),
            "reason string",
            spread_by="station_code",
            order_by=["source_id"],
        )
        return checkpoint(results_df.where(F.col("reason").isNotNull()))


def _put_batch(
    pauses: Sequence[float],
    client: StreamClient,
    each: ParallelMap,
    batch: pa.RecordBatch,
) -> dict[str, pa.Array]:
    records = list(zip(batch["station_code"].to_pylist(), batch["value"].to_pylist()))
    groups = (
        records[i : i + RECORDS_PER_PUT]
        for i in range(0, len(records), RECORDS_PER_PUT)
    )
    reasons = chain.from_iterable(each(partial(_put_group, pauses, client), groups))
    return {"reason": pa.array(list(reasons), pa.string())}


def _put_group(
    pauses: Sequence[float], client: StreamClient, records: Sequence[tuple[str, str]]
) -> list[str | None]:
    if call_or_default(None, client.status) not in WRITABLE_STATES:
        return [NOT_WRITABLE] * len(records)
    pending = list(range(len(records)))
    for delay in pauses:
        if pending:
            time.sleep(delay)
            acks = call_or_default(
                [False] * len(pending), client.put, [records[i] for i in pending]
            )
            pending = [
                index for index, acked in zip(pending, acks, strict=True) if not acked
            ]
    failed = set(pending)
    return [PUT_FAILED if index in failed else None for index in range(len(records))]
