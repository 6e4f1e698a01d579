"""A Structured Streaming source for any sharded record service.

The stream's offset holds a position for each shard, so Spark checkpoints them all and replays a
failed batch from exactly the same ranges.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from swelter.operators.python_tasks import register_pickle_by_value
from swelter.sources.tables import SCHEMAS

RECORD_SCHEMA = pa.schema(
    {
        "sequence_no": pa.int64(),
        "shard_id": pa.string(),
        "partition_key": pa.string(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "value": pa.string(),
    }
)


class ShardClient(Protocol):
    """A client for a sharded service. Positions are client-defined integers, increasing per shard."""

    def shard_ranges(self) -> dict[str, tuple[int, int]]:
        """Return each shard's earliest position and the position after its latest record."""

    def skip_gap(self, shard_id: str, start: int, end: int) -> int:
        """Return a position in ``[start, end]`` such that ``[start, position)`` has no records."""

    def read(self, shard_id: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
        """Read the records in ``[start, end)`` as batches with ``RECORD_SCHEMA``."""

    def close(self) -> None: ...


def read_shards(
    spark: SparkSession,
    connect: Callable[[], ShardClient],
    *,
    max_positions_per_task: int,
    from_oldest: bool = False,
) -> DataFrame:
    """Stream all shards, with one task per ``max_positions_per_task`` of a shard's backlog.

    A query with no checkpointed offset starts at the latest records, unless ``from_oldest`` is set.
    Shards added later are read from the beginning.
    """
    source_name = f"shards_{uuid.uuid4().hex}"

    class ShardSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return SCHEMAS["stream_records"]

        def streamReader(self, schema) -> DataSourceStreamReader:
            return ShardReader(connect, from_oldest, max_positions_per_task)

    register_pickle_by_value()
    spark.dataSource.register(ShardSource)
    return spark.readStream.format(source_name).load()


class ShardReader(DataSourceStreamReader):
    """Plans and reads the shard ranges of each micro-batch.

    Spark doesn't checkpoint the initial offset, so fetching it from the service would skip records
    if the first batch were replayed. Instead the first batch is empty, and its end offset, which
    Spark does checkpoint, becomes the consumer's starting position.
    """

    def __init__(
        self,
        connect: Callable[[], ShardClient],
        from_oldest: bool,
        max_positions_per_task: int,
    ):
        self._connect = connect
        self._from_oldest = from_oldest
        self._max_positions_per_task = max_positions_per_task

    def initialOffset(self) -> dict:
        return {"attached": self._from_oldest, "shards": {}}

    def latestOffset(self) -> dict:
        with closing(self._connect()) as client:
            return {
                "attached": True,
                "shards": dict(sorted(client.shard_ranges().items())),
            }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if not start["attached"]:
            return []
        input_partitions = []
        for shard_id, (earliest, latest) in end["shards"].items():
            _, position = start["shards"].get(shard_id, (earliest, earliest))
            input_partitions += map(
                InputPartition, self._slices(shard_id, position, latest)
            )
        return input_partitions

    def _slices(
        self, shard_id: str, start: int, end: int
    ) -> Iterator[tuple[str, int, int]]:
        """Split a long range into task-sized slices, skipping leading and intermediate gaps."""
        step = self._max_positions_per_task
        if end - start > step:
            with closing(self._connect()) as client:
                while end - (start := client.skip_gap(shard_id, start, end)) > step:
                    yield shard_id, start, start + step
                    start += step
        if start < end:
            yield shard_id, start, end

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with closing(self._connect()) as client:
            yield from client.read(*partition.value)
