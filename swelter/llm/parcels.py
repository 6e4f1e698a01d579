"""Message passing that shuffles compressed arrays instead of individual rows.

One row per suffix or token would take many times the size of the corpus. Instead, tasks serialize
whole arrays into messages (``Parcel``), one row each, and Spark groups them by destination address.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.llm.texts import rebatch_by_bytes, limit_arrow_batch_size
from swelter.operators.python_tasks import Batches, map_batches

MESSAGE_SCHEMA = "address bigint, kind string, sender bigint, payload binary"
ADDRESSES_PER_TASK = 4
BATCH_BYTES = 4 << 20
# Exceeds any partition's block count. Prime, so block IDs spread over any number of tasks.
BLOCKS_PER_PARTITION = 1_000_003


class Parcel(NamedTuple):
    address: int
    kind: str
    sender: int
    payload: bytes

    @classmethod
    def of(cls, address: int, kind: str, sender: int, *arrays: np.ndarray) -> "Parcel":
        return cls(
            int(address),
            kind,
            int(sender),
            pickle.dumps(list(map(_compress_array, arrays))),
        )

    def open(self) -> list[np.ndarray]:
        return [
            _decompress_array(*compressed) for compressed in pickle.loads(self.payload)
        ]


# Messages for one address, grouped by kind and sorted by sender.
Inbox = dict[str, list[Parcel]]


def send_blocks(
    docs: DataFrame,
    block_bytes: int,
    map_block: Callable[[int, pa.RecordBatch], Iterable[Parcel]],
) -> DataFrame:
    """Split ``docs`` into numbered blocks and return the messages ``map_block`` emits for each."""

    def process_partition(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() * BLOCKS_PER_PARTITION
        for block_id, block in enumerate(
            rebatch_by_bytes(batches, block_bytes), first_block_id
        ):
            yield from _to_record_batches(map_block(block_id, block))

    limit_arrow_batch_size(docs.sparkSession)
    # Sort so that a retried task produces the same blocks regardless of input row order.
    return map_batches(
        docs.sortWithinPartitions(*docs.columns), process_partition, MESSAGE_SCHEMA
    )


def relay_messages(
    messages: DataFrame,
    num_addresses: int,
    handler: Callable[[int, Inbox], Iterable[Parcel]],
) -> DataFrame:
    """Apply ``handler`` to each address's inbox and return the messages it emits."""
    return receive_messages(
        messages,
        num_addresses,
        lambda *args: _to_record_batches(handler(*args)),
        MESSAGE_SCHEMA,
    )


def receive_messages(
    messages: DataFrame,
    num_addresses: int,
    handler: Callable[[int, Inbox], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``handler`` to each address's inbox and return the rows it emits.

    ``num_addresses`` is the approximate number of addresses that receive messages.
    """

    def process_partition(batches: Batches) -> Batches:
        rows = (Parcel(**row) for batch in batches for row in batch.to_pylist())
        for address, group in groupby(rows, lambda message: message.address):
            inbox = defaultdict(list)
            for message in group:
                inbox[message.kind].append(message)
            yield from handler(address, inbox)

    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_addresses, parallelism), num_addresses // ADDRESSES_PER_TASK, 1
    )
    partitioned = messages.repartitionById(
        num_partitions, F.pmod("address", F.lit(num_partitions)).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("address", "kind", "sender"),
        process_partition,
        schema,
    )


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.where(F.col("kind").isin(*kinds))


def gather(messages: Iterable[Parcel]) -> list[np.ndarray]:
    """Concatenate the corresponding arrays of messages that have the same payload layout."""
    return [
        np.concatenate(parts, axis=-1)
        for parts in zip(*(message.open() for message in messages))
    ]


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _to_record_batches(messages: Iterable[Parcel]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for message in messages:
        buffer.append(message._asdict())
        buffered_bytes += len(message.payload)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _compress_array(array: np.ndarray) -> tuple:
    """Compress each byte plane separately, since high-order bytes vary little or are all zero."""
    planes = (
        np.ascontiguousarray(array)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
    )
    compressed = [
        zstandard.compress(plane, 1) if plane.any() else None
        for plane in planes.T.copy()
    ]
    return array.dtype.str, array.shape, compressed


def _decompress_array(
    dtype: str, shape: tuple[int, ...], compressed: list[bytes | None]
) -> np.ndarray:
    array = np.zeros(shape, dtype)
    planes = array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T
    for plane, data in zip(planes, compressed):
        if data:
            plane[:] = np.frombuffer(zstandard.decompress(data), np.uint8)
    return array
