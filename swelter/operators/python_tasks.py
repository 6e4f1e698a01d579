"""Running Python on the executors: service calls, and the few steps that need numpy."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import reduce
from importlib import import_module
from itertools import chain
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swelter.workspace import checkpoint

# A retried task repeats its calls, so this caps the number of duplicate calls per retry.
ROWS_PER_TASK = 20_000

Batches = Iterator[pa.RecordBatch]
# Works like the built-in ``map``, but may run the calls concurrently.
ParallelMap = Callable[[Callable, Iterable], Iterator]


def register_pickle_by_value() -> None:
    """Pickle this package's task code by value, so executors need not have it installed."""
    # Import by name, so task code that references this function doesn't pickle the whole package.
    cloudpickle.register_pickle_by_value(import_module("swelter"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def call_service(
    df: DataFrame,
    client_factory: Callable[[], Any],
    process_batch: Callable[[Any, ParallelMap, pa.RecordBatch], dict[str, pa.Array]],
    response_schema: str,
    *,
    spread_by: str,
    order_by: Sequence[str] = (),
    in_ranges: bool = False,
    consumed: Sequence[str] = (),
    max_in_flight: int | None = None,
    count: int | None = None,
) -> DataFrame:
    """Add the columns that ``process_batch`` gets from a service, and drop the ``consumed`` ones.

    Rows are partitioned by ``spread_by`` into tasks of about ``ROWS_PER_TASK`` rows, and sorted
    within each by ``order_by``. Pass the row ``count`` if it is known. Each non-empty partition
    opens one client with ``client_factory``.

    With ``in_ranges``, rows are range-partitioned on ``order_by`` instead of hash-partitioned, so a
    client can reuse cached state between calls. Ties are still distributed by ``spread_by``.

    At most ``max_in_flight`` calls run concurrently, by default one per core. With a higher limit,
    several threads share each task's client; with a lower one, the tasks run in sequential waves.

    The calls are made whenever the result is computed, so materialize it before reusing it. A task
    that fails midway is retried, so calls have at-least-once semantics.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    concurrency = num_cores if max_in_flight is None else max_in_flight
    if concurrency < 1:
        raise ValueError("max_in_flight must be at least 1")
    count = max(df.count() if count is None else count, 1)
    num_tasks = max(min(concurrency, num_cores, count), ceil(count / ROWS_PER_TASK))
    num_threads = concurrency // min(concurrency, num_cores, num_tasks)
    schema = StructType(
        [*df.drop(*consumed).schema, *StructType.fromDDL(response_schema)]
    )

    def process_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with closing(client_factory()) as client, ThreadPoolExecutor(
            num_threads
        ) as pool:
            for batch in chain([first_batch], batches):
                responses = process_batch(
                    client, pool.map if num_threads > 1 else map, batch
                )
                passthrough = batch.drop_columns(list(consumed))
                yield pa.record_batch(
                    dict(zip(passthrough.schema.names, passthrough.columns)) | responses
                )

    def with_responses(requests: DataFrame, num_partitions: int) -> DataFrame:
        sort_cols = [*order_by, spread_by]
        if in_ranges:
            partitioned = requests.repartitionByRange(num_partitions, *sort_cols)
        else:
            partitioned = requests.repartition(num_partitions, spread_by)
        return map_batches(
            partitioned.sortWithinPartitions(*sort_cols),
            process_partition,
            schema.toNullable(),
        )

    if concurrency >= min(num_cores, num_tasks):
        return with_responses(df, num_tasks)
    num_waves = ceil(num_tasks / concurrency)
    wave_id = F.pmod(F.xxhash64(spread_by), F.lit(num_waves))
    results = [
        checkpoint(with_responses(df.where(wave_id == i), concurrency))
        for i in range(num_waves)
    ]
    return reduce(DataFrame.union, results)


def call_or_default(default: Any, func: Callable, *args: Any) -> Any:
    """Return the result of a client call, or ``default`` if it raises, so other calls continue."""
    try:
        return func(*args)
    except Exception as error:
        # Log only the exception type: the message may include a URL containing a device token.
        logging.getLogger(__name__).warning(
            "service call failed: %s", type(error).__name__
        )
        return default
