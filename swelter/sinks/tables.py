"""Parquet sinks that stay consistent when a job fails midway or is rerun.

Nothing is overwritten in place. New files are staged where readers cannot see them, then committed
with a single rename. Each sink supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swelter.storage import Storage, new_staging_path
from swelter.workspace import checkpoint

# A DeltaTable compacts its newest deltas once it has more than this many.
MAX_DELTAS = 8


class BatchLog:
    """An append-only table with one ``batch_id=N`` folder per run or micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._storage = Storage(spark)

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def last_batch_id(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max(
            _parse_folder_number(self._storage.last_name(f"{self.path}/batch_id=*")),
            self._compacted(),
        )

    def has_batch(self, batch_id: int) -> bool:
        return (
            self._storage.exists(self._folder(batch_id))
            or batch_id <= self._compacted()
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write ``df`` as the given batch (by default the next one) and return the stored rows.

        If the batch already exists, ``df`` is not evaluated. A replayed micro-batch therefore
        neither writes duplicates nor repeats the service calls that produce its rows.
        """
        if batch_id is None:
            batch_id = self.last_batch_id() + 1
        if not self.has_batch(batch_id):
            self._publish(df.select(*self._typed_columns()), self._folder(batch_id))
        return self.read_batch(batch_id)

    def append_if_any(self, df: DataFrame, batch_id: int) -> bool:
        """Like :meth:`append`, but create no folder for an empty batch. Evaluates ``df`` twice."""
        if not self.has_batch(batch_id) and df.isEmpty():
            return False
        self.append(df, batch_id)
        return True

    def append_many(self, df: DataFrame, batch_by: str, first_batch_id: int) -> None:
        """Write one batch per value of the ``batch_by`` column, in a single pass over ``df``.

        The batches are numbered from ``first_batch_id`` and committed one at a time.
        """
        staging_path = new_staging_path(self._folder(first_batch_id))
        df.select(*self._typed_columns(), batch_by).write.partitionBy(batch_by).parquet(
            staging_path
        )
        for batch_id, name in enumerate(
            self._storage.names(f"{staging_path}/{batch_by}=*"), first_batch_id
        ):
            self._storage.publish(f"{staging_path}/{name}", self._folder(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        if self._storage.exists(self._folder(batch_id)):
            return self._spark.read.schema(self._schema).parquet(self._folder(batch_id))
        return self.read().where(F.col("batch_id") == batch_id).drop("batch_id")

    def read(self, after: int = -1) -> DataFrame:
        """Read all batches, or those with an ID above ``after``, including ``batch_id``."""
        compacted_names = self._storage.names(f"{self.path}/_compacted/through-*")
        names = [name for name in compacted_names if _parse_folder_number(name) > after]
        if not names:
            return self._batches_after(after)
        uncompacted_df = self._batches_after(_parse_folder_number(names[-1]))
        folders = [f"{self.path}/_compacted/{name}" for name in names]
        compacted_df = self._spark.read.schema(uncompacted_df.schema).parquet(*folders)
        return uncompacted_df.union(compacted_df.where(F.col("batch_id") > after))

    def compact(self) -> None:
        """Copy the batches since the last compaction into a few large files that are read instead.

        Safe to run concurrently with the appending job. Only this class reads the compacted files,
        so retain the :meth:`unused_folders` of a log that is also read as a plain Parquet folder.
        """
        last_compacted_id = self._compacted()
        last_id = self.last_batch_id()
        if last_compacted_id < last_id:
            df = self._batches_after(last_compacted_id).where(
                F.col("batch_id") <= last_id
            )
            self._publish(
                df.hint("rebalance"), f"{self.path}/_compacted/through-{last_id:012d}"
            )

    def unused_folders(self) -> list[str]:
        """List the folders of compacted batches, for a retention job to expire."""
        return self.folders_through(self._compacted())

    def folders_through(self, batch_id: int) -> list[str]:
        names = self._storage.names(f"{self.path}/batch_id=*")
        return [
            f"{self.path}/{name}"
            for name in names
            if _parse_folder_number(name) <= batch_id
        ]

    def _batches_after(self, batch_id: int) -> DataFrame:
        """Read batches after ``batch_id``. Earlier folders are pruned, so they add little cost."""
        schema = StructType(list(self._schema)).add("batch_id", "long")
        if batch_id < 0:
            folders = [self.path] if self._storage.exists(self.path) else []
        else:
            names = self._storage.names(
                f"{self.path}/batch_id=*", f"batch_id={batch_id:012d}"
            )
            folders = [f"{self.path}/{name}" for name in names]
        if not folders:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _typed_columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self._schema]

    def _compacted(self) -> int:
        return _parse_folder_number(
            self._storage.last_name(f"{self.path}/_compacted/through-*")
        )

    def _publish(self, df: DataFrame, folder: str) -> None:
        staging_path = new_staging_path(folder)
        # Logs are mostly JSON text, which zstd compresses far better than Spark's default codec.
        df.write.parquet(staging_path, compression="zstd")
        self._storage.publish(staging_path, folder)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id:012d}"


class _VersionLog:
    """Small JSON manifests numbered consecutively from 0, so finding the latest needs no listing."""

    def __init__(self, storage: Storage, table_path: str):
        self._storage = storage
        self._folder = f"{table_path}/_versions"
        self._last = -1

    def latest(self) -> dict | None:
        step = 1
        while step:
            if self._storage.exists(self._file(self._last + step)):
                self._last, step = self._last + step, 2 * step
            else:
                step //= 2
        if self._last < 0:
            return None
        return json.loads(self._storage.read_text(self._file(self._last)))

    def publish_after(self, previous: dict | None, **metadata) -> dict:
        version = {"number": previous["number"] + 1 if previous else 0, **metadata}
        self._storage.publish_text(self._file(version["number"]), json.dumps(version))
        return version

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"


class DeltaTable:
    """A merge-on-read table for streaming state, where each batch writes only its own changes.

    ``combine`` reduces rows to one per key and must be associative; reads apply it across all
    deltas. The newest deltas are compacted periodically. An older delta is included only once they
    are large enough relative to it, so each row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        sort_by: Sequence[str],
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._combine, self._sort_by = combine, sort_by
        self._storage = Storage(spark)
        self._versions = _VersionLog(self._storage, path)

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        version = self._versions.latest()
        return version is not None and version["batch_id"] >= batch_id

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those that match a row of ``keys`` on all of its columns."""
        df = self._read(self._deltas(self._versions.latest()))
        return self._combine(
            df if keys is None else df.join(keys, keys.columns, "left_semi")
        )

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write ``changes`` as a new delta, unless ``batch_id`` is already committed."""
        if self.has_batch(batch_id):
            return
        version = self._versions.latest()
        deltas = [*self._deltas(version), self._write(changes.select(*self.columns))]
        if len(deltas) > MAX_DELTAS:
            sizes = [delta["bytes"] for delta in deltas]
            compact_from = len(deltas) - 1
            while compact_from and sizes[compact_from - 1] <= 2 * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            if compact_from < len(deltas) - 1:
                deltas[compact_from:] = [self._write(self._read(deltas[compact_from:]))]
        self._versions.publish_after(version, batch_id=batch_id, deltas=deltas)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned deltas. Call only while no job is writing to the table."""
        in_use = {delta["folder"] for delta in self._deltas(self._versions.latest())}
        names = self._storage.names(f"{self.path}/delta-*")
        return [f"{self.path}/{name}" for name in names if name not in in_use]

    def _deltas(self, version: dict | None) -> list[dict]:
        return version["deltas"] if version else []

    def _read(self, deltas: list[dict]) -> DataFrame:
        paths = [f"{self.path}/{delta['folder']}" for delta in deltas]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict:
        folder = f"delta-{uuid.uuid4().hex}"
        combined_df = self._combine(df).sortWithinPartitions(*self._sort_by)
        combined_df.write.parquet(f"{self.path}/{folder}")
        return {"folder": folder, "bytes": self._storage.size(f"{self.path}/{folder}")}


class VersionedTable:
    """A table where each overwrite or merge atomically commits a new version.

    A version is a small JSON manifest mapping each partition to its folder, so a merge rewrites
    only the affected partitions. Before the first version, the table reads as empty with ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._initial_schema = schema
        self._storage = Storage(spark)
        self._versions = _VersionLog(self._storage, path)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version, which stays valid after later commits."""
        version = self._versions.latest()
        if version is not None:
            return self._read(version)
        if self._initial_schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return empty_dataframe(self._spark, StructType.fromDDL(self._initial_schema))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``df``."""
        if self._partition_by is None:
            return self.read()
        partition = F.coalesce(F.col(self._partition_by).cast("string"), F.lit(""))
        affected_partitions = df.agg(F.collect_set(partition)).first()[0]
        return self.read().where(partition.isin(affected_partitions))

    def replace(self, df: DataFrame, source: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``source`` optionally records the data's lineage.
        """
        return self._read(self._commit(df, self._versions.latest(), {}, source=source))

    def source(self) -> str | None:
        return (self._versions.latest() or {}).get("source")

    def last_batch_id(self) -> int:
        """Return the batch ID merged by the latest version, or -1 if there is none."""
        batch_id = (self._versions.latest() or {}).get("batch_id")
        return -1 if batch_id is None else batch_id

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Upsert ``changes`` into the table, unless ``batch_id`` was already merged.

        ``combine`` receives the changes and the existing rows of the affected partitions, and
        reduces them to one row per key. A key must always map to the same partition.

        Set ``arranged`` if ``combine`` clusters its output by the partition column and has already
        been applied to ``changes``. This avoids another shuffle before the write.
        """
        version = self._versions.latest()
        combine_changes = (lambda df: df) if arranged else combine
        if version is None:
            self._commit(
                combine_changes(changes), None, {}, batch_id, arranged=arranged
            )
        elif (
            batch_id is None
            or version["batch_id"] is None
            or version["batch_id"] < batch_id
        ):
            changes = checkpoint(combine_changes(changes))
            merged_df = combine(self.read_partitions_of(changes).unionByName(changes))
            self._commit(
                merged_df, version, version["folders"], batch_id, arranged=arranged
            )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and orphaned writes, for a retention job to expire.

        Call only while no job is writing to the table: an in-progress write looks orphaned.
        """
        version = self._versions.latest() or {"folders": {}}
        in_use = set(version["folders"].values())
        names = self._storage.names(f"{self.path}/write_id=*")
        return [f"{self.path}/{name}" for name in names if name not in in_use]

    def _commit(
        self,
        df: DataFrame,
        previous: dict | None,
        existing_folders: dict[str, str],
        batch_id: int | None = None,
        source: str | None = None,
        arranged: bool = False,
    ) -> dict:
        folder = f"write_id=w{uuid.uuid4().hex}"
        partitions = self._write(df, f"{self.path}/{folder}", arranged)
        return self._versions.publish_after(
            previous,
            batch_id=batch_id,
            source=source,
            schema=df.schema.jsonValue(),
            folders=existing_folders | dict.fromkeys(partitions, folder),
        )

    def _write(self, df: DataFrame, folder: str, arranged: bool) -> list[str]:
        """Write ``df`` and return the names of the partitions written."""
        if self._partition_by is None:
            df.write.parquet(folder)
            return [""]
        if arranged:
            writer = df.sortWithinPartitions(self._partition_by, *self._sort_by).write
        else:
            writer = repartition_for_write(df, self._partition_by, self._sort_by).write
        writer.partitionBy(self._partition_by).parquet(folder)
        return self._storage.names(f"{folder}/{self._partition_by}=*")

    def _read(self, version: dict) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        paths = [
            f"{self.path}/{folder}/{partition}"
            for partition, folder in version["folders"].items()
        ]
        if not paths:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


def repartition_for_write(
    df: DataFrame, partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort for a partitioned write: coalesce small partitions and split large ones."""
    return df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_by
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def _parse_folder_number(name: str | None) -> int:
    """Parse the twelve-digit suffix of a folder name, or return -1 if there is no folder."""
    return int(name[-12:]) if name else -1
