"""Spark job for exact substring deduplication, built on a distributed merge sort of suffixes."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import list_array, ranges, struct_array
from swelter.llm.parcels import (
    Inbox,
    Parcel,
    receive_messages,
    relay_messages,
    send_blocks,
    total_text_bytes,
)
from swelter.llm.scratch import checkpoint_and_cleanup
from swelter.llm.suffixes.loser_tree import merge_runs
from swelter.llm.suffixes.repeats import (
    deduplicate_run,
    merge_spans,
    find_repeated_spans,
)
from swelter.llm.suffixes.runs import (
    SuffixLayout,
    Run,
    as_byte_strings,
    build_sorted_run,
)
from swelter.llm.texts import flatten_to_bytes, rebatch_by_bytes, bytes_to_strings
from swelter.operators.lookup import broadcast_if_small
from swelter.operators.python_tasks import Batches, map_batches

# Caps the splitters and skewed anchors, which are shipped to every task, at about 100 MB.
MAX_RANGES = 1 << 20
EXCERPTS_PER_RANGE = 16
SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame, length: int = 50, *, run_bytes: int = 4 << 20, fan_in: int = 512
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of its
    UTF-8 ``text``, and the ``kept`` bytes, which may end mid-character. Substrings are matched
    against the original input and never cross document boundaries. Null text is treated as empty.
    Rows that share an id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are ignored.

    Each sorted run and each range partition covers about ``run_bytes`` of text; a task needs about
    50 times that in memory. With more than ``fan_in`` runs, the merge uses multiple levels.
    """
    layout = SuffixLayout(length)
    keyed_docs = _with_variants(docs)
    docs_with_id = keyed_docs.where(F.col("doc_id").isNotNull())
    merge_sort = _plan_sort(docs_with_id, layout, run_bytes, fan_in)
    messages = send_blocks(docs_with_id, run_bytes, merge_sort.start)
    for level in range(merge_sort.levels - 1, 0, -1):
        messages = relay_messages(
            messages, merge_sort.ranges, partial(merge_sort.pass_on, level)
        )
    schema = ", ".join(f"{name} bigint" for name in SPAN_COLUMNS)
    spans = checkpoint_and_cleanup(
        receive_messages(messages, merge_sort.ranges, merge_sort.finish, schema)
    )
    spans = spans.groupBy("doc_id", "variant").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    docs_with_spans = keyed_docs.join(
        spans.hint("merge"), ["doc_id", "variant"], "left"
    )
    return map_batches(docs_with_spans, _cut, RESULT_SCHEMA)


@dataclass(frozen=True)
class _MergeSort:
    """The stages of the distributed merge sort.

    With ``n`` levels remaining, each address merges the runs of ``fan_out ** (n - 1)`` consecutive
    ranges from a subset of the senders, and splits the result into ``fan_out`` finer partitions.
    """

    layout: SuffixLayout
    splitters: np.ndarray
    crowded_anchors: np.ndarray
    levels: int
    fan_out: int

    @property
    def ranges(self) -> int:
        return len(self.splitters) + 1

    def start(self, sender: int, block: pa.RecordBatch) -> Iterator[Parcel]:
        run, spans = _build_local_run(self.layout, self.crowded_anchors, block)
        return self._send(run, spans, sender, self.levels)

    def pass_on(
        self, remaining_levels: int, address: int, inbox: Inbox
    ) -> Iterator[Parcel]:
        yield from inbox["spans"]
        if inbox["run"]:
            yield from self._send(
                *deduplicate_run(self.layout, self._merge(inbox)),
                address,
                remaining_levels,
            )

    def finish(self, address: int, inbox: Inbox) -> Batches:
        for message in inbox["spans"]:
            yield pa.record_batch(message.open(), SPAN_COLUMNS)
        if inbox["run"]:
            run, duplicate_spans = deduplicate_run(self.layout, self._merge(inbox))
            spans = np.hstack([duplicate_spans, find_repeated_spans(self.layout, run)])
            yield pa.record_batch(list(spans), SPAN_COLUMNS)

    def _merge(self, inbox: Inbox) -> Run:
        return merge_runs(*self._open_runs(inbox))

    def _open_runs(self, inbox: Inbox) -> tuple[Run, np.ndarray]:
        payloads = [message.open() for message in inbox["run"]]
        lengths = np.array([len(payload[0]) for payload in payloads])
        return self.layout.decode(*map(np.concatenate, zip(*payloads))), lengths

    def _send(
        self, run: Run, spans: np.ndarray, sender: int, remaining_levels: int
    ) -> Iterator[Parcel]:
        yield Parcel.of(sender, "spans", sender, *merge_spans(spans))
        ranges_per_partition = self.fan_out ** (remaining_levels - 1)
        splitters = self.splitters[ranges_per_partition - 1 :: ranges_per_partition]
        bounds = [0, *as_byte_strings(run.rows).searchsorted(splitters), len(run.rows)]
        for partition, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if start < end:
                address = (
                    partition * ranges_per_partition + sender % ranges_per_partition
                )
                yield Parcel.of(
                    address, "run", sender, *self.layout.encode(run, slice(start, end))
                )


def _build_local_run(
    layout: SuffixLayout, skewed_anchors: np.ndarray, block: pa.RecordBatch
) -> tuple[Run, np.ndarray]:
    """Return a block's sorted suffixes and the duplicate spans found within the block.

    Rows with the same anchor must land in the same range partition. To avoid skew, rows with a very
    frequent anchor are expanded into one row per substring, which can be split across partitions.
    """
    data, bounds = flatten_to_bytes(block["text"])
    positions, before, after = layout.anchors(data, bounds)
    doc_idx = bounds.searchsorted(positions, "right") - 1
    doc_ids = block["doc_id"].to_numpy()
    variants = block["variant"].to_numpy()
    locations = np.stack(
        [doc_ids[doc_idx], variants[doc_idx], positions - bounds[doc_idx]]
    )
    run = build_sorted_run(layout.rows_at(data, positions, before, after), locations)
    run, spans = deduplicate_run(layout, run)
    if not len(skewed_anchors):
        return run, spans
    anchors = layout.anchor_bytes(run.rows)
    is_skewed = (
        skewed_anchors.take(skewed_anchors.searchsorted(anchors), mode="clip")
        == anchors
    )
    expanded_rows, locations = layout.singles(
        run.rows[is_skewed], run.places[:, is_skewed]
    )
    run = run.where(~is_skewed)
    run = build_sorted_run(
        np.vstack([run.rows, expanded_rows]), np.hstack([run.places, locations])
    )
    run, extra_spans = deduplicate_run(layout, run)
    return run, np.hstack([spans, extra_spans])


def _plan_sort(
    docs: DataFrame, layout: SuffixLayout, run_bytes: int, fan_in: int
) -> _MergeSort:
    """Choose range bounds from evenly spaced samples. They affect load balance, not the result."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    total_bytes = total_text_bytes(docs)
    target_ranges = min(max(ceil(total_bytes / run_bytes), 1), MAX_RANGES)
    stride = max(total_bytes // (target_ranges * EXCERPTS_PER_RANGE), 1)
    text_size = F.octet_length("text")
    first_offset = F.pmod(F.xxhash64("doc_id", "variant"), F.lit(stride))
    offsets = F.when(
        first_offset < text_size, F.sequence(first_offset, text_size - 1, F.lit(stride))
    )
    start = F.greatest(F.col("offset") - layout.length, F.lit(0)).cast("int") + 1
    excerpts = docs.withColumn("offset", F.explode(offsets))
    excerpts = excerpts.withColumn(
        "text", F.substr("text", start, F.lit(3 * layout.length))
    )
    excerpts = checkpoint_and_cleanup(
        excerpts.repartition(ceil(target_ranges / fan_in))
    )

    def sample_keys(key_fn, skewed_anchors: np.ndarray) -> DataFrame:
        def extract_keys(batches: Batches) -> Batches:
            for block in rebatch_by_bytes(batches):
                run, _ = _build_local_run(layout, skewed_anchors, block)
                yield pa.record_batch(
                    {"key": pa.array(key_fn(run.rows).tolist(), pa.binary())}
                )

        return checkpoint_and_cleanup(map_batches(excerpts, extract_keys, "key binary"))

    def collect_distinct_keys(keys_df: DataFrame) -> np.ndarray:
        return np.unique(np.array(keys_df.toArrow()["key"].to_pylist(), "S"))

    anchors = sample_keys(layout.anchor_bytes, np.array([], "S"))
    skew_threshold = anchors.count() // (2 * target_ranges) + 2
    skewed_keys = collect_distinct_keys(
        anchors.groupBy("key").count().where(F.col("count") >= skew_threshold)
    )
    range_keys = sample_keys(layout.range_keys, skewed_keys)
    keys_per_range = range_keys.count() // target_ranges + 1
    is_splitter = (F.monotonically_increasing_id() + 1) % keys_per_range == 0
    splitters = collect_distinct_keys(range_keys.orderBy("key").where(is_splitter))
    levels = 1
    while fan_in**levels <= len(splitters):
        levels += 1
    fan_out = next(
        size for size in range(1, fan_in + 1) if size**levels > len(splitters)
    )
    return _MergeSort(layout, splitters, skewed_keys, levels, fan_out)


def _with_variants(docs: DataFrame) -> DataFrame:
    """Add ``variant``: a text hash to disambiguate duplicate ids, otherwise 0 to save space."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    duplicate_ids = docs.groupBy("doc_id").count().where(F.col("count") > 1)
    variant = F.when(F.col("count").isNull(), 0).otherwise(F.xxhash64("text"))
    return docs.join(
        broadcast_if_small(checkpoint_and_cleanup(duplicate_ids)), "doc_id", "left"
    ).select("doc_id", variant.alias("variant"), "text")


def _cut(batches: Batches) -> Batches:
    for block in rebatch_by_bytes(batches):
        data, bounds = flatten_to_bytes(block["text"])
        doc_idx = pc.list_parent_indices(block["spans"]).to_numpy()
        starts, ends = (
            field.to_numpy() for field in block["spans"].flatten().flatten()
        )
        doc_idx, _, starts, ends = merge_spans(
            np.stack([doc_idx, doc_idx, starts, ends])
        )
        removed_lengths = np.bincount(doc_idx, ends - starts, len(block)).astype(
            np.int64
        )
        span_offsets = doc_idx.searchsorted(np.arange(len(block) + 1))
        retained_data = np.delete(data, ranges(bounds[doc_idx] + starts, ends - starts))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": list_array(
                    span_offsets, struct_array(start=starts, end=ends)
                ),
                "kept": bytes_to_strings(
                    retained_data, np.diff(bounds) - removed_lengths
                ).cast(pa.binary()),
            }
        )
