"""Detect benchmark contamination in a corpus using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` segments. By the pigeonhole principle, every
match contains at least one unchanged segment. Segments are looked up by hash, and the text around
each hit is verified with Myers's bit-parallel edit distance ("A fast bit-vector algorithm for
approximate string matching based on dynamic programming", 1999). There are no false negatives.

An edit inserts, deletes or replaces one word. Case, punctuation and whitespace are ignored.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import (
    hash_windows,
    segment_ids,
    ranges,
    run_start_mask,
    slice_by_size,
)
from swelter.llm.texts import (
    LETTERS_AND_DIGITS,
    normalize_texts,
    map_texts,
    split_words,
    sanitize_text,
)
from swelter.workspace import checkpoint

LEAKS_TYPE = "array<struct<item_id:bigint,edits:int,item_words:int,end_word:int>>"
FILTER_SLOTS = 1 << 22
MAX_HITS_PER_BATCH = 1 << 20

_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "edits": pa.int32(),
        "item_words": pa.int32(),
        "end_word": pa.int32(),
    }
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = 0.25,
    exact_below: int = 8,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing the items (``item_id``, ``text``) found in each document.

    The full ``text`` is searched. Each leak records the minimum edit distance (``edits``) and the
    word position where the first match at that distance ends. An item of ``n`` words allows
    ``floor(error_rate * n)`` edits, but must match exactly if it has fewer than ``exact_below``
    words. Texts and items that are null or have no words never match. Items are deduplicated, while
    duplicate documents each get their own result. An existing ``leaks`` column is overwritten.

    The corpus is never shuffled. Items are sent to the tasks in blocks of about ``block_bytes``,
    and each block requires one scan of the corpus.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = items.select("item_id", sanitize_text("text").alias("text")).distinct()
    item_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = ceil(item_bytes / block_bytes)
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        leaks = map_texts(
            "text",
            SegmentIndex(block_items, error_rate, exact_below).search,
            LEAKS_TYPE,
        )
        if block:
            docs = checkpoint(docs)
            leaks = F.concat("leaks", leaks)
        docs = docs.withColumn("leaks", F.sort_array(leaks))
    return docs


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a match, preserving all input columns."""
    annotated = find_leaks(
        docs.select("text", F.struct("*").alias("document")), items, **options
    )
    return annotated.where(F.size("leaks") == 0).select("document.*")


def find_closest_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of ``text`` closest to ``pattern``.

    The current column of the dynamic programming matrix is encoded as two bit vectors: its positive
    and negative vertical deltas.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return best


class SegmentIndex:
    """Index of the segments in a block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, error_rate: float, exact_below: int):
        words = split_words(
            normalize_texts(items["text"].combine_chunks()), LETTERS_AND_DIGITS
        )
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._sizes = np.diff(words.bounds)
        self._budgets = (self._sizes * error_rate).astype(int) * (
            self._sizes >= exact_below
        )

        segment_counts = np.where(self._sizes > 0, self._budgets + 1, 0)
        item_idx = segment_ids(segment_counts)
        segment_idx = ranges(0, segment_counts)
        offsets = segment_idx * self._sizes[item_idx] // segment_counts[item_idx]
        widths = (segment_idx + 1) * self._sizes[item_idx] // segment_counts[
            item_idx
        ] - offsets
        self._widths = np.unique(widths).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in self._widths:
            starts = (self._bounds[item_idx] + offsets)[widths == width]
            hashes[widths == width] = hash_windows(self._words, width)[starts]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._offsets = offsets[order]
        self._filter = np.zeros(FILTER_SLOTS, bool)
        self._filter[hashes % FILTER_SLOTS] = True

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_words(normalize_texts(texts), LETTERS_AND_DIGITS)
        word_hashes, best_matches = words.hashes(), {}
        for positions, segments in self._hits(word_hashes):
            for row, item, start, stop in self._stretches(
                positions, segments, words.bounds
            ):
                pattern = self._words[self._bounds[item] : self._bounds[item + 1]]
                edits, end = find_closest_match(
                    pattern.tolist(), word_hashes[start:stop].tolist()
                )
                if edits <= self._budgets[item]:
                    match = (edits, len(pattern), int(start + end - words.bounds[row]))
                    best_matches[row, item] = min(
                        match, best_matches.get((row, item), match)
                    )
        leaks = [[] for _ in range(len(texts))]
        for (row, item), match in best_matches.items():
            leaks[row].append((self._ids[item], *match))
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _hits(self, word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and segment indices of hash matches in bounded batches."""
        for width in self._widths:
            hashes = hash_windows(word_hashes, width)
            positions = np.flatnonzero(self._filter[hashes % FILTER_SLOTS])
            starts = self._hashes.searchsorted(hashes[positions])
            counts = self._hashes.searchsorted(hashes[positions], "right") - starts
            for batch in slice_by_size(counts, MAX_HITS_PER_BATCH):
                yield np.repeat(positions[batch], counts[batch]), ranges(
                    starts[batch], counts[batch]
                )

    def _stretches(
        self, positions: np.ndarray, segments: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Return candidate spans around hits as ``[row, item, start, stop]``, merging overlaps."""
        rows = row_offsets.searchsorted(positions, "right") - 1
        items = self._items[segments]
        aligned_starts = positions - self._offsets[segments]
        max_edits = self._budgets[items]
        starts = np.maximum(aligned_starts - max_edits, row_offsets[rows])
        stops = np.minimum(
            aligned_starts + self._sizes[items] + max_edits, row_offsets[rows + 1]
        )
        order = np.lexsort((aligned_starts, rows, items))
        rows = rows[order]
        items = items[order]
        starts = starts[order]
        stops = stops[order]
        is_start = (
            run_start_mask(items) | run_start_mask(rows) | (starts > np.roll(stops, 1))
        )
        merged = [
            rows[is_start],
            items[is_start],
            starts[is_start],
            stops[np.roll(is_start, -1)],
        ]
        return iter(np.column_stack(merged).tolist())
