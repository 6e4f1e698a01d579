"""K-way merge of sorted runs using loser trees that track longest common prefixes (LCPs).

Each node stores the loser of its last comparison and that row's LCP with the winner. When a winner
is popped, every LCP on its path is relative to it, as is the LCP of the next row in its run.
Of two rows, the one with the longer LCP sorts first, so bytes are compared only on a tie, and then
only from the end of the common prefix (Bingmann, Eberle and Sanders,
"Engineering parallel string sorting", 2017).

A single tree would need a Python-level step per comparison. The runs are therefore partitioned into
many lanes (contiguous key ranges) with one tree each, and numpy vectorizes across the lanes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from swelter.llm.arrays import lengths_to_offsets
from swelter.llm.suffixes.runs import Run, as_byte_strings, common_prefix_lengths

ROWS_PER_LANE = 128
SAMPLES_PER_LANE = 12
# A tree entry is packed into one integer: the row index in the low 32 bits and LCP + 1 in the high
# 32 bits. The larger entry therefore wins, and 0 is the sentinel for an exhausted run.
_ROW_MASK = (1 << 32) - 1


def merge_runs(runs: Run, lengths: np.ndarray) -> Run:
    """Merge concatenated sorted runs with the given ``lengths`` into one sorted run."""
    lane_bounds = _partition_into_lanes(
        as_byte_strings(runs.rows), lengths_to_offsets(lengths)
    )
    sizes = np.diff(lane_bounds, axis=0).sum(axis=1)
    starts = lengths_to_offsets(sizes)[:-1]
    # Sort lanes by descending size so that the active lanes always come first.
    lane_order = np.argsort(-sizes)
    trees = _LoserTrees(runs, lane_bounds[lane_order], lane_bounds[lane_order + 1])
    winners = np.empty(len(runs.rows), np.int64)
    for step, num_active in enumerate(
        np.searchsorted(-sizes[lane_order], -np.arange(sizes.max()))
    ):
        winners[starts[lane_order[:num_active]] + step] = trees.pop(num_active)
    del trees
    order = winners & _ROW_MASK
    lcp = (winners >> 32) - 1
    rows = runs.rows[order]
    boundary_idx = starts[(starts > 0) & (sizes > 0)]
    lcp[boundary_idx] = common_prefix_lengths(
        rows[boundary_idx], rows[boundary_idx - 1]
    )
    return Run(rows, lcp, runs.places[:, order])


class _LoserTrees:
    """One loser tree per lane, over rows from ``starts[lane, run]`` up to ``ends[lane, run]``."""

    def __init__(self, runs: Run, starts: np.ndarray, ends: np.ndarray):
        (num_rows, self._width), (num_lanes, num_runs) = runs.rows.shape, starts.shape
        self._tails = sliding_window_view(
            np.pad(runs.rows.ravel(), (0, self._width)), self._width
        )
        self._depth = (num_runs - 1).bit_length()
        num_leaves = 1 << self._depth
        self._successors = np.append(
            _pack_entry(np.arange(1, num_rows), runs.shared[1:]), 0
        )
        self._successors[ends[ends > starts] - 1] = 0
        self._leaves = num_leaves + np.repeat(
            np.arange(num_runs), (ends - starts).sum(axis=0)
        )

        self._losers = np.zeros(num_lanes * num_leaves, np.int64)
        self._roots = np.arange(num_lanes) * num_leaves
        entries = np.zeros((2 * num_leaves, num_lanes), np.int64)
        entries[num_leaves : num_leaves + num_runs] = (
            _pack_entry(starts, 0) * (ends > starts)
        ).T
        for node in range(num_leaves - 1, 0, -1):
            entries[node], losers = self._play(entries[2 * node], entries[2 * node + 1])
            self._losers[self._roots + node] = losers
        self._winners = entries[1].copy()

    def pop(self, num_lanes: int) -> np.ndarray:
        """Pop the winners of the first ``num_lanes`` trees and replay their leaf-to-root paths."""
        winners = self._winners[:num_lanes]
        entries = self._successors[winners & _ROW_MASK]
        nodes = self._leaves[winners & _ROW_MASK]
        for _ in range(self._depth):
            nodes >>= 1
            node_idx = self._roots[:num_lanes] + nodes
            entries, self._losers[node_idx] = self._play(
                entries, self._losers[node_idx]
            )
        self._winners = entries
        return winners

    def _play(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        winners = np.maximum(left, right)
        losers = np.minimum(left, right)
        tied = np.flatnonzero(((winners ^ losers) <= _ROW_MASK) & (losers > 0))
        row_a = winners[tied] & _ROW_MASK
        row_b = losers[tied] & _ROW_MASK
        lcp = (losers[tied] >> 32) - 1
        tail_a, tail_b = (
            self._tails[row * self._width + lcp] for row in (row_a, row_b)
        )
        # A tail extends into the next row; a first mismatch there means that the rows are equal.
        tail_lcp = common_prefix_lengths(tail_a, tail_b)
        mismatch_idx = np.arange(len(tied)), np.minimum(tail_lcp, self._width - 1)
        smaller = np.where(tail_a[mismatch_idx] <= tail_b[mismatch_idx], row_a, row_b)
        winners[tied] = _pack_entry(smaller, lcp)
        losers[tied] = _pack_entry(
            row_a + row_b - smaller, np.minimum(lcp + tail_lcp, self._width)
        )
        return winners, losers


def _pack_entry(row_idx: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
    return (lcp + 1) << 32 | row_idx


def _partition_into_lanes(keys: np.ndarray, run_bounds: np.ndarray) -> np.ndarray:
    """Return the lane bounds in each run. Ties break by position, so equal keys can span lanes."""
    sample = np.arange(0, len(keys), ROWS_PER_LANE // SAMPLES_PER_LANE)
    sample = sample[np.argsort(keys[sample], kind="stable")][
        SAMPLES_PER_LANE::SAMPLES_PER_LANE
    ]
    splitters = keys[sample]
    lane_bounds = np.empty((len(sample) + 2, len(run_bounds) - 1), np.int64)
    lane_bounds[0], lane_bounds[-1] = run_bounds[:-1], run_bounds[1:]
    for run_idx, (start, end) in enumerate(zip(run_bounds, run_bounds[1:])):
        low = start + keys[start:end].searchsorted(splitters, "left")
        high = start + keys[start:end].searchsorted(splitters, "right")
        lane_bounds[1:-1, run_idx] = sample.clip(low, high)
    return lane_bounds
