"""Suffix selection, sorted run construction and front coding."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from swelter.llm.arrays import ranges, run_start_mask, splitmix64

ANCHORED, SINGLE = 0, 1
# A row's length and all offsets within it must fit in one byte.
MAX_LENGTH = 128


class Run(NamedTuple):
    """Sorted rows with their longest common prefix (LCP) lengths and source locations.

    ``shared`` holds each row's LCP with the previous row. The three rows of ``places`` hold the
    document id, the variant and the suffix offset.
    """

    rows: np.ndarray
    shared: np.ndarray
    places: np.ndarray

    def where(self, mask: np.ndarray) -> "Run":
        row_idx = np.flatnonzero(mask)
        lcp = np.zeros(len(row_idx), self.shared.dtype)
        if len(row_idx) > 1:
            lcp[1:] = np.minimum.reduceat(
                self.shared[: row_idx[-1] + 1], row_idx[:-1] + 1
            )
        return Run(self.rows[row_idx], lcp, self.places[:, row_idx])


@dataclass(frozen=True)
class SuffixLayout:
    """The byte layout of a suffix row, used to match substrings of ``length`` bytes.

    A row holds a type tag, the suffix's leading bytes, its context (the preceding bytes), and the
    lengths of the context and suffix; unused bytes are zero. It represents every ``length``-byte
    substring of its text. A ``SINGLE`` row has no context and represents exactly one substring.
    """

    length: int

    def __post_init__(self):
        if not 3 <= self.length <= MAX_LENGTH:
            raise ValueError(f"length must be between 3 and {MAX_LENGTH}")

    @property
    def anchor(self) -> int:
        """The anchor size in bytes: the largest power of two not exceeding ``length / 3``."""
        return 1 << ((self.length // 3).bit_length() - 1)

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from the start of a substring to its anchor."""
        return self.length - self.anchor

    @property
    def width(self) -> int:
        return 1 + self.length + self.reach + 2

    def anchors(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's position and how many bytes its substrings cover before and from it.

        A substring's anchor is its minimizer: the leftmost byte n-gram with the smallest hash.
        Adjacent substrings usually share the same anchor.
        """
        num_windows = len(data) - self.length + 1
        if num_windows <= 0:
            return (np.zeros(0, np.int64),) * 3
        hashes = (
            splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32).take(data)
        )
        for step in (1 << power for power in range(self.anchor.bit_length() - 1)):
            hashes = (hashes[:-step] * 0x9E3779B1 + hashes[step:]) * 0x85EBCA6B
            hashes ^= hashes >> 15
        # Sliding-window minimum by doubling. The low byte tracks the offset of the smallest hash.
        minima, window_size = hashes << 8, 1
        while step := min(window_size, self.reach + 1 - window_size):
            minima = np.minimum(minima[:-step], minima[step:] + step)
            window_size = window_size + step
        offsets = minima.astype(np.uint8)

        in_bounds = np.ones(len(data), bool)
        tail_lengths = np.minimum(np.diff(bounds), self.length - 1)
        in_bounds[ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
        in_bounds = in_bounds[:num_windows]
        same_anchor = np.zeros(num_windows + 1, bool)
        same_anchor[1:-1] = (
            in_bounds[1:] & in_bounds[:-1] & (offsets[1:] + 1 == offsets[:-1])
        )
        first = np.flatnonzero(in_bounds & ~same_anchor[:-1])
        last = np.flatnonzero(in_bounds & ~same_anchor[1:])
        before = offsets[first].astype(np.int64)
        return first + before, before, self.length - offsets[last].astype(np.int64)

    def rows_at(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
    ) -> np.ndarray:
        padded = np.pad(data, (self.reach, self.length))
        windows = sliding_window_view(padded, self.reach + self.length)
        rows = np.full((len(positions), self.width), ANCHORED, np.uint8)
        self.suffix(rows)[:] = windows[positions, self.reach :]
        self.context(rows)[:] = windows[positions, : self.reach]
        rows[:, -2], rows[:, -1] = before, after
        rows[:, :-2] *= self._used(before, after)
        return rows

    def singles(
        self, rows: np.ndarray, locations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand rows into one ``SINGLE`` row per substring, and return them with their locations."""
        before, after = self.sizes(rows)
        counts = before + after - self.length + 1
        source_idx = np.repeat(np.arange(len(rows)), counts)
        shift = ranges(-before, counts)
        text = np.hstack([self.context(rows), self.suffix(rows)])
        expanded_rows = np.zeros((len(source_idx), self.width), np.uint8)
        locations = locations[:, source_idx]
        substrings = sliding_window_view(text, self.length, axis=1)
        self.suffix(expanded_rows)[:] = substrings[source_idx, self.reach + shift]
        expanded_rows[:, 0], expanded_rows[:, -1] = SINGLE, self.length
        locations[2] += shift
        return expanded_rows, locations

    def suffix(self, rows: np.ndarray) -> np.ndarray:
        return rows[:, 1 : 1 + self.length]

    def context(self, rows: np.ndarray) -> np.ndarray:
        return rows[:, 1 + self.length : -2]

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return rows[:, -2:].T.astype(np.int64)

    def anchor_bytes(self, rows: np.ndarray) -> np.ndarray:
        return as_byte_strings(self.suffix(rows)[:, : self.anchor])

    def range_keys(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's partition key: the prefix common to rows that may share a substring."""
        keys = rows[:, : 1 + self.length].copy()
        keys[rows[:, 0] == ANCHORED, 1 + self.anchor :] = 0
        return as_byte_strings(keys)

    def encode(self, run: Run, row_slice: slice) -> list[np.ndarray]:
        """Front-code a slice of a run, dropping the prefix each row shares with the previous one."""
        rows = run.rows[row_slice]
        lcp = run.shared[row_slice].astype(np.uint8)
        lcp[0] = 0
        before, after = rows[:, -2], rows[:, -1]
        literals = rows[:, :-2][self._fresh(lcp, before, after)]
        return [lcp, before, after, literals, *run.places[:, row_slice]]

    def decode(self, lcp, before, after, literals, *locations) -> Run:
        """Decode any number of concatenated slices produced by :meth:`encode`."""
        is_literal = self._fresh(lcp, before, after)
        rows = np.zeros((len(lcp), self.width), np.uint8)
        rows[:, :-2][is_literal] = literals
        rows[:, -2], rows[:, -1] = before, after
        fill_idx = np.arange(len(rows))
        for column in range(self.width - 2):
            fill_idx = fill_idx[lcp[fill_idx] > column]
            group_starts = np.maximum.accumulate(
                fill_idx * run_start_mask(fill_idx - np.arange(len(fill_idx)))
            )
            rows[fill_idx, column] = rows[group_starts - 1, column]
        return Run(rows, lcp.astype(np.int64), np.stack(locations))

    def _used(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each row that hold the type tag or text."""
        columns = np.arange(self.width - 2)
        in_suffix = columns <= np.arange(self.length + 1)[:, None]
        in_context = columns[::-1] < np.arange(self.reach + 1)[:, None]
        return (in_context[:, None] | in_suffix)[before, after]

    def _fresh(
        self, lcp: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        is_literal = self._used(before, after)
        is_literal &= np.arange(self.width - 2, dtype=np.uint8) >= lcp[:, None]
        return is_literal


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View rows of bytes as fixed-width strings, which numpy compares lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_mismatch = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=is_mismatch[:, :-1])
    return is_mismatch.argmax(axis=1)


def build_sorted_run(rows: np.ndarray, locations: np.ndarray) -> Run:
    order = np.argsort(as_byte_strings(rows), kind="stable")
    rows, lcp = rows[order], np.zeros(len(rows), np.int64)
    lcp[1:] = common_prefix_lengths(rows[1:], rows[:-1])
    return Run(rows, lcp, locations[:, order])
