"""Duplicate substring detection over sorted suffixes.

Spans are stored as arrays with four rows: document id, variant, start and exclusive end.
"""

import numpy as np

from swelter.llm.arrays import run_start_mask
from swelter.llm.suffixes.runs import SuffixLayout, Run, build_sorted_run


def deduplicate_run(layout: SuffixLayout, run: Run) -> tuple[Run, np.ndarray]:
    """Deduplicate rows, keeping those with the smallest document id. Return the rest as spans.

    A passage that occurs in, say, a third of all documents is thus emitted only once per run.
    """
    is_duplicate = _has_smaller_id(run.places[0], run.shared < layout.width)
    return run.where(~is_duplicate), _build_spans(
        run.places[:, is_duplicate], *layout.sizes(run.rows[is_duplicate])
    )


def find_repeated_spans(layout: SuffixLayout, run: Run) -> np.ndarray:
    """Find the span of each row's substrings that also occur under a smaller document id.

    Consider the substrings that start ``shift`` bytes before their anchors. Two are equal if their
    contexts share the last ``shift`` bytes and their suffixes share the remaining bytes, which
    groups them together in the run. A row's substrings overlap at its anchor, so they form one span.
    """
    before, after = layout.sizes(run.rows)
    neighbour_lcp = np.maximum(run.shared, np.append(run.shared[1:], 0)) - 1
    required_shift = layout.length - np.minimum(neighbour_lcp, after)
    is_candidate = required_shift <= before
    run = run.where(is_candidate)
    required_shift = required_shift[is_candidate]
    before = before[is_candidate]

    num_rows = len(run.rows)
    reversed_contexts = build_sorted_run(
        layout.context(run.rows)[:, ::-1], np.arange(num_rows)[None]
    )
    context_rank = np.argsort(reversed_contexts.places[0])
    min_shift = np.full(num_rows, layout.length)
    max_shift = np.full(num_rows, -1)
    for shift in range(layout.reach + 1):
        row_idx = np.flatnonzero((required_shift <= shift) & (shift <= before))
        suffix_ids = np.cumsum(run.shared <= layout.length - shift)[row_idx]
        substring_ids = (
            suffix_ids * (num_rows + 1)
            + np.cumsum(reversed_contexts.shared < shift)[context_rank[row_idx]]
        )
        order = np.argsort(substring_ids, kind="stable")
        row_idx = row_idx[order]
        row_idx = row_idx[
            _has_smaller_id(
                run.places[0, row_idx], run_start_mask(substring_ids[order])
            )
        ]
        min_shift[row_idx], max_shift[row_idx] = (
            np.minimum(min_shift[row_idx], shift),
            shift,
        )
    has_match = max_shift >= 0
    return _build_spans(
        run.places[:, has_match],
        max_shift[has_match],
        layout.length - min_shift[has_match],
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans by document and start offset, and merge overlapping or adjacent ones."""
    spans = spans[:, np.lexsort(spans[2::-1])]
    # Texts are shorter than 2 ** 32 bytes, so this offset prevents merging across documents.
    doc_offsets = np.cumsum(run_start_mask(spans[0]) | run_start_mask(spans[1])) << 32
    max_end = np.maximum.accumulate(doc_offsets + spans[3])
    is_group_start = np.ones(len(doc_offsets), bool)
    is_group_start[1:] = (doc_offsets + spans[2])[1:] > max_end[:-1]
    return np.vstack(
        [
            spans[:3, is_group_start],
            (max_end - doc_offsets)[np.roll(is_group_start, -1)],
        ]
    )


def _has_smaller_id(ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Flag ids above their group's minimum; ``is_group_start`` marks each group's first row."""
    return (
        ids
        > np.minimum.reduceat(ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _build_spans(
    locations: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    return np.vstack([locations[:2], locations[2] - before, locations[2] + after])
