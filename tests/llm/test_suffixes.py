from random import Random

import numpy as np
import pytest

from swelter.llm.suffixes import remove_repeats
from swelter.llm.suffixes.loser_tree import merge_runs
from swelter.llm.suffixes.runs import SuffixLayout, build_sorted_run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    sort_nulls_first,
    generate_text,
)


def brute_force_repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    result = []
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for offset in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[offset : offset + length], doc_id)
    for doc_id, text in encoded_rows:
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = True
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        deduplicated = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        result.append(
            (doc_id, len(text), span_bounds.reshape(-1, 2).tolist(), deduplicated)
        )
    return sort_nulls_first(result)


def removed(spark, rows: list[tuple], length: int, **options) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), length, **options).collect()
    return sort_nulls_first(
        (doc_id, size, [*map(list, spans)], deduplicated)
        for doc_id, size, spans, deduplicated in result
    )


@pytest.mark.parametrize(
    ("length", "options"),
    [(50, {}), (50, {"run_bytes": 2000, "fan_in": 4}), (13, {"run_bytes": 4000})],
    ids=["one range", "several levels", "crowded anchors"],
)
def test_removed_spans_match_brute_force(spark, length, options):
    rng = Random(5)
    passage = generate_text(80, 1, "cc")
    texts = [replace_words(passage, seed % 9, seed) for seed in range(30)]
    texts += ["".join(rng.choices("ab\x00", (12, 1, 1), k=300)) for _ in range(30)]
    texts += [
        f"{seed}<{generate_text(40, 2)[seed : seed + 45 + seed % 9]}>{seed}"
        for seed in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 3000,
        "a" * 49,
        "a" * 50,
        generate_text(30, 3) * 3,
        generate_text(40, 2),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], generate_text(40, 2)),
        (None, passage),
        (None, generate_text(30, 3)),
    ]

    assert removed(spark, rows, length, **options) == brute_force_repeated_spans(
        rows, length
    )


def test_deduplicates_text_larger_than_run_size(spark):
    text = generate_text(30_000, 1)
    rows = [
        (1, text),
        (2, replace_words(text, 500, 2)),
        (3, text[-50:]),
        (4, text[-25:] + text[:25]),
    ]

    assert removed(spark, rows, 50, run_bytes=50_000) == brute_force_repeated_spans(
        rows, 50
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_removes_nothing_when_no_text_reaches_min_length(spark, rows):
    assert removed(spark, rows, 50) == brute_force_repeated_spans(rows, 50)


@pytest.mark.parametrize("runs", [1, 2, 7])
@pytest.mark.parametrize("alphabet", [1, 2, 256])
def test_front_coded_runs_merge_in_sorted_order(runs, alphabet):
    rng = np.random.default_rng(runs)
    layout = SuffixLayout(12)
    data = rng.integers(alphabet, size=9000, dtype=np.uint8)
    positions, before, after = layout.anchors(data, np.array([0, len(data)]))
    full_run = build_sorted_run(
        layout.rows_at(data, positions, before, after), np.tile(positions, (3, 1))
    )
    run_ids = rng.integers(runs, size=len(positions))
    encoded_runs = [
        layout.encode(full_run.where(run_ids == run_id), slice(None))
        for run_id in range(runs)
    ]

    merged = merge_runs(
        layout.decode(*map(np.concatenate, zip(*encoded_runs))), np.bincount(run_ids)
    )

    assert np.array_equal(merged.rows, full_run.rows) and np.array_equal(
        merged.shared, full_run.shared
    )
    rows_in_text_order = [
        run.rows[np.argsort(run.places[2])] for run in (merged, full_run)
    ]
    assert np.array_equal(*rows_in_text_order)
