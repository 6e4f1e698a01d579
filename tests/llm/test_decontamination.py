from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swelter.llm.decontamination import (
    find_closest_match,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import make_df, to_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, symbol in enumerate(text, 1):
        prev, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev[row] + (pattern_symbol != symbol),
                    prev[row + 1] + 1,
                    column[row] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = Random(3)
    items = [generate_text(size, size).split() for size in (3, 7, 8, 13, 30, 80)]
    texts = []
    for seed in range(90):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        prefix, suffix = (
            generate_text(rng.choice((0, 25)), 100 + seed).split() for _ in range(2)
        )
        texts.append(prefix + words + suffix)
    expected = [
        (doc_id, item_id, match[0], len(item), match[1])
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_edit_distance(item, text))[0]
        <= (len(item) // 4 if len(item) >= 8 else 0)
    ]

    result = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))),
        make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
        block_bytes=block_bytes,
    )

    assert 30 < len(expected) < 90
    assert to_sorted_tuples(result.selectExpr("doc_id", "inline(leaks)")) == expected


def test_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    item = "Wie groß ist die Straße, über die wir fahren?"
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, "天地玄黄"), (2, None), (3, "?")],
    )
    contaminated = [
        f"{generate_text(250_000, 1)} „{item.upper().replace(' ', ' –\n')}“",
        "曰天地玄黄也",
    ]
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (0, None),
            *((None, text) for text in contaminated),
        ],
    )

    clean_df = drop_contaminated(docs, items)

    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        docs.where("doc_id IS NOT NULL")
    )
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert drop_contaminated(docs.limit(0), items).isEmpty()
