from itertools import combinations

import pyarrow as pa
import pytest

from swelter.llm.arrays import list_array_to_matrix
from swelter.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    sort_nulls_first,
    generate_text,
    reference_connected_components,
    words_of,
)
from tests.rows import to_sorted_tuples


def brute_force_deduplicate(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in components.items()
    ]


@pytest.mark.parametrize(("width", "tile_shingles"), [(2, 3000), (5, 400_000)])
def test_groups_match_brute_force_comparison(spark, width, tile_shingles):
    chain = [generate_text(150, 1)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 12 // width, step))
    cluster = [
        replace_words(generate_text(120, 2), seed % (24 // width), 100 + seed)
        for seed in range(90)
    ]
    boilerplate = [
        f"{generate_text(60, 3)} {generate_text(seed, 200 + seed)}"
        for seed in range(40)
    ]
    long_text = generate_text(200_000, 4)
    extra_cases = [
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        long_text,
        replace_words(long_text, 50, 1),
    ]
    texts = [
        *chain[::2],
        *cluster,
        *boilerplate,
        *chain[1::2],
        *EDGE_CASE_TEXTS * 2,
        *extra_cases,
    ]

    result = group_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(width),
        tile_shingles=tile_shingles,
    )

    assert to_sorted_tuples(result) == brute_force_deduplicate(texts, width)


def test_lsh_miss_rate_at_threshold_matches_theoretical_rate():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 45))
        for pair in range(3000)
        for start in (0, 5)
    ]
    config = SimilarityConfig(shingle_words=1, collections=6)

    keys = list_array_to_matrix(config.signatures(pa.array(texts)).field("collections"))

    missed = (keys[::2] == keys[1::2]).sum(axis=1) < 2
    assert missed.mean() == pytest.approx(config.miss_rate(), abs=0.025)
    assert config.is_met(40, 45, 45) and SimilarityConfig().miss_rate() < 1e-4


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    expected = [
        (None, text),
        (None, text),
        (-5, text),
        (3, other_text),
        (4, None),
        (6, ""),
        (7, ""),
    ]
    duplicates = [
        (1, replace_words(text, 1, 0)),
        (1, "its other text"),
        (2, "ITS other text"),
        (3, other_text),
    ]
    docs = documents(spark, expected + duplicates)

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == sort_nulls_first(expected)


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
