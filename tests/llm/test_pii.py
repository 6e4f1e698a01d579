"""All addresses, numbers and tokens here are synthetic test data."""

from itertools import product

import numpy as np
import pytest

from swelter.llm.pii import Span, crf, learn_tagger
from swelter.llm.pii.examples import generate_synthetic_examples
from swelter.llm.pii.lstm import LstmPass, init_weights
from swelter.llm.pii.patterns import find_pattern_spans
from swelter.llm.pii.tagger import CORE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.rows import to_sorted_tuples


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [generate_text(60, seed) for seed in range(50)] + [
        *EDGE_CASE_TEXTS,
        "ka someone@example.org ti",
    ] * 2
    return learn_tagger(documents(spark, enumerate(texts)))


def path_score(emissions: np.ndarray, transitions: np.ndarray, path) -> float:
    return (
        emissions[np.arange(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a.b@c.de. x@y a@b.c+d@e.f", ["a.b@c.de", "a@b.c", "+d@e.f"]),
        ("1.2.3.4.5 1.2.3.256 999.1.2.3.4 0000255.0.0.1", ["1.2.3.4", "0000255.0.0.1"]),
        (
            "4111 1111-1111 1111, 4111111111111112, 4111111111111111 1234",
            ["4111 1111-1111 1111"],
        ),
        ("+1 (555) 010-0000. +1234 +1234567890123456", ["+1 (555) 010-0000"]),
        pytest.param(
            "a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1", [], id="long runs"
        ),
    ],
)
def test_patterns_take_leftmost_match_without_backtracking(text, expected):
    assert [text[start:end] for _, start, end in find_pattern_spans(text)] == expected


def test_lstm_and_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: weight.astype(float) for name, weight in init_weights(3, rng).items()
    }
    weights["transitions"] = rng.normal(size=(3, 3))
    symbols = rng.integers(128, size=(5, 2))
    tags = rng.integers(3, size=(5, 2))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = weights | {name: weights[name] + delta}
        total = 0
        windows = np.moveaxis(LstmPass(perturbed, symbols).emissions, 2, 0)
        for emissions, gold_path in zip(windows, tags.T):
            paths = [gold_path, *map(list, product(range(3), repeat=5))]
            gold_score, *scores = (
                path_score(emissions, perturbed["transitions"], path) for path in paths
            )
            total += np.logaddexp.reduce(scores) - gold_score
        return total

    network = LstmPass(weights, symbols, for_training=True)
    d_emissions, d_transitions = crf.loss_gradients(
        network.emissions, weights["transitions"], tags
    )
    for name, gradient in (
        network.gradients(d_emissions) | {"transitions": d_transitions}
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        finite_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(finite_diff, rel=1e-4), name


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_candidate_mask_agree_with_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 7, 1, 5])
    emissions = rng.normal([2, 0, 0], 2, (16, 3))
    transitions = rng.normal(size=(3, 3))

    tags = crf.viterbi_decode(emissions, lengths, transitions)

    for scores, decoded in zip(
        *(np.split(array, lengths.cumsum()[:-1]) for array in (emissions, tags))
    ):
        padded = np.pad(scores, ((1, 1), (0, 0)))
        paths = product(range(3), repeat=len(scores))
        best_path = max(
            paths, key=lambda path: path_score(padded, transitions, [0, *path, 0])
        )
        assert tuple(decoded) == best_path
        assert crf.entity_candidate_mask(
            scores[:, 1:].max(axis=1) - scores[:, 0], transitions
        )[decoded > 0].all()


def test_model_finds_held_out_spans_without_patterns(tagger):
    examples = list(
        generate_synthetic_examples(
            [generate_text(20, seed) for seed in range(100, 140)], 600, seed=9
        )
    )

    predictions = tagger.tag([text for text, _ in examples])

    assert (
        np.mean(
            [predicted == spans for predicted, (_, spans) in zip(predictions, examples)]
        )
        > 0.95
    )


def test_span_crossing_window_boundary_is_not_split(tagger):
    card_number = "4000 1234 5678 9011"
    starts = range(CORE - 22, CORE + 3)

    predictions = tagger.tag(
        [
            f"{generate_text(99, 1)[: start - 1]} {card_number} {generate_text(99, 2)}"
            for start in starts
        ]
    )

    assert predictions == [
        [Span("card", start, start + len(card_number))] for start in starts
    ]


def test_keeps_pattern_spans_and_adds_model_spans(spark, tagger):
    long_text = generate_text(200_000, 3)
    text = "😀 call (555) 010-4477 or ka.ti@example.org on 10.0.0.12 today"
    docs = documents(spark, [(1, text), (2, f"{long_text} {text}")])

    detected = collect_by_doc_id(
        docs.select("doc_id", tagger.find("text").alias("spans"))
    )
    redacted = to_sorted_tuples(docs.select("doc_id", tagger.redact("text")))

    spans = [
        (text[span["start"] : span["end"]], span["by_pattern"])
        for span in detected[1]["spans"]
    ]
    assert spans == [
        ("ka.ti@example.org", True),
        ("10.0.0.12", True),
        ("(555) 010-4477", False),
    ]
    expected = "😀 call [PHONE] or [EMAIL] on [IP] today"
    assert redacted == [(1, expected), (2, f"{long_text} {expected}")]


def test_redact_leaves_clean_and_edge_case_texts_unchanged(spark, tagger):
    clean_text = "On 2024-01-15 at 10:30:00, version 2.0 cost $19.99 (see os.path.join, pp. 12-19)."
    docs = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, clean_text, clean_text]]
    )

    assert to_sorted_tuples(
        docs.withColumn("text", tagger.redact("text"))
    ) == to_sorted_tuples(docs)
    assert docs.limit(0).select(tagger.find("text")).isEmpty()
