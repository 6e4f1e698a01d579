from collections import Counter
from itertools import product
from math import log10, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from swelter.llm.pitman_yor import Prior, score_texts
from swelter.llm.pitman_yor.seating import SeatingSampler, log_stirling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    sort_nulls_first,
    generate_text,
    words_of,
)
from tests.rows import to_sorted_tuples

BOUNDARY_TOKEN = b""


def score(spark, rows: list[tuple], **options):
    """Score all rows, holding out those with a negative ID from training."""
    return score_texts(documents(spark, rows), F.col("doc_id") >= 0, **options)


def extract_bigrams(text: str | None) -> list[tuple[bytes, bytes]]:
    return list(
        zip([BOUNDARY_TOKEN, *words_of(text)], [*words_of(text), BOUNDARY_TOKEN])
    )


def exact_posterior_predictive(
    train_texts: list[str], bigrams: list[tuple], prior: Prior
) -> list[float]:
    """Compute posterior predictive probabilities, marginalizing over table counts at both levels."""
    discount, concentration = prior
    counts = Counter(bigram for text in train_texts for bigram in extract_bigrams(text))
    stirling = np.exp(log_stirling(counts.total(), discount))
    base_prob = 1 / (len({word for _, word in counts}) + 1)

    def enumerate_seatings(customers: Counter):
        for tables in product(*(range(1, count + 1) for count in customers.values())):
            weight = prod(stirling[index] for index in zip(customers.values(), tables))
            yield Counter(dict(zip(customers, tables))), weight

    def sum_by_token(bigram_counts: Counter, position: int) -> Counter:
        return Counter(bigram[position] for bigram in bigram_counts.elements())

    def rising_factorial(step: float, count: int) -> float:
        return prod(concentration + step * i for i in range(count))

    def predict(customers, tables, total_customers, total_tables, parent_prob) -> float:
        backoff_mass = (concentration + discount * total_tables) * parent_prob
        return (customers - discount * tables + backoff_mass) / (
            concentration + total_customers
        )

    weights = []
    predictions = []
    context_customers = sum_by_token(counts, 0)
    for tables, weight in enumerate_seatings(counts):
        context_tables, parent_customers = sum_by_token(tables, 0), sum_by_token(
            tables, 1
        )
        weight *= prod(
            rising_factorial(discount, count) for count in context_tables.values()
        ) / rising_factorial(1, parent_customers.total())
        for parent_tables, parent_weight in enumerate_seatings(parent_customers):
            n_parent_tables = parent_tables.total()
            weights.append(
                weight
                * parent_weight
                * rising_factorial(discount, n_parent_tables)
                * base_prob**n_parent_tables
            )
            parent_probs = {
                w: predict(
                    parent_customers[w],
                    parent_tables[w],
                    parent_customers.total(),
                    n_parent_tables,
                    base_prob,
                )
                for _, w in bigrams
            }
            predictions.append(
                [
                    predict(
                        counts[v, w],
                        tables[v, w],
                        context_customers[v],
                        context_tables[v],
                        parent_probs[w],
                    )
                    for v, w in bigrams
                ]
            )
    return np.average(predictions, axis=0, weights=weights)


def test_weighted_stirling_numbers_sum_to_normalizing_constant():
    discount, concentration, customers = 0.3, 2.0, 12
    table_weights = np.cumprod(concentration + discount * np.arange(customers))

    total = np.exp(log_stirling(customers, discount)[customers, 1:]) @ table_weights

    assert total == pytest.approx(np.prod(concentration + np.arange(customers)))


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("customers", [2, 40, 129, 900])
@pytest.mark.parametrize("weight", [0, 0.01, 3, 200, 1e6])
def test_sampled_table_counts_match_exact_conditional(discount, customers, weight):
    support = np.arange(1, customers + 1)
    log_weights = log_stirling(customers, discount)[customers, 1:] + support * np.log(
        weight + 1e-300
    )
    mean = np.average(support, weights=np.exp(log_weights - log_weights.max()))
    std = np.sqrt(
        np.average(
            (support - mean) ** 2, weights=np.exp(log_weights - log_weights.max())
        )
    )

    table_counts = SeatingSampler(discount).draw_tables(
        np.full(20_000, customers), np.full(20_000, weight), np.random.default_rng(0)
    )

    assert 1 <= table_counts.min() and table_counts.max() <= customers
    assert table_counts.mean() == pytest.approx(mean, rel=0.04)
    assert table_counts.std() == pytest.approx(std, rel=0.06, abs=0.02)


def test_averaged_predictions_approximate_exact_posterior(spark):
    train_texts = ["a b a b a b a b", "a b c", "c c"]
    test_texts = ["a b", "b c a", "unknown a", ""]
    rows = [
        *enumerate(train_texts),
        *((-1 - i, text) for i, text in enumerate(test_texts)),
    ]
    prior = Prior(0.5, 1.0)

    scored_df = score(
        spark, rows, context_prior=prior, parent_prior=prior, burn_in=1, samples=12
    )

    scores = [
        score
        for _, score in to_sorted_tuples(
            scored_df.where("doc_id < 0"), "doc_id", "score"
        )
    ][::-1]
    expected = [
        np.log10(
            exact_posterior_predictive(train_texts, extract_bigrams(text), prior)
        ).sum()
        for text in test_texts
    ]
    assert scores == pytest.approx(expected, rel=0.05)


def test_counts_and_base_scores_are_exact_across_blocks_and_shards(spark):
    phrase = "One two three four five six"
    rows = [(seed, f"{generate_text(60, seed)} {phrase}") for seed in range(-8, 40)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        rows[20],
        (None, "no id"),
        (50, generate_text(5000, 50)),
    ]
    rows += [(-20, phrase.upper()), (-21, " ".join(reversed(phrase.split())))]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id >= 0]
    counts = Counter(word for text in train_texts for _, word in extract_bigrams(text))

    scored_df = score(spark, rows, block_bytes=6000, burn_in=1, samples=2)

    expected = []
    for doc_id, text in rows:
        token_counts = [counts[word] for _, word in extract_bigrams(text)]
        base_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
                base_score,
            )
        )
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert to_sorted_tuples(scored_df, *columns) == [
        (*exact_values, pytest.approx(base_score, rel=1e-12))
        for *exact_values, base_score in sort_nulls_first(expected)
    ]
    forward_row, reversed_row = (
        collect_by_doc_id(scored_df)[doc_id] for doc_id in (-20, -21)
    )
    assert (
        forward_row["score"] > forward_row["base_score"] + 5 > reversed_row["score"] + 5
    )
    assert forward_row["perplexity"] == pytest.approx(10 ** (-forward_row["score"] / 7))


@pytest.mark.parametrize("rows", [[], [(-1, "some words"), (-2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    scored_df = score(spark, rows, burn_in=0, samples=1, waves=1)

    assert to_sorted_tuples(scored_df, "train_tokens", "base_score", "score") == [
        (0, 0, 0)
    ] * len(rows)
