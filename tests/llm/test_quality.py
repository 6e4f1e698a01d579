import numpy as np
import pytest

from swelter.llm.quality import (
    NUM_FEATURES,
    AttentionPass,
    Bags,
    init_weights,
    train_quality_model,
)
from swelter.llm.queries import quality_scores
from swelter.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.rows import make_df, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(rng)
    weights = {
        name: rng.normal(0, 0.3, weight.shape)
        for name, weight in initial_weights.items()
    }
    bags = Bags(rng.normal(0, 0.2, (9, NUM_FEATURES)), np.array([1, 5, 3]))
    targets = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = AttentionPass(weights | {name: weights[name] + delta}, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in AttentionPass(weights, bags).gradients(targets).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name


def test_attention_locates_spam_passage_from_document_labels(spark):
    def make_text(doc_id: int) -> str:
        return generate_text(600, doc_id) + " $$$ BUY!!!" * (0 if doc_id % 2 else 40)

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(160)])
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(120)]
    )

    model = train_quality_model(docs_df, labels_df, steps=200)

    held_out = collect_by_doc_id(
        docs_df.where("doc_id >= 120").withColumn("found", model.assess("text"))
    )
    for doc_id, row in held_out.items():
        score, attention = row["found"].values()
        assert abs(score - doc_id % 2) < 0.2 and sum(attention) == pytest.approx(1)
        assert doc_id % 2 or np.argmax(attention) == len(attention) - 1


def test_scores_edge_case_rows_and_defaults_to_half_without_labels(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(250_000, 1)]),
        (3, "again"),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows)
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (7, 1), (99, 1)],
    )

    def train_and_score(docs_df, labels_df) -> list[float]:
        model = train_quality_model(docs_df, labels_df, max_bytes=1000, steps=5)
        return [
            score
            for (score,) in to_sorted_tuples(
                docs_df.select(model.assess("text")["score"])
            )
        ]

    assert [0 <= score <= 1 for score in train_and_score(docs_df, labels_df)] == [
        True
    ] * len(rows)
    assert set(train_and_score(docs_df, labels_df.limit(0))) == {0.5}
    assert train_and_score(docs_df.limit(0), labels_df) == []


def test_predicts_labels_of_held_out_sample_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")

    predictions_df = (
        quality_scores(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )

    assert predictions_df.selectExpr("avg(int(quality = predicted))").first()[0] > 0.95
