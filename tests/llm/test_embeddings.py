import numpy as np

from swelter.llm.embeddings import group_similar_vectors
from swelter.llm.quantiser import Quantiser
from swelter.llm.tables import SCHEMAS
from tests.llm.corpus import reference_connected_components, with_colliding_columns
from tests.rows import to_sorted_tuples


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_embeddings_df(spark, rows):
    return with_colliding_columns(spark.createDataFrame(rows, SCHEMAS["embeddings"]))


def group_and_compare(spark, vectors: np.ndarray, labels: np.ndarray, **options):
    """Return the operator's rows and a brute-force cosine similarity adjacency matrix."""
    vectors = vectors.astype(np.float32)
    normalized = l2_normalize(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return (
        to_sorted_tuples(
            group_similar_vectors(create_embeddings_df(spark, rows), **options)
        ),
        adjacency,
    )


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))
    noise = l2_normalize(rng.normal(size=vectors.shape)) * rng.uniform(
        0.17, 0.22, (2000, 1)
    )

    all_vectors = np.vstack([vectors, 3 * (vectors + noise)])
    result, adjacency = group_and_compare(spark, all_vectors, np.arange(4000) % 2)

    degrees = np.array([row[1] for row in result])
    assert 2000 < adjacency.sum() < 3500
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.99 * adjacency.sum()


def test_dense_cluster_split_across_tiles_has_exact_counts(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(1, 0.03, (200, 20))
    vectors = np.vstack([rng.normal(size=(300, 20)), cluster, cluster[[0] * 60]])

    labels = np.arange(len(vectors)) % 2
    result, adjacency = group_and_compare(
        spark, vectors, labels, tile_size=4, recall=1.0
    )

    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert result == [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in components.items()
    ]


def test_invalid_vectors_match_nothing_and_duplicate_rows_are_counted(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1.0, 2.0], 1)] * 2 + [(2, [1e-30, 2e-30], 1), (3, [1.0, 2.0, 0.0], 1)]
    rows += [
        (vec_id, [1.0, 2.0], label)
        for vec_id, label in ((4, None), (5, None), (6, 2), (None, 1))
    ]

    result = to_sorted_tuples(group_similar_vectors(create_embeddings_df(spark, rows)))

    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(10, 22))]
    assert result == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        *singletons,
    ]
    assert group_similar_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_approximate_distances_are_within_quantisation_error():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(1500, 16))).astype(np.float32)
    quantiser = Quantiser.fit(vectors, lists=4, subspaces=2, generator=rng)
    members = vectors[quantiser.nearest_lists(vectors, 1)[:, 0] == 3]

    codes, errors = quantiser.encode(members, np.full(len(members), 3))

    approx = np.sqrt(np.abs(quantiser.squared_distances(vectors[:50], 3, codes)))
    exact = np.linalg.norm(vectors[:50, None] - members, axis=2)
    assert (np.abs(approx - exact) <= errors + 1e-3).all() and errors.mean() < 0.5
