"""Near-duplicate detection for embeddings, using a product-quantised (IVF-PQ) index.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest inverted
list and probes enough lists to find its neighbours. Within a list, distance table lookups on the
PQ codes prune most candidates, and the rest are verified by exact cosine similarity. Pruning
accounts for each member's quantisation error, so only probe selection can cause false negatives.

Large lists are split into tiles, and each tile pair returns link counts and a spanning forest
instead of every matching pair.
"""

from dataclasses import dataclass
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import list_array_to_matrix, matrix_to_list_array
from swelter.llm.groups import compare_tiles, assign_component_ids
from swelter.llm.quantiser import Quantiser
from swelter.llm.scratch import checkpoint_and_cleanup
from swelter.operators.components import label_components
from swelter.operators.python_tasks import Batches, map_batches

SUBSPACE_WIDTH = 8
SAMPLE_ROWS_PER_LIST = 16
# Allows for rounding error in the single-precision distance lookups.
LOOKUP_TOLERANCE = 1e-4
MATCHES_SCHEMA = "digest binary, source bigint, target bigint, links bigint"


def group_similar_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    sample_size: int = 32_768,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity
    of their ``embedding``s is at least ``min_cosine``. ``component_id`` is the smallest id in the
    connected component, and only that id is kept. The index is trained on ``sample_size`` vectors
    and contains all vectors. The probe count targets ``recall`` for pairs exactly at the threshold.

    A row has no links if its id or label is null, or if its vector is null, empty or zero or has a
    null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows
    count as separate vectors, and rows that share an id share a component. Other columns are
    ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>"))
    rows = rows.withColumn("digest", F.when(_is_comparable(), _digest()))
    nodes = checkpoint_and_cleanup(
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    index = _fit_index(nodes, min_cosine, recall, sample_size, seed)
    tile_pairs = _build_tile_pairs(index.file(nodes), tile_size).groupBy("meeting")
    matches = checkpoint_and_cleanup(
        compare_tiles(tile_pairs, index.search, MATCHES_SCHEMA)
    )
    link_counts = checkpoint_and_cleanup(
        matches.groupBy("digest").agg(F.sum("links").alias("links"))
    )
    rows = checkpoint_and_cleanup(
        rows.select("vec_id", "digest")
        .join(nodes.select("digest", "node", "copies"), "digest", "left")
        .join(link_counts, "digest", "left")
    )
    edges = matches.select("source", "target").union(rows.select("vec_id", "node"))
    components = assign_component_ids(edges).withColumnRenamed("node", "vec_id")
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(components, "vec_id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _VectorIndex:
    quantiser: Quantiser
    probes: int
    min_cosine: float

    def file(self, nodes: DataFrame) -> DataFrame:
        """Add each vector's ``lists`` to probe, PQ ``codes`` and quantisation ``error``."""
        index_fields = "lists array<int>, codes array<tinyint>, error float"
        schema = f"{nodes.schema.toNullable().toDDL()}, {index_fields}"
        return checkpoint_and_cleanup(map_batches(nodes, self._encode, schema))

    def search(self, tiles: pa.Table) -> pa.Table:
        """Return the link count and component root of each matched vector in a tile pair."""
        is_member = tiles["is_member"].to_numpy()
        queries = np.flatnonzero(~is_member)
        members = np.flatnonzero(is_member)
        unit_vectors = _normalize_rows(tiles["embedding"].combine_chunks())
        list_id = tiles["list"][0].as_py()
        digests = tiles["digest"].combine_chunks()
        points = _pad_or_truncate(
            unit_vectors[queries], self.quantiser.centroids.shape[1]
        )
        codes = list_array_to_matrix(tiles["codes"].combine_chunks()).view(np.uint8)[
            members
        ]
        radius = (
            _cosine_to_distance(self.min_cosine) + tiles["error"].to_numpy()[members]
        )
        is_candidate = (
            self.quantiser.squared_distances(points, list_id, codes)
            <= radius**2 + LOOKUP_TOLERANCE
        )
        # A pair in the same list is found twice; count it only when the query sorts first.
        ranks = pc.rank(digests, tiebreaker="dense").to_numpy()
        is_cross_list = tiles["home"].to_numpy()[queries] != list_id
        is_candidate &= is_cross_list[:, None] | (ranks[queries, None] < ranks[members])

        query_mask = is_candidate.any(axis=1)
        member_mask = is_candidate.any(axis=0)
        queries = queries[query_mask]
        members = members[member_mask]
        is_similar = unit_vectors[queries] @ unit_vectors[members].T >= self.min_cosine
        left, right = np.nonzero(is_candidate[query_mask][:, member_mask] & is_similar)
        left = queries[left]
        right = members[right]
        copies = tiles["copies"].to_numpy()
        link_counts = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(tiles)
        )
        matched = np.flatnonzero(link_counts)
        node_ids = tiles["node"].to_numpy()
        return pa.table(
            {
                "digest": digests.take(matched),
                "source": node_ids[matched],
                "target": node_ids[label_components(left, right, len(tiles))[matched]],
                "links": link_counts[matched].astype(np.int64),
            }
        )

    def _encode(self, batches: Batches) -> Batches:
        for batch in batches:
            points = _to_index_points(
                batch["embedding"], self.quantiser.centroids.shape[1]
            )
            list_ids = self.quantiser.nearest_lists(points, self.probes)
            codes, errors = self.quantiser.encode(points, list_ids[:, 0])
            index_columns = [
                matrix_to_list_array(list_ids),
                matrix_to_list_array(codes.view(np.int8)),
                errors,
            ]
            names = [*batch.schema.names, "lists", "codes", "error"]
            yield pa.record_batch(batch.columns + index_columns, names)


def _fit_index(
    nodes: DataFrame, min_cosine: float, recall: float, sample_size: int, seed: int
) -> _VectorIndex:
    if not 0 <= recall <= 1:
        raise ValueError("recall must lie between 0 and 1")
    n_nodes = nodes.count()
    rng = np.random.default_rng(seed)
    sample_hash = F.xxhash64("digest", F.lit(seed))
    downsampled = nodes.where(
        F.pmod(sample_hash, F.lit(max(n_nodes // sample_size, 1))) == 0
    )
    sample = (
        downsampled.orderBy(sample_hash)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    sample = sample.combine_chunks() if len(sample) else pa.array([[1.0]])
    n_subspaces = -(-pc.max(pc.list_value_length(sample)).as_py() // SUBSPACE_WIDTH)
    points = _to_index_points(sample, n_subspaces * SUBSPACE_WIDTH)
    n_lists = max(min(isqrt(n_nodes), len(points) // SAMPLE_ROWS_PER_LIST), 1)
    quantiser = Quantiser.fit(points, n_lists, n_subspaces, rng)
    n_probes = quantiser.sufficient_probes(
        points, _cosine_to_distance(min_cosine), recall, rng
    )
    return _VectorIndex(quantiser, n_probes, min_cosine)


def _build_tile_pairs(indexed_nodes: DataFrame, tile_size: int) -> DataFrame:
    """Tile the members and queries of each list and label, and replicate them to each tile pair."""
    nearest_list = F.col("lists")[0]
    # A cross-list pair only needs searching from one side, so skip lists with a lower id.
    probes = F.transform(
        F.filter("lists", lambda list_id: list_id >= nearest_list),
        lambda list_id: F.struct(
            F.lit(False).alias("is_member"), list_id.alias("list")
        ),
    )
    roles = F.array_append(
        probes, F.struct(F.lit(True).alias("is_member"), nearest_list.alias("list"))
    )
    entries = indexed_nodes.select(
        "*", nearest_list.alias("home"), F.inline(roles)
    ).withColumn("cell", F.struct("label", F.size("embedding").alias("length"), "list"))
    is_member = F.col("is_member")
    tile_counts = entries.groupBy("cell").agg(
        F.ceil(F.count_if(is_member) / tile_size).alias("member_tiles"),
        F.ceil(F.count_if(~is_member) / tile_size).alias("query_tiles"),
    )

    def explode_tile_ids(count_col: str, is_own_side: Column) -> Column:
        assigned_tile = F.array(F.pmod(F.xxhash64("digest"), count_col))
        return F.explode(
            F.when(is_own_side, assigned_tile).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        entries.hint("merge")
        .join(
            checkpoint_and_cleanup(tile_counts.where(F.col("member_tiles") > 0)), "cell"
        )
        .withColumn("member_tile", explode_tile_ids("member_tiles", is_member))
        .withColumn("query_tile", explode_tile_ids("query_tiles", ~is_member))
        # Use one new grouping key, or Spark reuses the join's partitioning (a whole cell per task).
        .withColumn("meeting", F.struct("cell", "member_tile", "query_tile"))
        .drop(
            "label",
            "lists",
            "cell",
            "member_tiles",
            "query_tiles",
            "member_tile",
            "query_tile",
        )
    )


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )


def _digest() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    halves = [F.hex(F.xxhash64(F.lit(salt), "label", "embedding")) for salt in range(2)]
    return F.unhex(F.concat(*[F.lpad(half, 16, "0") for half in halves]))


def _cosine_to_distance(cosine: float) -> float:
    return sqrt(2 - 2 * cosine)


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    rows = list_array_to_matrix(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pad_or_truncate(rows: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate to the index width. Neither increases distances, so no match is lost."""
    resized = np.zeros((len(rows), width), np.float32)
    resized[:, : rows.shape[1]] = rows[:, :width]
    return resized


def _to_index_points(vectors: pa.ListArray, width: int) -> np.ndarray:
    points = np.zeros((len(vectors), width), np.float32)
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        points[lengths == length] = _pad_or_truncate(
            _normalize_rows(vectors.filter(lengths == length)), width
        )
    return points
