"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011).
"""

from dataclasses import dataclass

import numpy as np

NUM_CODEWORDS = 256
CODEBOOK_ROWS = 32 * NUM_CODEWORDS
CALIBRATION_ROWS = 4096
KMEANS_STEPS = 8
MAX_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser: coarse ``centroids[list]`` and residual ``codebooks[subspace, code]``."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        lists: int,
        subspaces: int,
        generator: np.random.Generator,
    ) -> "Quantiser":
        """Train the quantiser. The dimension of ``points`` must be a multiple of ``subspaces``."""
        centroids = _kmeans(points, lists, generator)
        points = generator.permutation(points)[:CODEBOOK_ROWS]
        residuals = points - centroids[_nearest_centroids(points, centroids, 1)[:, 0]]
        subvectors = np.split(residuals, subspaces, axis=1)
        return cls(
            centroids,
            np.stack([_kmeans(sub, NUM_CODEWORDS, generator) for sub in subvectors]),
        )

    def nearest_lists(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return each point's ``k`` nearest inverted lists, starting with its assigned list."""
        return _nearest_centroids(points, self.centroids, k)

    def encode(
        self, points: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the residuals and each point's L2 reconstruction error."""
        residuals = points - self.centroids[lists]
        subspaces = zip(
            np.split(residuals, len(self.codebooks), axis=1), self.codebooks
        )
        codes = np.hstack(
            [_nearest_centroids(sub, codebook, 1) for sub, codebook in subspaces]
        )
        decoded = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            residuals.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(residuals - decoded, axis=1)

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from unquantised queries to the encoded points of one list.

        Uses asymmetric distance computation (ADC), with one table lookup per subspace.
        """
        subvectors = np.split(
            queries - self.centroids[list_id], len(self.codebooks), axis=1
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for sub, codebook, code in zip(subvectors, self.codebooks, codes.T):
            distances += _squared_distances(codebook, sub)[code]
        return distances.T

    def sufficient_probes(
        self,
        points: np.ndarray,
        radius: float,
        recall: float,
        generator: np.random.Generator,
    ) -> int:
        """Estimate how many lists to probe to reach ``recall`` at distance ``radius``.

        Calibrated on points perturbed by ``radius`` in random directions; recall is higher for
        closer neighbours.
        """
        points = points[generator.integers(len(points), size=CALIBRATION_ROWS)]
        noise = generator.normal(size=points.shape).astype(np.float32)
        perturbed = points + noise * (
            radius / np.linalg.norm(noise, axis=1, keepdims=True)
        )
        target_lists = self.nearest_lists(perturbed, 1)
        probes = 1
        while (self.nearest_lists(points, probes) == target_lists).any(
            axis=1
        ).mean() < recall:
            probes *= 2
        return min(probes, len(self.centroids))


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - (2 * points) @ others.T
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    nearest = []
    batch_size = max(MAX_DISTANCES_PER_BATCH // len(centroids), 1)
    for start in range(0, len(points), batch_size):
        distances = _squared_distances(points[start : start + batch_size], centroids)
        ranked = (
            distances.argmin(axis=1)[:, None] if k == 1 else distances.argsort(axis=1)
        )
        nearest.append(ranked[:, :k].astype(np.int32))
    return np.concatenate(nearest)


def _kmeans(
    points: np.ndarray, num_clusters: int, generator: np.random.Generator
) -> np.ndarray:
    centroids = generator.permutation(points)[:num_clusters].copy()
    for _ in range(KMEANS_STEPS):
        labels = _nearest_centroids(points, centroids, 1)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, coord, len(centroids)) for coord in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
