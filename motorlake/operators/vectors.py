"""Shared helpers for vector operators: embedding validation and distance computation on Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Maximum number of distances a task holds in memory at once.
BLOCK_VALUES = 1 << 20


def filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose ``embedding`` has exactly ``dimensions`` elements, all non-null and finite.

    NaN sorts above infinity, and ``array_contains`` returns null for an array with nulls and no match, so no
    higher-order function is needed.
    """
    return df.filter(
        f"size(embedding) = {dimensions} AND array_max(embedding) < float('inf') "
        "AND NOT array_contains(embedding, float('-inf'))"
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of valid embeddings to a float64 matrix."""
    return np.asarray(pc.list_flatten(embeddings), dtype=np.float64).reshape(
        len(embeddings), -1
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product. Fast, but subject to rounding error."""
    distances = left @ right.T
    distances *= -2
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def exact_knn(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of the ``k`` nearest items, one row per query. Ties go to lower indices.

    The matrix product only selects candidates, with a tolerance for its rounding error. Their distances are then
    recomputed element-wise, so identical vectors give exactly 0 and a distance is independent of the rest of the batch.
    """
    k = min(k, len(items))
    max_sq_norm = (items**2).sum(axis=1).max()
    block_size = max(1, BLOCK_VALUES // len(items))
    indices, distances = [], []
    for block in np.split(queries, range(block_size, len(queries), block_size)):
        approx_dists = squared_distances(block, items)
        kth_dist = (
            approx_dists.min(axis=1)
            if k == 1
            else np.partition(approx_dists, k - 1, axis=1)[:, k - 1]
        )
        cutoff = kth_dist + 1e-10 * (max_sq_norm + (block**2).sum(axis=1))
        query_idx, item_idx = np.nonzero(approx_dists <= cutoff[:, None])
        exact_dists = sum(
            (block[query_idx, dim] - items[item_idx, dim]) ** 2
            for dim in range(items.shape[1])
        )
        offsets = np.searchsorted(query_idx, np.arange(len(block)))
        top_k = np.lexsort((exact_dists, query_idx))[offsets[:, None] + np.arange(k)]
        indices.append(item_idx[top_k])
        distances.append(exact_dists[top_k])
    return np.concatenate(indices), np.concatenate(distances)
