"""K-means clustering of embeddings into cells, and probe selection for approximate nearest-neighbour search.

Spark ML's ``KMeans`` stops when the centroids stop moving and may leave cells empty. A search index needs other
guarantees: stable assignments, centroids that are exact member means, and results independent of partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, explode, get, lit, struct

from motorlake.operators.selection import uniform_hash, sample_fraction
from motorlake.operators.vectors import as_matrix, exact_knn, squared_distances
from motorlake.session import create_local_df

SEED_ROWS_PER_CELL = 40
# Maximum number of cells for a flat (exhaustive) search. Above this, a two-level index is used.
FLAT_CELLS = 256
GROUPS_PER_VECTOR = 3
CELLS_SCHEMA = (
    "cell int, anchor array<double>, centre array<double>, size bigint, spread double"
)
TOTALS_SCHEMA = "cell int, members bigint, moved bigint, scatter double, total array<double>, gap double, farthest array<double>"


@dataclass(frozen=True)
class Cells:
    """Fitted k-means cells. Row i of each array describes cell i.

    ``anchors`` are the centroids used for assignment: a vector belongs to the cell with the nearest one. ``centres``
    are the means of the assigned vectors, and ``spreads`` are their mean squared distances from that centre.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one row per cell."""
        rows = zip(
            range(len(self.sizes)), self.anchors, self.centres, self.sizes, self.spreads
        )
        return create_local_df(spark, rows, CELLS_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Cells":
        """Load cells from a DataFrame produced by ``to_frame``."""
        rows = sorted(df.collect())
        return cls(
            *(
                np.array([row[name] for row in rows])
                for name in ("anchor", "centre", "size", "spread")
            )
        )


class CentroidIndex:
    """Nearest-anchor index. Large anchor sets are clustered into groups, and only the nearest groups are searched.

    The two-level search takes about sqrt(n) comparisons for n anchors, but may occasionally miss the nearest one.
    """

    def __init__(self, anchors: np.ndarray):
        self.points = anchors
        num_groups = (
            math.isqrt(GROUPS_PER_VECTOR * len(anchors))
            if len(anchors) > FLAT_CELLS
            else 1
        )
        group_ids = exact_knn(
            anchors, _kmeans_plus_plus(anchors, num_groups, np.random.default_rng(0)), 1
        )[0][:, 0]
        self._members = [
            np.flatnonzero(group_ids == group_id) for group_id in np.unique(group_ids)
        ]
        self._heads = np.array(
            [anchors[members].mean(axis=0) for members in self._members]
        )

    def nearest(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest anchor and the squared distance to it."""
        cell_ids = np.zeros(len(matrix), np.int64)
        min_dists = np.full(len(matrix), np.inf)
        probed_groups = exact_knn(matrix, self._heads, GROUPS_PER_VECTOR)[0]
        for group_id in np.unique(probed_groups):
            rows, members = (
                np.flatnonzero((probed_groups == group_id).any(axis=1)),
                self._members[group_id],
            )
            indices, dists = (
                column[:, 0]
                for column in exact_knn(matrix[rows], self.points[members], 1)
            )
            is_closer = dists < min_dists[rows]
            cell_ids[rows[is_closer]], min_dists[rows[is_closer]] = (
                members[indices[is_closer]],
                dists[is_closer],
            )
        return cell_ids, min_dists


def fit_cells(
    vectors_df: DataFrame,
    count: int,
    seed: int,
    unsettled: float = 0.015,
    max_passes: int = 200,
) -> Cells:
    """Cluster valid embeddings into ``count`` cells, until at most the ``unsettled`` fraction would be reassigned.

    Each iteration scans all vectors once and collects only per-cell aggregates. Empty cells are reseeded from
    outliers. Empty input yields no cells. Raises ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    is_flat = count <= FLAT_CELLS
    sample = _sample_for_seeding(
        vectors_df, count * SEED_ROWS_PER_CELL if is_flat else count, seed
    )
    if not len(sample):
        return Cells(
            np.empty((0, 0)), np.empty((0, 0)), np.empty(0, np.int64), np.empty(0)
        )
    anchors = (
        _kmeans_plus_plus(as_matrix(sample), count, np.random.default_rng(seed))
        if is_flat
        else as_matrix(sample)
    )
    cells, _, outliers = _run_kmeans_iteration(vectors_df, anchors, anchors)
    for _ in range(max_passes - 1):
        anchors = cells.centres.copy()
        empty_cell_ids = np.flatnonzero(cells.sizes == 0)[: len(outliers)]
        anchors[empty_cell_ids] = outliers[: len(empty_cell_ids)]
        next_cells, num_reassigned, outliers = _run_kmeans_iteration(
            vectors_df, anchors, cells.anchors
        )
        if (
            len(empty_cell_ids) <= unsettled * count
            and num_reassigned <= unsettled * cells.sizes.sum()
        ):
            return cells
        cells = next_cells
    raise RuntimeError(f"The cells did not settle within {max_passes} passes")


def assign_cells(vectors_df: DataFrame, cells: Cells) -> DataFrame:
    """Add each valid embedding's ``cell`` and its squared ``distance`` from that cell's centre."""
    index = CentroidIndex(cells.anchors) if len(cells.anchors) else None
    centres = cells.centres

    @arrow_udf("struct<cell: int, distance: double>")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        matrix = as_matrix(embeddings)
        cell_ids, _ = index.nearest(matrix)
        dists = ((matrix - centres[cell_ids]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(cell_ids, pa.int32()), pa.array(dists)], ["cell", "distance"]
        )

    return vectors_df.withColumn("place", assign_cell("embedding")).select(
        *vectors_df.columns, "place.*"
    )


def probe_cells(
    queries_df: DataFrame, cells: Cells, count: int, radius_factor: float = 0.5
) -> DataFrame:
    """Explode each query into one row per ``cell`` that is likely to contain its ``count`` nearest neighbours.

    The nearest cells are probed until they cover ``2 * count`` items. The search radius is the RMS distance to the
    members of the farthest of those cells. Any other cell is probed if its boundary with the query's own cell is
    within ``radius_factor`` times that radius. A query at the centre of a dense cell therefore probes few cells, while
    one far from every centroid probes many. Increase ``radius_factor`` towards 1 for higher recall.
    """
    if not cells.sizes.any():
        return queries_df.withColumn("cell", lit(0)).limit(0)

    def select_cells(query: np.ndarray) -> np.ndarray:
        member_dists = np.where(
            cells.sizes > 0,
            ((cells.centres - query) ** 2).sum(axis=1) + cells.spreads,
            np.inf,
        )
        ranked_cells = np.argsort(member_dists)[: np.count_nonzero(cells.sizes)]
        nearest = ranked_cells[
            : np.searchsorted(np.cumsum(cells.sizes[ranked_cells]), 2 * count) + 1
        ]
        anchor_dists = ((cells.anchors - query) ** 2).sum(axis=1)
        query_cell = anchor_dists.argmin()
        separation = np.linalg.norm(cells.anchors - cells.anchors[query_cell], axis=1)
        in_radius = anchor_dists - anchor_dists[
            query_cell
        ] <= 2 * separation * radius_factor * np.sqrt(member_dists[nearest[-1]])
        return np.union1d(nearest, np.flatnonzero(in_radius & (cells.sizes > 0)))

    @arrow_udf("array<int>")
    def select_cells_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [select_cells(query).tolist() for query in as_matrix(embeddings)],
            pa.list_(pa.int32()),
        )

    return queries_df.withColumn("cell", explode(select_cells_udf("embedding")))


def _sample_for_seeding(vectors_df: DataFrame, size: int, seed: int) -> pa.ChunkedArray:
    """Return the embeddings of the ``size`` rows with the lowest hashes. Pre-sampling keeps each task's sort small."""
    presampled_df = sample_fraction(
        vectors_df, 2 * size / max(vectors_df.count(), 1), seed
    )
    hashed_df = presampled_df.select(
        "embedding", uniform_hash(seed, *vectors_df.columns).alias("ticket")
    )
    return hashed_df.orderBy("ticket").limit(size).toArrow()["embedding"]


def _kmeans_plus_plus(
    sample: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed centroids with greedy k-means++: draw distance-weighted candidates and keep the one minimizing inertia."""
    seed_indices = [0]
    min_dists = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(seed_indices) < count:
        candidates = rng.choice(
            len(sample), 5, p=min_dists / min_dists.sum() if min_dists.any() else None
        )
        candidate_dists = np.minimum(
            squared_distances(sample[candidates], sample).clip(min=0), min_dists
        )
        best_idx = candidate_dists.sum(axis=1).argmin()
        seed_indices.append(candidates[best_idx])
        min_dists = candidate_dists[best_idx]
    return sample[seed_indices]


def _run_kmeans_iteration(
    vectors_df: DataFrame, anchors: np.ndarray, prev_anchors: np.ndarray
) -> tuple[Cells, int, np.ndarray]:
    """Scan once and return the cells for ``anchors``, the reassignment count, and each cell's farthest member."""
    index = CentroidIndex(anchors)
    prev_index = CentroidIndex(prev_anchors)
    partial_df = vectors_df.select("embedding").mapInArrow(
        lambda batches: _partial_cell_aggregates(batches, index, prev_index),
        TOTALS_SCHEMA,
    )
    cell_stats_df = partial_df.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in ("members", "moved", "scatter")),
        array(*(F.sum(get("total", dim)) for dim in range(anchors.shape[1]))).alias(
            "total"
        ),
        F.max(struct("gap", "farthest")).alias("outlier"),
    )
    cell_stats = cell_stats_df.collect()

    cells = Cells(
        anchors,
        anchors.copy(),
        np.zeros(len(anchors), np.int64),
        np.zeros(len(anchors)),
    )
    for row in cell_stats:
        cells.sizes[row.cell] = row.members
        cells.centres[row.cell] = np.array(row.total) / row.members
        squared_shift = ((cells.centres[row.cell] - anchors[row.cell]) ** 2).sum()
        cells.spreads[row.cell] = max(row.scatter / row.members - squared_shift, 0)
    outliers = [
        vector
        for dist, vector in sorted((row.outlier for row in cell_stats), reverse=True)
        if dist > 0
    ]
    return (
        cells,
        sum(row.moved for row in cell_stats),
        np.reshape(outliers, (-1, anchors.shape[1])),
    )


def _partial_cell_aggregates(
    batches: Iterator[pa.RecordBatch], index: CentroidIndex, prev_index: CentroidIndex
) -> Iterator[pa.RecordBatch]:
    """Aggregate one partition's vectors into one row per non-empty cell."""
    anchors = index.points
    counts, reassigned = np.zeros((2, len(anchors)), np.int64)
    inertia, max_dists = np.zeros((2, len(anchors)))
    sums, farthest = np.zeros((2, *anchors.shape))
    for batch in batches:
        matrix = as_matrix(batch["embedding"])
        cell_ids, dists = index.nearest(matrix)
        np.add.at(counts, cell_ids, 1)
        np.add.at(reassigned, cell_ids, cell_ids != prev_index.nearest(matrix)[0])
        np.add.at(inertia, cell_ids, dists)
        np.add.at(sums, cell_ids, matrix)
        np.maximum.at(max_dists, cell_ids, dists)
        farthest[cell_ids[dists == max_dists[cell_ids]]] = matrix[
            dists == max_dists[cell_ids]
        ]
    columns = {
        "members": counts,
        "moved": reassigned,
        "scatter": inertia,
        "total": list(sums),
        "gap": max_dists,
    }
    all_cell_ids = np.arange(len(anchors), dtype=np.int32)
    yield pa.record_batch(
        {"cell": all_cell_ids, **columns, "farthest": list(farthest)}
    ).filter(counts > 0)
