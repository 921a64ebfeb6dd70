"""Approximate nearest neighbour search using stable random projections (Sun et al., "SRS", VLDB 2014).

Vectors are projected onto m Gaussian directions. For any pair, the ratio of squared projected distance to squared true
distance follows a chi-square distribution with m degrees of freedom. A search reads candidates from a kd-tree in order
of projected distance and verifies each against the full vectors. It terminates early once the next candidate is far
enough away that, at the chosen confidence, any vector closer than the current k-th neighbour would already have been
seen.

The top levels of the tree partition the projected space into cells, which Spark distributes across tasks. Each query
probes its own cell first, then only the cells that the termination test does not prune. Neither side is broadcast:
each task processes a bounded tile of one cell's vectors and the queries that probe it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from motorlake.llm.batches import offsets
from motorlake.llm.kdtree import KdTree, build_tree
from motorlake.operators.joins import splittable_join
from motorlake.operators.vectors import as_matrix, filter_valid_vectors
from motorlake.session import materialize

VECTORS_PER_LEAF = 128
SAMPLES_PER_CELL = 8
FIRST_STEP, LARGEST_STEP = 32, 1024
HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ProjectionIndex:
    """An index holding ``vectors`` with their ``cell``, the projection ``directions`` and the kd-tree of cells."""

    vectors: DataFrame
    directions: np.ndarray
    cells: KdTree
    neighbours: int
    cell_vectors: int

    def search(
        self, queries: DataFrame, confidence: float = 0.98, tile_queries: int = 2_048
    ) -> DataFrame:
        """Find the nearest neighbours of each (``vec_id``, ``embedding``) query, excluding vectors with the same id.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties are
        broken by the smaller id. Each true neighbour is found with a probability of at least ``confidence``. Queries
        that fail the index's validation return no rows, and duplicate queries are deduplicated.
        """
        directions, cells = self.directions, self.cells
        chi2_quantile = chi_square_quantile(confidence, directions.shape[1])

        @arrow_udf("array<int>")
        def find_probe_cells(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
            points = _project(as_matrix(embeddings), directions)
            bounds = chi2_quantile * np.asarray(radii) ** 2
            return pa.array(
                [_find_cells_in_range(cells, *ball) for ball in zip(points, bounds)],
                pa.list_(pa.int32()),
            )

        query_df = (
            _filter_valid_vectors(queries, len(directions))
            .withColumnRenamed("vec_id", "query_id")
            .distinct()
        )
        query_df = materialize(
            query_df.withColumn("cell", _assign_cell(cells, directions)), "queries"
        )
        local_hits = self._visit(
            query_df.withColumn("radius", lit(math.inf)), chi2_quantile, tile_queries
        )
        local_hits = materialize(self._best(local_hits), "home-hits")

        radii = local_hits.filter(col("rank") == self.neighbours).select(
            "query_id", col("score").alias("radius")
        )
        bounded = query_df.join(radii, "query_id", "left").fillna(math.inf, "radius")
        other_cells = array_remove(find_probe_cells("embedding", "radius"), col("cell"))
        probes = materialize(
            bounded.withColumn("cell", other_cells), "visits"
        ).withColumn("cell", explode("cell"))
        return self._best(
            local_hits.drop("rank").unionByName(
                self._visit(probes, chi2_quantile, tile_queries)
            )
        )

    def _visit(
        self, probes: DataFrame, chi2_quantile: float, tile_queries: int
    ) -> DataFrame:
        """Search each probed cell, splitting cells with many vectors or queries into tiles along that side."""
        directions = self.directions
        neighbours = self.neighbours

        def count_tiles(df: DataFrame, tile_size: int, alias: str) -> DataFrame:
            return df.groupBy("cell").agg(ceil(count("*") / tile_size).alias(alias))

        grid = count_tiles(self.vectors, 2 * self.cell_vectors, "rows").join(
            count_tiles(probes, tile_queries, "columns"), "cell"
        )

        def group_by_tile(
            df: DataFrame, key: str, salt_col: str, replica_col: str
        ) -> GroupedData:
            salted = splittable_join(df, grid, "cell").withColumn(
                salt_col, pmod(xxhash64(key), col(salt_col))
            )
            replicated = salted.withColumn(
                replica_col, explode(sequence(lit(0), col(replica_col) - 1))
            )
            return replicated.toDF(*replicated.columns).groupBy(
                "cell", "rows", "columns"
            )

        def search_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_tile(
                vectors.sort_by("vec_id"),
                queries,
                directions,
                neighbours,
                chi2_quantile,
            )

        tiles = group_by_tile(self.vectors, "vec_id", "rows", "columns").cogroup(
            group_by_tile(probes, "query_id", "columns", "rows")
        )
        return tiles.applyInArrow(search_tile, HITS_SCHEMA)

    def _best(self, hits: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        ranked = hits.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        return ranked.filter(col("rank") <= self.neighbours)


def build_index(
    vectors: DataFrame,
    neighbours: int = 10,
    projections: int = 12,
    cell_vectors: int = 8_192,
    max_sample: int = 500_000,
    seed: int = 0,
) -> ProjectionIndex:
    """Build an index over (``vec_id``, ``embedding``) rows for k-NN searches with k = ``neighbours``.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or non-finite value, or
    does not have the most common dimension. Duplicate rows are removed, but different vectors that share an id are all
    indexed. Identical vectors keep only their ``neighbours + 1`` smallest ids, since tie-breaking never returns others.

    Each cell holds about ``cell_vectors`` vectors. Cell boundaries are fitted on the projections of at most
    ``max_sample`` vectors, which affects only load balancing.
    """
    dim_counts = (
        _filter_valid_vectors(vectors, "size(embedding)")
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    modal_dim = dim_counts.orderBy(desc("count"), desc("length")).first()
    directions = np.random.default_rng(seed).standard_normal(
        (modal_dim["length"] if modal_dim else 1, projections)
    )

    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = _filter_valid_vectors(vectors, len(directions)).withColumn(
        "place", id_rank
    )
    deduped = materialize(
        ranked.filter(col("place") <= neighbours + 1).drop("place").distinct(),
        "vectors",
    )
    cell_count = min(
        math.ceil(deduped.count() / cell_vectors), max_sample // SAMPLES_PER_CELL
    )

    @arrow_udf("array<double>")
    def project_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(_project(as_matrix(embeddings), directions)))

    points = deduped.select(
        xxhash64("vec_id", "embedding").alias("ticket"),
        project_udf("embedding").alias("point"),
    )
    sample = (
        points.orderBy("ticket")
        .limit(min(max_sample, VECTORS_PER_LEAF * cell_count))
        .toArrow()["point"]
    )
    cells = build_tree(
        as_matrix(sample) if len(sample) else np.empty((0, projections)), cell_count
    )
    indexed = materialize(
        deduped.withColumn("cell", _assign_cell(cells, directions)), "index"
    )
    return ProjectionIndex(indexed, directions, cells, neighbours, cell_vectors)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) for the given probability and degrees of freedom."""
    if not 0 < probability < 1:
        raise ValueError(
            f"A confidence must lie strictly between 0 and 1, not {probability}"
        )

    def upper_tail(value: float) -> float:
        half = value / 2
        powers = np.arange(degrees % 2 / 2, degrees / 2)
        terms = (
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        )
        return sum(terms) + degrees % 2 * math.erfc(math.sqrt(half))

    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if upper_tail(middle) > 1 - probability else (low, middle)
        )
    return high


def _filter_valid_vectors(vectors: DataFrame, dim: int | str) -> DataFrame:
    with_ids = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    return filter_valid_vectors(with_ids, dim).filter(
        "array_max(embedding) != 0 OR array_min(embedding) != 0"
    )


def _project(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project with einsum: unlike BLAS, its rounding is batch-independent, so equal vectors get equal projections."""
    return np.einsum("ij,jk->ik", vectors, directions)


def _assign_cell(cells: KdTree, directions: np.ndarray) -> Column:
    @arrow_udf("int")
    def locate_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            cells.locate(_project(as_matrix(embeddings), directions)), pa.int32()
        )

    return locate_cell("embedding")


def _find_cells_in_range(
    cells: KdTree, point: np.ndarray, max_sq_dist: float
) -> list[int]:
    return [
        cell
        for _, cell in takewhile(
            lambda entry: entry[0] <= max_sq_dist, cells.leaves_by_distance(point)
        )
    ]


def _search_tile(
    vectors: pa.Table,
    queries: pa.Table,
    directions: np.ndarray,
    k: int,
    chi2_quantile: float,
) -> pa.Table:
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(vectors) and len(queries):
        tile = _Tile(vectors, directions)
        matrix = as_matrix(queries["embedding"])
        rows = zip(
            queries["query_id"].to_numpy(),
            matrix,
            _project(matrix, directions),
            queries["radius"].to_numpy(),
        )
        for query_id, vector, point, radius in rows:
            ids, distances = tile.nearest(
                query_id, vector, point, radius, k, chi2_quantile
            )
            hits.append((np.full(len(ids), query_id), ids, distances))
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


class _Tile:
    """A subset of one cell's vectors, with a local kd-tree over their projections."""

    def __init__(self, table: pa.Table, directions: np.ndarray):
        self.ids = table["vec_id"].to_numpy()
        self.vectors = as_matrix(table["embedding"])
        self.points = _project(self.vectors, directions)
        self.tree = build_tree(self.points, len(self.points) / VECTORS_PER_LEAF)
        leaf_ids = self.tree.locate(self.points)
        leaf_offsets = offsets(np.bincount(leaf_ids, minlength=self.tree.leaves))
        self.members = np.split(np.argsort(leaf_ids, kind="stable"), leaf_offsets[1:-1])

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        point: np.ndarray,
        radius: float,
        k: int,
        chi2_quantile: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of up to ``k`` neighbours within ``radius``, the current k-th distance."""
        ids, distances = self.ids[:0], np.empty(0)
        for rows in self._projected_neighbours(
            point, lambda: chi2_quantile * radius**2
        ):
            exact_distances = np.sqrt(_squared_distances(self.vectors, rows, vector))
            is_hit = (exact_distances <= radius) & (self.ids[rows] != query_id)
            if is_hit.any():
                ids = np.append(ids, self.ids[rows[is_hit]])
                distances = np.append(distances, exact_distances[is_hit])
                top_k = np.lexsort((ids, distances))[:k]
                ids, distances = ids[top_k], distances[top_k]
                radius = distances[-1] if len(top_k) == k else radius
        return ids, distances

    def _projected_neighbours(
        self, point: np.ndarray, get_bound: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of row indices by squared projected distance, until it exceeds ``get_bound()``."""
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        buffered = []
        batch_size = FIRST_STEP
        leaves = chain(self.tree.leaves_by_distance(point), [(math.inf, None)])
        for num_visited, (frontier, leaf) in enumerate(leaves):
            is_last = leaf is None or frontier > get_bound()
            # Each time the number of visited leaves doubles, emit the rows that are no farther than any unvisited leaf.
            if buffered and (is_last or 2 * len(buffered) >= num_visited):
                new_rows, buffered = np.concatenate(buffered), []
                rows = np.append(rows, new_rows)
                distances = np.append(
                    distances, _squared_distances(self.points, new_rows, point)
                )
                ready = np.flatnonzero(distances <= min(frontier, get_bound()))
                ready = ready[np.argsort(distances[ready])]
                while len(ready) and distances[ready[0]] <= get_bound():
                    yield rows[ready[:batch_size]]
                    ready = ready[batch_size:]
                    batch_size = min(2 * batch_size, LARGEST_STEP)
                rows = rows[distances > frontier]
                distances = distances[distances > frontier]
            if is_last:
                return
            buffered.append(self.members[leaf])


def _squared_distances(
    matrix: np.ndarray, rows: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    differences = matrix.take(rows, axis=0)
    differences -= vector
    differences *= differences
    return differences.sum(axis=1)
