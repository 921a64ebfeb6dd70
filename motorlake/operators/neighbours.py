"""Nearest-neighbour search by squared Euclidean distance.

Query-item pairs are never materialized as rows. Each task compares blocks of vectors by matrix multiplication and
emits only its local top-k items per query. A window then selects the global top-k.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import DoubleType, StructType

from motorlake.functions.columns import array_literal
from motorlake.operators.vectors import as_matrix, exact_knn


@dataclass(frozen=True)
class KnnSearch:
    """Search for the ``count`` nearest items per query. Ties go to the lowest ``item_keys``, which must be unique.

    Up to ``broadcast_queries`` queries are broadcast, which avoids shuffling the items. Above that threshold, both
    sides are partitioned into tiles of about ``tile_rows`` vectors.
    """

    query_key: str
    item_keys: Sequence[str]
    count: int = 5
    broadcast_queries: int = 10_000
    tile_rows: int = 100_000

    def run(
        self, queries_df: DataFrame, items_df: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Run an exact search. Both inputs must have a valid ``embedding`` column.

        Returns the query key, a one-based ``hit_rank``, the item keys, ``distance`` and the item columns in ``carry``.
        """
        return self.run_in_cells(
            queries_df.withColumn("cell", lit(0)),
            items_df.withColumn("cell", lit(0)),
            carry,
        )

    def run_in_cells(
        self, probes_df: DataFrame, items_df: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``run``, but each query has one row per probed ``cell`` and is compared only with those cells' items."""
        probes_df = probes_df.select(self.query_key, "cell", "embedding")
        vectors_df = items_df.select(*self.item_keys, "cell", "embedding")
        key_fields = [
            probes_df.schema[self.query_key],
            *(vectors_df.schema[name] for name in self.item_keys),
        ]
        schema = StructType(key_fields).add("distance", DoubleType())

        local_probes = probes_df.limit(self.broadcast_queries + 1).toArrow()
        can_broadcast = local_probes.num_rows <= self.broadcast_queries
        candidates_df = (
            self._scan(local_probes, vectors_df, schema)
            if can_broadcast
            else self._join_tiles(probes_df, vectors_df, schema)
        )
        rank = row_number().over(
            Window.partitionBy(self.query_key).orderBy("distance", *self.item_keys)
        )
        ranked_df = candidates_df.select(
            self.query_key, rank.alias("hit_rank"), *self.item_keys, "distance"
        )
        hits_df = ranked_df.filter(col("hit_rank") <= self.count)
        if not carry:
            return hits_df
        # If the queries were broadcast, there are at most count * broadcast_queries hits, so broadcast those too.
        enriched_df = items_df.select(*self.item_keys, *carry).join(
            broadcast(hits_df) if can_broadcast else hits_df, list(self.item_keys)
        )
        return enriched_df.select(*hits_df.columns, *carry)

    def _scan(
        self, probes: pa.Table, vectors_df: DataFrame, schema: StructType
    ) -> DataFrame:
        broadcast_probes = vectors_df.sparkSession.sparkContext.broadcast(probes)
        cell_ids = pc.unique(probes["cell"]).to_pylist()

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from self._best(broadcast_probes.value, batches)

        return vectors_df.filter(col("cell").isin(cell_ids)).mapInArrow(
            search_partition, schema
        )

    def _join_tiles(
        self, probes_df: DataFrame, vectors_df: DataFrame, schema: StructType
    ) -> DataFrame:
        """Cogroup and search every pair of probe slice and item slice within a cell. Larger cells get more slices."""
        num_probe_slices = self._slices_per_cell(probes_df)
        num_item_slices = self._slices_per_cell(vectors_df)
        tile_cols = ["cell", "probe_slice", "item_slice"]
        probes_df = probes_df.select(
            "*",
            pmod(F.hash(self.query_key), num_probe_slices).alias("probe_slice"),
            explode(sequence(lit(0), num_item_slices - 1)).alias("item_slice"),
        )
        vectors_df = vectors_df.select(
            "*",
            pmod(F.hash(*self.item_keys), num_item_slices).alias("item_slice"),
            explode(sequence(lit(0), num_probe_slices - 1)).alias("probe_slice"),
        )

        def search_tile(probe_tile: pa.Table, item_tile: pa.Table) -> pa.Table:
            fields = [
                probe_tile.field(self.query_key),
                *map(item_tile.field, self.item_keys),
                ("distance", "double"),
            ]
            return pa.Table.from_batches(
                [
                    batch.cast(pa.schema(fields))
                    for batch in self._best(probe_tile, item_tile.to_batches(10_000))
                ],
                pa.schema(fields),
            )

        return (
            probes_df.groupBy(*tile_cols)
            .cogroup(vectors_df.groupBy(*tile_cols))
            .applyInArrow(search_tile, schema)
        )

    def _slices_per_cell(self, df: DataFrame) -> Column:
        """Return the number of slices ``df`` needs for a row's cell, or null if ``df`` has no rows in that cell."""
        slice_counts = {
            cell: math.ceil(size / self.tile_rows)
            for cell, size in df.groupBy("cell").count().collect()
        }
        return get(
            array_literal(
                map(slice_counts.get, range(max(slice_counts, default=0) + 1)), "int"
            ),
            "cell",
        )

    def _best(
        self, probes: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> list[pa.RecordBatch]:
        """Return the top-k items per query across batches, holding only one batch and the running top-k in memory."""
        queries_by_cell = {
            cell: (table[self.query_key], as_matrix(table["embedding"]))
            for cell, table in _split_by_cell(probes)
        }
        top_k: list[pa.Table] = []
        for batch in batches:
            for cell, items in _split_by_cell(pa.table(batch), self.item_keys):
                if cell in queries_by_cell:
                    top_k.append(self._compare(*queries_by_cell[cell], items))
            top_k = [self._keep_nearest(pa.concat_tables(top_k))] if top_k else []
        return top_k[0].to_batches() if top_k else []

    def _compare(
        self, query_ids: pa.ChunkedArray, queries: np.ndarray, items: pa.Table
    ) -> pa.Table:
        indices, distances = exact_knn(
            queries, as_matrix(items["embedding"]), self.count
        )
        return pa.table(
            {
                self.query_key: query_ids.take(
                    np.repeat(np.arange(len(queries)), indices.shape[1])
                ),
                **{name: items[name].take(indices.ravel()) for name in self.item_keys},
                "distance": distances.ravel(),
            }
        )

    def _keep_nearest(self, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(
            [
                (name, "ascending")
                for name in (self.query_key, "distance", *self.item_keys)
            ]
        )
        query_ids = candidates[self.query_key].to_numpy()
        return candidates.filter(
            np.arange(len(candidates)) - np.searchsorted(query_ids, query_ids)
            < self.count
        )


def _split_by_cell(
    table: pa.Table, sort_cols: Sequence[str] = ()
) -> Iterator[tuple[int, pa.Table]]:
    table = table.sort_by([(name, "ascending") for name in ("cell", *sort_cols)])
    for cell, start, length in zip(
        *np.unique(table["cell"].to_numpy(), return_index=True, return_counts=True)
    ):
        yield int(cell), table.slice(start, length)
