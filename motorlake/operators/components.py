"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014).

The edge count never grows, and the iteration count is roughly logarithmic in the graph diameter. No step collects a
node's adjacency list in one task: a high-degree node's minimum neighbour is aggregated and joined back to its edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    nullif,
    posexplode,
)

from motorlake.operators.joins import splittable_join
from motorlake.session import materialize

LINK_SCHEMA = "high bigint, low bigint"
LINKS_PER_BLOCK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column bigint edge list, label each connected ``node`` with the minimum id in its ``component``."""
    id_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    ).filter("high != low")
    while True:
        edges_df = materialize(
            edges_df.distinct().mapInArrow(_contract_blocks, LINK_SCHEMA), "links"
        )
        if _is_star_forest(edges_df):
            break
        edges_df = _small_star(_large_star(edges_df))
    return edges_df.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    not_converged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = splittable_join(
        edges_df, _min_neighbours(edges_df), "low", "high", "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = splittable_join(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.select(
        coalesce(nullif("low", "lowest"), "high").alias("high"),
        col("lowest").alias("low"),
    )


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract paths locally within bounded-size blocks of edges to reduce the number of distributed iterations."""
    block: list[np.ndarray] = []
    for batch in batches:
        block.append(np.column_stack([batch["high"], batch["low"]]))
        if sum(map(len, block)) >= LINKS_PER_BLOCK:
            yield _contract_edges(np.concatenate(block))
            block = []
    if block:
        yield _contract_edges(np.concatenate(block))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[root][is_non_root]}
    )
