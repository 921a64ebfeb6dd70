"""Distributed Baum-Welch for vocabularies too large for one machine, with emission probabilities kept in a DataFrame.

Sequences are partitioned into groups of bounded size, and symbols into the same number of shards. In each iteration the
shards send every group the weights of the symbols it uses. These form a small local model that assigns the group's
sequences the same probabilities as the full model. Each message between a group and a shard is packed into one row, in
single precision. Recursions and sums are computed in double precision.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from motorlake.llm.batches import binary_array, byte_buffer, offsets
from motorlake.llm.corpus import repartition_round_robin
from motorlake.llm.markov import (
    SYMBOL,
    HiddenMarkovModel,
    init_chain_probabilities,
    estimate_chain_probabilities,
)
from motorlake.session import materialize

SYMBOLS_PER_GROUP = 3 << 20
SYMBOLS_PER_ROW = 128
# The local index of a symbol within one group or one shard.
POSITION_DTYPE = np.dtype("<i4")
# ``sums`` is set on only one row of each batch that a task emits, and covers the whole batch.
PACKED_SCHEMA = "shard int, entries binary, sums array<double>"


class SequenceGroups:
    """Sequences partitioned by ``group``, with the symbols that each group uses.

    ``total_symbols`` is the approximate total length of the ``symbols`` column. ``uses`` has one row of sorted
    ``symbols`` per group and ``shard``. In ``rows``, each symbol is replaced by its index among the distinct symbols of
    its group, ordered by shard and then by symbol.
    """

    def __init__(self, sequences: DataFrame, total_symbols: int):
        cores = sequences.sparkSession.sparkContext.defaultParallelism
        self.count = num_groups = cores * math.ceil(
            total_symbols / (cores * SYMBOLS_PER_GROUP)
        )

        def reindex_symbols(rows: pa.Table) -> pa.Table:
            symbols, bounds = _unpack_entries(rows["symbols"], SYMBOL)
            encoded = pc.dictionary_encode(symbols)
            distinct = encoded.dictionary.to_numpy()
            order = np.lexsort((distinct, distinct % num_groups))
            positions = binary_array(
                np.argsort(order).astype(POSITION_DTYPE)[encoded.indices.to_numpy()],
                bounds,
            )
            shards, sizes = np.unique(distinct % num_groups, return_counts=True)
            used_symbols = {
                "group": pa.repeat(rows["group"][0], len(shards)),
                "shard": shards.astype(np.int32),
                "symbols": binary_array(distinct[order], offsets(sizes)),
            }
            rows = rows.set_column(
                rows.column_names.index("symbols"), "symbols", positions
            )
            return pa.concat_tables(
                [rows, pa.table(used_symbols)], promote_options="default"
            )

        group_id = pmod(xxhash64(monotonically_increasing_id()), lit(num_groups)).cast(
            "int"
        )
        schema = f"{sequences.schema.toNullable().toDDL()}, group int, shard int"
        reindexed_df = self.dealt(sequences.withColumn("group", group_id)).applyInArrow(
            reindex_symbols, schema
        )
        combined_df = materialize(reindexed_df, "grouped-symbols", "zstd")
        self.rows = combined_df.filter(isnull("shard")).drop("shard")
        self.uses = combined_df.filter(isnotnull("shard")).select(
            "group", "shard", "symbols"
        )

    def dealt(self, df: DataFrame, key: str = "group") -> GroupedData:
        """Repartition and group a DataFrame by its ``group`` or ``shard`` column."""
        return repartition_round_robin(df, key, self.count).groupBy(key)


@dataclass(frozen=True)
class TabledModel:
    """A hidden Markov model with per-state symbol weights in the ``emission`` DataFrame, normalised by ``totals``."""

    start: np.ndarray
    transition: np.ndarray
    emission: DataFrame
    totals: np.ndarray

    def with_likelihood(self, groups: SequenceGroups) -> DataFrame:
        """Return the rows with ``symbols`` replaced by their exact base-10 ``log_likelihood``."""

        def score_group(
            model: HiddenMarkovModel, sequences: pa.Array, rows: pa.Table, _: pa.Table
        ) -> pa.Table:
            log_likelihoods = pa.array(model.log_likelihoods(sequences))
            return rows.drop_columns(["group", "symbols"]).append_column(
                "log_likelihood", log_likelihoods
            )

        schema = (
            groups.rows.drop("group", "symbols")
            .withColumn("log_likelihood", lit(None).cast("double"))
            .schema
        )
        return self._apply(groups, groups.rows, score_group, schema.toDDL())

    def expected_counts(
        self, groups: SequenceGroups, train_filter: Column
    ) -> DataFrame:
        """Compute each group's expected emission counts by ``shard``, with start then transition counts in ``sums``."""
        message_dtype = _message_dtype(len(self.start))

        def count_group(
            model: HiddenMarkovModel,
            sequences: pa.Array,
            _: pa.Table,
            responses: pa.Table,
        ) -> pa.Table:
            chain_counts, emission_counts = np.split(
                model.counts(sequences), [1 + len(model.start)]
            )
            entries, bounds = _unpack_entries(responses["entries"], message_dtype)
            count_entries = _build_entries(
                message_dtype, place=entries["place"], weights=emission_counts
            )
            return _pack_entries(
                responses["shard"],
                count_entries,
                bounds,
                chain_counts,
                responses["group"][0].as_py() % len(responses),
            )

        return self._apply(
            groups,
            groups.rows.filter(train_filter).select("group", "symbols"),
            count_group,
            PACKED_SCHEMA,
        )

    def improved(self, groups: SequenceGroups, train_filter: Column) -> "TabledModel":
        """Run one Baum-Welch iteration over the training sequences and return the updated model."""
        states = len(self.start)

        def update_shard(shard_rows: pa.Table, counts: pa.Table) -> pa.Table:
            entries = _read_shard_entries(shard_rows, states)
            chain_counts = np.zeros((1 + states, states))
            weights = np.repeat(entries["prior"][:, None], states, axis=1)
            if len(counts):
                count_entries, _ = _unpack_entries(
                    counts["entries"], _message_dtype(states)
                )
                positions = count_entries["place"].astype(np.intp)
                weights += np.column_stack(
                    [
                        np.bincount(positions, col, len(entries))
                        for col in count_entries["weights"].T
                    ]
                )
                chain_counts += (
                    pc.list_flatten(counts["sums"])
                    .to_numpy()
                    .reshape(-1, *chain_counts.shape)
                    .sum(axis=0)
                )
            entries["weights"] = weights
            return _build_shard_rows(shard_rows["shard"][0], entries, chain_counts)

        counts = groups.dealt(self.expected_counts(groups, train_filter), "shard")
        emission_df, sums = _stage_emissions(
            self._shards(groups)
            .cogroup(counts)
            .applyInArrow(update_shard, PACKED_SCHEMA),
            states,
        )
        return TabledModel(
            *estimate_chain_probabilities(sums[1], sums[2:]), emission_df, sums[0]
        )

    def _shards(self, groups: SequenceGroups) -> GroupedData:
        # toDF assigns new column ids, avoiding ambiguity when the shards are cogrouped with counts derived from them.
        return groups.dealt(
            self.emission.select("shard", "entries").toDF("shard", "entries"), "shard"
        )

    def _apply(
        self,
        groups: SequenceGroups,
        sequences: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        start = self.start
        transition = self.transition
        totals = self.totals
        states = len(self.start)

        def look_up_weights(shard_rows: pa.Table, requests: pa.Table) -> pa.Table:
            if not len(requests):
                return pa.table({})
            shard_entries, (symbols, bounds) = _read_shard_entries(
                shard_rows, states
            ), _unpack_entries(requests["symbols"], SYMBOL)
            positions = shard_entries["symbol"].searchsorted(symbols)
            entries = _build_entries(
                _message_dtype(states),
                place=positions,
                weights=shard_entries["weights"].take(positions, axis=0),
            )
            return requests.select(["group", "shard"]).append_column(
                "entries", binary_array(entries, bounds)
            )

        def process_group(rows: pa.Table, responses: pa.Table) -> pa.Table:
            if not len(rows):
                return pa.table({})
            # Sort by length, because a batch takes as many steps as its longest sequence.
            rows = rows.take(pc.sort_indices(pc.binary_length(rows["symbols"])))
            responses = responses.sort_by("shard")
            positions, bounds = _unpack_entries(rows["symbols"], POSITION_DTYPE)
            entries, _ = _unpack_entries(responses["entries"], _message_dtype(states))
            model = HiddenMarkovModel(start, transition, entries["weights"] / totals)
            return func(
                model, binary_array(positions.astype(SYMBOL), bounds), rows, responses
            )

        cogrouped = self._shards(groups).cogroup(
            groups.dealt(groups.uses.toDF(*groups.uses.columns), "shard")
        )
        responses_df = cogrouped.applyInArrow(
            look_up_weights, "group int, shard int, entries binary"
        )
        return (
            groups.dealt(sequences)
            .cogroup(groups.dealt(responses_df))
            .applyInArrow(process_group, schema)
        )


def sharded_baum_welch(
    groups: SequenceGroups,
    train_filter: Column,
    common_counts: np.ndarray,
    other_counts_df: DataFrame,
    states: int,
    iterations: int,
    seed: int = 0,
) -> TabledModel:
    """Fit a model like ``baum_welch``, but with sharded emissions.

    ``common_counts`` holds the weights of the first symbols, and ``other_counts_df`` the ``symbol`` and ``count`` of
    the rest. Only the common symbols are randomly perturbed at initialisation. The rest learn their states from context.
    """
    common_table = pa.table(
        {"symbol": np.arange(len(common_counts)), "count": common_counts}
    )
    counts_df = other_counts_df.sparkSession.createDataFrame(common_table).unionByName(
        other_counts_df
    )
    mean_count = counts_df.agg(avg("count")).first()[0]
    num_common = len(common_counts)

    def init_shard(rows: pa.Table) -> pa.Table:
        symbols = rows["symbol"].to_numpy()
        counts = rows["count"].to_numpy()
        noise = np.random.default_rng(seed).lognormal(size=(num_common, states))
        factors = np.vstack([noise, np.full(states, noise.mean())])[
            np.minimum(symbols, num_common)
        ]
        entries = _build_entries(
            _shard_state_dtype(states),
            symbol=symbols,
            prior=counts / mean_count / states,
            weights=counts[:, None] * factors,
        )
        return _build_shard_rows(rows["shard"][0], entries, np.empty((0, states)))

    shards = groups.dealt(
        counts_df.withColumn("shard", (F.col("symbol") % groups.count).cast("int")),
        "shard",
    )
    emission_df, [totals] = _stage_emissions(
        shards.applyInArrow(init_shard, PACKED_SCHEMA), states
    )
    model = TabledModel(*init_chain_probabilities(states), emission_df, totals)
    for _ in range(iterations):
        model = model.improved(groups, train_filter)
    return model


def _shard_state_dtype(states: int) -> np.dtype:
    """Return the dtype a shard stores per symbol. ``prior`` is added to the symbol's expected count in every state."""
    return np.dtype(
        [("symbol", SYMBOL), ("prior", "<f8"), ("weights", "<f4", (states,))]
    )


def _message_dtype(states: int) -> np.dtype:
    """Return the dtype of the per-symbol entries exchanged between a shard and a group."""
    return np.dtype([("place", POSITION_DTYPE), ("weights", "<f4", (states,))])


def _build_entries(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    entries = np.empty(len(fields["weights"]), dtype)
    for name, values in fields.items():
        entries[name] = values
    return entries


def _pack_entries(
    shards: pa.Array,
    entries: np.ndarray,
    bounds: np.ndarray,
    sums: np.ndarray,
    sums_row: int = 0,
) -> pa.Table:
    sums_column = [
        sums.ravel() if row == sums_row else None for row in range(len(shards))
    ]
    return pa.table(
        {"shard": shards, "entries": binary_array(entries, bounds), "sums": sums_column}
    )


def _unpack_entries(
    values: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = byte_buffer(values.combine_chunks())
    return data.view(dtype), byte_offsets // dtype.itemsize


def _build_shard_rows(
    shard: pa.Scalar, entries: np.ndarray, chain_counts: np.ndarray
) -> pa.Table:
    bounds = np.append(np.arange(0, len(entries), SYMBOLS_PER_ROW), len(entries))
    sums = np.vstack([entries["weights"].sum(axis=0, dtype=np.float64), chain_counts])
    return _pack_entries(pa.repeat(shard, len(bounds) - 1), entries, bounds, sums)


def _read_shard_entries(shard_rows: pa.Table, states: int) -> np.ndarray:
    """Unpack a shard's rows into entries sorted by symbol."""
    entries, _ = _unpack_entries(shard_rows["entries"], _shard_state_dtype(states))
    return entries.take(np.argsort(entries["symbol"], kind="stable"))


def _stage_emissions(
    emission_df: DataFrame, states: int
) -> tuple[DataFrame, np.ndarray]:
    """Materialize the emissions and return them with their aggregated ``sums``.

    The sums have one column per state. The first row holds the total weights, followed by any start and transition
    counts.
    """
    emission_df = materialize(emission_df, "emissions", "zstd")
    sums = emission_df.select(posexplode("sums")).groupBy("pos").sum("col").collect()
    return emission_df, np.array([total for _, total in sorted(sums)]).reshape(
        -1, states
    )
