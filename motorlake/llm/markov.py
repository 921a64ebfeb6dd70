"""A hidden Markov model over symbol sequences, trained by Baum-Welch with scaling (Rabiner, 1989).

A sequence is a non-empty binary value of little-endian 64-bit symbols. Each task computes the expected counts for its
partition and Spark sums them by symbol. Only these sums, which are the size of the model, are collected to the driver.

The forward and backward recursions are vectorised across sequences. A very long sequence would not benefit from this,
so it is split into segments that are batched together. Each segment is first reduced to a transfer matrix, which gives
the exact state probabilities at the segment boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from motorlake.llm.batches import byte_buffer, chunks, offsets, segment_ids_from_lengths

SYMBOL = np.dtype("<i8")
# The maximum number of state probabilities in one working array, unless a single sequence needs more.
BLOCK_VALUES = 6 << 20
SEGMENT_SYMBOLS = 1 << 14
# A high initial self-transition probability lets states learn languages and topics within a few iterations.
INITIAL_PERSISTENCE = 0.9


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``start[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log_likelihood(self, sequence: Column) -> Column:
        """Return the exact log10 probability of a sequence of any length, summed over all state paths."""

        @arrow_udf("double")
        def forward_likelihood(sequences: pa.Array) -> pa.Array:
            return pa.array(self.log_likelihoods(sequences))

        return forward_likelihood(sequence)

    def log_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Compute the ``log_likelihood`` of each sequence in an Arrow array."""
        totals = []
        for steps in self._in_steps(sequences):
            initial_probs, _ = self._at_cuts(steps)
            _, scales = self._forward(
                steps, initial_probs, self.emission.take(steps.symbols, axis=0)
            )
            totals.append(np.bincount(steps.sequence, np.log10(scales)))
        return np.concatenate(totals)

    def counts(self, sequences: pa.Array) -> np.ndarray:
        """Compute the ``expected_counts`` of the sequences in an Arrow array."""
        return sum(map(self._forward_backward, self._in_steps(sequences)))

    def expected_counts(self, sequences: DataFrame) -> np.ndarray:
        """Compute the expected counts (the E-step) as a matrix with one column per state.

        The rows hold the start counts, then the transition counts from each state, then each symbol's emission counts.
        """
        states = len(self.start)
        shape = (1 + states + len(self.emission), states)
        state_cols = [f"state_{state}" for state in range(states)]

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape)
            for batch in batches:
                counts += self.counts(batch["symbols"])
            nonzero_rows = np.flatnonzero(counts.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *counts[nonzero_rows].T], ["row", *state_cols]
            )

        schema = ", ".join(["row bigint", *(f"{name} double" for name in state_cols)])
        sums = (
            sequences.select("symbols")
            .mapInArrow(count_partition, schema)
            .groupBy("row")
            .sum(*state_cols)
            .toArrow()
        )
        totals = np.zeros(shape)
        totals[sums["row"].to_numpy()] = np.column_stack(sums.columns[1:])
        return totals

    def _in_steps(self, sequences: pa.Array) -> Iterator["_Steps"]:
        return map(
            _interleave,
            chunks(sequences, BLOCK_VALUES // len(self.start) * SYMBOL.itemsize),
        )

    def _at_cuts(self, steps: "_Steps") -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward probabilities at each segment's boundaries.

        These are the distribution of its first state given all earlier symbols, and the relative likelihood of all
        later symbols given its last state.
        """
        initial_probs = np.tile(self.start, (len(steps.first), 1))
        final_beta = np.ones_like(initial_probs)
        continuations = np.flatnonzero(steps.continues)
        transfers = (
            self._transfers(
                steps,
                np.union1d(steps.first[continuations - 1], steps.first[continuations]),
            )
            if len(continuations)
            else {}
        )
        for segment in continuations:
            initial_probs[segment] = _normalise(
                initial_probs[segment - 1]
                @ transfers[steps.first[segment - 1]]
                @ self.transition
            )
        for segment in continuations[::-1]:
            final_beta[segment - 1] = _normalise(
                self.transition @ transfers[steps.first[segment]] @ final_beta[segment]
            )
        return initial_probs, final_beta

    def _transfers(self, steps: "_Steps", lanes: np.ndarray) -> dict[int, np.ndarray]:
        """Return the transfer matrix of the segment in each of ``lanes``, which must be sorted.

        A matrix holds the relative probability of the segment's symbols and last state, given its first state.
        """
        products = np.tile(np.eye(len(self.start)), (len(lanes), 1, 1))
        for low, high in steps.bounds:
            active = products[: lanes.searchsorted(high - low)]
            if low:
                active[:] = (
                    active.reshape(-1, len(self.start))
                    .dot(self.transition)
                    .reshape(active.shape)
                )
            active *= self.emission[steps.symbols[low + lanes[: len(active)]], None]
            active /= active.sum(axis=(1, 2), keepdims=True)
        return dict(zip(lanes, products))

    def _forward(
        self, steps: "_Steps", initial_probs: np.ndarray, filtered: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert emission probabilities to filtered state probabilities in place; return them and the scale factors."""
        scales = np.empty((len(filtered), 1))
        ones = np.ones((len(self.start), 1))
        predicted = initial_probs[np.argsort(steps.first)]
        for low, high in steps.bounds:
            alpha = filtered[low:high]
            alpha *= predicted[: high - low]
            alpha /= alpha.dot(ones, scales[low:high])
            predicted = alpha.dot(self.transition)
        return filtered, scales[:, 0]

    def _forward_backward(self, steps: "_Steps") -> np.ndarray:
        evidence = self.emission.take(steps.symbols, axis=0)
        initial_probs, final_beta = self._at_cuts(steps)
        posterior, scales = self._forward(steps, initial_probs, evidence.copy())
        evidence /= scales[:, None]
        final_alpha = posterior[steps.last]
        final_beta /= (final_alpha * final_beta).sum(axis=1, keepdims=True)
        posterior[steps.last] *= final_beta
        evidence[steps.last] *= final_beta

        transition_sums = np.zeros_like(self.transition)
        transposed = self.transition.T.copy()
        for (prev_low, _), (low, high) in zip(
            steps.bounds[-2::-1], steps.bounds[:0:-1]
        ):
            prev_rows = slice(prev_low, prev_low + high - low)
            step_evidence = evidence[low:high]
            prev_posterior = posterior[prev_rows]
            transition_sums += prev_posterior.T.dot(step_evidence)
            beta = step_evidence.dot(transposed)
            prev_posterior *= beta
            evidence[prev_rows] *= beta
        transition_sums += (
            final_alpha[:-1][steps.continues[1:]].T
            @ evidence[steps.first[steps.continues]]
        )
        start_counts = posterior[steps.first[~steps.continues]].sum(axis=0)
        emission_counts = np.column_stack(
            [
                np.bincount(steps.symbols, probs, len(self.emission))
                for probs in posterior.T
            ]
        )
        return np.vstack(
            [start_counts, transition_sums * self.transition, emission_counts]
        )


def baum_welch(
    sequences: DataFrame,
    background: np.ndarray,
    states: int,
    iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit a model to the ``symbols`` column, with one pass over all sequences per iteration.

    ``background`` holds a positive weight per symbol. Each state's emissions are initialised as a random perturbation
    of it and smoothed towards it, so that no sequence has zero probability.
    """
    prior = len(background) * _normalise(background)[:, None]
    noise = np.random.default_rng(seed).lognormal(size=(len(background), states))
    model = HiddenMarkovModel(
        *init_chain_probabilities(states), _normalise(prior * noise)
    )
    for _ in range(iterations):
        start_counts, transition_counts, emission_counts = np.split(
            model.expected_counts(sequences), [1, 1 + states]
        )
        model = HiddenMarkovModel(
            *estimate_chain_probabilities(start_counts[0], transition_counts),
            _normalise(emission_counts + prior / states),
        )
    return model


def init_chain_probabilities(states: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial start and transition probabilities for training."""
    return (
        _normalise(np.ones(states)),
        INITIAL_PERSISTENCE * np.eye(states) + (1 - INITIAL_PERSISTENCE) / states,
    )


def estimate_chain_probabilities(
    start_counts: np.ndarray, transition_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate start and transition probabilities from their expected counts, with add-one smoothing."""
    return _normalise(start_counts + 1), _normalise(transition_counts + 1, axis=1)


@dataclass(frozen=True)
class _Steps:
    """Segments packed in time-major order, so that one matrix product advances them all by one step.

    A segment's lane is its index within each time step. Lanes are ordered by descending length, so the segments still
    active at a step are a prefix of those at the previous step. ``first`` and ``last`` are the indices of each
    segment's first and last symbols, and ``continues`` marks segments in the same sequence as the previous segment.
    """

    symbols: np.ndarray
    sequence: np.ndarray
    bounds: list[tuple[int, int]]
    first: np.ndarray
    last: np.ndarray
    continues: np.ndarray


def _interleave(sequences: pa.Array) -> _Steps:
    data, sequence_offsets = byte_buffer(sequences)
    sequence_offsets = sequence_offsets // SYMBOL.itemsize
    sequence_ids = segment_ids_from_lengths(np.diff(sequence_offsets))
    time_steps = (
        np.arange(sequence_offsets[-1]) - sequence_offsets[sequence_ids]
    ) % SEGMENT_SYMBOLS
    segment_starts = np.flatnonzero(time_steps == 0)
    step_offsets = offsets(np.bincount(time_steps))
    lengths = np.diff(segment_starts, append=len(time_steps))
    lanes = np.argsort(np.argsort(-lengths))
    order = np.empty(len(time_steps), np.int64)
    order[step_offsets[time_steps] + np.repeat(lanes, lengths)] = np.arange(
        len(time_steps)
    )
    return _Steps(
        symbols=data.view(SYMBOL)[order].astype(np.intp),
        sequence=sequence_ids[order],
        bounds=list(pairwise(step_offsets.tolist())),
        first=lanes,
        last=step_offsets[lengths - 1] + lanes,
        continues=segment_starts != sequence_offsets[sequence_ids[segment_starts]],
    )


def _normalise(weights: np.ndarray, axis: int = 0) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
