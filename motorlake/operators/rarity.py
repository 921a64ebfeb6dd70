"""Unsupervised outlier scoring based on conditional feature frequencies.

Each feature is scored by its surprisal (negative log probability) given its context features: a large repair bill is
common after major damage but rare after a scratch. Fitting runs two aggregations whose output sizes depend only on the
feature specs. Scoring is a sum of array lookups, so it needs no join and supports streaming DataFrames.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise, product
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    element_at,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    posexplode,
    when,
    zip_with,
)

from motorlake.functions.columns import array_literal
from motorlake.session import create_local_df

MODEL_SCHEMA = "slot int, surprise double, reason string, trait string, first double, tail_rate double"
PRIOR_COUNT = 0.5
# Fraction of a numeric feature's values that its bounded bins are scaled to cover.
BIN_COVERAGE = 0.99
MAX_EXPONENT = 1023
# Each doubling at least halves the probability. Otherwise a few extreme outliers would make similar values look normal.
MIN_TAIL_RATE = math.log(2)

# The last two class labels of every feature.
INVALID_OR_MISSING = ("invalid", "missing")


@dataclass(frozen=True)
class CategoricalFeature:
    """A string feature with one class per ``domain`` value, one for invalid values and one for null.

    ``given`` lists the context features it is conditioned on.
    """

    domain: Sequence[str]
    given: Sequence[str] = ()

    @property
    def labels(self) -> list[str]:
        """The class labels, in index order."""
        return [*self.domain, *INVALID_OR_MISSING]

    def classify(self, value: Column) -> Column:
        """Return the value's index in ``labels``."""
        position = array_position(array_literal(self.domain, "string"), value).cast(
            "int"
        )
        return (
            when(position > 0, position - 1)
            .when(position == 0, len(self.domain))
            .otherwise(len(self.domain) + 1)
        )


@dataclass(frozen=True)
class Bands:
    """A numeric feature split into ``count`` bins starting at ``first``, each twice as wide as the previous one.

    Values in [0, ``first``) have their own class, and negative values are invalid. The last bin is unbounded: each
    doubling past its lower edge adds ``tail_rate`` to the surprisal. Fitting learns ``first`` and ``tail_rate``.
    """

    count: int
    given: Sequence[str] = ()
    first: int = 1
    tail_rate: float = 0.0

    def fitted(self, histogram: Mapping[int, int]) -> "Bands":
        """Return a copy fitted to a histogram of value counts, keyed by the base-2 exponent of each upper edge."""
        exponents = sorted(histogram)
        cumulative = zip(exponents, accumulate(map(histogram.get, exponents)))
        coverage_exp = next(
            (
                exp
                for exp, total in cumulative
                if total >= BIN_COVERAGE * sum(histogram.values())
            ),
            0,
        )
        top_exp = max(coverage_exp, self.count - 1)
        # Model the log2 excess over the top edge as exponential, with one pseudo-observation at 1 as the prior.
        tail_counts = {
            exp - top_exp - 0.5: count
            for exp, count in histogram.items()
            if exp > top_exp
        }
        rate = (1 + sum(tail_counts.values())) / (
            1 + sum(excess * count for excess, count in tail_counts.items())
        )
        return replace(
            self,
            first=2 ** (top_exp - self.count + 1),
            tail_rate=max(rate, MIN_TAIL_RATE),
        )

    def tail_surprise(self, value: Column) -> Column:
        """Return the extra surprisal for a value above the last bin's lower edge, or 0 otherwise."""
        edge_ratio = nanvl(value / float(self.first * 2 ** (self.count - 1)), lit(1.0))
        return self.tail_rate * log2(greatest(edge_ratio, lit(1.0)))

    @property
    def labels(self) -> list[str]:
        """The class labels, in index order."""
        edges = [0, *(self.first * 2**i for i in range(self.count))]
        bin_labels = [
            str(low) if high == low + 1 else f"{low} to under {high}"
            for low, high in pairwise(edges)
        ]
        return [*bin_labels, f"{edges[-1]} or more", *INVALID_OR_MISSING]

    def classify(self, value: Column) -> Column:
        """Return the value's index in ``labels``."""
        log_ratio = log2(greatest(value * 2.0 / float(self.first), lit(1.0)))
        bin_index = least(log_ratio, lit(float(self.count))).cast("int")
        return (
            when(value >= 0, bin_index)
            .when(value < 0, self.count + 1)
            .otherwise(self.count + 2)
        )


FeatureSpecs = Mapping[str, CategoricalFeature | Bands]


def fit_rarity(df: DataFrame, features: FeatureSpecs) -> DataFrame:
    """Fit the model: one ``slot`` per (feature, context, class), with its conditional surprisal in ``surprise``.

    Invalid and missing values are export defects, which the data quality checks report. They get the mean surprisal
    of their context, so they make a row neither more nor less anomalous.
    """
    features = _with_fitted_bins(df, features)
    # With a plain explode, Catalyst would evaluate the slots twice more to check that the array is non-empty.
    counts_df = (
        _with_slots(df, features)
        .select(explode_outer("slots").alias("slot"))
        .groupBy("slot")
        .count()
    )
    counts = dict(counts_df.collect())
    model_rows = []
    for name, reasons in _iter_feature_contexts(features):
        slots = range(len(model_rows), len(model_rows) + len(reasons))
        weights = [
            counts.get(slot, 0) + PRIOR_COUNT
            for slot in slots[: -len(INVALID_OR_MISSING)]
        ]
        surprisals = [math.log(sum(weights) / weight) for weight in weights]
        surprisals += [fmean(surprisals, weights)] * len(INVALID_OR_MISSING)
        bin_params = (
            (float(features[name].first), features[name].tail_rate)
            if name in _numeric_feature_names(features)
            else (None, None)
        )
        model_rows += [
            (*row, name, *bin_params) for row in zip(slots, surprisals, reasons)
        ]
    return create_local_df(df.sparkSession, model_rows, MODEL_SCHEMA)


def score_rarity(
    df: DataFrame, features: FeatureSpecs, model_df: DataFrame
) -> DataFrame:
    """Add ``outlier_score``, the row's total surprisal, and ``reason``, which describes its top-scoring feature."""
    model_rows = sorted(model_df.collect())
    surprisals = [row.surprise for row in model_rows]
    reasons = [row.reason for row in model_rows]
    bin_params = {
        row.trait: {"first": int(row.first), "tail_rate": row.tail_rate}
        for row in model_rows
        if row.first
    }
    bins = {
        name: replace(features[name], **bin_params.get(name, {}))
        for name in _numeric_feature_names(features)
    }
    features = {**features, **bins}
    if reasons != [
        reason
        for _, context_reasons in _iter_feature_contexts(features)
        for reason in context_reasons
    ]:
        raise ValueError("The model was fitted with other traits")
    surprisal_lookup = array_literal(surprisals, "double")
    tails = array(
        *(
            bins[name].tail_surprise(col(name)) if name in bins else lit(0.0)
            for name in features
        )
    )
    top_slot = element_at(
        "slots", array_position("surprises", array_max("surprises")).cast("int")
    )
    return (
        _with_slots(df, features)
        .withColumn(
            "surprises",
            zip_with(
                "slots", tails, lambda slot, tail: get(surprisal_lookup, slot) + tail
            ),
        )
        .select(
            *df.columns,
            aggregate("surprises", lit(0.0), lambda acc, x: acc + x).alias(
                "outlier_score"
            ),
            get(array_literal(reasons, "string"), top_slot).alias("reason"),
        )
    )


def _numeric_feature_names(features: FeatureSpecs) -> list[str]:
    return [name for name, feature in features.items() if isinstance(feature, Bands)]


def _with_fitted_bins(df: DataFrame, features: FeatureSpecs) -> FeatureSpecs:
    names = _numeric_feature_names(features)
    values_df = df.select(
        posexplode(array(*names).cast("array<double>")).alias("trait", "value")
    ).dropna()
    exponent_col = least(
        floor(log2(greatest(col("value") * 2, lit(1.0)))), lit(MAX_EXPONENT)
    )
    histograms = {name: {} for name in names}
    for index, exponent, count in (
        values_df.filter("value >= 0").groupBy("trait", exponent_col).count().collect()
    ):
        histograms[names[index]][exponent] = count
    return {
        **features,
        **{name: features[name].fitted(histograms[name]) for name in names},
    }


def _iter_feature_contexts(features: FeatureSpecs) -> Iterator[tuple[str, list[str]]]:
    """Yield the feature name and class descriptions for each (feature, context) pair, in slot order."""
    for name, feature in features.items():
        for context in product(*(features[parent].labels for parent in feature.given)):
            condition = " and ".join(
                f"{parent} is {label}" for parent, label in zip(feature.given, context)
            )
            yield name, [
                f"{name} is {label}{condition and ' while '}{condition}"
                for label in feature.labels
            ]


def _with_slots(df: DataFrame, features: FeatureSpecs) -> DataFrame:
    """Add ``slots``, an array with the global model index of the row's (context, class) for each feature."""
    indices, offsets = [], [0]
    for name, feature in features.items():
        index, size = col(f"{name}_class"), len(feature.labels)
        for parent in reversed(feature.given):
            index, size = index + col(f"{parent}_class") * size, size * len(
                features[parent].labels
            )
        indices.append(index)
        offsets.append(offsets[-1] + size)
    # The lambda keeps this out of whole-stage codegen, whose single generated method would be too large for the JIT.
    slots = zip_with(
        array_literal(offsets[:-1], "int"),
        array(*indices),
        lambda offset, index: offset + index,
    )
    encoded_df = df.withColumns(
        {
            f"{name}_class": feature.classify(col(name))
            for name, feature in features.items()
        }
    )
    return encoded_df.withColumn("slots", slots)
