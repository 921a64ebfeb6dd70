"""Sample a corpus to target weights over a hierarchy of domains, languages and sources, without Python UDFs.

The token budget is allocated top-down by weight. Each node is capped at its token count times the maximum number of
epochs, and any excess is redistributed to its siblings. A shortfall propagates up a level only when all siblings are
at capacity. Each leaf is then sampled epoch by epoch, with a separate seeded order per epoch, until its budget is met.

A histogram of the sampling order locates each leaf's cutoff, which avoids sorting texts or processing a whole leaf in
a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from motorlake.llm.corpus import WORD_PATTERN
from motorlake.operators.joins import splittable_join
from motorlake.operators.selection import uniform_hash
from motorlake.session import materialize

LEVELS = ("domain", "lang", "source")
# Maximum number of leaves for which per-leaf statistics are broadcast. Above this, a shuffle join is used.
BROADCAST_LEAVES = 200_000


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling configuration. Weights are relative among siblings; unlisted or null names default to weight 1.

    ``domains`` maps sources to domains, and unmapped sources fall back to ``default_domain``. The budget is
    ``total_tokens``, which defaults to the corpus token count. Each document is sampled at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "general"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in LEVELS for weight in self._weights(level).values()
        ]
        if (
            self.max_epochs < 1
            or (self.total_tokens or 0) < 0
            or not all(weight >= 0 for weight in weights)
        ):
            raise ValueError(
                "A mixture needs at least one epoch, and no negative budget or weight"
            )

    def weight(self, level: str) -> Column:
        """Return a column with each row's weight at the given level, which must be one of ``LEVELS``."""
        return _look_up(
            {name: float(weight) for name, weight in self._weights(level).items()},
            col(level),
            1.0,
        )

    def _weights(self, level: str) -> Mapping[str, float]:
        return dict(
            zip(
                LEVELS,
                (self.domain_weights, self.language_weights, self.source_weights),
            )
        )[level]


def sample_mixture(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample: the input row as a ``document`` struct, plus ``domain``, ``epoch`` and ``n_tokens``.

    ``docs`` must have ``doc_id``, ``text``, ``lang`` and ``source``. ``tokens`` is the token count per row and defaults
    to the word count. Epochs are zero-based. Documents are never truncated, so a leaf may exceed its budget by part of
    its last document. Rows with no tokens are excluded. A null language or source forms its own node. Rows in a leaf
    with the same id and text are counted separately but sampled together. The result depends on the seed and the data,
    not on partitioning or row order.
    """
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    rows = docs.filter(
        col("text").rlike(WORD_PATTERN) if tokens is None else tokens > 0
    ).select(
        struct("*").alias("document"),
        _look_up(mixture.domains, col("source"), mixture.default_domain).alias(
            "domain"
        ),
        "lang",
        "source",
        to_json(struct("lang", "source")).alias("leaf"),
        xxhash64("doc_id", "text").alias("digest"),
        token_count.cast("bigint").alias("n_tokens"),
    )
    sizes = materialize(rows.drop("document"), "document-sizes")
    leaves = sizes.groupBy("leaf", *LEVELS).agg(
        F.sum("n_tokens").alias("available"), count("*").alias("documents")
    )
    plan = leaf_budgets(materialize(leaves, "leaves"), mixture).select(
        "leaf",
        expr("budget div available").cast("int").alias("full_epochs"),
        (col("budget") % col("available")).alias("remainder"),
        ceil(sqrt("documents")).alias("bins"),
    )
    plan = materialize(plan, "leaf-budgets")
    use_broadcast = plan.count() <= BROADCAST_LEAVES

    def join_on_leaf(left: DataFrame, leaf_stats: DataFrame) -> DataFrame:
        return splittable_join(
            left, broadcast(leaf_stats) if use_broadcast else leaf_stats, "leaf"
        )

    sort_key = uniform_hash(mixture.seed, "full_epochs", "digest")
    last_epoch = join_on_leaf(sizes, plan).withColumns(
        {"ticket": sort_key, "bin": ceil(sort_key * col("bins"))}
    )
    cutoff_bins = _find_budget_cutoff(last_epoch, "bin").toDF(
        "leaf", "last_bin", "remainder"
    )
    in_cutoff_bin = join_on_leaf(last_epoch.drop("remainder"), cutoff_bins).filter(
        "bin = last_bin"
    )
    cutoff_keys = _find_budget_cutoff(in_cutoff_bin, "ticket").select(
        "leaf", col("ticket").alias("last_ticket")
    )

    cutoffs = plan.select("leaf", "full_epochs").join(cutoff_keys, "leaf", "left")
    num_epochs = col("full_epochs") + when(sort_key <= col("last_ticket"), 1).otherwise(
        0
    )
    epochs = when(num_epochs > 0, sequence(lit(0), num_epochs - 1))
    return join_on_leaf(rows, cutoffs).select(
        "document", "domain", explode(epochs).alias("epoch"), "n_tokens"
    )


def leaf_budgets(leaves: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add an integer token ``budget`` to ``leaves``, which has one row per leaf with ``LEVELS`` and ``available``.

    Budgets sum to the mixture's total or to the combined capacity of the positive-weight leaves, whichever is smaller.
    """
    has_weight = least(*map(mixture.weight, LEVELS)) > 0
    leaves = leaves.withColumn(
        "capacity", when(has_weight, col("available") * mixture.max_epochs).otherwise(0)
    )
    total = mixture.total_tokens
    if total is None:
        total = leaves.agg(F.sum("available")).first()[0] or 0

    def path(depth: int) -> Column:
        return array(lit("corpus"), *LEVELS[:depth])

    def get_children(depth: int) -> DataFrame:
        weight = mixture.weight(LEVELS[depth]).alias("weight")
        nodes = leaves.filter("capacity > 0").groupBy(
            path(depth).alias("parent"), path(depth + 1).alias("node"), weight
        )
        return nodes.agg(F.sum("capacity").alias("capacity"))

    budgets = _allocate_budget(get_children(0).withColumn("budget", lit(total)))
    for depth in range(1, len(LEVELS)):
        budgets = _allocate_budget(
            get_children(depth).join(budgets.toDF("parent", "budget"), "parent")
        )
    return (
        leaves.withColumn("node", path(len(LEVELS)))
        .join(budgets, "node", "left")
        .fillna(0, "budget")
        .drop("node")
    )


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, capping each child at its ``capacity``.

    This is weighted water-filling: children saturate in ascending order of capacity / weight. For each child, compute
    the rate (tokens per unit weight) at which the remaining budget would be shared if all preceding children were
    saturated. The maximum of these rates allocates the budget exactly.
    """
    weight = col("weight")
    capacity = col("capacity")
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(capacity / weight, "node")
    desc_window = parent_window.orderBy(desc(capacity / weight), desc("node"))
    rate = (col("budget") - F.sum(capacity).over(asc_window) + capacity) / F.sum(
        weight
    ).over(desc_window)
    share = least(capacity, F.max("rate").over(parent_window) * weight).cast(
        "decimal(28, 9)"
    )
    allocated = children.withColumn("rate", rate).withColumn("share", share)
    # Round the running total rather than each share, so that no tokens are lost to rounding.
    running_total = F.sum("share").over(asc_window)
    budget = F.round(running_total) - F.round(running_total - col("share"))
    return allocated.select("node", budget.cast("bigint").alias("budget"))


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return, per ``leaf``, the ``order_col`` value that exhausts ``remainder`` and the budget left for that value."""
    histogram = df.groupBy("leaf", "remainder", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("n_tokens")
    remaining = histogram.withColumn("remainder", col("remainder") - preceding_tokens)
    return remaining.filter("remainder > 0 AND remainder <= n_tokens").select(
        "leaf", order_col, "remainder"
    )


def _look_up(mapping: Mapping[str, object], key: Column, default: object) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(map_col, key), lit(default))
