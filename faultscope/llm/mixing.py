"""Mix data sources using temperature sampling.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the
natural distribution and 0 makes it uniform. The exponent is found by bisection. Each source's token
budget is then filled with blocks of its documents, reshuffled for every epoch.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.bpe import Vocabulary, count_tokens
from faultscope.llm.frames import hash_bucket, temp_column_name, sanitize_text
from faultscope.runtime import materialize

MAX_BROADCAST_BLOCKS = 500_000

_BISECTION_STEPS = 60
_TARGET_BLOCKS_PER_SOURCE = 4096
_MAX_BLOCK_DOCUMENTS = 2**22
_POSITIONS_PER_BLOCK = 2**40


@dataclass(frozen=True)
class MixSolution:
    """The exponent, normalising constant and token budget solved from a ``MixTarget``."""

    exponent: float
    normaliser: float
    budget: int

    def weight(self, source_tokens: Column) -> Column:
        """Return the sampling weight of a source with the given token count."""
        return F.pow(source_tokens, self.exponent) / self.normaliser


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the source mix; at least one of ``entropy`` and ``max_epochs`` is required.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the uniform entropy; the mix
    is flattened only enough to reach it. ``gap_closed`` raises that target, if needed, to close
    this fraction of the gap between the natural and uniform entropies. ``max_epochs`` caps how
    often a source is repeated. It takes precedence over both, and on its own selects the flattest
    mix within the cap. ``budget`` is the target token count, which defaults to the input total.
    """

    entropy: float | None = 0.95
    max_epochs: float | None = 4
    budget: int | None = None
    gap_closed: float = 0

    def __post_init__(self) -> None:
        if self.entropy is None and self.max_epochs is None:
            raise ValueError("name an entropy, a number of epochs or both")
        fractions = (self.entropy or 0, self.gap_closed)
        if min(*fractions, self.budget or 0) < 0 or max(fractions) > 1:
            raise ValueError("shares must be from 0 to 1, and the budget not negative")

    def solve(self, size_histogram: dict[int, int]) -> MixSolution:
        """Solve for the exponent, given a mapping of positive token count to number of sources."""
        if not size_histogram:
            return MixSolution(1.0, 1.0, 0)
        token_counts, source_counts = np.array(sorted(size_histogram.items()), float).T
        total_tokens = sum(size * count for size, count in size_histogram.items())
        budget = total_tokens if self.budget is None else self.budget
        if self.max_epochs is not None and budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"{total_tokens} tokens cannot fill the budget in {self.max_epochs} epochs"
            )

        def weights(exponent: float) -> np.ndarray:
            return token_counts**exponent / (source_counts @ token_counts**exponent)

        def entropy(exponent: float) -> float:
            return -source_counts @ (weights(exponent) * np.log(weights(exponent)))

        def meets_entropy_target(exponent: float) -> bool:
            natural_entropy = entropy(1.0)
            max_entropy = math.log(source_counts.sum())
            gap_target = natural_entropy + self.gap_closed * (
                max_entropy - natural_entropy
            )
            return entropy(exponent) >= max(self.entropy * max_entropy, gap_target)

        def is_within_epoch_limit(exponent: float) -> bool:
            return (budget * weights(exponent) / token_counts).max() <= self.max_epochs

        exponent = max(
            (
                0.0
                if self.entropy is None
                else _bisect_boundary(meets_entropy_target, 0.0, 1.0)
            ),
            (
                0.0
                if self.max_epochs is None
                else _bisect_boundary(is_within_epoch_limit, 1.0, 0.0)
            ),
        )
        return MixSolution(
            exponent, float(source_counts @ token_counts**exponent), budget
        )


# Flattens any non-uniform mix; for a nearly uniform one, this approximates square-root sampling.
TRAINING_MIX = MixTarget(gap_closed=0.75)


def word_count(text_col: str) -> Column:
    """Count whitespace-separated words, the usual proxy for token count before tokenization."""
    return F.regexp_count(sanitize_text(text_col), F.lit(r"\S+")).cast("long")


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    tokens_col: str | None = None,
    seed: int = 0,
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Downsample or upsample documents so that each source fills its share of the token budget.

    Token counts come from ``tokens_col``, or are computed once with ``vocabulary``. If neither is
    given, word counts are used, which undercounts scripts without spaces. Each source ends within
    half a document of its budget, and no document repeats until its source is exhausted. Each
    output row gets a zero-based ``epoch``, a ``source_weight`` and a ``mix_position`` from 0 to 1,
    overwriting existing columns with those names. Sort by ``mix_position`` for training: any range
    of it contains the sources in proportion to their weights. The result is deterministic for a
    given ``seed``, regardless of partitioning.

    Null is treated as a separate source. Null or negative token counts are treated as 0, and those
    documents are sampled with their block. Sources without tokens have no weight and are dropped.
    Rows with the same id and text, including nulls, are sampled together. A document is included
    if the budget covers exactly half of it. Empty input returns an empty result.

    A task sorts only a source's block list or one block's hashes, never an entire source. Only the
    distinct source sizes are collected to the driver: at most √(2t) for t tokens. Documents are
    not shuffled as long as at most ``max_broadcast_blocks`` blocks are selected.
    """
    source = F.struct(F.col(source_col).alias("name"))
    doc_hash = F.xxhash64(F.lit(seed), id_col, sanitize_text(text_col))
    token_count = F.col(tokens_col) if tokens_col else word_count(text_col)
    doc_tokens = docs.select(source, doc_hash, text_col, token_count).toDF(
        "source", "draw", "text", "n_tokens"
    )
    if vocabulary and not tokens_col:
        doc_tokens = count_tokens(doc_tokens, vocabulary)
    token_sum = F.expr("sum(greatest(bigint(n_tokens), 0)) AS tokens")
    doc_tokens, stats = materialize(doc_tokens.groupBy("source", "draw").agg(token_sum))
    blocks_per_source = F.lit(_blocks_per_source(stats["rows"]))
    doc_tokens = doc_tokens.withColumn("block", F.pmod("draw", blocks_per_source))
    plan, stats = materialize(
        _find_block_cutoffs(_allocate_budgets(doc_tokens, target, seed), doc_tokens)
    )

    join_key = temp_column_name()
    allocation_col = temp_column_name()
    allocation_struct = F.struct(
        "epoch", "source_weight", "start", "span", "is_whole", "last_draw"
    )
    plan = plan.select(
        F.struct("source", "block").alias(join_key),
        allocation_struct.alias(allocation_col),
    )
    if stats["rows"] <= max_broadcast_blocks:
        plan = F.broadcast(plan)
    block_key = F.struct(
        source.alias("source"), F.pmod(doc_hash, blocks_per_source).alias("block")
    )
    allocation = F.col(allocation_col)
    sampled = docs.withColumn(join_key, block_key).join(plan, join_key)
    sampled = sampled.filter(allocation.is_whole | (doc_hash <= allocation.last_draw))
    new_columns = {name: allocation[name] for name in ("epoch", "source_weight")}
    position_in_block = (
        hash_bucket(_POSITIONS_PER_BLOCK, doc_hash, allocation.epoch)
        / _POSITIONS_PER_BLOCK
    )
    new_columns["mix_position"] = allocation.start + allocation.span * position_in_block
    return sampled.withColumns(new_columns).drop(join_key, allocation_col)


def _blocks_per_source(num_docs: int) -> int:
    """Choose a block count that bounds block size but stays broadcastable for billions of rows."""
    return (
        max(
            min(math.isqrt(num_docs), _TARGET_BLOCKS_PER_SOURCE),
            num_docs // _MAX_BLOCK_DOCUMENTS,
        )
        + 1
    )


def _allocate_budgets(doc_tokens: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Schedule each source's blocks per epoch; ``left`` is the budget remaining before a block."""
    blocks = doc_tokens.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    source_sizes = (
        doc_tokens.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    solution = target.solve(dict(source_sizes.groupBy("tokens").count().collect()))

    source_tokens = F.col("source_tokens")
    blocks = blocks.withColumn(
        "source_tokens", F.sum("tokens").over(Window.partitionBy("source"))
    )
    blocks = blocks.withColumn("source_weight", solution.weight(source_tokens))
    blocks = blocks.withColumn(
        "budget", F.round(F.col("source_weight") * solution.budget).cast("long")
    )
    epochs = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("budget") / source_tokens).cast("int") - 1)
    )
    schedule = blocks.filter("source_tokens > 0 AND budget > 0").withColumn(
        "epoch", epochs
    )

    sort_key = F.xxhash64(F.lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    tokens_used = (
        F.col("epoch") * source_tokens
        + F.sum("tokens").over(epoch_window)
        - F.col("tokens")
    )
    schedule = schedule.withColumn("left", F.col("budget") - tokens_used)
    return schedule.filter("left > 0 OR tokens <= left").selectExpr(
        "*",
        "1 - left / budget AS start",
        "least(tokens, left) / budget AS span",
        "tokens <= left AS is_whole",
    )


def _find_block_cutoffs(schedule: DataFrame, doc_tokens: DataFrame) -> DataFrame:
    """Add ``last_draw`` to partial blocks: the last document hash at least half within budget."""
    keys = ["source", "block", "epoch"]
    partial_blocks = (
        schedule.filter("NOT is_whole").select(*keys, "left").join(doc_tokens, keys[:2])
    )
    cumulative_tokens = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("draw"))
    within_budget = partial_blocks.withColumn("through", cumulative_tokens).filter(
        "2 * through - tokens <= 2 * left"
    )
    return schedule.join(
        within_budget.groupBy(*keys).agg(F.max("draw").alias("last_draw")), keys, "left"
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Bisect from ``start`` to find the point closest to ``end`` that satisfies ``predicate``."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start
