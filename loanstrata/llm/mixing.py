"""Mix data sources to target weights using capped water-filling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loanstrata.llm.ordering import with_global_rank
from loanstrata.llm.row_keys import task_salt
from loanstrata.llm.scratch import ScratchDir, materialize
from loanstrata.llm.words import WORD
from loanstrata.operators.sizing import shuffle_partitions
from loanstrata.operators.skew import HotKeys, lookup_join

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

ADDED_COLUMNS = ("size", "source_size", "target", "copies")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    weight = coalesce(
        *[
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ],
        lit(default),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    weight = get(
        lit([float(value) for value in weights]),
        (col("rank") % len(weights)).cast("int"),
    )
    return (
        lambda sources: with_global_rank(sources, asc_nulls_last("source"))
        .withColumn("weight", weight)
        .drop("rank")
    )


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> Column:
    """Allocate ``budget_share`` of the total size across ``sources`` (source_size, weight) and return each target.

    The water level, in words per unit of weight, rises as the excess of capped sources is redistributed. Each
    iteration runs one aggregation over the sources, and the loop ends when no additional source reaches its cap.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    level, n_capped = 0.0, None
    while True:
        is_capped = weight * level >= capacity
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(
                col("source_size") * float(budget_share)
                - when(is_capped, capacity).otherwise(0)
            ).alias("left"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
            count_if(weight.isNull() | (weight < 0)).alias("n_invalid"),
        ).first()
        if stats.n_invalid:
            raise ValueError("every source needs a weight of 0 or more")
        if stats.n_full == n_capped or not stats.open_weight:
            return least(weight * level, capacity)
        level = max(level, stats.left / stats.open_weight)
        n_capped = stats.n_full


def _partial_epoch_cutoffs(
    draws: DataFrame, targets: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each source's partial-epoch cutoff: the draw whose cumulative size is closest to the remaining target.

    Sizes are pre-aggregated into range buckets by draw, so only the bucket containing the cutoff is sorted.
    """
    bucket_bits = (16 * shuffle_partitions(draws)).bit_length()
    draws = draws.withColumn("range", shiftright("draw", 64 - bucket_bits))

    def remaining_target(order_col: str) -> Column:
        return (
            col("lacking")
            - F.sum("size").over(Window.partitionBy("origin").orderBy(order_col))
            + col("size")
        )

    buckets = (
        draws.groupBy("origin", "range")
        .agg(F.sum("size").alias("size"))
        .join(targets, "origin")
    )
    buckets = buckets.withColumn("lacking", remaining_target("range"))
    cutoff_buckets = buckets.filter(
        (col("lacking") > 0) & (col("lacking") <= col("size"))
    )
    cutoff_buckets = scratch.store(cutoff_buckets.select("origin", "range", "lacking"))

    candidates = (
        draws.join(cutoff_buckets, ["origin", "range"])
        .groupBy("origin", "draw", "lacking")
        .agg(F.sum("size").alias("size"))
    )
    candidates = candidates.withColumn("lacking", remaining_target("draw"))
    cutoff_draws = candidates.filter(
        (col("lacking") > 0) & (col("lacking") <= col("size"))
    )
    overshoots = 2 * col("lacking") < col("size")
    return cutoff_draws.select(
        "origin", (col("draw") - overshoots.cast("int")).alias("cutoff")
    )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``documents`` (doc_id, text, source) appears in a weighted source mix.

    The budget, ``budget_share`` of the total word count, is allocated to sources by weight. Each source is capped
    at ``max_epochs`` times its size and the excess is redistributed; if all are capped, the mix is under budget.
    A source is repeated for as many full epochs as fit its target. The remainder is sampled in a seeded random
    order, so the total misses the target by at most half a document. Sampling is independent of partitioning.

    Returns all input columns plus size (in words), source_size, target and copies, which overwrite input columns
    of the same name.

    Produces one output row per input row. A null source is treated as a separate source, and null or empty text
    has size 0. Long texts are not truncated. Rows with the same doc_id and size, including null ids, are sampled
    as a unit. Empty input returns an empty result.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    size = regexp_count(coalesce("text", lit("")), lit(WORD)).cast("long")
    df = documents.drop(*ADDED_COLUMNS).select(
        struct("*").alias("document"),
        struct("source").alias("origin"),
        size.alias("size"),
    )
    df = df.withColumn(
        "draw", shiftright(xxhash64(lit(seed), "document.doc_id", "size"), 1)
    )
    draws = materialize(df.drop("document"), "mix-draws")
    with ScratchDir(documents.sparkSession, "mix") as scratch:
        source_sizes = scratch.store(
            draws.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
        )
        sources = scratch.store(weighting(source_sizes))
        target = water_fill(sources, budget_share, max_epochs)
        epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
        targets = sources.select(
            struct("source").alias("origin"),
            "source_size",
            target.alias("target"),
            epochs.alias("epochs"),
            F.round(target - epochs * col("source_size")).cast("long").alias("lacking"),
        )
        plan = materialize(
            targets.join(
                _partial_epoch_cutoffs(draws, targets, scratch), "origin", "left"
            ),
            "mix-plan",
        )
    copies = col("epochs") + when(col("draw") <= col("cutoff"), 1).otherwise(0)
    planned = lookup_join(df, plan, HotKeys(draws, "origin"), task_salt("draw"))
    return planned.select(
        "document.*",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def repeat_documents(planned: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a zero-based ``epoch`` column."""
    return planned.filter(col("copies") > 0).withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )
