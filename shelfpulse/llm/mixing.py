"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is its queue's cumulative word count, including itself, divided by the source's target. Queues are
merged by finish time and truncated at the budget, so proportions are the same throughout the mix.
Sources and queues are range partitioned, so there is no limit on their number or size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import coalesce_zero
from shelfpulse.operators.ordering import ascending, with_running_totals
from shelfpulse.sources.scratch import Stage, staged, workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixBudget:
    """Mix limits: ``share`` times the corpus word count, and ``epochs`` uses per document."""

    share: float = 1.0
    epochs: int = 1
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_totals(sources, ascending("source"), {"sources": F.lit(1)})
    weight_index = (F.col("sources_before") % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` per document.

    ``turns`` lists the ``epoch`` and ``position`` of each occurrence, and ``row_key`` joins back to
    the input row. Sizes are word counts. Targets are proportional to each source's ``weight``,
    capped at its words across all epochs; the excess is redistributed by weight. Documents are
    never split. The plan depends on the rows and the seed, not on partitioning.

    Null is treated as a regular source. A source without a positive weight has target 0, and one
    with several weights uses the largest. Null and blank texts have size 0 and are never sampled.
    Rows are deduplicated by id, source and text.
    """
    word_count = coalesce_zero(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes = docs.select(
        _row_key(), "doc_id", _source_join_key(), word_count.alias("size")
    )
    with workspace(docs.sparkSession) as stage:
        doc_sizes = stage(doc_sizes.distinct())
        docs_with_targets = doc_sizes.join(
            stage(_compute_source_targets(doc_sizes, weights, budget, stage)), "queue"
        )
        max_words = budget.share * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
        occurrences = F.coalesce("turns", F.array())
        plan = docs_with_targets.join(
            _schedule_samples(docs_with_targets, budget, max_words, stage),
            "row_key",
            "left",
        )
        return staged(
            plan.select(
                "doc_id",
                "queue.source",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.size(occurrences)).alias("taken"),
                occurrences.alias("turns"),
                "row_key",
            )
        )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return rows sampled by :func:`plan_mix`, one per occurrence, with ``epoch`` and ``position``.

    ``position`` is the zero-based training order. Input columns with either name are replaced.
    """
    plan = (
        plan_mix(docs, weights, budget)
        .filter(F.col("taken") > 0)
        .select("row_key", "turns")
    )
    keyed_docs = docs.drop("epoch", "position").select(
        _row_key(), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["row_key"])
        .join(plan, "row_key")
        .select("row.*", F.inline("turns"))
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct, which is never null, to get a null-safe join key."""
    return F.struct("source").alias("queue")


def _row_key() -> Column:
    content_hash = F.xxhash64("source", F.isnull("source"), "text", F.isnull("text"))
    return F.concat_ws(":", "doc_id", F.hex(content_hash)).alias("row_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: MixBudget, stage: Stage
) -> DataFrame:
    """Compute targets by water-filling: equal words per unit of weight, up to source capacity.

    Assuming the first k sources are exhausted underestimates the fill level unless k is correct.
    The level is therefore the largest of these estimates, which avoids iterative redistribution.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = stage(sources.join(source_weights, "queue", "left"))
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * budget.epochs).otherwise(0)
    measures = {"words": F.col("source_size"), "supply": capacity, "weights": weight}

    # Sort so that the sources exhausted first come last.
    sort_order = [F.try_divide(capacity, weight).desc(), F.col("queue")]
    exhausted_capacity = F.col("supply_total") - F.col("supply_before") - capacity
    level_estimate = F.try_divide(
        budget.share * F.col("words_total") - exhausted_capacity,
        F.col("weights_before") + weight,
    )
    running_totals = with_running_totals(sources, sort_order, measures, stage=stage)
    fill_level = running_totals.agg(F.max(level_estimate)).first()[0] or 0.0
    return sources.select(
        "queue", "source_size", F.least(weight * fill_level, capacity).alias("target")
    )


def _schedule_samples(
    docs_with_targets: DataFrame, budget: MixBudget, max_words: float, stage: Stage
) -> DataFrame:
    """Return, per ``row_key``, the occurrences within the merged queues' first ``max_words``."""
    word_count = F.col("size")
    epoch = F.explode(F.sequence(F.lit(0), F.lit(budget.epochs - 1)))
    queued = (
        docs_with_targets.filter((word_count > 0) & (F.col("target") > 0))
        .select("row_key", "queue", "size", "target", epoch.alias("epoch"))
        .withColumn("draw", F.xxhash64("row_key", "epoch", F.lit(budget.seed)))
    )
    queue_order = ascending("epoch", "draw", "row_key")
    schedule = with_running_totals(
        queued, queue_order, {"queued": word_count}, ["queue"], stage
    )
    finish_time = (F.col("queued_before") + word_count) / F.col("target")
    schedule = schedule.select("row_key", "size", "epoch", finish_time.alias("finish"))

    finish_order = ascending("finish", "epoch", "row_key")
    merged = with_running_totals(
        schedule, finish_order, {"words": word_count, "turns": F.lit(1)}, stage=stage
    )
    occurrence = F.struct("epoch", F.col("turns_before").alias("position"))
    return (
        merged.filter(F.col("words_before") + word_count <= max_words)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(occurrence)).alias("turns"))
    )
