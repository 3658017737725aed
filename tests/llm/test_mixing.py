"""Tests for source mix targets against iterative budget allocation, and for interleaving order."""

import random
from collections import Counter

import pytest

from shelfpulse.llm import queries, queries_sql
from shelfpulse.llm.mixing import (
    MixBudget,
    mix_documents,
    plan_mix,
    assign_cyclic_weights,
)
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, with_clashing_columns
from tests.support import assert_matches_sql, collect_sorted_rows, table

WEIGHTS = {"hot": 1.0, "small": 5.0, "mid": 2.0, None: 1.0}
BUDGET = MixBudget(share=1.5, epochs=2)


def allocate_budget_iteratively(sizes, weights, total_budget, epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (total_budget - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: epochs * sizes[source]
            for source in uncapped
            if budget_per_weight * uncapped[source] > epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weight
                for source, weight in uncapped.items()
            }
        capped |= newly_capped


def make_weights_df(spark, weights):
    return table(spark, "source string, weight double", list(weights))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    sources = ["hot"] * 300 + ["small"] * 20 + ["mid"] * 130 + [None] * 200
    rows = [
        (doc_id, "w\t" * rng.randint(1, 30), "en", source, 0)
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def plan(spark, corpus):
    return plan_mix(corpus, make_weights_df(spark, WEIGHTS.items()), BUDGET).collect()


def test_sampled_sizes_are_close_to_reallocated_targets(plan):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    total_budget = 1.5 * sum(sizes.values())
    targets = allocate_budget_iteratively(sizes, WEIGHTS, total_budget, 2)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert (
        sampled_sizes == pytest.approx(targets, abs=30)
        and total_budget - 30 < sampled_sizes.total() <= total_budget
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)


def test_schedule_is_ordered_by_virtual_finish_time(plan):
    schedule = sorted(
        (turn.position, turn.epoch, row) for row in plan for turn in row.turns
    )
    assert [position for position, _, _ in schedule] == list(range(len(schedule)))
    cumulative_sizes = Counter()
    epochs = Counter()
    finish_times = []
    for _, epoch, row in schedule:
        assert epoch >= epochs[row.source]
        cumulative_sizes[row.source] += row.size
        epochs[row.source] = epoch
        finish_times.append(cumulative_sizes[row.source] / row.target)
    assert finish_times == sorted(finish_times)


def test_mix_matches_plan_regardless_of_partitioning(spark, corpus, plan):
    mixed = mix_documents(
        corpus.repartition(5), make_weights_df(spark, WEIGHTS.items()), BUDGET
    )
    expected = sorted((turn.position, row.doc_id) for row in plan for turn in row.turns)
    assert collect_sorted_rows(mixed.select("position", "doc_id")) == expected


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, "source string", [(source,) for source in ("b", None, "é", "B", "", "b")]
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}


def test_handles_edge_case_rows_and_budget_exceeding_available_data(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 50_000, "x"),
        (2, None, "x"),
    ]
    rows += [(3, " ", "blank"), (4, "d", "unweighted"), (5, "e", "zero")]
    docs = with_clashing_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )
    weights = make_weights_df(
        spark, [("x", 1.0), ("x", None), ("blank", 1.0), ("zero", 0.0)]
    )
    mixed = mix_documents(
        docs.withColumn("epoch", docs.text), weights, MixBudget(share=9, epochs=2)
    )
    assert mixed.columns == [*docs.columns, "epoch", "position"]
    assert collect_sorted_rows(mixed.select("doc_id", "epoch")) == [
        (1, 0),
        (1, 1),
        (None, 0),
        (None, 1),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_documents(docs, assign_cyclic_weights(docs, [1]), BUDGET).isEmpty()


def test_source_mix_query_targets_match_sql(spark, data_root):
    result = queries.source_mix(spark, str(data_root / "sf0.01"))
    targets = result.select("doc_id", "size", "source_size", "target")
    assert_matches_sql(targets, queries_sql.MIX_TARGETS_SQL, data_root / "sf0.01")
