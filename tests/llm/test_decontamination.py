"""Tests for greedy string tiling against brute force, and leak detection on synthetic documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import queries, queries_sql
from shelfpulse.llm.decontamination import (
    find_benchmark_leaks,
    drop_contaminated,
    greedy_string_tiling,
)
from tests.llm.corpora import documents, prose, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, table

WORD_HASHES = np.random.default_rng(0).integers(2**64, size=3, dtype=np.uint64)
WORD_IDS_STRATEGY = st.lists(st.integers(0, 2), max_size=25)
ITEM_WORDS = prose("item", 40).split()
BENCHMARK_ITEMS = [(1, " ".join(ITEM_WORDS))] * 2 + [
    (2, "too short"),
    (3, None),
    (4, ""),
    (None, prose("x", 8)),
]
TEXTS = [
    f"{prose(0, 70_000)} {', '.join(ITEM_WORDS).upper()}!",
    " ".join(
        [
            *ITEM_WORDS[30:],
            prose(1),
            *ITEM_WORDS[:10],
            *ITEM_WORDS[20:30],
            prose(2),
            *ITEM_WORDS[10:20],
        ]
    ),
    " ".join([*ITEM_WORDS[:10], "gap", *ITEM_WORDS[20:30]]),
    " ".join([*ITEM_WORDS[:10], "gap", *ITEM_WORDS[20:29]]),
    " ".join(ITEM_WORDS[5:18]),
    " ".join(ITEM_WORDS[:12] * 50),
    " ".join(reversed(ITEM_WORDS)),
    f"too short {prose('x', 8)}",
    None,
    "",
]


def find_tiles_brute_force(doc, item, min_length):
    doc, item, tiles = list(doc), list(item), []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(doc)):
                pairs = [*zip(doc[doc_start:], item[item_start:]), (0, 1)]
                length = next(
                    i for i, (left, right) in enumerate(pairs) if left != right
                )
                best = max(
                    best, (doc_start, item_start, length), key=lambda tile: tile[2]
                )
        doc_start, item_start, length = best
        if length < min_length:
            return tiles
        doc[doc_start : doc_start + length] = ["marked in document"] * length
        item[item_start : item_start + length] = ["marked in item"] * length
        tiles.append(best)


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, "item_id long, text string", BENCHMARK_ITEMS)


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY, st.integers(1, 4))
def test_tiling_matches_brute_force(doc, item, min_length):
    tiles = greedy_string_tiling(WORD_HASHES[doc], WORD_HASHES[item], min_length)
    assert tiles == find_tiles_brute_force(doc, item, min_length)


def test_tiling_scales_to_long_repetitive_input():
    doc = np.tile(WORD_HASHES, 100_000)
    item = np.tile(WORD_HASHES, 20_000)
    assert greedy_string_tiling(doc, item, 4) == [(0, 0, 60_000)]


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_detects_copied_reordered_and_quoted_items(spark, items, block_bytes):
    leaks = find_benchmark_leaks(
        documents(spark, TEXTS), items, block_bytes=block_bytes
    )
    expected = [(0, 1, 1.0, 1), (1, 1, 1.0, 4), (2, 1, 0.5, 2), (4, 1, 13 / 40, 1)]
    expected += [(7, None, 1.0, 1)]
    assert_same_rows(
        leaks.selectExpr("doc_id", "item_id", "coverage", "size(tiles)"), expected
    )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_drop_contaminated_preserves_clean_rows(spark, items, block_bytes):
    docs = with_clashing_columns(documents(spark, TEXTS))
    clean_rows = [row for row in docs.collect() if row.doc_id in (3, 5, 6, 8, 9)]
    result = drop_contaminated(docs.union(docs), items, block_bytes=block_bytes)
    assert_same_rows(result, clean_rows * 2)


def test_empty_tables_have_no_leaks(spark, items):
    assert find_benchmark_leaks(documents(spark, []), items).isEmpty()
    assert drop_contaminated(documents(spark, TEXTS), items.limit(0)).count() == len(
        TEXTS
    )


def test_contamination_query_matches_verbatim_leaks_sql(spark, data_root):
    result = queries.contamination(spark, str(data_root / "sf0.01")).select(
        "doc_id", "item_id"
    )
    assert not result.isEmpty()
    assert_matches_sql(result, queries_sql.VERBATIM_LEAKS_SQL, data_root / "sf0.01")
