"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Each task joins the Karp-Rabin hashes of its documents' word n-grams with those of the benchmark.
These seeds are extended into maximal matches, and the longest match whose words are unmarked in
both texts is repeatedly marked as a tile. Tiles may occur in any order, so an item is detected
even if its sentences are reordered or interleaved with other text.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.texts import (
    RaggedArray,
    expand_ranges,
    to_non_null_large_strings,
    folded,
    hash_words,
    apply_text_udf,
    run_starts,
    window_hashes,
    window_hashes_per_text,
)
from shelfpulse.sources.scratch import staged

# The target size of each block of benchmark text that is indexed and sent to the tasks.
BLOCK_BYTES = 8 << 20
_PREFILTER_BITS = 24
_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, coverage: double,"
    " tiles: array<struct<doc_word: long, item_word: long, words: long>>>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for flagging a benchmark leak. Matching ignores case and punctuation.

    Tiles have at least ``tile_words`` words. They must cover a ``coverage`` fraction of the item's
    words, or one tile must have at least ``quote_words`` words. Items shorter than a tile never
    match, since such phrases are too common to distinguish from coincidental overlap.
    """

    tile_words: int = 4
    coverage: float = 0.5
    quote_words: int = 13


class Tile(NamedTuple):
    """A matching run of words: its start offsets in the document and the item, and its length."""

    doc_word: int
    item_word: int
    words: int


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` per document row and leaked item.

    ``benchmark`` is deduplicated on its ``item_id`` and ``text`` columns. Documents are not
    shuffled, but are scanned once per ``block_bytes`` of benchmark text. Null and empty texts on
    either side never match, and null ids are passed through.
    """
    block_results = [
        staged(
            docs.select("doc_id", leaks.alias("leaks")).select(
                "doc_id", F.inline("leaks")
            )
        )
        for leaks in _iter_block_leak_columns(benchmark, config, block_bytes)
    ]
    return reduce(DataFrame.unionByName, block_results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows whose own text leaks an item. Other rows, including null texts, are unchanged."""
    for block, leaks in enumerate(
        _iter_block_leak_columns(benchmark, config, block_bytes)
    ):
        docs = (staged(docs) if block else docs).filter(F.size(leaks) == 0)
    return docs


def greedy_string_tiling(
    doc: np.ndarray, item: np.ndarray, min_length: int
) -> list[Tile]:
    """Tile two word hash sequences longest match first, breaking ties by item then document offset."""
    heap = [
        (-length, item_pos, doc_pos)
        for doc_pos, item_pos, length in _iter_maximal_matches(doc, item, min_length)
    ]
    heapq.heapify(heap)
    doc_unmarked = np.ones(len(doc), bool)
    item_unmarked = np.ones(len(item), bool)
    tiles = []
    remaining_words = min(len(doc), len(item))
    while heap and remaining_words >= min_length:
        neg_length, item_pos, doc_pos = heapq.heappop(heap)
        doc_span = slice(doc_pos, doc_pos - neg_length)
        item_span = slice(item_pos, item_pos - neg_length)
        is_usable = (
            doc_unmarked[doc_span]
            & item_unmarked[item_span]
            & (doc[doc_span] == item[item_span])
        )
        if is_usable.all():
            doc_unmarked[doc_span] = item_unmarked[item_span] = False
            tiles.append(Tile(doc_pos, item_pos, len(is_usable)))
            remaining_words -= len(is_usable)
            continue
        run_bounds = np.flatnonzero(np.diff(is_usable, prepend=False, append=False))
        for start, stop in run_bounds.reshape(-1, 2).tolist():
            if stop - start >= min_length:
                heapq.heappush(heap, (start - stop, item_pos + start, doc_pos + start))
    return tiles


def _iter_maximal_matches(
    doc: np.ndarray, item: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Iterate over the maximal matches: runs of seeds that are consecutive in both sequences.

    Only the first and last seeds of each run are paired, which keeps repetitive texts cheap.
    """
    doc_seeds = window_hashes(doc, min_length)
    item_seeds = window_hashes(item, min_length)
    _, seed_ids = np.unique(
        np.concatenate([doc_seeds, item_seeds]), return_inverse=True
    )
    doc_seeds, item_seeds = np.split(seed_ids, [len(doc_seeds)])
    doc_pos, item_pos = _find_match_starts(doc_seeds, item_seeds)
    reverse_pos, _ = _find_match_starts(doc_seeds[::-1], item_seeds[::-1])
    return zip(
        doc_pos.tolist(),
        item_pos.tolist(),
        (len(doc) - reverse_pos[::-1] - doc_pos).tolist(),
    )


def _find_match_starts(
    doc: np.ndarray, item: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find where seed ids match but their predecessors differ, sorted by diagonal then position."""
    radix = len(doc) + len(item) + 2
    doc_keys = doc * radix + np.concatenate([[0], doc + 2])[:-1]
    item_keys = item * radix + np.concatenate([[1], item + 2])[:-1]
    order = np.argsort(item_keys)
    starts = np.searchsorted(
        item_keys[order], np.concatenate([doc * radix, doc_keys + 1])
    )
    stops = np.searchsorted(
        item_keys[order], np.concatenate([doc_keys, (doc + 1) * radix])
    )
    range_ids, match_idx = expand_ranges(starts, stops)
    doc_pos = range_ids % max(len(doc), 1)
    item_pos = order[match_idx]
    diagonal_order = np.lexsort((doc_pos, doc_pos - item_pos))
    return doc_pos[diagonal_order], item_pos[diagonal_order]


def _iter_block_leak_columns(
    benchmark: DataFrame, config: TilingConfig, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the leaks found in ``text``."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = _SeedIndex(block_items.filter(F.col("text") != "").toArrow(), config)
        yield apply_text_udf("text", index.leaks, _LEAKS_SCHEMA)["leaks"]


class _SeedIndex:
    """Word hashes for a block of benchmark items, with an index of their n-grams sorted by hash."""

    def __init__(self, items: pa.Table, config: TilingConfig):
        self.rule = config
        self.ids = items["item_id"].to_pylist()
        self.words = hash_words(
            folded(to_non_null_large_strings(items["text"].combine_chunks()))
        )
        seeds = window_hashes_per_text(self.words, config.tile_words)
        order = np.argsort(seeds.values)
        self.hashes = seeds.values[order]
        self.owners = seeds.owners()[order].astype(np.int32)
        # Each seed covers at most ``tile_words`` words, so a leak needs at least this many seeds.
        self.least_seeds = np.minimum(
            config.coverage * self.words.sizes() / config.tile_words,
            config.quote_words - config.tile_words + 1,
        )

    def leaks(self, texts: pa.Array) -> list[list]:
        """Return a single result column listing the leaked items for each text."""
        words = hash_words(folded(texts))
        leaks_by_doc = [[] for _ in range(len(texts))]
        for doc, item in self._candidates(words):
            tiles = greedy_string_tiling(
                words.of(doc), self.words.of(item), self.rule.tile_words
            )
            coverage = sum(tile.words for tile in tiles) / len(self.words.of(item))
            is_quoted = any(tile.words >= self.rule.quote_words for tile in tiles)
            if coverage >= self.rule.coverage or is_quoted:
                leaks_by_doc[doc].append((self.ids[item], coverage, tiles))
        return [leaks_by_doc]

    def _candidates(self, words: RaggedArray) -> Iterator[tuple[int, int]]:
        """Yield (document, item) index pairs that share enough seeds, prefiltered by hash prefix."""
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> shift] = True
        seeds = window_hashes_per_text(words, self.rule.tile_words)
        is_candidate = prefilter[seeds.values >> shift]
        hashes = seeds.values[is_candidate]
        docs = seeds.owners()[is_candidate]
        starts = run_starts(docs)
        for doc, doc_hashes in zip(docs[starts].tolist(), np.split(hashes, starts[1:])):
            bounds = [
                np.searchsorted(self.hashes, np.unique(doc_hashes), side)
                for side in ("left", "right")
            ]
            _, match_idx = expand_ranges(*bounds)
            items, counts = np.unique(self.owners[match_idx], return_counts=True)
            for item in items[counts >= self.least_seeds[items]].tolist():
                yield doc, item
