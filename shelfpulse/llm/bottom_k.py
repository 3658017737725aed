"""Shingle sets, bottom-k sketches and near-duplicate clustering for a bounded block of documents."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.texts import hash_words, run_starts, window_hashes

# Posting lists up to this length are expanded into pairs; longer ones use matrix multiplication.
_SHORT_POSTING_LIST_SIZE = 8
_POSTING_LISTS_PER_MATMUL = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent``. A sketch holds a set's ``sketch_size`` smallest
    hashes. ``miss`` is the sketch filter's allowed false negative rate for a pair at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss: float = 1e-9

    def least_matches(self) -> np.ndarray:
        """Return the minimum overlap for a candidate pair, indexed by its union's sample size."""
        threshold, min_matches = self.percent / 100, []
        for size in range(2 * self.sketch_size + 1):
            binomial_pmf = [
                math.comb(size, hits)
                * threshold**hits
                * (1 - threshold) ** (size - hits)
                for hits in range(size + 1)
            ]
            min_matches.append(
                max(1, np.searchsorted(np.cumsum(binomial_pmf), self.miss))
            )
        return np.array(min_matches)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes, sorted ascending so that a sketch is a prefix.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words produces a single shingle, and a text with no words produces none.
    """
    words = hash_words(pc.ascii_lower(texts))
    shingles = window_hashes(words.values, width).view(np.int64)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            text_hash = window_hashes(words.values[start:stop], max(stop - start, 1))
            sets.append(text_hash.view(np.int64))
        else:
            sorted_hashes = np.sort(shingles[start : stop - width + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return sets


def cluster_similar_sets(
    sets: Sequence[np.ndarray], config: SimilarityConfig, min_matches: np.ndarray
) -> np.ndarray:
    """Label each non-empty set with the lowest index in its connected component of similar sets.

    Candidate pairs are generated from the sketches, then verified against the full sets.
    """
    labels = np.arange(len(sets))
    is_candidate = _find_candidate_pairs(sets, config.sketch_size, min_matches)
    candidate_ids = np.flatnonzero(is_candidate.any(axis=1))
    if len(candidate_ids):
        candidate_sets = [sets[i] for i in candidate_ids]
        sizes = np.array([len(values) for values in candidate_sets])
        overlaps = _intersection_sizes(candidate_sets)
        is_similar = 100 * overlaps >= config.percent * (
            sizes[:, None] + sizes - overlaps
        )
        adjacency = is_similar & is_candidate[np.ix_(candidate_ids, candidate_ids)]
        labels[candidate_ids] = candidate_ids[_label_components(adjacency)]
    return labels


def _find_candidate_pairs(
    sets: Sequence[np.ndarray], k: int, min_matches: np.ndarray
) -> np.ndarray:
    """Return a mask of candidate pairs, estimating similarity from each pair's union sketch.

    Both sets are fully known up to the lower of their sketches' maximum hashes. The values in that
    range are a uniform sample of the union, and the overlap is the part found in both sets.
    """
    sketches = [values[:k] for values in sets]
    max_hash = np.iinfo(np.int64).max
    cutoffs = np.array(
        [values[k - 1] if len(values) > k else max_hash for values in sets]
    )
    sample_sizes = np.array(
        [np.searchsorted(sketch, cutoffs, side="right") for sketch in sketches]
    )
    overlaps = _intersection_sizes(sketches)
    return overlaps >= min_matches[sample_sizes + sample_sizes.T - overlaps]


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes using an inverted index. The diagonal is zero."""
    num_sets, values = len(sets), np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(num_sets), [len(hashes) for hashes in sets])[order]
    starts = run_starts(values[order])
    lengths = np.diff(starts, append=len(values))

    overlaps = np.zeros((num_sets, num_sets), np.int64)
    for length in range(2, min(num_sets, _SHORT_POSTING_LIST_SIZE) + 1):
        posting_lists = set_ids[starts[lengths == length, None] + np.arange(length)]
        pairs = posting_lists[:, :, None] * num_sets + posting_lists[:, None, :]
        overlaps += np.bincount(pairs.ravel(), minlength=num_sets * num_sets).reshape(
            num_sets, num_sets
        )

    is_long = lengths > _SHORT_POSTING_LIST_SIZE
    set_ids = set_ids[np.repeat(is_long, lengths)]
    posting_lists = np.repeat(np.arange(is_long.sum()), lengths[is_long])
    for start, stop in pairwise(
        [*run_starts(posting_lists // _POSTING_LISTS_PER_MATMUL), len(posting_lists)]
    ):
        columns = posting_lists[start:stop] - posting_lists[start]
        incidence = np.zeros((num_sets, columns[-1] + 1), np.float32)
        incidence[set_ids[start:stop], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, 0)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
