"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa

from shelfpulse.llm import near_duplicates, queries
from shelfpulse.llm.bottom_k import (
    SimilarityConfig,
    cluster_similar_sets,
    build_shingle_sets,
)
from shelfpulse.llm.components import connected_components
from shelfpulse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from shelfpulse.llm.texts import to_non_null_large_strings
from shelfpulse.operators.skew import HotKeys
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def cluster_brute_force(texts, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= 80 * max(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                merged = clusters[left_id] | clusters[right_id]
                clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate chains of edited texts, above and below the similarity threshold and sketch size."""
    rng, texts = random.Random(seed), []
    for num_words, max_edits, num_variants in ((30, 1, 10), (70, 2, 25), (400, 11, 70)):
        variants = [prose(seed + num_words, num_words)]
        while len(variants) < num_variants:
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, max_edits), rng)
            )
        texts += variants
    rng.shuffle(texts)
    return texts


def test_single_block_clustering_matches_brute_force():
    config = SimilarityConfig()
    for seed in range(5):
        texts = generate_near_duplicates(seed)
        shingle_sets = build_shingle_sets(
            to_non_null_large_strings(pa.array(texts)), config.shingle_words
        )
        expected = cluster_brute_force(dict(enumerate(texts)), config.shingle_words)
        cluster_ids = cluster_similar_sets(shingle_sets, config, config.least_matches())
        assert cluster_ids.tolist() == [component for _, _, component, _ in expected]


def test_shingles_are_independent_of_batch_offset():
    texts = [prose(i) for i in range(20)]
    standalone = pa.array(texts[11:])
    sliced = pa.array(texts).slice(11)
    np.testing.assert_equal(
        build_shingle_sets(to_non_null_large_strings(sliced), 5),
        build_shingle_sets(to_non_null_large_strings(standalone), 5),
    )


def test_similarity_threshold_is_inclusive():
    config = SimilarityConfig()
    shingle_sets = [
        np.arange(100),
        np.arange(80),
        np.arange(1000, 1100),
        np.arange(1000, 1079),
    ]
    assert cluster_similar_sets(
        shingle_sets, config, config.least_matches()
    ).tolist() == [0, 0, 2, 3]


def test_splitting_large_groups_into_blocks_preserves_clusters(spark):
    chain_words = prose("chain", 400).split()
    texts = [
        *generate_near_duplicates(9),
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)],
        *[f"{prose('footer', 40)} {prose(i, 12)}" for i in range(30)],
        *[prose("copied")] * 40,
        prose("long", 60_000),
        prose("long", 55_000),
        *(None, "", " \n", "One", "oNE\t", "one two", "two one", "É", "é"),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    clusters = cluster_near_duplicates(docs, block_docs=8)
    assert collect_sorted_rows(clusters) == cluster_brute_force(
        dict(enumerate(texts)), 5
    )


def test_hot_keys_are_salted(spark, without_broadcasts, monkeypatch):
    salted_keys = set()
    original_attach = HotKeys.attach

    def spy_attach(hot_keys, *args):
        salted_keys.update((hot_keys.column, key) for key in hot_keys.tasks)
        return original_attach(hot_keys, *args)

    monkeypatch.setattr(HotKeys, "attach", spy_attach)
    similar_texts = [f"{prose('near', 200)} {i}" for i in range(100)]
    texts = [*similar_texts, *[prose("copied")] * 100, *[None, ""] * 50]
    clusters = cluster_near_duplicates(documents(spark, texts), block_docs=16)
    assert collect_sorted_rows(clusters) == cluster_brute_force(
        dict(enumerate(texts)), 5
    )
    assert {column for column, _ in salted_keys} >= {"digest", "anchor", "node"}
    assert ("digest", "") in salted_keys


def generate_templated_texts(suffix_lengths):
    """Generate texts with 96 shared shingles and unique suffixes of the given word counts."""
    return [
        f"{prose('form', 100)} {prose(i, num_words)}"
        for i, num_words in enumerate(suffix_lengths)
    ]


def test_finds_pairs_at_threshold_among_templated_texts(spark):
    for suffix_lengths in ([0, 24, 25], [12, 12, 13], [1] * 50 + [23, 24]):
        texts = generate_templated_texts([*suffix_lengths, *range(14, 54)])
        texts.append(f"{texts[-1]} with a postscript")
        clusters = cluster_near_duplicates(documents(spark, texts), block_docs=4)
        assert collect_sorted_rows(clusters) == cluster_brute_force(
            dict(enumerate(texts)), 5
        )


def test_templated_texts_below_threshold_skip_cross_block_comparisons(
    spark, monkeypatch
):
    row_counts = []
    original_compare = near_duplicates._compare

    def spy_compare(tiles, config):
        row_counts.append(tiles.count())
        return original_compare(tiles, config)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    texts = generate_templated_texts([13 + i % 40 for i in range(400)])
    clusters = cluster_near_duplicates(documents(spark, texts), block_docs=8)
    assert clusters.filter("kept").count() == len(texts)
    _, cross_block_count = row_counts
    assert cross_block_count == 0


def test_unique_shingles_are_counted_per_text_for_duplicate_ids(spark):
    rows = list(zip((1, 1, 2, 3), generate_templated_texts([12, 12, 24, 25])))
    docs = table(spark, "doc_id long, text string", rows)
    assert collect_sorted_rows(
        near_duplicates._find_candidate_docs(docs, SimilarityConfig())
    ) == [(1, True), (2, False)]


def test_shared_boilerplate_produces_no_candidates(spark):
    docs = documents(
        spark, [f"{prose('footer', 20)} {prose(n, 90)}" for n in range(200)]
    )
    sketches = near_duplicates._compute_sketches(docs, SimilarityConfig())
    assert near_duplicates._build_postings(sketches, SimilarityConfig()).isEmpty()


def test_near_duplicates_query_matches_brute_force_on_sample_data(spark, data_root):
    texts = {
        row["doc_id"]: row["text"] for row in load_sample_rows(data_root, "documents")
    }
    result = queries.near_duplicates(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(result) == cluster_brute_force(texts, 4)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (2, prose(1)),
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(1)),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(
        table(spark, DOCUMENTS_SCHEMA, [(*row, None, None, 0) for row in rows])
    )
    docs = docs.select(*reversed(docs.columns))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated.select("doc_id")) == [
        (1,),
        (3,),
        (4,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_long_shuffled_path_is_one_connected_component(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = table(
        spark, "a long, b long", [*zip(path, path[1:]), (50, 51), (51, 50), (60, 60)]
    )
    assert collect_sorted_rows(connected_components(edges)) == [
        *[(n, 0) for n in range(1, 40)],
        (51, 50),
    ]
