"""Tests for Arrow text tokenization, window hashing and batching, and for sample and broadcast limits."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import texts
from shelfpulse.llm.bounds import bounded_sample, broadcast_if_small
from tests.llm.corpora import documents

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\xa0é😀", max_size=20), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_match(input_texts):
    batch = pa.array(["cut off", *input_texts], pa.string()).slice(1)
    hashed = texts.hash_words(texts.to_non_null_large_strings(batch))
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in input_texts]
    assert hashed.sizes().tolist() == [len(tokens) for tokens in words]
    pairs = set(zip(sum(words, []), hashed.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.values.tolist()))
    assert texts.window_hashes_per_text(hashed, 3).sizes().tolist() == [
        max(len(tokens) - 2, 0) for tokens in words
    ]


def test_normalization_keeps_unicode_letters_and_numbers():
    normalized = texts.folded(
        texts.to_non_null_large_strings(pa.array(["“Größe”—42,Ωmega!", None]))
    )
    assert [text.split() for text in normalized.to_pylist()] == [
        ["größe", "42", "ωmega"],
        [],
    ]


def test_ranges_are_expanded_in_order():
    range_indices, values = texts.expand_ranges(
        np.array([1, 0, 4, 1]), np.array([3, 1, 4, 3])
    )
    assert list(zip(range_indices, values)) == [(0, 1), (0, 2), (1, 0), (3, 1), (3, 2)]


def test_text_udf_processes_all_rows_in_slices(spark):
    def compute_sizes(batch_slice):
        return [
            [len(text) for text in batch_slice.to_pylist()],
            [len(batch_slice)] * len(batch_slice),
        ]

    docs = documents(spark, ["x" * 600_000] * 5 + [None]).coalesce(1)
    result_col = texts.apply_text_udf(
        "text", compute_sizes, "length long, together long", slice_mb=1
    )
    rows = [row[0] for row in docs.select(result_col).collect()]
    assert [row.length for row in rows] == [600_000] * 5 + [0]
    assert max(row.together for row in rows) <= 3


def test_default_batch_byte_limit_applies_unless_session_overrides_it(spark):
    docs = documents(spark, ["x" * (1 << 20)] * 12).coalesce(1)

    def get_max_batch_rows():
        result_col = texts.apply_text_udf(
            "text", lambda batch: [[len(batch)] * len(batch)], "n long", 64
        )
        return max(row[0].n for row in docs.select(result_col).collect())

    spark.conf.set(texts.BATCH_BYTES_CONF_KEY, "32m")
    try:
        assert get_max_batch_rows() == 12
    finally:
        spark.conf.unset(texts.BATCH_BYTES_CONF_KEY)
    assert get_max_batch_rows() <= 5


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, 50).collect()
    assert (
        len(sample) == 50 and sample == bounded_sample(df.repartition(3), 50).collect()
    )
    assert bounded_sample(df, 9000).count() == 5000


def test_broadcast_hint_applies_only_within_row_limit(spark):
    keys = spark.range(10)
    assert broadcast_if_small(keys, most_rows=9) is keys
    assert broadcast_if_small(keys, most_rows=10) is not keys
