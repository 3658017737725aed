"""Word shingles as native column expressions, for operators that run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import evaluate_once

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens of letters, marks and numbers. A null yields no tokens."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), _NON_WORD_PATTERN), ""
    )


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each window of ``width`` consecutive words, in order.

    Fewer than ``width`` words yield one shingle, and an empty array yields none.
    """

    def hash_windows(tokens: Column) -> Column:
        n_shingles = F.greatest(F.size(tokens) - width + 1, F.lit(1))
        return F.transform(
            F.slice(tokens, 1, n_shingles),
            lambda word, i: F.xxhash64(
                word, *[F.get(tokens, i + j) for j in range(1, width)]
            ),
        )

    return evaluate_once(words, hash_windows)
