"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a language's sample. Encoding a phrase costs
the bits for an offset into the sample plus one byte for its length, which makes samples of
different sizes comparable. The prediction is the language that encodes the text in the fewest bits.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm.bounds import uniform_hash, is_sample_candidate
from shelfpulse.llm.cross_parsing import SEPARATOR, SuffixAutomaton, LaneBatch
from shelfpulse.llm.texts import (
    SPACE,
    to_non_null_large_strings,
    folded,
    apply_text_udf,
    release_memory,
    utf8_bytes,
)
from shelfpulse.sources.scratch import workspace

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_LENGTH_BITS = 8
# Phrases per byte for a baseline that represents all languages not seen in training.
_UNKNOWN_PHRASE_RATE = 0.75


class LanguageProfile(NamedTuple):
    """The fitted model for one language."""

    name: str
    phrase_bits: float
    automaton: SuffixAutomaton


def fit_languages(
    train_df: DataFrame,
    sample_docs: int = 400,
    sample_bytes: int = 100_000,
    most_languages: int = 256,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` on a bounded sample of its ``text``, one task per language.

    Distinct texts are sampled by hash: ``sample_docs`` per language, with ``sample_bytes`` split
    evenly among them. The model uses under 36 bytes per sampled byte and is sent to every task, so
    more than ``most_languages`` labels raise ``ValueError``. Rows with no label or no letters are
    ignored; if no rows remain, the result is empty.
    """
    valid_df = train_df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    truncated_text = F.left("text", F.lit(sample_bytes)).alias("text")
    texts = valid_df.select("lang", uniform_hash("text").alias("draw"), truncated_text)
    sample_rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))

    def fit_profile(table: pa.Table) -> pa.Table:
        sample = _balanced_sample(
            to_non_null_large_strings(table.sort_by("draw")["text"].combine_chunks()),
            sample_bytes,
        )
        transitions = np.stack(SuffixAutomaton.of(sample)).tobytes()
        release_memory()
        return pa.table(
            {"lang": table["lang"][:1], "size": [len(sample)], "moves": [transitions]}
        )

    with workspace(train_df.sparkSession) as stage:
        text_hashes = stage(texts.select("lang", "draw").distinct())
        counts = stage(text_hashes.groupBy("lang").count())
        if counts.count() > most_languages:
            raise ValueError(f"lang has more than {most_languages} values")
        sampled_keys = (
            text_hashes.join(F.broadcast(counts), "lang")
            .filter(is_sample_candidate(F.col("draw"), F.col("count"), sample_docs))
            .withColumn("place", sample_rank)
            .filter(F.col("place") <= sample_docs)
        )
        profile_rows = (
            texts.join(F.broadcast(sampled_keys), ["lang", "draw"], "left_semi")
            .dropDuplicates(["lang", "draw"])
            .groupBy("lang")
            .applyInArrow(fit_profile, "lang string, size long, moves binary")
            .collect()
        )
    return [
        LanguageProfile(
            name,
            math.log2(size) + _LENGTH_BITS,
            SuffixAutomaton(*np.frombuffer(transitions, np.int32).reshape(3, -1)),
        )
        for name, size, transitions in sorted(profile_rows)
    ]


def predict_language(text: Column | str, profiles: list[LanguageProfile]) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte``, using only the full text.

    ``score`` is the top language's probability, where each extra phrase divides a language's odds
    by e. It is near 0 for text that parses into single bytes in every language, such as text in an
    unseen script. Ties go to the first name. If the text is null or has no letters, or there are
    no profiles, the result is ``und`` with score 0 and a null ``bits_per_byte``.
    """

    def predict_batch(texts: pa.Array) -> list:
        if not profiles:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        batch = LaneBatch(encode_normalized_texts(texts))
        phrase_bits = np.array([profile.phrase_bits for profile in profiles])
        phrase_counts = np.array(
            [batch.phrase_counts(profile.automaton) for profile in profiles]
        )
        bits = phrase_counts * phrase_bits[:, None]
        min_bits = bits.min(axis=0)
        unknown_log_odds = (
            phrase_counts.min(axis=0) - _UNKNOWN_PHRASE_RATE * batch.lengths
        )
        scores = np.exp(
            -np.logaddexp.reduce(
                [*(min_bits - bits) / phrase_bits.max(), unknown_log_odds]
            )
        )
        predictions = np.array([profile.name for profile in profiles], object)[
            bits.argmin(axis=0)
        ]
        has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(has_letters, predictions, UNDETERMINED),
            np.where(has_letters, scores, 0.0),
            pa.array(min_bits / batch.lengths, mask=~has_letters),
        ]

    schema = "lang_pred string, score double, bits_per_byte double"
    return apply_text_udf(text, predict_batch, schema, slice_mb=6)


def filter_by_language_score(
    docs: DataFrame, profiles: list[LanguageProfile], min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    Texts that are null or have no letters are dropped. With no profiles, all other rows are kept.
    """
    if not profiles:
        return docs.filter(F.col("text").rlike(_LETTER))
    scored_df = docs.select(
        F.struct("*").alias("row"), predict_language("text", profiles).alias("found")
    )
    is_confident = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    return scored_df.filter(is_confident).select("row.*")


def encode_normalized_texts(texts: pa.Array) -> np.ndarray:
    """Encode texts into one byte array, each as a separator and space-delimited lowercase words."""
    prefix, suffix, empty = (
        pa.scalar(text, pa.large_string()) for text in ("  ", " ", "")
    )
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(prefix, folded(texts), suffix, empty)
    )
    is_delimiter = data <= ord("9")
    data = np.where(is_delimiter, np.uint8(SPACE), data)
    data[offsets[:-1]], is_delimiter[offsets[:-1]] = SEPARATOR, False
    return data[~(is_delimiter & np.roll(is_delimiter, 1))]


def _balanced_sample(texts: pa.Array, max_bytes: int) -> bytes:
    """Sample up to ``max_bytes`` evenly across texts, redistributing short texts' unused quota."""
    encoded_texts = sorted(
        encode_normalized_texts(texts).tobytes().split(bytes([SEPARATOR]))[1:], key=len
    )
    sample = bytearray()
    for i, encoded in enumerate(encoded_texts):
        sample += encoded[: (max_bytes - len(sample)) // (len(encoded_texts) - i)]
    return bytes(sample)
