"""Text quality scoring with an additive model over text statistics and repetition features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from shelfpulse.llm.bounds import bounded_sample, broadcast_if_small
from shelfpulse.llm.texts import (
    RaggedArray,
    hash_string_lists,
    hash_words,
    apply_text_udf,
    run_starts,
    utf8_bytes,
    window_hashes_per_text,
)
from shelfpulse.sources.scratch import workspace

FEATURES = (
    "bytes",
    "words",
    "word_length",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "non_ascii_share",
    "stutter_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "repeated_line_share",
    "top_line_share",
)

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _NON_ASCII = _KINDS = range(7)


def _classify_byte(byte: bytes) -> int:
    checks = {
        _NON_ASCII: not byte.isascii(),
        _SPACE: byte.isspace(),
        _LOWER: byte.islower(),
        _UPPER: byte.isupper(),
        _DIGIT: byte.isdigit(),
        _PUNCTUATION: byte in b".,;:?'\"()-",
    }
    return next(
        (byte_class for byte_class, matches in checks.items() if matches), _SYMBOL
    )


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([code])) for code in range(256)], np.uint8
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to 0/1 ``quality`` labels by ``doc_id``, using at most ``sample_rows`` documents.

    Only the :data:`FEATURES` are collected, not the texts. Other label values and labels without a
    document are ignored, and rows are deduplicated. With no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    features = apply_text_udf(
        "text",
        lambda texts: [list(extract_text_features(texts))],
        "values array<double>",
    )
    with workspace(docs.sparkSession) as stage:
        sampled_labels = stage(bounded_sample(stage(valid_labels), sample_rows))
        train_df = docs.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        train_df = stage(
            train_df.select("doc_id", "quality", features["values"].alias("values"))
        )
        sample = bounded_sample(train_df.distinct(), sample_rows).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["values"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, sample["quality"].to_numpy().astype(float), config
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Predict the probability of label 1 from the full text alone. Nulls are scored as empty."""

    def score_batch(texts: pa.Array) -> list:
        return [model.probability(extract_text_features(texts))]

    return apply_text_udf(text, score_batch, "score double")["score"]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. Ratios with a zero denominator are 0."""
    data, words = utf8_bytes(texts), hash_words(texts)
    lines = hash_string_lists(pc.split_pattern(texts, "\n"))
    bins = data.owners() * len(_KINDS) + _BYTE_CLASSES[data.values]
    class_counts = (
        np.bincount(bins, minlength=len(texts) * len(_KINDS)).reshape(-1, len(_KINDS)).T
    )
    non_space_bytes = data.sizes() - class_counts[_SPACE]

    text_ids = words.owners()
    is_repeat = (words.values[1:] == words.values[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    return np.column_stack(
        [
            data.sizes(),
            words.sizes(),
            _safe_ratio(non_space_bytes, words.sizes()),
            _safe_ratio(words.sizes(), lines.sizes()),
            *_safe_ratio(class_counts[_UPPER:], non_space_bytes),
            _safe_ratio(
                np.bincount(text_ids[1:][is_repeat], minlength=len(texts)),
                words.sizes(),
            ),
            *_repetition_ratios(words),
            *_repetition_ratios(window_hashes_per_text(words, 3)),
            *_repetition_ratios(lines),
        ]
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text fractions of values repeating any earlier value, and the most frequent."""
    text_ids, sizes = hashes.owners(), hashes.sizes()
    starts = run_starts(
        np.sort(text_ids << 40 | (hashes.values >> np.uint64(24)).view(np.int64))
    )
    repeats = np.diff(starts, append=len(text_ids)) - 1
    max_repeats = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_repeats, text_ids[starts], repeats)
    return _safe_ratio(
        np.bincount(text_ids[starts], repeats, len(sizes)), sizes
    ), _safe_ratio(max_repeats, sizes)
