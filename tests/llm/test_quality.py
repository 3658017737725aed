"""Tests for text features against hand-computed values, and the additive model on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.additive_model import BoostingConfig, fit_additive_model
from shelfpulse.llm.quality import (
    FEATURES,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from shelfpulse.llm.texts import to_non_null_large_strings
from tests.llm.corpora import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import table

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_features_match_hand_computed_values():
    features = extract_text_features(
        to_non_null_large_strings(pa.array([None, "a a a a\nB7, #\nB7, #", ""]))
    )
    assert not features[0].any() and not features[2].any()
    assert dict(zip(FEATURES, features[1], strict=True)) == pytest.approx(
        {
            "bytes": 19,
            "words": 8,
            "word_length": 12 / 8,
            "words_per_line": 8 / 3,
            "upper_case_share": 2 / 12,
            "digit_share": 2 / 12,
            "punctuation_share": 2 / 12,
            "symbol_share": 2 / 12,
            "non_ascii_share": 0,
            "stutter_share": 3 / 8,
            "repeated_word_share": 5 / 8,
            "top_word_share": 3 / 8,
            "repeated_trigram_share": 1 / 6,
            "top_trigram_share": 1 / 6,
            "repeated_line_share": 1 / 3,
            "top_line_share": 1 / 3,
        }
    )


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=pairs)
        )
        return model, np.mean(
            (model.probability(features[3000:]) > 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.9
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_ignores_invalid_labels_and_scores_every_text(spark):
    good_texts = [prose(i, 20 + i) for i in range(60)]
    spam_texts = [f"buy{i} " * (20 + i) for i in range(60)]
    docs = with_clashing_columns(documents(spark, [*good_texts, *spam_texts, None]))
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(121)]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [*label_rows, *label_rows[:9], (1, None), (None, 0), (2, 7), (999, 0)],
    )
    model = fit_quality_model(docs, labels, sample_rows=100)

    trailing_spam = f"{prose(1, 500)} {'buy ' * 100_000}"
    unseen_docs = documents(spark, [prose("new"), "now " * 50, trailing_spam, None, ""])
    scores = [
        row[0] for row in unseen_docs.select(quality_score("text", model)).collect()
    ]
    assert (
        scores[0] > 0.8 and max(scores[1:3]) < 0.2 and 0 <= scores[3] == scores[4] <= 1
    )


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert (
        documents(spark, ["text"]).select(quality_score("text", model)).first()[0]
        == 0.5
    )


def test_held_out_recall_per_class_on_sample_data(spark, data_root):
    true_labels = {
        row["doc_id"]: row["quality"] for row in load_sample_rows(data_root, "labels")
    }
    rows = queries.quality_scores(spark, str(data_root / "sf0.01")).collect()
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out
            if true_labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= (0.6, 0.95)[label] * len(is_correct) > 0
