"""Tests for cross parsing against brute force, and language identification on held-out data."""

import random
import time

import pyarrow as pa
import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.cross_parsing import SuffixAutomaton, LaneBatch
from shelfpulse.llm.language import (
    fit_languages,
    filter_by_language_score,
    predict_language,
    encode_normalized_texts,
)
from shelfpulse.llm.texts import to_non_null_large_strings
from tests.llm.corpora import documents, load_sample_rows, with_clashing_columns
from tests.support import table

LABELLED_TEXTS = [
    (
        "en",
        "The weather was fine, and the children walked through the woods with their mother.",
    ),
    (
        "en",
        "The weather was fine, and the children walked through the woods with their mother.",
    ),
    (
        "de",
        "Das Wetter war schön, und die Kinder gingen mit ihrer Mutter durch den Wald.",
    ),
    ("fr", "12345"),
    ("fr", None),
    (None, "Ceci ne porte aucune étiquette."),
]


@pytest.fixture(scope="module")
def learned(spark):
    return fit_languages(table(spark, "lang string, text string", LABELLED_TEXTS))


def count_phrases_brute_force(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("seed", range(4))
def test_lane_phrase_counts_match_sequential_parse(seed):
    rng = random.Random(seed)
    sample = "".join(rng.choices("abé ", k=1500)) + "ab " * 70
    texts = [
        "".join(rng.choices("abcé ,1", k=length)) for length in (0, 1, 30, 511, 5000)
    ]
    texts += ["ab " * 2000, " ".join(sample.split()), None]
    encoded = encode_normalized_texts(to_non_null_large_strings(pa.array(texts)))
    expected = [
        count_phrases_brute_force(text, sample.encode())
        for text in encoded.tobytes().split(b"\0")[1:]
    ]
    assert (
        LaneBatch(encoded).phrase_counts(SuffixAutomaton.of(sample.encode())).tolist()
        == expected
    )


def test_long_periodic_text_parses_in_linear_time():
    batch = LaneBatch(
        encode_normalized_texts(
            to_non_null_large_strings(pa.array(["a" * 7 * 300_000]))
        )
    )
    start_time = time.process_time()
    assert batch.phrase_counts(SuffixAutomaton.of(b"a" * 7)).tolist() == [
        1 + 300_000 + 1
    ]
    assert time.process_time() - start_time < 10


def test_fit_uses_only_labelled_texts_with_letters(learned):
    assert [language.name for language in learned] == ["de", "en"]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, learned):
    mostly_german = "the children walked " * 500 + "die Kinder gingen " * 20_000
    texts = [
        "THE MOTHER WALKED!",
        "durch den Wald",
        mostly_german,
        None,
        "",
        "12 + 3 = 15",
    ]
    docs = documents(spark, texts)
    predictions = [
        row[0] for row in docs.select(predict_language("text", learned)).collect()
    ]
    assert [pred.lang_pred for pred in predictions] == [
        "en",
        "de",
        "de",
        "und",
        "und",
        "und",
    ]
    assert all(pred.score > 0.9 for pred in predictions[:3]) and all(
        pred.score == 0 for pred in predictions[3:]
    )


def test_tie_resolves_to_first_language(spark, learned):
    identical_models = [learned[0]._replace(name=name) for name in ("a", "b")]
    prediction = (
        documents(spark, [LABELLED_TEXTS[2][1]])
        .select(predict_language("text", identical_models))
        .first()[0]
    )
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_filter_drops_low_score_documents_and_preserves_others(spark, learned):
    texts = [
        "the woods",
        None,
        "?!",
        "the woods",
        "Погода была хорошая, и дети гуляли в лесу.",
    ]
    docs = with_clashing_columns(documents(spark, texts))
    rows = docs.collect()
    assert filter_by_language_score(docs, learned).collect() == [rows[0], rows[3]]


def test_unlabelled_input_fits_no_models_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["words", "123"], lang=None)
    assert fit_languages(docs) == [] == fit_languages(documents(spark, []))
    assert docs.select(predict_language("text", [])).first()[0].lang_pred == "und"
    assert [row.text for row in filter_by_language_score(docs, []).collect()] == [
        "words"
    ]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_languages(
            table(spark, "lang string, text string", LABELLED_TEXTS), most_languages=1
        )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    true_labels = {
        row["doc_id"]: row["lang"] for row in load_sample_rows(data_root, "documents")
    }
    rows = queries.languages(spark, str(data_root / "sf0.01")).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and len(is_correct) > 200
    assert sum(is_correct) >= 0.98 * len(is_correct)
