"""End-to-end pipeline tests on a small corpus. The texts and the credential are synthetic."""

import random

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, with_clashing_columns
from tests.support import table

BENCHMARK_SCHEMA = "item_id long, text string"
SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ly"),
    "de": ("sch", "ung", "keit", "ü", "tz"),
}


def generate_sentence(lang, seed, num_words=80):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def run_pipeline(spark, folder, docs, benchmark_rows):
    docs.write.parquet(str(folder / "documents.parquet"))
    table(spark, BENCHMARK_SCHEMA, benchmark_rows).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return corpus_pipeline.run(spark, str(folder))


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = generate_sentence("en", "item", 20)
    rows = [
        (1, generate_sentence("en", 1), "en"),
        (2, generate_sentence("de", 2), "de"),
        (2, generate_sentence("de", 2), "de"),
        (3, generate_sentence("de", 3, 20_000), None),
        (4, f"{generate_sentence('en', 4)} pwd=s3cr3t!x", "en"),
        (None, generate_sentence("en", 5), "en"),
        (6, "404 - 500", "en"),
        (7, None, None),
        (8, f"{generate_sentence('en', 1)} thing", "en"),
        (9, f"{generate_sentence('en', 9)} {benchmark_text}", "en"),
    ]
    docs = with_clashing_columns(
        table(spark, DOCUMENTS_SCHEMA, [(*row, None, None) for row in rows])
    )
    result_df = run_pipeline(spark, tmp_path, docs, [(1, benchmark_text)])
    assert result_df.columns == [*docs.columns, "epoch", "position"]
    first_epoch = result_df.filter("epoch = 0").select("doc_id", "text").collect()
    expected = {
        doc_id: text.replace("s3cr3t!x", "[REDACTED]") for doc_id, text, _ in rows[:6]
    }
    assert dict(first_epoch) == expected and len(first_epoch) == len(expected)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, documents(spark, []), []).isEmpty()
