"""Predefined queries over the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm.bottom_k import SimilarityConfig
from shelfpulse.llm.decontamination import find_benchmark_leaks
from shelfpulse.llm.language import fit_languages, predict_language
from shelfpulse.llm.licenses import detect_document_licenses, build_template_table
from shelfpulse.llm.main_text import fit_weights, main_text
from shelfpulse.llm.mixing import MixBudget, plan_mix, assign_cyclic_weights
from shelfpulse.llm.near_duplicates import cluster_near_duplicates
from shelfpulse.llm.quality import fit_quality_model, quality_score
from shelfpulse.llm.secrets import LITERAL_KIND, PATTERNS, find_secrets_column
from shelfpulse.sources.tables import read_table

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = MixBudget(share=1.5, epochs=2)
QUALITY_THRESHOLD = 0.3


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    prediction = predict_language("text", fit_languages(docs.filter(~held_out)))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select("doc_id", "held_out", "found.*")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a comma-separated list of the licenses detected in each document."""
    detected = detect_document_licenses(
        read_table(spark, data_dir, "documents"), build_template_table(spark)
    )
    return detected.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "containment",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = quality_score("text", model).alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    weights = fit_weights(pages.withColumn("main_text", F.lit(None).cast("string")))
    texts = pages.select("page_id", "url", main_text("html", weights).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex spans, and all spans.

    A regex span is the full match, including an assignment's name. Spans sort by start, then kind.
    """

    def to_span(secret: Column) -> Column:
        rank = F.array_position(F.lit([*PATTERNS, LITERAL_KIND]), secret.kind).alias(
            "rank"
        )
        start = secret.match_start.alias("start")
        end = secret.end.alias("end")
        return F.struct(start, rank, end, secret.kind.alias("kind"))

    def format_spans(secrets: Column) -> Column:
        ordered = F.sort_array(F.transform(secrets, to_span))
        spans = F.transform(
            ordered, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents")
    regex_matches = F.filter("secrets", lambda secret: secret.kind != LITERAL_KIND)
    return docs.select("doc_id", find_secrets_column("text").alias("secrets")).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(format_spans(regex_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(LITERAL_KIND),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in a mix of 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET)
    first_position = F.array_min("turns.position").alias("first_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and leaked benchmark item. Clean documents are omitted."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_leaks(docs, benchmark).select(
        "doc_id",
        "item_id",
        "coverage",
        F.size("tiles").cast("long").alias("n_tiles"),
        F.array_max("tiles.words").alias("longest_tile"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold, deterministically across engines and runs."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
