"""Build a training mix: language ID, deduplication, decontamination, redaction and source mixing.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.llm.decontamination import drop_contaminated
from shelfpulse.llm.language import fit_languages, filter_by_language_score
from shelfpulse.llm.mixing import mix_documents, assign_cyclic_weights
from shelfpulse.llm.near_duplicates import drop_near_duplicates
from shelfpulse.llm.queries import MIX_BUDGET, MIX_WEIGHTS
from shelfpulse.llm.secrets import redact_secrets
from shelfpulse.session import session_builder
from shelfpulse.sources.scratch import staged, workspace
from shelfpulse.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not confidently match any of the corpus's labeled languages."""
    return filter_by_language_score(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates (80% overlap of 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, leaving the rest of each document unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix: one row per document occurrence, with ``epoch`` and ``position``."""
    return mix_documents(docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Intermediate tables are staged in shared storage and deleted once the mix is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_steps, final_step = (step for _, step in STAGES)
    with workspace(spark) as materialize:
        for step in cleaning_steps:
            docs = materialize(step(spark, docs, sf_dir))
        return staged(final_step(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    options = parser.parse_args()
    run(session_builder().getOrCreate(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
