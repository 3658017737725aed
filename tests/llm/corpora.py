"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators also use for temporary columns.
CLASHING_COLUMNS = (
    "row",
    "found",
    "count",
    "size",
    "kept",
    "masked",
    "turns",
    "draw",
    "score",
    "key",
)


def prose(seed, num_words=60):
    """Generate random text that shares no word sequences with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(docs):
    return docs.withColumns(
        {name: docs["doc_id"].cast("string") for name in CLASHING_COLUMNS}
    )


def load_sample_rows(data_root, table_name, scale="sf0.01"):
    """Load a sample table as a list of dictionaries."""
    return pq.read_table(data_root / scale / f"{table_name}.parquet").to_pylist()
