"""Size-limited broadcasting and sampling, the two ways in which rows reach the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Assumes one or two numeric columns per row, giving a hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 2_000_000
_HASH_RANGE = 1 << 52


def broadcast_if_small(df: DataFrame, most_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame of up to ``most_rows`` rows; larger ones shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df


def bounded_sample(df: DataFrame, most_rows: int) -> DataFrame:
    """Sample up to ``most_rows`` training rows, selected and ordered by a hash of their values."""
    sample_key = uniform_hash(*df.columns)
    return (
        df.filter(is_sample_candidate(sample_key, df.count(), most_rows))
        .orderBy(sample_key)
        .limit(most_rows)
    )


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE


def is_sample_candidate(
    sample_key: Column, row_count: Column | int, most_rows: int
) -> Column:
    """Check whether ``sample_key`` may be among the ``most_rows`` lowest of ``row_count`` keys.

    Only slightly more than ``most_rows`` pass, so the cost of sorting does not grow with the table.
    """
    return sample_key * row_count < 1.1 * most_rows + 100
