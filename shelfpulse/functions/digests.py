"""Row hashes and aggregate checksums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_HALVES = ("high", "low")


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit row hash. Null flags are included because ``xxhash64`` skips nulls."""
    null_flags = [F.isnull(column) for column in columns]
    return F.struct(
        *[
            F.xxhash64(F.lit(half), *null_flags, *columns).alias(half)
            for half in HASH_HALVES
        ]
    )


def group_checksum(*columns: Column | str) -> Column:
    """Return an order-independent aggregate checksum of the rows in a group."""
    hash_sum = F.sum(digest(*columns)["low"].cast("decimal(20,0)"))
    return F.concat_ws(":", F.count("*"), hash_sum)
