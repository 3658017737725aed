"""Audit web archive replicas with Merkle trees.

One tree is built per archive replica. A leaf (level 0) hashes the ordered records that start in
one offset range, and each internal node hashes its children. Ranges are fixed, so the trees stay
aligned across replicas even when corruption changes the record count. The audit compares the
roots, then descends only into mismatched nodes until it reaches the records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import integer_divide
from shelfpulse.sources.scratch import Stage, staged, workspace

_REPLICA_KEY = ["archive", "replica"]


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree layout: leaves of ``range_bytes`` below ``height`` levels with the given ``fanout``.

    The defaults cover 4 GB. For larger archives, the root simply has more children.
    """

    range_bytes: int = 128 << 10
    fanout: int = 32
    height: int = 3

    def range_of(self, offset: Column) -> Column:
        return integer_divide(offset, F.lit(self.range_bytes))

    def parent_of(self, node: Column, level: int) -> Column:
        """Return the parent index of a node at ``level``."""
        parent_is_root = level + 1 == self.height
        return (
            F.lit(0).cast("long")
            if parent_is_root
            else integer_divide(node, F.lit(self.fanout))
        )


def build_merkle_trees(
    records: DataFrame,
    config: MerkleTreeConfig = MerkleTreeConfig(),
    stage: Stage = staged,
) -> DataFrame:
    """Build trees from a record index: ``archive``, ``replica``, ``level``, ``node``, ``digest``.

    Offsets and lengths are hashed along with the digests, so moved records are also detected.
    Duplicate rows are ignored.
    """
    nodes = _select_record_columns(records).select(
        *_REPLICA_KEY,
        config.range_of(F.col("offset")).alias("parent"),
        F.struct("offset", "length", "digest").alias("child"),
    )
    levels = []
    for level in range(config.height + 1):
        children = F.to_json(F.sort_array(F.array_distinct(F.collect_list("child"))))
        digest = F.unhex(F.sha2(children, 256)).alias("digest")
        level_df = stage(
            nodes.groupBy(*_REPLICA_KEY, F.col("parent").alias("node")).agg(digest)
        )
        levels.append(
            level_df.select(
                *_REPLICA_KEY, F.lit(level).alias("level"), "node", "digest"
            )
        )
        parent = config.parent_of(F.col("node"), level).alias("parent")
        nodes = level_df.select(
            *_REPLICA_KEY, parent, F.struct("node", "digest").alias("child")
        )
    return reduce(DataFrame.unionByName, levels)


def audit_replicas(
    records: DataFrame,
    replicas: Sequence[str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Compare the given replicas in a record index and report differences from the majority.

    An archive whose roots match gets one ``intact`` row with the root hash as its ``digest``. Other
    archives get one row per ``replica`` and ``offset`` that differs from the majority, with status
    ``corrupt``, ``missing`` or ``extra``. If there is no majority, all replicas are ``disputed``.
    Record metadata comes from the majority, while ``digest`` comes from the replica itself.

    If a replica lacks an archive, all of its records are missing. Null archive and replica names
    are treated as empty strings, duplicate rows are ignored, and an empty index returns no rows.
    """
    replicas = sorted(set(replicas))
    with workspace(records.sparkSession) as stage:
        records = stage(
            _select_record_columns(records).filter(F.col("replica").isin(replicas))
        )
        trees = build_merkle_trees(records, config, stage)
        roots = trees.filter(F.col("level") == config.height)
        mismatches = mismatched_roots = stage(_find_mismatched_nodes(roots, replicas))
        for level in reversed(range(config.height)):
            nodes = trees.filter(F.col("level") == level)
            nodes = _filter_by_parent(
                nodes, config.parent_of(F.col("node"), level), mismatches
            )
            mismatches = _find_mismatched_nodes(nodes, replicas)
        findings = _compare_replica_records(
            _filter_by_parent(records, config.range_of(F.col("offset")), mismatches),
            replicas,
        )

        intact = roots.filter(F.col("replica") == replicas[0]).join(
            mismatched_roots, "archive", "left_anti"
        )
        intact = intact.select("archive", F.lit("intact").alias("status"), "digest")
        report = findings.unionByName(intact, allowMissingColumns=True)
        return staged(report.withColumn("digest", F.lower(F.hex("digest"))))


def _select_record_columns(records: DataFrame) -> DataFrame:
    key_cols = [F.coalesce(name, F.lit("")).alias(name) for name in _REPLICA_KEY]
    return records.select(
        *key_cols, "offset", "length", "digest", "record_id", "target_uri"
    )


def _filter_by_parent(
    df: DataFrame, parent: Column, parent_nodes: DataFrame
) -> DataFrame:
    parent_keys = parent_nodes.select("archive", F.col("node").alias("parent"))
    return df.withColumn("parent", parent).join(
        parent_keys, ["archive", "parent"], "left_semi"
    )


def _find_mismatched_nodes(nodes: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return nodes that are missing from a replica or whose digests differ across replicas."""
    in_all_replicas = F.size(F.collect_set("replica")) == len(replicas)
    is_consistent = (in_all_replicas & (F.min("digest") == F.max("digest"))).alias(
        "agreed"
    )
    return (
        nodes.groupBy("archive", "node")
        .agg(is_consistent)
        .filter(~F.col("agreed"))
        .drop("agreed")
    )


def _compare_replica_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare replicas by majority vote at each offset where any of them starts a record."""
    record_struct = F.struct("replica", "length", "digest", "record_id", "target_uri")
    copies = F.col("copies")
    replica_record = F.col("own")
    majority_record = F.col("agreed")

    def has_majority(record: Column) -> Column:
        matching_copies = F.filter(
            copies, lambda other: other["digest"] == record["digest"]
        )
        return 2 * F.size(matching_copies) > len(replicas)

    status = (
        F.when(
            2 * F.size(copies) < len(replicas),
            F.when(replica_record.isNotNull(), "extra"),
        )
        .when(majority_record.isNull(), "disputed")
        .when(replica_record.isNull(), "missing")
        .when(replica_record["digest"] != majority_record["digest"], "corrupt")
    )
    reference_record = F.coalesce(majority_record, replica_record, copies[0])
    return (
        records.groupBy("archive", "offset")
        .agg(
            F.sort_array(F.array_distinct(F.collect_list(record_struct))).alias(
                "copies"
            )
        )
        .withColumn("agreed", F.get(F.filter(copies, has_majority), 0))
        .withColumn("replica", F.explode(F.lit(list(replicas))))
        .withColumn(
            "own",
            F.get(
                F.filter(copies, lambda record: record.replica == F.col("replica")), 0
            ),
        )
        .select(
            *_REPLICA_KEY,
            status.alias("status"),
            "offset",
            *[
                reference_record[name].alias(name)
                for name in ("length", "record_id", "target_uri")
            ],
            replica_record["digest"].alias("digest"),
        )
        .filter(F.col("status").isNotNull())
    )
