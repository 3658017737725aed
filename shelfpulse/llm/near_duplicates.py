"""Near-duplicate clustering with bottom-k MinHash sketches.

1. Sketch every text in one pass and deduplicate documents with identical shingle sets.
2. Build an inverted index of sketch values. Near duplicates share many values, so a document can
   be dropped from its longest posting lists and still find them all (prefix filtering). This keeps
   boilerplate from generating candidates.
3. Use the most typical document of each posting list as its anchor, and merge lists with the same
   anchor into one bucket. Only the texts in buckets are read again.
4. Process each bucket in blocks of bounded size: count overlaps, filter by the union sketch,
   verify on the full sets, and emit one edge per document instead of all pairs.
5. Compare across a bucket's blocks only for documents not linked to the anchor in their own block.
   If there are many, as with pages from one template, prune pairs by their unique shingles first.

A duplicate group, posting list or bucket may hold most documents, so the joins on them are salted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.bottom_k import (
    SimilarityConfig,
    cluster_similar_sets,
    build_shingle_sets,
)
from shelfpulse.llm.bounds import broadcast_if_small
from shelfpulse.llm.components import connected_components
from shelfpulse.llm.texts import to_non_null_large_strings, apply_text_udf
from shelfpulse.operators.ordering import ascending, first_per_group
from shelfpulse.operators.skew import HotKeys, repartition_by_keys
from shelfpulse.sources.scratch import Stage, staged, workspace

BLOCK_DOCS = 256
# A document takes one block slot per this many shingles, which bounds a task's memory.
_SHINGLES_PER_PLACE = 2000
# Sentinel digest for rows excluded from matching. Unlike a null, it can be salted.
_UNLINKABLE = ""


def cluster_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component of near duplicates, and ``kept``
    is true if it equals the row's id. ``block_docs`` sets the task size and does not affect results.

    Null texts and texts without words have no shingles and never match. Rows with the same id are
    treated as one document in one cluster. A row with a null id is kept, with a null component.
    """
    with workspace(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(docs, rule))
        linkable = sketches.filter(F.col("digest") != _UNLINKABLE)
        unique_sketches = stage(
            first_per_group(linkable, ["digest"], ascending("doc_id"))
        )
        members = stage(
            _assign_bucket_members(stage(_build_postings(unique_sketches, rule)))
        )
        edges = _find_verified_edges(docs, members, rule, block_docs, stage)
        roots = connected_components(edges, stage)

        clusters = unique_sketches.select("digest", F.col("doc_id").alias("node")).join(
            roots, "node", "left"
        )
        component_id = F.coalesce("root", "node", "doc_id")
        return staged(
            _salted_join(sketches, clusters, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one representative row, with all its columns, per near-duplicate cluster.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id and
    documents without words are all kept.
    """
    id_counts = (
        cluster_near_duplicates(docs, rule)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = staged(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
        rows = rows.join(repeated_ids, "doc_id", "left_semi")
        first_rows = first_per_group(rows, ["doc_id"], ascending("text"))
        deduped = deduped.unionByName(first_rows.select("row.*"))
    return deduped.to(docs.schema)


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join staged rows to a per-key aggregate, salting hot keys. AQE cannot split such a join."""
    return HotKeys.find(df, key).attach(df, lookup, how)


def _compute_sketches(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = build_shingle_sets(texts, rule.shingle_words)
        return [
            [len(hashes) for hashes in shingle_sets],
            [xxhash.xxh3_128_hexdigest(hashes) for hashes in shingle_sets],
            [hashes[: rule.sketch_size] for hashes in shingle_sets],
        ]

    result = apply_text_udf(
        "text", sketch_batch, "n_shingles long, digest string, sketch array<long>"
    )
    sketches = docs.select("doc_id", result.alias("found")).select("doc_id", "found.*")
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return sketches.withColumn(
        "digest", F.when(is_linkable, F.col("digest")).otherwise(_UNLINKABLE)
    )


def _build_postings(unique_sketches: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build the inverted index, omitting each document's most frequent values (prefix filtering).

    Two sketches that share ``n`` values still share the rarest of them after the ``n - 1`` most
    frequent values are dropped from each.
    """
    postings = unique_sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = postings.groupBy("value").count().filter(F.col("count") > 1)
    per_doc = (
        _salted_join(postings, shared_values, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value"))).alias(
                "rarest_first"
            ),
            F.sum("count").alias("typicality"),
        )
    )
    prefix_length = F.greatest(
        F.size("rarest_first") - _min_sketch_overlap(rule) + 1, F.lit(0)
    )
    prefix = F.slice("rarest_first.value", 1, prefix_length.cast("int"))
    return per_doc.select(
        "doc_id", "n_shingles", "typicality", F.explode(prefix).alias("value")
    )


def _min_sketch_overlap(rule: SimilarityConfig) -> Column:
    """Return the minimum sketch overlap with any near duplicate, guaranteed for short documents."""
    size = F.col("n_shingles")
    min_set_overlap = F.ceil(size * rule.percent / 100)
    max_differences = F.floor(size * (100 - rule.percent) / rule.percent)
    probabilistic_min = F.lit(int(rule.least_matches()[rule.sketch_size]))
    return F.least(
        min_set_overlap,
        F.greatest(probabilistic_min, rule.sketch_size - max_differences),
    )


def _assign_bucket_members(postings: DataFrame) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``places`` (block slots used) for each bucket member."""
    anchors = (
        postings.groupBy("value")
        .agg(
            F.max(F.struct("typicality", "doc_id"))["doc_id"].alias("anchor"),
            F.count("*").alias("length"),
        )
        .filter(F.col("length") > 1)
    )
    slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE)
    return (
        _salted_join(postings, anchors, "value")
        .groupBy("anchor", "doc_id")
        .agg(F.max(slots).alias("places"))
    )


def _find_verified_edges(
    docs: DataFrame,
    members: DataFrame,
    rule: SimilarityConfig,
    block_docs: int,
    stage: Stage,
) -> DataFrame:
    """Return edges that span the near-duplicate clusters within each bucket."""
    member_ids = broadcast_if_small(members.select("doc_id"))
    texts = stage(
        docs.select("doc_id", "text").join(member_ids, "doc_id", "left_semi").distinct()
    )
    buckets = members.groupBy("anchor").agg(
        F.ceil(F.sum("places") / block_docs).alias("blocks")
    )
    bucketed = stage(_salted_join(members, buckets, "anchor"))

    is_anchor = F.col("doc_id") == F.col("anchor")
    doc_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        doc_block
    )
    tiles = bucketed.join(texts, "doc_id").withColumn("tile", F.explode(block_ids))
    edges = stage(_compare(tiles, rule))

    multi_block_members = bucketed.filter(F.col("blocks") > 1)
    if not multi_block_members.isEmpty():
        anchor_edges = edges.filter(F.col("root") == F.col("anchor")).distinct()
        flagged = multi_block_members.join(
            anchor_edges, ["anchor", "doc_id"], "left"
        ).select(
            "anchor",
            "doc_id",
            "places",
            (F.col("root").isNull() & ~is_anchor).alias("stray"),
        )
        flagged = _prune_bucket_members(stage(flagged), texts, rule, block_docs, stage)
        edges = edges.unionByName(
            _compare(_pair_unmatched_blocks(flagged, texts, block_docs), rule)
        )
    return edges.select("doc_id", "root")


def _sum_slots(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("places")).otherwise(0))


def _prune_bucket_members(
    members: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
    block_docs: int,
    stage: Stage,
) -> DataFrame:
    """Prune comparisons that cannot yield an edge in buckets with several unmatched blocks.

    A new edge needs an unmatched (``stray``) endpoint and also a ``plain`` endpoint, as defined in
    :func:`_find_candidate_docs`. So whichever group is smaller in a bucket is flagged ``stray``.
    """
    unmatched, plain = F.col("stray"), F.col("plain")
    unmatched_slots = members.groupBy("anchor").agg(
        _sum_slots(unmatched).alias("strays")
    )
    large_buckets = stage(
        unmatched_slots.filter(F.col("strays") > block_docs).select("anchor")
    )
    if large_buckets.isEmpty():
        return members

    large_buckets = broadcast_if_small(large_buckets)
    members_to_check = members.join(large_buckets, "anchor", "left_semi")
    candidate_docs = _find_candidate_docs(
        texts.join(members_to_check, "doc_id", "left_semi"), rule
    )
    candidates = stage(members_to_check.join(candidate_docs, "doc_id"))
    swap_flags = candidates.groupBy("anchor").agg(
        (_sum_slots(plain) < _sum_slots(unmatched)).alias("swap")
    )
    pruned = candidates.join(broadcast_if_small(stage(swap_flags)), "anchor").select(
        "anchor",
        "doc_id",
        "places",
        F.when(F.col("swap"), plain).otherwise(unmatched).alias("stray"),
    )
    return stage(members.join(large_buckets, "anchor", "left_anti").unionByName(pruned))


def _find_candidate_docs(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and a ``plain`` flag for texts that may have a near duplicate in ``texts``.

    A shingle unique to one text adds to every union and to no intersection, so a text with too many
    cannot match. A text is ``plain`` if it could still meet the threshold against one with equally
    many unique shingles. In a matching pair, the text with fewer unique shingles is always ``plain``.
    """

    def shingle_batch(batch: pa.Array) -> list:
        return [build_shingle_sets(batch, rule.shingle_words)]

    # Rows with the same id may have different texts.
    versions = texts.withColumn("version", F.xxhash64("doc_id", "text"))
    shingles = apply_text_udf("text", shingle_batch, "shingles array<long>")["shingles"]
    unique_shingle_counts = (
        repartition_by_keys(versions, "version")
        .select("version", shingles.alias("shingles"))
        .select("version", F.size("shingles").cast("long").alias("size"), "shingles")
        .select("version", "size", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *[F.min(name).alias(name) for name in ("version", "size")],
        )
        .filter(F.col("holders") == 1)
        .groupBy("version", "size")
        .agg(F.count("*").alias("private"))
    )

    def can_meet_threshold(other_unique: Column | int) -> Column:
        size = F.col("size")
        return size.isNull() | (
            100 * (size - F.col("private")) >= rule.percent * (size + other_unique)
        )

    return (
        versions.join(unique_shingle_counts, "version", "left")
        .filter(can_meet_threshold(0))
        .groupBy("doc_id")
        .agg(F.bool_or(can_meet_threshold(F.col("private"))).alias("plain"))
    )


def _pair_unmatched_blocks(
    members: DataFrame, texts: DataFrame, block_docs: int
) -> DataFrame:
    """Pair each unmatched block with all blocks in its bucket. Other pairs need no comparison."""
    unmatched = F.col("stray")
    n_unmatched = F.col("loose")
    n_matched = F.col("settled")
    block_counts = members.groupBy("anchor").agg(
        F.ceil(_sum_slots(unmatched) / block_docs).alias("loose"),
        F.ceil(_sum_slots(~unmatched) / block_docs).alias("settled"),
    )
    id_hash = F.xxhash64("doc_id")
    block = F.when(unmatched, F.pmod(id_hash, n_unmatched)).otherwise(
        n_unmatched + F.pmod(id_hash, n_matched)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(unmatched, n_unmatched + n_matched).otherwise(n_unmatched) - 1
    )
    return (
        _salted_join(members, block_counts.filter(n_unmatched > 0), "anchor")
        .join(texts, "doc_id")
        .withColumn("other", F.explode(paired_blocks))
        .withColumn(
            "tile", F.greatest(block, "other") * n_unmatched + F.least(block, "other")
        )
    )


def _compare(tiles: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Cluster each tile and link its documents to their cluster ``root``, preferring the anchor."""
    min_matches = rule.least_matches()

    def cluster_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        anchors = tile["anchor"].to_numpy()
        shingle_sets = build_shingle_sets(
            to_non_null_large_strings(tile["text"].combine_chunks()), rule.shingle_words
        )
        non_empty = np.flatnonzero([len(hashes) for hashes in shingle_sets])
        order = non_empty[
            np.lexsort((ids[non_empty], ids[non_empty] != anchors[non_empty]))
        ]
        roots = order[
            cluster_similar_sets([shingle_sets[i] for i in order], rule, min_matches)
        ]
        is_linked = roots != order
        nodes, roots = order[is_linked], roots[is_linked]
        return pa.table(
            {"anchor": anchors[nodes], "doc_id": ids[nodes], "root": ids[roots]}
        )

    columns = [
        F.col("anchor").cast("long"),
        "tile",
        F.col("doc_id").cast("long"),
        "text",
    ]
    grouped = tiles.select(*columns).groupBy("anchor", "tile")
    return grouped.applyInArrow(cluster_tile, "anchor long, doc_id long, root long")
