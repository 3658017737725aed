"""Detect license notices with MinHash LSH over sliding windows, entirely in Spark SQL.

Templates are split into chunks of one stride, and documents into windows of two strides that
overlap by one, so each chunk of a copied notice fits entirely in some window. Window signatures use
only shingles that occur in a template: the rest cannot contribute to a match and would dilute the
Jaccard similarity. Band collisions produce candidate templates, which are verified by exact
containment: the fraction of a template's shingles found in the document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import evaluate_once, integers
from shelfpulse.llm.bounds import broadcast_if_small
from shelfpulse.llm.license_notices import NOTICES, LicenseTemplate
from shelfpulse.llm.shingles import shingle_hashes, tokenize_words
from shelfpulse.operators.skew import repartition_by_keys
from shelfpulse.sources.scratch import staged, workspace

_BAND_WIDTHS = (1, 2, 3)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings. ``containment`` is the fraction of a template's shingles needed for a match.

    Signatures have ``hashes`` values. They are split into the widest bands that keep the false
    negative probability at or below ``miss``, even in a window full of other notices.
    """

    shingle_words: int = 3
    containment: float = 0.8
    stride: int = 6
    hashes: int = 192
    miss: float = 1e-6

    def miss_chance(self, chunk_size: int, width: int) -> float:
        """Return the probability that no band of the best-preserved chunk of shingles collides."""
        min_overlap = next(
            count
            for count in range(1, chunk_size + 1)
            if count / chunk_size >= self.containment
        )
        jaccard = min_overlap / (2 * self.stride + chunk_size - min_overlap)
        return (1 - jaccard**width) ** (self.hashes // width)

    def band_widths(self) -> list[int]:
        """Return the hashes per band for each chunk size from 1 to ``stride`` shingles."""
        widths = [
            max(
                (
                    w
                    for w in _BAND_WIDTHS
                    if self.miss_chance(chunk_size, w) <= self.miss
                ),
                default=0,
            )
            for chunk_size in range(1, self.stride + 1)
        ]
        if not all(widths):
            raise ValueError(
                f"{self.hashes} hashes are too few for a miss rate of {self.miss}"
            )
        return widths


def build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate] = NOTICES
) -> DataFrame:
    """Return the templates as a DataFrame of ``license``, ``family`` and ``text``."""
    rows = F.array(*[F.struct(*map(F.lit, template)) for template in templates])
    typed_rows = rows.cast(
        "array<struct<license: string, family: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def find_license_matches(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``family`` and ``containment`` per document-template match.

    Case and punctuation are ignored. Null and empty texts on either side never match, and a
    template shorter than one shingle matches only a text with exactly its words. Rows with the same
    id, including null, are treated as one document. Templates are deduplicated.
    """
    hashes = shingle_hashes(tokenize_words("text"), config.shingle_words)
    template_id = F.xxhash64("license", "family", "text").alias("template")
    hashed_templates = templates.select(
        template_id, "license", "family", hashes.alias("shingles")
    ).distinct()
    with workspace(docs.sparkSession) as stage:
        hashed_templates = stage(hashed_templates)
        template_shingles = hashed_templates.select(
            "template", F.explode(F.array_distinct("shingles")).alias("shingle")
        )
        vocabulary = broadcast_if_small(template_shingles.select("shingle").distinct())
        doc_shingles = docs.select(
            _doc_join_key(), F.posexplode(hashes).alias("position", "shingle")
        )
        matched_shingles = stage(doc_shingles.join(vocabulary, "shingle", "left_semi"))

        candidate_pairs = (
            _window_bands(matched_shingles, config)
            .join(
                broadcast_if_small(
                    stage(_template_chunk_bands(hashed_templates, config))
                ),
                "band",
            )
            .select("document", "template")
            .distinct()
        )
        shingle_count = F.size(F.array_distinct("shingles")).alias("size")
        return staged(
            candidate_pairs.join(broadcast_if_small(template_shingles), "template")
            .join(matched_shingles, ["document", "shingle"], "left_semi")
            .groupBy("document", "template")
            .agg(F.count("*").alias("held"))
            .join(
                hashed_templates.select("template", "license", "family", shingle_count),
                "template",
            )
            .withColumn("containment", F.col("held") / F.col("size"))
            .filter(F.col("containment") >= config.containment)
            .select("document.doc_id", "license", "family", "containment")
        )


def detect_document_licenses(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses`` and highest ``containment`` (0 if none).

    Only the best :func:`find_license_matches` results per family are kept, including ties. This
    prevents a version 3 notice from also being reported as a near match for version 2.
    """

    def is_best_in_family(match: Column) -> Column:
        return ~F.exists(
            "matches",
            lambda other: other.family.eqNullSafe(match.family)
            & (other.containment > match.containment),
        )

    matches = F.collect_list(F.struct("license", "family", "containment"))
    matches_by_doc = (
        find_license_matches(docs, templates, config)
        .groupBy(_doc_join_key())
        .agg(matches.alias("matches"), F.max("containment").alias("containment"))
    )
    license_ids = F.sort_array(
        F.array_distinct(F.filter("matches", is_best_in_family)["license"])
    )
    return (
        docs.select(_doc_join_key())
        .join(matches_by_doc, "document", "left")
        .select(
            "document.doc_id",
            F.coalesce(license_ids, F.array()).alias("licenses"),
            F.coalesce("containment", F.lit(0.0)).alias("containment"),
        )
    )


def _doc_join_key() -> Column:
    """Wrap ``doc_id`` in a struct, which is never null, to get a null-safe join key."""
    return F.struct("doc_id").alias("document")


def _window_bands(matched_shingles: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Compute each window's LSH bands at every width that a template chunk may use."""
    last_window = F.floor(F.col("position") / config.stride)
    windowed_shingles = matched_shingles.withColumn(
        "window", F.explode(F.array(last_window - 1, last_window))
    )
    windows = (
        repartition_by_keys(windowed_shingles, "document", "window")
        .groupBy("document", "window")
        .agg(F.collect_set("shingle").alias("shingles"))
    )
    bands = evaluate_once(
        _minhash_signature(F.col("shingles"), config),
        lambda signature: F.concat(
            *[
                _lsh_bands(signature, width, config)
                for width in sorted(set(config.band_widths()))
            ]
        ),
    )
    return windows.select("document", F.explode(bands).alias("band"))


def _template_chunk_bands(
    hashed_templates: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Compute LSH bands for each run of ``stride`` shingles, or the whole template if shorter."""
    chunk_size = F.least(F.size("shingles"), F.lit(config.stride))
    starts = F.sequence(F.lit(1), F.size("shingles") - chunk_size + 1)
    chunks = F.transform(
        starts, lambda start: F.array_distinct(F.slice("shingles", start, chunk_size))
    )
    widths = config.band_widths()
    bands = evaluate_once(
        _minhash_signature(F.col("piece"), config),
        lambda signature: F.element_at(
            F.array(*[_lsh_bands(signature, width, config) for width in widths]),
            F.size("piece"),
        ),
    )
    return (
        hashed_templates.filter(chunk_size > 0)
        .select("template", F.explode(chunks).alias("piece"))
        .select("template", F.explode(bands).alias("band"))
        .distinct()
    )


def _minhash_signature(shingles: Column, config: LicenseScanConfig) -> Column:
    return F.transform(
        integers(range(config.hashes)),
        lambda seed: F.array_min(
            F.transform(shingles, lambda shingle: F.xxhash64(seed, shingle))
        ),
    )


def _lsh_bands(signature: Column, width: int, config: LicenseScanConfig) -> Column:
    starts = integers(range(1, config.hashes - width + 2, width))
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(signature, start, width))
    )
