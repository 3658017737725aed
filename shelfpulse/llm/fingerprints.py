"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range, so sampling is
consistent across texts and the sketch grows with the text. The sketch of a collection is therefore
the union of its sketches. Unlike fixed-size sketches, these can detect a short text contained in a
much longer one. Sketches are only comparable if they were built with the same settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import evaluate_once, safe_divide
from shelfpulse.llm.shingles import shingle_hashes

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Sketcher:
    """Samples one in ``scale`` shingles of ``shingle_words`` words, ignoring case and spacing."""

    shingle_words: int = 5
    scale: int = 8

    def sketch(self, text: Column | str) -> Column:
        """Return the distinct sampled shingle hashes of a text in ascending order.

        A text shorter than a shingle is treated as a single shingle. If no hash is below the
        threshold, the minimum hash is used as a fallback so that short texts remain
        distinguishable. The sketch is empty only if the text is null or has no words.
        """
        words = F.split(F.lower(F.coalesce(text, F.lit(""))), _WHITE_SPACE)
        hashes = shingle_hashes(F.array_remove(words, ""), self.shingle_words)
        return evaluate_once(hashes, self._retained)

    def union(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return evaluate_once(F.concat(left, right), self._retained)

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``; null if none was sampled."""
        sampled_hashes = F.filter(query, self._is_sampled)
        return safe_divide(
            F.size(F.array_intersect(sampled_hashes, reference)), F.size(sampled_hashes)
        )

    def merge(self, docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Sketch each group's ``text``, returning one row per ``hash`` since sketches can be huge.

        Null is a valid grouping key, and duplicate rows do not affect the result.
        """
        sampled_hashes = F.filter(self.sketch("text"), self._is_sampled)
        return docs.select(*keys, F.explode(sampled_hashes).alias("hash")).distinct()

    def containment_in(self, docs: DataFrame, merged_sketch: DataFrame) -> DataFrame:
        """Estimate the ``containment`` of each ``doc_id``'s text in a sketch from :meth:`merge`."""
        sampled_hashes = F.filter(self.sketch("text"), self._is_sampled)
        reference_hashes = (
            merged_sketch.select("hash").distinct().withColumn("found", F.lit(True))
        )
        return (
            docs.select("doc_id", F.explode_outer(sampled_hashes).alias("hash"))
            .join(reference_hashes, "hash", "left")
            .groupBy("doc_id")
            .agg(safe_divide(F.count("found"), F.count("hash")).alias("containment"))
        )

    def _is_sampled(self, hash_value: Column) -> Column:
        return hash_value <= -(1 << 63) + (1 << 64) // self.scale - 1

    def _retained(self, hashes: Column) -> Column:
        min_hash = F.array_compact(F.array(F.array_min(hashes)))
        return F.sort_array(F.array_union(F.filter(hashes, self._is_sampled), min_hash))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1.0 if both are empty."""
    similarity = safe_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(similarity, F.lit(1.0))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Format a sketch as comma-separated, 16-digit hexadecimal hashes."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ","
    )
