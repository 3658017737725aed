"""Tests for scaled sketch estimates against exact shingle containment and Jaccard similarity."""

import pytest

from shelfpulse.llm.fingerprints import Sketcher, sketch_to_hex, estimate_jaccard
from tests.llm.corpora import documents, prose, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows, table

SKETCHER = Sketcher()
BOOK = prose("book", 60_000)
CHAPTER = " ".join(BOOK.split()[50_000:51_000])


def sketch_pairs(spark, pairs):
    texts = table(spark, "one string, other string", pairs)
    return texts.select(*[SKETCHER.sketch(name).alias(name) for name in texts.columns])


def test_sketch_keeps_all_hashes_below_scale_threshold(spark):
    sketches = documents(spark, [BOOK]).select(
        Sketcher(scale=1).sketch("text"), SKETCHER.sketch("text")
    )
    all_hashes, sketch = sketches.first()
    assert len(all_hashes) == 60_000 - 4
    assert sketch == [value for value in all_hashes if value + 2**63 < 2**64 // 8]
    assert "Python" not in get_physical_plan(sketches)


def test_containment_detects_excerpt_despite_low_jaccard(spark):
    half_overlap = f"{CHAPTER} {prose('other', 1000)}"
    pairs = sketch_pairs(
        spark,
        [
            (CHAPTER, BOOK),
            (half_overlap, BOOK),
            (half_overlap, CHAPTER),
            (prose(1), BOOK),
        ],
    )
    scores = pairs.select(
        SKETCHER.containment("one", "other"), estimate_jaccard("one", "other")
    )
    containment, jaccard = zip(*scores.collect())
    assert (
        containment == pytest.approx([1, 0.5, 0.5, 0], abs=0.1) and containment[0] == 1
    )
    assert jaccard == pytest.approx([1 / 60, 1 / 61, 0.5, 0], rel=0.25)


def test_handles_short_empty_and_null_texts(spark):
    pairs = [("Hi", " hi\n"), ("Hi", "Ho"), ("a b", "b a"), (None, " "), ("", "Hi")]
    rows = (
        sketch_pairs(spark, pairs)
        .select(estimate_jaccard("one", "other"), sketch_to_hex("one"))
        .collect()
    )
    assert [row[0] for row in rows] == [1, 0, 0, 1, 0]
    assert [len(row[1]) for row in rows] == [16, 16, 16, 0, 0]


def test_union_of_overlapping_parts_equals_full_text_sketch(spark):
    word_lists = [prose(length, length).split() for length in (*range(6, 30), 3000)]
    rows = [
        (" ".join(words[:5]), " ".join(words[1:]), " ".join(words))
        for words in word_lists
    ]
    parts = table(spark, "head string, tail string, whole string", rows)
    head, tail, whole = map(SKETCHER.sketch, parts.columns)
    assert parts.filter(SKETCHER.union(head, tail) != whole).isEmpty()


def test_document_containment_in_merged_sketch(spark):
    collection = documents(spark, [BOOK, BOOK, prose(7, 500), None], source=None)
    merged = SKETCHER.merge(collection, ["source"])
    docs = with_clashing_columns(
        documents(spark, [CHAPTER, prose(7, 500), prose(8, 500), None])
    )
    assert collect_sorted_rows(SKETCHER.containment_in(docs, merged)) == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, None),
    ]
    assert SKETCHER.merge(documents(spark, [])).isEmpty()
