"""Tests for license detection against exact containment for every template-document pair."""

import random
import re

import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.license_notices import NOTICES, LicenseTemplate
from shelfpulse.llm.licenses import (
    LicenseScanConfig,
    detect_document_licenses,
    find_license_matches,
    build_template_table,
)
from tests.llm.corpora import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows, table

SAMPLE_LINES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}


def extract_trigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_lsh_finds_all_templates_meeting_containment_threshold(spark):
    rng, texts = random.Random(3), []
    for i in range(150):
        words = " ".join(
            notice.text for notice in rng.sample(NOTICES, rng.randint(1, 3))
        ).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(f"{prose(i, i % 13)} {' '.join(words).upper()}\n{prose(-i, 9)}")
    containment_rows = [
        (
            doc_id,
            notice.license,
            notice.family,
            len(trigrams & extract_trigrams(text)) / len(trigrams),
        )
        for notice in NOTICES
        for trigrams in [extract_trigrams(notice.text)]
        for doc_id, text in enumerate(texts)
    ]
    expected = [row for row in containment_rows if row[3] >= 0.8]
    assert any(row[3] < 1 for row in expected)
    assert_same_rows(
        find_license_matches(documents(spark, texts), build_template_table(spark)),
        expected,
    )


def test_band_widths_meet_false_negative_bound_or_raise():
    config = LicenseScanConfig()
    widths = config.band_widths()
    assert max(widths) > 1
    assert all(
        config.miss_chance(i, width) <= config.miss for i, width in enumerate(widths, 1)
    )
    with pytest.raises(ValueError, match="too few"):
        LicenseScanConfig(hashes=16).band_widths()


def test_handles_edge_case_documents_and_templates(spark):
    gpl_prefix = "Licensed under the GNU General Public License, version"
    rows = [
        (1, f"{prose(1, 80_000)} {gpl_prefix} 3."),
        (2, f"{gpl_prefix} 2. {gpl_prefix} 3."),
        *[(3, "all RIGHTS\nreserved")] * 2,
        (4, None),
        (5, ""),
        (None, "Released under the MIT License"),
    ]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    templates = [
        *NOTICES,
        NOTICES[0],
        LicenseTemplate("Empty", None, ""),
        LicenseTemplate("Null", None, None),
    ]
    assert collect_sorted_rows(
        detect_document_licenses(docs, build_template_table(spark, templates))
    ) == [
        (1, ["GPL-3.0"], 1.0),
        (2, ["GPL-2.0", "GPL-3.0"], 1.0),
        *[(3, ["All-Rights-Reserved"], 1.0)] * 2,
        (4, [], 0.0),
        (5, [], 0.0),
        (None, ["MIT"], 1.0),
    ]


def test_empty_tables_match_nothing(spark):
    templates = build_template_table(spark)
    assert detect_document_licenses(documents(spark, []), templates).isEmpty()
    assert find_license_matches(
        documents(spark, ["All rights reserved"]), templates.limit(0)
    ).isEmpty()


def test_licenses_query_detects_notices_in_sample_data(spark, data_root):
    expected = [
        (
            row["doc_id"],
            ",".join(
                name for line, name in SAMPLE_LINES.items() if line in row["text"]
            ),
        )
        for row in load_sample_rows(data_root, "documents")
    ]
    assert any(names for _, names in expected)
    result = queries.licenses(spark, str(data_root / "sf0.01"))
    assert_same_rows(result.select("doc_id", "licenses"), expected)
