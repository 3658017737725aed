"""Tests for WARC record splitting and replica audits, using synthetic archives and corruption."""

import gzip
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfpulse.llm.fixity import MerkleTreeConfig, audit_replicas, build_merkle_trees
from shelfpulse.llm.warc import (
    read_replicas,
    build_record_index,
    build_resource_record,
    split_records,
)
from tests.llm.corpora import prose
from tests.support import collect_sorted_rows, table

ARCHIVES_SCHEMA = "replica string, archive string, content binary"
SMALL_TREE_SHAPE = MerkleTreeConfig(range_bytes=1000, fanout=2, height=3)


def make_warc_record(number, body=None):
    block = (body or prose(number, 30)).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:{number}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


RECORDS = [make_warc_record(number) for number in range(40)]
INTACT_ARCHIVE = b"".join(RECORDS)


def get_record_offset(number):
    return len(b"".join(RECORDS[:number]))


def run_audit(spark, archive_rows, replicas="abc"):
    index = build_record_index(table(spark, ARCHIVES_SCHEMA, archive_rows)).withColumn(
        "parent", F.lit("extra")
    )
    report = audit_replicas(index, list(replicas), SMALL_TREE_SHAPE)
    return collect_sorted_rows(
        report.select("archive", "replica", "status", "record_id")
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_splits_records_by_length_not_content(pack):
    bodies = prose(1), make_warc_record(9).decode(), "é" * 10**6
    encoded_records = [
        pack(make_warc_record(number, body)) for number, body in enumerate(bodies, 1)
    ]
    records = list(split_records(b"".join(encoded_records)))
    assert [record.record_id for record in records] == ["urn:1", "urn:2", "urn:3"]
    assert [record.length for record in records] == [
        len(encoded) for encoded in encoded_records
    ]


@settings(deadline=None, database=None)
@given(st.sampled_from([bytes, gzip.compress]), st.floats(0, 1, exclude_max=True))
def test_bit_flip_changes_only_affected_record_digest(pack, relative_offset):
    archive = b"".join(map(pack, RECORDS[:4]))
    offset = int(relative_offset * len(archive))
    before = list(split_records(archive))
    after = list(split_records(flip_bit(archive, offset)))
    assert [record[:2] for record in after] == [record[:2] for record in before]
    changed = [old.digest != new.digest for old, new in zip(before, after)]
    assert changed == [
        record.offset <= offset < record.offset + record.length for record in before
    ]


@pytest.mark.parametrize(
    "mark", [b"WARC/1.0\r\n", b"a: WARC/1.1\r\n", b"\x1f\x8b\x08\x08" + b"x" * 30]
)
def test_corrupt_region_with_many_start_markers_parses_in_linear_time(mark):
    corrupt_bytes = mark * 30_000 + b"\n"
    start_time = time.process_time()
    records = list(split_records(RECORDS[0] + corrupt_bytes + RECORDS[1]))
    assert time.process_time() - start_time < 5
    assert [record.record_id for record in records] == ["urn:0", None, "urn:1"]
    assert records[1].length == len(corrupt_bytes)


def test_resource_records_round_trip(spark):
    rows = [
        ("urn:1", "http://a.example/\r\n", "<p>größe\r\n\r\n</p>"),
        ("urn:2", None, None),
    ]
    pages = table(spark, "id string, url string, html string", rows)
    record_col = build_resource_record(
        pages.id, pages.url, pages.html, "2024-01-01T00:00:00Z"
    )
    encoded_records = [bytes(row[0]) for row in pages.select(record_col).collect()]
    actual = [record[3:] for record in split_records(b"".join(encoded_records))]
    assert actual == [("urn:1", "http://a.example/", True), ("urn:2", "", True)]
    assert encoded_records[0].split(b"\r\n\r\n", 1)[1][:-4].decode() == rows[0][2]


def test_corruption_changes_one_merkle_node_per_level(spark):
    archive_rows = [
        ("a", "x", INTACT_ARCHIVE),
        ("b", "x", flip_bit(INTACT_ARCHIVE, get_record_offset(17) + 100)),
    ]
    trees = build_merkle_trees(
        build_record_index(table(spark, ARCHIVES_SCHEMA, archive_rows)),
        SMALL_TREE_SHAPE,
    )
    nodes = trees.groupBy("level", "node").agg(
        F.count_distinct("digest").alias("digests")
    )
    assert collect_sorted_rows(nodes.filter("digests > 1").select("level")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_audit_reports_affected_replica_and_record(spark):
    corrupted = {
        ("b", "rot"): flip_bit(
            flip_bit(INTACT_ARCHIVE, get_record_offset(3) + 100), get_record_offset(30)
        ),
        ("c", "cut"): INTACT_ARCHIVE[: get_record_offset(38) + 20],
        ("a", "longer"): INTACT_ARCHIVE + make_warc_record(99),
    }
    names = ("sound", "rot", "cut", "longer")
    archive_rows = [
        (replica, name, corrupted.get((replica, name), INTACT_ARCHIVE))
        for replica in "abc"
        for name in names
    ]
    archive_rows += [
        ("a", "lost", make_warc_record(7)),
        ("b", "lost", make_warc_record(7)),
        ("c", "lost", None),
    ]
    archive_rows += [
        ("a", "sound", INTACT_ARCHIVE),
        ("unlisted", "sound", b"junk"),
        ("a", "blank", b""),
    ]
    archive_rows += [(replica, None, make_warc_record(8)) for replica in "abc"]
    assert run_audit(spark, archive_rows) == [
        ("", None, "intact", None),
        ("cut", "c", "corrupt", "urn:38"),
        ("cut", "c", "missing", "urn:39"),
        ("longer", "a", "extra", "urn:99"),
        ("lost", "c", "missing", "urn:7"),
        ("rot", "b", "corrupt", "urn:3"),
        ("rot", "b", "corrupt", "urn:30"),
        ("sound", None, "intact", None),
    ]


def test_two_conflicting_replicas_are_both_disputed(spark):
    archive_rows = [
        ("a", "x", INTACT_ARCHIVE),
        ("b", "x", flip_bit(INTACT_ARCHIVE, get_record_offset(5) + 100)),
    ]
    assert run_audit(spark, archive_rows, "ab") == [
        ("x", replica, "disputed", "urn:5") for replica in "ab"
    ]


def test_empty_index_has_no_findings(spark):
    assert run_audit(spark, []) == []


def test_archive_name_is_path_relative_to_replica_root(spark, tmp_path):
    replica_dirs = {name: tmp_path / f"{name} site" for name in "ab"}
    for replica_dir in replica_dirs.values():
        (replica_dir / "2024").mkdir(parents=True)
        (replica_dir / "2024" / "crawl.warc.gz").write_bytes(
            gzip.compress(make_warc_record(1))
        )
        (replica_dir / "notes.txt").write_text("no archive")
    index = build_record_index(
        read_replicas(spark, {name: str(path) for name, path in replica_dirs.items()})
    )
    expected = [(name, "2024/crawl.warc.gz", "urn:1") for name in "ab"]
    assert (
        collect_sorted_rows(index.select("replica", "archive", "record_id")) == expected
    )
