"""Tests for secret detection and redaction. All credentials in this file are fake."""

import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import queries, queries_sql
from shelfpulse.llm.secrets import (
    LITERAL_KIND,
    find_secrets,
    redact_secrets,
    find_secrets_column,
)
from tests.llm.corpora import documents, prose, with_clashing_columns
from tests.support import assert_matches_sql

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def find_secret_literals(text):
    return [
        text[finding.start : finding.end]
        for finding in find_secrets(text)
        if finding.kind == LITERAL_KIND
    ]


def test_findings_use_code_point_offsets_and_sort_by_start_then_kind():
    text = f'😀 Api_Key\' = "{HEX}" {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {HEX[1:]} token=short ſecret=abcdefg'
    actual = [
        finding[:3] for finding in find_secrets(text) if finding.kind != LITERAL_KIND
    ]
    assert actual == [("assign", 14, 38), ("hex", 14, 38), ("access", 40, 60)]


def test_match_below_min_length_still_consumes_input():
    assert [
        finding.kind
        for finding in find_secrets("secret=token :abcdefg")
        if finding.kind != LITERAL_KIND
    ] == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            'a = "k9!x"\nb = "Tq#2"\ndb_pass = a + b\nname = "Ab3$unused"',
            ["k9!x", "Tq#2"],
        ),
        (
            'v = "old#Value1"\nv = "new#Value2"\nw = v\nself.password = w',
            ["new#Value2"],
        ),
        ('PART=Zx81!kq\nexport DB_PWD="${PART}"', ["Zx81!kq"]),
        ("$k = 'p@ss W0rd'; $config['privateKey'] = $k;", ["p@ss W0rd"]),
        ('{"auth": {"passphrase": "g00d \\"one\\""}}', ['g00d \\"one\\"']),
        ("db:\n  user: admin\n  pwd: s3cr3t!x\n", ["s3cr3t!x"]),
        ("<db><password>s3cr3t!x</password></db>", ["s3cr3t!x"]),
        ('client.setPassword("s3cr3t!x");', ["s3cr3t!x"]),
        ('signing_key: str = "s3cr3t!x"', ["s3cr3t!x"]),
        ('accessKey := "s3cr3t!x"', ["s3cr3t!x"]),
        ('#define WIFI_PSK "s3cr3t!x"', ["s3cr3t!x"]),
        ('url = "Server=db;Pwd=s3cr3t!x;Port=1"', ["s3cr3t!x"]),
        (r'{"body": "{\"pwd\": \"s3cr3t!x\", \"user\": \"Ab3$name\"}"}', ["s3cr3t!x"]),
        (r'run("login pwd=\"s3cr3t!x\" user=\"Ab3$name\"")', ["s3cr3t!x"]),
        ('client=builder.setPassword("s3cr3t!x")', ["s3cr3t!x"]),
        ('url = "Pwd=s3cr3t!x;Host=" + host()', ["s3cr3t!x"]),
        ("run --db-pass=s3cr3t!x --verbose", ["s3cr3t!x"]),
    ],
)
def test_detects_literals_that_flow_into_sensitive_identifiers(text, expected):
    assert find_secret_literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'db_pass = os.environ["DB_PASS"]',
        "db_pass = read_input()",
        'db_pass = "${DB_PASS}"',
        'db_pass = "<your password>"\npwd = "changeme"\npsk = "********"',
        'password_label = "Enter Pa55word!"\ncompass = "N0rth-West!"',
        'if pwd == "s3cr3t!x": pass',
        'sort_key = "lastname"',
        "The key: nobody knew. He let it pass: another day would come.",
    ],
)
def test_benign_texts_have_no_findings(text):
    assert find_secrets(text) == []


def test_repeated_self_concatenation_avoids_exponential_growth():
    assert find_secret_literals('a = "s3!"\n' + "a = a + a\n" * 5000 + "pwd = a") == [
        "s3!"
    ]


@pytest.mark.parametrize(
    "line", ['a=\\"' * 50_000, "a=" * 100_000 + "f("], ids=["escaped", "call"]
)
def test_long_line_of_assignments_scans_in_linear_time(line):
    start_time = time.process_time()
    assert find_secret_literals(f"{line}\npwd=s3cr3t!x") == ["s3cr3t!x"]
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"=:\"'+ \n\\$({}<>", "pwd", "a", "s3cr3t!x"]), max_size=30
    )
)
def test_finding_offsets_are_within_text_bounds(fragments):
    text = "".join(fragments)
    assert all(
        0 <= finding.start < finding.end <= len(text) for finding in find_secrets(text)
    )


def test_redaction_changes_only_secrets(spark):
    long_text = prose(1, 50_000)
    texts = [
        f'token = "{HEX}" é',
        f"{long_text} pwd=s3cr3t!x",
        "clean",
        "clean",
        "",
        None,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    before = docs.collect()
    redacted = redact_secrets(docs)
    after = redacted.collect()
    assert redacted.dtypes == docs.dtypes and after[2:] == before[2:]
    assert [row.text for row in after[:2]] == [
        'token = "[REDACTED]" é',
        f"{long_text} pwd=[REDACTED]",
    ]
    assert all(row.n_chars == len(row.text) for row in after[:2])
    assert [
        row[0] for row in redacted.select(find_secrets_column("text")).collect()
    ] == [[]] * len(texts)
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_secret_spans_query_counts_match_sql(spark, data_root):
    result = queries.secret_spans(spark, str(data_root / "sf0.01"))
    counts = result.select("doc_id", "n_assign", "n_access", "n_hex")
    assert_matches_sql(counts, queries_sql.SECRET_COUNTS_SQL, data_root / "sf0.01")
    assert result.filter("n_literal > 0").isEmpty()


def test_secret_spans_query_reports_and_hashes_full_match_spans(spark, tmp_path):
    expected_spans = {
        "token=abcdef": "assign:0:12",
        f'😀 Api_Key\' = "{HEX}" {FAKE_ACCESS_KEY}': "assign:2:38,hex:14:38,access:40:60",
        f"{HEX}\ndb_password: abcdef PASSWD=ghijkl": "hex:0:24,assign:28:44,assign:45:58",
        f"{FAKE_ACCESS_KEY}TOKEN=abcdef": "access:0:25,assign:20:32",
        'pwd="token=Abc123" x': "assign:5:17,literal:5:17",
        'token="Abc123!x"': "assign:0:13,literal:7:15",
        "token=short ſecret=abcdefg to\N{KELVIN SIGN}en=abcdefg": "",
        "": "",
        None: "",
    }
    documents(spark, list(expected_spans)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.secret_spans(spark, str(tmp_path))
    for row, expected in zip(
        sorted(result.collect()), expected_spans.values(), strict=True
    ):
        base_spans = ",".join(
            span for span in expected.split(",") if not span.startswith(LITERAL_KIND)
        )
        assert (row.spans, row.base_sha256) == (
            expected,
            sha256(base_spans.encode()).hexdigest(),
        )
    counts = result.select("doc_id", "n_assign", "n_access", "n_hex")
    assert_matches_sql(counts, queries_sql.SECRET_COUNTS_SQL, tmp_path)
    digests = result.select("doc_id", "base_sha256")
    assert_matches_sql(digests, queries_sql.SECRET_DIGESTS_SQL, tmp_path)
