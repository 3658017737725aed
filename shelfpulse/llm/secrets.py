"""Credential detection and redaction.

Three regex patterns catch the simple cases. In addition, the text is lexed into assignments,
constants are propagated through variables and concatenations, and each literal is scored by the
most sensitive name it flows into. So ``a = "k9!x"``, ``b = "Tq#2"``, ``db_pass = a + b`` yields two
findings, although neither literal is directly assigned to a sensitive name.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.assignments import parse_assignments
from shelfpulse.llm.texts import apply_text_udf

MASK = "[REDACTED]"
MIN_SCORE = 0.5
LITERAL_KIND = "literal"
# Maps each kind to (regex, capture group of the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Confidence that a name with each suffix holds a credential. The first match is used.
_SENSITIVE_SUFFIXES = (
    (
        r"(password|passwd|passphrase|secret|credentials?)( (value|string|hex|b64|base64))?",
        1.0,
    ),
    (
        r"(api|access|private|secret|signing|encryption|master|account|license) ?key( base)?",
        1.0,
    ),
    (r"token|\b(pass|pwd|pw|psk|authorization|bearer)", 0.85),
    (r"\b(auth|key|salt|pin)", 0.55),
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+(?:64)?")
_PLACEHOLDER = re.compile(
    r"(?i)(.)\1*|[<\[{%].*[>\]}%s]|(your|my|example|sample|dummy)[\W_].*"
    r"|change[\W_]?me|none|null|true|false|undefined|required|optional|string|password|redacted"
)
_CHARACTER_CLASSES = ("[a-z]", ".[A-Z]", "[0-9]", r"[^\w\s.,]")
_MIN_LENGTH = 6
# Truncate concatenations to this length for scoring, so that repeated doubling stays cheap.
_MAX_SCORED_LENGTH = 256


class Secret(NamedTuple):
    """A detected secret. Offsets are in code points, and ``end`` is exclusive.

    The secret itself begins at ``start``. Its match begins at ``match_start``, which is earlier
    only for the kind ``assign``, whose pattern also covers the name and the operator.
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def find_secrets_column(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return an array of the :class:`Secret` findings in each text, sorted by start, then kind.

    A null or empty text yields an empty array.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [[find_secrets(doc, min_score) for doc in texts.to_pylist()]]

    fields = "kind: string, start: long, end: long, name: string, score: double, match_start: long"
    return apply_text_udf(text, scan_batch, f"secrets array<struct<{fields}>>")[
        "secrets"
    ]


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each secret in ``text`` with :data:`MASK`. Overlapping secrets share one mask.

    If there is an ``n_chars`` column, it is recomputed for redacted texts. Everything else,
    including null texts, is unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [
            [
                _mask_secrets(doc, find_secrets(doc, min_score))
                for doc in texts.to_pylist()
            ]
        ]

    masked = apply_text_udf("text", redact_batch, "masked string")["masked"]
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    masked_df = docs.select(F.struct("*").alias("row"), masked.alias("masked"))
    return masked_df.select(row.alias("row")).select("row.*")


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    """Return the regex matches, plus any other literals that score at least ``min_score``."""
    findings = [
        Secret(
            kind, *match.span(group), match[1] if group else None, 1.0, match.start()
        )
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    if any(marker in text for marker in ("=", ":", "<", "(", "#define", "ENV")):
        matched_spans = {(secret.start, secret.end) for secret in findings}
        findings += [
            secret
            for secret in _score_literals(text)
            if secret.score >= min_score
            and (secret.start, secret.end) not in matched_spans
        ]
    return sorted(findings, key=lambda secret: secret.start)


def _score_literals(text: str) -> list[Secret]:
    """Fold constants in a forward pass, then propagate each assignment's score to its inputs."""
    assignments = parse_assignments(text)
    values = []
    scores = []
    for name, literals, deps in assignments:
        parts = [
            *(values[dep] for dep in deps),
            *(text[start:end] for start, end in literals),
        ]
        values.append("".join(parts)[:_MAX_SCORED_LENGTH])
        sensitivity = _score_name_sensitivity(name)
        scores.append(
            (sensitivity and sensitivity * _score_credential_value(values[-1]), name)
        )

    best_by_span: dict[tuple[int, int], tuple[float, str]] = {}
    for i, (_, literals, deps) in reversed(list(enumerate(assignments))):
        for dep in deps:
            scores[dep] = max(scores[dep], scores[i])
        for span in literals:
            best_by_span[span] = max(best_by_span.get(span, scores[i]), scores[i])
    return [
        Secret(LITERAL_KIND, start, end, name, score, start)
        for (start, end), (score, name) in sorted(best_by_span.items())
    ]


def _score_name_sensitivity(name: str) -> float:
    words = " ".join(_NAME_WORD.findall(name)).lower()
    scores = (
        weight
        for suffix, weight in _SENSITIVE_SUFFIXES
        if re.search(f"({suffix})$", words)
    )
    return next(scores, 0.0)


def _score_credential_value(value: str) -> float:
    """Score how much a value resembles a credential rather than a placeholder, word or sentence."""
    if len(value) < _MIN_LENGTH or _PLACEHOLDER.fullmatch(value):
        return 0.0
    n_classes = sum(bool(re.search(pattern, value)) for pattern in _CHARACTER_CLASSES)
    return min(0.35 + 0.2 * n_classes + len(value) / 400, 1.0) - 0.3 * (
        value.count(" ") > 1
    )


def _mask_secrets(text: str, secrets: list[Secret]) -> str | None:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], MASK]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]]) if secrets else None
