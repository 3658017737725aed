"""Extract the main text of web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Labelled pages give the probability that each token class is part of the article. Words score that
probability and tags score its logarithm, so words are always positive and tags always negative,
with a small penalty for tags common in articles. A linear scan then finds the highest-scoring span.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.bounds import bounded_sample
from shelfpulse.llm.html_tokens import INSIDE, OUTSIDE, UNMARKED, Token, tokenize_page
from shelfpulse.llm.texts import apply_text_udf

SAMPLE_PAGES = 2000

Weights = Mapping[tuple[str, str], float]

# Prior probability that each kind of token is content, before seeing any labelled pages.
_WORD_PRIORS = {"prose": 0.9, "loose text": 0.5, "linked prose": 0.2, "links": 0.01}
_TAG_PRIORS = {
    "paragraph": 0.9,
    "list": 0.6,
    "box": 0.05,
    "furniture": 0.05,
    "container": 0.01,
}
# Smoothing: a pseudocount for the priors, and a probability floor so no class is ever ruled out.
_PRIOR_TOKENS = 20
_MIN_PROBABILITY = 1e-4


def fit_weights(train_df: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Fit token weights by zone and kind on at most ``sample_pages`` labelled pages.

    ``train_df`` has ``html`` and its ``main_text``. A page with a null label is labelled from its
    article markup, or skipped if it has none. Each page is also counted with its zones ignored,
    which gives the weights for unmarked pages. With no pages, the priors are used.
    """
    sample = bounded_sample(train_df.select("html", "main_text"), sample_pages)
    counts_schema = (
        "array<struct<zone: string, kind: string, content: long, tokens: long>>"
    )
    class_counts = (
        sample.select(
            F.inline(
                F.udf(_count_tokens_by_class, counts_schema, useArrow=True)(
                    "html", "main_text"
                )
            )
        )
        .groupBy("zone", "kind")
        .sum("content", "tokens")
    )
    return _weights_from_counts(
        {(zone, kind): counts for zone, kind, *counts in class_counts.collect()}
    )


def main_text(html: Column | str, weights: Weights) -> Column:
    """Extract a page's article: the blocks in the highest-scoring span, joined by single spaces.

    Boilerplate inside the span, such as an advert between two paragraphs, is removed. Ties go to
    the first span. Null, empty and boilerplate-only pages return "".
    """

    def extract_batch(pages: pa.Array) -> list:
        return [[extract_page_text(page, weights) for page in pages.to_pylist()]]

    return apply_text_udf(html, extract_batch, "text string")["text"]


def extract_page_text(page: str, weights: Weights) -> str:
    """Extract one page's :func:`main_text`. A link-only span is discarded as navigation."""
    tokens = tokenize_page(page)
    scores = (weights[token.zone, token.kind] * (token.words or 1) for token in tokens)
    blocks = [token for token in tokens[max_subarray(scores)] if token.words]
    return (
        _join_tokens(blocks) if any(block.kind != "links" for block in blocks) else ""
    )


def max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = running_sum
    return best_span


def _weights_from_counts(class_counts: Mapping[tuple[str, str], list[int]]) -> Weights:
    """Convert each class's content and total token counts into a smoothed per-token score."""
    weights = {}
    for kind, unmarked_prior in (_WORD_PRIORS | _TAG_PRIORS).items():
        for zone, prior in (
            (INSIDE, 0.99),
            (OUTSIDE, 0.001),
            (UNMARKED, unmarked_prior),
        ):
            content_count, total_count = class_counts.get((zone, kind), (0, 0))
            probability = (content_count + prior * _PRIOR_TOKENS) / (
                total_count + _PRIOR_TOKENS
            )
            probability = max(probability, _MIN_PROBABILITY)
            weights[zone, kind] = (
                probability if kind in _WORD_PRIORS else math.log(probability)
            )
    return weights


def _join_tokens(tokens: Iterable[Token]) -> str:
    return " ".join(token.text for token in tokens if token.words)


def _count_tokens_by_class(
    page: str | None, label: str | None
) -> list[tuple[str, str, int, int]]:
    """Count a page's tokens per class, both within the labelled span and in total."""
    tokens = tokenize_page(page or "")
    if label is None:
        is_content = [token.zone == INSIDE for token in tokens]
        if not any(is_content):
            return []
    else:
        normalized_label = f" {' '.join(label.split())} "
        is_content = [
            bool(token.words) and f" {token.text} " in normalized_label
            for token in tokens
        ]
    span = max_subarray(
        token.words * (1 if in_content else -1)
        for token, in_content in zip(tokens, is_content)
    )

    content_counts = Counter()
    total_counts = Counter()
    for i, token in enumerate(tokens):
        for zone in {token.zone, UNMARKED}:
            total_counts[zone, token.kind] += token.words or 1
            content_counts[zone, token.kind] += (token.words or 1) * (
                span.start <= i < span.stop
            )
    return [(*key, content_counts[key], count) for key, count in total_counts.items()]
