"""Tests for main text extraction on synthetic and sample HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import queries
from shelfpulse.llm.html_tokens import UNMARKED
from shelfpulse.llm.main_text import (
    max_subarray,
    extract_page_text,
    fit_weights,
    main_text,
)
from tests.llm.corpora import prose, load_sample_rows
from tests.support import assert_same_rows, table

LABELLED_PAGES_SCHEMA = "html string, main_text string"
FIRST = prose(1)
SECOND = prose(2)
NOISE = prose(3, 12)
BODY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} {SECOND} End."
MENU = "".join(f'<li><a href="/{i}">Page {i}</a>' for i in range(8))

LAYOUTS = {
    "marked": f"<header><h1>Site</h1></header><p>{NOISE}</p><article>{BODY}</article><p>{NOISE}",
    "named": (
        f'<div id="cookie-notice"><p>{prose(4)}</p></div><div class="post has-sidebar">{BODY}</div>'
        f'<div class="userComments"><article><p>{prose(5, 900)}</p></article></div>'
    ),
    "anonymous": (
        f"<div><ul>{MENU}</ul></div><div>{NOISE}</div><div><div>{BODY}</div></div>"
        f"<div><div><p>{NOISE}</p></div><ul>{MENU}</ul></div>"
    ),
    "discussed": f"<div><div>{BODY}</div><div>{f'<div><p>{prose(6)}</p></div>' * 3}</div></div>",
    "boxes": (
        f"<div><div>Title</div><div>{FIRST}</div><div>{SECOND}</div><div>End.</div></div>"
        f"<div>{NOISE}</div>"
    ),
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<td>{NOISE}<tr><td>{NOISE}</table>",
    "interrupted": (
        f"<main><h1>Title</h1><p>{FIRST}</p><div class='ad'>{NOISE}</div><aside>{NOISE}</aside>"
        f"<form><label>Mail</label><input></form><p hidden>{NOISE}</p><p>{SECOND}<br>End.</main>"
    ),
    "framed": f"<form><nav>{MENU}</nav><article><header>{BODY}</header><footer>{NOISE}</article>",
}


@pytest.fixture(scope="module")
def priors(spark):
    return fit_weights(table(spark, LABELLED_PAGES_SCHEMA, []))


@pytest.fixture(scope="module")
def learned(spark, data_root):
    pages = [(row["html"], None) for row in load_sample_rows(data_root, "pages")]
    return fit_weights(
        table(spark, LABELLED_PAGES_SCHEMA, [*pages, (None, None), (None, "text")])
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_max_subarray_returns_first_slice_on_tie():
    assert max_subarray([2, -5, 2]) == slice(0, 1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout, priors, learned):
    assert extract_page_text(LAYOUTS[layout], priors) == ARTICLE
    assert extract_page_text(LAYOUTS[layout], learned) == ARTICLE


def test_strips_markup_and_decodes_entities_once(learned):
    page = (
        "<!doctype html><title>Tab</title><style>p{}</style><ARTICLE><!-- <p>no</p> -->"
        '<p title="a > b"> un<b>believ</b>able\n\t&amp;lt; caf&eacute;&#33; 1 < 2 '
        '<script>let end = "</p></article>";</script><a href=x>link</a>.</span><p>Next'
    )
    assert (
        extract_page_text(page, learned) == "unbelievable &lt; café! 1 < 2 link. Next"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from('< > / p a li article nav = " & # ! -- x'.split() + [" "]))
)
def test_malformed_html_yields_whitespace_normalized_text(priors, fragments):
    text = extract_page_text("".join(fragments), priors)
    assert text == " ".join(text.split())


def test_training_updates_weights_and_preserves_signs(spark, priors):
    page = "".join(f"<div><p>{prose(i, 3)}</p></div>" for i in range(30))
    expected = " ".join(prose(i, 3) for i in range(30))
    weights = fit_weights(table(spark, LABELLED_PAGES_SCHEMA, [(page, expected)] * 5))
    assert (
        extract_page_text(page, priors) != expected
        and extract_page_text(page, weights) == expected
    )
    assert priors[UNMARKED, "container"] < weights[UNMARKED, "container"] < 0
    assert all(weights[key] * priors[key] > 0 for key in priors)


def test_handles_edge_case_pages(spark, learned):
    nested_page = "<div>" * 20_000 + BODY + "</span>" * 20_000
    long_page = f"<article>{f'<p>{FIRST}</p>' * 3000}</article>"
    pages = [
        None,
        "",
        f"<nav>{NOISE}</nav>",
        f"<ul>{MENU}</ul>",
        "plain  text",
        nested_page,
        long_page,
    ]
    pages_df = table(spark, "html string", [(page,) for page in pages])
    texts = [row[0] for row in pages_df.select(main_text("html", learned)).collect()]
    assert texts == ["", "", "", "", "plain text", ARTICLE, " ".join([FIRST] * 3000)]


def test_page_texts_query_extracts_articles_from_sample_data(spark, data_root):
    expected = []
    for row in load_sample_rows(data_root, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, str(data_root / "sf0.01")), expected)
