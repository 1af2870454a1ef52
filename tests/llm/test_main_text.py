"""Tests for leaf block extraction, the CRF and main text extraction, using synthetic pages and malformed HTML."""

import html
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.crf import ChainCrf, fit_crf
from shoptrail.llm.html_blocks import extract_leaf_blocks
from shoptrail.llm.main_text import extract_main_text, main_text, train_extractor
from shoptrail.llm.page_layouts import labelled_page, generate_labelled_pages
from tests.comparison import assert_same_rows, query
from tests.llm.made_up import assert_preserves_columns, prose, with_clashing_columns

FIRST, SECOND, CHATTER = (f"{prose(seed, 45)}." for seed in range(3))
BODY = f"<h1>Ferries return</h1><p>{FIRST}</p><h2>Fares</h2><ul><li>Adults 4<li>Children 2</ul><p>{SECOND}</p><p>Yes."
ARTICLE = f"Ferries return\n{FIRST}\nFares\nAdults 4\nChildren 2\n{SECOND}\nYes."
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">Local news</a></ul>'
SCHEMA = "page_id bigint, html string, text string"

PAGES = {
    "elements": f"""<header><h1>The Gazette</h1>{LINKS}</header><div role="dialog"><p>{CHATTER}</div>
        <main><article>{BODY}<footer>Filed under boats</footer></article>
        <section id="comments"><article><p>{CHATTER}</article></section></main><aside><p>{CHATTER}</aside>""",
    "names": f"""<body class="has-sidebar"><div class="cookie-banner">{CHATTER}</div><div id="mainNav">{LINKS}</div>
        <div id="content"><div class="post-body">{BODY}</div><div class="comment-list"><p>{CHATTER}<p>{CHATTER}</div>
        </div><div class="sidebar"><p>{CHATTER}</div><div id="footer">{CHATTER}</div>""",
    "interrupted": f"""<article>{BODY.replace("<h2>", f'<div class="ad-slot">{CHATTER}</div><h2>')}
        <form><p>{CHATTER}<button>Send</button></form><div class="comments"><p>{CHATTER}</div></article>""",
    "bare": f"""<div class="a1">{LINKS}</div><div class="a2">{BODY}</div>
        <div class="a3"><h3>2 Comments</h3><div><p>{CHATTER}</div></div><div>© The Gazette</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "misleading names": f"""<div class="sidebar-layout"><main><article class="post tag-ads has-comments">{BODY}
        </article></main><aside>{CHATTER}</aside></div>""",
    "headline apart": f"<nav>{LINKS}</nav><article><header>{BODY.replace('</h1>', '</h1></header>')}</article>",
    "nothing else": BODY,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<P>e</p>f<div>g</div>", ["ab c d", "e", "f", "g"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy &nope; 1 < 2",
            ["<b> &amp; éé © &nope; 1 < 2"],
        ),
        (
            '<title>t</title><script>var a="</p><p>";</script ><style>p{}</style><!-- <p>x --><!-->a',
            ["a"],
        ),
        ('<p title="a > b" class=it\'s>a<img alt=">"></p>', ["a"]),
        (
            '<p hidden>x<p style="display: none">x</p><svg/><noscript><p>x</noscript><select><option>x</select>a',
            ["a"],
        ),
        ("</div></p>a<script>never closed <p>x", ["a"]),
        ('a<p class="never closed>x', ["a"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=[
        "blocks",
        "references",
        "raw text",
        "attributes",
        "unseen",
        "open script",
        "open quote",
        "long number",
    ],
)
def test_extracts_visible_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert main_text(model, PAGES[layout]) == ARTICLE


def test_precision_and_recall_on_held_out_layouts(model):
    actual, expected = set(), set()
    for page_id in range(200):
        page, text = labelled_page(f"held out {page_id}")
        actual |= {(page_id, line) for line in main_text(model, page).splitlines()}
        expected |= {(page_id, line) for line in text.splitlines()}
    assert len(actual & expected) > 0.98 * max(len(actual), len(expected))


def test_extracts_articles_from_corpus_pages(spark, corpus_dir):
    def build_expected_row(page_id, url, page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, lines))
        return page_id, url, text, len(text)

    expected = [
        build_expected_row(*row)
        for row in query(corpus_dir, "SELECT page_id, url, html FROM pages")
    ]
    assert_same_rows(queries.page_texts(spark, corpus_dir).collect(), expected)


def test_edge_case_pages_preserve_rows_and_columns(spark, model):
    long_page = "<article>" + f"<p>{FIRST}" * 20_000
    deep_page = "<article>" + "<div><b>" * 50_000 + BODY
    cases = [
        (None, ""),
        ("", ""),
        ("<a " * 10**5, ""),
        (BODY, ARTICLE),
        (BODY, ARTICLE),
        (deep_page, ARTICLE),
    ]
    cases.append((long_page, "\n".join([FIRST] * 20_000)))
    pages = with_clashing_columns(
        spark.createDataFrame([(None, page, "old") for page, _ in cases], SCHEMA)
    )
    result_df = extract_main_text(pages, model)
    assert [row.text for row in result_df.select("text").collect()] == [
        text for _, text in cases
    ]
    assert_preserves_columns(result_df)


def test_empty_input_returns_no_rows_and_model_extracts_no_text(spark):
    pages = spark.createDataFrame([], SCHEMA)
    empty_model = train_extractor(pages)
    assert (
        main_text(empty_model, BODY),
        extract_main_text(pages, empty_model).collect(),
    ) == ("", [])


def score(crf, items, labels):
    emission = sum(
        crf.weights[feature]
        for features, label in zip(items, labels)
        if label
        for feature in features
    )
    return emission + sum(crf.transitions[a][b] for a, b in pairwise(labels))


def test_viterbi_matches_brute_force():
    rng = random.Random(0)
    for length in list(range(8)) * 10:
        items = [[str(position)] for position in range(length)]
        crf = ChainCrf(
            {name: rng.gauss() for (name,) in items},
            [[rng.gauss(), rng.gauss()] for _ in range(2)],
        )
        best = max(
            product([False, True], repeat=length),
            key=lambda labels: score(crf, items, labels),
        )
        assert tuple(crf.decode(items)) == best


def test_fit_crf_maximizes_regularized_log_likelihood():
    sequences = [
        ("abba", [0, 1, 1, 0]),
        ("", []),
        ("b", [1]),
        ("aabab", [0, 1, 1, 1, 0]),
    ]
    features = np.array(
        ["ab".index(letter) for items, _ in sequences for letter in items]
    )
    labels = np.array(sum((labels for _, labels in sequences), []))
    lengths = np.array([4, 0, 1, 5])
    fitted = fit_crf("ab", features, np.arange(len(features)), labels, lengths, l2=0.5)

    def objective(parameters):
        crf = ChainCrf(dict(zip("ab", parameters)), parameters[2:].reshape(2, 2))
        total = 0.0
        for items, true_labels in sequences:
            path_scores = [
                score(crf, items, path) for path in product([0, 1], repeat=len(items))
            ]
            total += score(crf, items, true_labels) - np.logaddexp.reduce(path_scores)
        return total - 0.25 * parameters @ parameters

    best = np.append(list(fitted.weights.values()), fitted.transitions)
    assert all(
        objective(best + delta) < objective(best)
        for delta in [*0.02 * np.eye(6), *-0.02 * np.eye(6)]
    )
