"""Tests for HTML block segmentation, BiLSTM gradients and main text extraction from unseen layouts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rolesift.llm.kernels.html_leaves import Page
from rolesift.llm.kernels.lstm import BiLstmNetwork, SequenceBatch
from rolesift.llm.main_text import MainTextModel
from rolesift.runtime import create_local_df
from tests.llm.corpora import prose, with_conflicting_columns
from tests.llm.web_pages import ARTICLE, LAYOUTS

PAGES_SCHEMA = "page_id bigint, html string"
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> <svg> <a> <br> <script> <!-- --> <h1> </h2> < > " = &amp &#0; x hidden /'


@pytest.fixture(scope="module")
def model(spark) -> MainTextModel:
    rng = random.Random(0)
    rows = [(page_id, f"<p>{prose(rng, 200)}</p>") for page_id in range(30)] + [
        (None, "<p>x"),
        (30, None),
        (31, ""),
    ]
    return MainTextModel.fit(
        with_conflicting_columns(create_local_df(spark, rows, PAGES_SCHEMA))
    )


def extract_texts(
    spark, model: MainTextModel, html_pages: list[str | None]
) -> list[str]:
    pages_df = with_conflicting_columns(
        create_local_df(spark, list(enumerate(html_pages)), PAGES_SCHEMA)
    ).selectExpr("*", "0 AS text")
    return [
        row.text
        for row in model.extract(pages_df).orderBy("page_id").drop("html").collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t b&nbsp;c </p><p>d<b>e</b>f", ["a b c", "def"]),
        (
            "a &lt;p&gt; &amp;amp; &#233;&#x1F680; &copy 1 < 2",
            ["a <p> &amp; é🚀 © 1 < 2"],
        ),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            "<title>t</title><style>p{}</style><SCRIPT>'</p><p>x'</SCRIPT >a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p title='a > b' data-x=\"<p>\">c</p></span></div>d", ["c", "d"]),
        (
            "<p>a<span hidden>b</span><svg/><button><div>c</div></button><div style='display: none'>d</div>",
            ["a"],
        ),
        ("<span hidden><span>a</span>b</span>c", ["c"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><th>g</table>",
            list("abcdefg"),
        ),
        ("a<script>never closed", ["a"]),
        ("a<p class='never closed", ["a"]),
        ("\N{BYTE ORDER MARK}<!DOCTYPE html><p>a", ["a"]),
        (f"<title>&#{'9' * 5000};</title>a&#{'9' * 5000};", ["a�"]),
    ],
    ids=range(12),
)
def test_blocks_contain_visible_text(html, blocks):
    assert [leaf.text for leaf in Page(html).leaves] == blocks


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " "]), max_size=15).map("".join)
)
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(html):
    assert all(
        leaf.text and leaf.text == " ".join(leaf.text.split())
        for leaf in Page(html).leaves
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstmNetwork(3, rng)
    counts = rng.integers(0, 3, 9)
    batch = SequenceBatch(
        np.array([2, 0, 6, 1]),
        rng.normal(size=(9, 3)),
        counts,
        rng.integers(0, 50, counts.sum()),
    )
    labels = rng.integers(0, 2, 9)
    sample_weights = rng.random(9)

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        original = network.weights[name]
        network.weights[name] = original + delta
        logits = network.logits(batch)
        network.weights[name] = original
        return sample_weights @ (np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(batch, labels, sample_weights).items():
        delta = 1e-3 * gradient / np.linalg.norm(gradient)
        numerical_derivative = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2e-3
        assert numerical_derivative == pytest.approx(
            np.linalg.norm(gradient), rel=0.05
        ), name


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(1)
    network = BiLstmNetwork(3, rng)
    features = rng.normal(size=(8, 3))

    def compute_logits(perturbed_index: int | None) -> np.ndarray:
        inputs = features + 5 * (np.arange(8) == perturbed_index)[:, None]
        return network.logits(
            SequenceBatch(np.array([3, 5]), inputs, np.zeros(8, int), np.zeros(0, int))
        )

    for boundary_index in (3, 7):
        assert (
            list(compute_logits(boundary_index) != compute_logits(None))
            == [False] * 3 + [True] * 5
        )


def test_extracts_article_from_unseen_layouts(spark, model):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, model, list(LAYOUTS.values())))
    ) == dict.fromkeys(LAYOUTS, ARTICLE)


@pytest.mark.parametrize(
    "frame",
    [
        "<table><tr><td><a>Home</a> | <a>News</a><tr><td>{}<tr><td>{}<tr><td>&copy; The Gazette</table>",
        "<div><a>Home</a> | <a>News</a></div><div><div>{}</div><div><div>{}</div></div></div><div>&copy; Gazette</div>",
    ],
    ids=["rows", "divisions"],
)
def test_excludes_most_user_comments_without_semantic_markup(spark, model, frame):
    rng = random.Random(3)
    articles = [
        [prose(rng, 5), *(prose(rng, rng.randint(15, 80)) + "." for _ in range(5))]
        for _ in range(50)
    ]
    html_pages = [
        frame.format("<h1>" + "<p>".join(blocks), f"<p>{prose(rng, 25)}.")
        for blocks in articles
    ]
    assert (
        sum(
            text.split("\n") == blocks
            for text, blocks in zip(extract_texts(spark, model, html_pages), articles)
        )
        >= 40
    )


def test_handles_edge_cases_and_does_not_truncate_long_pages(spark, model):
    rng = random.Random(1)
    template = (
        "<nav><a>Home</a></nav><article><h1>Title</h1>{}</article><footer>End</footer>"
    )
    paragraphs = [prose(rng, 12) for _ in range(10_000)]
    long_text = prose(rng, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><ul><li><a>Home</a></ul></nav><footer>End</footer>", ""),
        ("Plain text without any markup.", "Plain text without any markup."),
        ("<div>" * 20_000 + LAYOUTS["semantic"], ARTICLE),
        (
            template.format("<p>" + "<p>".join(paragraphs)),
            "\n".join(["Title", *paragraphs]),
        ),
        *[(template.format(f"<p>{long_text}"), f"Title\n{long_text}")] * 2,
    ]
    assert extract_texts(spark, model, [html for html, _ in cases]) == [
        text for _, text in cases
    ]


def test_learns_site_specific_markup_from_labelled_pages(spark):
    rng = random.Random(2)
    texts = [(prose(rng, 30), prose(rng, 30)) for _ in range(100)]
    rows = [
        (page_id, f"<p class=alpha>{boilerplate}<p class=omega>{content}", content)
        for page_id, (boilerplate, content) in enumerate(texts)
    ]
    model = MainTextModel.fit(
        create_local_df(spark, rows[10:], f"{PAGES_SCHEMA}, truth string"),
        "truth",
        layouts=10,
        steps=60,
    )
    assert extract_texts(spark, model, [html for _, html, _ in rows[:10]]) == [
        expected for *_, expected in rows[:10]
    ]
