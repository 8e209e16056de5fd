"""Test HTML block parsing, the LSTM against a reference implementation, and text extraction on unseen pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelspark.functions.matrices import SparseRows
from pixelspark.llm import lstm
from pixelspark.llm.html_blocks import parse_blocks
from pixelspark.llm.main_text import (
    LabellerConfig,
    extract_main_text,
    fit_block_labeller,
)
from pixelspark.llm.page_examples import RandomLayout
from pixelspark.llm.queries import page_texts
from pixelspark.session import create_local_df
from tests.llm.made_up import collect_by_id, generate_text
from tests.llm.made_up_pages import MENU, PAGES, A

PAGE_SCHEMA = "page_id long, html string, text string"


@pytest.fixture(scope="module")
def labeller(spark, medium):
    return fit_block_labeller(spark.read.parquet(f"{medium}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b><i>c</i>\n\td<br>e<br> <br>f<P>&lt;g &amp;amp; &#xE9;&nbsp;",
            ["a bc d e", "f", "<g &amp; é"],
        ),
        (
            '<script>"</p><p>"</SCRIPT >a<!-- <p>no --><a title="1 > 0">b</a> < c<style>p{}',
            ["ab < c"],
        ),
        ("<title>t</title><svg/>a<svg><text>no</text></svg><?php ?></>b<div", ["ab"]),
        (
            f"&#{'0' * 5000}65;&#{'9' * 5000};<!-- never closed <p>no",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
        ("<a href='never closed>a<p>b", ["a", "b"]),
    ],
    ids=["inline", "unshown", "foreign", "numbers", "quote"],
)
def test_parse_blocks(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_paths_are_correct_with_missing_and_unmatched_end_tags():
    page = '<ul id="mainMenu2"><li><a>1<li>2<ol><li>3</ol></ul></div><p><b>4<p style="display: none">5<div>6</b>'
    assert [block.leaves[0].path for block in parse_blocks(page)] == [
        ("ul", ".main", ".menu", "li", "a"),
        ("ul", ".main", ".menu", "li"),
        ("ul", ".main", ".menu", "li", "ol"),
        ("p", "b"),
        ("p", "hidden"),
        ("div",),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </table> <a> </a> <div> </div> <br> <h1> </body> x y".split()
        )
    )
)
def test_parsing_malformed_html_preserves_text_and_order(tokens):
    parsed_text = "".join(block.text for block in parse_blocks("".join(tokens)))
    assert parsed_text.replace(" ", "") == "".join(
        token for token in tokens if len(token) == 1
    )


def test_random_layout_contains_article_lines_as_blocks():
    for seed in range(200):
        layout = RandomLayout(
            "a <b> c&d e".split() + generate_text(seed, 50).split(), seed
        )
        blocks = (block.text for block in parse_blocks(layout.html))
        assert all(line in blocks for line in layout.text.splitlines())


def test_lstm_matches_reference_and_passes_gradient_check():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1])
    weights = [rng.normal(size=param.shape) for param in lstm.init_weights(7, 3, rng)]
    features = SparseRows(np.full(10, 2), rng.integers(7, size=20), rng.random(20))
    inputs = (
        (weights[0][features.columns] * features.values[:, None])
        .reshape(10, 2, 3)
        .sum(axis=1)
    )
    expected = np.full(10, weights[5][0])
    for sequence in np.split(np.arange(10), np.cumsum(lengths)):
        for direction, steps in enumerate([sequence, sequence[::-1]]):
            hidden = cell = np.zeros(3)
            for t in steps:
                gates = (
                    inputs[t] @ weights[1][direction]
                    + hidden @ weights[2][direction]
                    + weights[3][direction]
                ).reshape(4, 3)
                input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-gates[:3]))
                cell = forget_gate * cell + input_gate * np.tanh(gates[3])
                hidden = output_gate * np.tanh(cell)
                expected[t] += (inputs[t] + hidden) @ weights[4][direction, :, 0]
    logits, backward = lstm.run(weights, features, lengths)
    assert logits == pytest.approx(expected)

    grad_logits = rng.normal(size=10)
    for i, gradient in enumerate(backward(grad_logits)):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_logits, _ = lstm.run(
            [*weights[:i], weights[i] + delta, *weights[i + 1 :]], features, lengths
        )
        assert (perturbed_logits - logits) @ grad_logits == pytest.approx(
            np.vdot(gradient, delta), rel=1e-3
        )


def test_extracts_articles_when_trained_on_small_sample_of_pages(spark, medium):
    data_dir = medium.replace("sf0.01", "sf0.1")
    actual = collect_by_id(page_texts(spark, data_dir), "page_id")
    exact_matches = []
    for page in spark.read.parquet(f"{data_dir}/pages.parquet").collect():
        fragments = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n".join(filter(None, lines))
        exact_matches.append(
            actual[page.page_id] == (page.page_id, page.url, text, len(text))
        )
    assert (
        len(actual) == len(exact_matches) > 9 * LabellerConfig().sample_pages
        and np.mean(exact_matches) > 0.999
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_articles_from_handwritten_layouts(labeller, name):
    page, lines = PAGES[name]
    assert labeller.main_texts([page]) == ["\n".join(lines)]


def test_block_label_depends_on_page_context(labeller):
    block = f"<div><p>{generate_text(0, 12)}</p></div>"
    links = f"<div><ul>{MENU}</ul></div>"
    article = f"<div><h1>{generate_text(1, 6)}</h1>{f'<p>{A}</p>' * 3}</div>"
    inside, outside = labeller.main_texts(
        [links + article + block + f"<p>{A}</p>" * 3 + links, article + links + block]
    )
    assert generate_text(0, 12) in inside and generate_text(0, 12) not in outside


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(spark, labeller):
    paragraphs = [generate_text(seed, 30) for seed in range(5000)]
    long = f"<nav><ul>{MENU}</ul></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>The end</footer>"
    nested = "<article>" + "<div><span>" * 20_000 + f"<p>{A}"
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, f"<p>{A}", None),
        (3, long, ""),
        (3, long, ""),
        (4, nested, ""),
    ]
    pages = create_local_df(spark, rows, PAGE_SCHEMA)
    text = "\n".join(paragraphs)
    assert extract_main_text(pages, labeller).collect() == [
        (1, ""),
        (2, ""),
        (None, A),
        (3, text),
        (3, text),
        (4, A),
    ]
    assert extract_main_text(pages.limit(2), labeller).collect() == [(1, ""), (2, "")]
    empty_input_labeller = fit_block_labeller(
        pages.limit(0), settings=LabellerConfig(layouts=32)
    )
    assert extract_main_text(pages.limit(0), empty_input_labeller).collect() == []


def test_learns_custom_layout_from_labelled_pages(spark):
    def make_page(seed):
        article = generate_text(seed, 40)
        boilerplate = generate_text(seed + 5000, 40)
        blocks = [
            f'<p class="zeile">{article}</p>',
            f'<p class="hinweis">{boilerplate}</p>',
        ]
        return seed, f"<article>{''.join(blocks[:: (-1) ** seed])}</article>", article

    labelled = create_local_df(spark, map(make_page, range(1, 250)), PAGE_SCHEMA)
    model = fit_block_labeller(
        labelled.limit(0), labelled, LabellerConfig(layouts=1024)
    )
    _, pages, articles = zip(*map(make_page, range(1000, 1020)))
    assert model.main_texts(pages) == list(articles)
