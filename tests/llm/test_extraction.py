"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import itertools
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import extraction, layouts
from adtally.llm.dom import Forest
from tests.llm.corpus import PAGES_SCHEMA, prose, table
from tests.support import assert_same_rows

TITLE = prose(1, 6)
FIRST = prose(2, 70) + "."
SECOND = prose(3, 45) + "."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 1)}</a>' for n in range(6))
    + "</ul>"
)
BLURB = prose(4, 25) + "."
REPLIES = "".join(
    f'<div class="k2"><div>{prose(n, 2)}</div><p>{prose(n, 80)}.</p></div>'
    for n in range(10, 15)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>"
    f"<aside><p>{BLURB}</p></aside></main><footer>{BLURB}</footer>",
    "named boxes": f'<div id="topMenu">{MENU}</div><div class="cookie-bar">{BLURB}<button>OK</button></div>'
    f'<div class="page has-sidebar"><div class="post">{ARTICLE}</div><div class="sidebar"><p>{BLURB}</p></div></div>',
    "unnamed boxes": f"<div>{MENU}</div><div><div>{ARTICLE}</div><div><h3>Talk</h3>{REPLIES}</div></div>"
    f"<div>{BLURB}</div>",
    "comments inside": f'<nav>{MENU}</nav><article>{ARTICLE}<section id="comments">{REPLIES}</section></article>',
    "advert inside": f'<article><h1>{TITLE}</h1><p>{FIRST}</p><div class="ad">{BLURB}</div><p>{SECOND}</p>'
    f"<form><p>{BLURB}</p><input></form></article>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{BLURB}</table>",
    "bare": ARTICLE,
}
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <a> </a> <li> <td> <h1> </h2> <svg> <input> <br> x < &".split()


@pytest.fixture(scope="module")
def trees(spark):
    return extraction.train_extractor(
        layouts.generate_example_pages(spark, extraction.MAX_TRAINING_PAGES)
    )


def blocks(page):
    return [node.text for node in Forest([page]).nodes if node.text]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P>a<b>b</b> \n c<br>d<p>e<br> <br>f", ["ab c d", "e", "f"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;x &unknown; 1 < 2",
            ["<b> &amp; éé x &unknown; 1 < 2"],
        ),
        (
            '<script>s = "</p><p>x"</script><style>p{}</style><!-- <p>y --><title>t</title>z',
            ["z"],
        ),
        (
            "<div title='a > b' class=x>in</div>out<span hidden>no</span><div style='display: none'>no",
            ["in", "out"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><select><option>no</select><svg/>d",
            ["a", "b", "c", "d"],
        ),
        ("<b><p>bold</b> plain</p><p>cut <a href='x", ["bold plain", "cut"]),
        ("a<!-- never closed <p>b", ["a"]),
        (
            "<p>a <svg><g><text>no</text></g></svg><x-y>b</x-y> c<p hidden>no<p>d</p><x-y>e</x-y>f",
            ["a b c", *"def"],
        ),
        ("&#" + "9" * 5000 + "; &#0000000000065;", ["\ufffd A"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(page, expected):
    assert blocks(page) == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_malformed_html_parses_to_valid_tree(trees, tokens):
    forest = Forest(["".join(tokens)] * 2)
    for index, node in enumerate(forest.nodes):
        assert (
            index in forest.roots
            or node.parent < index < forest.ends[index] <= forest.ends[node.parent]
        )
    first, second = extraction.predict_main_texts(["".join(tokens)] * 2, trees)
    assert first == second


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-9, 9)), min_size=1, max_size=8)
)
def test_decode_finds_highest_scoring_consistent_labels(nodes):
    parents = [
        raw_parent % index if index else -1
        for index, (raw_parent, _) in enumerate(nodes)
    ]
    scores = [score for _, score in nodes]

    def is_consistent(labels):
        labels_by_parent = [
            [labels[child] for child, parent in enumerate(parents) if parent == n]
            for n in range(len(labels))
        ]
        return all(
            any(child_labels) == label
            for label, child_labels in zip(labels, labels_by_parent)
            if child_labels
        )

    candidates = filter(
        is_consistent, itertools.product([False, True], repeat=len(nodes))
    )
    decoded = extraction.decode(parents, scores)
    assert is_consistent(decoded)
    assert sum(itertools.compress(scores, decoded)) == max(
        sum(itertools.compress(scores, labels)) for labels in candidates
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(trees, layout):
    assert extraction.predict_main_texts([LAYOUTS[layout]], trees) == [
        f"{TITLE}\n{FIRST}\n{SECOND}"
    ]


def test_exact_match_rate_on_held_out_layouts(trees):
    pages = [layouts.generate_example_page(seed) for seed in range(10_000, 10_400)]
    predictions = extraction.predict_main_texts([page["html"] for page in pages], trees)
    assert sum(
        text == page["text"] for text, page in zip(predictions, pages)
    ) >= 0.88 * len(pages)


def test_extracted_text_matches_article_element_on_sample_pages(
    spark, trees, medium_data
):
    expected = []
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        extraction.extract_main_text(
            spark.read.parquet(f"{medium_data}/pages.parquet"), trees
        ),
        expected,
    )


def test_extraction_handles_edge_case_pages(spark, trees):
    paragraphs = [prose(n, 40) + " 🙂." for n in range(6000)]
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", ARTICLE),
        (None, "u", ARTICLE),
        (4, "u", "<div>" * 50_000),
    ]
    pages.append((5, "u", f"<nav>{MENU}</nav><article><p>" + "<p>".join(paragraphs)))
    texts = ["", "", *[f"{TITLE}\n{FIRST}\n{SECOND}"] * 2, "", "\n".join(paragraphs)]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(pages, texts)
    ]
    assert_same_rows(
        extraction.extract_main_text(table(spark, PAGES_SCHEMA, pages), trees), expected
    )
    assert (
        extraction.extract_main_text(table(spark, PAGES_SCHEMA, []), trees).count() == 0
    )
