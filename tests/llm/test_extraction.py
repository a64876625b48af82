"""All pages here are made up for the tests."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm import queries
from evenkeel.llm.extraction.boosting import BoostedTrees
from evenkeel.llm.extraction.dom import parse
from evenkeel.llm.extraction.features import Forest, node_features
from evenkeel.llm.extraction.layouts import generate_labelled_pages
from evenkeel.llm.extraction.main_text import (
    decode,
    default_model,
    extract_main_text,
    extract_main_text_batch,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import create_df, prose, read_parquet_rows, with_clashing_columns

SCHEMA = "page_id bigint, url string, html string"
BLOCKS = ["The title", prose(1, 60), "Short.", prose(2, 45), prose(3, 30)]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "<ul>" + '<li><a href="/x">Some page</a></li>' * 5 + "</ul>"
BOILERPLATE = f"<p>{prose(4, 50)}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><nav>{LINKS}</nav></header><main><article>
        <header>{TITLE}</header>{BODY}<footer>Filed under things</footer></article>
        <section id="comments"><h2>Replies</h2>{f"<article>{BOILERPLATE}</article>" * 9}</section>
        </main><aside>{BOILERPLATE}</aside><footer>{BOILERPLATE}</footer>""",
    "named": f"""<div class="cookie-banner">{BOILERPLATE}<button>OK</button></div>
        <div id="topNav">{LINKS}</div><div class="wrap has-sidebar"><div class="post-content">
        {TITLE}{BODY}</div><div class="sidebar">{BOILERPLATE}{LINKS}</div></div>
        <div class="comments">{f'<div class="comment"><b>Kim</b>{BOILERPLATE}</div>' * 4}</div>
        <div id="footer">All rights reserved.</div>""",
    "cluttered": f"""<article>{TITLE}<div class="share">{LINKS}</div><p>{BLOCKS[1]}</p>
        <div class="ad-slot">Buy more things today, while they last.</div><p>{BLOCKS[2]}</p>
        <aside>{BOILERPLATE}</aside><p>{BLOCKS[3]}</p><form><p>Sign up for our letters</p><input></form>
        <p>{BLOCKS[4]}</p><div class="related"><h3>More</h3>{LINKS}</div>
        <div id="comments">{BOILERPLATE * 3}</div></article>""",
    "anonymous": f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{TITLE}{BODY}
        </div><div class="x4"><h3>More</h3>{LINKS}</div></div><div>(c) Some company</div>""",
    "table": f"""<table><tr><td colspan=2>Site name<tr><td>{LINKS}<td>{TITLE}{BODY}
        <tr><td colspan=2>(c) Some company</table>""",
    "one form": f"<form><nav>{LINKS}</nav><div id=content>{TITLE}{BODY}</div><input></form>",
    "bare": TITLE + BODY,
}


def extract_text_runs(page):
    return [node.text for node in parse(page) if node.text]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    assert (
        extract_main_text_batch([LAYOUTS[layout]], default_model())[0].split("\n")
        == BLOCKS
    )


def test_error_rate_is_low_on_held_out_generated_layouts():
    forest = Forest([parse(page) for page in generate_labelled_pages(300, seed=1)])
    is_predicted_main = decode(forest, default_model().log_odds(node_features(forest)))
    is_main, char_counts = np.array(
        [(node.is_labelled_main, len(node.text)) for node in forest.nodes]
    ).T
    assert char_counts[is_predicted_main != is_main].sum() < 0.02 * char_counts.sum()


def test_decode_finds_most_likely_consistent_labelling():
    forest = Forest([parse("<div><p>a</p><div><p>b</p>c</div></div><p>d</p>")])
    labellings = np.array(list(product([False, True], repeat=len(forest.nodes))))
    consistent = labellings[(labellings <= labellings[:, forest.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(forest.nodes))):
        assert (
            decode(forest, log_odds) == consistent[(consistent @ log_odds).argmax()]
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3, 4000))
    labels = (features[0] > 0.25) ^ (features[1] > 0.75)
    trees = BoostedTrees.fit(features[:, :3000], labels[:3000], n_trees=20, depth=3)
    assert np.mean((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.97


@pytest.mark.parametrize(
    ("page", "runs"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp; &amp;lt; &#x41;&eacute; < d</p>",
            ["a bc &lt; Aé < d"],
        ),
        ("<p><b>a<br><p>b</p>c</div><li>d<li>e", ["a", "b", "c", "d", "e"]),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style>a<!-- <p>x -->b',
            ["ab"],
        ),
        ('<div>a <div hidden><p>x</div><i style="display: none">x</i>b</div>', ["a b"]),
        ('<![odd]><?php x ?><a title="1 > 0">a</a><svg><text>x</text></svg>', ["a"]),
    ],
)
def test_parsed_text_matches_browser_rendering(page, runs):
    assert extract_text_runs(page) == runs


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&;!-[]?=\"' #x1", "<p>", "</p>", "<li", "<td>", "<script>"]
        )
    )
)
def test_handles_malformed_html(fragments):
    (text,) = extract_main_text_batch(["".join(fragments)], default_model())
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_handles_edge_case_pages(session):
    long_blocks = [prose(n, 40) for n in range(5000)]
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{LINKS}</nav><footer>(c) Some company</footer>", ""),
        *[(3, "u", "<article><p>😀 é</p></article>", "😀 é")] * 2,
        (4, "u", "<div>" * 5000 + f"<article>{TITLE}{BODY}", "\n".join(BLOCKS)),
        (5, "u", "<article><p>" + "<p>".join(long_blocks), "\n".join(long_blocks)),
        (6, "u", f"<article><p>a &#{'9' * 5000}; b</p></article>", "a � b"),
    ]
    pages_df = with_clashing_columns(create_df(session, cases, SCHEMA))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(create_df(session, [], SCHEMA)).isEmpty()


def test_extracts_article_blocks_from_sample_pages(spark, medium_tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(block) for block in words if block)

    pages = read_parquet_rows(medium_tables, "pages")
    actual = queries.page_main_texts(spark, medium_tables).select("page_id", "text")
    assert_same_rows(
        actual, [(page["page_id"], extract_article(page["html"])) for page in pages]
    )
