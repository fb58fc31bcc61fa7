"""Tests for main-text extraction. The pages defined here are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from cutsmith.llm import queries
from cutsmith.llm.crf import LinearChainCRF, fit_crf
from cutsmith.llm.extraction import extract_main_text, train_extractor
from cutsmith.llm.page_blocks import extract_leaf_blocks
from cutsmith.llm.page_layouts import made_up_page, generate_training_pages
from cutsmith.runtime import literal_table
from tests.llm.support import make_prose, read_column_pairs
from tests.support import collect_sorted_rows

ARTICLE = ["A made-up headline", make_prose(30, 1), "Short one.", make_prose(25, 2)]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = '<ul><li><a href="/">Home</a><li><a href="/x">World news</a></ul>'
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<aside><p>{make_prose(40, 3)}</p></aside><section id=comments><h2>Comments</h2>"
    f"<article><p>{make_prose(200, 4)}</p></article></section></main><footer>© Us</footer>",
    f"<div class='cookie-banner'><p>{make_prose(30, 5)}</p><button>OK</button></div><div id=topMenu>{LINKS}</div>"
    f"<div class='post-body'>{BODY}<div class='ad-slot'>{make_prose(9, 6)}</div><form><p>Join us now.</p></form></div>"
    f"<div class=comment><div class=content><p>{make_prose(90, 7)}</p></div></div>",
    f"<div>{LINKS}</div><div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div></div><div>© 2031 Nobody</div>",
    f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>© Nobody</table>",
    f"<form><div class=menu>{LINKS}</div><div id=content>{BODY}</div><div class=footer>{make_prose(9, 8)}</div></form>",
    f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<footer>Filed under misc.</footer></article>",
    f"<article class='post category-social'>{BODY}</article><div>{make_prose(8, 9)}</div>",
    f"<div>{make_prose(8, 9)}</div><article class='story sponsored'>{BODY}</article>",
]


def pages(spark, *sources):
    return literal_table(
        spark, enumerate(sources), "page_id long, html string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_training_pages(pages(spark)))


def extract_texts(spark, model, *sources):
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, *sources), model), "page_id", "text"
        )
    ]


def test_query_extracts_article_from_each_page(spark, data_dir):
    expected = []
    for page_id, source in sorted(read_column_pairs(data_dir, "pages", "html")):
        parts = (
            re.split(
                "</?(?:p|h1)>", source.split("<article>")[1].split("</article>")[0]
            )
            if source
            else []
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, text, len(text)))
    assert (
        collect_sorted_rows(
            queries.page_texts(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_hand_written_layouts(spark, model):
    assert extract_texts(spark, model, *LAYOUTS) == ["\n\n".join(ARTICLE)] * len(
        LAYOUTS
    )


def test_held_out_layouts(spark, model):
    sources, articles = zip(*map(made_up_page, range(10_000, 10_300)))
    actual, expected = (
        {
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (extract_texts(spark, model, *sources), articles)
    )
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_blocks_exclude_markup_and_hidden_text():
    source = """<title>no</title><script>if (a < b) "</p>no"</script><style>p {}</style><!-- <p>no -->
        <P TITLE="a > b">one&nbsp;&amp;\n <b>t</b>wo<br>&#233;&lt;i&gt;
        <p hidden>no<div style="display: none"><p>no</div>
        <![odd]><ul><li>three<li><a href=x>four</a></ul></span></div>five"""
    blocks = extract_leaf_blocks(source)
    assert [block.text for block in blocks] == [
        "one & two é<i>",
        "three",
        "four",
        "five",
    ]
    assert (blocks[2].link_chars, blocks[2].element.tags) == (4, {"ul", "li"})


def test_blocks_exclude_inline_ads_and_hidden_elements():
    source = """<p>one <span class="ad"><span>no</span> no</span><b hidden>no</b><img hidden>two
        <svg><svg>no</svg><text>no</text></svg> three <i hidden>never closed<p>four <a class=sponsor>no</p>five"""
    assert [block.text for block in extract_leaf_blocks(source)] == [
        "one two three",
        "four",
        "five",
    ]


def test_comments_only_page_yields_empty_text(spark, model):
    comments = f"<p>{make_prose(30, 1)}</p><p>{make_prose(40, 2)}</p>"
    sources = [
        f"<div class=comments>{comments}</div>",
        f"<nav>{LINKS}</nav><div id=replies><div>{comments}</div></div>",
    ]
    assert extract_texts(spark, model, *sources) == ["", ""]


def test_block_is_excluded_when_scores_tie():
    assert LinearChainCRF({"sure": 1}, [[0, 0], [0, 0]]).decode(
        [["tied"], ["sure"], ["tied"]]
    ) == [False, True, False]


def test_training_does_not_split_long_sequences():
    model = fit_crf(
        [[(["opens"], True), *[(["plain"], True)] * 500], [(["plain"], False)] * 20]
    )
    assert model.decode([["plain"]] * 20) == [False] * 20


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for length in range(8):
        model = LinearChainCRF(
            {str(i): rng.normal() for i in range(length)}, rng.normal(size=(2, 2))
        )
        scores = {
            labels: np.dot(labels, list(model.weights.values()))
            + sum(model.steps[a][b] for a, b in pairwise((0, *labels)))
            for labels in product((0, 1), repeat=length)
        }
        assert tuple(model.decode([name] for name in model.weights)) == max(
            scores, key=scores.get
        )


def test_training_learns_label_transitions():
    sequences = [
        [(["opens"], True), *[(["plain"], True)] * 3],
        [(["closes"], False), *[(["plain"], False)] * 3],
    ] * 20
    model = fit_crf(sequences)
    assert [
        model.decode([[first], ["plain"], ["plain"]]) for first in ("opens", "closes")
    ] == [[True] * 3, [False] * 3]


def test_edge_case_rows(spark, model):
    paragraphs = [make_prose(12, seed) for seed in range(5_000)]
    sources = [
        None,
        "",
        "<<>&",
        f"<nav>{LINKS}</nav>",
        "<div>" * 20_000 + "<article><p>" + "<p>".join(paragraphs),
    ]
    texts = extract_texts(spark, model, *sources)
    assert texts[:2] + texts[3:] == ["", "", "", "\n\n".join(paragraphs)]
    duplicate_pages = pages(spark, LAYOUTS[0], LAYOUTS[0]).selectExpr(
        "NULL AS page_id", "html", "1 AS text"
    )
    assert (
        collect_sorted_rows(extract_main_text(duplicate_pages, model), "text")
        == [("\n\n".join(ARTICLE),)] * 2
    )
    assert extract_texts(spark, model) == []
