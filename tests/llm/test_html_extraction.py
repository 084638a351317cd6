import html
import re
from itertools import product

import numpy as np
import pytest

from starloom.llm import jobs, tree_model
from starloom.llm.html_extraction import (
    ExtractionSettings,
    extract_main_text,
    infer_node_states,
    train_extractor,
)
from starloom.llm.html_tree import parse_page
from starloom.llm.page_layouts import generate_synthetic_page
from starloom.llm.tree_model import CONTENT, FRAME, Forest
from tests.llm.corpus import make_prose, with_conflicting_columns
from tests.support import create_dataframe, read_output_table, collect_sorted_rows

# All pages defined in this file are synthetic.
PAGES_SCHEMA = "page_id bigint, html string"
ONE = make_prose(1, 6)
TWO = make_prose(2, 4)
NOISE = make_prose(3, 5)
STORY = f"<h1>Big news</h1><p>{ONE}</p><p>{TWO}</p>"
STORY_TEXT = f"Big news {ONE} {TWO}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/c">Contact</a></ul>'
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{STORY}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "named boxes": f'<div id="top">{NAV_LINKS_HTML}</div><div class="cookieBanner">{NOISE}<button>OK'
    f'</button></div><div id="page"><div class="post-body">{STORY}</div>'
    f'<div id="sidebar">{NOISE}</div></div>',
    "nameless boxes": f"<div>{NAV_LINKS_HTML}</div><div><div>{STORY}</div></div><div>{NAV_LINKS_HTML}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{STORY}</table><p class=copyright>{NOISE}",
    "long thread": f"<article>{STORY}</article><section id=comments><h2>Replies</h2>"
    + f"<article><p>{NOISE}</p></article>" * 300
    + "</section>",
    "nameless thread": f"<div class=k1>{NAV_LINKS_HTML}</div><div class=k2><div class=k3>{STORY}</div>"
    + "<div class=k4><h3>What readers say</h3>"
    + f"<div class=k5><span>A reader, two days ago</span><p>{NOISE}</p></div>" * 6
    + "</div></div>",
    "clutter inside": f'<article><h1>Big news</h1><p>{ONE}</p><div class="ad-slot">{NOISE}</div>'
    f"<p>{TWO}</p><form><p>{NOISE}</p><input></form><div class=share>{NAV_LINKS_HTML}</div>"
    f'<div class="comments"><p>{NOISE}</p></div></article>',
    "misleading wrappers": f'<form id="all"><div class="has-sidebar"><nav>{NAV_LINKS_HTML}</nav>'
    f"<article>{STORY}</article><aside>{NOISE}</aside></div></form>",
    "unseen parts": f'<head><title>T</title><style>p{{}}</style><script>x="</p>"</script></head>'
    f"<article>{STORY}<!-- {NOISE} --><div hidden><div>x</div>y</div><noscript>z</noscript><![x]>",
    "unclosed unseen parts": f"<nav><span hidden>x{NAV_LINKS_HTML}</nav><article><p hidden>y{STORY}",
    "bare": STORY,
    "cut off": f"<nav>{NAV_LINKS_HTML}</nav><article>{STORY}<div cla",
}


def extract_texts(spark, weights, pages):
    pages_df = with_conflicting_columns(
        create_dataframe(spark, list(enumerate(pages)), PAGES_SCHEMA)
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, weights), "page_id", "text"
        )
    ]


@pytest.fixture(scope="module")
def weights(spark):
    return train_extractor(
        create_dataframe(spark, [(None, None), (1, ""), (1, "")], PAGES_SCHEMA)
    )


def test_extracts_article_from_handwritten_layouts(spark, weights):
    actual = dict(zip(LAYOUTS, extract_texts(spark, weights, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, STORY_TEXT)


def test_article_in_divs_or_under_byline_is_not_classified_as_comments(spark, weights):
    bodies = [
        f"<div><div>Part one</div><p>{ONE}</p><h2>Part two</h2><p>{TWO}</p></div>",
        f"<div><h2>Part one</h2><p>{ONE}</p></div><div><h2>Part two</h2><p>{TWO}</p></div>",
    ]
    pages = [
        f"<div>{NAV_LINKS_HTML}</div><div><h1>Big news</h1>{body}</div>"
        for body in bodies
    ]
    assert (
        extract_texts(spark, weights, pages)
        == [f"Big news Part one {ONE} Part two {TWO}"] * 2
    )


def test_classifies_held_out_pages_accurately(weights):
    trees = [
        parse_page(generate_synthetic_page(seed)) for seed in range(10_000, 10_300)
    ]
    is_content = np.concatenate([infer_node_states(tree) for tree in trees]) == CONTENT
    text_lengths = [len(text) for tree in trees for text in tree.texts]
    is_correct = (
        tree_model.content_marginals(Forest.of(trees), weights) > 0.5
    ) == is_content
    assert np.average(is_correct, weights=text_lengths) > 0.98


def test_decodes_entities_and_normalizes_whitespace(spark, weights):
    body = "<p> A&amp;B\n\t&lt;i&gt; caf&eacute;&#33; un<b>bro</b>ken<br>next&nbsp;one<p>last"
    page = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1>{body}</article>"
    assert extract_texts(spark, weights, [page]) == [
        "Title A&B <i> café! unbroken next one last"
    ]


def test_extracts_edge_case_pages_without_truncation(spark, weights):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Long</h1>{'<p>Yes.' * 30_000}</article>"
    nested_page = f"<article>{STORY}{'<div>' * 3_000}"
    actual = extract_texts(
        spark,
        weights,
        [None, "", f"<nav>{NAV_LINKS_HTML}</nav>", long_page, nested_page, ONE],
    )
    assert actual == ["", "", "", "Long" + " Yes." * 30_000, STORY_TEXT, ONE]
    assert extract_texts(spark, weights, []) == []


def test_training_labels_override_tag_and_class_semantics(spark):
    template = '<div class="ad"{}>{}</div><article{}><p>{}</p></article>'
    labeled_page = template.format(
        ' data-starloom="content"', ONE, ' data-starloom="clutter"', TWO
    )
    pages_df = create_dataframe(
        spark, [(n, labeled_page) for n in range(5)], PAGES_SCHEMA
    )
    weights = train_extractor(pages_df, ExtractionSettings(starter_pages=0))
    assert (
        extract_texts(spark, weights, [template.format("", NOISE, "", TWO)] * 2)
        == [NOISE] * 2
    )
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(pages_df.limit(0), ExtractionSettings(starter_pages=0))


def test_message_passing_matches_brute_force_enumeration():
    forest = Forest.of([parse_page("<div>a<p>b</p></div>"), parse_page("c")])
    n_nodes = len(forest.parents)
    potentials = np.random.default_rng(1).uniform(0.1, 3, (3, 3, n_nodes))
    expected = np.zeros_like(potentials)
    normalizer = 0
    for states in product(range(3), repeat=n_nodes):
        indices = np.array([*states, FRAME])[forest.parents], states, range(n_nodes)
        expected[indices] += potentials[indices].prod()
        normalizer += potentials[indices].prod()
    pairwise_marginals, log_normalizer = tree_model.sum_product(forest, potentials)
    np.testing.assert_allclose(pairwise_marginals, expected / normalizer)
    assert log_normalizer == pytest.approx(np.log(normalizer))


def test_gradient_matches_finite_differences():
    tree = parse_page(generate_synthetic_page(1))
    data = Forest.of([tree]), np.array(infer_node_states(tree))
    point, direction = np.random.default_rng(1).normal(
        0, 0.3, (2, *tree_model.WEIGHT_SHAPE)
    )
    _, gradient = tree_model.negative_log_likelihood(*data, point)
    loss_plus, _ = tree_model.negative_log_likelihood(*data, point + 1e-6 * direction)
    loss_minus, _ = tree_model.negative_log_likelihood(*data, point - 1e-6 * direction)
    assert (gradient * direction).sum() == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-5
    )


def test_job_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page in read_output_table(sample_dir, "pages").itertuples():
        article = re.search("<article>(.*?)(</article>|$)", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_rows(jobs.extract_page_text(spark, sample_dir)) == sorted(
        expected
    )
