"""Extract the main text of web pages using a graphical model over each page's HTML tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import bounded_sample
from starloom.llm.html_tree import Tree, parse_page
from starloom.llm.page_layouts import generate_synthetic_page
from starloom.llm.texts import iter_chunk_slices, iter_texts, sizes_to_offsets
from starloom.llm.tree_model import (
    CLUTTER,
    CONTENT,
    FRAME,
    Forest,
    content_marginals,
    fit_weights,
)

_STATES = {"content": CONTENT, "clutter": CLUTTER}
_CLUTTER_KINDS = ("menu", "footer", "aside", "form", "control")


@dataclass(frozen=True)
class ExtractionSettings:
    """Training settings for the extractor. Extraction itself has no page size limit.

    Training uses up to ``sample_pages`` input pages of at most ``sample_page_bytes`` each, plus
    ``starter_pages`` synthetic pages from :mod:`starloom.llm.page_layouts`.
    """

    sample_pages: int = 100
    sample_page_bytes: int = 500_000
    starter_pages: int = 600
    penalty: float = 0.1
    iterations: int = 80


def train_extractor(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> np.ndarray:
    """Fit the model weights on a bounded sample of rows with ``page_id`` and ``html``.

    Labels come from ``data-starloom="content"`` and ``"clutter"`` attributes. Without those, labels
    are inferred from the markup if the page has exactly one ``<article>`` outside its menus and
    sidebars. All other pages are excluded from training.
    """
    small_pages = pages.filter(F.octet_length("html") <= settings.sample_page_bytes)
    sample = bounded_sample(
        small_pages.select("page_id", "html"), settings.sample_pages, "page_id"
    )
    trees = [
        *_parse_pages(sample.toArrow()["html"].combine_chunks()),
        *(
            parse_page(generate_synthetic_page(seed))
            for seed in range(settings.starter_pages)
        ),
    ]
    labelled = [(tree, states) for tree in trees if (states := infer_node_states(tree))]
    if not labelled:
        raise ValueError("There is no labelled page to learn from")
    trees, states = zip(*labelled)
    forest = Forest.of(trees)
    return fit_weights(
        forest, np.concatenate(states), settings.penalty, settings.iterations
    )


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Replace ``html`` with the ``text`` of blocks whose content probability exceeds ``threshold``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Null, empty and malformed pages yield any recoverable text, or "". Each row is
    processed independently and in full. Other columns are preserved, except that an existing
    ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text", _main_text_column(F.col("html"), weights, threshold)
    ).drop("html")


def infer_node_states(tree: Tree) -> list[int] | None:
    """Infer node states from labels, falling back to markup. Return None if neither is usable."""
    if any(label in _STATES for label in tree.labels):
        return _propagate_states(tree, [_STATES.get(label) for label in tree.labels])
    states: list[int] = []
    for parent, kind, (hint, _) in zip(tree.parents, tree.kinds, tree.hints):
        parent_state = states[parent] if states else FRAME
        is_content_header = parent_state == CONTENT and hint in (None, "header")
        if (
            kind in _CLUTTER_KINDS
            or (hint or kind == "header")
            and not is_content_header
        ):
            states.append(CLUTTER)
        else:
            states.append(
                CONTENT if kind == "article" and parent_state == FRAME else parent_state
            )
    return (
        states
        if list(zip(tree.kinds, states)).count(("article", CONTENT)) == 1
        else None
    )


def _propagate_states(tree: Tree, explicit_states: list[int | None]) -> list[int]:
    states = [FRAME]
    for parent, explicit_state in zip(tree.parents[1:], explicit_states[1:]):
        states.append(states[parent] if explicit_state is None else explicit_state)
    return states


def _main_text_column(html: Column, weights: np.ndarray, threshold: float) -> Column:
    @F.arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        texts = []
        for chunk in iter_chunk_slices(pages):
            trees = list(_parse_pages(pages[chunk]))
            is_content = content_marginals(Forest.of(trees), weights) > threshold
            page_masks = np.split(
                is_content, sizes_to_offsets([len(tree.texts) for tree in trees])[1:-1]
            )
            for tree, mask in zip(trees, page_masks):
                texts.append(
                    " ".join(filter(None, compress(tree.texts, mask.tolist())))
                )
        return pa.array(texts, pa.string())

    return extract_text(html)


def _parse_pages(pages: pa.Array) -> Iterator[Tree]:
    return (parse_page(html.decode(errors="replace")) for html in iter_texts(pages))
