"""A tree-structured conditional random field, vectorized over the nodes of many HTML pages.

Each node is labeled FRAME (surrounding the article), CONTENT or CLUTTER. The potential between a
node and its parent has two terms. The transition term is a distribution over the node's state given
the parent's, computed from the node's features. The evidence term scores a text node's own state,
weighted by its fraction of the page text, so that a thousand paragraphs count no more than ten do.
Sum-product message passing propagates evidence up the tree and context down.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np

from starloom.llm.html_tree import HINTS, KINDS, TEXT, Tree
from starloom.llm.optimize import minimize
from starloom.llm.texts import sizes_to_offsets, offsets_to_group_ids

FRAME, CONTENT, CLUTTER = range(3)

_KIND_TO_INDEX = {kind: index for index, kind in enumerate(KINDS)}
_HINT_TO_INDEX = {hint: index for index, hint in enumerate([None, *HINTS])}
_LENGTH_BIN_EDGES = (1, 15, 40, 100, 300, 1000)
_LINK_DENSITY_BIN_EDGES = (0.01, 0.25, 0.5, 0.8)
_SHARE_BIN_EDGES = (0.02, 0.1, 0.3, 0.6, 0.9)
# A node's relation to a landmark: none on the page, before, ancestor, self, descendant, after.
_N_RELATIONS = 6
# A post starts with a byline: text shorter than this that is neither a heading nor a paragraph.
_BYLINE_CHARS = 60
_POST_BIN_EDGES = (1, 2)
# Cardinality of each feature, in the order used by :meth:`Forest.of`.
_FEATURE_SIZES = (
    len(KINDS),
    len(_HINT_TO_INDEX),
    2 * 2 * 2,
    2 * len(KINDS),
    2 * len(_HINT_TO_INDEX),
    2 * (len(_LENGTH_BIN_EDGES) + 1),
    2 * (len(_LINK_DENSITY_BIN_EDGES) + 1),
    2 * (len(_SHARE_BIN_EDGES) + 1),
    len(_SHARE_BIN_EDGES) + 1,
    _N_RELATIONS * _N_RELATIONS,
    _N_RELATIONS,
    2 * _N_RELATIONS * _N_RELATIONS,
    2 * 2 * (len(_POST_BIN_EDGES) + 1),
)
# Axes: parent state (plus a final entry for the evidence term), node state, feature value.
WEIGHT_SHAPE = (4, 3, sum(_FEATURE_SIZES))


@dataclass(frozen=True)
class Forest:
    """The concatenated nodes of several trees. The last axis of every array indexes the nodes."""

    parents: np.ndarray
    depths: np.ndarray
    shares: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> Forest:
        def concat_field(name: str) -> list:
            return list(chain.from_iterable(getattr(tree, name) for tree in trees))

        offsets = sizes_to_offsets([len(tree.kinds) for tree in trees])
        roots = offsets[offsets_to_group_ids(offsets)]
        depths = np.array(concat_field("depths"))
        parents = np.where(depths > 0, np.array(concat_field("parents")) + roots, -1)
        levels = _group_nodes_by_depth(depths)
        kinds = np.array([_KIND_TO_INDEX[kind] for kind in concat_field("kinds")])
        hints, has_content_hint = np.transpose(
            [
                (_HINT_TO_INDEX[hint], is_content)
                for hint, is_content in concat_field("hints")
            ]
        )

        def is_kind(*names: str) -> np.ndarray:
            return np.isin(kinds, [_KIND_TO_INDEX[name] for name in names])

        def sum_subtrees(values: np.ndarray) -> np.ndarray:
            totals = values.astype(float)
            for nodes in reversed(levels[1:]):
                np.add.at(totals, parents[nodes], totals[nodes])
            return totals

        def propagate_down(flags: np.ndarray) -> np.ndarray:
            flags = flags.copy()
            for nodes in levels[1:]:
                flags[nodes] |= flags[parents[nodes]]
            return flags

        def encode_relation(landmarks: np.ndarray) -> np.ndarray:
            has_landmark = sum_subtrees(landmarks) > 0
            n_seen = np.cumsum(landmarks)
            cases = [
                landmarks,
                propagate_down(landmarks),
                has_landmark,
                n_seen > n_seen[roots],
            ]
            return np.select([*cases, has_landmark[roots]], [3, 4, 2, 5, 1], 0)

        node_chars = np.array(list(map(len, concat_field("texts"))))
        node_link_chars = np.array(concat_field("link_chars"))
        chars = sum_subtrees(node_chars)
        non_link_chars = sum_subtrees(node_chars - node_link_chars)
        link_density = 1 - (non_link_chars + 1e-9) / (chars + 1e-9)
        page_non_link_chars = non_link_chars[roots].clip(min=1)
        is_passage = is_kind(TEXT, "paragraph", "heading", "headline")
        passage_chars = np.bincount(
            parents.clip(min=0), non_link_chars * is_passage, len(parents)
        )

        is_comment = hints == _HINT_TO_INDEX["comments"]
        is_aside = propagate_down(is_kind("aside", "menu", "footer") | is_comment)
        headline_relation = encode_relation(
            is_kind("headline") & ~is_aside & (link_density < 0.5)
        )
        article_relation = encode_relation(
            is_kind("article") & ~is_aside & (link_density < 0.5)
        )
        contains_article = np.isin(headline_relation, (2, 3)) | (article_relation == 2)
        has_paragraph = sum_subtrees(is_kind("paragraph") * non_link_chars) > 0
        is_titled = (headline_relation == 2) & has_paragraph
        innermost_titled_relation = encode_relation(
            is_titled & (sum_subtrees(is_titled) == 1)
        )
        has_headline_child = np.isin(
            np.arange(len(parents)), parents[headline_relation == 3]
        )

        text_indices = np.where(is_kind(TEXT), np.arange(len(kinds)), len(kinds) - 1)
        first_text_idx = np.minimum.accumulate(text_indices[::-1])[::-1]
        is_byline = (node_chars < _BYLINE_CHARS) & ~(is_passage | is_kind("cell"))[
            parents
        ]
        is_post = (
            is_kind("box", "item", "article")
            & is_byline[first_text_idx]
            & has_paragraph
        )
        is_post &= ~contains_article & (depths > 0)
        n_posts = np.bincount(parents[is_post], minlength=len(parents))

        feature_values = (
            kinds,
            hints,
            4 * has_content_hint + 2 * (hints > 0) + contains_article,
            2 * kinds + contains_article,
            2 * hints + contains_article,
            2 * np.digitize(chars, _LENGTH_BIN_EDGES) + is_passage,
            2 * np.digitize(link_density, _LINK_DENSITY_BIN_EDGES) + is_passage,
            2 * np.digitize(non_link_chars / page_non_link_chars, _SHARE_BIN_EDGES)
            + contains_article,
            np.digitize(passage_chars / page_non_link_chars, _SHARE_BIN_EDGES),
            _N_RELATIONS * headline_relation + article_relation,
            encode_relation(is_kind("main")),
            2 * (_N_RELATIONS * innermost_titled_relation + article_relation)
            + has_headline_child,
            4 * np.digitize(n_posts, _POST_BIN_EDGES) + 2 * is_post + contains_article,
        )
        features = (
            np.array(feature_values) + sizes_to_offsets(_FEATURE_SIZES)[:-1, None]
        )
        return cls(parents, depths, node_chars / chars[roots].clip(min=1), features)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        return _group_nodes_by_depth(self.depths)

    @cached_property
    def patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """The few distinct columns of ``features``, and each node's index into them."""
        feature_values = self.features - sizes_to_offsets(_FEATURE_SIZES)[:-1, None]
        codes = np.ravel_multi_index(tuple(feature_values), _FEATURE_SIZES)
        _, first_indices, pattern_ids = np.unique(
            codes, return_index=True, return_inverse=True
        )
        return self.features[:, first_indices], pattern_ids


def content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    pair_probs, _ = sum_product(forest, _compute_potentials(forest, weights)[0])
    return pair_probs[:, CONTENT].sum(axis=0)


def sum_product(forest: Forest, potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Compute the pairwise parent-node marginals and the log partition function.

    ``potentials`` is indexed by parent state, node state and node. A root's parent state is FRAME.
    """
    parents, levels = forest.parents, forest.levels
    log_incoming = np.zeros(potentials.shape[1:])
    pair_probs = np.empty_like(potentials)
    for nodes in reversed(levels):
        level_log_incoming = log_incoming[:, nodes]
        log_scale = level_log_incoming.max(axis=0)
        weighted = potentials[:, :, nodes] * np.exp(level_log_incoming - log_scale)
        message = weighted.sum(axis=1)
        pair_probs[:, :, nodes] = weighted / message[:, None]
        log_message = np.log(message) + log_scale
        if nodes is not levels[0]:
            for state in (FRAME, CONTENT, CLUTTER):
                np.add.at(log_incoming[state], parents[nodes], log_message[state])

    marginals = np.zeros((3, len(parents) + 1))
    marginals[FRAME, -1] = 1
    for nodes in levels:
        joint = pair_probs[:, :, nodes] * marginals[:, None, parents[nodes]]
        pair_probs[:, :, nodes], marginals[:, nodes] = joint, joint.sum(axis=0)
    return pair_probs, log_message[FRAME].sum()


def fit_weights(
    forest: Forest, states: np.ndarray, penalty: float, iterations: int
) -> np.ndarray:
    """Fit weights to the node ``states`` by maximum likelihood with an L2 ``penalty``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(forest, states, weights)
        return loss + penalty * (weights**2).sum() / 2, gradient + penalty * weights

    return minimize(objective, np.zeros(WEIGHT_SHAPE), iterations)


def negative_log_likelihood(
    forest: Forest, states: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of ``states`` and its gradient w.r.t. ``weights``."""
    potentials, transitions = _compute_potentials(forest, weights)
    residuals, log_partition = sum_product(forest, potentials)
    observed_idx = (
        np.append(states, FRAME)[forest.parents],
        states,
        np.arange(len(states)),
    )
    residuals[observed_idx] -= 1

    patterns, pattern_ids = forest.patterns
    node_grads = np.concatenate(
        [residuals, residuals.sum(axis=0, keepdims=True) * forest.shares]
    )
    logit_grads = np.array(
        [[np.bincount(pattern_ids, row) for row in rows] for rows in node_grads]
    )
    logit_grads[:3] -= logit_grads[:3].sum(axis=1, keepdims=True) * transitions
    gradient = np.zeros(WEIGHT_SHAPE)
    for index in np.ndindex(WEIGHT_SHAPE[:2]):
        feature_grads = np.tile(logit_grads[index], len(patterns))
        gradient[index] = np.bincount(patterns.ravel(), feature_grads, WEIGHT_SHAPE[2])
    return log_partition - np.log(potentials[observed_idx]).sum(), gradient


def _compute_potentials(
    forest: Forest, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's potentials and each feature pattern's transition probabilities."""
    patterns, pattern_ids = forest.patterns
    scores = np.exp(weights[:, :, patterns].sum(axis=2).clip(-100, 100))
    transitions = scores[:3] / scores[:3].sum(axis=1, keepdims=True)
    evidence = scores[3][:, pattern_ids] ** forest.shares
    return transitions[:, :, pattern_ids] * evidence, transitions


def _group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )
