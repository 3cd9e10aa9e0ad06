"""Language-independent categorical node features for the content model, based on markup, size and position."""

import numpy as np

from tabulark.llm.dom import HINT_NAMES, KIND_NAMES, Forest
from tabulark.llm.tree_model import Tree

VALUES_PER_FEATURE = 512
N_FEATURES = 13
LINK_DENSITY_EDGES = (0.01, 0.3, 0.6, 0.9)
PAGE_SHARE_EDGES = (0.02, 0.1, 0.3, 0.6, 0.9)
LENGTH_EDGES = (1, 12, 30, 80, 200, 600)

_IS_ANCHOR = 1


class Layout:
    """The nodes of a forest as arrays, with the subtree aggregates used to compute features."""

    def __init__(self, forest: Forest):
        self.tree = Tree(np.array(forest.parent), np.array(forest.depth))
        self.kind = np.array(forest.kind)
        self.hint, self.doubt, self.named, self.has_name = map(
            np.array, zip(*forest.purpose)
        )
        self.page = np.searchsorted(
            forest.roots, np.arange(len(self.kind)), side="right"
        )
        self.own_chars = np.fromiter(map(len, forest.text), np.int64)
        self.own_prose = self.own_chars - np.array(forest.link_chars)
        node_stats = np.column_stack(
            [
                np.ones_like(self.kind),
                self.own_chars,
                self.own_prose,
                self.is_a("title"),
            ]
        )
        self.size, self.chars, self.prose, self.titles = self.tree.sum_below(
            node_stats
        ).T

    def is_a(self, *kinds: str) -> np.ndarray:
        """Return a mask of the nodes matching any of `kinds`."""
        return np.isin(self.kind, [KIND_NAMES.index(kind) for kind in kinds])

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into the model weights for each node and feature, and each node's evidence weight.

        The descendants of a node flagged as boilerplate share a total weight of 1. Otherwise a large number of reader
        comments would outweigh the markup that identifies them as comments.
        """
        parent = self.tree.parent
        is_text = self.is_a("text")
        has_content_markup = self.is_a("article", "main") | self.named & (
            self.hint == 0
        )
        in_content_markup = self.tree.sum_above(has_content_markup) > 0
        is_flagged = self._flagged(has_content_markup, in_content_markup)
        in_flagged = self.tree.sum_above(is_flagged) > 0
        page_share = self._page_share(self.own_prose * ~in_flagged)
        densest_relation, title_relation = map(
            self._relation, self._anchor_scores(in_flagged, in_content_markup)
        )
        title_relation = np.where(title_relation > 0, title_relation, densest_relation)

        link_density_bin = np.digitize(
            1 - self.prose / np.maximum(self.chars, 1), LINK_DENSITY_EDGES
        )
        length_bin = np.digitize(self.chars, LENGTH_EDGES)
        is_compound = self.is_a("box", "section", "item", "article") & (self.size > 3)
        n_compounds = np.minimum(
            np.bincount(parent, is_compound, len(parent)), 3
        ).astype(np.int64)
        in_article = self.tree.sum_above(self.is_a("article")) > 0
        outside_article = ~in_article & (
            np.bincount(self.page, in_article & (title_relation == _IS_ANCHOR))[
                self.page
            ]
            > 0
        )
        starts_with_heading = (self.size > 1) & np.roll(self.is_a("heading"), -1)
        has_flagged_descendant = self.tree.sum_below(is_flagged) > is_flagged
        flag_category = np.where(is_flagged, 1 + self.doubt, 0)
        values = [
            self.kind * 4 + np.where(outside_article, 2, in_content_markup),
            ((self.hint * 2 + self.named) * 2 + self.has_name) * 4
            + is_flagged * 2
            + (self.titles > 0),
            self.kind * 16 + self.kind[parent],
            self.kind * 8 + length_bin,
            self.kind * 8 + link_density_bin,
            np.digitize(page_share, PAGE_SHARE_EDGES) * 8
            + (self.titles > 0) * 4
            + is_text * 2
            + (self.size > 2),
            (densest_relation * 10 + title_relation) * 2 + in_content_markup,
            self.kind * 10 + densest_relation,
            self.kind * 10 + title_relation,
            (n_compounds[parent] * is_compound * 10 + title_relation) * 2
            + (self.titles > 0),
            (self.hint * 16 + self.kind) * 2 + (self.doubt > 0),
            (
                ((flag_category * 2 + starts_with_heading) * 2 + has_flagged_descendant)
                * 2
                + (n_compounds > 1)
            )
            * 8
            + link_density_bin,
            (flag_category * 10 + title_relation) * 4
            + in_content_markup * 2
            + starts_with_heading,
        ]
        # Feature values inside a flagged subtree use a separate set of weights.
        feature_values = np.column_stack(values) + in_flagged[:, None] * (
            VALUES_PER_FEATURE // 2
        )
        is_flagged_root = is_flagged & ~in_flagged[parent]
        node_weights = 1 / np.maximum(
            self.tree.sum_above(self.size * is_flagged_root)[parent] - 1, 1
        )
        return feature_values + np.arange(N_FEATURES) * VALUES_PER_FEATURE, node_weights

    def plain_articles(self) -> np.ndarray:
        """Return a mask of the nodes in a page's only `article`, if it has a title and contains only prose."""
        is_ambiguous = ~self.is_a(
            "article", "title", "heading", "paragraph", "text"
        ) | (self.hint > 0)
        is_article = self.is_a("article")
        is_plain = (
            is_article & (self.tree.sum_below(is_ambiguous) == 0) & (self.titles > 0)
        )
        return (
            self.tree.sum_above(
                is_plain & (np.bincount(self.page, is_article)[self.page] == 1)
            )
            > 0
        )

    def _page_share(self, values: np.ndarray) -> np.ndarray:
        return self.tree.sum_below(values) / np.maximum(
            np.bincount(self.page, values)[self.page], 1
        )

    def _flagged(
        self, has_content_markup: np.ndarray, in_content_markup: np.ndarray
    ) -> np.ndarray:
        """Return a mask of nodes with boilerplate markup, excluding page wrappers and the article's own header."""
        is_header = self.is_a("header") | (self.hint == HINT_NAMES.index("header"))
        is_article_header = (self.tree.sum_below(self.is_a("title", "heading")) > 0) & (
            in_content_markup | self.named
        )
        in_comments = (
            self.tree.sum_above(
                (self.hint == HINT_NAMES.index("comment")) & (self.titles == 0)
            )
            > 0
        )
        contains_article = (self.titles > 0) | (
            self._page_share(has_content_markup & ~in_comments) == 1
        )
        is_page_wrapper = contains_article & (
            self._page_share(self.own_prose * ~in_comments) > 0.5
        )
        is_exempt = np.where(is_header, is_article_header, is_page_wrapper)
        return (is_header | self.is_a("furniture") | (self.hint > 0)) & ~is_exempt

    def _anchor_scores(
        self, in_flagged: np.ndarray, in_content_markup: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two article scores per node: prose in its own paragraphs, and prose in a minimal titled subtree."""
        parent = self.tree.parent
        prose = np.where(in_flagged, 0, self.own_prose)
        container = np.where(
            self.is_a("paragraph", "heading", "title")[parent], parent[parent], parent
        )
        density_scores = np.bincount(container, prose, len(parent)) * np.where(
            in_content_markup, 3, 1
        )
        in_title = self.is_a("title")[parent]
        n_titles, body_chars = self.tree.sum_below(
            np.column_stack([in_title & ~in_flagged, prose * ~in_title])
        ).T
        has_title_and_body = (n_titles > 0) & (body_chars > 0)
        is_smallest = has_title_and_body & (
            np.bincount(parent[1:], has_title_and_body[1:], len(parent)) == 0
        )
        return density_scores, np.where(is_smallest, body_chars, 0)

    def _relation(self, score: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to its page's top-scoring node as 1-9, or 0 if there is no such node."""
        node = np.arange(len(score))
        parent = self.tree.parent
        score_order = np.lexsort((-score, self.page))
        anchor = score_order[np.searchsorted(self.page, self.page)]

        def contains(outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
            return (outer <= inner) & (inner < outer + self.size[outer])

        in_anchor_parent = contains(parent[anchor], node)
        cases = [
            score[anchor] == 0,
            node == anchor,
            node == parent[anchor],
            contains(node, anchor),
            parent == anchor,
        ]
        cases += [
            contains(anchor, node),
            in_anchor_parent & (node < anchor),
            in_anchor_parent,
            node < anchor,
        ]
        return np.select(cases, range(len(cases)), len(cases))
