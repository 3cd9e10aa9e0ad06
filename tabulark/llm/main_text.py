"""Extract the main text of web pages using a graphical model over the DOM tree.

Each node is classified as an article wrapper, content or boilerplate. Parent-child potentials propagate evidence
through the tree: a single word surrounded by content is kept, while a long reader comment surrounded by boilerplate
is dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.batches import apply_in_slices
from tabulark.llm.dom import HINT_NAMES, Forest
from tabulark.llm.node_features import N_FEATURES, VALUES_PER_FEATURE, Layout
from tabulark.llm.page_layouts import generate_synthetic_pages
from tabulark.llm.sampling import sample_texts
from tabulark.llm.text import or_empty
from tabulark.llm.tree_model import (
    fit_weights,
    log_potentials,
    sum_product,
    temper_potentials,
)

WRAPPER, CONTENT, BOILERPLATE = range(3)
BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class ContentTrainingConfig:
    """Settings for training on up to `max_pages` input pages of at most `max_page_bytes` each, plus synthetic pages."""

    max_pages: int = 100
    max_page_bytes: int = 500_000
    n_made_up_pages: int = 400
    penalty: float = 0.3
    steps: int = 60
    seed: int = 0


@dataclass(frozen=True)
class ContentModel:
    """A main text extractor. The weights of its potentials are indexed by parent state, node state and feature value."""

    weights: np.ndarray

    def extract(self, html: Column | str, min_probability: float = 0.5) -> Column:
        """Return all blocks whose marginal probability of being content exceeds `min_probability`, in document order.

        Character references are decoded, ASCII whitespace within a block is collapsed to one space, and blocks are
        joined by a blank line. Null, empty and contentless pages return an empty string; malformed HTML is parsed on
        a best-effort basis. Pages are processed in full regardless of length.
        Rows are processed independently, so duplicate rows, other columns and empty input need no special handling.
        """

        def extract_slice(pages: pa.Array) -> pa.Array:
            forest = Forest(_decode_texts(pages))
            layout = Layout(forest)
            features, node_weights = layout.features()
            pair_marginals, _ = sum_product(
                layout.tree,
                temper_potentials(log_potentials(self.weights, features), node_weights)[
                    0
                ],
            )
            return pa.array(
                _join_text_blocks(
                    forest,
                    layout,
                    pair_marginals[:, CONTENT].sum(axis=0) > min_probability,
                ),
                pa.string(),
            )

        return apply_in_slices(extract_slice, "string", or_empty(html))


def train_content_model(
    pages: DataFrame,
    config: ContentTrainingConfig = ContentTrainingConfig(),
    html_column: str = "html",
    text_column: str | None = None,
) -> ContentModel:
    """Fit the model on a bounded sample of labelled pages, plus synthetic pages in a variety of layouts.

    `text_column` holds the ground-truth main text, with a blank line between blocks; null means unlabelled. If it is
    omitted, labels are derived from pages with unambiguous article markup and the other pages are excluded.
    """
    label = F.col(text_column) if text_column else F.lit("")
    labelled_pages = pages.select(
        F.col(html_column).alias("text"), label.alias("label")
    ).dropna()
    eligible_pages = labelled_pages.where(
        F.octet_length("text") <= config.max_page_bytes
    )
    _, sampled_pages = sample_texts(
        eligible_pages, F.lit(""), config.max_pages, config.seed
    )
    sample = (
        sampled_pages.groupBy("sample_no", "text")
        .agg(F.min("label").alias("label"))
        .toArrow()
        .sort_by("sample_no")
    )
    htmls, texts = _decode_texts(sample["text"]), _decode_texts(sample["label"])
    if not text_column:
        layout = Layout(forest := Forest(htmls))
        texts = _join_text_blocks(forest, layout, layout.plain_articles())
    examples = [(html, text) for html, text in zip(htmls, texts) if text or text_column]
    return fit_content_model(
        [*examples, *generate_synthetic_pages(config.n_made_up_pages, config.seed)],
        config,
    )


def fit_content_model(
    examples: Sequence[tuple[str, str]], config: ContentTrainingConfig
) -> ContentModel:
    """Fit a model on (HTML, main text) pairs. The article is the smallest subtree containing all main text blocks."""
    layout = Layout(forest := Forest(html for html, _ in examples))
    target_blocks = [
        set(),
        *(set(text.split(BLOCK_SEPARATOR)) - {""} for _, text in examples),
    ]
    is_content = _match_content_nodes(forest, layout, target_blocks)
    subtree_counts = layout.tree.sum_below(is_content)
    has_all_content = (
        subtree_counts == np.bincount(layout.page, is_content)[layout.page]
    ) & (subtree_counts > 0)
    states = np.where(subtree_counts > 0, CONTENT, BOILERPLATE)
    states[
        layout.tree.parent[has_all_content & ~layout.is_a("text", "paragraph", "title")]
    ] = WRAPPER
    states[0] = WRAPPER
    n_values = N_FEATURES * VALUES_PER_FEATURE
    weights = fit_weights(
        layout.tree, *layout.features(), states, n_values, config.penalty, config.steps
    )
    return ContentModel(weights)


def _match_content_nodes(
    forest: Forest, layout: Layout, target_blocks: Sequence[set[str]]
) -> np.ndarray:
    """Return a mask of nodes matching their page's target blocks. Tries dropping phrases, strongest hint first."""
    is_content = np.array(
        [text in target_blocks[page] for page, text in zip(layout.page, forest.text)]
    ) & layout.is_a("text")
    for max_hint in range(len(HINT_NAMES)):
        keep_mask = layout.hint <= max_hint
        for node, segments in forest.pieces.items():
            if forest.block_text(node, keep_mask) in target_blocks[layout.page[node]]:
                is_content[[owner for owner, _ in segments if keep_mask[owner]]] = True
    return is_content


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _join_text_blocks(
    forest: Forest, layout: Layout, keep_mask: np.ndarray
) -> list[str]:
    blocks_by_page: list[list[str]] = [[] for _ in forest.roots]
    for node in np.flatnonzero(keep_mask & layout.is_a("text")).tolist():
        blocks_by_page[layout.page[node] - 1].append(forest.block_text(node, keep_mask))
    return [BLOCK_SEPARATOR.join(blocks) for blocks in blocks_by_page]
