"""DOM node features for the boosted trees: subtree density, attribute hints, depth, siblings and page position.

Every feature is a small integer, a log-scaled value or a quantized ratio, so the model needs no separate binning step.
"""

from collections.abc import Iterator

import numpy as np

from adtally.llm.arrays import lengths_to_offsets
from adtally.llm.boosting import NUM_BINS
from adtally.llm.dom import HINT_KEYWORDS, NODE_KINDS, Forest

_KIND_INDEX = {name: index for index, name in enumerate(NODE_KINDS)}
_SENTENCE_TERMINATORS = tuple(".!?。")
_LONG_BLOCK_CHARS = 80


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node."""
    arrays = _ForestArrays(forest)
    features = [
        *arrays.density(),
        *arrays.markup(),
        *arrays.siblings(),
        *arrays.place(),
    ]
    return np.array(
        [np.minimum(feature, NUM_BINS - 1) for feature in features], np.uint8
    )


def _log_scale(values: np.ndarray) -> np.ndarray:
    return 2 * np.log2(values + 1)


def _quantize_ratio(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Bin ``part / total``: 0 maps to the first bin, 1 to the last, with equal-width bins in between."""
    return np.ceil(part / np.maximum(total, 1) * (NUM_BINS - 2)) + (
        (part >= total) & (part > 0)
    )


class _ForestArrays:
    """A columnar DOM forest. Subtrees are contiguous ranges, so subtree and ancestor sums reduce to prefix sums."""

    def __init__(self, forest: Forest):
        *numeric_fields, texts = zip(*forest.nodes)
        parent, self.kind, self.cues, self.look, link_chars = np.array(numeric_fields)
        self.position = np.arange(len(texts))
        self.end = np.array(forest.ends)
        self.roots = np.array(forest.roots)
        self.parent = np.where(parent < 0, self.position, parent)
        self.page = np.cumsum(parent < 0) - 1
        self.root = self.roots[self.page]

        self.own_chars = np.fromiter(map(len, texts), np.int64)
        self.own_prose = self.own_chars - link_chars
        self.chars, self.prose = self.below(self.own_chars), self.below(self.own_prose)
        self.blocks = self.below(self.own_chars > 0)
        self.sentences = self.below(
            np.fromiter((text.endswith(_SENTENCE_TERMINATORS) for text in texts), bool)
        )
        self.controls = self.below(
            np.bincount(np.array(forest.controls, np.int64), minlength=len(texts))
        )
        self.depth = self.above(np.ones(len(texts)))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(
            values - np.bincount(self.end, values, len(values) + 1)[:-1]
        ).astype(np.int64)

    def holds(self, target: np.ndarray) -> np.ndarray:
        return (self.position <= target) & (target < self.end)

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node on its page, breaking ties by document order."""
        return np.lexsort((-scores, self.page))[self.root]

    def density(self) -> Iterator[np.ndarray]:
        for node in (self.position, self.parent, self.parent[self.parent]):
            yield _log_scale(self.chars[node])
            yield _log_scale(self.blocks[node])
            yield _log_scale(self.chars[node] / np.maximum(self.blocks[node], 1))
            yield _log_scale(self.chars[node] / (self.end - self.position)[node])
            yield _quantize_ratio(self.prose[node], self.chars[node])
            yield _quantize_ratio(self.sentences[node], self.blocks[node])
            yield _quantize_ratio(self.prose[node], self.prose[self.root])
            yield self.controls[node]
        yield _quantize_ratio(
            self.below(self.own_prose >= _LONG_BLOCK_CHARS), self.blocks
        )
        yield _quantize_ratio(
            self.below(self.own_prose * 2 < self.own_chars), self.blocks
        )
        yield _quantize_ratio(
            self.below(self.kind == _KIND_INDEX["paragraph"]), self.blocks
        )

    def markup(self) -> Iterator[np.ndarray]:
        yield from (self.kind == kind for kind in _KIND_INDEX.values())
        for name in ("article", "main", "headline"):
            is_kind = self.kind == _KIND_INDEX[name]
            yield from (
                self.above(is_kind),
                self.below(is_kind),
                self.below(is_kind)[self.root],
            )
        yield self.above(self.kind == _KIND_INDEX["paragraph"])
        yield from (self.cues >> hint_bit & 1 for hint_bit in range(len(HINT_KEYWORDS)))
        yield from (
            self.above(self.cues & 1),
            self.below(self.cues & 1),
            self.above(self.cues > 1),
        )

    def siblings(self) -> Iterator[np.ndarray]:
        def sum_over_siblings(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.parent, values * (self.depth > 1), len(values))[
                self.parent
            ]

        n_siblings = sum_over_siblings(np.ones(len(self.parent)))
        yield _log_scale(n_siblings)
        yield _quantize_ratio(
            sum_over_siblings(self.kind == _KIND_INDEX["paragraph"]), n_siblings
        )
        yield _quantize_ratio(
            sum_over_siblings(self.prose * 2 < self.chars), n_siblings
        )
        yield _quantize_ratio(
            sum_over_siblings(self.prose * (self.blocks == 1)), self.prose[self.parent]
        )
        yield _quantize_ratio(self.prose, self.prose[self.parent])
        yield _quantize_ratio(
            self.position - self.parent - (self.depth > 1),
            self.end[self.parent] - self.parent,
        )
        yield self.end == self.end[self.parent]
        yield self._lookalikes()
        yield _quantize_ratio(self._lookalikes(), n_siblings)
        yield self.above(self._records())

    def place(self) -> Iterator[np.ndarray]:
        """Yield position features relative to the headline and the content node, which has the most non-boilerplate prose."""
        is_wrapper = (
            self.below(
                (self.kind == _KIND_INDEX["headline"])
                | (self.kind == _KIND_INDEX["main"])
            )
            > 0
        )
        is_boilerplate = (
            self.above(
                (self.cues > 1)
                & ~(is_wrapper & (self.chars * 2 > self.chars[self.root]))
            )
            > 0
        )
        weight = np.where(
            is_boilerplate, 0.01, np.where(self.above(self._records()) > 0, 0.2, 1.0)
        )
        weight *= np.where(self.above(self.cues & 1) > 0, 4, 1)
        is_single_block = (self.blocks == 1) & (self.blocks[self.parent] > 1)
        prose_scores = np.bincount(
            self.parent,
            is_single_block * weight * self.prose**2 / np.maximum(self.chars, 1),
            len(weight),
        )
        content_node = self.best_of_page(prose_scores)
        content_lca_depth = self.above(self.holds(content_node))
        heading_weight = np.select(
            [self.kind == _KIND_INDEX["headline"], self.kind == _KIND_INDEX["heading"]],
            [1000, 1],
        )
        headline = self.best_of_page(
            heading_weight * (content_lca_depth + (self.prose > 0) + ~is_boilerplate)
        )

        yield self.depth
        yield _quantize_ratio(
            lengths_to_offsets(self.own_chars)[:-1]
            - lengths_to_offsets(self.own_chars)[self.root],
            self.chars[self.root],
        )
        yield _quantize_ratio(
            self.below(self.own_prose * ~is_boilerplate),
            self.below(self.own_prose * ~is_boilerplate)[self.root],
        )
        for reference_node in (content_node, headline):
            lca_depth = self.above(self.holds(reference_node))
            yield self.depth - lca_depth
            yield self.depth[reference_node] - lca_depth
            yield 1 + np.sign(self.position - reference_node)
        # An ancestor with link-heavy blocks before the content node wraps the page layout rather than the article.
        links_before = lengths_to_offsets(self.own_prose * 2 < self.own_chars)
        n_page_wrappers = self.above(
            self.holds(content_node) & (links_before[content_node] > links_before[:-1])
        )
        yield content_lca_depth - n_page_wrappers
        yield self.depth[content_node] - content_lca_depth[headline]
        yield self.depth[headline] - content_lca_depth[headline]

        # A hint is a weaker signal on an element that wraps the article, such as a page marked "with-sidebar".
        is_peripheral = ~self.holds(content_node)
        yield from (
            self.above((self.cues >> hint_bit & 1) * is_peripheral)
            for hint_bit in range(1, len(HINT_KEYWORDS))
        )
        is_peripheral &= ~self.holds(headline)
        yield self.above((self.cues > 1) & is_peripheral)
        yield self.above((self.controls > 0) & is_peripheral)
        yield self.above((self.prose * 2 < self.chars) & is_peripheral)

    def _lookalikes(self) -> np.ndarray:
        _, group_ids, group_sizes = np.unique(
            self.parent << 32 | self.look, return_inverse=True, return_counts=True
        )
        return group_sizes[group_ids]

    def _records(self) -> np.ndarray:
        """Flag repeated sibling nodes that have multiple text blocks and no headline, such as comments and teasers."""
        return (
            (self._lookalikes() > 1)
            & (self.blocks > 1)
            & (self.below(self.kind == _KIND_INDEX["headline"]) == 0)
        )
