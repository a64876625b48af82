"""Model features derived from each node's subtree, ancestors, siblings and position."""

from collections.abc import Sequence

import numpy as np

from evenkeel.llm.arrays import lengths_to_offsets
from evenkeel.llm.extraction.dom import HINT_WORDS, TEXT, Node

_TAG_GROUPS = (
    TEXT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dd dt ul ol dl",
    "table tr td th",
    "article",
)
_TAG_TO_GROUP = {tag: n for n, tags in enumerate(_TAG_GROUPS) for tag in tags.split()}
_RUN, _PARAGRAPH, _TITLE, _HEADING, _LIST, _TABLE, _ARTICLE = range(len(_TAG_GROUPS))
_LONG_RUN_CHARS = 80
# The lowest hint bit. All other bits indicate boilerplate.
_CONTENT_HINT = 1


class Forest:
    """The nodes of several pages, flattened into one list for vectorized feature computation."""

    def __init__(self, pages: Sequence[Sequence[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        self.page_starts = lengths_to_offsets([len(page) for page in pages])
        self.root = np.repeat(self.page_starts[:-1], np.diff(self.page_starts))
        # A root is its own parent.
        self.parent = self.root + np.maximum([node.parent for node in self.nodes], 0)
        depths = [0] * len(self.nodes)
        ends = list(range(1, len(self.nodes) + 1))
        edges = [
            (n, parent) for n, parent in enumerate(self.parent.tolist()) if n != parent
        ]
        for child, parent in edges:
            depths[child] = depths[parent] + 1
        for child, parent in reversed(edges):
            ends[parent] = max(ends[parent], ends[child])
        self.depth = np.array(depths)
        self.end = np.array(ends)
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depth)))[1:-1]

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def sum_before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page, in document order."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def page_max(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value in its page."""
        return np.maximum.reduceat(values, self.page_starts[:-1]).repeat(
            np.diff(self.page_starts)
        )

    def inherited(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Combine each node's value with the values of all its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        return self.inherited(
            np.where(mask, np.arange(len(self.root)), self.root), np.maximum
        )


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, of shape (n_features, n_nodes)."""
    stats = _NodeStats(forest)
    extractors = (stats.density, stats.attributes, stats.place, stats.siblings)
    return np.array(
        [feature for extractor in extractors for feature in extractor()], np.float32
    )


class _NodeStats:
    """Per-node statistics shared by the feature groups. "Prose" means text outside links."""

    def __init__(self, forest: Forest) -> None:
        self.forest, nodes = forest, forest.nodes
        self.group = np.array([_TAG_TO_GROUP.get(node.tag, -1) for node in nodes])
        self.hints = np.array([node.hints for node in nodes])
        own_chars = np.array([len(node.text) for node in nodes])
        self.own_prose = np.maximum(own_chars - [node.link_chars for node in nodes], 0)
        self.chars, self.prose = map(forest.subtree_sum, (own_chars, self.own_prose))
        self.share = _ratio(self.prose, self.prose[forest.root])
        self.link_density = _ratio(self.chars - self.prose, self.chars)
        self.titles = forest.subtree_sum(self.group == _TITLE)
        # A section is the element containing a sequence of paragraphs, headings and lists.
        self.section = forest.nearest((self.group < _RUN) | (self.group > _LIST))
        # Ignore boilerplate hints on nodes that contain a title: page wrappers are often named
        # after one of their components, as in "has-sidebar".
        reliable_hints = np.where(
            self.titles > 0, self.hints & _CONTENT_HINT, self.hints
        )
        self.lasting_hints = forest.inherited(reliable_hints, np.bitwise_or)

    def density(self) -> list[np.ndarray]:
        """Return text length and density features for each node's subtree and its section."""
        subtree_sum = self.forest.subtree_sum
        n_runs = subtree_sum(self.group == _RUN)
        n_long_runs = subtree_sum(self.own_prose >= _LONG_RUN_CHARS)
        subtree_features = [
            self.chars,
            self.share,
            self.link_density,
            self.titles,
            n_long_runs,
            _ratio(n_long_runs, n_runs),
            _ratio(self.prose, n_runs),
            subtree_sum(np.array([node.controls for node in self.forest.nodes])),
        ]
        return subtree_features + [
            feature[self.section] for feature in subtree_features
        ]

    def attributes(self) -> list[np.ndarray]:
        """Return tag and hint word features for each node, its ancestors and its descendants."""
        forest = self.forest
        is_content = self.hints == _CONTENT_HINT
        is_boilerplate = self.hints > _CONTENT_HINT
        nearest_content = forest.nearest(is_content)
        nearest_boilerplate = forest.nearest(is_boilerplate)
        n_articles, n_content_nodes = map(
            forest.subtree_sum, (self.group == _ARTICLE, is_content)
        )
        return [
            *(self.group == group for group in range(len(_TAG_GROUPS))),
            self.group[forest.parent],
            *(self.lasting_hints >> bit & 1 for bit in range(len(HINT_WORDS))),
            is_boilerplate,
            self.lasting_hints > _CONTENT_HINT,
            forest.depth[nearest_content] - forest.depth[nearest_boilerplate],
            n_content_nodes,
            n_content_nodes[nearest_content] - is_content[nearest_content],
            (n_articles[forest.root] > 0)
            & (forest.nearest(self.group == _ARTICLE) == forest.root),
            self.share[nearest_content],
            self.share[nearest_boilerplate],
        ]

    def place(self) -> list[np.ndarray]:
        """Return position features relative to the title and the section with the most prose."""
        forest = self.forest
        section = self.section
        depth = self.forest.depth
        candidate_prose = np.where(
            self.lasting_hints > _CONTENT_HINT, 0, self.own_prose
        )
        section_prose = np.bincount(section, candidate_prose, len(section))
        section_score = _ratio(section_prose, forest.page_max(section_prose))
        title_container = forest.nearest(self.titles > 0)
        title_depth = forest.page_max(np.where(self.group == _TITLE, depth, 0))
        prose_before = forest.sum_before(self.own_prose)
        page_prose = self.prose[forest.root]
        return [
            depth,
            section_score[section],
            forest.inherited(section_score, np.maximum),
            forest.subtree_sum(section_score == 1),
            depth[section] - depth[forest.nearest(section_score == 1)],
            _ratio(forest.subtree_sum(candidate_prose), self.prose),
            depth[section] - depth[title_container],
            title_depth - depth[title_container],
            self.link_density[title_container],
            title_container == forest.root,
            self.titles[forest.root],
            forest.sum_before(self.group == _TITLE),
            _ratio(prose_before, page_prose),
            _ratio(prose_before + self.prose, page_prose)[section],
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return sibling counts for each node and its section, and its share of the parent's text."""
        parent = self.forest.parent
        sibling_key = parent * (len(_TAG_GROUPS) + 1) + self.group + 1
        n_same_group = np.bincount(sibling_key)[sibling_key]
        n_children = np.bincount(parent, minlength=len(parent))
        return [
            n_same_group,
            n_same_group[self.section],
            n_children[parent],
            n_children[self.section],
            _ratio(self.chars, self.chars[parent]),
        ]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
