"""Train the node classifier, decode its scores over the DOM tree, and extract main text."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from evenkeel.llm.arrays import split_batches_by_bytes
from evenkeel.llm.documents import sanitize_text
from evenkeel.llm.extraction.boosting import BoostedTrees
from evenkeel.llm.extraction.dom import parse
from evenkeel.llm.extraction.features import Forest, node_features
from evenkeel.llm.extraction.layouts import generate_labelled_pages

_HTML_BYTES_PER_BATCH = 1 << 20
_GENERATED_PAGES = 2000


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Extract each page's main text as ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. ``text`` contains the selected
    blocks in document order, one per line, with character references decoded and whitespace
    collapsed. It is empty if the HTML is null or has no main text. Pages are parsed in full,
    however long, deeply nested or malformed, and no shuffle is required.
    """
    classifier = model or default_model()

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", _HTML_BYTES_PER_BATCH):
            texts = pa.array(
                extract_main_text_batch(batch["html"].to_pylist(), classifier),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    key_columns = [col("page_id").cast("bigint"), col("url").cast("string")]
    schema = "page_id bigint, url string, text string"
    extracted = pages.select(*key_columns, sanitize_text("html")).mapInArrow(
        extract_partition, schema
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def fit_model(
    labelled_pages: Iterable[str], n_trees: int = 160, depth: int = 6
) -> BoostedTrees:
    """Train a classifier to predict which nodes contain main text. The pages must fit in memory.

    Label main text with ``data-main-text="keep"`` and any boilerplate nested in it with ``"drop"``.
    """
    forest = Forest([parse(html) for html in labelled_pages])
    has_main_text = (
        forest.subtree_sum(np.array([node.is_labelled_main for node in forest.nodes]))
        > 0
    )
    return BoostedTrees.fit(node_features(forest), has_main_text, n_trees, depth)


@cache
def default_model() -> BoostedTrees:
    """Return the model trained on synthetic pages. Training is deterministic and takes seconds."""
    return fit_model(generate_labelled_pages(_GENERATED_PAGES))


def extract_main_text_batch(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a small batch."""
    forest = Forest([parse(html) for html in pages])
    keep_mask = decode(forest, model.log_odds(node_features(forest))).tolist()
    runs = [node.text if keep else "" for node, keep in zip(forest.nodes, keep_mask)]
    return [
        "\n".join(filter(None, runs[start:end]))
        for start, end in pairwise(forest.page_starts.tolist())
    ]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely keep mask in which a node is kept only if its parent is.

    A bottom-up pass adds each node's gain, if positive, to its parent's. A top-down pass then keeps
    a node if its gain is positive and its parent is kept. High-scoring paragraphs therefore retain
    a borderline wrapper, while a low-scoring sidebar is pruned along with its borderline paragraphs.
    """
    gains = log_odds.copy()
    for level in reversed(forest.levels):
        np.add.at(gains, forest.parent[level], np.maximum(gains[level], 0))
    return forest.inherited(gains > 0, np.logical_and)
