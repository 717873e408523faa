"""Extract the main text from web pages.

Boosted trees predict the log odds that each DOM node contains main text. Classifying nodes independently could select
a paragraph inside a rejected comment section, or select an article but none of its blocks. The decoder instead finds
the most likely labelling in which every selected node has a selected parent and, unless it is text, a selected child.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import from_binary, to_binary
from adtally.llm.boosting import BoostedTrees
from adtally.llm.dom import Forest
from adtally.llm.node_features import compute_node_features
from adtally.llm.words import chunks

MAX_TRAINING_PAGES = 2000

_CHUNK_BYTES = 1 << 20


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Train the model on up to ``max_pages`` pages, sampled by hash, using their ``html`` and main ``text`` columns.

    A node is labelled as main text if one of its blocks matches a line of ``text``.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "html", _CHUNK_BYTES):
                forest = Forest(chunk["html"].to_pylist())
                features = compute_node_features(forest)
                offsets = np.array([*forest.roots, len(forest.nodes)])
                yield pa.record_batch(
                    {
                        "draw": chunk["draw"],
                        "features": to_binary(
                            features.T.ravel(), offsets * len(features)
                        ),
                        "labels": to_binary(
                            label_nodes(forest, chunk["text"].to_pylist()), offsets
                        ),
                    }
                )

    sample = (
        labelled_pages.select("html", "text", F.xxhash64("html", "text").alias("draw"))
        .orderBy("draw")
        .limit(max_pages)
    )
    sample = sample.repartition(
        labelled_pages.sparkSession.sparkContext.defaultParallelism
    )
    examples = (
        sample.mapInArrow(
            featurize_batches, "draw long, features binary, labels binary"
        )
        .toArrow()
        .sort_by("draw")
    )
    if not len(examples):
        raise ValueError("there are no labelled pages to learn from")
    (features, _), (labels, _) = from_binary(examples["features"]), from_binary(
        examples["labels"]
    )
    return BoostedTrees.fit(features.reshape(len(labels), -1).T.copy(), labels)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` extracted from the full ``html``, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order. Null or empty HTML and pages without main text produce an empty string. Null and
    duplicate ids and URLs pass through, other columns are ignored, and empty input produces an empty result.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "html", _CHUNK_BYTES):
                texts = predict_main_texts(
                    [
                        html and html.decode(errors="replace")
                        for html in chunk["html"].to_pylist()
                    ],
                    model,
                )
                yield chunk.drop_columns("html").append_column(
                    "text", pa.array(texts, pa.string())
                )

    raw_pages = pages.select("page_id", "url", F.col("html").cast("binary"))
    extracted = raw_pages.mapInArrow(
        extract_batches, f"{raw_pages.drop('html').schema.toDDL()}, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def predict_main_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    forest = Forest(pages)
    selected = decode(
        [node.parent for node in forest.nodes],
        model.log_odds(compute_node_features(forest)).tolist(),
    )
    blocks = [
        node.text if is_selected else ""
        for node, is_selected in zip(forest.nodes, selected)
    ]
    return [
        "\n".join(filter(None, blocks[root : forest.ends[root]]))
        for root in forest.roots
    ]


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the node mask that maximizes the total log odds under the parent-child constraints.

    Parents must precede their children. A root has parent index -1.
    """
    gains = list(log_odds)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            gains[node] += min(gains[best_child[node]], 0.0)
        if (parent := parents[node]) >= 0:
            gains[parent] += max(gains[node], 0.0)
            if best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node

    selected: list[bool] = []
    for node, parent in enumerate(parents):
        selected.append(
            gains[node] > 0
            if parent < 0
            else selected[parent] and (gains[node] > 0 or best_child[parent] == node)
        )
    return selected


def label_nodes(forest: Forest, texts: Sequence[str | None]) -> np.ndarray:
    """Label each node 1 if it contains a block matching a line of its page's main text, and 0 otherwise."""
    matches = [False]
    for root, text in zip(forest.roots, texts):
        lines = set((text or "").split("\n")) - {""}
        matches += [
            node.text in lines for node in forest.nodes[root : forest.ends[root]]
        ]
    cumulative_matches = np.cumsum(matches)
    return (cumulative_matches[forest.ends] > cumulative_matches[:-1]).astype(np.uint8)
