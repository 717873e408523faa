"""Connected components for graphs of any size, using iterative contraction.

Edges are partitioned into bounded-size chunks so that edges sharing an endpoint tend to be co-located. Each chunk
contracts its local components to their minimum nodes. A node that appears in several chunks connects their roots,
and those edges form a much smaller graph for the next iteration. A high-degree node produces at most one row per
chunk, regardless of its degree.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import hash_bucket, join_salted, count_partitions, materialize

EDGES_PER_CHUNK = 250_000

# The minimum support that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4


def connected_components(
    links: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` (its minimum reachable node) for every node connected to another.

    ``links`` is an edge list with two columns of the same type. Duplicate edges, self-loops and edges with a null
    endpoint are ignored.
    """
    links = materialize(links.toDF("a", "b").filter("a != b"), "links")
    labels_by_iteration = []
    while True:
        num_chunks = count_partitions(links.count(), chunk_links)
        roots = _find_chunk_roots(links, num_chunks)
        if num_chunks == 1:
            break
        roots = materialize(
            roots.withColumn("label", F.min("root").over(Window.partitionBy("node"))),
            "roots",
        )
        labels_by_iteration.append(roots.select("node", "label"))
        links = materialize(
            roots.filter("root != label")
            .selectExpr("root AS a", "label AS b")
            .distinct(),
            "links",
        )

    components = materialize(roots.toDF("node", "component"), "components")
    for node_labels in reversed(labels_by_iteration):
        label_components = components.toDF("label", "component")
        joined = join_salted(
            node_labels.distinct(),
            label_components,
            ["label"],
            ["node"],
            "left",
            node_labels,
        )
        components = materialize(
            joined.select("node", F.coalesce("component", "label").alias("component")),
            "components",
        )
    return components


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component labels (minimum connected index) after adding edges between ``left`` and ``right``."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _find_chunk_roots(links: DataFrame, num_chunks: int) -> DataFrame:
    """Partition the edges into chunks and return each node's minimum connected node within each chunk."""
    keyed_edges = links.withColumn(
        "owner", F.when(F.hash("a") < F.hash("b"), F.col("a")).otherwise(F.col("b"))
    )
    hot_keys = (
        keyed_edges.freqItems(["owner"], max(0.5 / num_chunks, _MIN_SUPPORT)).first()[0]
        if num_chunks > 1
        else []
    )
    chunk = F.when(
        F.col("owner").isin(hot_keys), hash_bucket(num_chunks, "a", "b")
    ).otherwise(hash_bucket(num_chunks, "owner"))
    dtype = links.dtypes[0][1]
    chunked_edges = keyed_edges.select("a", "b", chunk.alias("chunk"))
    return chunked_edges.groupBy("chunk").applyInArrow(
        _contract_edges, f"node {dtype}, root {dtype}"
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes = pc.unique(pa.chunked_array([*links["a"].chunks, *links["b"].chunks])).sort()
    left, right = (pc.index_in(links[endpoint], nodes).to_numpy() for endpoint in "ab")
    return pa.table(
        {
            "node": nodes,
            "root": nodes.take(merge_labels(np.arange(len(nodes)), left, right)),
        }
    )
