"""Nearest neighbour search by Euclidean distance, using one vantage-point tree per shard.

Each node splits its vectors at their median distance from a vantage point. By the triangle inequality, a query's
distance to that boundary is a lower bound on its distance to any vector on the other side. The search prunes that
subtree when the bound, multiplied by ``relaxation``, exceeds the current k-th nearest distance. A relaxation of 1 gives
an exact search; otherwise each returned distance is within that factor of the true distance at the same rank.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import (
    explode_buckets,
    hash_bucket,
    count_partitions,
    materialize,
)
from adtally.llm.vectors import to_matrix, filter_valid_vectors

# Vector elements per shard or query block: 16 MB in double precision.
ELEMENTS_PER_TASK = 1 << 21
MIN_SHARDS = 8
LEAF_SIZE = 64

# Bounds the rounding error of a squared distance computed by matrix product, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-11
_MATCH_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "float64"})


@dataclass(frozen=True)
class VantageIndex:
    """A sharded vantage-point tree index, stored as a DataFrame of vectors in tree order.

    A node spans the positions from ``low`` to ``high``, with its inner subtree before the midpoint. The row at the
    midpoint stores the node's ``radius`` and the position of its ``vantage`` point.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, task_components: int = ELEMENTS_PER_TASK
    ) -> "VantageIndex":
        """Build the index, skipping null ids, null or zero vectors, and vectors with null or non-finite elements."""
        vectors = materialize(filter_valid_vectors(embeddings), "vectors")
        n_shards = max(MIN_SHARDS, _count_tasks(vectors, task_components))
        sharded = vectors.withColumn("shard", hash_bucket(n_shards, "vec_id"))
        schema = f"{sharded.schema.toDDL()}, position int, vantage int, radius double"
        return cls(
            materialize(
                sharded.groupBy("shard", "dimension").applyInArrow(
                    _build_vp_tree, schema
                ),
                "vantage-index",
            ),
            n_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        relaxation: float = 2.0,
        task_components: int = ELEMENTS_PER_TASK,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours found per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the Euclidean distance. Candidates are vectors with the same dimension as the query and a different
        id; if there are fewer than ``k``, all are returned. Ties are broken by the smaller id. Invalid queries produce
        no rows, and duplicate ids are deduplicated by keeping the smallest vector. Other columns are ignored. The
        result is empty if there are no queries or the index is empty.
        """
        if relaxation < 1 or k < 1:
            raise ValueError("k and relaxation must be at least 1")
        queries = materialize(filter_valid_vectors(queries), "queries")
        n_blocks = _count_tasks(queries, task_components)

        def search_tree(tree: pa.Table, block: pa.Table) -> pa.Table:
            return (
                _BatchTreeSearch(tree, block, k, relaxation).run()
                if len(tree) and len(block)
                else _MATCH_SCHEMA.empty_table()
            )

        group_keys = ["shard", "block", "dimension"]
        grouped_trees = self.rows.withColumn(
            "block", explode_buckets(n_blocks)
        ).groupBy(*group_keys)
        replicated_queries = queries.withColumn(
            "block", hash_bucket(n_blocks, "vec_id")
        ).withColumn("shard", explode_buckets(self.shards))
        cogrouped = grouped_trees.cogroup(replicated_queries.groupBy(*group_keys))
        matches = cogrouped.applyInArrow(
            search_tree, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _count_tasks(vectors: DataFrame, task_components: int) -> int:
    return count_partitions(
        vectors.agg(F.sum("dimension")).first()[0] or 0, task_components
    )


def _euclidean_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).sum(axis=1))


def _build_vp_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors = to_matrix(shard["embedding"])
    order = np.arange(len(shard))
    vantage_indices = np.zeros(len(shard), np.int64)
    radii = np.zeros(len(shard))
    stack = [(0, len(shard))]
    while stack:
        low, high = stack.pop()
        if high - low > LEAF_SIZE:
            # Use the last vector: it is the furthest from the parent's vantage point, and peripheral points split best.
            members = order[low:high].copy()
            middle = (low + high) // 2
            distances = _euclidean_distances(vectors[members], vectors[members[-1]])
            distance_order = np.argsort(distances, kind="stable")
            order[low:high] = members[distance_order]
            vantage_indices[middle], radii[middle] = (
                members[-1],
                distances[distance_order[middle - low]],
            )
            stack += [(low, middle), (middle, high)]

    positions = np.argsort(order).astype(np.int32)
    tree = shard.take(order).append_column("position", pa.array(positions[order]))
    return tree.append_column(
        "vantage", pa.array(positions[vantage_indices])
    ).append_column("radius", pa.array(radii))


class _BatchTreeSearch:
    """Vectorized k-nearest-neighbour search of one tree for a block of queries."""

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int, relaxation: float):
        tree = tree.sort_by("position")
        self._ids = tree["vec_id"].to_numpy()
        self._vectors = to_matrix(tree["embedding"])
        self._vantages = tree["vantage"].to_numpy()
        self._radii = tree["radius"].to_numpy()
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = to_matrix(queries["embedding"])
        self._squares, self._query_squares = np.square(self._vectors).sum(
            axis=1
        ), np.square(self._queries).sum(axis=1)
        self._k, self._relaxation = k, relaxation
        self._nearest = np.full((len(queries), k), np.inf)
        self._nearest_ids = np.zeros((len(queries), k), np.int64)

    def run(self) -> pa.Table:
        self._visit(0, len(self._ids), np.arange(len(self._query_ids)))
        query_idx, ranks = np.nonzero(np.isfinite(self._nearest))
        return pa.table(
            [
                self._query_ids[query_idx],
                self._nearest_ids[query_idx, ranks],
                self._nearest[query_idx, ranks],
            ],
            _MATCH_SCHEMA,
        )

    def _visit(self, low: int, high: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if high - low <= LEAF_SIZE:
            self._scan(low, high, active)
            return
        middle = (low + high) // 2
        radius = self._radii[middle]
        distances = _euclidean_distances(
            self._queries[active], self._vectors[self._vantages[middle]]
        )
        is_inside = distances <= radius
        bound = self._relaxation * (
            np.abs(distances - radius) - _ROUNDING_TOLERANCE * (distances + radius)
        )
        self._visit(low, middle, active[is_inside])
        self._visit(
            middle, high, active[~is_inside | (bound <= self._nearest[active, -1])]
        )
        self._visit(
            low, middle, active[~is_inside & (bound <= self._nearest[active, -1])]
        )

    def _scan(self, low: int, high: int, active: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then update the top k using the candidates' exact distances."""
        squared_norm_sums = self._query_squares[active, None] + self._squares[low:high]
        lower_bounds = (
            squared_norm_sums * (1 - _ROUNDING_TOLERANCE)
            - 2 * self._queries[active] @ self._vectors[low:high].T
        )
        is_candidate = lower_bounds <= np.square(self._nearest[active, -1:])
        rows, columns = np.nonzero(
            is_candidate & (self._query_ids[active, None] != self._ids[low:high])
        )
        query_idx = active[rows]
        vector_idx = low + columns
        affected_queries = np.unique(query_idx)

        merged_query_idx = np.concatenate(
            [np.repeat(affected_queries, self._k), query_idx]
        )
        ids = np.concatenate(
            [self._nearest_ids[affected_queries].ravel(), self._ids[vector_idx]]
        )
        distances = _euclidean_distances(
            self._queries[query_idx], self._vectors[vector_idx]
        )
        distances = np.concatenate([self._nearest[affected_queries].ravel(), distances])
        order = np.lexsort((ids, distances, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], affected_queries)[:, None]
            + np.arange(self._k)
        ]
        self._nearest[affected_queries], self._nearest_ids[affected_queries] = (
            distances[top_k],
            ids[top_k],
        )
