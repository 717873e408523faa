"""Near-duplicate embedding detection using random-projection LSH and multi-pass sorted neighbourhood search.

Each pass hashes every vector to the sign bits of 64 random projections and sorts by that hash. Vectors at a small angle
share a long prefix, so each is compared with a sliding window of its neighbours in sort order and with its entire
*run*: all vectors with the same hash prefix, however large a dense cluster makes that group. The probability that two
vectors share a run depends only on their angle, so recall holds for any data distribution. Verified edges from all
passes are merged into connected components, and the edges within each component are then counted exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import to_list_array
from adtally.llm.components import connected_components, merge_labels
from adtally.llm.frames import explode_buckets, hash_bucket, join_salted, materialize
from adtally.llm.vectors import to_unit_vectors, filter_valid_vectors
from adtally.scaling.joins import Lookup, join_lookup
from adtally.scaling.windows import SlicedWindow, over_preceding

WINDOW_SIZE = 1024
VECTORS_PER_TILE = 2048

_KEY_BITS = 64
_WINDOWS_PER_SEGMENT = 8
_MATMUL_BATCH_ROWS = 256
_RUN_KEYS = ["dimension", "pass", "prefix"]


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    window: int = WINDOW_SIZE,
    seed: int = 0,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least ``threshold``.

    An isolated pair exactly at the threshold is found with probability ``recall``.

    For each row, returns ``vec_id``, ``n_links`` (the number of directly connected vectors), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that id is its own). Vectors that are null, zero, or
    contain null or non-finite values have no edges. Rows with a null id also have none, and are kept with a null
    component. Vectors of different dimensions never match. Rows with the same id are treated as one vector, the
    minimum among them. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vectors = materialize(filter_valid_vectors(embeddings), "vectors")
    n_vectors = vectors.count()
    sort_keys = materialize(
        _compute_sort_keys(
            vectors, count_required_passes(n_vectors, window, threshold, recall), seed
        ),
        "sort-keys",
    )
    positions = materialize(
        _assign_segments(sort_keys, _prefix_bits(n_vectors, window), window), "places"
    )
    segments = positions.selectExpr(
        "vec_id",
        "pass",
        "prefix",
        "place",
        "explode(sequence(segment, reach)) AS segment",
    )

    def find_segment_edges(segment: pa.Table) -> pa.Table:
        return _find_window_edges(segment.sort_by("place"), window, threshold)

    by_segment = vectors.join(segments, "vec_id").groupBy(
        "dimension", "pass", "segment"
    )
    components = connected_components(
        by_segment.applyInArrow(find_segment_edges, "a long, b long").distinct()
    )
    split_runs = (
        positions.groupBy(*_RUN_KEYS)
        .agg((F.min("reach") < F.max("segment")).alias("split"))
        .filter("split")
    )
    split_runs = Lookup.of_query(split_runs.select(*_RUN_KEYS))
    if split_runs.size:
        split_run_members = join_lookup(
            positions.select("vec_id", *_RUN_KEYS),
            split_runs,
            _RUN_KEYS,
            "left_semi",
            ["vec_id"],
        )
        edges = _find_run_edges(
            split_run_members, vectors, components, threshold, tile_vectors
        )
        components = connected_components(components.union(edges))
    members = vectors.join(components.toDF("vec_id", "component"), "vec_id")
    edge_counts = _count_edges(members, threshold, tile_vectors)

    result = embeddings.select(F.col("vec_id").cast("long")).join(
        edge_counts, "vec_id", "left"
    )
    return result.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def count_required_passes(
    n_vectors: int, window: int, threshold: float, recall: float
) -> int:
    """Return the number of passes needed to reach ``recall`` for a pair at ``threshold``.

    A pass compares a pair if it shares a run, whose prefix has at most ``log2(n_vectors / window)`` bits.
    """
    if n_vectors <= window:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** math.log2(
        n_vectors / window
    )
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))


def _prefix_bits(n_vectors: int, window: int) -> int:
    return max(n_vectors // window, 1).bit_length() - 1


def _compute_sort_keys(vectors: DataFrame, n_passes: int, seed: int) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in pc.unique(batch["dimension"]).to_pylist():
                rows = batch.filter(pc.equal(batch["dimension"], dimension))
                unit_vectors, rng = to_unit_vectors(
                    rows["embedding"]
                ), np.random.default_rng(seed)
                signs = [
                    unit_vectors @ rng.standard_normal((dimension, _KEY_BITS)) > 0
                    for _ in range(n_passes)
                ]
                keys = (
                    np.packbits(np.hstack(signs), axis=1).view(">i8").astype(np.int64)
                )
                yield rows.select(["vec_id", "dimension"]).append_column(
                    "keys", to_list_array(keys)
                )

    hashed = vectors.mapInArrow(
        hash_vectors, "vec_id long, dimension int, keys array<long>"
    )
    return hashed.select(
        "vec_id", "dimension", F.posexplode("keys").alias("pass", "key")
    )


def _assign_segments(sort_keys: DataFrame, prefix_bits: int, window: int) -> DataFrame:
    """Assign each vector its hash ``prefix``, sort position (``place``) and ``segment`` in each pass.

    Consecutive segments overlap by one window, so ``reach`` gives the last segment that contains the vector.
    """
    sort_window = SlicedWindow.by_sample(
        ["dimension", "pass"], ["key", "vec_id"], sort_keys
    )
    ranked = sort_window.annotate(sort_keys, place=over_preceding(F.sum, F.lit(1)))
    ranked = ranked.withColumn(
        "prefix",
        F.shiftright("key", _KEY_BITS - prefix_bits) if prefix_bits else F.lit(0),
    )
    segment_size = _WINDOWS_PER_SEGMENT * window
    segment_exprs = [
        f"place div {segment_size} AS segment",
        f"(place + {window}) div {segment_size} AS reach",
    ]
    return ranked.selectExpr("vec_id", *_RUN_KEYS, "place", *segment_exprs)


def _find_window_edges(segment: pa.Table, window: int, threshold: float) -> pa.Table:
    """Return a reduced edge list with the same connectivity as all matches within the segment's windows and runs."""
    unit_vectors = to_unit_vectors(segment["embedding"])
    ids = segment["vec_id"].to_numpy()
    labels = np.arange(len(segment))
    prefixes = segment["prefix"].to_numpy()
    lower_bounds = np.minimum(
        np.searchsorted(prefixes, prefixes),
        np.maximum(np.arange(len(unit_vectors)) - window, 0),
    )
    for start in range(0, len(unit_vectors), _MATMUL_BATCH_ROWS):
        candidate_start = lower_bounds[start]
        end = start + _MATMUL_BATCH_ROWS
        query_idx, candidate_idx = np.nonzero(
            unit_vectors[start:end] @ unit_vectors[candidate_start:end].T >= threshold
        )
        query_idx = query_idx + start
        candidate_idx = candidate_idx + candidate_start
        in_range = (candidate_idx < query_idx) & (
            candidate_idx >= lower_bounds[query_idx]
        )
        labels = merge_labels(labels, query_idx[in_range], candidate_idx[in_range])
    return _spanning_pairs(ids, labels)


def _find_run_edges(
    runs: DataFrame,
    vectors: DataFrame,
    components: DataFrame,
    threshold: float,
    tile_vectors: int,
) -> DataFrame:
    """Return edges that merge all components with a match within these runs, using exact tiled comparison.

    Members of a run's largest component are already connected, so they are compared only with the rest of the run.
    This avoids a self-join on a large group of duplicates.
    """

    def find_tile_edges(tiles: pa.Table) -> pa.Table:
        unit_vectors = to_unit_vectors(tiles["embedding"])
        ids = tiles["component"].to_numpy()
        tile_ids = tiles["tile"].to_numpy()
        row_idx, column_idx = (
            np.flatnonzero(tile_ids == tiles[axis][0].as_py())
            for axis in ("row", "column")
        )
        _, first_idx, inverse_idx = np.unique(
            ids, return_index=True, return_inverse=True
        )
        labels = first_idx[inverse_idx]
        candidates = unit_vectors[column_idx].T
        for start in range(0, len(row_idx), _MATMUL_BATCH_ROWS):
            query_idx = row_idx[start : start + _MATMUL_BATCH_ROWS]
            left, right = np.nonzero(unit_vectors[query_idx] @ candidates >= threshold)
            labels = merge_labels(labels, query_idx[left], column_idx[right])
        return _spanning_pairs(ids, labels)

    members = runs.join(components.toDF("vec_id", "component"), "vec_id", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "vec_id")),
        "run-members",
    )
    component_sizes = members.groupBy(*_RUN_KEYS, "component").count()
    tile_counts = component_sizes.groupBy(*_RUN_KEYS).agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil(F.max("count") / tile_vectors).alias("largest_tiles"),
        F.ceil((F.sum("count") - F.max("count")) / tile_vectors).alias("other_tiles"),
    )
    members = join_lookup(
        members,
        Lookup.of_query(tile_counts.filter("other_tiles > 0")),
        _RUN_KEYS,
        spread_by=["vec_id"],
    )

    in_largest = F.col("component") == F.col("largest")
    largest_tiles = F.col("largest_tiles")
    other_tiles = F.col("other_tiles")
    tile = F.when(
        in_largest, other_tiles + hash_bucket(largest_tiles, "vec_id")
    ).otherwise(hash_bucket(other_tiles, "vec_id"))
    paired_tile = explode_buckets(
        F.when(in_largest, other_tiles).otherwise(other_tiles + largest_tiles)
    )
    tiled = members.join(vectors.drop("dimension"), "vec_id")
    tiled = tiled.select(
        *_RUN_KEYS,
        "component",
        "embedding",
        tile.alias("tile"),
        paired_tile.alias("partner"),
    )
    tiled = tiled.withColumns(
        {"row": F.least("tile", "partner"), "column": F.greatest("tile", "partner")}
    )
    return (
        tiled.groupBy(*_RUN_KEYS, "row", "column")
        .applyInArrow(find_tile_edges, "a long, b long")
        .distinct()
    )


def _spanning_pairs(ids: np.ndarray, labels: np.ndarray) -> pa.Table:
    """Connect each id to the minimum id with the same label, producing fewer edges than ids."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    non_root = min_ids[labels] != ids
    return pa.table({"a": min_ids[labels][non_root], "b": ids[non_root]})


def _count_edges(members: DataFrame, threshold: float, tile_vectors: int) -> DataFrame:
    """Return each vector's ``vec_id``, ``component`` and exact edge count (``n_links``) within that component.

    A component's *core* is the set of members within half the threshold angle of its mean direction. The core is a
    clique, so its edge counts follow from its size and a group of duplicates takes linear time. Only pairs involving
    the remaining members, the *fringe*, are compared, in tiles.
    """
    members = materialize(
        members.select("vec_id", "component", _normalize("embedding").alias("unit")),
        "members",
    )
    sums = (
        members.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    mean_directions = sums.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("mean")
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9
    is_core = _dot("unit", "mean") > cos_half_angle * F.sqrt(_dot("mean", "mean"))
    members = join_salted(members, mean_directions, ["component"], ["vec_id"])
    members = materialize(members.withColumn("core", is_core).drop("mean"), "cores")

    component_sizes = members.groupBy("component").agg(
        F.count_if("core").alias("n_core"),
        F.ceil(F.count_if(~F.col("core")) / tile_vectors).alias("fringe_tiles"),
        F.ceil(F.count("*") / tile_vectors).alias("member_tiles"),
    )
    members = join_salted(members, component_sizes, ["component"], ["vec_id"])
    core_counts = members.selectExpr(
        "vec_id", "component", "if(core, n_core - 1, 0) AS n_links"
    )
    counts = core_counts.union(_count_fringe_edges(members, threshold))
    return counts.groupBy("vec_id", "component").agg(F.sum("n_links").alias("n_links"))


def _count_fringe_edges(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial per-vector counts of the edges with at least one endpoint in the fringe."""

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        is_query, is_core, ids = (
            tile[name].to_numpy() for name in ("asks", "core", "vec_id")
        )
        unit_vectors = to_unit_vectors(tile["unit"])
        counts = np.zeros(len(tile), np.int64)
        adjacency = (
            unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold
        ) & (ids[is_query, None] != ids[~is_query])
        counts[is_query], counts[~is_query] = (
            adjacency.sum(axis=1),
            adjacency.sum(axis=0) * is_core[~is_query],
        )
        return pa.table(
            {"vec_id": ids, "component": tile["component"], "n_links": counts}
        ).filter(counts > 0)

    def assign_tiles(
        df: DataFrame, is_query: bool, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        columns = [
            F.lit(is_query).alias("asks"),
            tile_row.alias("row"),
            tile_column.alias("column"),
        ]
        return df.select("vec_id", "component", "core", "unit", *columns)

    fringe_tiles = F.col("fringe_tiles")
    member_tiles = F.col("member_tiles")
    fringe = assign_tiles(
        members.filter("NOT core"),
        True,
        hash_bucket(fringe_tiles, "vec_id"),
        explode_buckets(member_tiles),
    )
    candidates = assign_tiles(
        members,
        False,
        explode_buckets(fringe_tiles),
        hash_bucket(member_tiles, "vec_id"),
    )
    tiles = fringe.union(candidates).groupBy("component", "row", "column")
    return tiles.applyInArrow(
        count_tile_edges, "vec_id long, component long, n_links long"
    )


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _normalize(vector: str) -> Column:
    """L2-normalize the vector, first dividing by its maximum absolute value to avoid overflow or underflow."""
    scaled = _divide_by_scalar(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return _divide_by_scalar(scaled, F.sqrt(_dot(scaled, scaled)))


def _divide_by_scalar(vector: Column | str, divisor: Column) -> Column:
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )
