import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from adtally.llm import queries
from adtally.llm.neighbours import VantageIndex
from adtally.llm.similar_vectors import count_required_passes, find_similar_vectors
from tests.llm.corpus import EMBEDDINGS_SCHEMA, reference_connected_components, table
from tests.support import assert_same_rows, tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [1.0, -math.inf, 1.0],
]


def exact_neighbours(vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(vectors.astype(float) - vectors[query_id]).sum(axis=1)
        )
        nearest_ids = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ][:k]
        yield from (
            (query_id, rank, n, distances[n].item())
            for rank, n in enumerate(nearest_ids, 1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_unrelaxed_search_is_exact_with_ties_and_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(0).integers(1, 12, (4500, 3)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [
        *enumerate([*vectors.tolist(), *INVALID_VECTORS]),
        (None, [1.0] * 3),
        (1, [99.0] * 3),
    ]
    embeddings = table(spark, EMBEDDINGS_SCHEMA, rows)
    query_vectors = embeddings.filter(
        "vec_id % 50 = 0 OR vec_id >= 4500 OR vec_id IS NULL"
    )
    actual = VantageIndex.build(embeddings).search(
        query_vectors, relaxation=1, task_components=100
    )
    assert_same_rows(actual, exact_neighbours(vectors, range(0, 4500, 50)))


def test_higher_relaxation_prunes_more_with_bounded_error(spark):
    vectors = np.random.default_rng(0).standard_normal((12_000, 6)).astype(np.float32)
    embeddings = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = VantageIndex.build(embeddings)
    expected = list(exact_neighbours(vectors, range(0, 12_000, 100)))
    recalls = []
    for relaxation in (2, 50):
        actual = sorted(
            tuples(
                index.search(
                    embeddings.filter("vec_id % 100 = 0"), relaxation=relaxation
                )
            )
        )
        assert all(
            exact[3] <= row[3] <= relaxation * exact[3]
            for row, exact in zip(actual, expected, strict=True)
        )
        recalls.append(recall(actual, expected))
    assert recalls[0] >= 0.98 and recalls[1] < 0.9


def test_recall_on_sample_embeddings(spark, medium_data):
    vectors = np.array(
        pq.read_table(f"{medium_data}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    expected = list(exact_neighbours(vectors, range(0, len(vectors), 100)))
    assert recall(tuples(queries.nearest_vectors(spark, medium_data)), expected) >= 0.9


def test_search_with_few_or_no_candidates(spark):
    embeddings = table(
        spark, EMBEDDINGS_SCHEMA, [(1, [3.0, 4.0]), (2, [6.0, 8.0]), (3, [1.0])]
    )
    assert_same_rows(
        VantageIndex.build(embeddings).search(embeddings),
        [(1, 1, 2, 5.0), (2, 1, 1, 5.0)],
    )
    assert (
        VantageIndex.build(table(spark, EMBEDDINGS_SCHEMA, []))
        .search(embeddings)
        .count()
        == 0
    )


def test_similar_vectors_match_brute_force_when_clusters_exceed_window(spark):
    rng = np.random.default_rng(0)

    def make_cluster(size, spread):
        return rng.standard_normal(24) + spread * rng.standard_normal((size, 24))

    arc = np.pad(
        [[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(12)],
        ((0, 0), (0, 22)),
    )
    clusters = [
        make_cluster(300, 0),
        make_cluster(200, 0.05),
        make_cluster(150, 0.3),
        *(make_cluster(2, 0.3) for _ in range(80)),
        make_cluster(300, 9),
        arc,
    ]
    vectors = rng.permutation(np.concatenate(clusters)).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    rows = [
        *enumerate([*vectors.tolist(), *INVALID_VECTORS, [1.0]]),
        (None, vectors[0].tolist()),
        (0, vectors[0].tolist()),
    ]
    expected = [
        (
            (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
            if n in component_ids
            else (n, 0, n, True)
        )
        for n, _ in rows
    ]
    assert_same_rows(
        find_similar_vectors(
            table(spark, EMBEDDINGS_SCHEMA, rows), window=16, tile_vectors=40
        ),
        expected,
    )


def test_finds_pairs_near_threshold_when_cluster_exceeds_window(spark):
    rng = np.random.default_rng(0)

    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    # Cosine similarity is about 0.78 between cluster members and 0.905 within each planted pair.
    directions = normalize(rng.standard_normal((1200, 63)))
    orthogonal = rng.standard_normal((300, 63))
    orthogonal = normalize(
        orthogonal
        - (orthogonal * directions[:300]).sum(axis=1, keepdims=True) * directions[:300]
    )
    angle = math.acos((0.905 - 0.78) / 0.22)
    offsets = np.concatenate(
        [
            directions,
            math.cos(angle) * directions[:300] + math.sin(angle) * orthogonal,
            directions[[0] * 200],
        ]
    )
    cluster = np.insert(math.sqrt(0.22) * offsets, 0, math.sqrt(0.78), axis=1)
    vectors = rng.permutation(
        np.concatenate([cluster, rng.standard_normal((300, 64))])
    ).astype(np.float32)
    unit_vectors = normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    actual = find_similar_vectors(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        window=8,
        tile_vectors=150,
    )
    assert_same_rows(
        actual,
        [
            (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
            for n in component_ids
        ],
    )


def test_pass_count_grows_with_table_size_to_maintain_recall():
    assert [
        count_required_passes(n, 1024, 0.9, 0.999) for n in (0, 1024, 10_000, 10**6)
    ] == [1, 1, 8, 29]


def test_similar_vectors_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_vectors(table(spark, EMBEDDINGS_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        find_similar_vectors(table(spark, EMBEDDINGS_SCHEMA, []), threshold=1.5)


def test_similarity_is_independent_of_vector_magnitude(spark):
    rows = [
        (n, [3 * scale, -4 * scale]) for n, scale in enumerate([1e-200, 1.0, 1e200])
    ] + [(3, [4e200, 3e200])]
    expected = [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), (3, 0, 3, True)]
    assert_same_rows(
        find_similar_vectors(
            table(spark, "vec_id long, embedding array<double>", rows)
        ),
        expected,
    )
