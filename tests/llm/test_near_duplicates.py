import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.near_duplicates import find_near_duplicates
from adtally.llm.prefix_filter import find_candidate_pairs
from adtally.llm.shingles import MinMaxHash, build_shingle_sets
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    reference_connected_components,
    prose,
    table,
    words,
)
from tests.support import assert_same_rows, tuples

SHINGLE_SETS_SCHEMA = "doc_id long, component long, shingles array<long>"


def shingles(text):
    tokens = words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def linked(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def test_components_match_brute_force(spark):
    base_text = prose(1, 110)
    shared_passage = prose(2, 80)
    long_text = prose(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        "a b c d",
        "a b c d e",
        "a " * 5,
        "a " * 50,
    ]
    texts += [long_text, apply_random_edits(long_text, 9, 0)]
    texts += [
        apply_random_edits(base_text, 1 + seed % 5, seed) for seed in range(250)
    ] + [base_text.upper()] * 150
    texts += [
        f"{shared_passage} {prose(100 + seed, 5 + seed % 60)}" for seed in range(200)
    ]
    texts += [numbered_words(start, start + 74) for start in range(0, 200, 10)]
    texts += [numbered_words(1000, 1104), numbered_words(1000, 1078)]
    random.Random(0).shuffle(texts)

    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if linked(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    expected = [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(shingle_sets))
    ]
    assert_same_rows(find_near_duplicates(make_documents(spark, texts)), expected)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "x"),
        (None, "x"),
        (1, "x"),
        (2, "y"),
        (3, "x"),
        (3, "y"),
        (4, "z"),
        (4, "z"),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False)] + [
        (None, 1, None, True),
        (3, 1, 1, False),
        (4, 1, 4, True),
    ] * 2
    assert_same_rows(
        find_near_duplicates(table(spark, DOCUMENTS_SCHEMA, rows)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_prefix_filter_has_no_false_negatives_and_ignores_shared_passage(spark):
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(200)]
    shingle_sets += [
        {*range(100, 160), *range(n * 1000, n * 1000 + 11)} for n in range(200, 500)
    ]
    component_ids = [0 if n % 3 == 0 else n for n in range(len(shingle_sets))]
    shingles_df = table(
        spark,
        SHINGLE_SETS_SCHEMA,
        [
            (n, component_ids[n], list(shingle_set))
            for n, shingle_set in enumerate(shingle_sets)
        ],
    )
    candidate_pairs = set(tuples(find_candidate_pairs(shingles_df, 75, slice_sets=16)))
    cross_component_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if component_ids[a] != component_ids[b]
    ]
    assert (
        {
            (a, b)
            for a, b in cross_component_pairs
            if linked(shingle_sets[a], shingle_sets[b])
        }
        <= candidate_pairs
        <= {(a, b) for a, b in cross_component_pairs if b < 200}
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    shingle_sets = build_shingle_sets(
        pa.array([numbered_words(0, 8), numbered_words(2, 10)]), 1
    )
    matches = np.array(
        [
            np.equal(*MinMaxHash(seed=seed).signatures(*shingle_sets))
            for seed in range(300)
        ]
    )
    assert matches[:, :120].mean() == pytest.approx(0.6, abs=0.015)
    assert matches[:, 120:].mean() == pytest.approx(0.6, abs=0.015)
    assert np.corrcoef(matches[:, :120].ravel(), matches[:, 120:].ravel())[0, 1] < 0
