import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.components import connected_components
from adtally.llm.key_index import KeyIndex, PartialCounter
from adtally.llm.words import Words, chunks
from tests.llm.corpus import reference_connected_components, table, words

TEXTS = st.lists(
    st.none() | st.text("aAbzZ@[é\x00 \t\n\x0b\x1f", max_size=40),
    min_size=1,
    max_size=8,
)
KEY_BATCHES = st.lists(
    st.lists(st.integers(-20, 20) | st.integers(-(2**63), 2**63 - 1)), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert np.diff(actual.offsets).tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes())))
        == len(set(expected))
        == len(set(actual.hashes()))
    )


@settings(deadline=None)
@given(KEY_BATCHES)
def test_key_ids_and_counts_are_preserved_as_index_grows(batches):
    index = KeyIndex()
    partial_counter = PartialCounter()
    total_counts = Counter()
    for batch in [*batches, []]:
        keys = np.array(batch, np.int64)
        key_ids = index.intern(keys)
        assert index.keys[key_ids].tolist() == batch
        partial_counter.count(keys)
        for drained_keys, counts in partial_counter.drain(5 if batch else 1):
            total_counts.update(dict(zip(drained_keys.tolist(), counts.tolist())))
    assert total_counts == Counter(key for batch in batches for key in batch)
    assert index.size == len(total_counts)


def test_chunking_never_splits_rows():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    assert [len(chunk) for chunk in chunks(batch, "text", 4)] == [3, 1, 1]


def test_connected_components_across_chunks_for_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000), 400)
    edges = [*zip(path, path[1:]), *((1500, leaf) for leaf in range(1000, 1700))]
    edges += [
        (rng.randrange(2000, 2700), rng.randrange(2000, 2700)) for _ in range(400)
    ]
    edges_df = table(
        spark, "x long, y long", [*edges, *edges[:9], (None, 1), (9000, 9000)]
    ).select("x", "y")
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    expected = reference_connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert dict(connected_components(edges_df, chunk_links=200).collect()) == expected
