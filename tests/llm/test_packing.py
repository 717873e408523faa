import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import packing
from adtally.llm.queries import load_corpus_encoder
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose, table

PIECES_SCHEMA = "doc_id long, piece int, length long"


def check_contiguous_sequences(placements, capacity):
    """Assert that (sequence_id, offset, length) placements are contiguous and within capacity; return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
        assert sequence_lengths[sequence_id] <= capacity
    return list(sequence_lengths.values())


def test_large_pieces_pair_greedily_and_small_pieces_use_best_fit():
    sequence_ids, offsets = packing.place([100, 70, 60, 55, 45, 38, 36, 30, 5, 2], 100)
    assert sequence_ids == [0, 1, 2, 3, 3, 2, 4, 1, 4, 2]
    assert offsets == [0, 0, 0, 0, 55, 60, 0, 70, 36, 98]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30)))
def test_no_two_sequences_can_be_merged(lengths):
    lengths.sort(reverse=True)
    sequence_lengths = sorted(
        check_contiguous_sequences(zip(*packing.place(lengths, 30), lengths), 30)
    )
    assert len(sequence_lengths) < 2 or sequence_lengths[0] + sequence_lengths[1] > 30


def test_sharded_packing_is_near_unsharded_efficiency_and_order_independent(spark):
    rng = random.Random(0)
    lengths = [min(1 + int(rng.lognormvariate(4.5, 1)), 512) for _ in range(8000)] + [
        200
    ] * 4000
    pieces = table(
        spark, PIECES_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    packed = packing.pack(pieces, 512, shard_pieces=2000).collect()
    sequence_lengths = check_contiguous_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 512
    )
    assert sum(sequence_lengths) == sum(lengths)
    assert len(sequence_lengths) <= 1.005 * len(
        set(packing.place(sorted(lengths, reverse=True), 512)[0])
    )
    assert sorted(
        packing.pack(pieces.repartition(2), 512, shard_pieces=2000).collect()
    ) == sorted(packed)


def test_packing_preserves_all_tokens(spark, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(0, 20_000),
        *(prose(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "other")]
    packed = packing.pack(
        packing.split_into_pieces(
            table(spark, DOCUMENTS_SCHEMA, rows), load_corpus_encoder(), 64
        ),
        64,
    )

    expected = Counter()
    for doc_id, token_ids in ((doc_id, plain_ids(text)) for doc_id, text in rows):
        expected.update(
            (doc_id, start // 64, start, tuple(token_ids[start : start + 64]))
            for start in range(0, len(token_ids), 64)
        )
    pieces = packed.collect()
    assert (
        Counter(
            (*row[:3], tuple(np.frombuffer(row.ids, "<u2").tolist())) for row in pieces
        )
        == expected
    )

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert len(sequences) == len(
        check_contiguous_sequences(
            [(row.sequence_id, row.offset, row.length) for row in pieces], 64
        )
    )
    assert all(
        sequences[row.sequence_id].ids[2 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_pack_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        packing.pack(
            packing.split_into_pieces(
                table(spark, DOCUMENTS_SCHEMA, []), load_corpus_encoder(), 64
            ),
            64,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(
            table(spark, PIECES_SCHEMA, [(1, 0, 65), (2, 0, None), (3, 0, 64)]), 64
        )
