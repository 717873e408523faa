"""Bin packing of documents into training sequences, without splitting any document that fits in one.

A sequence can hold at most two pieces longer than a third of its capacity, so those large pieces are paired by greedy
matching. The smaller pieces then fill the remaining space using best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from adtally.llm.frames import hash_bucket, count_partitions, materialize
from adtally.llm.tokenizing import Encoder
from adtally.llm.words import chunks
from adtally.scaling.windows import SlicedWindow, over_preceding

PIECES_PER_SHARD = 32_768


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int, dtype: str | None = None
) -> DataFrame:
    """Tokenize the texts and split those longer than ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length`` and ``ids``, the bytes
    of an array of ``dtype``. The default ``dtype`` is the smallest little-endian unsigned type that fits the
    vocabulary. A null or empty text encodes to just the end token. Every row is encoded, including rows with a null or
    duplicate id. Other columns are ignored.
    """
    broadcast_encoder, dtype = (
        encoder.shared(documents.sparkSession),
        dtype or encoder.smallest_dtype,
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "text"):
                token_ids, offsets = broadcast_encoder.value.encode(rows["text"])
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // capacity)
                row_idx = np.repeat(np.arange(len(rows)), piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                piece_lengths = np.minimum(
                    doc_lengths[row_idx] - piece_idx * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": piece_lengths,
                        "ids": to_binary(
                            token_ids.astype(dtype), lengths_to_offsets(piece_lengths)
                        ),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within it, overwriting those columns if present.

    Pieces of each length are distributed round-robin across shards of about ``shard_pieces``, so every shard has the
    length distribution of the whole corpus and packs nearly as tightly. Only the lengths are shuffled to the shards,
    not the tokens. Duplicate rows are packed separately, ties are broken by ``doc_id`` and ``piece``, and empty input
    produces no sequences. Raises ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``.
    """
    payloads = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("carried")
    )
    payloads = materialize(
        payloads.withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    piece_lengths = payloads.select(
        "row", "carried.doc_id", "carried.piece", "carried.length"
    )
    n_pieces, n_valid = piece_lengths.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces are not between 1 and {capacity} tokens long"
        )

    n_shards = count_partitions(n_pieces, shard_pieces)
    window = SlicedWindow.by_sample(
        ["length"], ["doc_id", "piece", "row"], piece_lengths
    )
    ranked = window.annotate(piece_lengths, turn=over_preceding(F.sum, F.lit(1)))
    shard_id = (F.col("turn") + hash_bucket(n_shards, "length")) % n_shards
    ranked = ranked.select("row", "length", "turn", shard_id.alias("shard"))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("turn", "ascending")])
        local_ids, offsets = place(shard["length"].to_pylist(), capacity)
        global_ids = np.array(local_ids) * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": global_ids, "offset": offsets}
        )

    assignments = ranked.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    return payloads.join(assignments, "row").select(
        "carried.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids``, in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    output_columns = {
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
        "ids": token_ids,
    }
    return sequences.withColumns(output_columns).drop("pieces")


def place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return the sequence id and offset of each piece. ``lengths`` must be sorted in descending order."""
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    used_capacity = []

    def assign_piece(piece: int, sequence_id: int | None) -> int:
        if sequence_id is None:
            sequence_id = len(used_capacity)
            used_capacity.append(0)
        sequence_ids[piece], offsets[piece] = sequence_id, used_capacity[sequence_id]
        used_capacity[sequence_id] += lengths[piece]
        return sequence_id

    n_large = sum(3 * length > capacity for length in lengths)
    unmatched, free_space = _SizeIndex(), _SizeIndex()
    for piece in reversed(range(n_large)):
        unmatched.add(lengths[piece], piece)
    while (piece := unmatched.pop_at_most(capacity)) is not None:
        sequence_id = assign_piece(piece, None)
        if (
            paired_piece := unmatched.pop_at_most(capacity - used_capacity[sequence_id])
        ) is not None:
            assign_piece(paired_piece, sequence_id)
        free_space.add(capacity - used_capacity[sequence_id], sequence_id)

    for piece in range(n_large, len(lengths)):
        sequence_id = assign_piece(piece, free_space.pop_at_least(lengths[piece]))
        free_space.add(capacity - used_capacity[sequence_id], sequence_id)
    return sequence_ids, offsets


class _SizeIndex:
    """Items indexed by size. Pops return the closest item at most or at least a given size, or None if none exists."""

    def __init__(self):
        self._sizes: list[int] = []
        self._items: dict[int, list[int]] = {}

    def add(self, size: int, item: int) -> None:
        if size not in self._items:
            insort(self._sizes, size)
        self._items.setdefault(size, []).append(item)

    def pop_at_most(self, size: int) -> int | None:
        return self._pop(bisect_right(self._sizes, size) - 1)

    def pop_at_least(self, size: int) -> int | None:
        return self._pop(bisect_left(self._sizes, size))

    def _pop(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        items = self._items[self._sizes[index]]
        if len(items) == 1:
            del self._items[self._sizes.pop(index)]
        return items.pop()
