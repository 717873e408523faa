"""Word splitting and hashing. Words are delimited by ASCII whitespace, and lowercasing applies only to A-Z."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import (
    GOLDEN_RATIO,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_by_size,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process text in chunks of this size so their arrays fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunks(
    batch: pa.RecordBatch | pa.Table, column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive row slices, each holding about ``target_bytes`` of the given string or binary column."""
    for row_slice in slice_by_size(
        pc.binary_length(batch[column]).fill_null(0).to_numpy(), target_bytes
    ):
        yield batch[row_slice]


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


class Words(NamedTuple):
    """Word spans ``data[start:end]`` for a batch of texts; ``offsets`` delimit each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, text_offsets = from_binary(texts)
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self, keep_case: bool = False) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each full word, processed in 8-byte blocks."""
        padded = np.concatenate(
            [self.data if keep_case else ascii_lower(self.data), np.zeros(8, np.uint8)]
        )
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO
        )

        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        blocks = (
            windows[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_words] += row_sums(
            mix64(mix64(blocks) + byte_offsets.view(np.uint64) * GOLDEN_RATIO),
            lengths_to_offsets(block_counts),
        )
        return mix64(hashes)
