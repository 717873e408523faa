"""Back-off n-gram models over symbol sequences, stored so that scoring takes one lookup per n-gram.

A back-off model assigns a seen n-gram its own probability, and an unseen one the probability of its suffix times the
back-off factor of its context. In log space this telescopes: define an n-gram's weight as its gain over backing off,
plus its own back-off factor as the context of the next symbol. A text's log probability is then the sum of the weights
of its n-grams of all orders, where unseen n-grams have zero weight.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import (
    distinct,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from adtally.llm.key_index import KeyIndex

# Symbol codes within a key. 0 is reserved for the unused slots of a shorter n-gram.
_START, _END, _FIRST_SYMBOL = 1, 2, 3

RaggedArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NGramCodec:
    """Losslessly packs n-grams of up to ``length`` symbols, each less than ``alphabet``, into integer keys.

    The last symbol occupies the most significant slot, so clearing the lowest slots of a key yields a suffix. The
    spare high bits can hold a model id when several models share a table.
    """

    length: int
    alphabet: int

    def __post_init__(self):
        if self.length < 1 or self.spare_bits < 0:
            raise ValueError(
                f"{self.length} symbols out of {self.alphabet} do not make a 64-bit key"
            )

    @property
    def bits(self) -> int:
        return (_FIRST_SYMBOL + self.alphabet - 1).bit_length()

    @property
    def spare_bits(self) -> int:
        return 63 - self.length * self.bits

    def suffix_mask(self, length: int) -> int:
        return -1 << self.bits * (self.length - length)

    def suffix(self, key: Column, length: Column | int) -> Column:
        """Return the key of the n-gram's last ``length`` symbols."""
        return key.bitwiseAND(
            F.call_function(
                "shiftleft", F.expr("-1L"), self.bits * (self.length - F.lit(length))
            )
        )

    def context(self, key: Column) -> Column:
        """Return the key of the n-gram without its last symbol."""
        context_bits = F.shiftleft(key, self.bits).bitwiseAND(~self.suffix_mask(0))
        return self.suffix(key, 0).bitwiseOR(context_bits)

    def is_prediction(self, key: Column) -> Column:
        """Return whether a key ends in a symbol or the end marker, rather than the start marker."""
        return (
            F.shiftright(key, self.bits * (self.length - 1)).bitwiseAND(
                (1 << self.bits) - 1
            )
            != _START
        )

    def windows(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        model_ids: np.ndarray | None = None,
    ) -> RaggedArray:
        """Return each text's full-length keys: one for the start padding, one per symbol and one for the end marker."""
        text_lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(text_lengths + self.length + 1)
        starts = padded_offsets[:-1]
        ends = padded_offsets[1:] - 1
        padded = np.zeros(padded_offsets[-1], np.int32)
        padded[concat_ranges(starts, np.full(len(text_lengths), self.length))] = _START
        padded[ends] = _END
        padded[padded == 0] = symbols + np.int32(_FIRST_SYMBOL)

        keys = padded.astype(np.int64)
        for lag in range(1, self.length):
            keys <<= self.bits
            keys[lag:] |= padded[:-lag]
        keys = np.delete(
            keys, concat_ranges(starts, np.full(len(text_lengths), self.length - 1))
        )
        if model_ids is not None:
            keys |= np.repeat(
                model_ids.astype(np.int64) << self.length * self.bits, text_lengths + 2
            )
        return keys, lengths_to_offsets(text_lengths + 2)

    def needed_keys(self, batches: Iterable[RaggedArray]) -> np.ndarray:
        """Return the sorted, distinct keys of all orders needed to score these windows."""
        seen = KeyIndex()
        for windows, _ in batches:
            seen.intern(windows)
        levels = [np.sort(seen.keys)]
        for length in reversed(range(self.length)):
            suffixes = levels[-1] & self.suffix_mask(length)
            levels.append(suffixes[run_start_mask(suffixes)])
        return distinct(np.concatenate(levels))

    def log_probabilities(
        self, batches: Iterable[RaggedArray], keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log10 probability, including the end marker, and whether its model had training data."""
        index = KeyIndex(keys)
        empty_context_weights = weights[index.find(keys & self.suffix_mask(0))]
        totals = empty_context_weights - math.log10(self.alphabet + 1)
        start_corrections = totals.copy()
        for length in range(1, self.length + 1):
            totals += weights[index.find(keys & self.suffix_mask(length))]

        scores, is_trained = [], []
        for windows, offsets in batches:
            key_indices = index.find(windows)
            start_indices = key_indices[offsets[:-1]]
            scores.append(
                row_sums(totals.take(key_indices), offsets)
                - start_corrections[start_indices]
            )
            is_trained.append(empty_context_weights[start_indices] != 0)
        return np.concatenate(scores), np.concatenate(is_trained)


def compute_backoff_weights(codec: NGramCodec, estimates: DataFrame) -> DataFrame:
    """Convert probability estimates into a model table of ``key`` and ``weight``.

    ``estimates`` holds each seen n-gram's ``key``, its ``probability``, the ``backoff`` factor of its context, and the
    probability of its suffix as ``shorter``.
    """
    gain = F.log10(F.col("probability") / (F.col("backoff") * F.col("shorter")))
    ngram_entry = F.struct(
        "key", gain.alias("gain"), F.lit(None).cast("double").alias("factor")
    )
    context_entry = F.struct(
        codec.context(F.col("key")).alias("key"),
        F.lit(0.0).alias("gain"),
        F.log10("backoff").alias("factor"),
    )
    entries = estimates.select(F.inline(F.array(ngram_entry, context_entry)))
    return entries.groupBy("key").agg(
        (F.sum("gain") + F.coalesce(F.max("factor"), F.lit(0.0))).alias("weight")
    )
