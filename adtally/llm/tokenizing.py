"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library."""

import itertools
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from adtally.llm.arrays import append_to_buffer, lengths_to_offsets, concat_ranges
from adtally.llm.key_index import KeyIndex
from adtally.llm.words import Words

# A worker clears its word cache once it holds more than this many token ids.
REMEMBERED_IDS = 8 << 20

_WORDS_PER_CALL = 64
_SEPARATOR = "~"
_PROBE = " It's  a\ttest,\r\nof 12 cafés \u0301x\x0b...\x0cEnd "


class Encoder:
    """Encodes texts as token ids, appending ``end_id`` to each text instead of the tokenizer's special tokens.

    Set ``by_word`` for a tokenizer that drops whitespace and never uses context across it. A word then has the same ids
    in any position, so each worker encodes it once and caches the result.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int, by_word: bool = False):
        self.end_id, self.by_word = end_id, by_word
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.smallest_dtype = (
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else "<u4"
        )
        if by_word and not np.array_equal(
            self._encode_each([_PROBE])[0], self._encode_each(_PROBE.split())[0]
        ):
            raise ValueError(
                f"{tokenizer_file} keeps white space, so it cannot encode word by word"
            )

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so workers reuse it across tasks. Executors do not need the tokenizer file."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a ragged array of token ids. A null text is treated as empty."""
        if self.by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, lengths = self._encode_each(
                [
                    _decode_utf8(text or b"")
                    for text in texts.cast(pa.binary()).to_pylist()
                ]
            )
            offsets = lengths_to_offsets(lengths)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_memory")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so extra threads would only consume memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory()

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(itertools.chain.from_iterable(rows), np.int32), np.fromiter(
            map(len, rows), np.int64
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memory.n_ids > REMEMBERED_IDS:
            del self._memory
        cache, words = self._memory, Words.of(texts)
        hashes = words.hashes(keep_case=True)
        cache_indices = cache.index.find(hashes)

        misses = np.flatnonzero(cache_indices < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        cache_indices[misses] = cache.index.size + inverse
        data = words.data.tobytes()
        new_idx = misses[first_indices]
        new_words = [
            data[start:end]
            for start, end in zip(
                words.starts[new_idx].tolist(), words.ends[new_idx].tolist()
            )
        ]
        cache.add(new_hashes, *self._encode_words(new_words))

        ids, offsets = cache.ids_of(cache_indices)
        return ids, offsets[words.offsets]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts. Words are batched with separators for faster encoding."""
        delimiter = f" {_SEPARATOR} ".encode()
        separator_ids, _ = self._encode_each([_SEPARATOR])
        ids, _ = self._encode_each(
            [
                _decode_utf8(delimiter.join(batch) + delimiter)
                for batch in itertools.batched(words, _WORDS_PER_CALL)
            ]
        )
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(word_ends) == len(words):
            return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        return self._encode_each([_decode_utf8(word) for word in words])


class _WordMemory:
    """Cache of token ids, keyed by 64-bit word hash."""

    def __init__(self):
        self.index, self.n_ids = KeyIndex(), 0
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._offsets = append_to_buffer(
            self._offsets, self.index.size + 1, self.n_ids + np.cumsum(lengths)
        )
        self._ids = append_to_buffer(self._ids, self.n_ids, ids)
        self.index.add(hashes)
        self.n_ids += len(ids)

    def ids_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._offsets.take(indices)
        lengths = self._offsets.take(indices + 1) - starts
        return self._ids.take(concat_ranges(starts, lengths)), lengths_to_offsets(
            lengths
        )


class _PickleByValue:
    """Unpickles to ``value``. A broadcast would otherwise refer to classes that the executors may not have."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
