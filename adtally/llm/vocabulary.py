"""Per-language vocabularies, with a word shape fallback for rare words.

Every word that occurs at least ``MIN_COUNT`` times in a language gets its own symbol in that language. An
out-of-vocabulary (OOV) word maps to its shape: its length bucket and the classes of its leading and trailing
characters. It incurs the extra cost of choosing among the language's OOV words of that shape. Runs of three or more
identical words get dedicated shapes, because an n-gram model cannot distinguish such repetition from a likely word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import concat_ranges, row_sums, run_start_mask, to_binary
from adtally.llm.key_index import KeyIndex
from adtally.llm.sharded import count_keys
from adtally.llm.words import Words, chunks

MIN_COUNT = 3

# Byte classes: 0 = symbol, 1 = lowercase letter or non-ASCII byte, 2 = uppercase letter, 3 = digit, 4 = punctuation.
_BYTE_CLASSES = np.zeros(256, np.int64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = 1
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = 2
_BYTE_CLASSES[ord("0") : ord("9") + 1] = 3
_BYTE_CLASSES[list(b".,;:!?")] = 4
_LENGTH_CLASSES = np.digitize(np.arange(21), [6, 10, 20])
_NUM_WORD_SHAPES = 5 * 5 * 5 * 4
_SHORTEST_RUN, _LONGEST_RUN = 3, 6
_NUM_SHAPES = 512


@dataclass(frozen=True)
class Vocabulary:
    """Word keys grouped by language, with each language's vocabulary size.

    ``spelling_costs`` holds the log10 of the OOV word count for each language and shape. A language's id is its index
    in ``languages``, and all unknown languages share the next id.
    """

    languages: Sequence[str | None]
    words: np.ndarray
    sizes: np.ndarray
    spelling_costs: np.ndarray

    @classmethod
    def learn(cls, documents: DataFrame, max_size: int | None = None) -> "Vocabulary":
        """Build a vocabulary of words that reach ``MIN_COUNT`` in their language, optionally the top ``max_size``."""
        languages = [row.lang for row in documents.select("lang").distinct().collect()]
        languages.sort(key=repr)
        (counts,) = count_keys(
            documents.select("lang", "text"),
            "text",
            [lambda batch: _keys(batch, languages)[0]],
        )
        n_classes = _count_classes(languages)
        frequent = counts.filter(
            (F.col("n") >= MIN_COUNT)
            & (F.pmod("key", F.lit(_NUM_SHAPES)) < _NUM_WORD_SHAPES)
        )
        if max_size is not None:
            frequent = frequent.orderBy(F.desc("n"), "key").limit(max_size)
        word_keys = frequent.select("key").toArrow()["key"].to_numpy()
        word_keys = word_keys[
            np.lexsort((word_keys, word_keys % n_classes // _NUM_SHAPES))
        ]

        vocab_counts = np.bincount(word_keys % n_classes, minlength=n_classes).reshape(
            -1, _NUM_SHAPES
        )
        shapes = (
            counts.groupBy(F.pmod("key", F.lit(n_classes)).alias("class"))
            .count()
            .toArrow()
        )
        oov_counts = (
            np.bincount(
                shapes["class"].to_numpy(), shapes["count"].to_numpy(), n_classes
            ).reshape(-1, _NUM_SHAPES)
            - vocab_counts
        )
        # A repeated-word or unseen shape could be any word, so it uses the language's total OOV count.
        use_shape_count = (oov_counts > 0) & (np.arange(_NUM_SHAPES) < _NUM_WORD_SHAPES)
        costs = np.log10(
            1
            + np.where(
                use_shape_count, oov_counts, oov_counts.sum(axis=1, keepdims=True)
            )
        )
        return cls(languages, word_keys, vocab_counts.sum(axis=1), costs)

    @property
    def n_symbols(self) -> int:
        return _NUM_SHAPES + int(self.sizes.max())

    @property
    def dtype(self) -> str:
        return "<u2" if self.n_symbols <= 1 << 16 else "<u4"

    def encode(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``symbols`` (a ``dtype`` array serialized as bytes) and their ``spelling_cost``.

        Symbol ids are specific to each language, and ``model`` holds the language id.
        """
        languages = self.languages
        dtype = self.dtype
        costs = self.spelling_costs.ravel()
        index = KeyIndex(self.words)
        word_symbols = np.append(concat_ranges(_NUM_SHAPES, self.sizes), 0)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(batch, "text"):
                    keys, offsets, language_ids = _keys(chunk, languages)
                    word_indices = index.find(keys)
                    symbols = np.where(
                        word_indices < 0,
                        keys & (_NUM_SHAPES - 1),
                        word_symbols[word_indices],
                    )
                    spelling_costs = row_sums(
                        np.where(word_indices < 0, costs[keys & (len(costs) - 1)], 0),
                        offsets,
                    )
                    chunk = chunk.drop_columns("text").append_column(
                        "symbols", to_binary(symbols.astype(dtype), offsets)
                    )
                    chunk = chunk.append_column(
                        "spelling_cost", pa.array(spelling_costs)
                    )
                    yield chunk.append_column("model", pa.array(language_ids))

        schema = f"{documents.drop('text').schema.toDDL()}, symbols binary, spelling_cost double, model long"
        return documents.mapInArrow(encode_batches, schema)


def _count_classes(languages: Sequence[str | None]) -> int:
    """Return a power of two large enough to index every (language, shape) pair."""
    return _NUM_SHAPES << len(languages).bit_length()


def _keys(
    batch: pa.RecordBatch, languages: Sequence[str | None]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word keys with the language id packed above the shape bits, their offsets, and each text's language id."""
    language_ids = pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type))
    language_ids = language_ids.fill_null(len(languages)).to_numpy().astype(np.int64)
    keys, offsets = _tokenize(batch["text"])
    keys &= -_count_classes(languages) | _NUM_SHAPES - 1
    return (
        keys | np.repeat(language_ids * _NUM_SHAPES, np.diff(offsets)),
        offsets,
        language_ids,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts into a ragged array of word keys: hashes with the shape packed into the low bits."""
    words = Words.of(texts)
    hashes = words.hashes().view(np.int64)
    first = _BYTE_CLASSES[words.data[words.starts]]
    last = _BYTE_CLASSES[words.data[words.ends - 1]]
    penultimate = _BYTE_CLASSES[words.data[np.maximum(words.ends - 2, words.starts)]]
    shapes = ((first * 5 + penultimate) * 5 + last) * 4 + _LENGTH_CLASSES.take(
        words.ends - words.starts, mode="clip"
    )

    is_run_start = np.append(run_start_mask(hashes), True)
    is_run_start[words.offsets] = True
    run_lengths = np.diff(np.flatnonzero(is_run_start))
    word_run_lengths = np.repeat(run_lengths, run_lengths)
    is_repeated = word_run_lengths >= _SHORTEST_RUN
    shapes[is_repeated] = _NUM_WORD_SHAPES + np.minimum(
        word_run_lengths[is_repeated], _LONGEST_RUN
    )
    return hashes & -_NUM_SHAPES | shapes, words.offsets
