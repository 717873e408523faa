"""Document scoring by code length under prediction by partial matching (PPM).

The model is a trie of byte contexts, counted over all training texts and stored as a table. A byte is encoded in the
longest context in which it was observed, after an escape from each longer one. A context with ``d`` distinct symbols
in ``n`` occurrences has escape probability ``d / (n + d)`` (method C), and after an escape its symbols are excluded
from the shorter context. The empty context backs off to a uniform distribution over the 256 bytes and the end marker.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.arrays import from_binary, row_sums
from adtally.llm.frames import materialize
from adtally.llm.key_index import KeyIndex
from adtally.llm.ngrams import NGramCodec, RaggedArray, compute_backoff_weights
from adtally.llm.sharded import (
    BLOCK_BYTES,
    Model,
    count_blocks,
    count_keys,
    score_blocks,
)
from adtally.llm.words import Words, chunks, ascii_lower

CONTEXT_BYTES = 4


class TextModels(NamedTuple):
    """The PPM model and its baseline, a word unigram model with add-one smoothing."""

    baseline: Model
    partial_matching: Model


def train_models(
    documents: DataFrame, context_bytes: int = CONTEXT_BYTES
) -> TextModels:
    """Train both models on each full ``text``, lowercasing A-Z. Nulls count as empty, and rows are not deduplicated."""
    texts = documents.select("text")
    ppm_scorer = _PPMScorer(NGramCodec(context_bytes + 1, 256))
    word_counts, ngram_counts = count_keys(
        texts, "text", [_hash_words, lambda rows: ppm_scorer.windows(rows)[0]]
    )
    n_words, n_distinct = word_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    n_texts = texts.count()
    baseline = _UnigramScorer(n_texts, n_words + n_texts, n_distinct + (n_texts > 0))
    weights = materialize(
        compute_backoff_weights(
            ppm_scorer.grams, _estimate_probabilities(ppm_scorer.grams, ngram_counts)
        ),
        "byte-model",
    )
    return TextModels(
        Model(word_counts.toDF("key", "weight"), baseline), Model(weights, ppm_scorer)
    )


def score_documents(
    documents: DataFrame, models: TextModels, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every row of ``documents``, including those with a null or duplicate ``doc_id``. Other columns are ignored.

    ``score`` is the log10 probability of the text and its end marker under PPM, and ``bits_per_byte`` is the code
    length per encoded symbol. The baseline's tokens are the words plus an end marker: ``n_known`` of the ``n_tokens``
    occur among the ``train_tokens``, and ``base_score`` is the log10 probability of all the text's tokens. A null or
    empty text is scored as just the end marker. Models trained on an empty table give all symbols equal probability.
    """
    texts = documents.select("doc_id", "text")
    return score_blocks(texts, "text", models, count_blocks(texts, block_bytes))


def _estimate_probabilities(codec: NGramCodec, ngram_counts: DataFrame) -> DataFrame:
    """Estimate PPM probabilities per context and symbol. A context has at most 257 symbols and 257 child contexts."""
    lengths = F.explode(F.sequence(F.lit(1), F.lit(codec.length))).alias("length")
    suffixes = ngram_counts.filter(codec.is_prediction(F.col("key"))).select(
        "key", "n", lengths
    )
    trie = suffixes.groupBy(
        codec.suffix(F.col("key"), F.col("length")).alias("key"), "length"
    )
    trie = trie.agg(F.sum("n").alias("n"))

    context_window = Window.partitionBy(codec.context(F.col("key")))
    trie = trie.withColumns(
        {
            "escapes": F.count("*").over(context_window),
            "total": F.sum(F.col("n") + 1).over(context_window),
        }
    )
    trie = materialize(trie, "byte-trie")

    suffix_counts = trie.selectExpr(
        "key AS suffix", "n AS shorter_n", "total AS shorter_total"
    )
    joined = trie.withColumn(
        "suffix", codec.suffix(F.col("key"), F.col("length") - 1)
    ).join(suffix_counts, "suffix", "left")
    joined = joined.fillna({"shorter_n": 1, "shorter_total": codec.alphabet + 1})
    # Excluding this context's symbols scales up the shorter context's remaining symbol and escape probabilities equally.
    exclusion_factor = F.try_divide(
        "shorter_total",
        F.col("shorter_total") - F.sum("shorter_n").over(context_window),
    )
    return joined.select(
        "key",
        (F.col("n") / F.col("total")).alias("probability"),
        (F.col("shorter_n") / F.col("shorter_total")).alias("shorter"),
        (
            F.col("escapes") / F.col("total") * F.coalesce(exclusion_factor, F.lit(1.0))
        ).alias("backoff"),
    )


def _hash_words(rows: pa.RecordBatch) -> np.ndarray:
    return Words.of(rows["text"]).hashes()


@dataclass(frozen=True)
class _PPMScorer:
    grams: NGramCodec
    schema = "score double, bits_per_byte double"

    def windows(self, rows: pa.RecordBatch) -> RaggedArray:
        text_bytes, offsets = from_binary(rows["text"])
        return self.grams.windows(ascii_lower(text_bytes), offsets)

    def keys(self, block: pa.Table) -> np.ndarray:
        return self.grams.needed_keys(self._texts(block))

    def score(
        self, block: pa.Table, keys: np.ndarray, weights: np.ndarray
    ) -> dict[str, np.ndarray]:
        scores, _ = self.grams.log_probabilities(self._texts(block), keys, weights)
        n_symbols = np.diff(from_binary(block["text"])[1]) + 1
        return {"score": scores, "bits_per_byte": -scores * math.log2(10) / n_symbols}

    def _texts(self, block: pa.Table) -> Iterator[RaggedArray]:
        return map(self.windows, chunks(block, "text"))


@dataclass(frozen=True)
class _UnigramScorer:
    n_ends: int
    n_tokens: int
    n_different: int
    schema = "n_tokens long, n_known long, train_tokens long, base_score double"

    def keys(self, block: pa.Table) -> np.ndarray:
        seen = KeyIndex()
        for rows in chunks(block, "text"):
            seen.intern(_hash_words(rows))
        return np.sort(seen.keys)

    def score(
        self, block: pa.Table, keys: np.ndarray, weights: np.ndarray
    ) -> dict[str, np.ndarray]:
        index = KeyIndex(keys)
        log_counts = np.log10(weights + 1)
        chunk_stats = []
        for rows in chunks(block, "text"):
            words = Words.of(rows["text"])
            word_log_counts = log_counts.take(index.find(words.hashes()))
            known_counts = row_sums(
                (word_log_counts > 0).astype(np.int64), words.offsets
            )
            chunk_stats.append(
                (
                    np.diff(words.offsets) + 1,
                    known_counts,
                    row_sums(word_log_counts, words.offsets),
                )
            )
        n_tokens, n_known, log_numerators = map(np.concatenate, zip(*chunk_stats))
        log_denominator = math.log10(self.n_tokens + self.n_different + 1)
        return {
            "n_tokens": n_tokens,
            "n_known": n_known + (self.n_ends > 0),
            "train_tokens": np.full(len(n_tokens), self.n_tokens),
            "base_score": log_numerators
            + math.log10(self.n_ends + 1)
            - n_tokens * log_denominator,
        }
