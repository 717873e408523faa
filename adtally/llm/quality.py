"""Document quality filtering by perplexity under per-language n-gram models trained on trusted text."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.arrays import GOLDEN_RATIO, distinct, from_binary, mix64, row_sums
from adtally.llm.frames import count_partitions, materialize
from adtally.llm.key_index import KeyIndex
from adtally.llm.kneser_ney import compute_kneser_ney_weights
from adtally.llm.ngrams import NGramCodec, RaggedArray
from adtally.llm.sharded import (
    BLOCK_BYTES,
    Model,
    count_blocks,
    count_keys,
    score_blocks,
)
from adtally.llm.shingles import multiset_min_hash
from adtally.llm.vocabulary import Vocabulary
from adtally.llm.words import Words, chunks
from adtally.scaling.joins import Lookup, join_lookup, join_null_safe

# Histogram bins per unit of log10 perplexity. Quantiles are read from the histogram and rounded up to a bin edge.
BINS_PER_DECADE = 1000
# A document's family is the MinHash of its shingles of this size. Exact duplicates and most near-duplicates share it.
FAMILY_SHINGLE_SIZE = 13
# One in this many trusted families is always held out from training, even when trusted data is scarce.
HOLDOUT_MODULUS = 5

# Bits per key and maximum cell count of the key bitmap. Once the size is capped, more keys only add false positives.
_SIEVE_BITS_PER_KEY, _SIEVE_CELLS = 16, 1 << 21
# A word plus its space is about three times the size of its two-byte encoded symbol.
_TEXT_BYTES_PER_BLOCK = 3 * BLOCK_BYTES


@dataclass(frozen=True)
class QualityModel:
    """Per-language interpolated modified Kneser-Ney models, each with its own vocabulary, stored in one table.

    ``held_out_ids`` identifies the trusted documents in ``corpus`` that have no duplicate in the training set.
    """

    vocabulary: Vocabulary
    grams: NGramCodec
    weights: DataFrame
    sieve: np.ndarray
    corpus: DataFrame
    held_out_ids: DataFrame

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        trusted_ids: DataFrame,
        order: int = 3,
        vocabulary_size: int | None = None,
        max_training_documents: int = 4000,
    ) -> "QualityModel":
        """Train on the documents whose ``doc_id`` is in ``trusted_ids``.

        Up to ``max_training_documents`` whole documents are sampled by hash, balanced across languages. The rest,
        excluding duplicates of the sample, are held out to calibrate the thresholds. Unless ``vocabulary_size`` is
        given, the vocabulary includes every word that is not rare in its language.
        """
        texts = documents.select("doc_id", "lang", "text")
        training_ids, held_out_ids = _split_train_holdout(
            _filter_by_ids(texts, trusted_ids), max_training_documents
        )
        sample = materialize(
            texts.join(F.broadcast(training_ids), "doc_id", "left_semi"),
            "trusted-sample",
        )
        vocabulary = Vocabulary.learn(sample, vocabulary_size)
        codec = NGramCodec(order, vocabulary.n_symbols)
        if codec.spare_bits < len(vocabulary.languages).bit_length():
            raise ValueError(
                "lower the order or the vocabulary size: the keys leave no room for the language"
            )
        # Materialize first: encoding and counting in one task would need two Python workers per core.
        encoded = materialize(vocabulary.encode(sample), "trusted-symbols")
        dtype = vocabulary.dtype
        (ngram_counts,) = count_keys(
            encoded,
            "symbols",
            [lambda batch: _extract_ngram_windows(batch, codec, dtype)[0]],
        )
        weights = materialize(
            compute_kneser_ney_weights(codec, ngram_counts), "quality-model"
        )
        return cls(
            vocabulary,
            codec,
            weights,
            _build_key_bitmap(weights),
            documents,
            held_out_ids,
        )

    def perplexities(
        self, documents: DataFrame, block_bytes: int = _TEXT_BYTES_PER_BLOCK
    ) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``n_tokens`` (including the end token), ``perplexity`` and ``family`` per row.

        A null ``lang`` is treated as its own language. Perplexity is null if the text has no words or its language has
        no trusted text. Other input columns are ignored.
        """
        encoded = self.vocabulary.encode(documents.select("doc_id", "lang", "text"))
        model = Model(
            self.weights,
            _PerplexityScorer(self.grams, self.vocabulary.dtype, self.sieve),
        )
        scored = score_blocks(
            encoded, "symbols", [model], count_blocks(documents, block_bytes)
        )
        return scored.select("doc_id", "lang", "n_tokens", "perplexity", "family")


def classify_documents(
    documents: DataFrame,
    model: QualityModel,
    quantile: float = 2 / 3,
    tolerance: float = 10.0,
) -> DataFrame:
    """Return each document's perplexity, the ``threshold`` for its language and a ``kept`` flag.

    The threshold is ``tolerance`` times a perplexity quantile of the language's held-out trusted documents, so it does
    not depend on how much of the input is low quality. The defaults reject only perplexities far above those of trusted
    text, leaving a clean corpus intact. Documents exactly at the threshold are kept. Texts that are null or have no
    words are rejected, other texts without a model are kept, and empty input gives an empty result.

    Each family of duplicates contributes its mean to the quantile once. The quantile falls back to the input documents
    only when a language's trusted texts all belong to one family, which leaves nothing to hold out.
    """
    scored = materialize(model.perplexities(documents), "perplexities")
    if documents is model.corpus:
        held_out = _filter_by_ids(scored, model.held_out_ids)
    else:
        held_out = model.perplexities(
            _filter_by_ids(
                model.corpus.select("doc_id", "lang", "text"), model.held_out_ids
            )
        )
    combined = held_out.withColumn("held_out", F.lit(True)).unionByName(
        scored.withColumn("held_out", F.lit(False))
    )
    mean_bin = F.ceil(F.avg(F.ceil(F.log10("perplexity") * BINS_PER_DECADE))).alias(
        "bin"
    )
    families = (
        combined.filter("perplexity IS NOT NULL")
        .groupBy("lang", "held_out", "family")
        .agg(mean_bin)
    )
    histogram = families.groupBy("lang", "held_out", "bin").count()
    lang_window = Window.partitionBy("lang")
    histogram = histogram.withColumn(
        "decides", F.col("held_out") == F.max("held_out").over(lang_window)
    ).filter("decides")
    reaches_quantile = F.sum("count").over(
        lang_window.orderBy("bin")
    ) >= quantile * F.sum("count").over(lang_window)
    threshold = F.pow(
        10.0, F.min("bin") / BINS_PER_DECADE + math.log10(tolerance)
    ).alias("threshold")
    thresholds = (
        histogram.withColumn("reached", reaches_quantile)
        .filter("reached")
        .groupBy("lang")
        .agg(threshold)
    )

    with_thresholds = join_lookup(
        scored.drop("family"),
        Lookup.of_query(thresholds),
        ["lang"],
        "left",
        spread_by=["doc_id"],
    )
    return with_thresholds.withColumn(
        "kept", F.expr("n_tokens > 1 AND coalesce(perplexity <= threshold, true)")
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return join_lookup(
        df,
        Lookup.of_query(ids.select("doc_id").dropna().distinct()),
        ["doc_id"],
        "left_semi",
    )


def _split_train_holdout(
    trusted: DataFrame, max_training_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of a capped training sample, and the ids of all documents that share no family with it."""

    def add_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                words = Words.of(chunk["text"])
                families = pa.array(
                    multiset_min_hash(
                        words.hashes(), words.offsets, FAMILY_SHINGLE_SIZE
                    )
                )
                yield chunk.drop_columns("text").append_column(
                    "family", families
                ).filter(np.diff(words.offsets) > 0)

    trusted = trusted.mapInArrow(
        add_families, f"{trusted.drop('text').schema.toDDL()}, family long"
    )
    # MinHash values skew lower for longer texts, so rehash them to get a uniform distribution.
    trusted = materialize(
        trusted.withColumn("family", F.xxhash64("family")), "trusted-families"
    )
    family = F.col("family")
    family_bounds = [F.min(family).alias("least"), F.max(family).alias("greatest")]
    lang_stats = Lookup.of_query(
        trusted.groupBy("lang").agg(F.count("*").alias("count"), *family_bounds)
    )
    # A language with two or more families gets at least one on each side of the split.
    is_trainable = (family == F.col("greatest")) | (
        (family != F.col("least")) & (family % HOLDOUT_MODULUS != 0)
    )
    candidates = join_lookup(
        trusted, lang_stats, ["lang"], spread_by=["doc_id"]
    ).filter(is_trainable)
    # Scale a uniform hash by the language's document count so the lowest keys are balanced across languages.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") * F.col(
        "count"
    )
    training_ids = materialize(
        candidates.orderBy(sample_key, "doc_id")
        .limit(max_training_documents)
        .select("doc_id"),
        "training-ids",
    )
    training_families = (
        trusted.join(F.broadcast(training_ids), "doc_id", "left_semi")
        .select("lang", "family")
        .distinct()
    )
    return training_ids, join_null_safe(
        trusted, F.broadcast(training_families), ["lang", "family"], "left_anti"
    ).select("doc_id")


def _build_key_bitmap(weights: DataFrame) -> np.ndarray:
    """Build a membership bitmap of 64-bit cells, where each key sets the bit at ``key mod (total bits - 1)``."""
    n_cells = (
        min(count_partitions(_SIEVE_BITS_PER_KEY * weights.count(), 64), _SIEVE_CELLS)
        | 1
    )
    positions = weights.select(F.pmod("key", F.lit(64 * n_cells - 1)).alias("place"))
    bits = positions.selectExpr(
        "place div 64 AS cell", "shiftleft(1L, int(place % 64)) AS bit"
    )
    nonzero_cells = bits.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _extract_ngram_windows(
    batch: pa.RecordBatch, codec: NGramCodec, dtype: str
) -> RaggedArray:
    return codec.windows(
        *from_binary(batch["symbols"], dtype), batch["model"].to_numpy()
    )


def _compute_family_hashes(batch: pa.RecordBatch, dtype: str) -> np.ndarray:
    symbols, offsets = from_binary(batch["symbols"], dtype)
    return multiset_min_hash(
        mix64(symbols.astype(np.uint64) + GOLDEN_RATIO), offsets, FAMILY_SHINGLE_SIZE
    )


@dataclass(frozen=True)
class _PerplexityScorer:
    """Perplexity scorer that prefilters lookups with the key bitmap, since most n-grams are unseen and have weight 0."""

    grams: NGramCodec
    dtype: str
    sieve: np.ndarray
    schema = "n_tokens long, perplexity double, family long"

    def keys(self, block: pa.Table) -> np.ndarray:
        index = KeyIndex(distinct(self._empty_grams(block)))
        for chunk in chunks(block, "symbols"):
            for keys, _ in self._grams(chunk):
                positions = keys % (64 * len(self.sieve) - 1)
                index.intern(
                    keys[(self.sieve[positions >> 6] >> (positions & 63)) & 1 == 1]
                )
        return np.sort(index.keys)

    def score(
        self, block: pa.Table, keys: np.ndarray, weights: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        index, weights = KeyIndex(keys), np.append(weights, 0.0)
        weight_sums = [
            sum(
                row_sums(weights[index.find(ngrams)], offsets)
                for ngrams, offsets in self._grams(chunk)
            )
            for chunk in chunks(block, "symbols")
        ]
        n_tokens = np.diff(from_binary(block["symbols"], self.dtype)[1]) + 1
        base_weights = weights[index.find(self._empty_grams(block))]
        log_probs = np.concatenate(weight_sums) + n_tokens * (
            base_weights - math.log10(self.grams.alphabet + 1)
        )
        perplexities = 10 ** (
            (block["spelling_cost"].to_numpy() - log_probs) / n_tokens
        )
        return {
            "n_tokens": n_tokens,
            "perplexity": pa.array(
                perplexities, mask=(base_weights == 0) | (n_tokens == 1)
            ),
            "family": np.concatenate(
                [
                    _compute_family_hashes(chunk, self.dtype)
                    for chunk in chunks(block, "symbols")
                ]
            ),
        }

    def _empty_grams(self, block: pa.Table) -> np.ndarray:
        return block["model"].to_numpy() << self.grams.length * self.grams.bits

    def _grams(self, batch: pa.RecordBatch) -> Iterator[RaggedArray]:
        windows, offsets = _extract_ngram_windows(batch, self.grams, self.dtype)
        for length in range(1, self.grams.length + 1):
            yield windows & self.grams.suffix_mask(length), offsets
