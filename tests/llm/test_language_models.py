import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from adtally.llm import partial_matching, quality, queries, sharded
from adtally.llm.arrays import lengths_to_offsets
from adtally.llm.kneser_ney import compute_kneser_ney_weights
from adtally.llm.ngrams import NGramCodec
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lowercase,
    prose,
    table,
    words,
)
from tests.support import assert_same_rows


def context_symbol_pairs(symbols, context_length):
    padded = ["start"] * context_length + [*symbols, "end"]
    return [
        (tuple(padded[i : i + context_length]), padded[i + context_length])
        for i in range(len(padded) - context_length)
    ]


def reference_ppm(train_texts, context_length):
    """Build a reference PPM scorer that backs off from the longest context, excluding symbols seen in escaped contexts."""
    trie = defaultdict(Counter)
    for context, symbol in (
        pair
        for text in train_texts
        for pair in context_symbol_pairs(ascii_lowercase(text).encode(), context_length)
    ):
        for start in range(context_length + 1):
            trie[context[start:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (trie.get(context[start:]) for start in range(context_length + 1))
        ):
            total = sum(
                n for other, n in symbol_counts.items() if other not in excluded
            ) + len(symbol_counts)
            if symbol in symbol_counts:
                return escape_prob * symbol_counts[symbol] / total
            escape_prob, excluded = escape_prob * len(
                symbol_counts
            ) / total, excluded | set(symbol_counts)
        return escape_prob / (257 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*pair))
        for pair in context_symbol_pairs(ascii_lowercase(text).encode(), context_length)
    )


def reference_scores(train_texts, rows, context_length):
    counts = Counter(word for text in train_texts for word in [*words(text), None])
    ppm_scorer = reference_ppm(train_texts, context_length)
    for doc_id, text in rows:
        tokens = [*words(text), None]
        unigram_log_prob = sum(math.log10(counts[token] + 1) for token in tokens)
        unigram_log_prob -= len(tokens) * math.log10(counts.total() + len(counts) + 1)
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), unigram_log_prob, ppm_scorer(text)


@pytest.mark.parametrize("history, n_training", [(4, 30), (1, 30), (4, 0)])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, history, n_training):
    monkeypatch.setattr(sharded, "SHARDS_BEFORE_REPLICAS", 2)
    train_texts = [*EDGE_CASE_TEXTS[:6], *(prose(n, 60) for n in range(30))][
        :n_training
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts,
        prose(50, 50_000),
        *(prose(n, 30).title() + "!" for n in range(60, 70)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    models = partial_matching.train_models(make_documents(spark, train_texts), history)
    scored = partial_matching.score_documents(
        table(spark, DOCUMENTS_SCHEMA, rows), models, block_bytes=20_000
    )
    assert_same_rows(
        scored.drop("bits_per_byte"), reference_scores(train_texts, rows, history)
    )
    assert (
        partial_matching.score_documents(make_documents(spark, []), models).count() == 0
    )


def test_held_out_documents_are_scored_but_excluded_from_training(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    ]
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    scores = reference_scores(
        [text for doc_id, text in rows if not is_held_out[doc_id]], rows, 4
    )
    expected = [(doc_id, is_held_out[doc_id], *rest) for doc_id, *rest in scores]
    assert_same_rows(
        queries.code_lengths(spark, small_data).drop("bits_per_byte"), expected
    )


def reference_kneser_ney(texts, alphabet_size):
    counts = {
        3: Counter(
            (*context, symbol)
            for text in texts
            for context, symbol in context_symbol_pairs(text, 2)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def discount(order, count):
        n = Counter(counts[order].values())
        count = min(count, 3)
        can_estimate = n[count] and n[1] + n[2]
        estimate = (
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            if can_estimate
            else 0
        )
        return estimate if 0 < estimate < count else count / 2

    def probability(ngram):
        if not ngram:
            return 1 / (alphabet_size + 1)
        successor_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        ngram_count = counts[len(ngram)][ngram]
        discount_mass = sum(discount(len(ngram), n) for n in successor_counts)
        lower_order_prob = probability(ngram[1:])
        return (
            (
                ngram_count
                - discount(len(ngram), ngram_count)
                + discount_mass * lower_order_prob
            )
            / sum(successor_counts)
            if successor_counts
            else lower_order_prob
        )

    return probability


def test_kneser_ney_probabilities_match_recursive_reference(spark):
    rng, codec = random.Random(0), NGramCodec(3, 40)
    texts = [
        rng.choices(
            range(38), [1 / (n + 1) ** 1.5 for n in range(38)], k=rng.randrange(25)
        )
        for _ in range(120)
    ]

    def build_windows(sequences, model_ids):
        symbols = np.array([symbol for text in sequences for symbol in text], np.uint16)
        return codec.windows(
            symbols, lengths_to_offsets(list(map(len, sequences))), np.array(model_ids)
        )

    counts = Counter(build_windows(texts[:100], [0] * 70 + [5] * 30)[0].tolist())
    weights = dict(
        compute_kneser_ney_weights(
            codec, table(spark, "key long, n long", counts.items())["key", "n"]
        ).collect()
    )
    eval_texts = [[], [39, 39], *texts[95:]]
    for model_id, train_texts in ((0, texts[:70]), (5, texts[70:100]), (9, [])):
        probability, windows = reference_kneser_ney(train_texts, 40), [
            build_windows(eval_texts, [model_id] * len(eval_texts))
        ]
        assert sum(
            probability((0, 1, symbol)) for symbol in [*range(40), "end"]
        ) == pytest.approx(1)
        keys = codec.needed_keys(windows)
        actual, is_trained = codec.log_probabilities(
            windows, keys, np.array([weights.get(key, 0.0) for key in keys])
        )
        expected = [
            sum(
                math.log10(probability((*context, symbol)))
                for context, symbol in context_symbol_pairs(text, 2)
            )
            for text in eval_texts
        ]
        assert actual.tolist() == pytest.approx(expected) and is_trained.all() == bool(
            train_texts
        )


def test_classifier_agrees_with_held_out_labels(spark, medium_data):
    docs, labels = (
        queries.read_corpus_table(spark, medium_data, name)
        for name in ("documents", "labels")
    )
    predictions = queries.classify_quality(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(predictions.select("quality", "kept").collect())
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.9 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_each_language_has_its_own_model_and_threshold(spark):
    # Synthetic text, deliberately corrupted for this test.
    gibberish = "".join(random.Random(0).choices(string.ascii_lowercase + "  ", k=900))
    corrupt_texts = [
        "KALO!! MINE!! " * 30,
        "kalo " * 20 + "mi " * 20 + "suta " * 20,
        gibberish,
        None,
        "",
        " \n",
    ]
    clean_rows = [(n, prose(n, 150), "en") for n in range(100)] + [
        (n, prose(n, 150).upper(), None) for n in range(100, 130)
    ]
    edge_case_rows = [
        (200, prose(200, 60_000), "en"),
        (201, corrupt_texts[0], "untrusted"),
        (None, prose(201, 99), "en"),
        clean_rows[99],
    ]
    rejected_rows = [
        (300 + n, text, "en")
        for n, text in enumerate([*corrupt_texts, prose(300, 150).upper()])
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, clean_rows + edge_case_rows + rejected_rows)
    model = quality.QualityModel.train(
        docs, docs.filter("doc_id < 130"), vocabulary_size=60, max_training_documents=40
    )

    predictions = quality.classify_documents(docs, model).select("doc_id", "kept")
    assert_same_rows(
        predictions,
        [
            (row[0], row not in rejected_rows)
            for row in clean_rows + edge_case_rows + rejected_rows
        ],
    )
    predictions_at_median = (
        quality.classify_documents(docs, model, quantile=0.5, tolerance=1)
        .filter("perplexity IS NOT NULL")
        .collect()
    )
    held_out_ids = {row.doc_id for row in model.held_out_ids.collect()}
    assert len(held_out_ids) >= 90 and held_out_ids < set(range(130))
    for lang in ("en", None):
        perplexities = sorted(
            {
                row.perplexity
                for row in predictions_at_median
                if row.lang == lang and row.doc_id in held_out_ids
            }
        )
        (threshold,) = {
            row.threshold for row in predictions_at_median if row.lang == lang
        }
        assert (
            1 <= threshold / perplexities[math.ceil(len(perplexities) / 2) - 1] < 1.003
        )


def test_classifier_handles_empty_input_without_training_data(spark):
    labels = table(spark, "doc_id long, quality int", [(1, None)])
    assert queries.classify_quality(make_documents(spark, []), labels).count() == 0


@pytest.mark.parametrize("copies_are_clean", [True, False])
def test_heavy_duplication_does_not_skew_language_threshold(spark, copies_are_clean):
    clean_rows = [
        (n, prose(n, 120), "fr" if n < 100 else "en", "web") for n in range(800)
    ]
    # Synthetic text, deliberately corrupted for this test.
    corrupt_rows = [(900, "KA### LO$$$ " * 40, "fr", "web")]
    duplicate_text = prose(999, 200) if copies_are_clean else "MI%%% NE&&& " * 100
    duplicate_rows = [
        (1000 + n, f"{duplicate_text} {prose(n, n % 3)}", "fr", "web")
        for n in range(400)
    ]
    clean_ids = [row[0] for row in clean_rows + duplicate_rows * copies_are_clean]

    docs = table(spark, DOCUMENTS_SCHEMA, clean_rows + corrupt_rows + duplicate_rows)
    model = quality.QualityModel.train(
        docs, table(spark, "doc_id long", [(n,) for n in clean_ids[::4]])
    )
    assert (
        sorted(
            row.doc_id
            for row in quality.classify_documents(docs, model).filter("kept").collect()
        )
        == clean_ids
    )


def test_many_distinct_corrupt_documents_do_not_shift_threshold(spark):
    clean_rows = [(n, prose(n % 100, 120), "en", "web") for n in range(200)]
    # Synthetic text, deliberately corrupted for this test.
    rng, noise_suffixes = random.Random(0), ["###", "$$$", "!!", "&7", "%"]
    corrupt_rows = [
        (
            n,
            " ".join(w + rng.choice(noise_suffixes) for w in prose(n, 120).split()),
            "en",
            "spam",
        )
        for n in range(200, 350)
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, clean_rows + corrupt_rows)
    model = quality.QualityModel.train(
        docs, docs.filter("doc_id < 200 AND doc_id % 2 = 0")
    )

    predictions = quality.classify_documents(docs, model).collect()
    assert sorted(row.doc_id for row in predictions if row.kept) == list(range(200))
    spam_predictions = quality.classify_documents(
        docs.filter("source = 'spam'"), model
    ).collect()
    assert {(row.threshold, row.kept) for row in spam_predictions} == {
        (predictions[0].threshold, False)
    }
    held_out_copy_counts = Counter(
        row.doc_id % 100 for row in model.held_out_ids.collect()
    )
    assert set(held_out_copy_counts.values()) == {2}


def test_model_distinguishes_frequent_words_from_unseen_words_per_language(spark):
    # Synthetic words made of random letters.
    rng = random.Random(0)
    lexicon = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(70_200)]
    trusted_rows = [
        (0, " ".join(lexicon[:70_000] * 3), "en"),
        (1, " ".join(lexicon[70_000:70_100] * 3), "fr"),
    ]
    starts = [*range(0, 70_000, 10_000), 70_000, 70_100]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        trusted_rows
        + [
            (2 + start, " ".join(lexicon[start : start + 100]), "en")
            for start in starts
        ],
    )
    model = quality.QualityModel.train(docs, docs.filter("doc_id < 2"))
    eval_docs = docs.filter("doc_id >= 2")

    perplexities = dict(
        model.perplexities(eval_docs).select("doc_id", "perplexity").collect()
    )
    *in_vocab_ppls, other_lang_ppl, unseen_ppl = (
        perplexities[2 + start] for start in starts
    )
    assert 10 * max(in_vocab_ppls) < unseen_ppl and other_lang_ppl == pytest.approx(
        unseen_ppl
    )
    assert len(model.vocabulary.words) == 70_100

    weights = dict(zip(*model.weights.toArrow().to_pydict().values()))
    for row in model.vocabulary.encode(
        eval_docs.select("doc_id", "lang", "text")
    ).collect():
        symbols = np.frombuffer(row.symbols, model.vocabulary.dtype)
        windows = [
            model.grams.windows(
                symbols, lengths_to_offsets([100]), np.array([row.model])
            )
        ]
        keys = model.grams.needed_keys(windows)
        (log_prob,), _ = model.grams.log_probabilities(
            windows, keys, np.array([weights.get(key, 0.0) for key in keys])
        )
        assert perplexities[row.doc_id] == pytest.approx(
            10 ** ((row.spelling_cost - log_prob) / 101)
        )
