"""Corpus queries with their production settings. Each takes a Spark session and a data directory.

The directory contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import (
    extraction,
    layouts,
    mixing,
    packing,
    partial_matching,
    quality,
    token_files,
    url_filter,
)
from adtally.llm.near_duplicates import find_near_duplicates
from adtally.llm.neighbours import VantageIndex
from adtally.llm.similar_vectors import find_similar_vectors
from adtally.llm.tokenizing import Encoder
from adtally.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_corpus_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the corpus tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Encoder(Path(directory, TOKENIZER_FILE), END_ID, by_word=True)


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify all documents with a model trained on those labelled as high quality."""
    return quality.classify_documents(
        documents, quality.QualityModel.train(documents, labels.filter("quality = 1"))
    )


def plan_corpus_mix(documents: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        documents, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS, mixing.prose_weight("text")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extractor = extraction.train_extractor(
        layouts.generate_example_pages(spark, extraction.MAX_TRAINING_PAGES)
    )
    return extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), extractor
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of sources."""
    return plan_corpus_mix(read_corpus_table(spark, data_dir, "documents"))


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        load_corpus_encoder(),
    )
    exported = token_files.read_token_files(spark, output_dir)
    return exported.select(
        "doc_id",
        "start",
        "n_tokens",
        token_files.ids_checksum("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and aliases."""
    return url_filter.filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document by its perplexity under a model trained on those labelled as high quality."""
    return classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level model and a word-level baseline, both trained on 6/7 of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scored = partial_matching.score_documents(
        documents, partial_matching.train_models(documents.filter(~is_held_out))
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VantageIndex.build(embeddings).search(embeddings.filter("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's checksum and position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        documents, load_corpus_encoder(), SEQUENCE_TOKENS, dtype="<u4"
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


QUERIES = (
    main_text,
    url_verdicts,
    document_quality,
    code_lengths,
    duplicate_documents,
    duplicate_vectors,
    nearest_vectors,
    source_mix,
    token_export,
    packed_sequences,
)
