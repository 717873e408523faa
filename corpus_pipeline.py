"""Build packed training sequences from raw documents: quality filtering, deduplication, source mixing and packing.

Each stage takes the session, the previous stage's output and the data folder. The first three stages preserve all
input columns, regardless of their names. Every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import mixing, packing, queries
from adtally.llm.frames import materialize, exclude_ids
from adtally.llm.near_duplicates import find_near_duplicates
from adtally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those whose text is null or has no words.

    Rows that share an id, including a null id, are all dropped if any of them is rejected.
    """
    classified_df = queries.classify_quality(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return exclude_ids(docs, classified_df.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Rows with no words or a null id are not clustered and are kept. Rows that share an id are kept or dropped together.
    """
    return exclude_ids(docs, find_near_duplicates(docs).filter("NOT kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents, preserving their ids, so that each source reaches its target.

    Null is treated as its own source, and rows that share an id within a source are sampled together.
    """
    return mixing.apply_mix(docs, queries.plan_corpus_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its 16-bit token ids and position in a sequence.

    Null or empty text is encoded as just the end-of-text token. Each copy of an upsampled document is packed separately.
    """
    pieces_df = packing.split_into_pieces(
        docs, queries.load_corpus_encoder(), queries.SEQUENCE_TOKENS
    )
    return packing.pack(pieces_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
