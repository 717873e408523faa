"""Cluster near-duplicate documents with min-max hashing. The cost scales with corpus size, not the number of pairs.

1. Group documents with identical shingle sets into an equivalence class, represented by its minimum id.
2. Bucket the classes by LSH banding of their signatures, and compare each member with its bucket's minimum-id member.
3. That fully resolves buckets of size two. In larger buckets, members may match each other but not the minimum-id
   member, so an exact prefix filter generates candidate pairs among those not already connected by step 2.

Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import slice_by_size, to_list_array
from adtally.llm.components import connected_components
from adtally.llm.frames import join_salted, prefilter_by_ids, materialize
from adtally.llm.prefix_filter import find_candidate_pairs
from adtally.llm.shingles import MinMaxHash, compute_fingerprints, build_shingle_sets
from adtally.llm.words import CHUNK_BYTES, chunks
from adtally.scaling.windows import SlicedWindow, over_group


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    hasher: MinMaxHash = MinMaxHash(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``
    (whether that is the row's own id) for each row. Text that is null or has no words has no shingles or edges. Rows
    with a null id have no edges and a null component, and are kept. Rows with the same id count as one document, with
    the edges of all their texts. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, shingle_words, hasher), "sketches")

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = valid_sketches.groupBy("high", "low").agg(
        F.min("doc_id").alias("least"),
        F.count("*").alias("n_copies"),
        F.first("buckets").alias("buckets"),
    )
    classes = materialize(classes, "classes")
    duplicate_classes = classes.filter("n_copies > 1").select("high", "low", "least")
    exact_duplicates = join_salted(
        valid_sketches.select("doc_id", "high", "low"),
        duplicate_classes,
        ["high", "low"],
        ["doc_id"],
    )

    edges = _find_class_edges(texts, classes, shingle_words, percent).union(
        exact_duplicates.select("least", "doc_id")
    )
    components = connected_components(edges).toDF("doc_id", "component")
    doc_components = sketches.select("doc_id", "n_shingles").join(
        components.filter("component != doc_id"), "doc_id", "left"
    )
    return doc_components.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def _find_class_edges(
    texts: DataFrame, classes: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return edges between class representatives that give the same connected components as the full edge set."""
    star_pairs = materialize(_build_star_pairs(classes), "stars")
    candidates = star_pairs.select(
        F.explode(F.array("a", "b")).alias("doc_id"), "crowded"
    )
    candidates = candidates.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    texts = prefilter_by_ids(texts.filter("text IS NOT NULL"), candidates).join(
        candidates, "doc_id"
    )
    texts = materialize(texts.distinct(), "candidate-texts")
    components = connected_components(
        _verify_pairs(star_pairs, texts, shingle_words, percent)
    )

    large_bucket_docs = texts.filter("crowded").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    large_bucket_docs = large_bucket_docs.select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), "text"
    )
    remaining_pairs = materialize(
        find_candidate_pairs(
            materialize(
                _compute_shingle_sets(large_bucket_docs, shingle_words), "sets"
            ),
            percent,
        ),
        "pairs",
    )
    return components.union(
        _verify_pairs(remaining_pairs, texts.filter("crowded"), shingle_words, percent)
    )


def _build_star_pairs(classes: DataFrame) -> DataFrame:
    """Pair each bucket's minimum-id class ``a`` with every other member ``b``.

    The ``crowded`` column flags pairs that come from at least one bucket with more than two members.
    """
    members = classes.select(
        F.col("least").alias("b"), F.explode("buckets").alias("bucket")
    )
    window = SlicedWindow.by_sample(["bucket"], ["b"], members)
    members = window.annotate(
        members, a=over_group(F.min, "b"), n_members=over_group(F.sum, F.lit(1))
    )
    return (
        members.filter("a != b")
        .groupBy("a", "b")
        .agg((F.max("n_members") > 2).alias("crowded"))
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, hasher: MinMaxHash
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
                high, low = compute_fingerprints(shingles, offsets)
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "high": high,
                    "low": low,
                }
                yield pa.record_batch(
                    columns
                    | {"buckets": to_list_array(hasher.buckets(shingles, offsets))}
                )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, high long, low long, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text"):
                shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
                yield chunk.drop_columns("text").append_column(
                    "shingles", to_list_array(shingles.view(np.int64), offsets)
                )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, component long, shingles array<long>"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose full shingle sets meet the Jaccard similarity threshold."""

    def to_shingle_sets(column: pa.Array) -> list[np.ndarray]:
        shingles, offsets = build_shingle_sets(column, shingle_words)
        return np.split(shingles, offsets[1:-1])

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[f"text_{side}"]).to_numpy() for side in "ab"
            )
            for chunk in (batch[span] for span in slice_by_size(sizes, CHUNK_BYTES)):
                match_mask = list(
                    map(
                        is_similar,
                        to_shingle_sets(chunk["text_a"]),
                        to_shingle_sets(chunk["text_b"]),
                    )
                )
                yield chunk.select(["a", "b"]).filter(match_mask)

    joined = pairs.select("a", "b")
    for side in "ab":
        text_lookup = texts.select(
            F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")
        )
        joined = join_salted(
            joined, text_lookup, [side], ["b" if side == "a" else "a"], population=pairs
        )
    return joined.mapInArrow(verify_batches, "a long, b long")
