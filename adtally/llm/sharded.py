"""Corpus key counting and sharded weight lookups that do not require any task to hold a whole table in memory.

Exploding to one row per token would shuffle many times the corpus size, and frequent tokens would cause key skew.
Instead, documents are hash-partitioned into blocks of a few megabytes, and each block requests each distinct key once.
Weight tables are sharded by key hash, and a block sends its keys to each shard as one compressed array. When the corpus
needs more tasks than the tables need shards, shards are replicated rather than split further to keep those arrays long.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adtally.llm.arrays import mix64, run_start_mask
from adtally.llm.frames import hash_bucket, count_partitions, materialize
from adtally.llm.key_index import MAX_COUNTER_KEYS, KeyIndex, PartialCounter
from adtally.llm.words import chunks

BLOCK_BYTES = 8 << 20
SHARD_KEYS = 1 << 20
BLOCKS_PER_TASK = 4
SHARDS_BEFORE_REPLICAS = 256

# A message to a shard holds either table data (keys and weights) or a block's lookup request (keys only).
_MESSAGE = pa.schema(
    {
        "shard": "int32",
        "table": "int32",
        "block": "int32",
        "size": "int32",
        "keys": "binary",
        "weights": "binary",
    }
)
_FROM_TABLE = -1
_ADDRESS = ("shard", "replica", "table")

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]


class Scorer(Protocol):
    """Interface for scoring a block of documents in a task. ``schema`` lists the columns that ``score`` returns."""

    schema: str

    def keys(self, block: pa.Table) -> np.ndarray:
        """Return the distinct keys to look up for the block, as 64-bit integers in ascending order."""

    def score(
        self, block: pa.Table, keys: np.ndarray, weights: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Score the block's documents using the weights of ``keys``. Keys missing from the table have weight 0."""


class Model(NamedTuple):
    """A table of ``key`` and ``weight`` with one row per key, and the scorer that reads it."""

    table: DataFrame
    scorer: Scorer


def count_keys(
    df: DataFrame, column: str, extractors: Sequence[KeyExtractor]
) -> list[DataFrame]:
    """Return materialized counts (``key``, ``n``) for each key extractor, in a single pass over the input."""

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = [PartialCounter() for _ in extractors]

        def flush_counters(min_keys: int) -> Iterator[pa.RecordBatch]:
            for extractor_id, counter in enumerate(counters):
                for keys, counts in counter.drain(min_keys):
                    yield pa.record_batch(
                        {
                            "kind": np.full(len(keys), extractor_id, np.int32),
                            "key": keys,
                            "n": counts,
                        }
                    )

        for batch in batches:
            for chunk in chunks(batch, column):
                for extract_keys, counter in zip(extractors, counters):
                    counter.count(extract_keys(chunk))
                yield from flush_counters(MAX_COUNTER_KEYS)
        yield from flush_counters(1)

    partial_counts = df.mapInArrow(count_partition_keys, "kind int, key long, n long")
    counts = materialize(
        partial_counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts"
    )
    return [
        counts.where(F.col("kind") == extractor_id).drop("kind")
        for extractor_id in range(len(extractors))
    ]


def score_blocks(
    df: DataFrame, column: str, models: Sequence[Model], n_blocks: int
) -> DataFrame:
    """Replace ``column`` with the score columns of all models.

    Rows are hashed into ``n_blocks`` blocks by both id and content, so null or duplicate ids do not cause skew.
    """
    scorers = [model.scorer for model in models]
    n_keys = sum(model.table.count() for model in models)
    n_tasks = count_partitions(n_blocks, BLOCKS_PER_TASK)
    n_shards = max(
        count_partitions(n_keys, SHARD_KEYS), min(n_tasks, SHARDS_BEFORE_REPLICAS)
    )
    n_replicas = count_partitions(n_tasks, n_shards)

    def build_requests(block: pa.Table) -> pa.Table:
        block_id, messages = block["block"][0].as_py(), []
        for table, scorer in enumerate(scorers):
            keys = scorer.keys(block)
            messages += [
                _encode_message(shard, table, block_id, keys[indices])
                for shard, indices in _group_by_shard(keys, n_shards)
            ]
        return pa.Table.from_pylist(messages, _MESSAGE)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        response_lookup = {
            (response["table"], response["shard"]): response
            for response in responses.to_pylist()
        }
        columns = {
            name: block[name]
            for name in block.column_names
            if name not in (column, "block")
        }
        for table, scorer in enumerate(scorers):
            keys = scorer.keys(block)
            weights = np.empty(len(keys))
            for shard, indices in _group_by_shard(keys, n_shards):
                weights[indices] = _decode_weights(response_lookup[table, shard])
            columns |= scorer.score(block, keys, weights)
        return pa.table(columns)

    bucketed = df.withColumn("block", hash_bucket(n_blocks, "doc_id", column))
    messages = bucketed.groupBy("block").applyInArrow(
        build_requests, from_arrow_schema(_MESSAGE)
    )
    for table, model in enumerate(models):
        messages = messages.union(_build_weight_messages(model.table, table, n_shards))
    replica_expr = f"explode(if(block = {_FROM_TABLE}, sequence(0, {n_replicas - 1}), array(block % {n_replicas})))"
    routed = messages.withColumn("replica", F.expr(replica_expr)).repartition(
        "shard", "replica"
    )
    responses = routed.sortWithinPartitions(*_ADDRESS, "block").mapInArrow(
        _serve_lookups, messages.schema
    )
    schema = ", ".join(
        [df.drop(column).schema.toDDL(), *(scorer.schema for scorer in scorers)]
    )
    return (
        bucketed.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def count_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Return the block count for about ``block_bytes`` of text per block, with at least one block per core."""
    total_bytes = (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
            0
        ]
        or 0
    )
    return max(
        count_partitions(total_bytes, block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )


def _build_weight_messages(weights: DataFrame, table: int, n_shards: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("key")
            keys, values = batch["key"].to_numpy(), batch["weight"].to_numpy()
            messages = [
                _encode_message(shard, table, _FROM_TABLE, keys[indices])
                | {"weights": _compress(values[indices])}
                for shard, indices in _group_by_shard(keys, n_shards)
            ]
            yield pa.RecordBatch.from_pylist(messages, _MESSAGE)

    return weights.select("key", F.col("weight").cast("double")).mapInArrow(
        encode_batches, from_arrow_schema(_MESSAGE)
    )


def _serve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve a stream of lookup requests, holding only one shard of one table in memory at a time."""
    messages = (
        message
        for batch in batches
        for chunk in chunks(batch, "keys")
        for message in chunk.to_pylist()
    )
    for _, shard_messages in groupby(messages, itemgetter(*_ADDRESS)):
        index = KeyIndex()
        weight_chunks = []
        weights = None
        for message in shard_messages:
            if message["block"] == _FROM_TABLE:
                index.add(_keys(message))
                weight_chunks.append(_decode_weights(message))
                continue
            if weights is None:
                weights = np.concatenate([*weight_chunks, [0.0]])
            payload = _compress(weights[index.find(_keys(message))])
            yield pa.RecordBatch.from_pylist(
                [message | {"keys": None, "weights": payload}], _MESSAGE
            )


def _group_by_shard(
    keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty shard's id with the indices of its keys in ascending order."""
    shard_ids = (mix64(keys.view(np.uint64)) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def _encode_message(shard: int, table: int, block: int, keys: np.ndarray) -> dict:
    """Build a message from sorted keys, delta-encoded and byte-shuffled so the mostly zero high bytes compress well."""
    byte_planes = np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T
    return {
        "shard": shard,
        "table": table,
        "block": block,
        "size": len(keys),
        "keys": _compress(byte_planes),
    }


def _compress(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _keys(message: dict) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(message["keys"], 8 * message["size"], "zstd"), np.uint8
    )
    return np.cumsum(byte_planes.reshape(8, -1).T.copy().view(np.int64))


def _decode_weights(message: dict) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(message["weights"], 8 * message["size"], "zstd"), np.float64
    )
