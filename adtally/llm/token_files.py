"""Token ids as Parquet list columns, laid out for selective reads.

A token directory holds two tables. ``tokens`` has one file per shard, range-partitioned by ``doc_id``, and each row has
the document's ``ids``, token count and offset within the shard. ``shards`` has one row per file, with its ``doc_id``
range and global token offset. Row groups and pages are small and indexed, so a filter on ``doc_id`` reads only a few
pages, and a query that does not select ``ids`` reads no token data.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.arrays import to_list_array
from adtally.llm.tokenizing import Encoder
from adtally.llm.words import chunks
from adtally.scaling.joins import Lookup, join_lookup

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, shard_start long"


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings: token id encoding, row group and page sizes, and compression."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            # Each row is a whole document, so check the sizes every few rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    documents: DataFrame, path: str, encoder: Encoder, layout: FileLayout = FileLayout()
) -> None:
    """Tokenize each document in full into a new token directory. ``shards`` is written last as a completion marker.

    A null or empty text encodes to just the end id. Null document ids sort first, and rows with duplicate ids are all
    written, ordered by text. Other columns are ignored. Empty input produces empty tables.
    """
    spark = documents.sparkSession
    broadcast_encoder = encoder.shared(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for chunk in chunks(batch, "text"):
                ids, offsets = broadcast_encoder.value.encode(chunk["text"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": np.full(len(chunk), shard, np.int32),
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_list_array(ids, offsets),
                    }
                )
                tokens_written += len(ids)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode_shard, TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    by_shard = (
        spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens").groupBy("shard")
    )
    shards = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    tokens = spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")
    shard_starts = (
        spark.read.schema(SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "shard_start")
    )
    joined = join_lookup(
        tokens, Lookup.of_stored(shard_starts), ["shard"], spread_by=["shard_offset"]
    )
    return joined.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of token ids, serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return checksums(ids)
