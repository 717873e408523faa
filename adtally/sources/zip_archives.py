"""Read zipped CSV files, mapping columns by header name.

Spark has no zip codec, so Python decompresses the members into a stream of text blocks. Each member must be
decompressed sequentially by a single task. The far more expensive parsing and casting run in Spark after the blocks
are repartitioned, so one very large archive does not become a bottleneck.
"""

import contextlib
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.csv_text import (
    has_field_count,
    find_header_indexes,
    split_fields,
    split_lines,
    unquote,
    unquote_sql,
)
from adtally.functions.evaluation import evaluate_once
from adtally.functions.parsing import missing_to_null
from adtally.schemas import CAMPAIGN_COLUMNS
from adtally.scaling.joins import Lookup, join_lookup
from adtally.sources.csv_files import valid_records
from adtally.sources.filesystem import to_arrow_uri
from adtally.sources.landing import file_id, extension_glob
from adtally.sources.scratch import checkpoint_rows

EXTENSIONS = ("zip",)

BLOCK_BYTES = 1024 * 1024

# Larger archives are not loaded into a row; the task reads them directly from storage instead.
IN_MEMORY_BYTES = 64 * 1024 * 1024

# Maps lowercase header names to column names where the two differ.
HEADER_ALIASES = {"date": "campaign_date"}

_BLOCKS_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "member_name": pa.string(),
        "header": pa.string(),
        "block": pa.int64(),
        "text": pa.string(),
    }
)
_BLOCKS_DDL = (
    "file_id bigint, member_name string, header string, block bigint, text string"
)
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", extension_glob(EXTENSIONS))
        .load(folder)
    )


def read_blocks(
    spark: SparkSession, folder: str, in_memory_bytes: int = IN_MEMORY_BYTES
) -> DataFrame:
    """Read the CSV members of the folder's archives as blocks of complete lines.

    A corrupt archive produces a single error block, with a null member name and header and the error as its text.
    Each archive is decompressed once and checkpointed to the shared folder. Any blocks read from it before the error
    are dropped by file id.
    """
    files_df = _read_archives(spark, folder)
    small_files_df = files_df.filter(F.col("length") <= in_memory_bytes).select(
        file_id(), "path", "content"
    )
    large_files_df = files_df.filter(F.col("length") > in_memory_bytes).select(
        file_id(), "path"
    )
    archives_df = small_files_df.unionByName(large_files_df, allowMissingColumns=True)
    blocks_df = archives_df.mapInArrow(_decompress_batches, _BLOCKS_DDL).repartition(
        "file_id", "member_name", "block"
    )
    blocks_df = checkpoint_rows(blocks_df)
    errors_df = blocks_df.filter(F.col("member_name").isNull())
    corrupt_ids = Lookup.of_stored(errors_df.select("file_id"))
    return (
        join_lookup(blocks_df, corrupt_ids, ["file_id"], "left_anti", ["block"]).union(
            errors_df
        )
        if corrupt_ids.size
        else blocks_df
    )


def empty_file_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return an error block for each zero-byte archive. Spark lists these files but never scans them."""
    files_df = _read_archives(spark, folder)
    jvm = spark.sparkContext._jvm
    # Convert Spark's existing file listing to a DataFrame in the JVM, without transferring it to Python.
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ),
        spark,
    )
    paths_df = listing_df.selectExpr("replace(value, ':///', ':/') AS file_path")
    unscanned_df = paths_df.join(
        files_df.select("_metadata.file_path"), "file_path", "left_anti"
    )
    file_name = F.substring_index("file_path", "/", -1)
    return unscanned_df.select(
        file_id(file_name, "file_path"), F.lit("File has no bytes").alias("text")
    )


def parse_by_header(blocks_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into the 16 string columns, plus ``is_record``: whether its field count matches the header.

    Header names are matched case-insensitively. Missing columns and missing-value tokens become null. ``is_record``
    is null on the error line of a corrupt archive.
    """
    aliases = F.create_map(
        *[F.lit(name) for pair in HEADER_ALIASES.items() for name in pair]
    )
    header_names = F.transform(
        split_fields("header"), lambda field: F.lower(unquote(field))
    )
    column_names = F.transform(
        header_names, lambda name: F.coalesce(F.try_element_at(aliases, name), name)
    )
    named_df = blocks_df.select("*", evaluate_once(column_names).alias("names"))

    lineage_columns = ["file_id", "member_name"]
    header_indexes = find_header_indexes("names", CAMPAIGN_COLUMNS)
    indexed_df = named_df.select(
        *lineage_columns,
        "text",
        F.array_size("names").alias("width"),
        header_indexes.alias("places"),
    )
    lines_df = indexed_df.select(
        *lineage_columns,
        "width",
        "places",
        F.explode(split_lines("text")).alias("line"),
    ).filter("line <> ''")
    fields_df = lines_df.withColumn("fields", evaluate_once(split_fields("line")))
    value_exprs = [
        f"{unquote_sql(f'get(fields, places[{index}])')} AS {name}"
        for index, name in enumerate(CAMPAIGN_COLUMNS)
    ]
    columns = [missing_to_null(F.col(name)).alias(name) for name in CAMPAIGN_COLUMNS]
    is_record = F.when(
        F.col("member_name").isNotNull(),
        has_field_count(F.col("fields"), F.col("width")),
    )
    return fields_df.selectExpr("*", *value_exprs).select(
        *lineage_columns, "line", *columns, is_record.alias("is_record")
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the well-formed records from the folder's archives, skipping corrupt archives."""
    return valid_records(parse_by_header(read_blocks(spark, folder)))


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for batch in batches:
        for archive in batch.to_pylist():
            for row in _decompress_archive(archive["path"], archive["content"]):
                buffered_rows.append({"file_id": archive["file_id"], **row})
                buffered_bytes += len(row["text"])
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(
                        buffered_rows, _BLOCKS_ARROW_SCHEMA
                    )
                    buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, _BLOCKS_ARROW_SCHEMA)


def _decompress_archive(path: str, content: bytes | None) -> Iterator[dict]:
    """Yield the blocks of one archive. On encountering corruption, yield an error block and stop."""
    with contextlib.ExitStack() as stack:
        if content is None:
            filesystem, file_path = FileSystem.from_uri(to_arrow_uri(path))
            source = StoredFile(
                stack.enter_context(filesystem.open_input_file(file_path))
            )
        else:
            source = StoredFile(pa.BufferReader(content))
        try:
            archive = stack.enter_context(zipfile.ZipFile(source))
            for member in archive.infolist():
                if member.filename.endswith(".csv"):
                    yield from _read_member_blocks(archive, member)
                else:
                    _verify_member(archive, member)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {"text": repr(error)}


class StorageError(Exception):
    """A storage read failed. Unlike archive corruption, this fails the task so that Spark retries it."""


class StoredFile:
    """A file wrapper for ``zipfile`` that raises read failures as ``StorageError``, distinct from a decoder's ``OSError``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("The archive points before its start")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        try:
            data = (
                self._file.read_at(
                    remaining if size < 0 else min(size, remaining), self._position
                )
                if remaining
                else b""
            )
        except OSError as error:
            raise StorageError(error) from error
        self._position += len(data)
        return data


def _verify_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> None:
    with archive.open(member) as stream:
        while stream.read(BLOCK_BYTES):
            pass


def _read_member_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[dict]:
    with archive.open(member) as stream:
        header = (
            stream.readline()
            .decode("utf-8-sig", "replace")
            .removesuffix("\n")
            .removesuffix("\r")
        )
        for block_index, data in enumerate(
            iter(lambda: stream.read(BLOCK_BYTES) + stream.readline(), b"")
        ):
            text = data.decode("utf-8", "replace")
            yield {
                "member_name": member.filename,
                "header": header,
                "block": block_index,
                "text": text,
            }
