"""The landing folder: delivered files, each named after its id."""

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.sources.filesystem import Folder, to_arrow_uri
from adtally.sources.scratch import new_scratch_path
from adtally.sources.tables import read_table


def land_files(df: DataFrame, content_column: str, folder: str, extension: str) -> str:
    """Write each row's content to ``<folder>/<file_id>.<extension>`` from the executors, and return the folder.

    Spark has no whole-file writer. Each file is written to a hidden temporary path and then renamed, so streams never
    see a partial file and task retries are idempotent.
    """
    target_uri = to_arrow_uri(Folder(df.sparkSession, folder).create().path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for file_id, data in zip(
                batch["file_id"].to_pylist(), batch["data"], strict=True
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(data.as_buffer())
                fs.move(temp_path, f"{root}/{file_id}.{extension}")
            yield batch.select(["file_id"])

    files_df = df.select("file_id", F.col(content_column).cast("binary").alias("data"))
    files_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
    return folder


def land_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the files in the ``csv_files`` table to a new shared landing folder, and return its path."""
    return land_files(
        read_table(spark, data_dir, "csv_files"),
        "body",
        new_scratch_path(spark, "landing"),
        "csv",
    )


def land_zip_files(spark: SparkSession, data_dir: str) -> str:
    """Write the files in the ``zip_files`` table to a new shared landing folder, and return its path."""
    return land_files(
        read_table(spark, data_dir, "zip_files"),
        "content",
        new_scratch_path(spark, "landing"),
        "zip",
    )


def file_id(
    name: Column | str = "_metadata.file_name",
    uri: Column | str = "_metadata.file_path",
) -> Column:
    """Return a file's ID: its name if numeric, otherwise a hash of its path. Defaults to the row's source file."""
    is_numeric = F.rlike(name, F.lit(r"\A(?:0|-?[1-9][0-9]*+)\.(?i:csv|zip)\z"))
    numeric_id = F.when(is_numeric, F.substring_index(name, ".", 1).try_cast("bigint"))
    return F.coalesce(numeric_id, F.xxhash64(uri)).alias("file_id")


def extension_glob(extensions: Sequence[str]) -> str:
    """Build a case-insensitive glob that matches file names with any of the given extensions."""
    patterns = (
        "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in extension)
        for extension in extensions
    )
    return f"*.{{{','.join(patterns)}}}"


def other_files(
    spark: SparkSession, folder: str, extensions: Sequence[str]
) -> DataFrame:
    """Return ``path`` and ``length`` of the folder's non-empty files that match none of the given extensions."""
    files_df = spark.read.format("binaryFile").load(folder).select("path", "length")
    return files_df.filter(
        ~F.col("path").rlike(rf"(?i)\.(?:{'|'.join(map(re.escape, extensions))})\z")
    )


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten. Only file metadata is read."""
    files_df = spark.read.format("binaryFile").load(folder)
    file_count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}_{(digest or 0) % 2**64:x}"
