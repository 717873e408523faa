"""Readers for the input tables at ``<data folder>/<name>.parquet``, each a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from adtally.schemas import TABLES

# Maximum input size per micro-batch, so that a backlog is processed and committed incrementally.
BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Return a file stream reader that accepts files with old modification times, which Spark skips by default."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream that also picks up files added later."""
    # The braces make the path a glob; the file stream source rejects a plain path to a single file.
    path = f"{data_dir}/{{{name}.parquet}}"
    return file_stream(spark, batch_bytes).schema(TABLES[name]).parquet(path)
