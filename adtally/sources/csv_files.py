"""Read source CSV files line by line, so that every line is either loaded or accounted for.

``spark.read.csv`` silently drops space-only lines, uses the first *non-blank* line as the header and treats a lone CR
as a line terminator. The files are therefore scanned as text, which still splits large files across tasks, and each
line is parsed independently. An unbalanced quote then affects only its own line.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.csv_text import (
    BYTE_ORDER_MARK,
    has_field_count,
    split_fields,
    split_lines,
    unquote_sql,
)
from adtally.functions.evaluation import evaluate_once
from adtally.schemas import CAMPAIGN_COLUMNS, CAMPAIGN_TEXT_SCHEMA
from adtally.sources.landing import file_id, extension_glob
from adtally.sources.tables import BATCH_BYTES, file_stream

LINES_PER_CHUNK = 1024

EXTENSIONS = ("csv", "csv.gz", "csv.bz2")

_TEXT_OPTIONS = {"lineSep": "\n", "pathGlobFilter": extension_glob(EXTENSIONS)}


def read_lines(spark: SparkSession, folder: str, skip_blank: bool = False) -> DataFrame:
    """Return ``file_id, line, is_header`` for every line of the folder's CSV files.

    The header is a file's first line or, with ``skip_blank``, its first line containing a non-space character.
    """
    return _extract_lines(spark.read.options(**_TEXT_OPTIONS).text(folder), skip_blank)


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of the folder's CSV files, including files that arrive later."""
    return _extract_lines(
        file_stream(spark, batch_bytes).options(**_TEXT_OPTIONS).text(folder),
        skip_blank=False,
    )


def split_file_bodies(files_df: DataFrame, skip_blank: bool = False) -> DataFrame:
    """Split a ``file_id, body`` table into lines, as in ``read_lines``. Large files are repartitioned across tasks."""
    body = F.col("body")
    text = F.when(body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))).otherwise(
        body
    )
    if skip_blank:
        text = F.regexp_replace(text, r"\A[ \r\n]*\n", "")
    lines_df = files_df.select(
        "file_id", F.posexplode(split_lines(text)).alias("number", "line")
    )
    repartitioned_df = lines_df.repartition(
        "file_id", F.floor(F.col("number") / LINES_PER_CHUNK)
    )
    return repartitioned_df.select(
        "file_id", "line", (F.col("number") == 0).alias("is_header")
    )


def _extract_lines(text_df: DataFrame, skip_blank: bool) -> DataFrame:
    value = F.col("value")
    line = F.when(
        value.endswith("\r"), F.substring(value, 1, F.length(value) - 1)
    ).otherwise(value)
    lines_df = text_df.select(
        file_id(),
        line.alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("from_start"),
    )
    if skip_blank:
        lines_df = lines_df.filter("trim(line) <> ''")
    return lines_df.select(
        "file_id", "line", _is_first_line("file_id", "from_start").alias("is_header")
    )


def _is_first_line(file_id_column: str, first_split_column: str) -> Column:
    """Flag each file's header: the first line of the split starting at byte 0. A task reads file splits sequentially.

    Spark exposes no line numbers for text files, so a UDF scans these two small columns. The text stays in the JVM.
    """

    @F.arrow_udf("boolean")
    def flag_first_lines(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        prev_file_id, prev_in_first_split = 0, False
        for batch_file_ids, batch_in_first_split in batches:
            file_ids = np.append(prev_file_id, batch_file_ids.to_numpy())
            in_first_split = np.append(
                prev_in_first_split, batch_in_first_split.to_numpy(zero_copy_only=False)
            )
            prev_file_id = file_ids[-1]
            prev_in_first_split = in_first_split[-1]
            yield pa.array(
                in_first_split[1:]
                & ~(in_first_split[:-1] & (file_ids[1:] == file_ids[:-1]))
            )

    # The UDF must see every line, so mark it nondeterministic to prevent filter pushdown.
    return flag_first_lines.asNondeterministic()(file_id_column, first_split_column)


def parse_by_position(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty data lines into the staging schema. ``is_record`` flags lines with exactly 16 fields."""
    fields_df = lines_df.filter("NOT is_header AND line <> ''").withColumn(
        "fields", evaluate_once(split_fields("line"))
    )
    fields_df = fields_df.withColumn(
        "is_record", has_field_count(F.col("fields"), len(CAMPAIGN_TEXT_SCHEMA))
    )
    columns = [
        f"""if(get(fields, {index}) IN ('', '""'), NULL, {unquote_sql(f"get(fields, {index})")}) AS {name}"""
        for index, name in enumerate(CAMPAIGN_TEXT_SCHEMA.names)
    ]
    return fields_df.selectExpr("file_id", "line", *columns, "is_record")


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed lines as staging rows, with their source and 16 string columns."""
    return parsed_df.filter("is_record").drop("line", "is_record")


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text and source of lines with the wrong field count or malformed quoting."""
    return parsed_df.filter(~F.col("is_record")).drop(*CAMPAIGN_COLUMNS, "is_record")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the well-formed records from the folder's CSV files."""
    return valid_records(parse_by_position(read_lines(spark, folder)))
