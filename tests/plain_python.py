"""Pure-Python reference implementations of the file readers and type casts, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from adtally.schemas import CAMPAIGN_COLUMNS, CAMPAIGN_TYPES

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN"}


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records_by_header(text: str) -> Iterator[dict]:
    header, *rows = (
        next(csv.reader([line]))
        for line in re.split("\r?\n", text.removeprefix("\ufeff"))
    )
    for fields in rows:
        if fields and len(fields) == len(header):
            yield {
                name: None if value in NULL_TOKENS else value
                for name, value in zip(header, fields, strict=True)
            }


def read_archive_rows(data_dir: str) -> Iterator[tuple]:
    for zip_row in read_table_rows(data_dir, "zip_files"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(zip_row["content"]))
            members = {
                name: archive.read(name)
                for name in archive.namelist()
                if name.endswith(".csv")
            }
        except zipfile.BadZipFile:
            continue
        for member, content in members.items():
            for record in records_by_header(content.decode()):
                values = {name.lower(): value for name, value in record.items()}
                yield zip_row["file_id"], member, *map(
                    values.get, [*CAMPAIGN_COLUMNS[:-1], "date"]
                )


def typed_value(name: str, text: str | None):
    data_type = CAMPAIGN_TYPES[name]
    if text is None or data_type == StringType():
        return text
    text = (re.sub("[$,]", "", text) if name == "acquisition_cost" else text).strip(" ")
    if not re.fullmatch("[-+.0-9eE]+", text):
        return None
    try:
        if data_type == DateType():
            return date.fromisoformat(text) if len(text) == 10 else None
        if isinstance(data_type, DecimalType):
            value = Decimal(text).quantize(
                Decimal(1).scaleb(-data_type.scale), ROUND_HALF_UP
            )
            return (
                value
                if abs(value) < 10 ** (data_type.precision - data_type.scale)
                else None
            )
        limit = 2**63 if data_type == LongType() else 2**31
        return int(text) if -limit <= int(text) < limit else None
    except (ValueError, ArithmeticError):
        return None


def parse_row(raw_values: Sequence[str | None]) -> tuple:
    return tuple(map(typed_value, CAMPAIGN_COLUMNS, raw_values))


def read_complete_archive_rows(data_dir: str) -> list[dict]:
    distinct_rows = {parse_row(row[2:]) for row in read_archive_rows(data_dir)}
    return [
        dict(zip(CAMPAIGN_COLUMNS, row, strict=True))
        for row in distinct_rows
        if None not in row
    ]
