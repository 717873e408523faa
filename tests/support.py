"""Test data builders and result comparison helpers. All names and figures are synthetic."""

import csv
import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adtally.schemas import CAMPAIGN_COLUMNS, TABLES

BASE_TIMESTAMP = datetime(2023, 3, 1)

DEFAULT_CAMPAIGN = {
    "company": "Acme",
    "campaign_type": "Email",
    "target_audience": "Adults",
    "duration": "30 days",
    "channel_used": "Web",
    "conversion_rate": "0.04",
    "acquisition_cost": "1000.00",
    "roi": "2.00",
    "location": "North",
    "language": "English",
    "clicks": 100,
    "impressions": 1000,
    "engagement_score": 5,
    "customer_segment": "Retail",
    "campaign_date": date(2023, 1, 5),
}

CSV_HEADER = ",".join([*(name.title() for name in CAMPAIGN_COLUMNS[:-1]), "Date"])


def campaign(campaign_id: int | None, **changes) -> dict:
    return {"campaign_id": campaign_id, **DEFAULT_CAMPAIGN, **changes}


def make_staging_row(campaign_id: int | str | None, **changes) -> dict:
    return {
        "campaign_id": campaign_id,
        **{name: str(value) for name, value in DEFAULT_CAMPAIGN.items()},
        **changes,
    }


def timestamp_at(hours: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=hours)


def update(
    update_id: int, hours: float, campaign_id: int | None, delay: float = 0, **changes
) -> dict:
    metadata = {
        "update_id": update_id,
        "updated_at": timestamp_at(hours),
        "received_at": timestamp_at(hours + delay),
    }
    return {**metadata, **campaign(campaign_id, **changes)}


def make_touch(
    touch_id: int,
    hours: float,
    visitor_id: int | None,
    channel: str | None,
    campaign_id=1,
    kind="click",
) -> dict:
    metadata = {
        "touch_id": touch_id,
        "touched_at": timestamp_at(hours),
        "received_at": timestamp_at(hours),
    }
    return {
        **metadata,
        "visitor_id": visitor_id,
        "campaign_id": campaign_id,
        "channel_used": channel,
        "touch_type": kind,
    }


def make_conversion(
    conversion_id: int,
    hours: float,
    visitor_id: int | None,
    revenue: str | None = "100",
) -> dict:
    metadata = {
        "conversion_id": conversion_id,
        "converted_at": timestamp_at(hours),
        "received_at": timestamp_at(hours),
    }
    return {**metadata, "visitor_id": visitor_id, "revenue": revenue}


def csv_line(fields: Mapping | Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        fields.values() if isinstance(fields, Mapping) else fields
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_text(*rows: Mapping) -> str:
    return "\n".join([CSV_HEADER, *map(csv_line, rows)]) + "\n"


def make_zip_archive(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(TABLES[table_name])
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table as Parquet; tables that are not provided are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(statement))


def tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    if isinstance(rows, pa.Table):
        rows = [row.values() for row in rows.to_pylist()]
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two row collections match, comparing floats within a tolerance and all other values exactly."""
    actual = tuples(actual)
    expected = tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_flaky_dataframe(rows: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail partway through their first attempt and reverse each batch on retry."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("lost")
            yield batch[::-1]

    return rows.mapInArrow(fail_first_attempt, rows.schema)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_args, **_kwargs):
    raise Stopped
