"""Schema definitions for the campaign record and related tables and feeds."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Campaign record fields, in source file order.
CAMPAIGN_TYPES: dict[str, DataType] = {
    "campaign_id": LongType(),
    "company": StringType(),
    "campaign_type": StringType(),
    "target_audience": StringType(),
    "duration": StringType(),
    "channel_used": StringType(),
    "conversion_rate": DecimalType(6, 4),
    "acquisition_cost": DecimalType(12, 2),
    "roi": DecimalType(8, 4),
    "location": StringType(),
    "language": StringType(),
    "clicks": IntegerType(),
    "impressions": IntegerType(),
    "engagement_score": IntegerType(),
    "customer_segment": StringType(),
    "campaign_date": DateType(),
}
CAMPAIGN_COLUMNS = tuple(CAMPAIGN_TYPES)

# Records missing any of these columns cannot be used in reports.
REQUIRED_COLUMNS = ("campaign_id", "acquisition_cost", "roi")

# Maximum lengths of the label columns, in code points.
LABEL_WIDTHS = {
    "company": 100,
    "campaign_type": 50,
    "target_audience": 50,
    "duration": 20,
    "channel_used": 50,
    "location": 50,
    "language": 30,
    "customer_segment": 50,
}

MEASURE_COLUMNS = (
    "conversion_rate",
    "acquisition_cost",
    "roi",
    "clicks",
    "impressions",
    "engagement_score",
)

# Result type for sums of dollar amounts.
MONEY_TOTAL_TYPE = DecimalType(22, 2)

CAMPAIGN_SCHEMA = _build_schema(**CAMPAIGN_TYPES)

# Raw record schema. Every column is a string, including the ID, so that invalid IDs can be reported.
CAMPAIGN_TEXT_SCHEMA = _build_schema(**dict.fromkeys(CAMPAIGN_COLUMNS, StringType()))

TABLES: dict[str, StructType] = {
    "campaigns": CAMPAIGN_SCHEMA,
    "campaign_staging": _build_schema(
        campaign_id=LongType(), **dict.fromkeys(CAMPAIGN_COLUMNS[1:], StringType())
    ),
    "csv_files": _build_schema(
        file_id=LongType(), file_name=StringType(), body=StringType()
    ),
    "mixed_csv_files": _build_schema(
        file_id=LongType(), file_name=StringType(), body=StringType()
    ),
    "zip_files": _build_schema(
        file_id=LongType(), file_name=StringType(), content=BinaryType()
    ),
    "campaign_updates": _build_schema(
        update_id=LongType(),
        updated_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        **CAMPAIGN_TYPES
    ),
    "companies": _build_schema(company_id=LongType(), company_name=StringType()),
    "touchpoints": _build_schema(
        touch_id=LongType(),
        touched_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        visitor_id=LongType(),
        campaign_id=LongType(),
        channel_used=StringType(),
        touch_type=StringType(),
    ),
    "conversions": _build_schema(
        conversion_id=LongType(),
        converted_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        visitor_id=LongType(),
        revenue=DecimalType(12, 2),
    ),
}
