"""Shared SQL fragments for the DuckDB queries."""

from adtally.functions.features import COST_EDGES, COST_LABELS
from adtally.schemas import CAMPAIGN_COLUMNS


def ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build a ratio rounded half away from zero, using integer arithmetic as DuckDB divides decimals as doubles."""
    num, denom = (
        f"CAST(({value}) * 10000 AS HUGEINT)"
        for value in (numerator, f"nullif({denominator}, 0)")
    )
    unscaled = f"sign({num}) * sign({denom}) * (({2 * 10**scale} * abs({num}) + abs({denom})) // (2 * abs({denom})))"
    return f"CAST(CAST({unscaled} AS DECIMAL(24, 0)) * {10**-scale} AS DECIMAL(18, {scale}))"


def mean(column: str, factor: int = 1) -> str:
    return ratio(f"{factor} * sum({column})", f"count({column})")


def total(column: str) -> str:
    return f"CAST(sum({column}) AS BIGINT)"


def money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(22, 2))"


COLUMNS = ", ".join(CAMPAIGN_COLUMNS)
NUM_CAMPAIGNS = "count(*) AS num_campaigns"
TOTAL_CLICKS = f"{total('clicks')} AS total_clicks"
TOTAL_IMPRESSIONS = f"{total('impressions')} AS total_impressions"
TOTAL_COST = f"{money('sum(acquisition_cost)')} AS total_acquisition_cost"
AVG_ROI = f"{mean('roi')} AS avg_roi"
AVG_CONVERSION = f"{mean('conversion_rate', 100)} AS avg_conversion_rate_pct"
AVG_ENGAGEMENT = f"{mean('engagement_score')} AS avg_engagement_score"
OVERALL_CTR = f"{ratio('100 * sum(clicks)', 'sum(impressions)')} AS overall_ctr"

MONTH = "strftime(campaign_date, '%Y-%m')"
CTR = "100 * CAST(clicks AS DOUBLE) / nullif(impressions, 0)"
DURATION_DAYS = "TRY_CAST(regexp_extract(duration, '^([0-9]+)( |$)', 1) AS INTEGER)"
COST_BUCKET = f"{list(COST_LABELS)}[1 + len([edge FOR edge IN {list(COST_EDGES)} IF edge <= acquisition_cost])]"
HAS_NAMES = "(company IS NOT NULL AND channel_used IS NOT NULL AND campaign_type IS NOT NULL AND location IS NOT NULL)"
HAS_REQUIRED = (
    "(campaign_id IS NOT NULL AND acquisition_cost IS NOT NULL AND roi IS NOT NULL)"
)

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMERIC_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def try_parse(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN TRY_CAST({expr} AS {sql_type}) END"


PARSE_EXPRESSIONS = {
    "campaign_id": try_parse("CAST(campaign_id AS VARCHAR)", INTEGER_PATTERN, "BIGINT"),
    "conversion_rate": try_parse("conversion_rate", NUMERIC_PATTERN, "DECIMAL(6, 4)"),
    "acquisition_cost": try_parse(
        "translate(acquisition_cost, '$,', '')", NUMERIC_PATTERN, "DECIMAL(12, 2)"
    ),
    "roi": try_parse("roi", NUMERIC_PATTERN, "DECIMAL(8, 4)"),
    "clicks": try_parse("clicks", INTEGER_PATTERN, "INTEGER"),
    "impressions": try_parse("impressions", INTEGER_PATTERN, "INTEGER"),
    "engagement_score": try_parse("engagement_score", INTEGER_PATTERN, "INTEGER"),
    "campaign_date": try_parse(
        "replace(campaign_date, '0000', '')", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"
    ),
}


def typed_subquery(source: str) -> str:
    select_list = ", ".join(
        f"{PARSE_EXPRESSIONS.get(name, name)} AS {name}" for name in CAMPAIGN_COLUMNS
    )
    return f"(SELECT {select_list} FROM {source})"


def cleaned_subquery(source: str) -> str:
    order_by = ", ".join(f"{name} NULLS LAST" for name in CAMPAIGN_COLUMNS[1:])
    dedup_condition = (
        f"row_number() OVER (PARTITION BY campaign_id ORDER BY {order_by}) = 1"
    )
    return f"(SELECT * FROM {typed_subquery(source)} WHERE {HAS_REQUIRED} QUALIFY {dedup_condition})"


CSV_LINES = r"""(
    SELECT file_id, number,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM (SELECT file_id, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines FROM csv_files)
    )
    WHERE line <> ''
)"""

_POSITIONAL_COLUMNS = ", ".join(
    f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(CAMPAIGN_COLUMNS, 1)
)
CSV_RECORDS = f"(SELECT file_id, {_POSITIONAL_COLUMNS} FROM {CSV_LINES} WHERE number > 1 AND len(fields) = 16)"

LATEST_UPDATES = f"""(
    SELECT * FROM campaign_updates WHERE {HAS_REQUIRED}
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC, update_id DESC) = 1
)"""
