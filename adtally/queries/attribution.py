"""Conversion attribution queries for channels and campaigns."""

from pyspark.sql import DataFrame, SparkSession

from adtally.models import markov
from adtally.operators import attribution, cohorts
from adtally.queries import sql_parts as sql
from adtally.sources.tables import read_table


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "touchpoints"), read_table(
        spark, data_dir, "conversions"
    )


def _journeys_sql(
    dimension: str, reach: str = "converted_at <= touched_at + INTERVAL 720 HOURS"
) -> str:
    """Build the shared attribution CTEs, using ``reach`` as the lookback window predicate.

    ``journeys`` has one numbered row per credited touchpoint, or a single row for a conversion with no touchpoints.
    """
    return f"""
touches AS (
    SELECT DISTINCT * FROM touchpoints WHERE visitor_id IS NOT NULL AND {dimension} IS NOT NULL
), sales AS (
    SELECT DISTINCT conversion_id, converted_at, visitor_id, coalesce(revenue, 0) AS revenue FROM conversions
), credited AS (
    SELECT conversion_id, touch_id, touched_at, {dimension} FROM touches JOIN sales USING (visitor_id)
    WHERE converted_at >= touched_at AND {reach}
    QUALIFY row_number() OVER (PARTITION BY touch_id ORDER BY converted_at, conversion_id) = 1
), journeys AS (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY touched_at, touch_id) AS place,
           count(*) OVER (PARTITION BY conversion_id) AS n
    FROM sales LEFT JOIN credited USING (conversion_id)
)"""


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions and revenue to channels using five attribution models."""
    return attribution.channel_attribution(*_read_feeds(spark, data_dir))


CHANNEL_ATTRIBUTION_SQL = f"""
WITH {_journeys_sql("channel_used")}, weights AS (
    SELECT channel_used, revenue, CAST(place = 1 AS DOUBLE) AS first_touch, CAST(place = n AS DOUBLE) AS last_touch,
           1 / n AS linear, CASE WHEN n < 3 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END AS position,
           recency / sum(recency) OVER (PARTITION BY conversion_id) AS time_decay
    FROM (SELECT *, coalesce(pow(0.5, epoch(converted_at - touched_at) / 3600 / 168), 1) AS recency FROM journeys)
)
SELECT model, channel_used, sum(weight) AS credited_conversions, sum(weight * revenue) AS credited_revenue
FROM weights UNPIVOT (weight FOR model IN (first_touch, last_touch, linear, position, time_decay))
WHERE weight > 0 GROUP BY 1, 2
"""


def campaign_attributed_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tracked campaign's attributed revenue with its cost and reported ROI."""
    return attribution.campaign_attributed_return(
        *_read_feeds(spark, data_dir), read_table(spark, data_dir, "campaigns")
    )


CAMPAIGN_ATTRIBUTED_RETURN_SQL = f"""
WITH {_journeys_sql("campaign_id")}
SELECT campaign_id, count(*) AS n_touches, coalesce(sum(1 / n), 0) AS credited_conversions,
       coalesce(sum(revenue / n), 0) AS credited_revenue, acquisition_cost, roi,
       CASE WHEN acquisition_cost > 0 THEN credited_revenue / acquisition_cost END AS return_on_spend
FROM touches JOIN campaigns USING (campaign_id) LEFT JOIN journeys USING (campaign_id, touch_id)
GROUP BY campaign_id, acquisition_cost, roi
"""


def channel_attributed_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's return on tracked spend across attribution models."""
    return attribution.channel_attributed_return(
        *_read_feeds(spark, data_dir), read_table(spark, data_dir, "campaigns")
    )


CHANNEL_ATTRIBUTED_RETURN_SQL = f"""
WITH priced AS (
    SELECT touches.channel_used, acquisition_cost / count(*) OVER (PARTITION BY campaign_id) AS cost
    FROM (SELECT DISTINCT * FROM touchpoints) AS touches JOIN campaigns USING (campaign_id)
), sides AS (
    SELECT unnest({list(attribution.MODELS)}) AS model, channel_used, cost FROM priced
    UNION ALL BY NAME SELECT * FROM ({CHANNEL_ATTRIBUTION_SQL})
)
SELECT *, CASE WHEN tracked_spend > 0 THEN credited_revenue / tracked_spend END AS return_on_spend
FROM (
    SELECT model, channel_used, coalesce(sum(cost), 0) AS tracked_spend,
           coalesce(sum(credited_conversions), 0) AS credited_conversions,
           coalesce(sum(credited_revenue), 0) AS credited_revenue
    FROM sides GROUP BY 1, 2
)
"""


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's visitors by funnel stage: reached, clicked and converted after a click."""
    return attribution.channel_funnel(*_read_feeds(spark, data_dir))


CHANNEL_FUNNEL_SQL = f"""
WITH {_journeys_sql("channel_used")}
SELECT channel_used, count(DISTINCT visitor_id) AS visitors_reached,
       count(DISTINCT visitor_id) FILTER (touch_type = 'click') AS visitors_clicked,
       count(DISTINCT visitor_id) FILTER (touch_type = 'click' AND conversion_id IS NOT NULL) AS visitors_converted,
       {sql.ratio("100 * visitors_converted", "visitors_reached")} AS conversion_pct,
       count(DISTINCT visitor_id) FILTER (conversion_id IS NOT NULL) - visitors_converted AS view_through_visitors
FROM touches LEFT JOIN credited USING (touch_id, channel_used) GROUP BY 1
"""


def conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise time to conversion by first-touch channel, to help evaluate the attribution window."""
    return attribution.conversion_lag(*_read_feeds(spark, data_dir))


CONVERSION_LAG_SQL = f"""
WITH {_journeys_sql("channel_used", reach="true")}
SELECT channel_used, count(*) AS n_conversions, quantile_cont(lag_hours, 0.25) AS p25_hours,
       quantile_cont(lag_hours, 0.5) AS p50_hours, quantile_cont(lag_hours, 0.75) AS p75_hours,
       {sql.ratio("100 * count(*) FILTER (lag_hours > 720)", "count(*)")} AS beyond_lookback_pct
FROM (SELECT *, epoch(converted_at - touched_at) / 3600 AS lag_hours FROM journeys)
WHERE place = 1 AND touch_id IS NOT NULL GROUP BY 1
"""


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and revenue by channel path."""
    return attribution.conversion_paths(*_read_feeds(spark, data_dir))


CONVERSION_PATHS_SQL = f"""
WITH {_journeys_sql("channel_used")}, runs AS (
    SELECT * FROM journeys
    QUALIFY place = 1 OR channel_used <> lag(channel_used) OVER (PARTITION BY conversion_id ORDER BY place)
)
SELECT channel_path, count(*) AS n_conversions, {sql.money("sum(revenue)")} AS total_revenue
FROM (
    SELECT revenue, string_agg(channel_used, ' > ' ORDER BY place) AS channel_path
    FROM runs GROUP BY conversion_id, revenue
)
GROUP BY 1
"""


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's Markov removal effect: the share of conversions that would be lost without it."""
    return markov.channel_removal_effects(*_read_feeds(spark, data_dir))


def acquisition_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly orders and revenue for customer cohorts, by acquisition channel and month of first order."""
    return cohorts.acquisition_cohort_value(*_read_feeds(spark, data_dir))


ACQUISITION_COHORT_VALUE_SQL = f"""
WITH sales AS (
    SELECT DISTINCT * FROM conversions WHERE visitor_id IS NOT NULL
), customers AS (
    SELECT visitor_id, date_trunc('month', won_at) AS cohort, (
        SELECT channel_used FROM touchpoints
        WHERE touchpoints.visitor_id = won.visitor_id AND touched_at <= won_at AND channel_used IS NOT NULL
        ORDER BY touched_at, touch_id LIMIT 1
    ) AS channel_used
    FROM (SELECT visitor_id, min(converted_at) AS won_at FROM sales GROUP BY 1) AS won
), months AS (
    SELECT channel_used, strftime(cohort, '%Y-%m') AS cohort_month, strftime(converted_at, '%Y-%m') AS order_month,
           CAST(date_diff('month', cohort, converted_at) AS INTEGER) AS months_since, cohort_customers,
           count(DISTINCT visitor_id) AS active_customers, count(*) AS n_conversions,
           {sql.money("coalesce(sum(revenue), 0)")} AS revenue
    FROM (SELECT *, count(*) OVER (PARTITION BY channel_used, cohort) AS cohort_customers FROM customers)
    JOIN sales USING (visitor_id) GROUP BY 1, 2, 3, 4, 5
)
SELECT *, {sql.money("sum(revenue) OVER so_far")} AS cumulative_revenue,
       sum(revenue) OVER so_far / cohort_customers AS revenue_per_customer
FROM months WINDOW so_far AS (PARTITION BY channel_used, cohort_month ORDER BY order_month)
"""
