"""Streaming queries. Each runs a job until all available input is processed and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from adtally.plans.loads import CAMPAIGN_TABLE
from adtally.queries import sql_parts as sql
from adtally.sources.incremental import IncrementalStore
from adtally.sources.landing import land_csv_files
from adtally.sources.scratch import new_scratch_path
from adtally.sources.tables import stream_table
from adtally.streaming import ingest, kpis, last_click, monitoring
from adtally.streaming.runner import StreamJob


def _run_stream_job(spark: SparkSession, job: StreamJob) -> IncrementalStore:
    return job.catch_up(IncrementalStore(spark, new_scratch_path(spark, "stream")))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV files into the typed campaign table, quarantining malformed lines and invalid records."""
    job = ingest.ingest_folder(spark, land_csv_files(spark, data_dir))
    return _run_stream_job(spark, job).table(CAMPAIGN_TABLE)


STREAM_CSV_INGEST_SQL = f"SELECT * FROM {sql.cleaned_subquery(sql.CSV_RECORDS)}"


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each channel's monthly KPIs as campaigns are appended."""
    job = kpis.track_monthly_kpis(
        stream_table(kpis.small_state_session(spark), data_dir, "campaigns")
    )
    return _run_stream_job(spark, job).table(kpis.MONTHLY_KPIS)


STREAM_MONTHLY_TREND_SQL = f"""
SELECT channel_used, {sql.MONTH} AS campaign_month, {sql.NUM_CAMPAIGNS}, {sql.total("clicks")} AS monthly_clicks,
       {sql.money("sum(acquisition_cost)")} AS monthly_cost, {sql.mean("roi")} AS monthly_avg_roi
FROM campaigns GROUP BY 1, 2
"""


def stream_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track channel KPIs from the update stream, where each update replaces a campaign's previous metrics."""
    job = kpis.track_channel_kpis(stream_table(spark, data_dir, "campaign_updates"))
    return kpis.channel_kpis(_run_stream_job(spark, job))


STREAM_CHANNEL_KPIS_SQL = f"""
SELECT channel_used, {sql.NUM_CAMPAIGNS}, {sql.TOTAL_CLICKS}, {sql.TOTAL_IMPRESSIONS}, {sql.TOTAL_COST}, {sql.AVG_ROI}
FROM {sql.LATEST_UPDATES} GROUP BY 1
"""


def stream_daily_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the update stream's daily volume and data quality, handling duplicate and late-arriving rows."""
    job = monitoring.monitor_feed(stream_table(spark, data_dir, "campaign_updates"))
    return _run_stream_job(spark, job).table(monitoring.DAILY_COUNTS)


STREAM_DAILY_FEED_MONITOR_SQL = f"""
SELECT CAST(updated_at AS DATE) AS update_day, count(*) AS n_updates, count(DISTINCT campaign_id) AS n_campaigns,
       count(*) FILTER (received_at - updated_at > INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (NOT {sql.HAS_REQUIRED}) AS n_invalid
FROM (SELECT DISTINCT * FROM campaign_updates) GROUP BY 1
"""


def stream_roi_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an update lowers a campaign's ROI by at least one point."""
    job = monitoring.alert_on_roi_drops(
        stream_table(spark, data_dir, "campaign_updates")
    )
    return _run_stream_job(spark, job).table(monitoring.ALERTS)


STREAM_ROI_DROP_ALERTS_SQL = f"""
SELECT update_id, campaign_id, roi,
       lag(update_id) OVER history AS previous_update_id, lag(roi) OVER history AS previous_roi
FROM (SELECT DISTINCT * FROM campaign_updates WHERE {sql.HAS_REQUIRED})
WINDOW history AS (PARTITION BY campaign_id ORDER BY updated_at, update_id)
QUALIFY previous_roi - roi >= 1
"""


def stream_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the visitor's last click, using the touchpoint and conversion streams."""
    streams = [
        stream_table(spark, data_dir, name) for name in ("touchpoints", "conversions")
    ]
    job = last_click.match_last_clicks(*streams)
    return last_click.matches(_run_stream_job(spark, job))


STREAM_LAST_CLICK_SQL = """
SELECT conversion_id, conversions.visitor_id, revenue, touch_id, campaign_id, channel_used
FROM conversions LEFT JOIN touchpoints
  ON touchpoints.visitor_id = conversions.visitor_id AND touch_type = 'click'
 AND touched_at BETWEEN converted_at - INTERVAL 720 HOURS AND converted_at
QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY touched_at DESC, touch_id DESC) = 1
"""
