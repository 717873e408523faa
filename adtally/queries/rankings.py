"""Campaign and advertiser ranking queries."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import advertisers, rankings
from adtally.queries import sql_parts as sql
from adtally.sources.tables import read_table


def top_campaigns_by_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten campaigns with the highest ROI."""
    return rankings.top_campaigns_by_roi(read_table(spark, data_dir, "campaigns"))


TOP_CAMPAIGNS_BY_ROI_SQL = """
SELECT campaign_id, company, campaign_type, channel_used, roi, clicks, acquisition_cost
FROM campaigns ORDER BY roi DESC, campaign_id LIMIT 10
"""


def top_companies_by_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten companies with the highest mean ROI."""
    return rankings.top_companies_by_roi(read_table(spark, data_dir, "campaigns"))


TOP_COMPANIES_BY_ROI_SQL = f"""
SELECT company, {sql.AVG_ROI}, {sql.NUM_CAMPAIGNS} FROM campaigns GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""


def top_rows_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten full records for each of ROI, clicks and cost."""
    return rankings.top_rows_by_column(read_table(spark, data_dir, "campaigns"))


TOP_ROWS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS ranked_by, CAST(row_number() OVER (ORDER BY {name} DESC, campaign_id) AS INTEGER) AS place,
               CAST(campaign_id AS VARCHAR) AS label, *
        FROM campaigns WHERE {name} IS NOT NULL QUALIFY place <= 10"""
    for name in ("roi", "clicks", "acquisition_cost")
)


def top_campaign_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-ROI campaigns per channel, including ties."""
    return rankings.top_campaign_per_channel(read_table(spark, data_dir, "campaigns"))


TOP_CAMPAIGN_PER_CHANNEL_SQL = """
SELECT campaign_id, company, channel_used, roi, CAST(1 AS BIGINT) AS roi_rank_in_channel
FROM campaigns QUALIFY roi = max(roi) OVER (PARTITION BY channel_used)
"""


def campaign_rank_in_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by ROI within each channel."""
    return rankings.campaign_rank_in_channel(read_table(spark, data_dir, "campaigns"))


CAMPAIGN_RANK_IN_CHANNEL_SQL = """
SELECT campaign_id, channel_used, roi, rank() OVER (PARTITION BY channel_used ORDER BY roi DESC) AS roi_rank_in_channel,
       count(*) OVER (PARTITION BY channel_used) AS channel_campaigns
FROM campaigns
"""


def cost_roi_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns on each channel's cost/ROI Pareto frontier."""
    return rankings.cost_roi_frontier(read_table(spark, data_dir, "campaigns"))


COST_ROI_FRONTIER_SQL = """
SELECT campaign_id, company, channel_used, acquisition_cost, roi FROM campaigns WHERE acquisition_cost > 0
WINDOW by_cost AS (PARTITION BY channel_used ORDER BY acquisition_cost)
QUALIFY roi = max(roi) OVER by_cost AND acquisition_cost = min(acquisition_cost) OVER (PARTITION BY channel_used, roi)
"""


def costly_low_roi_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns in the top cost bucket with below-average ROI for their channel and campaign type."""
    return rankings.costly_low_roi_campaigns(read_table(spark, data_dir, "campaigns"))


COSTLY_LOW_ROI_CAMPAIGNS_SQL = f"""
SELECT campaign_id, company, channel_used, campaign_type, acquisition_cost, roi, peer_campaigns,
       {sql.ratio("peer_roi", "peer_campaigns")} AS peer_avg_roi
FROM (
    SELECT *, count(*) OVER peers AS peer_campaigns, sum(roi) OVER peers AS peer_roi
    FROM campaigns WINDOW peers AS (PARTITION BY channel_used, campaign_type)
)
WHERE acquisition_cost >= 15000 AND roi * peer_campaigns < peer_roi
"""


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each advertiser's spend, spend rank, mean and median ROI, channel count and best channel."""
    return advertisers.company_scorecard(read_table(spark, data_dir, "campaigns"))


COMPANY_SCORECARD_SQL = f"""
WITH best AS (
    SELECT company, channel_used AS best_channel FROM campaigns WHERE channel_used IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY company
        ORDER BY CAST(sum(roi) * 10000 AS HUGEINT) * 1000000000000000000 // count(*) DESC, channel_used
    ) = 1
)
SELECT company, {sql.NUM_CAMPAIGNS}, {sql.TOTAL_COST}, rank() OVER (ORDER BY sum(acquisition_cost) DESC) AS spend_rank,
       {sql.AVG_ROI}, CAST(median(CAST(roi AS DECIMAL(12, 8))) AS DECIMAL(9, 5)) AS median_roi,
       count(DISTINCT channel_used) AS n_channels, best_channel
FROM campaigns LEFT JOIN best USING (company)
WHERE company IS NOT NULL GROUP BY company, best_channel
"""


def company_performance_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROI per company, using case- and accent-insensitive name matching."""
    return advertisers.company_performance_folded(
        read_table(spark, data_dir, "campaigns")
    )


COMPANY_PERFORMANCE_FOLDED_SQL = f"""
SELECT first(company ORDER BY n DESC, company) AS company, count(*) AS n_spellings, {sql.total("n")} AS num_campaigns,
       {sql.ratio("sum(roi)", "sum(n)")} AS avg_roi
FROM (SELECT company, count(*) AS n, sum(roi) AS roi FROM campaigns WHERE company IS NOT NULL GROUP BY 1)
GROUP BY lower(strip_accents(trim(company, ' ')))
"""
