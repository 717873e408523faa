"""Correlation, distribution and sketch-based approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import correlation, distribution, patterns, sketches
from adtally.queries import sql_parts as sql
from adtally.sources.tables import read_table


def _pearson_sql(a: str, b: str) -> str:
    return f"CASE WHEN isfinite(corr({a}, {b})) THEN corr({a}, {b}) END"


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of clicks, impressions, conversion, cost and engagement with ROI."""
    return correlation.correlation_pairs(read_table(spark, data_dir, "campaigns"))


CORRELATION_PAIRS_SQL = f"""
SELECT {", ".join(f"round({_pearson_sql(*pair)}, 4) AS {name}" for name, pair in correlation.REPORTED_PAIRS.items())},
       {_pearson_sql("acquisition_cost", "roi")} AS corr_cost_roi_manual
FROM campaigns
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5x5 correlation matrix for the heatmap."""
    return correlation.correlation_matrix(read_table(spark, data_dir, "campaigns"))


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, {_pearson_sql(a, b)} AS correlation
        FROM (SELECT *, {sql.CTR} AS ctr FROM campaigns)"""
    for a in correlation.HEATMAP_COLUMNS
    for b in correlation.HEATMAP_COLUMNS
)


def roi_cost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the ROI vs. cost scatter plot."""
    return distribution.roi_cost_points(read_table(spark, data_dir, "campaigns"))


ROI_COST_POINTS_SQL = "SELECT campaign_id, acquisition_cost, roi FROM campaigns"


def roi_cost_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the ROI vs. cost points."""
    return distribution.roi_cost_sample(read_table(spark, data_dir, "campaigns"))


def roi_cost_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of campaigns by cost and ROI."""
    return distribution.roi_cost_grid(read_table(spark, data_dir, "campaigns"))


ROI_COST_GRID_SQL = f"""
SELECT CAST(floor(acquisition_cost * 0.001) * 1000 AS BIGINT) AS cost_from,
       CAST(floor(roi * 2) * 0.5 AS DECIMAL(6, 1)) AS roi_from, {sql.NUM_CAMPAIGNS}
FROM campaigns GROUP BY 1, 2
"""


def roi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an ROI histogram with twenty equal-width bins."""
    return distribution.roi_histogram(read_table(spark, data_dir, "campaigns"))


ROI_HISTOGRAM_SQL = """
WITH bins AS (
    SELECT bin, CAST(low + span * (bin - 1) * 0.05 AS DECIMAL(12, 6)) AS bin_from,
           CAST(low + span * bin * 0.05 AS DECIMAL(12, 6)) AS bin_to
    FROM (
        SELECT min(roi) AS low, max(roi) - min(roi) AS span, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM campaigns
    )
    WHERE low IS NOT NULL
)
SELECT *, (SELECT count(*) FROM campaigns WHERE roi >= bin_from AND (roi < bin_to OR bin = 20)) AS num_campaigns
FROM bins
"""


def roi_spread_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI quartiles and outlier counts per channel for box plots."""
    return distribution.roi_spread_by_channel(read_table(spark, data_dir, "campaigns"))


ROI_SPREAD_BY_CHANNEL_SQL = f"""
WITH boxes AS (
    SELECT channel_used, CAST(quantile_cont(CAST(roi AS DECIMAL(14, 8)), [0.25, 0.5, 0.75]) AS DECIMAL(12, 6)[]) AS q
    FROM campaigns GROUP BY 1
)
SELECT boxes.channel_used, {sql.NUM_CAMPAIGNS}, q[1] AS p25, q[2] AS p50, q[3] AS p75,
       count(*) FILTER (roi < q[1] - 1.5 * (q[3] - q[1])) AS n_low_outliers,
       count(*) FILTER (roi > q[3] + 1.5 * (q[3] - q[1])) AS n_high_outliers
FROM campaigns JOIN boxes ON boxes.channel_used IS NOT DISTINCT FROM campaigns.channel_used
GROUP BY boxes.channel_used, q
"""


def channel_roi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of channels for a statistically significant difference in mean ROI."""
    return distribution.channel_roi_comparison(read_table(spark, data_dir, "campaigns"))


CHANNEL_ROI_COMPARISON_SQL = """
WITH channels AS (
    SELECT channel_used, count(*) AS n, avg(roi) AS mean, var_samp(roi) AS variance
    FROM campaigns GROUP BY 1 HAVING n >= 2
)
SELECT a.channel_used AS channel_a, b.channel_used AS channel_b, a.n AS n_a, b.n AS n_b,
       a.mean AS mean_a, b.mean AS mean_b, sqrt(a.variance / a.n + b.variance / b.n) AS std_error,
       abs(a.mean - b.mean) > 1.96 * std_error AS is_significant
FROM channels AS a JOIN channels AS b ON a.channel_used < b.channel_used
"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every measure per channel."""
    return sketches.approx_quartiles(read_table(spark, data_dir, "campaigns"))


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct advertiser count per channel, by month and overall."""
    return sketches.approx_distinct_companies(read_table(spark, data_dir, "campaigns"))


def frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the advertisers with at least 1% of campaigns (heavy hitters), without counting the long tail."""
    return sketches.frequent_companies(read_table(spark, data_dir, "campaigns"))


def high_roi_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of advertiser, targeting, channel and budget that are overrepresented in high-ROI campaigns."""
    return patterns.high_roi_patterns(read_table(spark, data_dir, "campaigns"))


_TRAITS = ", ".join(patterns.TRAITS)

HIGH_ROI_PATTERNS_SQL = f"""
WITH overall AS (
    SELECT count(*) AS n_all, count(*) FILTER (roi >= 5) AS n_high FROM campaigns
), cells AS (
    SELECT {_TRAITS}, CAST(list_count([{_TRAITS}]) AS INTEGER) AS n_traits,
           {sql.NUM_CAMPAIGNS}, count(*) FILTER (roi >= 5) AS high_roi_campaigns
    FROM (SELECT *, {sql.COST_BUCKET} AS cost_bucket FROM campaigns) GROUP BY CUBE ({_TRAITS})
    HAVING count(*) >= 10 AND list_count([{_TRAITS}]) + bit_count(grouping({_TRAITS})) = 9
)
SELECT cells.*, high_roi_campaigns / num_campaigns / (n_high / n_all) AS lift FROM cells, overall
WHERE n_traits > 0 AND n_high > 0 AND 1000 * num_campaigns >= n_all
  AND 2 * high_roi_campaigns * n_all >= 3 * num_campaigns * n_high
"""
