"""Reporting views for BI tools. ``{name}`` is a placeholder for a table in the release that the view is bound to.

The two summary views pre-aggregate the facts by join key to avoid skew from a dominant channel or date.
"""


def _rounded_mean_sql(total: str, count: str) -> str:
    """Build the SQL equivalent of ``rounded_ratio``."""
    return f"CAST((CAST({total} AS decimal(30,4)) * 1000 DIV nullif({count}, 0)) * 0.001BD AS decimal(18,2))"


CHANNEL_PERFORMANCE = f"""
SELECT channel_name, total_clicks, total_impressions,
       {_rounded_mean_sql("total_roi", "n_roi")} AS avg_roi,
       {_rounded_mean_sql("100 * total_rate", "n_rate")} AS avg_conversion_rate_pct
FROM (
    SELECT channel_id, sum(clicks) AS total_clicks, sum(impressions) AS total_impressions,
           sum(roi) AS total_roi, count(roi) AS n_roi,
           sum(conversion_rate) AS total_rate, count(conversion_rate) AS n_rate
    FROM {{fact_campaign_performance}}
    GROUP BY channel_id
) AS totals
JOIN {{dim_channel}} USING (channel_id)
"""

MONTHLY_TREND = f"""
SELECT year_num, month_num, month_name, sum(clicks) AS monthly_clicks,
       {_rounded_mean_sql("sum(total_roi)", "sum(n_roi)")} AS monthly_avg_roi
FROM (
    SELECT date_id, sum(clicks) AS clicks, sum(roi) AS total_roi, count(roi) AS n_roi
    FROM {{fact_campaign_performance}}
    GROUP BY date_id
) AS days
JOIN {{dim_date}} USING (date_id)
GROUP BY year_num, month_num, month_name
ORDER BY year_num, month_num
"""

# Use a broadcast join for the large companies (hot keys) so the remaining facts shuffle without skew.
# Including campaign_id in the sort key lets many rows with the same ROI be split across tasks.
TOP_CAMPAIGNS = """
SELECT campaign_id, company_name, campaign_type_name, channel_name, roi, clicks, acquisition_cost
FROM (
    SELECT /*+ BROADCAST(large) */ fact.*, company_name
    FROM {fact_campaign_performance} AS fact
    JOIN {large_companies} AS large ON large.company_id = fact.company_id
    UNION ALL
    SELECT /*+ BROADCAST(large) */ fact.*, company_name
    FROM {fact_campaign_performance} AS fact
    LEFT ANTI JOIN {large_companies} AS large ON large.company_id = fact.company_id
    JOIN {dim_company} AS company ON company.company_id = fact.company_id
) AS named
JOIN {dim_campaign_type} USING (campaign_type_id)
JOIN {dim_channel} USING (channel_id)
ORDER BY roi DESC, campaign_id
"""

REPORTING_VIEWS = {
    "vw_channel_performance": CHANNEL_PERFORMANCE,
    "vw_monthly_trend": MONTHLY_TREND,
    "vw_top_campaigns": TOP_CAMPAIGNS,
}
