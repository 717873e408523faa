"""Rank the best and worst campaigns, overall and within peer groups.

Channels are skewed (one can hold a third of all campaigns), so no window here partitions campaign rows by channel.
Peer groups are aggregated first, and the result is joined back as a lookup.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.features import COST_EDGES
from adtally.functions.measures import avg_roi
from adtally.operators.totals import Campaigns, totals_by
from adtally.scaling.joins import Lookup, join_lookup
from adtally.scaling.top import top_k_rows
from adtally.scaling.windows import SlicedWindow, over_following, rank_descending


def top_campaigns_by_roi(campaigns: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` campaigns by ROI, breaking ties by ascending id."""
    columns = [
        "campaign_id",
        "company",
        "campaign_type",
        "channel_used",
        "roi",
        "clicks",
        "acquisition_cost",
    ]
    return campaigns.select(*columns).orderBy(F.desc("roi"), "campaign_id").limit(k)


def top_companies_by_roi(campaigns: Campaigns, k: int = 10) -> DataFrame:
    """Return the top ``k`` companies by rounded mean ROI, breaking ties by ascending name."""
    companies = totals_by(campaigns, "company").select(
        "company", avg_roi(), "num_campaigns"
    )
    return companies.orderBy(F.desc("avg_roi"), F.asc_nulls_last("company")).limit(k)


def top_rows_by_column(
    campaigns: DataFrame,
    columns: Sequence[str] = ("roi", "clicks", "acquisition_cost"),
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` full records by each of ``columns``, with the campaign id as a chart label."""

    def rank_top_rows(column: str) -> DataFrame:
        tiebreakers = ["campaign_id", *campaigns.drop("campaign_id").columns]
        top_rows = top_k_rows(campaigns, column, k, descending=True, ties=tiebreakers)
        return top_rows.select(
            F.lit(column).alias("ranked_by"),
            F.row_number()
            .over(Window.orderBy(F.desc(column), *tiebreakers))
            .alias("place"),
            F.col("campaign_id").cast("string").alias("label"),
            "*",
        )

    return reduce(DataFrame.union, map(rank_top_rows, columns))


def top_campaign_per_channel(campaigns: DataFrame) -> DataFrame:
    """Return the campaigns with the highest ROI in each channel, including ties."""
    max_roi_lookup = Lookup.of_query(
        campaigns.groupBy("channel_used").agg(F.max("roi").alias("roi"))
    )
    roi_df = campaigns.select("campaign_id", "company", "channel_used", "roi")
    top_campaigns = join_lookup(
        roi_df,
        max_roi_lookup,
        ["channel_used", "roi"],
        "left_semi",
        spread_by=["campaign_id"],
    )
    return top_campaigns.withColumn("roi_rank_in_channel", F.lit(1).cast("bigint"))


def campaign_rank_in_channel(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's ROI rank within its channel, along with the channel's campaign count."""
    roi_df = campaigns.select("campaign_id", "channel_used", "roi")
    ranked_df = rank_descending(
        roi_df, ["channel_used"], "roi", slice_width=1, spread_by=["campaign_id"]
    )
    return ranked_df.withColumnsRenamed(
        {"rank": "roi_rank_in_channel", "group_size": "channel_campaigns"}
    )


def cost_roi_frontier(campaigns: DataFrame) -> DataFrame:
    """Return the paid campaigns on each channel's Pareto frontier of cost and ROI.

    A campaign is on the frontier if it is the cheapest at its ROI and every higher ROI costs strictly more. A single
    running minimum over the distinct ROI values avoids pairwise comparisons.
    """
    join_keys = ["channel_used", "acquisition_cost", "roi"]
    paid_df = campaigns.filter(F.col("acquisition_cost") > 0).select(
        "campaign_id", "company", *join_keys
    )
    min_costs = paid_df.groupBy("channel_used", "roi").agg(
        F.min("acquisition_cost").alias("acquisition_cost")
    )
    roi_window = SlicedWindow.by_value(["channel_used"], ["roi"], F.floor("roi"))
    candidates = roi_window.annotate(
        min_costs, rival_cost=over_following(F.min, "acquisition_cost")
    )
    frontier = candidates.filter(
        F.col("rival_cost").isNull() | (F.col("acquisition_cost") < F.col("rival_cost"))
    )
    return join_lookup(
        paid_df,
        Lookup.of_query(frontier.select(*join_keys)),
        join_keys,
        "left_semi",
        spread_by=["campaign_id"],
    )


def costly_low_roi_campaigns(
    campaigns: DataFrame, min_cost: int = COST_EDGES[-1]
) -> DataFrame:
    """Return high-cost campaigns whose ROI is below the exact mean of all campaigns with the same channel and type."""
    keys = ["channel_used", "campaign_type"]
    peer_stats = totals_by(campaigns, *keys).select(
        *keys,
        "total_roi",
        "n_roi",
        F.col("num_campaigns").alias("peer_campaigns"),
        avg_roi().alias("peer_avg_roi")
    )
    high_cost_df = campaigns.filter(F.col("acquisition_cost") >= min_cost)
    high_cost_df = high_cost_df.select(
        "campaign_id", "company", *keys, "acquisition_cost", "roi"
    )
    joined_df = join_lookup(
        high_cost_df, Lookup.of_query(peer_stats), keys, spread_by=["campaign_id"]
    )
    return joined_df.filter(F.col("roi") * F.col("n_roi") < F.col("total_roi")).drop(
        "total_roi", "n_roi"
    )
