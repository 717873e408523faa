"""Reallocate each advertiser's budget toward the channels and campaign types with the highest expected ROI.

A *budget line* is one advertiser's spend on one channel and campaign type. Its mean ROI is often based on only one or
two campaigns, so it is shrunk toward a prior: the market ROI for that channel and type plus the advertiser's overall
lift. The line's observed ROI gets more weight as its campaign count grows.

Historical results extrapolate poorly to very different budgets, so a line may change by at most ``max_shift``.
Within that limit a greedy allocation is optimal: every line contributes that fraction to a pool, which is then
reallocated in descending order of expected ROI.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero
from adtally.functions.measures import mean_roi
from adtally.operators.cleaning import all_not_null
from adtally.operators.totals import totals_by
from adtally.scaling.joins import Lookup, join_lookup
from adtally.schemas import MONEY_TOTAL_TYPE
from adtally.sources.scratch import checkpoint_rows

MAX_SHIFT = Decimal("0.2")

# Campaign count at which the observed mean and the prior have equal weight.
PRIOR_CAMPAIGNS = 10

_PLACEMENT_KEYS = ["channel_used", "campaign_type"]
_BUDGET_LINE_KEYS = ["company", *_PLACEMENT_KEYS]


def budget_reallocation(
    campaigns: DataFrame, max_shift: Decimal = MAX_SHIFT
) -> DataFrame:
    """Return the current and recommended budget per line, preserving each advertiser's total to the cent.

    ``expected_return_change`` is the budget change times the expected ROI; its sum per advertiser is the expected gain.
    Spend with a null channel or type cannot be reallocated, so those lines are returned with their budgets unchanged.
    """
    budget = F.col("current_budget")
    movable = F.when(
        all_not_null(_PLACEMENT_KEYS), F.floor(budget * F.lit(max_shift), 2)
    ).otherwise(0)
    company_window = Window.partitionBy("company")
    preceding_window = company_window.orderBy(
        F.desc("expected_roi"), *_PLACEMENT_KEYS
    ).rowsBetween(Window.unboundedPreceding, -1)
    remaining_pool = F.sum(movable).over(company_window) - 2 * coalesce_zero(
        F.sum(movable).over(preceding_window)
    )
    allocation = F.least(F.greatest(remaining_pool, F.lit(0)), 2 * movable)
    plan = _build_budget_lines(campaigns).withColumn(
        "budget_change", (allocation - movable).cast(MONEY_TOTAL_TYPE)
    )

    change = F.col("budget_change")
    return plan.select(
        *_BUDGET_LINE_KEYS,
        "num_campaigns",
        "observed_roi",
        "expected_roi",
        "current_budget",
        (budget + change).cast(MONEY_TOTAL_TYPE).alias("recommended_budget"),
        "budget_change",
        F.when(change > 0, "increase")
        .when(change < 0, "decrease")
        .otherwise("keep")
        .alias("action"),
        (change * F.col("expected_roi")).alias("expected_return_change"),
    )


def _build_budget_lines(campaigns: DataFrame) -> DataFrame:
    """Build budget lines with their expected ROI from campaigns that have an advertiser, an ROI and a positive cost."""
    paid = campaigns.filter(
        all_not_null(["company", "roi"]) & (F.col("acquisition_cost") > 0)
    )
    metrics = [
        mean_roi().alias("observed_roi"),
        F.col("total_acquisition_cost").alias("current_budget"),
    ]
    lines = checkpoint_rows(
        totals_by(paid, *_BUDGET_LINE_KEYS).select(
            *_BUDGET_LINE_KEYS, "num_campaigns", *metrics
        )
    )
    n = F.col("num_campaigns")
    observed_roi = F.col("observed_roi")
    overall_roi = lines.agg(F.sum(n * observed_roi) / F.sum(n)).first()[0] or 0.0
    market_roi = (F.sum(n * observed_roi) + PRIOR_CAMPAIGNS * overall_roi) / (
        F.sum(n) + PRIOR_CAMPAIGNS
    )
    market_lookup = Lookup.of_query(
        lines.groupBy(*_PLACEMENT_KEYS).agg(market_roi.alias("market_roi"))
    )

    company_window = Window.partitionBy("company")
    lift = F.sum(n * (observed_roi - F.col("market_roi"))).over(company_window) / (
        F.sum(n).over(company_window) + PRIOR_CAMPAIGNS
    )
    expected_roi = (
        n * observed_roi + PRIOR_CAMPAIGNS * (F.col("market_roi") + lift)
    ) / (n + PRIOR_CAMPAIGNS)
    # Round so that floating-point summation order cannot break ties between lines.
    joined = join_lookup(lines, market_lookup, _PLACEMENT_KEYS, spread_by=["company"])
    return joined.withColumn("expected_roi", F.round(expected_roi, 6))
