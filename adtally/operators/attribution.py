"""Multi-touch attribution of conversions.

Touches are never joined to conversions on visitor id, since a shared id would produce a Cartesian product of touches
and orders. Instead, both are unioned into one timeline per visitor, where a running aggregate assigns each touch its
next conversion. Timelines of high-volume visitors are split into slices to handle skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero, rounded_percentage
from adtally.operators.cleaning import all_not_null
from adtally.scaling.joins import Lookup, join_lookup
from adtally.scaling.quantiles import QUARTILES, group_quantiles
from adtally.scaling.windows import (
    SLICE_COLUMN,
    SlicedWindow,
    over_following,
    over_preceding,
)
from adtally.schemas import MONEY_TOTAL_TYPE
from adtally.sources.scratch import checkpoint_rows

MODELS = ("first_touch", "last_touch", "linear", "position", "time_decay")

LOOKBACK_HOURS = 720
HALF_LIFE_HOURS = 168

# Weight given to each of the first and last touches in the position model. Middle touches share the remainder.
ENDPOINT_WEIGHT = 0.4

PATH_SEPARATOR = " > "

# Touches sort before conversions with the same timestamp, so that they count toward those conversions.
_EVENT_ORDER = ("at", "is_conversion", "event_id")


def lookback_interval() -> Column:
    """Return the attribution lookback window as an interval."""
    return F.expr(f"INTERVAL {LOOKBACK_HOURS} HOURS")


def _union_events(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Union touches and conversions into one event table, filling missing columns with nulls."""
    touches = touches.withColumnsRenamed({"touched_at": "at", "touch_id": "event_id"})
    conversions = conversions.withColumnsRenamed(
        {"converted_at": "at", "conversion_id": "event_id"}
    )
    return touches.withColumn("is_conversion", F.lit(False)).unionByName(
        conversions.withColumn("is_conversion", F.lit(True)), allowMissingColumns=True
    )


def _build_timeline(
    touchpoints: DataFrame, conversions: DataFrame, dimension: str, *extra_columns: str
) -> tuple[DataFrame, SlicedWindow]:
    """Return the deduplicated touches and conversions, and the per-visitor window that orders them.

    Touches with a null visitor or ``dimension`` are dropped. ``conversion`` is the conversion an event belongs to:
    the event itself, a touch's next conversion within the lookback window, or null. ``upcoming`` is the visitor's
    next conversion regardless of the lookback window, ``next_event`` is the next event of either type, and
    ``remaining`` is the number of later events.
    """
    valid_touches = touchpoints.filter(all_not_null(["visitor_id", dimension]))
    touches = valid_touches.select(
        "visitor_id", "touched_at", "touch_id", dimension, *extra_columns
    )
    raw_events = _union_events(
        touches,
        conversions.select("visitor_id", "converted_at", "conversion_id", "revenue"),
    )
    visitor_window = SlicedWindow.by_sample(["visitor_id"], _EVENT_ORDER, raw_events)
    current_conversion = F.expr(
        "if(is_conversion, struct(at, event_id AS id, coalesce(revenue, 0) AS revenue), NULL)"
    )
    events = visitor_window.annotate(
        raw_events.distinct(),
        upcoming=over_following(F.min, current_conversion),
        next_event=over_following(F.min, F.struct(*_EVENT_ORDER, dimension)),
        remaining=over_following(F.sum, F.lit(1)),
    )
    attributed_conversion = F.when(
        F.col("upcoming.at") <= F.col("at") + lookback_interval(), F.col("upcoming")
    )
    return (
        events.withColumn(
            "conversion", F.coalesce(current_conversion, attributed_conversion)
        ),
        visitor_window,
    )


def _hours_to_conversion(conversion_column: str) -> Column:
    return (F.col(f"{conversion_column}.at") - F.col("at")).cast("decimal(18,6)").cast(
        "double"
    ) / 3600


def _model_weights() -> dict[str, Column]:
    """Return each attribution model's expression for a channel's share of a conversion."""
    journey_window = Window.partitionBy("id")
    n_touches = F.col("touches")
    total_touches = F.sum("touches").over(journey_window)
    first = (F.col("earliest") == F.max("earliest").over(journey_window)).cast("double")
    last = (F.col("latest") == F.min("latest").over(journey_window)).cast("double")
    linear = n_touches / total_touches
    middle_weight = (
        (1 - 2 * ENDPOINT_WEIGHT) * (n_touches - first - last) / (total_touches - 2)
    )
    weights = {
        "first_touch": first,
        "last_touch": last,
        "linear": linear,
        "position": F.when(total_touches < 3, linear).otherwise(
            ENDPOINT_WEIGHT * (first + last) + middle_weight
        ),
        "time_decay": F.col("recency") / F.sum("recency").over(journey_window),
    }
    # The conversion's own row has a null channel and no touches. It gets full credit if no touch is attributed.
    unattributed_weight = (total_touches == 0).cast("double")
    return {
        model: F.when(n_touches == 0, unattributed_weight).otherwise(weight)
        for model, weight in weights.items()
    }


def channel_attribution(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Attribute conversions and revenue to channels under five models. Unattributed credit goes to the null channel."""
    events, _ = _build_timeline(touchpoints, conversions, "channel_used")
    is_touch = ~F.col("is_conversion")
    # Pre-aggregate to one row per conversion and channel, so window partitions stay small regardless of touch count.
    contributions = (
        events.filter(F.col("conversion").isNotNull())
        .groupBy("conversion.id", "conversion.revenue", "channel_used")
        .agg(
            F.count_if(is_touch).alias("touches"),
            F.max(F.when(is_touch, F.col("remaining"))).alias("earliest"),
            F.min(F.when(is_touch, F.col("remaining"))).alias("latest"),
            F.sum(
                F.when(
                    is_touch,
                    F.pow(0.5, _hours_to_conversion("conversion") / HALF_LIFE_HOURS),
                )
            ).alias("recency"),
        )
    )
    weighted = contributions.withColumns(_model_weights())
    credits = weighted.unpivot(
        ["channel_used", "revenue"], list(MODELS), "model", "weight"
    )
    return (
        credits.filter(F.col("weight") > 0)
        .groupBy("model", "channel_used")
        .agg(
            F.sum("weight").alias("credited_conversions"),
            F.sum(F.col("weight") * F.col("revenue")).alias("credited_revenue"),
        )
    )


def campaign_attributed_return(
    touchpoints: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return linearly attributed conversions and revenue for each campaign with touches, plus cost and reported ROI."""
    events, _ = _build_timeline(touchpoints, conversions, "campaign_id")
    touches = events.filter(~F.col("is_conversion")).groupBy(
        "conversion.id", "conversion.revenue", "campaign_id"
    )
    contributions = checkpoint_rows(touches.agg(F.count("*").alias("touches")))
    credited = contributions.filter(F.col("id").isNotNull())
    journey_totals = Lookup.of_query(
        credited.groupBy("id").agg(F.sum("touches").alias("all_touches"))
    )
    shares = join_lookup(
        credited, journey_totals, ["id"], spread_by=["campaign_id"]
    ).unionByName(contributions.filter(F.col("id").isNull()), allowMissingColumns=True)
    share = F.col("touches") / F.col("all_touches")
    attribution = shares.groupBy("campaign_id").agg(
        F.sum("touches").alias("n_touches"),
        coalesce_zero(F.sum(share)).alias("credited_conversions"),
        coalesce_zero(F.sum(share * F.col("revenue"))).alias("credited_revenue"),
    )
    cost = F.col("acquisition_cost")
    tracked_campaigns = join_lookup(
        campaigns.select("campaign_id", cost, "roi"),
        Lookup.of_query(attribution),
        ["campaign_id"],
    )
    return_on_spend = F.when(cost > 0, F.col("credited_revenue") / cost).alias(
        "return_on_spend"
    )
    return tracked_campaigns.select(*attribution.columns, cost, "roi", return_on_spend)


def channel_attributed_return(
    touchpoints: DataFrame, conversions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each channel's return on ad spend under each attribution model.

    Revenue and spend both use the channel logged by the tracker, with a campaign's cost split equally across its
    touches. The null channel holds unattributed revenue and the spend on touches without a channel, so each model
    sums to total revenue.
    """
    touches = touchpoints.select("touch_id", "campaign_id", "channel_used").filter(
        all_not_null(["campaign_id"])
    )
    counts = touches.distinct().groupBy("campaign_id", "channel_used").count()
    shares = counts.withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy("campaign_id"))
    )
    spend = (
        shares.join(campaigns.select("campaign_id", "acquisition_cost"), "campaign_id")
        .groupBy("channel_used")
        .agg(F.sum(F.col("share") * F.col("acquisition_cost")).alias("tracked_spend"))
        .withColumn("model", F.explode(F.lit(list(MODELS))))
    )
    combined = spend.unionByName(
        channel_attribution(touchpoints, conversions), allowMissingColumns=True
    )
    measures = ("tracked_spend", "credited_conversions", "credited_revenue")
    totals = combined.groupBy("model", "channel_used").agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in measures]
    )
    return totals.selectExpr(
        "*",
        "if(tracked_spend > 0, credited_revenue / tracked_spend, NULL) AS return_on_spend",
    )


def channel_funnel(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count each channel's visitors by funnel stage: reached, clicked, and converted after a click.

    View-through visitors, who converted after a touch on the channel but never after a click, are counted separately.
    """
    events, _ = _build_timeline(touchpoints, conversions, "channel_used", "touch_type")
    is_click = F.col("touch_type").eqNullSafe("click")
    is_credited = F.col("conversion").isNotNull()
    stages = {
        "clicked": is_click,
        "converted": is_click & is_credited,
        "credited": is_credited,
    }
    visitors = events.filter(~F.col("is_conversion")).groupBy(
        "channel_used", "visitor_id"
    )
    visitors = visitors.agg(
        *[F.bool_or(condition).alias(name) for name, condition in stages.items()]
    )
    return visitors.groupBy("channel_used").agg(
        F.count("*").alias("visitors_reached"),
        F.count_if("clicked").alias("visitors_clicked"),
        F.count_if("converted").alias("visitors_converted"),
        rounded_percentage(F.count_if("converted"), F.count("*")).alias(
            "conversion_pct"
        ),
        F.expr("count_if(credited AND NOT converted) AS view_through_visitors"),
    )


def conversion_lag(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute exact quartiles of the hours from first touch to conversion, by first-touch channel.

    A journey includes all touches since the visitor's previous conversion, regardless of age. ``beyond_lookback_pct``
    is the percentage of journeys whose first touch falls outside the lookback window.
    """
    events, _ = _build_timeline(touchpoints, conversions, "channel_used")
    first_touch = F.max(
        F.struct(
            "remaining", "channel_used", _hours_to_conversion("upcoming").alias("hours")
        )
    ).alias("opening")
    pre_conversion_touches = events.filter(
        ~F.col("is_conversion") & F.col("upcoming").isNotNull()
    )
    journeys = checkpoint_rows(
        pre_conversion_touches.groupBy("upcoming.id")
        .agg(first_touch)
        .select("id", "opening.*")
    )
    quartiles = group_quantiles(
        journeys, SlicedWindow.by_sample(["channel_used"], ["hours", "id"], journeys)
    )
    beyond_lookback_pct = rounded_percentage(
        F.count_if(F.col("hours") > LOOKBACK_HOURS), F.count("*")
    ).alias("beyond_lookback_pct")
    renames = {
        "n_values": "n_conversions",
        **{name: f"{name}_hours" for name in QUARTILES},
    }
    return quartiles.withColumnsRenamed(renames).join(
        journeys.groupBy("channel_used").agg(beyond_lookback_pct), "channel_used"
    )


def _concat_in_order(text: Column, position: Column) -> Column:
    """Aggregate a group's non-null ``text`` values into a path ordered by ``position``, or null if there are none."""
    steps = F.sort_array(
        F.collect_list(F.when(text.isNotNull(), F.struct(position, text.alias("text"))))
    )
    return F.when(F.size(steps) > 0, F.array_join(steps["text"], PATH_SEPARATOR))


def conversion_paths(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate conversions and revenue by channel path, collapsing consecutive repeats of a channel.

    Repeats are collapsed before ``collect_list``, and long paths are assembled from per-slice subpaths, so a task
    holds no more than the path it returns.
    """
    events, _ = _build_timeline(touchpoints, conversions, "channel_used")
    is_run_end = F.col("is_conversion") | ~F.col("channel_used").eqNullSafe(
        F.col("next_event.channel_used")
    )
    subpaths = (
        events.filter(F.col("conversion").isNotNull() & is_run_end)
        .groupBy("visitor_id", SLICE_COLUMN, "conversion.id", "conversion.revenue")
        .agg(
            _concat_in_order(F.col("channel_used"), -F.col("remaining")).alias("piece")
        )
    )
    paths = subpaths.groupBy("id", "revenue").agg(
        _concat_in_order(F.col("piece"), F.col(SLICE_COLUMN)).alias("channel_path")
    )
    return paths.groupBy("channel_path").agg(
        F.count("*").alias("n_conversions"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
    )


def journey_steps(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count the transitions from ``channel_used`` to ``next_channel`` within journeys.

    A conversion's touches form a converting journey, and all of a visitor's other touches form one non-converting
    journey. ``next_channel`` is null at the end of a journey; ``wins`` counts the transitions that end in a conversion.
    """
    events, visitor_window = _build_timeline(touchpoints, conversions, "channel_used")
    is_credited = F.col("conversion").isNotNull()
    touches = visitor_window.annotate(
        events.filter(~F.col("is_conversion")),
        next_lost=over_following(
            F.min, F.when(~is_credited, F.struct(*_EVENT_ORDER, "channel_used"))
        ),
    )
    next_channel = F.when(is_credited, F.col("next_event.channel_used")).otherwise(
        F.col("next_lost.channel_used")
    )
    return touches.groupBy("channel_used", next_channel.alias("next_channel")).agg(
        F.count("*").alias("steps"),
        F.count_if(is_credited & F.col("next_event.is_conversion")).alias("wins"),
    )


def attach_last_click(clicks: DataFrame, conversions: DataFrame) -> DataFrame:
    """Deduplicate conversions and add ``click``: the visitor's last click within the lookback window, or null."""
    click = F.struct("touched_at", "touch_id", "campaign_id", "channel_used").alias(
        "own_click"
    )
    valid_clicks = clicks.filter(F.col("visitor_id").isNotNull()).select(
        "visitor_id", "touched_at", "touch_id", click
    )
    events = checkpoint_rows(_union_events(valid_clicks, conversions).distinct())
    visitor_window = SlicedWindow.by_sample(["visitor_id"], _EVENT_ORDER, events)
    matched = visitor_window.annotate(
        events, latest=over_preceding(F.max, "own_click")
    ).filter("is_conversion")
    attributed_click = F.when(
        F.col("latest.touched_at") >= F.col("converted_at") - lookback_interval(),
        F.col("latest"),
    )
    renamed = matched.withColumnsRenamed(
        {"at": "converted_at", "event_id": "conversion_id"}
    )
    return renamed.select(*conversions.columns, attributed_click.alias("click"))
