"""Check attribution against hand-computed weights, and removal effects against a per-channel Markov chain solve."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest

from adtally.models import markov
from adtally.models.markov import MAX_DIRECT_CHANNELS, channel_removal_effects
from adtally.operators import attribution
from adtally.sources.tables import read_table
from tests import plain_python
from tests.support import (
    assert_same_rows,
    campaign,
    make_conversion,
    make_dataframe,
    make_touch,
)


@pytest.fixture
def feeds(spark):
    """Visitor 1 touches A, B, B, C weekly and converts twice at once. Visitor 2 just misses the lookback window."""
    touches = [
        make_touch(1, 0, 1, "A"),
        make_touch(2, 168, 1, "B", 2),
        make_touch(3, 336, 1, "B", 99),
        make_touch(4, 504, 1, "C"),
        make_touch(5, 0, 2, "A"),
    ]
    conversions = [
        make_conversion(1, 504, 1, "150"),
        make_conversion(2, 504, 1, None),
        make_conversion(3, 720.001, 2, "7"),
    ]
    return make_dataframe(spark, "touchpoints", touches * 2), make_dataframe(
        spark, "conversions", conversions * 2
    )


def test_channel_attribution_weights_for_all_models(feeds):
    weights = {
        "first_touch": {"A": 1.0},
        "last_touch": {"C": 1.0},
        "linear": {"A": 0.25, "B": 0.5, "C": 0.25},
        "position": {"A": 0.4, "B": 0.2, "C": 0.4},
        "time_decay": {"A": 1 / 15, "B": 6 / 15, "C": 8 / 15},
    }
    expected = [
        (model, channel, weight, 150 * weight)
        for model, channel_weights in weights.items()
        for channel, weight in channel_weights.items()
    ]
    assert_same_rows(
        attribution.channel_attribution(*feeds),
        expected + [(model, None, 2.0, 7.0) for model in weights],
    )


def test_conversions_are_aggregated_by_channel_path(feeds):
    assert_same_rows(
        attribution.conversion_paths(*feeds),
        [("A > B > C", 1, Decimal("150.00")), (None, 2, Decimal("7.00"))],
    )


def test_credit_for_unknown_campaign_is_dropped(spark, feeds):
    campaigns = make_dataframe(
        spark, "campaigns", [campaign(1), campaign(2, acquisition_cost=0), campaign(3)]
    )
    returns = attribution.campaign_attributed_return(*feeds, campaigns).drop(
        "acquisition_cost", "roi"
    )
    assert_same_rows(returns, [(1, 3, 0.5, 75.0, 0.075), (2, 1, 0.25, 37.5, None)])


def test_channel_return_allocates_spend_by_touch_and_credits_all_revenue(spark, feeds):
    campaigns = make_dataframe(
        spark,
        "campaigns",
        [campaign(1, acquisition_cost=300), campaign(2, acquisition_cost=0)],
    )
    returns = attribution.channel_attributed_return(*feeds, campaigns).collect()
    assert_same_rows(
        [row[1:] for row in returns if row.model == "linear"],
        [
            ("A", 200.0, 0.25, 37.5, 0.1875),
            ("B", 0.0, 0.5, 75.0, None),
            ("C", 100.0, 0.25, 37.5, 0.375),
            (None, 0.0, 2.0, 7.0, None),
        ],
    )
    for model in attribution.MODELS:
        assert sum(
            row.credited_revenue for row in returns if row.model == model
        ) == pytest.approx(157)


def test_each_funnel_stage_is_subset_of_previous(spark):
    """Visitor 1 clicks and converts, 2 converts without a click, 3 clicks too late, 4 only clicks and 5 only views."""
    impressions = [
        make_touch(visitor, 0, visitor, "A", kind="impression")
        for visitor in (1, 2, 3, 5)
    ]
    clicks = [
        make_touch(11, 1, 1, "A"),
        make_touch(13, 9, 3, "A"),
        make_touch(14, 1, 4, "A"),
    ]
    conversions = make_dataframe(
        spark,
        "conversions",
        [make_conversion(visitor, 5, visitor) for visitor in (1, 2, 3)],
    )
    funnel = attribution.channel_funnel(
        make_dataframe(spark, "touchpoints", impressions + clicks), conversions
    )
    assert_same_rows(funnel, [("A", 5, 3, 1, Decimal("20.00"), 2)])


def test_conversion_lag_starts_at_first_touch_regardless_of_age(spark):
    touches = [
        make_touch(1, 0, 1, "A"),
        make_touch(2, 990, 1, "B"),
        make_touch(3, 1280, 1, "B"),
        make_touch(4, 2001, 1, "C"),
    ]
    conversions = make_dataframe(
        spark, "conversions", [make_conversion(1, 1000, 1), make_conversion(2, 2000, 1)]
    )
    assert_same_rows(
        attribution.conversion_lag(
            make_dataframe(spark, "touchpoints", touches), conversions
        ),
        [
            ("A", 1, 1000.0, 1000.0, 1000.0, Decimal("100.00")),
            ("B", 1, 720.0, 720.0, 720.0, Decimal("0.00")),
        ],
    )


def test_path_spanning_many_slices_is_complete_and_ordered(spark):
    touches = make_dataframe(
        spark,
        "touchpoints",
        [make_touch(touch_id, 0, 1, str(touch_id // 7)) for touch_id in range(7000)],
    )
    paths = attribution.conversion_paths(
        touches, make_dataframe(spark, "conversions", [make_conversion(1, 0, 1)])
    )
    assert [row.channel_path for row in paths.collect()] == [
        " > ".join(map(str, range(1000)))
    ]


START, WON, LOST = object(), object(), object()


def count_transitions(data_dir):
    conversions = sorted(
        (row["converted_at"], row["conversion_id"], row["visitor_id"])
        for row in plain_python.read_table_rows(data_dir, "conversions")
    )
    touches = {
        (row["touched_at"], row["touch_id"]): row
        for row in plain_python.read_table_rows(data_dir, "touchpoints")
    }
    journeys = defaultdict(list)
    for (touched_at, _), row in sorted(touches.items()):
        if row["visitor_id"] is not None and row["channel_used"] is not None:
            matching_ids = (
                conversion_id
                for converted_at, conversion_id, visitor in conversions
                if visitor == row["visitor_id"]
                and touched_at <= converted_at <= touched_at + timedelta(hours=720)
            )
            journeys[row["visitor_id"], next(matching_ids, None)].append(
                row["channel_used"]
            )
    return Counter(
        transition
        for (_, conversion_id), path in journeys.items()
        for transition in pairwise(
            [START, *path, LOST if conversion_id is None else WON]
        )
    )


def compute_conversion_probability(transitions, removed_channel=None):
    states = [
        START,
        *({source for source, _ in transitions} - {START, removed_channel}),
    ]
    outgoing = [
        sum(count for (source, _), count in transitions.items() if source == state)
        for state in states
    ]
    transition_matrix = (
        np.array(
            [
                [transitions[source, target] for target in [*states, WON]]
                for source in states
            ]
        )
        / np.c_[outgoing]
    )
    return np.linalg.solve(
        np.eye(len(states)) - transition_matrix[:, :-1], transition_matrix[:, -1]
    )[0]


@pytest.mark.parametrize("max_direct_channels", [MAX_DIRECT_CHANNELS, 0])
@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_removal_effects_match_brute_force(
    spark, request, monkeypatch, data, max_direct_channels
):
    monkeypatch.setattr(markov, "BLOCK_CHANNELS", 4)
    data_dir = request.getfixturevalue(data)
    transitions = count_transitions(data_dir)
    base_prob = compute_conversion_probability(transitions)
    removal_probs = {
        source: compute_conversion_probability(transitions, source)
        for source, _ in transitions
        if source is not START
    }
    touches = read_table(spark, data_dir, "touchpoints")
    conversions = read_table(spark, data_dir, "conversions")
    assert_same_rows(
        channel_removal_effects(touches, conversions, max_direct_channels),
        [
            (channel, base_prob, prob, 1 - prob / base_prob)
            for channel, prob in removal_probs.items()
        ],
    )


def test_removal_effect_is_null_without_conversions(spark, feeds):
    effects = channel_removal_effects(
        feeds[0], make_dataframe(spark, "conversions", [])
    )
    assert_same_rows(effects, [(channel, 0.0, 0.0, None) for channel in "ABC"])


def test_raises_when_markov_chain_does_not_converge(feeds, monkeypatch):
    monkeypatch.setattr(markov, "MAX_SQUARINGS", 1)
    with pytest.raises(RuntimeError, match="still under way"):
        channel_removal_effects(*feeds, max_direct_channels=0)
