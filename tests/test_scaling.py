"""Tests that skew-safe joins, windows and quantiles match reference results and split hot keys."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.scaling.concurrency import run_concurrently
from adtally.scaling.joins import BROADCAST_SETTING, Lookup, join_lookup
from adtally.scaling.quantiles import ValueRange, column_quantiles, group_quantiles
from adtally.scaling.sampling import find_split_points
from adtally.scaling.windows import (
    SLICE_COLUMN,
    SlicedWindow,
    over_following,
    over_preceding,
    number_distinct,
    rank_descending,
)
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    keys = [
        rng.choice(["heavy", None, f"key {rng.randrange(200)}"]) for _ in range(3000)
    ]
    return [
        (key, serial, rng.choice([None, *range(-20, 20)]))
        for serial, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, skewed):
    return spark.createDataFrame(skewed, "key string, serial bigint, value bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dict_lookup(spark, skewed, rows, either_join, how):
    mapping = {
        "heavy": 1,
        None: 2,
        **{f"key {number}": number for number in range(100, 300)},
    }
    lookup = Lookup.of_query(
        spark.createDataFrame(mapping.items(), "key string, found bigint")
    )
    expected = {
        "inner": [(*row, mapping[row[0]]) for row in skewed if row[0] in mapping],
        "left": [(*row, mapping.get(row[0])) for row in skewed],
        "left_semi": [row for row in skewed if row[0] in mapping],
        "left_anti": [row for row in skewed if row[0] not in mapping],
    }
    assert lookup.fits_broadcast == (either_join == "broadcast")
    assert_same_rows(
        join_lookup(rows, lookup, ["key"], how, spread_by=["serial"]), expected[how]
    )


def test_lookup_size_estimate_includes_string_length(spark):
    with settings(spark, {BROADCAST_SETTING: "10000"}):
        assert Lookup.of_stored(spark.range(3).select(F.lit("x"))).fits_broadcast
        assert not Lookup.of_stored(
            spark.range(3).select(F.lit("x" * 5000).alias("text"))
        ).fits_broadcast


def test_shuffle_lookup_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    spark_conf = {
        BROADCAST_SETTING: "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, spark_conf):
        joined_df = join_lookup(
            facts_df,
            Lookup.of_stored(spark.range(30_000).toDF("key")),
            ["key"],
            spread_by=["id"],
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000


def test_only_hot_keys_get_split_points(spark, rows):
    assert {
        row.key
        for row in find_split_points(
            rows, ["key"], ["serial"], slices=32
        ).points.collect()
    } == {"heavy", None}
    assert find_split_points(rows, ["serial"], ["value"]) is None


@pytest.mark.parametrize("slicing", ["value", "sample", "none"])
def test_running_aggregates_match_python_reference(skewed, rows, slicing):
    window = {
        "value": SlicedWindow.by_value(
            ["key"], ["serial"], F.floor(F.col("serial") / 100)
        ),
        "sample": SlicedWindow.by_sample(["key"], ["serial"], rows),
        "none": SlicedWindow(["key"], ["serial"]),
    }[slicing]
    annotated_df = window.annotate(
        rows,
        total=over_preceding(F.sum, "value"),
        high=over_preceding(F.max, "value"),
        low=over_following(F.min, "value"),
    )
    expected = []
    for key in {key for key, _, _ in skewed}:
        group = [row for row in skewed if row[0] == key]
        for index, row in enumerate(group):
            preceding, following = (
                [v for _, _, v in frame if v is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    assert_same_rows(
        annotated_df.select(*rows.columns, "total", "high", "low"), expected
    )


def test_hot_key_is_sliced_even_with_identical_timestamps(spark):
    events_df = spark.range(30_000).select(
        "id", F.lit(0).alias("at"), F.least("id", F.lit(20_000)).alias("key")
    )
    sliced_df = SlicedWindow.by_sample(
        ["key"], ["at", "id"], events_df, slices=100
    ).sliced(events_df)
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 900
    )


def test_numbering_is_contiguous_and_independent_of_input_order(rows):
    keys_df = rows.select((F.col("serial") % 2).alias("half"), "key").distinct()
    numbered = number_distinct(keys_df, ["half"], "key", "number").collect()
    for half, size in Counter(row.half for row in numbered).items():
        assert sorted(row.number for row in numbered if row.half == half) == list(
            range(1, size + 1)
        )
    assert_same_rows(
        number_distinct(keys_df.repartition(5), ["half"], "key", "number"), numbered
    )


def test_ranks_leave_gaps_after_ties(skewed, rows, either_join):
    non_null_rows = [row for row in skewed if row[2] is not None]
    value_counts = Counter(value for _, _, value in non_null_rows)
    expected = [
        (
            *row,
            1 + sum(n for value, n in value_counts.items() if value > row[2]),
            len(non_null_rows),
        )
        for row in non_null_rows
    ]
    assert_same_rows(
        rank_descending(
            rows.dropna(subset="value"), [], "value", 7, spread_by=["serial"]
        ),
        expected,
    )


QUANTILES = {
    "low": Decimal(0),
    "third": Decimal("0.33"),
    "median": Decimal("0.5"),
    "high": Decimal(1),
}


def test_group_quantiles_match_numpy(skewed, rows):
    values_df = rows.dropna(subset="value").withColumn(
        "value", F.col("value").cast("double")
    )
    window = SlicedWindow.by_sample(["key"], ["value"], values_df)
    groups = defaultdict(list)
    for key, _, value in skewed:
        groups[key] += [] if value is None else [value]
    expected = [
        (key, len(group), *np.quantile(group, [0, 0.33, 0.5, 1]))
        for key, group in groups.items()
        if group
    ]
    assert_same_rows(
        group_quantiles(
            values_df.groupBy("key", "value").count(), window, "count", QUANTILES
        ),
        expected,
    )


@pytest.mark.parametrize("bins", [8, 8192])
def test_column_quantiles_match_numpy(spark, bins):
    rng = np.random.default_rng(2)
    columns = {
        "wide": rng.lognormal(0, 5, 1000) * rng.choice([-1, 1], 1000),
        "tied": rng.choice([0.1, 0.1, 0.3, -7], 1000),
        "adjacent": np.append(1 + np.arange(999) * 2.0**-52, 1e300),
        "constant": np.full(1000, 2.5),
    }
    value_ranges = [
        ValueRange(name, values.min().item(), values.max().item(), 1000)
        for name, values in columns.items()
    ]
    table = pa.table({name: [None, *values] for name, values in columns.items()})
    actual = column_quantiles(
        spark.createDataFrame(table), value_ranges, QUANTILES, bins
    )
    for name, values in columns.items():
        assert list(actual[name].values()) == pytest.approx(
            np.quantile(values, [0, 0.33, 0.5, 1]), rel=1e-14
        )


def test_run_concurrently_returns_results_by_name_and_propagates_errors(spark):
    assert run_concurrently(
        spark, {"a": spark.range(3).count, "b": spark.range(5).count}
    ) == {"a": 3, "b": 5}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})
