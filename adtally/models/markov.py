"""Markov chain removal effects: the fraction of conversions lost when a channel is removed from visitor journeys.

The chain is solved once for all channels. Removing a channel loses exactly the journeys that reach it and would
have converted from there. Given the fundamental matrix ``N = (I - Q)^-1`` of the channel transition matrix ``Q``, a
journey reaches channel ``c`` with probability ``visits(c) / N[c, c]`` and converts from there with probability
``(N @ conversion_probs)[c]``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.attribution import journey_steps
from adtally.scaling.windows import number_distinct
from adtally.sources.scratch import checkpoint_rows

# Up to this many channels, the matrix is inverted on the driver. Above it, Spark sums the transition matrix's powers.
MAX_DIRECT_CHANNELS = 1000
TOLERANCE = 1e-14
BLOCK_CHANNELS = 256

# Each squaring doubles the maximum journey length covered.
MAX_SQUARINGS = 50


def channel_removal_effects(
    touchpoints: DataFrame,
    conversions: DataFrame,
    max_direct_channels: int = MAX_DIRECT_CHANNELS,
) -> DataFrame:
    """Return the conversion probability with and without each channel, and the resulting removal effect."""
    steps = journey_steps(touchpoints, conversions)
    steps = checkpoint_rows(
        steps.withColumn(
            "visits", F.sum("steps").over(Window.partitionBy("channel_used"))
        )
    )
    n_channels, n_journeys, n_conversions = steps.agg(
        F.count_distinct("channel_used"),
        F.sum(F.when(F.col("next_channel").isNull(), F.col("steps"))),
        F.sum("wins"),
    ).first()
    solve = (
        _solve_by_inversion if n_channels <= max_direct_channels else _solve_by_squaring
    )

    # The counts come from complete journeys, so the chain's conversion probability equals the observed rate.
    base_prob = F.try_divide(F.lit(n_conversions or 0), F.lit(n_journeys or 0))
    prob_without = F.greatest(
        base_prob - F.try_divide("wins_through", F.lit(n_journeys or 0)), F.lit(0.0)
    )
    return solve(steps).select(
        "channel_used",
        base_prob.alias("base_probability"),
        prob_without.alias("probability_without"),
        (1 - F.try_divide(prob_without, base_prob)).alias("removal_effect"),
    )


def _solve_by_inversion(steps: DataFrame) -> DataFrame:
    """Compute ``wins_through``, the expected number of converting journeys through each channel, on the driver."""
    counts = steps.toArrow().to_pylist()
    index = {
        channel: i
        for i, channel in enumerate(sorted({step["channel_used"] for step in counts}))
    }
    transitions = np.zeros((len(index), len(index)))
    conversion_probs = np.zeros(len(index))
    visits = np.zeros(len(index))
    for step in counts:
        source = index[step["channel_used"]]
        visits[source] = step["visits"]
        conversion_probs[source] += step["wins"] / step["visits"]
        if step["next_channel"] is not None:
            transitions[source, index[step["next_channel"]]] = (
                step["steps"] / step["visits"]
            )
    fundamental = np.linalg.inv(np.eye(len(index)) - transitions)
    names = pa.array(list(index), pa.string())
    wins_through = visits / fundamental.diagonal() * (fundamental @ conversion_probs)
    return steps.sparkSession.createDataFrame(
        pa.table({"channel_used": names, "wins_through": wins_through})
    )


def _solve_by_squaring(steps: DataFrame) -> DataFrame:
    """Compute ``wins_through`` with block matrices, expanding ``N = (I + Q)(I + Q^2)(I + Q^4)...`` to convergence."""
    channels = steps.groupBy("channel_used", "visits").agg(F.sum("wins").alias("wins"))
    channels = checkpoint_rows(number_distinct(channels, [], "channel_used", "number"))
    transitions = steps.join(
        channels.selectExpr("channel_used", "number AS source"), "channel_used"
    )
    transitions = transitions.join(
        channels.selectExpr("channel_used AS next_channel", "number AS target"),
        "next_channel",
    )
    power = _to_block_matrix(
        transitions.selectExpr("source", "target", "steps / visits AS value")
    )
    fundamental = identity = _to_block_matrix(
        channels.selectExpr("number AS source", "number AS target", "1D AS value")
    )
    for _ in range(MAX_SQUARINGS):
        if (power.agg(F.max(F.array_max("values"))).first()[0] or 0) <= TOLERANCE:
            break
        fundamental = _multiply_block_matrices(fundamental, identity.union(power))
        power = _multiply_block_matrices(power, power)
    else:
        raise RuntimeError(
            f"journeys are still under way after 2^{MAX_SQUARINGS} steps"
        )

    entries = fundamental.select(
        "row", "column", F.posexplode("values").alias("at", "value")
    ).filter("value > 0")
    entries = entries.selectExpr(
        f"row * {BLOCK_CHANNELS} + at div {BLOCK_CHANNELS} AS source",
        f"column * {BLOCK_CHANNELS} + at % {BLOCK_CHANNELS} AS number",
        "value",
    )
    is_diagonal = F.col("source") == F.col("number")
    journeys_reaching = F.max(F.when(is_diagonal, F.col("visits") / F.col("value")))
    conversion_prob = F.sum(F.col("value") * F.col("wins") / F.col("visits"))
    solved = entries.join(channels, "number").groupBy("source")
    solved = solved.agg(
        F.max(F.when(is_diagonal, F.col("channel_used"))),
        journeys_reaching * conversion_prob,
    )
    return solved.drop("source").toDF("channel_used", "wins_through")


def _to_block_matrix(entries: DataFrame) -> DataFrame:
    """Convert ``source, target, value`` entries to non-empty square blocks with ``values`` in row-major order."""
    size = BLOCK_CHANNELS

    def to_dense(block: pa.Table) -> np.ndarray:
        flat_indices = (
            block["source"].to_numpy() % size * size + block["target"].to_numpy() % size
        )
        return np.bincount(flat_indices, block["value"].to_numpy(), size * size)

    return _aggregate_blocks(
        entries.selectExpr(
            "*", f"source div {size} AS row", f"target div {size} AS column"
        ),
        to_dense,
    )


def _multiply_block_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    size = BLOCK_CHANNELS

    def multiply(pairs: pa.Table) -> np.ndarray:
        a, b = (
            pairs[name].combine_chunks().flatten().to_numpy().reshape(-1, size, size)
            for name in "ab"
        )
        return (a @ b).sum(axis=0)

    return _aggregate_blocks(
        left.toDF("row", "via", "a").join(right.toDF("via", "column", "b"), "via"),
        multiply,
    )


def _aggregate_blocks(
    df: DataFrame, compute_values: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    def reduce_block(block: pa.Table) -> pa.Table:
        return block.select(["row", "column"])[:1].append_column(
            "values", pa.array([compute_values(block).ravel()])
        )

    blocks = df.groupBy("row", "column").applyInArrow(
        reduce_block, "row long, column long, values array<double>"
    )
    return checkpoint_rows(blocks)
