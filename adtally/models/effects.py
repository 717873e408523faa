"""Estimate each channel's effect on ROI, controlling for the advertisers who use it.

The model is ``roi = mean + company effect + channel effect``, fitted by ridge regression. Given the channel effects,
each company's effect is a shrunken mean. Substituting that leaves one equation per channel,
``(diag(n + penalty) - C'WC) b = excess - C'W company_excess``, where ``C`` counts campaigns by company and channel
and ``W`` is ``1 / (company's campaigns + penalty)``. The number of companies grows with the data, so they are never
collected to the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from adtally.operators.cleaning import all_not_null
from adtally.operators.totals import totals_by
from adtally.scaling.joins import Lookup, join_lookup
from adtally.sources.scratch import checkpoint_rows

RIDGE_PENALTY = 10.0

# Up to this many channels, the system is built in one pass and solved directly. Above it, Spark solves it iteratively.
MAX_DIRECT_CHANNELS = 500
TOLERANCE = 1e-11
MAX_ITERATIONS = 1000


def adjusted_roi_effects(
    campaigns: DataFrame,
    penalty: float = RIDGE_PENALTY,
    max_direct_channels: int = MAX_DIRECT_CHANNELS,
) -> DataFrame:
    """Return the campaign count and adjusted ROI (overall mean plus fitted effect) per company and per channel."""
    valid_campaigns = campaigns.filter(all_not_null(["company", "channel_used", "roi"]))
    cells = totals_by(valid_campaigns, "company", "channel_used")
    cells = checkpoint_rows(
        cells.select("company", "channel_used", F.col("n_roi").alias("n"), "total_roi")
    )
    mean = cells.agg(F.sum("total_roi").cast("double") / F.sum("n")).first()[0] or 0.0
    cells = cells.withColumn("excess", F.col("total_roi") - F.col("n") * mean).drop(
        "total_roi"
    )
    channels = cells.groupBy("channel_used").agg(
        F.sum("n").alias("n"), F.sum("excess").alias("excess")
    )

    channel_rows = channels.orderBy("channel_used").take(max_direct_channels + 1)
    if len(channel_rows) <= max_direct_channels:
        channel_effects = _solve_directly(cells, channel_rows, penalty)
    else:
        channel_effects = _solve_iteratively(cells, channels, penalty)
    company_effects = _solve_company_effects(
        cells, channel_effects, F.col("excess"), penalty
    )

    def format_effects(effects: DataFrame, factor: str) -> DataFrame:
        return effects.select(
            F.lit(factor).alias("factor"),
            F.col(factor).alias("label"),
            F.col("n").alias("num_campaigns"),
            (F.col("effect") + mean).alias("adjusted_roi"),
        )

    return format_effects(company_effects, "company").union(
        format_effects(channel_effects, "channel_used")
    )


def _solve_company_effects(
    cells: DataFrame, channel_effects: DataFrame, excess: Column, penalty: float
) -> DataFrame:
    """Solve for the optimal company effects with the channel effects held fixed."""
    effects_lookup = Lookup.of_stored(channel_effects.select("channel_used", "effect"))
    joined = join_lookup(cells, effects_lookup, ["channel_used"], spread_by=["company"])
    effect = F.sum(excess - F.col("n") * F.col("effect")) / (F.sum("n") + penalty)
    return joined.groupBy("company").agg(effect.alias("effect"), F.sum("n").alias("n"))


def _solve_directly(
    cells: DataFrame, channels: Sequence[Row], penalty: float
) -> DataFrame:
    names = [channel.channel_used for channel in channels]
    n_channels = len(channels)

    def sum_company_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's partial sum of ``C'W [C, company_excess]``, flattened."""
        terms = np.zeros((n_channels, n_channels + 1))
        for batch in batches:
            entries = batch["used"].flatten()
            counts = np.zeros((batch.num_rows, n_channels))
            counts[batch["used"].value_parent_indices(), entries.field("place")] = (
                entries.field("n")
            )
            weighted = counts / (counts.sum(axis=1, keepdims=True) + penalty)
            terms += weighted.T @ np.column_stack([counts, batch["excess"]])
        yield pa.record_batch({"entry": np.arange(terms.size), "term": terms.ravel()})

    channel_index = (
        F.array_position(F.lit(names).cast("array<string>"), F.col("channel_used")) - 1
    )
    companies = cells.groupBy("company").agg(
        F.collect_list(F.struct(channel_index.alias("place"), "n")).alias("used"),
        F.sum("excess").alias("excess"),
    )
    partial_sums = companies.drop("company").mapInArrow(
        sum_company_terms, "entry bigint, term double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("term").alias("term")).toArrow()
    terms = np.zeros((n_channels, n_channels + 1))
    terms.flat[totals["entry"].to_numpy()] = totals["term"].to_numpy()

    counts = np.array([channel.n for channel in channels], dtype=np.int64)
    excess = np.array([channel.excess for channel in channels])
    effects = np.linalg.solve(
        np.diag(counts + penalty) - terms[:, :-1], excess - terms[:, -1]
    )
    solution = pa.table(
        {"channel_used": pa.array(names, pa.string()), "n": counts, "effect": effects}
    )
    return cells.sparkSession.createDataFrame(solution)


def _solve_iteratively(
    cells: DataFrame, channels: DataFrame, penalty: float
) -> DataFrame:
    """Solve by conjugate gradients with a diagonal preconditioner, storing vectors as columns of a channel table."""

    def with_absorbed(state: DataFrame, effect: Column, excess: Column) -> DataFrame:
        """Add ``absorbed``: the company effects fitted given ``effect``, summed over the channel's campaigns."""
        company_effects = _solve_company_effects(
            cells, state.withColumn("effect", effect), excess, penalty
        ).drop("n")
        joined = join_lookup(
            cells,
            Lookup.of_query(company_effects),
            ["company"],
            spread_by=["channel_used"],
        )
        absorbed = joined.groupBy("channel_used").agg(
            F.sum(F.col("n") * F.col("effect")).alias("absorbed")
        )
        return checkpoint_rows(state.drop("absorbed").join(absorbed, "channel_used"))

    diagonal = F.col("n") + penalty
    residual = F.col("residual")
    direction = F.col("direction")
    state = with_absorbed(checkpoint_rows(channels), F.lit(0.0), F.col("excess"))
    state = state.selectExpr(
        "channel_used",
        "n",
        "0D AS effect",
        "0D AS direction",
        "excess - absorbed AS residual",
    )
    prev_norm_sq = float("inf")
    for _ in range(MAX_ITERATIONS):
        norm_sq, max_residual = state.agg(
            F.sum(residual**2 / diagonal), F.max(F.abs(residual) / diagonal)
        ).first()
        if max_residual < TOLERANCE:
            return state.select("channel_used", "n", "effect")
        state = state.withColumn(
            "direction", residual / diagonal + norm_sq / prev_norm_sq * direction
        )
        state = with_absorbed(state, direction, F.lit(0.0))
        matvec = diagonal * direction + F.col("absorbed")
        step_size = norm_sq / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": F.col("effect") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates)
        prev_norm_sq = norm_sq
    raise ArithmeticError(
        f"the effects did not converge in {MAX_ITERATIONS} iterations"
    )
