"""Skew-aware many-to-one joins against lookup tables of any size."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.scaling.sampling import find_split_points
from adtally.sources.scratch import checkpoint_rows

BROADCAST_SETTING = "spark.adtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()],
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A table with one row per key and its estimated size in bytes. Columns must be scalars or numeric arrays."""

    table: DataFrame
    size: int

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Create a lookup from a DataFrame that is cheap to re-read, scanning it to estimate its size."""
        string_sizes = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        array_sizes = [
            f"8L * coalesce(array_size(`{name}`), 0)"
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        ]
        row_bytes = " + ".join(
            [
                f"{_BYTES_PER_FIELD * (len(df.columns) + 1)}L",
                *string_sizes,
                *array_sizes,
            ]
        )
        return cls(df, df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0])

    @classmethod
    def of_query(cls, df: DataFrame) -> "Lookup":
        """Checkpoint a DataFrame and estimate its size. Spark cannot know an aggregate's size until it has run."""
        return cls.of_stored(checkpoint_rows(df))

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= int(
            self.table.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )


def join_lookup(
    df: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    population: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table using null-safe equality. ``how`` is inner, left, left_semi or left_anti.

    A lookup within the broadcast threshold is broadcast to avoid shuffling ``df``. Otherwise a sort-merge join is
    used, and each hot key is salted in proportion to its share of the rows. The salt is a hash of the ``spread_by``
    columns, which should distinguish rows with the same key, so partitioning is deterministic across task retries.
    Omit ``spread_by`` only if ``df`` cannot have hot keys. If ``df`` is expensive to compute, pass a cheaper
    ``population`` with the same keys for hot key detection.
    """
    if lookup.fits_broadcast:
        return join_null_safe(df, F.broadcast(lookup.table), keys, how)
    splits = (
        find_split_points(df if population is None else population, keys, spread_by)
        if spread_by
        else None
    )
    if splits is None:
        return join_null_safe(df, lookup.table.hint("merge"), keys, how)

    hot_keys_df = F.broadcast(
        splits.points.select(*keys, (F.size("_cuts") + 1).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = join_null_safe(df, hot_keys_df, keys, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*spread_by), num_salts).cast("int").alias("_salt"),
    )
    replicated_df = join_null_safe(lookup.table, hot_keys_df, keys, "left").select(
        *lookup.table.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
