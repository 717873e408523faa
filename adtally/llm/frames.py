"""DataFrame helpers shared by the corpus operators."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.scaling.joins import Lookup, join_lookup
from adtally.sources.scratch import new_scratch_path

# Number of 64-bit words in the prefilter bitmap. The filter stays selective up to a few tens of millions of ids.
BITMAP_WORDS = 1 << 20


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage, where it survives executor loss, and read it back."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_salted(
    df: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    population: DataFrame | None = None,
) -> DataFrame:
    """Run ``join_lookup`` for a table that grows with the corpus, always shuffling it and salting the skewed keys."""
    return join_lookup(
        df,
        Lookup(lookup_table, size=sys.maxsize),
        join_keys,
        how,
        salt_columns,
        population,
    )


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, n_buckets)``. Deterministic, so retried tasks route rows identically."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate each row once per bucket in ``[0, n_buckets)``."""
    return F.explode(
        F.when(
            F.lit(n_buckets) > 0, F.sequence(F.lit(0), F.lit(n_buckets).cast("int") - 1)
        )
    )


def count_partitions(total_size: int, partition_size: int) -> int:
    return max(1, -(-total_size // partition_size))


def prefilter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Prefilter documents by ``doc_id`` ahead of an exact join, without shuffling them. False positives are possible.

    The ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. The false positive
    rate rises as the bitmap fills.
    """
    word_index = hash_bucket(BITMAP_WORDS, "doc_id")
    bit_mask = F.expr("shiftleft(1L, hash(doc_id) & 63)")
    bitmap = ids.groupBy(word_index.alias("_cell")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    join_condition = (word_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return documents.join(F.broadcast(bitmap), join_condition, "left_semi")


def wrap_for_join(documents: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Select the join keys, a ``digest`` of the text for salting, and a ``row`` struct of all original columns.

    Nesting the original columns prevents name collisions with columns added by the join.
    """
    return documents.select(
        *join_keys, F.xxhash64("text").alias("digest"), F.struct("*").alias("row")
    )


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_ids``, with all columns. The anti join is null-safe.

    The ids are materialized and sized first, so the texts are shuffled only if there are too many ids to broadcast.
    """
    id_lookup = Lookup.of_stored(
        materialize(excluded_ids.select("doc_id").distinct(), "unwanted-ids")
    )
    return join_lookup(
        wrap_for_join(documents, ["doc_id"]),
        id_lookup,
        ["doc_id"],
        "left_anti",
        ["digest"],
    ).select("row.*")
