"""Bloom filter pre-filtering for shuffle joins whose key set is too large to broadcast.

A size-bounded Bloom filter is built from the keys and broadcast instead. A row with any of its bits unset has no match.
Only the remaining rows need the exact join, so a saturated filter can slow a job down but cannot change its result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The false positive rate is about 1% for up to 25 million keys (a 32 MB filter).
KEYS_PER_BLOCK = 48
MAX_BLOCKS = 1 << 19

# A key sets one bit in each 64-bit word of its block.
_WORD_COLUMNS = tuple(f"_word_{index}" for index in range(8))


def _bit_masks(hash_expr: str) -> dict[str, str]:
    return {
        word: f"shiftleft(1L, int(shiftright({hash_expr}, {6 * index}) & 63))"
        for index, word in enumerate(_WORD_COLUMNS)
    }


# All filter columns are non-nullable, so Spark generates the same plan for both joins and builds the filter once.
_BIT_OR_AGGREGATES = tuple(
    f"coalesce(bit_or({mask}), 0) AS {word}"
    for word, mask in _bit_masks("_hash").items()
)


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter over ``keys``, whose columns together form the join key. Matching is null-safe."""

    keys: DataFrame
    blocks: int

    @classmethod
    def of_stored(cls, keys: DataFrame) -> "Sieve":
        """Create a filter sized for ``keys``, which must be deterministic and cheap to re-read."""
        return cls(keys, min(keys.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each result scans ``df`` separately."""
        key_types = df.select(*self.keys.columns).dtypes
        # Equal values hash differently if their types differ, or under a collation.
        if key_types != self.keys.dtypes or any(
            "collate" in dtype for _, dtype in key_types
        ):
            return df, df.filter(F.lit(False))
        hashes_df = self.keys.selectExpr(
            f"{self._block} AS _block", f"{self._hash} AS _hash"
        )
        # Repartition first: partial aggregation would make every task shuffle most of the filter.
        bloom_df = F.broadcast(
            hashes_df.repartition("_block")
            .groupBy("_block")
            .agg(*map(F.expr, _BIT_OR_AGGREGATES))
        )
        return df.join(bloom_df, F.expr(self._passes), "left_semi"), df.join(
            bloom_df, F.expr(self._passes), "left_anti"
        )

    def split_sql(self, relation: str, keys_relation: str) -> tuple[str, str]:
        """Return the SQL equivalent of ``split`` for two relations whose key columns have the same types."""
        if any("collate" in dtype for _, dtype in self.keys.dtypes):
            return relation, f"(SELECT * FROM {relation} WHERE false)"
        hashes_sql = f"SELECT /*+ REPARTITION(_block) */ {self._block} AS _block, {self._hash} AS _hash FROM {keys_relation}"
        bloom_sql = f"(SELECT _block, {', '.join(_BIT_OR_AGGREGATES)} FROM ({hashes_sql}) GROUP BY _block) AS bits"
        select_sql = f"SELECT /*+ BROADCAST(bits) */ * FROM {relation}"
        join_sql = f"JOIN {bloom_sql} ON {self._passes}"
        return (
            f"({select_sql} LEFT SEMI {join_sql})",
            f"({select_sql} LEFT ANTI {join_sql})",
        )

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(f'`{name}`' for name in self.keys.columns)})"

    @property
    def _block(self) -> str:
        return f"coalesce(pmod(xxhash64({self._hash}), {self.blocks}), 0)"

    @property
    def _passes(self) -> str:
        bit_checks = [
            f"({word} & {mask}) <> 0" for word, mask in _bit_masks(self._hash).items()
        ]
        return " AND ".join([f"_block = {self._block}", *bit_checks])
