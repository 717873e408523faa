"""Sieve key filtering may produce false positives, but never false negatives."""

import pytest

from adtally.scaling.sieve import Sieve
from tests.support import assert_same_rows, tuples


@pytest.mark.parametrize("n_keys, blocks", [(0, 1), (500, 1), (500, 20)])
def test_split_preserves_rows_without_false_negatives(spark, n_keys, blocks):
    df = spark.range(3000).selectExpr(
        "nullif(id DIV 2 - 9, 0) AS a", "nullif(string(id % 3), '0') AS b", "id"
    )
    matching_df = df.filter(f"id < {n_keys}")
    candidates, unmatched = map(tuples, Sieve(matching_df.drop("id"), blocks).split(df))
    assert set(tuples(matching_df)) <= set(candidates)
    assert_same_rows(candidates + unmatched, df)


@pytest.mark.parametrize(
    "key, equal", [("7", "7L"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")]
)
def test_equal_keys_with_different_hashes_pass_filter(spark, key, equal):
    candidates, unmatched = Sieve.of_stored(spark.sql(f"SELECT {key} AS key")).split(
        spark.sql(f"SELECT {equal} AS key")
    )
    assert (candidates.count(), unmatched.count()) == (1, 0)
