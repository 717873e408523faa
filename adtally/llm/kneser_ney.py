"""Interpolated modified Kneser-Ney estimates (Chen and Goodman, 1998) from a table of n-gram counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import materialize
from adtally.llm.ngrams import NGramCodec, compute_backoff_weights
from adtally.scaling.joins import Lookup, join_lookup


def compute_kneser_ney_weights(codec: NGramCodec, ngram_counts: DataFrame) -> DataFrame:
    """Compute the backoff table from the counts ``n`` of the highest-order n-grams.

    Lower orders use continuation counts: the number of distinct symbols that precede the n-gram. Each model and order
    has three discounts, for counts of 1, 2 and 3 or more. The number of symbols bounds both the rows per context and
    the extensions per suffix.
    """
    key = F.col("key")
    counts_by_order = [
        ngram_counts.filter(codec.is_prediction(key)).withColumn(
            "length", F.lit(codec.length)
        )
    ]
    for order in reversed(range(1, codec.length)):
        continuation_counts = (
            counts_by_order[-1]
            .groupBy(codec.suffix(key, order).alias("key"))
            .agg(F.count("*").alias("n"))
        )
        counts_by_order.append(continuation_counts.withColumn("length", F.lit(order)))
    counts = materialize(
        reduce(DataFrame.unionByName, counts_by_order).withColumn(
            "model", codec.suffix(key, 0)
        ),
        "gram-counts",
    )

    discounts = counts.groupBy("model", "length").agg(
        F.array(*map(_discount, (1, 2, 3))).alias("discounts")
    )
    counts = join_lookup(
        counts, Lookup.of_query(discounts), ["model", "length"], spread_by=["key"]
    )
    discount = F.element_at("discounts", F.least("n", F.lit(3)).cast("int"))
    context_window = Window.partitionBy(codec.context(key))
    total = F.sum("n").over(context_window)
    discounted_prob = (F.col("n") - discount) / total
    backoff = F.sum(discount).over(context_window) / total
    discounted = materialize(
        counts.select(
            "key", "length", discounted_prob.alias("own"), backoff.alias("backoff")
        ),
        "discounted",
    )

    estimates = []
    for order in range(1, codec.length + 1):
        ngrams = discounted.filter(F.col("length") == order).withColumn(
            "suffix", codec.suffix(key, order - 1)
        )
        if estimates:
            ngrams = ngrams.join(
                estimates[-1].selectExpr("key AS suffix", "probability AS shorter"),
                "suffix",
            )
        else:
            ngrams = ngrams.withColumn("shorter", F.lit(1 / (codec.alphabet + 1)))
        estimates.append(
            ngrams.selectExpr(
                "key", "own + backoff * shorter AS probability", "backoff", "shorter"
            )
        )
    return compute_backoff_weights(codec, reduce(DataFrame.unionByName, estimates))


def _discount(count: int) -> Column:
    """Estimate the discount for ``count`` from counts of counts, falling back to ``count / 2`` if they are too sparse."""
    n1, n2, n_current, n_next = (
        F.count_if(F.col("n") == n) for n in (1, 2, count, count + 1)
    )
    estimate = count - (count + 1) * F.try_divide(n1, n1 + 2 * n2) * F.try_divide(
        n_next, n_current
    )
    return F.when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)
