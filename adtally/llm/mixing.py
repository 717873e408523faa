"""Mix sources according to target weights, using only DataFrame functions.

Each source's target is filled with as many complete epochs as fit. The remainder is sampled without replacement using
the Efraimidis-Spirakis algorithm: every document gets an exponential key divided by its quality weight, and documents
are selected in key order while their cumulative size stays within the remainder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import explode_buckets, join_salted, materialize, wrap_for_join
from adtally.llm.words import WORD_PATTERN
from adtally.scaling.joins import Lookup, join_lookup
from adtally.scaling.windows import (
    SlicedWindow,
    over_following,
    over_preceding,
    over_group,
)

# Weights by source name, or a sequence of weights assigned round-robin to the sources in code point order, nulls last.
SourceWeights = Mapping[str | None, float] | Sequence[float]

# Runs of ASCII symbols that are rare in prose, and the penalty per run in bytes of prose.
_SYMBOL_RUN_PATTERN = r"[#$%&*<=>@\\^_{|}~]+"
_BYTES_PER_SYMBOL_RUN = 50


def prose_weight(text: Column | str) -> Column:
    """Compute a cheap quality weight that is 1 for plain prose and falls towards 0 as symbol density increases."""
    length = F.octet_length(text) + 1.0
    return length / (
        length
        + F.regexp_count(text, F.lit(_SYMBOL_RUN_PATTERN))
        * float(_BYTES_PER_SYMBOL_RUN)
    )


def plan_mix(
    documents: DataFrame,
    weights: SourceWeights,
    budget: float,
    max_epochs: int,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``budget`` times the corpus word count.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight. Documents are never split, so a source misses its target by at most half a
    document.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` words, ``source`` and ``copies``.
    Null or empty text has size 0. Null is treated as a regular source or id. Sources missing from a weight mapping have
    weight 0 and are excluded. Rows with the same id within a source are sized and sampled as a single document.
    Documents with null or non-positive ``quality`` are sampled last, with ties broken by ascending id. Other columns
    are ignored, and empty input produces an empty plan.
    """
    doc_stats = documents.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).alias("size"),
        F.nanvl(
            (F.lit(1) if quality is None else quality).cast("double"), F.lit(0.0)
        ).alias("quality"),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    sampling_key = F.when(
        F.max("quality") > 0, -F.log(uniform) / F.max("quality")
    ).otherwise(float("inf"))
    keyed_docs = materialize(
        doc_stats.groupBy("doc_id", "source").agg(
            F.sum("size").alias("size"), sampling_key.alias("key")
        ),
        "mix-keys",
    )

    sources = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = Lookup.of_stored(
        compute_source_targets(sources, weights, budget, max_epochs)
    )
    plan = SlicedWindow.by_sample(["source"], ["key", "doc_id"], keyed_docs).annotate(
        keyed_docs, earlier=over_preceding(F.sum, "size")
    )
    plan = join_lookup(
        plan, targets, ["source"], spread_by=["doc_id"], population=keyed_docs
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    copies = (
        epochs + (F.col("earlier") + F.col("size") / 2 < remainder).cast("int")
    ).cast("int")
    sampled_words = (copies * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def compute_source_targets(
    sources: DataFrame, weights: SourceWeights, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Redistribution (water-filling) converges to a single rate of words per unit of weight. Sources reach their caps in
    order of cap-to-weight ratio, so the rate is the maximum obtained by capping any prefix of that order.
    """
    sources = _with_source_weights(
        materialize(sources.withColumn("corpus", F.lit(0)), "mix-sources"), weights
    )
    sources = sources.withColumn("cap", F.col("source_size") * float(max_epochs))
    allocation = sources.withColumn(
        "capped_at", F.coalesce(F.try_divide("cap", "weight"), F.lit(float("inf")))
    )
    allocation = SlicedWindow.by_sample(
        ["corpus"], ["capped_at", "source"], allocation
    ).annotate(
        allocation,
        total=over_group(F.sum, "source_size"),
        capped=over_preceding(F.sum, "cap"),
        later=over_following(F.sum, "weight"),
    )
    words_per_weight = F.try_divide(
        budget * F.col("total") - F.col("capped"), F.col("weight") + F.col("later")
    )
    words_per_weight = allocation.agg(F.max(words_per_weight)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        F.least("cap", words_per_weight * F.col("weight")).alias("target"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` as many times as the plan specifies, preserving all columns."""
    join_keys = ["doc_id", "source"]
    joined = join_salted(
        wrap_for_join(documents, join_keys),
        plan.select(*join_keys, "copies"),
        join_keys,
        ["digest"],
    )
    return joined.select("row", explode_buckets(F.col("copies"))).select("row.*")


def _with_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("source weights must be given and must not be negative")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))

    with_null_flag = sources.withColumn("unnamed", F.isnull("source"))
    window = SlicedWindow.by_sample(["corpus"], ["unnamed", "source"], with_null_flag)
    ranked = window.annotate(with_null_flag, rank=over_preceding(F.sum, F.lit(1)))
    weight = F.get(
        F.lit([float(value) for value in values]),
        (F.col("rank") % len(values)).cast("int"),
    )
    return materialize(
        ranked.select(*sources.columns, weight.alias("weight")), "mix-weights"
    )
