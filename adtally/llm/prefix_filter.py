"""Candidate generation for a Jaccard similarity join across connected components, avoiding all-pairs comparison.

Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the number of shingles each has
remaining from their first common shingle onwards (the prefix and positional filters of Xiao et al., 2008). A set is
therefore joined only on its rarest shingles, and on each of them only with sets up to a maximum size, ``reach``.
Shingles from a passage shared by many documents are frequent, so they sort last and generate no candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import explode_buckets, hash_bucket, join_salted, materialize
from adtally.scaling.windows import SlicedWindow, over_group

SETS_PER_SLICE = 1024


def find_candidate_pairs(
    shingle_sets: DataFrame, threshold_pct: int, slice_sets: int = SETS_PER_SLICE
) -> DataFrame:
    """Return candidate id pairs ``a`` < ``b``, covering all cross-component pairs at least ``threshold_pct`` percent similar.

    ``shingle_sets`` has ``doc_id``, ``component`` and an array of distinct ``shingles``, and should be cheap to re-read.
    """
    entries = materialize(
        _prune_prefixes(
            materialize(_extract_prefixes(shingle_sets, threshold_pct), "prefixes")
        ),
        "contenders",
    )

    # In a matching pair, the smaller set is an anchor and at least one set is outside the shingle's main component. So
    # join non-main anchors with all of the shingle's sets, and other non-main sets with only the main component's anchors.
    n_slices = F.ceil(
        F.when(F.col("meets_all"), F.col("n_sets")).otherwise(F.col("n_main_anchors"))
        / slice_sets
    )
    non_main_entries = entries.filter("component != main").withColumn(
        "meets_all", F.col("anchor")
    )
    join_flags = F.expr(
        "explode(if(anchor AND component = main, array(true, false), array(true)))"
    )
    replicated_entries = entries.withColumn("meets_all", join_flags)

    entry = F.struct("doc_id", "component", "size", "reach")
    left = non_main_entries.select(
        "shingle",
        "meets_all",
        explode_buckets(n_slices).alias("slice"),
        entry.alias("x"),
    )
    right = replicated_entries.select(
        "shingle",
        "meets_all",
        hash_bucket(n_slices, "doc_id").alias("slice"),
        entry.alias("y"),
    )
    joined = left.join(right, ["shingle", "meets_all", "slice"])
    candidates = joined.filter(
        "x.component != y.component AND x.size <= y.reach AND y.size <= x.reach"
    )
    return candidates.selectExpr(
        "least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b"
    ).distinct()


def _extract_prefixes(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a matching set.

    An entry is an ``anchor`` if its ``reach`` is at least the size of its own set.
    """
    entries = shingle_sets.selectExpr(
        "doc_id", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    with_frequency = SlicedWindow.by_sample(["shingle"], ["doc_id"], entries).annotate(
        entries,
        frequency=over_group(F.sum, F.lit(1)),
        low=over_group(F.min, "component"),
        high=over_group(F.max, "component"),
    )
    # A shingle that occurs in only one component cannot contribute to an overlap between components.
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("shingle")
    )
    ranked = with_frequency.filter("low != high").select(
        *entries.columns,
        F.row_number().over(frequency_desc_window).cast("long").alias("left"),
    )
    max_match_size = F.expr(f"left * {100 + threshold_pct} div {threshold_pct} - size")
    prefixes = ranked.filter(
        F.col("left") * 100 >= F.col("size").cast("long") * threshold_pct
    )
    return prefixes.select(
        *entries.columns,
        max_match_size.alias("reach"),
        (max_match_size >= F.col("size")).alias("anchor"),
    )


def _prune_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep entries that could match an anchor of the same shingle, and add the shingle's largest component as ``main``."""
    is_anchor = F.col("anchor")
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("n_sets"),
        F.count_if(is_anchor).alias("n_anchors"),
        F.min(F.when(is_anchor, F.col("size"))).alias("least_size"),
        F.max(F.when(is_anchor, F.col("reach"))).alias("most_reach"),
    )
    largest_component = F.max(F.struct("n_sets", "component", "n_anchors"))
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("n_components"),
        F.sum("n_sets").alias("n_sets"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        largest_component["component"].alias("main"),
        largest_component["n_anchors"].alias("n_main_anchors"),
    )
    cross_component_shingles = shingle_stats.filter(
        "n_components > 1 AND least_size IS NOT NULL"
    )
    entries = join_salted(prefixes, cross_component_shingles, ["shingle"], ["doc_id"])
    return entries.filter("reach >= least_size AND size <= most_reach").drop(
        "n_components", "least_size", "most_reach"
    )
