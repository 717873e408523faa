"""Frequent pattern mining for trait combinations with an unusually large share of high-ROI campaigns."""

from decimal import Decimal
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.features import cost_bucket
from adtally.scaling.joins import Lookup, join_lookup
from adtally.schemas import LABEL_WIDTHS
from adtally.sources.scratch import checkpoint_rows

TRAITS = (*LABEL_WIDTHS, "cost_bucket")

# High-cardinality traits are processed first, while there are few patterns to combine their values with.
_HIGH_CARDINALITY_TRAITS = ("company", "location")
_COUNT_COLUMNS = ("num_campaigns", "high_roi_campaigns")

# The dictionary code shared by null and infrequent values, and the id of the pattern that constrains no traits.
_NO_VALUE_CODE = 0
_EMPTY_PATTERN_ID = 0


def high_roi_patterns(
    campaigns: DataFrame,
    roi_threshold: Decimal = Decimal(5),
    min_campaigns: int = 10,
    min_share: Decimal = Decimal("0.001"),
    min_lift: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Return the frequent patterns whose share of high-ROI campaigns is at least ``min_lift`` times the overall share.

    A pattern specifies values for some traits and leaves the rest null. A cube over nine traits would produce 512 rows
    per campaign. Instead, campaigns are dictionary-encoded and aggregated into cell counts in a single shuffle.
    Patterns are then extended one trait at a time, shuffling only their counts. Infrequent patterns are pruned.

    Each set of traits has at most ``1 / min_share`` frequent patterns, so broadcast sizes do not grow with the input.
    """
    traits_df = campaigns.withColumn("cost_bucket", cost_bucket()).select(
        *TRAITS, (F.col("roi") >= roi_threshold).alias("high")
    )
    count_exprs = [
        F.count("*").alias("num_campaigns"),
        F.count_if("high").alias("high_roi_campaigns"),
    ]
    trait_values = traits_df.select(
        F.posexplode(F.array(*TRAITS)).alias("trait", "value"), "high"
    )
    trait_values = checkpoint_rows(
        trait_values.groupBy("trait", "value").agg(*count_exprs)
    )
    n_total, n_high = (
        total or 0
        for total in trait_values.filter(F.col("trait") == 0)
        .agg(*_sum_counts())
        .first()
    )

    # Extending a pattern never increases either count, so also prune those with too few high-ROI campaigns for the lift.
    min_support = max(min_campaigns, ceil(min_share * n_total))
    min_high_roi_support = Fraction(min_lift) * min_support * n_high // max(n_total, 1)
    is_frequent = (F.col("num_campaigns") >= min_support) & (
        F.col("high_roi_campaigns") >= min_high_roi_support
    )

    dictionaries = _build_value_dictionaries(
        trait_values.filter(is_frequent & F.col("value").isNotNull())
    )
    codes = {
        name: F.coalesce(
            F.array_position(dictionaries[name], F.col(name)), F.lit(_NO_VALUE_CODE)
        )
        for name in TRAITS
    }
    cell_counts = checkpoint_rows(
        traits_df.groupBy(
            *[codes[name].cast("int").alias(name) for name in TRAITS]
        ).agg(*count_exprs)
    )
    patterns = _mine_frequent_patterns(cell_counts, is_frequent)

    # Cross-multiply the two shares so that the lift comparison is exact.
    numerator = F.col("high_roi_campaigns").cast("decimal(15,0)") * F.lit(
        Decimal(n_total)
    )
    denominator = F.col("num_campaigns").cast("decimal(15,0)") * F.lit(Decimal(n_high))
    n_traits = sum(F.col(name).isNotNull().cast("int") for name in TRAITS)
    lift = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    patterns = patterns.filter(
        (n_traits > 0)
        & (denominator > 0)
        & (numerator >= denominator * F.lit(min_lift))
    )
    patterns = patterns.withColumns(
        {name: F.element_at(dictionaries[name], F.col(name)) for name in TRAITS}
    )
    return patterns.select(
        *TRAITS, n_traits.alias("n_traits"), *_COUNT_COLUMNS, lift.alias("lift")
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _build_value_dictionaries(value_counts: DataFrame) -> dict[str, Column]:
    """Build an array of values per trait, most frequent first to speed up lookups. A value's code is its position."""
    entry = F.struct("num_campaigns", "value")
    entries = {
        name: F.collect_list(F.when(F.col("trait") == index, entry))
        for index, name in enumerate(TRAITS)
    }
    dictionaries = checkpoint_rows(
        value_counts.agg(
            *[
                F.sort_array(entries[name], asc=False)["value"].alias(name)
                for name in TRAITS
            ]
        )
    )
    return {name: dictionaries.select(name).scalar() for name in TRAITS}


def _mine_frequent_patterns(cell_counts: DataFrame, is_frequent: Column) -> DataFrame:
    """Return each frequent pattern with its ``id``, its counts and the codes of the traits it specifies."""
    patterns = cell_counts.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(_EMPTY_PATTERN_ID).alias("id")
    )
    # One row per cell and matching pattern found so far. These rows are only aggregated, never materialized.
    matches = cell_counts.withColumn("id", F.lit(_EMPTY_PATTERN_ID))
    for step, trait in enumerate(
        sorted(TRAITS, key=lambda name: name not in _HIGH_CARDINALITY_TRAITS)
    ):
        keys = ["id", trait]
        extended = (
            matches.filter(F.col(trait) != _NO_VALUE_CODE)
            .groupBy(*keys)
            .agg(*_sum_counts())
            .filter(is_frequent)
        )
        extended = extended.withColumn(
            "longer_id", F.row_number().over(Window.orderBy(*keys)) * len(TRAITS) + step
        )
        parent_patterns = Lookup.of_stored(patterns.drop(*_COUNT_COLUMNS))
        extended = Lookup.of_query(join_lookup(extended, parent_patterns, ["id"]))
        new_patterns = extended.table.drop("id").withColumnRenamed("longer_id", "id")
        patterns = patterns.unionByName(new_patterns, allowMissingColumns=True)

        # A cell that matches an extended pattern is kept under both ids: the extended pattern's and its parent's.
        id_mapping = extended.table.select(
            *keys, F.explode(F.array("longer_id", "id")).alias("next_id")
        )
        # Join keys are never null here, and a null-safe join would need a much larger, slower hash table per trait.
        matches = matches.join(
            F.broadcast(id_mapping) if extended.fits_broadcast else id_mapping,
            keys,
            "left",
        )
        matches = matches.withColumn("id", F.coalesce("next_id", "id")).drop("next_id")
    return patterns
