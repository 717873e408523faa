"""Tests that high-ROI pattern mining matches the full cube and shuffles the campaigns only once."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtally.operators.patterns import high_roi_patterns
from adtally.queries import statistics as queries
from adtally.schemas import LABEL_WIDTHS
from tests.support import (
    assert_same_rows,
    campaign,
    make_dataframe,
    run_sql,
    tuples,
    write_data_folder,
)
from tests.test_shuffle_volume import shuffling_at_most

NULL_ATTRIBUTES = dict.fromkeys([*LABEL_WIDTHS, "acquisition_cost"])


def make_company_campaigns(company, num_high_roi, num_low_roi):
    return [
        campaign(
            1,
            **NULL_ATTRIBUTES
            | {"company": company, "roi": 5 if n < num_high_roi else 1},
        )
        for n in range(num_high_roi + num_low_roi)
    ]


def test_campaigns_are_shuffled_once_for_all_attributes(spark):
    label_exprs = [
        f"string(pmod(xxhash64(id, '{name}'), 6)) AS {name}" for name in LABEL_WIDTHS
    ]
    campaigns_df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        *label_exprs, "id % 20000 AS acquisition_cost"
    )
    campaigns_df = campaigns_df.selectExpr("*", "if(language = '0', 9, 1) AS roi")
    with shuffling_at_most(spark, 50_000):
        patterns = high_roi_patterns(campaigns_df, min_share=Decimal("0.02")).collect()
    assert {row.language for row in patterns} == {"0"} and len(
        patterns
    ) == 1 + 7 * 6 + 4


def test_patterns_match_cube_with_duplicates_and_null_empty_or_rare_labels(
    spark, tmp_path, either_join
):
    rare_rows = [
        campaign(n, company=f"Rare {n}", location="", language=None, roi=7)
        for n in range(12)
    ]
    null_roi_rows = [campaign(None, location="", roi=None)] * 3
    null_label_rows = [campaign(1, **dict.fromkeys(LABEL_WIDTHS))] * 30
    name_variant_rows = [
        campaign(n, company=name, roi=roi)
        for name, roi in (("acme", 6), ("Acme ", 1))
        for n in range(5)
    ] * 2
    data_dir = write_data_folder(
        tmp_path,
        {"campaigns": rare_rows + null_roi_rows + name_variant_rows + null_label_rows},
    )
    expected = run_sql(queries.HIGH_ROI_PATTERNS_SQL, data_dir)
    assert (
        set(expected["company"].to_pylist()) == {None, "acme"}
        and "" in expected["location"].to_pylist()
    )
    assert_same_rows(queries.high_roi_patterns(spark, data_dir), expected)


def test_pattern_exactly_at_both_thresholds_is_returned_with_label_bytes_intact(spark):
    campaigns_df = make_dataframe(
        spark,
        "campaigns",
        make_company_campaigns("Caf", 3, 7)
        + make_company_campaigns("Few", 3, 6)
        + make_company_campaigns(None, 0, 11),
    )
    # Synthetic edge case: append an invalid UTF-8 byte to the company names.
    campaigns_df = campaigns_df.withColumn(
        "company", F.expr("concat(company, string(X'E9'))")
    )
    patterns_df = high_roi_patterns(campaigns_df).select(
        F.hex("company"), "n_traits", "num_campaigns", "lift"
    )
    assert tuples(patterns_df) == [("436166E9", 1, 10, 1.5)]


@pytest.mark.parametrize(
    "rows", [[], make_company_campaigns("Acme", 0, 20)], ids=["empty", "all low"]
)
def test_returns_no_patterns_without_high_roi_campaigns(spark, rows):
    assert high_roi_patterns(make_dataframe(spark, "campaigns", rows)).collect() == []
