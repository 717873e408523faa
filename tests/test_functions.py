"""Tests for column functions against hand-picked cases and Python's exact arithmetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adtally.functions import features, parsing
from adtally.functions.arithmetic import exact_mean_sort_key, rounded_ratio
from adtally.functions.csv_text import split_fields, unquote
from adtally.functions.names import fold_name
from tests.support import campaign, csv_line, make_dataframe

TEXT = "text"


def apply(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({TEXT: pa.array(texts, pa.string())}))
    return [row[0] for row in df.select(column_fn(F.col(TEXT))).collect()]


def assert_cases(spark, column_fn, cases, invalid_inputs):
    expected = {**cases, **dict.fromkeys([None, *invalid_inputs])}
    assert (
        dict(zip(expected, apply(spark, column_fn, list(expected)), strict=True))
        == expected
    )


def parse_roi(text):
    return parsing.parse_decimal(text, DecimalType(8, 4))


def field_values(line):
    return F.transform(split_fields(line), unquote)


def test_parse_integer(spark):
    cases = {" +007 ": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid_inputs = [
        "2147483648",
        "1.0",
        "1e2",
        "1,204",
        "\t1",
        "1\n",
        "\u0663",
        "",
        "-",
    ]
    assert_cases(spark, parsing.parse_integer, cases, invalid_inputs)


def test_parse_decimal(spark):
    cases = {
        ".04": Decimal("0.04"),
        "5.": 5,
        "3.00005": Decimal("3.0001"),
        "-3.00005": Decimal("-3.0001"),
        "2.5E-3": Decimal("0.0025"),
        "9999.99994": Decimal("9999.9999"),
        "0.00004" + "9" * 60: 0,
        "0e99": 0,
        "1e-999999999": 0,
    }
    invalid_inputs = [
        "9999.99995",
        "1e2147483647",
        "NaN",
        "Infinity",
        "1d",
        ".",
        "e1",
        "3,25",
        "1\n",
    ]
    assert_cases(spark, parse_roi, cases, invalid_inputs)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text("0159.+-e ", max_size=9), min_size=50, max_size=200))
def test_parse_decimal_matches_python_reference(spark, texts):
    def parse_with_python(text):
        if (
            not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
            or abs(float(text)) > 1e6
        ):
            return None
        rounded = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10_000 else None

    assert apply(spark, parse_roi, texts) == [parse_with_python(text) for text in texts]


def test_parse_currency(spark):
    cases = {
        "$16,174.00": 16174,
        "-$120": -120,
        "$ 1,000.005 ": Decimal("1000.01"),
        "12": 12,
    }
    assert_cases(
        spark,
        parsing.parse_currency,
        cases,
        ["-$ 120", "($5.00)", "$", "USD 5", "$10,000,000,000.00"],
    )


def test_parse_iso_dates(spark):
    cases = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert_cases(
        spark,
        parsing.parse_date,
        cases,
        ["2023-02-29", "2023-1-5", "2023", "2023-01-05 10:00", "0000-01-01"],
    )


def test_parse_mixed_date_formats(spark):
    cases = dict.fromkeys(
        ["2023-03-04", "03/04/2023", " 04.03.2023 ", "2023/03/04"], date(2023, 3, 4)
    )
    assert_cases(
        spark,
        parsing.parse_date_formats,
        cases,
        ["31/12/2023", "04x03x2023", "3/4/2023", "01.01.0000"],
    )


def test_incomplete_date_format_is_rejected(spark):
    with pytest.raises(ValueError, match="dd"):
        parsing.parse_date_formats(F.col(TEXT), ["yyyy-MM"])


def test_duration_days(spark):
    expected = {
        "30 days": 30,
        "4 weeks": 4,
        "45": 45,
        "30days": None,
        "-5 days": None,
        " 7 days": None,
        "+7 days": None,
    }
    df = make_dataframe(
        spark, "campaigns", [campaign(1, duration=text) for text in expected]
    )
    assert dict(df.select("duration", features.duration_days()).collect()) == expected


def test_cost_bucket_accepts_custom_edges_and_preserves_nulls(spark):
    df = make_dataframe(
        spark,
        "campaigns",
        [campaign(1, acquisition_cost=cost) for cost in ("9.99", "10", None)],
    )
    buckets_df = df.select(features.cost_bucket([10], ["cheap", "dear"]))
    assert [row[0] for row in buckets_df.collect()] == ["cheap", "dear", None]


def test_rounded_ratio_is_exact_near_rounding_midpoints(spark):
    rng = random.Random(1)
    pairs = [(23 * 100, 160), (-1, 200), (1, -200), (0, 5)]
    for _ in range(300):
        denominator = 200 * rng.randrange(1, 10**13)
        midpoint = denominator // 200 * rng.randrange(-999, 999, 2)
        pairs += [(midpoint + offset, denominator) for offset in (-1, 0, 1)]
    df = spark.createDataFrame([*pairs, (1, 0)], "n bigint, d bigint")
    *actual, zero_division_result = [
        row[0] for row in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()
    ]
    expected = [
        Decimal(int(abs(Fraction(n, d)) * 100 + Fraction(1, 2)))
        / (100 if n * d > 0 else -100)
        for n, d in pairs
    ]
    assert (actual, zero_division_result) == (expected, None)


def test_exact_mean_sort_key_distinguishes_nearly_equal_means(spark):
    n = 10**12
    sum_count_pairs = [
        (n + 1, n),
        (n + 2, n + 1),
        (-n - 1, n),
        (-n - 2, n + 1),
        (1, 3),
        (2, 6),
        (-1, 3),
        (0, 1),
        (5, 1),
    ]
    df = spark.createDataFrame(
        [(Decimal(total).scaleb(-4), count) for total, count in sum_count_pairs],
        "t decimal(18,4), n bigint",
    )
    keys = [
        tuple(row[0])
        for row in df.select(exact_mean_sort_key(F.col("t"), F.col("n"))).collect()
    ]
    means = [Fraction(*pair) for pair in sum_count_pairs]
    assert [sorted(set(keys)).index(key) for key in keys] == [
        sorted(set(means)).index(mean) for mean in means
    ]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a ",\\\té', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=100,
    )
)
def test_fields_round_trip_through_csv_quoting(spark, records):
    assert apply(spark, field_values, [csv_line(r) for r in records]) == records


def test_long_quoted_field_is_not_truncated(spark):
    value = 'say "a", ' * 50_000
    assert apply(spark, field_values, [csv_line([value, "x"])]) == [[value, "x"]]


def test_fold_name_trims_lowercases_and_strips_accents(spark):
    cases = {
        " CAFÉ ": "cafe",
        "Cafe\u0301": "cafe",
        "İpek": "ipek",
        "Søn": "søn",
        "Straße": "straße",
        "A  B": "a  b",
        "": "",
    }
    assert_cases(spark, fold_name, cases, [])
