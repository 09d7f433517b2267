from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from paymart.functions import dates, fees, numbers
from paymart.operators.dimensions import dim_date, with_month
from paymart.session import create_local_dataframe
from tests.support import tuples


def rounded(ratio: Fraction, decimals: int) -> Fraction:
    magnitude = int(abs(ratio) * 10**decimals + Fraction(1, 2))
    return Fraction(magnitude if ratio >= 0 else -magnitude, 10**decimals)


def test_ratios_use_exact_half_away_from_zero_rounding(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in (-8, 1, 3, 8, 400, 4_000)
    ]
    pairs += [
        (10**15 // 8 - 1, 10**17),
        (10**15 // 8, 10**17),
        (4 * 10**18, 4 * 10**18),
    ]
    result_df = create_local_dataframe(
        spark, pairs, "part bigint, whole bigint"
    ).select(
        numbers.percent("part", "whole"),
        numbers.mean("part", "whole", 1),
        numbers.rounded_mean("part", "whole"),
        numbers.mean_amount("part", "whole"),
    )
    ratios = [Fraction(*pair) for pair in pairs]
    assert tuples(result_df) == [
        (
            float(rounded(ratio * 100, 2)),
            float(rounded(ratio, 1)),
            rounded(ratio, 0),
            rounded(ratio, 2),
        )
        for ratio in ratios
    ]


def test_ratios_are_null_for_zero_or_null_denominator(spark):
    df = create_local_dataframe(
        spark, [(1, 0), (None, 0), (1, None)], "part bigint, whole bigint"
    )
    assert tuples(df.select(numbers.percent("part", "whole"))) == [(None,)] * 3


def test_timestamp_functions_ignore_session_time_zone(harsh):
    before_dst = datetime(2025, 3, 9, 1, 30, 0, 900_000)
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 1, 100_000)
    df = create_local_dataframe(
        harsh, [(before_dst, in_dst_gap)], "a timestamp_ntz, b timestamp_ntz"
    )
    result_df = df.select(
        dates.seconds_between("a", "b"),
        dates.hour_start("b"),
        dates.timestamp_ntz_literal(in_dst_gap),
    )
    assert tuples(result_df) == [(3_601, datetime(2025, 3, 9, 2), in_dst_gap)]
    assert tuples(with_month(df, "b").drop("a", "b")) == [
        (date(2025, 3, 1), "2025-03", 2025, 3)
    ]


def test_dim_date_uses_iso_weeks_and_numbers_days_from_sunday(spark):
    assert tuples(dim_date(spark, date(2024, 12, 29), date(2024, 12, 30))) == [
        (20241229, date(2024, 12, 29), 2024, 4, 12, "December", 52, 1, "Sunday", True),
        (20241230, date(2024, 12, 30), 2024, 4, 12, "December", 1, 2, "Monday", False),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        dim_date(spark, date(2024, 2, 1), date(2024, 1, 1))


def test_settlement_ids_are_unique_and_within_length_limit_for_long_merchant_ids(spark):
    merchants_df = create_local_dataframe(
        spark,
        [("M" * length,) for length in (0, 1, 20, 21, 22, 500)],
        "merchant string",
    )
    merchant_months_df = merchants_df.withColumn("month", F.lit(date(2024, 7, 1)))
    ids = [
        value
        for (value,) in tuples(
            merchant_months_df.select(fees.settlement_id("merchant", "month"))
        )
    ]
    assert ids[1] == "SET202407_M"
    assert len(set(ids)) == 6
    assert max(map(len, ids)) == 30
