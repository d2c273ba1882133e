"""Edge case tests for column expressions and date ranges."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from regionlift.functions.dates import Period, truncate_date, parse_date_strict
from regionlift.functions.numbers import INTEGER_DECIMAL_TYPE, fraction_at_least
from regionlift.operators.arrivals import arrival_delay_days
from tests.builders import (
    BASE_DATE,
    offset_date,
    make_df,
    moment,
    collect_sorted_tuples,
)


def test_comparison_periods_preserve_length_and_year_ago_aligns_weekdays():
    quarter = Period(date(2025, 4, 1), date(2025, 6, 30))
    assert quarter.previous() == Period(date(2024, 12, 31), date(2025, 3, 31))
    assert quarter.year_ago() == Period(date(2024, 4, 2), date(2024, 7, 1))


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(BASE_DATE, offset_date(-1))


def test_weeks_start_on_monday_across_year_boundary(spark):
    sunday = F.lit(date(2025, 1, 5))
    truncated_df = spark.range(1).select(
        *(truncate_date(grain, sunday) for grain in ("day", "week", "month", "quarter"))
    )
    assert collect_sorted_tuples(truncated_df) == [
        (date(2025, 1, 5), date(2024, 12, 30), date(2025, 1, 1), date(2025, 1, 1))
    ]


def test_parse_date_strict_accepts_only_valid_dates_in_exact_format(spark):
    date_strings = [
        "20240229",
        "20250229",
        "2024229",
        "20240229\n",
        " 20240229",
        "00000101",
        "２０２４０２２９",
        "",
        None,
    ]
    parsed_df = make_df(
        spark, "text string", [(text,) for text in date_strings]
    ).select(parse_date_strict(F.col("text"), "yyyyMMdd"))
    assert collect_sorted_tuples(parsed_df.dropna()) == [(date(2024, 2, 29),)]


def test_row_arriving_at_cutoff_is_deferred_to_next_run(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    one_microsecond = timedelta(microseconds=1)
    cases = [
        (moment(offset_date(-3)), 0),
        (moment(BASE_DATE, 9) - one_microsecond, 0),
        (moment(BASE_DATE, 9), 1),
        (moment(offset_date(4), 9) - one_microsecond, 4),
        (moment(offset_date(4), 9), 5),
    ]
    arrivals_df = make_df(spark, "landed_at timestamp, wanted int", cases)
    assert (
        arrivals_df.filter(
            ~arrival_delay_days(F.lit(BASE_DATE)).eqNullSafe(F.col("wanted"))
        ).collect()
        == []
    )


def test_fraction_comparison_is_exact_beyond_double_precision(spark):
    rng = random.Random(1)
    cases = []
    for _ in range(200):
        numerator = rng.randrange(10**20)
        denominator = rng.randrange(1, 10**20)
        factor = rng.randrange(1, 10**3)
        cases.append(
            (
                numerator + 1,
                denominator,
                (numerator + 1) * factor + rng.choice([-1, 0, 1]),
                denominator * factor,
            )
        )
    schema = ", ".join(f"{name} {INTEGER_DECIMAL_TYPE}" for name in "abcd")
    fractions_df = make_df(spark, schema, [tuple(map(Decimal, case)) for case in cases])
    for *operands, actual in fractions_df.select(
        "*", fraction_at_least(*map(F.col, "abcd"))
    ).collect():
        a, b, c, d = map(int, operands)
        assert actual == (Fraction(a, b) >= Fraction(c, d))
