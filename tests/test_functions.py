"""Tests comparing parsing, money and calendar expressions with pure Python results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earnspan.functions.calendars import MONTHS, RepeatingCalendar
from earnspan.functions.csv_fields import split_fields, unquote
from earnspan.functions.money import (
    prorate,
    safe_divide,
    round_to_cents,
    multiply_share,
)
from earnspan.functions.parsing import parse_amount, parse_date
from tests.support import make_df

# The malformed values in this module are synthetic test data.
DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    "  2024-02-29 ": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
    **dict.fromkeys(
        [None, "", "2023-02-29", "0000-01-01", "2024-13-01", "2024-1-01", "2024"]
    ),
    **dict.fromkeys(
        ["2024-01-01T00", "+2024-01-01", "2024-01-01\n", "\t2024-01-01", "٢٠٢٤-01-01"]
    ),
}
AMOUNT_CASES = {
    "87": Decimal("87.00"),
    " +087.5  ": Decimal("87.50"),
    "0.005": Decimal("0.01"),
    "-0.005": Decimal("-0.01"),
    "0.004" + "9" * 60: Decimal("0.00"),
    "999999999999999.995": Decimal("1000000000000000.00"),
    **dict.fromkeys(
        [None, "", "1e3", ".5", "5.", "8 7", "87,00", "1" * 16, "87\n", "NaN", "+-1"]
    ),
}
CSV_LINE_CASES = {
    "a,b,c": ["a", "b", "c"],
    ', b ,""': [None, " b ", None],
    '"a,1","say ""hi""",""""': ["a,1", 'say "hi"', '"'],
    '"{}",,'.format('x""' * 50_000): ['x"' * 50_000, None, None],
    **dict.fromkeys(["a,b", "a,b,c,", '"a,b,c', 'a"b,c,d', '"a" ,b,c', '"a,b",c']),
}


def evaluate(spark, schema, rows, expression):
    return (
        make_df(spark, schema, rows).select(expression).toArrow().column(0).to_pylist()
    )


@pytest.mark.parametrize(
    ("parse", "cases"), [(parse_date, DATE_CASES), (parse_amount, AMOUNT_CASES)]
)
def test_parses_only_documented_formats(spark, parse, cases):
    parsed = evaluate(
        spark, "text string", [(text,) for text in cases], parse(F.col("text"))
    )
    assert dict(zip(cases, parsed, strict=True)) == cases


def test_splits_lines_using_strict_csv_grammar(spark):
    fields = F.transform(split_fields(F.col("line"), 3), unquote)
    actual = evaluate(
        spark, "line string", [(line,) for line in CSV_LINE_CASES], fields
    )
    assert actual == list(CSV_LINE_CASES.values())


@st.composite
def shares(draw):
    period_days = draw(
        st.sampled_from([1, 3, 31, 365, 1024, 2048]) | st.integers(1, 3_652_059)
    )
    return (
        draw(st.integers(-(10**17), 10**17)),
        draw(st.integers(1, period_days)),
        period_days,
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(shares(), min_size=50, max_size=200))
def test_prorate_matches_exact_division_rounded_once(spark, cases):
    cases += [
        (1, 1, 1024),
        (-1, 1, 1024),
        (10**17, 3_652_058, 3_652_059),
        (5000, -9, -9),
    ]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (Decimal(cents) * days / period_days / 100).quantize(Decimal("1e-11"))
            for cents, days, period_days in cases
        ]
    share = prorate(F.col("cents"), F.col("days"), F.col("period_days"))
    assert (
        evaluate(spark, "cents long, days int, period_days int", cases, share)
        == expected
    )


def test_multiply_share_preserves_precision_for_any_count(spark):
    values = [Decimal("0.00000000001"), Decimal("-1234.56789012345")]
    cases = list(product(values, [0, 1, -3, 10**9 - 1, 10**9, -(7 * 10**12 + 11)]))
    multiplied = multiply_share(F.col("share"), F.col("n"))
    actual = evaluate(spark, "share decimal(38,11), n long", cases, multiplied)
    with localcontext(prec=60):
        assert actual == [share * n for share, n in cases]


def test_half_cent_rounds_away_from_zero(spark):
    cases = [(Decimal(text),) for text in ("0.125", "-0.125", "0.12499999999")]
    actual = evaluate(
        spark, "total decimal(38,11)", cases, round_to_cents(F.col("total"))
    )
    assert actual == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12")]


def test_safe_divide_returns_null_for_zero_denominator(spark):
    actual = evaluate(
        spark, "a int, b int", [(1, 4), (1, 0)], safe_divide(F.col("a"), F.col("b"))
    )
    assert actual == [0.25, None]


def test_repeating_calendar_handles_dates_before_and_after_anchor(spark):
    anchor = date(2023, 1, 2)
    calendar = RepeatingCalendar(anchor, (28, 28, 35))
    period_starts = [
        anchor + timedelta(91 * n + offset)
        for n in range(-3, 4)
        for offset in (0, 28, 56)
    ]
    days = [anchor + timedelta(n) for n in range(-200, 200)]
    first_day = calendar.first_day(calendar.number(F.col("day")))
    actual = evaluate(spark, "day date", [(day,) for day in days], first_day)
    assert actual == [
        max(start for start in period_starts if start <= day) for day in days
    ]


def test_month_number_round_trips_across_full_date_range(spark):
    days = [date(1, 1, 31), date(1969, 12, 31), date(2024, 2, 29), date(9999, 12, 31)]
    first_day = MONTHS.first_day(MONTHS.number(F.col("day")))
    actual = evaluate(spark, "day date", [(day,) for day in days], first_day)
    assert actual == [day.replace(day=1) for day in days]


@pytest.mark.parametrize("lengths", [(), (28, 0)])
def test_repeating_calendar_rejects_missing_or_zero_length_periods(lengths):
    with pytest.raises(ValueError, match="at least one day"):
        RepeatingCalendar(date(2023, 1, 2), lengths)
