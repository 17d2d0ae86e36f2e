"""Amortize amounts over calendar periods, prorated by day.

Each row is exploded into its own periods. This avoids a range join to a calendar table, so the
cost is linear in the number of slices and a far-future end date only slows down its own row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.functions.calendars import MONTHS, Calendar, days_inclusive, period_range
from earnspan.functions.money import prorate, multiply_share, to_cents
from earnspan.operators.rows import with_exploded_column
from earnspan.operators.sums import sum_expanded


class Terms(NamedTuple):
    """Names of the start date, end date and amount columns. Both dates are inclusive."""

    start: str = "billing_start_date"
    end: str = "billing_end_date"
    amount: str = "amount_usd"


INVOICE_TERMS = Terms()


def has_slices(calendar: Calendar = MONTHS, terms: Terms = INVOICE_TERMS) -> Column:
    """Return whether `amortize` produces any slices for a row. Never null."""
    start, end = F.col(terms.start), F.col(terms.end)
    is_ordered = calendar.number(start) <= calendar.number(end)
    return F.coalesce(is_ordered & (days_inclusive(start, end) != 0), F.lit(False))


def amortize(
    rows: DataFrame, calendar: Calendar = MONTHS, terms: Terms = INVOICE_TERMS
) -> DataFrame:
    """Explode each row into one slice per calendar period that it overlaps.

    Adds ``period_start``, ``period_end``, ``overlap_days`` and ``earned``, which is the amount
    times ``overlap_days`` divided by the row's total days, to 11 decimal places. Rounding
    remainders are not redistributed.

    A row produces no slices if it has a null date, ends in an earlier period than it starts, or
    lasts zero days. A row whose dates are reversed within one period is earned there in full.
    """
    start, end = F.col(terms.start), F.col(terms.end)
    total_days = F.col("_own_days")
    period_number = F.col("_period")
    overlap_days = days_inclusive(
        F.greatest(start, "period_start"), F.least(end, "period_end")
    )
    prepared = rows.withColumns(
        {
            "_own_days": days_inclusive(start, end),
            "_cents": to_cents(F.col(terms.amount)),
        }
    )
    return (
        with_exploded_column(
            prepared,
            "_period",
            F.when(total_days != 0, period_range(start, end, calendar)),
        )
        .withColumns(
            {
                "period_start": calendar.first_day(period_number),
                "period_end": F.date_sub(calendar.first_day(period_number + 1), 1),
            }
        )
        .withColumn("overlap_days", overlap_days)
        .withColumn(
            "earned", prorate(F.col("_cents"), F.col("overlap_days"), total_days)
        )
        .drop("_own_days", "_cents", "_period")
    )


def aggregate_by_terms(
    rows: DataFrame, keys: Sequence[str] = (), terms: Terms = INVOICE_TERMS
) -> DataFrame:
    """Group rows by keys and terms, recording each group's row count as ``weight``.

    Prices and billing periods have low cardinality, so with coarse keys this greatly reduces the
    number of rows to amortize. If a ``weight`` column already exists, it is summed.
    """
    weight = F.sum("weight") if "weight" in rows.columns else F.count("*")
    return rows.groupBy(*keys, *terms).agg(weight.alias("weight"))


def compute_amortized_totals(
    rows: DataFrame,
    keys: Sequence[str] = (),
    calendar: Calendar = MONTHS,
    terms: Terms = INVOICE_TERMS,
    *,
    many_keys: bool = False,
) -> DataFrame:
    """Amortize ``rows`` and sum the slices per key and period, without rounding.

    Returns the keys, ``period_start``, ``n_slices``, ``n_priced`` (slices with a non-null amount)
    and ``earned``. A row with a ``weight`` column counts that many times; a negative weight
    retracts slices. Set ``many_keys`` if key cardinality grows with the table.
    """
    weight: Column = F.lit(1)
    earned = F.col("earned")
    if "weight" in rows.columns:
        weight = F.col("weight")
        earned = multiply_share(earned, weight)
    measures = {
        "n_slices": weight,
        "n_priced": F.when(F.col(terms.amount).isNull(), 0).otherwise(weight),
        "earned": earned,
    }
    explode_slices = partial(amortize, calendar=calendar, terms=terms)
    first_period = calendar.number(F.col(terms.start))
    last_period = calendar.number(F.col(terms.end))
    n_periods = F.when(first_period <= last_period, last_period - first_period + 1)
    return sum_expanded(
        rows,
        keys,
        explode_slices,
        "period_start",
        measures,
        many_keys=many_keys,
        fan_out=n_periods,
    )


def compute_monthly_totals(
    rows: DataFrame, keys: Sequence[str] = (), *, many_keys: bool = False
) -> DataFrame:
    """Run `compute_amortized_totals` on invoices by calendar month, naming the period ``month``."""
    totals = compute_amortized_totals(rows, keys, many_keys=many_keys)
    return totals.withColumnRenamed("period_start", "month")
