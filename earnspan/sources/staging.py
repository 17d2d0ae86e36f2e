"""Staging: parse date and amount columns and leave all other columns unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.parsing import parse_amount, parse_date

PARSERS = {
    "invoice_date": parse_date,
    "billing_start_date": parse_date,
    "billing_end_date": parse_date,
    "amount_usd": parse_amount,
    "start_date": parse_date,
    "billed_until_date": parse_date,
}


def stage(raw_df: DataFrame) -> DataFrame:
    """Parse the date and amount columns present in ``raw_df``.

    All rows are retained, including credit notes and cancelled subscriptions. Unparseable values
    become null instead of failing the job.
    """
    parsed_cols = {
        name: PARSERS[name](F.col(name)) for name in raw_df.columns if name in PARSERS
    }
    return raw_df.withColumns(parsed_cols)
