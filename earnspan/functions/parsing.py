"""Strict parsers for dates and amounts in the billing exports.

Spark's built-in casts are lenient: they accept ``2024-1`` as a date and ``1e3`` as an amount. That
could silently misstate revenue, so only the documented formats are accepted. Anything else becomes
null, which the data quality checks can detect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnspan.functions.money import AMOUNT_TYPE

_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_AMOUNT_PATTERN = r"\A *[+-]?[0-9]{1,15}(?:\.[0-9]+)? *\z"


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, ignoring surrounding spaces; return null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal (up to 15 integer digits), rounded to cents; return null if invalid."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))
