"""Strict parsing of individual CSV lines.

``from_csv`` handles stray and unclosed quotes on a best-effort basis. Incoming invoices with
ambiguous quoting must be rejected instead, which requires matching the exact CSV grammar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line, preserving quotes; return null unless it has ``num_fields`` valid fields."""
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{num_fields - 1}}}\z"
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    plain_fields = F.split(line, ",")
    return F.when(line.contains('"'), F.when(is_well_formed, quoted_fields)).when(
        F.size(plain_fields) == num_fields, plain_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field; return null if it is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def quote_field(text: Column, also: str) -> Column:
    """Format a CSV field, quoting it if required or equal to ``also``; null becomes empty."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]') | (text == also), quoted).otherwise(
        F.nvl(text, F.lit(""))
    )
