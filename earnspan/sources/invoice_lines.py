"""Validate incoming invoice files line by line, so that bad lines or files do not fail the job."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.csv_fields import split_fields, unquote
from earnspan.operators.joins import lookup_join
from earnspan.operators.rows import with_optimizer_barrier
from earnspan.sources.schemas import INVOICE_COLUMNS
from earnspan.sources.staging import PARSERS

LINE_KEY = ("file_name", "line_no")
OK = "ok"

_HEADERS = [
    bom + ",".join(INVOICE_COLUMNS) + line_ending
    for bom in ("", "\N{BYTE ORDER MARK}")
    for line_ending in ("", "\r")
]


def validate_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Assign a ``status`` to each non-empty data line and parse valid lines into invoice columns.

    ``lines`` must have ``file_name``, ``line_no`` and the raw ``line``, all of which are preserved.
    Header lines come from ``headers``, which defaults to ``lines``. The first matching status wins:

    * ``bad_header``: the file's first line is missing or does not match the expected header.
    * ``malformed``: the line does not consist of eight correctly quoted fields.
    * ``bad_value``: a date or the amount is present but cannot be parsed.
    * ``ok``: the typed invoice columns are populated. They are null for every other status.
    """
    line = F.col("line")
    headers = lines if headers is None else headers
    valid_files = headers.filter((F.col("line_no") == 1) & line.isin(_HEADERS)).select(
        "file_name", F.lit(True).alias("has_header")
    )
    records = lines.filter((F.col("line_no") > 1) & ~line.isin("", "\r"))
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    fields = F.col("fields")
    typed_cols = [name for name in INVOICE_COLUMNS if name in PARSERS]
    has_parse_error = reduce(
        or_,
        [
            F.col(name).isNotNull() & F.col(f"typed_{name}").isNull()
            for name in typed_cols
        ],
    )
    status = (
        F.when(F.col("has_header").isNull(), "bad_header")
        .when(fields.isNull(), "malformed")
        .when(has_parse_error, "bad_value")
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    invoice_cols = [
        F.when(is_ok, F.col(f"typed_{name}" if name in typed_cols else name)).alias(
            name
        )
        for name in INVOICE_COLUMNS
    ]
    return with_optimizer_barrier(
        lookup_join(records, valid_files, ["file_name"])
        .withColumn("fields", split_fields(text, len(INVOICE_COLUMNS)))
        .withColumns(
            {name: unquote(fields[i]) for i, name in enumerate(INVOICE_COLUMNS)}
        )
        .withColumns(
            {f"typed_{name}": PARSERS[name](F.col(name)) for name in typed_cols}
        )
        .withColumn("status", status)
        .select(*LINE_KEY, "line", "status", *invoice_cols)
    )


def get_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the parsed invoices from valid lines, with their source file and line number."""
    return validated_lines.filter(F.col("status") == OK).select(
        *LINE_KEY, *INVOICE_COLUMNS
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and status."""
    return validated_lines.filter(F.col("status") != OK).select(
        *LINE_KEY, "line", "status"
    )
