"""Read and write billing tables as UTF-8 CSV, with a header and quotes escaped by doubling.

Empty fields are null. All other values are preserved exactly, including surrounding whitespace,
backslashes, LF and CRLF. Spark's CSV source normalizes line breaks inside quotes and cannot split
multiline files across tasks, so this module uses the text source instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnspan.functions.csv_fields import quote_field, split_fields, unquote
from earnspan.operators.ordered import with_running_totals
from earnspan.session import run_concurrently
from earnspan.sources.billing import read_source
from earnspan.sources.files import Location, TemporaryFolder
from earnspan.sources.schemas import BILLING_TABLES, COLUMNS

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_IDS_PER_PARTITION = 2**33


def export_csv(spark: SparkSession, data_dir: str, csv_dir: str) -> None:
    """Export each billing table in ``data_dir`` to a new directory ``<csv_dir>/<table>``."""

    def export_table(table: str) -> None:
        header = ",".join(COLUMNS[table]) + "\r\n"
        record = F.concat_ws(
            ",", *[quote_field(F.col(name), also=name) for name in COLUMNS[table]]
        )
        header_prefix = F.when(
            F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0, header
        )
        lines = read_source(spark, data_dir, table).select(
            F.concat_ws("", header_prefix, record)
        )
        temp_dir = TemporaryFolder(spark, csv_dir, f"_{table}")
        text_dir = temp_dir / "text"
        temp_csv_dir = temp_dir / "csv"
        lines.write.text(str(text_dir), lineSep="\r\n")
        part_files = [
            text_dir / name
            for name in text_dir.child_names()
            if name.startswith("part-")
        ]
        for index, part in enumerate(part for part in part_files if part.size()):
            part.move_to(temp_csv_dir / f"part-{index:05d}.csv")
        if not temp_csv_dir.exists():
            (temp_csv_dir / "part-00000.csv").create_text(header)
        temp_csv_dir.move_to(Location(spark, f"{csv_dir}/{table}"))
        temp_dir.remove()

    run_concurrently(spark, [partial(export_table, table) for table in BILLING_TABLES])


def read_csv(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """Read the file ``<table>.csv`` or the directory ``<table>`` in ``csv_dir`` as string columns.

    Large files are split across tasks, even with multiline fields. An empty file or an invalid
    header raises immediately. A record with a stray quote or the wrong field count fails the job
    that reads it, so misaligned values are never stored. Blank and header lines are skipped.
    """
    pattern = f"{csv_dir}/{{{table},{table}.csv}}"
    columns = COLUMNS[table]
    lines = spark.read.text(pattern, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "position"
        ),
        F.col("value").alias("text"),
    )
    headers, is_multiline = _inspect_csv_files(lines, columns, pattern)
    records = _merge_multiline_records(lines) if is_multiline else lines
    error_message = F.concat(
        "file", F.lit(f" has a record that is not {len(columns)} proper fields")
    )
    fields = F.coalesce(_fields(len(columns)), F.raise_error(error_message))
    return (
        records.filter(~F.col("text").isin("", "\r", *headers))
        .select(fields.alias("fields"))
        .select(
            *[unquote(F.col("fields")[i]).alias(name) for i, name in enumerate(columns)]
        )
    )


def _inspect_csv_files(
    lines: DataFrame, columns: tuple[str, ...], pattern: str
) -> tuple[list[str], bool]:
    """Validate file headers. Return the distinct raw headers and whether any field is multiline."""
    header_fields = F.transform(_fields(len(columns)), unquote)
    is_header = F.coalesce(header_fields == F.lit(list(columns)), F.lit(False))
    n_files, headers, bad_header_file, is_multiline = (
        lines.groupBy("file")
        .agg(
            F.min_by("text", "position").alias("text"),
            F.max(_quote_parity()).alias("odd"),
        )
        .agg(
            F.count("*"),
            F.collect_set(F.when(is_header, F.col("text"))),
            F.min(F.when(~is_header, F.col("file"))),
            F.max("odd"),
        )
        .first()
    )
    if bad_header_file or n_files < len(lines.inputFiles()):
        invalid_file = bad_header_file or f"an empty file in {pattern}"
        raise ValueError(
            f"{invalid_file} does not start with the header {','.join(columns)}"
        )
    return headers, bool(is_multiline)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. Multiline records start and end on lines with odd quote counts."""
    with_counts = with_running_totals(
        lines, ["file"], ["position"], {"odd": _quote_parity()}
    )
    unclosed_error = F.raise_error(
        F.concat("file", F.lit(" has a quote that is never closed"))
    )
    running_odd = F.when(F.col("total_odd") % 2 == 0, F.col("running_odd")).otherwise(
        unclosed_error
    )
    is_single_line = (running_odd % 2 == 0) & (_quote_parity() == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "text")))
    return with_counts.groupBy(
        "file", F.ceil(running_odd / 2), F.when(is_single_line, F.col("position"))
    ).agg(F.array_join(sorted_lines["text"], "\n").alias("text"))


def _quote_parity() -> Column:
    return (F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))) % 2


def _fields(n_fields: int) -> Column:
    text = F.col("text")
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return split_fields(stripped, n_fields)
