"""Exact column statistics for any number of tables in one pass over each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.rows import union_all

_PROFILE_KEY = ("table_name", "column_name", "data_type")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table and column, including for empty tables.

    Reports ``data_type``, ``n_rows``, ``n_null``, ``n_distinct`` (excluding nulls) and ``n_chars``
    (total code points of the values cast to string). Counts are partially aggregated before the
    shuffle, so a frequent value costs only one row per task.
    """
    columns = [
        (table, name, data_type)
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]
    unpivoted_dfs = []
    for table, df in tables.items():
        struct_exprs = [
            f"struct({position} AS position, string(`{name}`) AS value)"
            for position, (source_table, name, _) in enumerate(columns)
            if source_table == table
        ]
        unpivoted_dfs.append(df.selectExpr(f"inline(array({', '.join(struct_exprs)}))"))
    value_counts = union_all(unpivoted_dfs).groupBy("position", "value").count()
    zero_counts = value_counts.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id) AS position", "string(NULL) AS value", "0L AS count")
    column_metadata = F.lit([list(column) for column in columns])[F.col("position")]
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.coalesce(F.sum(F.length("value") * F.col("count")), F.lit(0)).alias(
                "n_chars"
            ),
        )
        .select(
            *[column_metadata[i].alias(name) for i, name in enumerate(_PROFILE_KEY)],
            "*",
        )
        .drop("position")
    )
