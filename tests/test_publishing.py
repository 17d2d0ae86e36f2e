"""Test publishing a table that is too large to shuffle cheaply."""

from __future__ import annotations

from pathlib import Path

from earnspan.plans.build import SLICES
from earnspan.plans.publish import (
    PUBLISHED_NAMES,
    publish_tables,
    get_published_location,
)
from tests.support import assert_same_rows, count_shuffled_rows


def test_only_small_month_partitions_are_shuffled(spark, warehouse, as_on_a_cluster):
    offset_expr = (
        "CASE WHEN id % 1000 = 0 THEN 900 WHEN id % 1000 > 1 THEN int(id % 20) END"
    )
    month_expr = f"add_months(DATE '2024-01-01', {offset_expr}) AS month"
    slices_df = spark.range(20_000, numPartitions=2).selectExpr(month_expr, "id")
    warehouse[SLICES].replace(slices_df)
    assert count_shuffled_rows(spark, lambda: publish_tables(warehouse)) < 200
    assert_same_rows(spark.table(PUBLISHED_NAMES[SLICES]), slices_df)
    small_partition_dir = Path(
        get_published_location(warehouse, SLICES), "month=2099-01-01"
    )
    assert len(list(small_partition_dir.glob("*.parquet"))) == 1

    warehouse[SLICES].replace(slices_df.limit(0))
    publish_tables(warehouse)
    assert spark.table(PUBLISHED_NAMES[SLICES]).isEmpty()
