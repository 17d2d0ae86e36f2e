"""Approximate aggregations using mergeable sketches, which shuffle only kilobytes per task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.calendars import month_of
from earnspan.functions.money import from_cents, to_cents
from earnspan.operators.intervals import explode_months
from earnspan.operators.joins import lookup_join
from earnspan.revenue.attribution import get_subscription_use_cases
from earnspan.revenue.invoices import (
    END,
    START,
    select_paid_periods,
    select_positive_amounts,
)
from earnspan.sources.billing import Billing

# 2**14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# KLL sketches of this size have a rank error below 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000
_MERGE_GROUPS = 256


def estimate_paying_customers(billing: Billing) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct paying customers per use case.

    Each invoice updates one HLL sketch, keyed by its first and last month. The sketches, rather
    than the invoices, are then exploded to every month they contribute to.
    """
    paid_periods = select_paid_periods(
        billing.invoices.filter(F.col("customer_id").isNotNull()),
        "customer_id",
        "subscription_id",
    ).select(
        "subscription_id",
        # Hash first because the sketch would skip the empty string, which is a valid id.
        F.xxhash64("customer_id").alias("customer"),
        month_of(START).alias("first_month"),
        month_of(END).alias("last_month"),
    )
    use_cases = get_subscription_use_cases(billing).drop("n_subscriptions")
    sketches = (
        lookup_join(
            paid_periods, use_cases, ["subscription_id"], keyed_like=billing.invoices
        )
        .groupBy("use_case", "first_month", "last_month")
        .agg(F.hll_sketch_agg("customer", _REGISTER_BITS).alias("sketch"))
    )
    active_sketch = F.when(F.col("month") <= F.col("last_month"), F.col("sketch"))
    return (
        explode_months(sketches, F.col("first_month"), F.add_months("last_month", 11))
        .groupBy("month", "use_case")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg(active_sketch, True)).alias(
                "customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_12m"),
        )
        .filter(F.col("customers") > 0)
    )


def estimate_amount_percentiles(
    invoices: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive amounts per product and invoice year.

    The sketch stores integer cents, so every estimate is an amount that was actually charged.
    """
    charges = select_positive_amounts(
        invoices, "product_id", F.year("invoice_date").alias("year")
    )
    sketch = F.kll_sketch_agg_bigint(
        to_cents(F.col("amount_usd")), _QUANTILE_SKETCH_SIZE
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit([p / 100 for p in percentiles])
    )
    return (
        charges.filter(F.col("year").isNotNull())
        .transform(_with_merge_group)
        .groupBy("product_id", "year", "merge_group")
        .agg(F.count("*").alias("n_invoices"), sketch.alias("sketch"))
        .groupBy("product_id", "year")
        .agg(F.sum("n_invoices").alias("n_invoices"), quantiles.alias("cents"))
        .withColumns(
            {
                f"p{p}_usd": from_cents(F.col("cents")[i])
                for i, p in enumerate(percentiles)
            }
        )
        .drop("cents")
    )


def estimate_frequent_values(
    rows: DataFrame, column: str, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate in one pass which non-null values make up at least ``min_share`` of a column.

    The error in ``n_rows`` is below ``tolerance / 2`` as a fraction of ``total_rows``. There are no
    false negatives, and no value with a share below ``min_share - tolerance`` is reported.
    """
    max_results = math.ceil(1 / (min_share - tolerance))
    # A frequent-items sketch that tracks m values has a count error of at most 3.5 / m of all rows.
    max_items_tracked = max(max_results, math.ceil(7 / tolerance))
    partial_sketches = (
        rows.filter(F.col(column).isNotNull())
        .transform(_with_merge_group)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_results})"
    )
    return (
        # Group by a constant so that empty input, which has no sketch to read, returns no rows.
        partial_sketches.groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("n_rows").alias("total_rows"))
        .select(F.inline("top").alias(column, "n_rows"), "total_rows")
        .filter(F.col("n_rows") >= F.col("total_rows") * (min_share - tolerance / 2))
    )


def _with_merge_group(rows: DataFrame) -> DataFrame:
    """Assign partitions to merge groups so that no single task merges every partition's sketch."""
    return rows.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
