"""MRR movements, revenue retention and cohort retention.

Every function takes the output of `get_paying_months`. It has one row per customer and month, so
even a reseller with billions of invoices does not skew the per-customer window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.calendars import MONTHS, months_diff
from earnspan.functions.money import safe_divide, round_to_cents_or_zero
from earnspan.operators.intervals import fill_missing_months

_MOVEMENT_TYPES = ("new", "reactivation", "expansion", "contraction", "churn")


def compute_mrr_movements(paying_months: DataFrame) -> DataFrame:
    """Build the monthly bridge from opening to closing MRR, split into five movement types."""
    month = F.col("month")
    mrr = F.col("mrr_usd")
    movement_type = F.col("kind")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prev_month = F.col("earlier_month")
    prev_mrr = F.col("earlier_level")
    is_consecutive = prev_month == F.add_months(month, -1)
    movement_type_expr = (
        F.when(prev_month.isNull(), "new")
        .when(~is_consecutive, "reactivation")
        .when(mrr > prev_mrr, "expansion")
        .otherwise("contraction")
    )
    mrr_change = F.when(is_consecutive, mrr - prev_mrr).otherwise(mrr)
    churns_next_month = ~F.col("later_month").eqNullSafe(F.add_months(month, 1))
    summary = (
        paying_months.withColumns(
            {
                "earlier_month": F.lag(month).over(customer_window),
                "earlier_level": F.lag(mrr).over(customer_window),
                "later_month": F.lead(month).over(customer_window),
            }
        )
        .groupBy(
            month, movement_type_expr.alias("kind"), churns_next_month.alias("leaves")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(mrr_change).alias("change"),
            F.sum(mrr).alias("mrr_usd"),
        )
    )
    current_movement = F.struct(month, movement_type, "n", "change")
    churn_movement = F.struct(
        F.add_months(month, 1).alias("month"),
        F.lit("churn").alias("kind"),
        "n",
        (-mrr).alias("change"),
    )
    movements = F.when(
        F.col("leaves"), F.array(current_movement, churn_movement)
    ).otherwise(F.array(current_movement))

    def sum_for_movement(name: str, column: str) -> Column:
        return F.sum(F.when(movement_type == name, F.col(column)))

    monthly = (
        summary.select(F.inline(movements))
        .groupBy("month")
        .agg(
            *[sum_for_movement(name, "change").alias(name) for name in _MOVEMENT_TYPES],
            F.sum("change").alias("net"),
            sum_for_movement("new", "n").alias("n_new"),
            sum_for_movement("churn", "n").alias("n_churned"),
        )
    )
    month_window = Window.orderBy("month")
    opening_mrr = F.sum("net").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    closing_mrr = F.sum("net").over(
        month_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return fill_missing_months(monthly).select(
        "month",
        round_to_cents_or_zero(opening_mrr).alias("opening_usd"),
        *[
            round_to_cents_or_zero(F.col(name)).alias(f"{name}_usd")
            for name in _MOVEMENT_TYPES
        ],
        round_to_cents_or_zero(closing_mrr).alias("closing_usd"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_new", "n_churned")],
    )


def compute_retention(paying_months: DataFrame, months: int = 12) -> DataFrame:
    """Compute monthly customer and revenue retention relative to ``months`` months earlier.

    Net retention includes expansion; gross retention caps each customer at their baseline MRR.
    """
    base_mrr = F.col("mrr_usd")
    future_mrr = F.col("later_usd")
    lookahead_window = (
        Window.partitionBy("customer_id")
        .orderBy(MONTHS.number(F.col("month")))
        .rangeBetween(months, months)
    )
    return (
        paying_months.withColumn(
            "later_usd", round_to_cents_or_zero(F.max(base_mrr).over(lookahead_window))
        )
        .groupBy(F.add_months("month", months).alias("month"))
        .agg(
            F.count("*").alias("base_customers"),
            F.sum(base_mrr).alias("base_usd"),
            safe_divide(F.sum(future_mrr), F.sum(base_mrr)).alias("net_retention"),
            safe_divide(F.sum(F.least(base_mrr, future_mrr)), F.sum(base_mrr)).alias(
                "gross_retention"
            ),
            safe_divide(F.count_if(future_mrr > 0), F.count("*")).alias(
                "customer_retention"
            ),
        )
    )


def compute_cohort_retention(paying_months: DataFrame) -> DataFrame:
    """Compute paying customer counts, MRR and retention by monthly cohort and cohort age."""
    cohort_month = F.col("cohort_month")
    cohort_size = F.first("active_customers").over(
        Window.partitionBy(cohort_month).orderBy("months_since")
    )
    return (
        paying_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            cohort_month,
            months_diff(cohort_month, F.col("month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("mrr_usd").alias("mrr_usd"))
        .select(
            cohort_month,
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "mrr_usd",
        )
        .withColumn(
            "retention", safe_divide(F.col("active_customers"), F.col("cohort_size"))
        )
    )
