"""Dashboard views derived from the mart. They scale with the date range, not invoice volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.money import safe_divide, round_to_cents_or_zero
from earnspan.operators.intervals import fill_missing_months
from earnspan.revenue.attribution import DIMENSIONS
from earnspan.revenue.mart import MART_KEY


def compute_subtotals(mart: DataFrame) -> DataFrame:
    """Compute monthly totals, with subtotals and shares by use case and by country."""
    level = (
        F.when(F.grouping("use_case") == 0, "use_case")
        .when(F.grouping("country") == 0, "country")
        .otherwise("total")
    )
    grouping_sets = [["month"], ["month", "use_case"], ["month", "country"]]
    subtotals = mart.groupingSets(grouping_sets, *MART_KEY).agg(
        level.alias("level"), round_to_cents_or_zero(F.sum("mrr_usd")).alias("mrr_usd")
    )
    total = F.max(F.when(F.col("level") == "total", F.col("mrr_usd")))
    return subtotals.select(
        "month",
        "level",
        F.coalesce(*DIMENSIONS).alias("segment"),
        "mrr_usd",
        safe_divide(F.col("mrr_usd"), total.over(Window.partitionBy("month"))).alias(
            "share"
        ),
    )


def compute_growth_rates(mart: DataFrame) -> DataFrame:
    """Compute MoM growth, YoY growth and trailing 12-month revenue per use case and country.

    Missing months are zero-filled. Growth is null unless the baseline month had positive revenue.
    """
    mrr = F.col("mrr_usd")
    window = Window.partitionBy(*DIMENSIONS).orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        prior_mrr = F.lag(mrr, lag_months).over(window)
        return F.when(prior_mrr > 0, safe_divide(mrr - prior_mrr, prior_mrr))

    return (
        fill_missing_months(mart, DIMENSIONS)
        .withColumn("mrr_usd", round_to_cents_or_zero(mrr))
        .select(
            *MART_KEY,
            mrr,
            compute_growth(1).alias("mom_growth"),
            compute_growth(12).alias("yoy_growth"),
            F.sum(mrr).over(window.rowsBetween(-11, 0)).alias("trailing_12m_usd"),
        )
    )


def restated_cells(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the rows that were added, removed or restated between two versions of the mart."""
    is_new = F.col("is_new")
    combined = old_mart.withColumn("is_new", F.lit(False)).unionByName(
        new_mart.withColumn("is_new", F.lit(True))
    )
    old_mrr = F.max(F.when(~is_new, F.col("mrr_usd")))
    new_mrr = F.max(F.when(is_new, F.col("mrr_usd")))
    outcome = (
        F.when(F.bool_and(is_new), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(~old_mrr.eqNullSafe(new_mrr), "restated")
    )
    return (
        combined.groupBy(*MART_KEY)
        .agg(
            outcome.alias("outcome"),
            old_mrr.alias("old_mrr_usd"),
            new_mrr.alias("new_mrr_usd"),
            (round_to_cents_or_zero(new_mrr) - round_to_cents_or_zero(old_mrr)).alias(
                "delta_usd"
            ),
        )
        .filter(F.col("outcome").isNotNull())
    )
