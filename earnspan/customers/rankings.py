"""Customer rankings, revenue concentration and MRR distribution."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.money import safe_divide
from earnspan.operators.ordered import with_running_totals

# A customer gets the first band whose threshold exceeds the revenue % of higher-ranked customers.
_ABC_BAND_THRESHOLDS = {"A": 80, "B": 95}
_DEFAULT_BAND = "C"
# Up to this N, the top-N ids are safe to broadcast: there are at most N per calendar month.
_MAX_BROADCAST_TOP_N = 25
# Each log-scale MRR bin spans about 1%, so even 38-digit amounts need fewer than 10,000 bins.
_BIN_WIDTH = 0.01
_PERCENTILES = {"median_usd": 50, "p90_usd": 90}


def rank_top_customers_by_month(
    paying_months: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` customers by MRR, with company name and MRR share.

    Spark applies the rank limit in each task before the shuffle, so no task receives a full month.
    Company names are shuffled only for the top customers.
    """
    rank_window = Window.partitionBy("month").orderBy(F.desc("mrr_usd"), "customer_id")
    top_customers = paying_months.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(F.col("rank") <= top_n)
    monthly_totals = paying_months.groupBy("month").agg(
        F.sum("mrr_usd").alias("total_usd")
    )
    top_ids = top_customers.select("customer_id")
    if top_n <= _MAX_BROADCAST_TOP_N:
        top_ids = F.broadcast(top_ids)
    company_names = (
        customers.join(top_ids, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.min("company_name").alias("company_name"))
    )
    share = safe_divide(F.col("mrr_usd"), F.col("total_usd"))
    return (
        top_customers.join(monthly_totals, "month")
        .join(company_names, "customer_id", "left")
        .select(
            "month",
            "rank",
            "customer_id",
            "company_name",
            "mrr_usd",
            share.alias("share"),
        )
    )


def compute_concentration(net_billings: DataFrame) -> DataFrame:
    """Rank all customers with positive net billings, adding cumulative shares and ABC bands."""
    net = F.col("net_usd")
    running_total = F.col("running_usd")
    total = F.col("total_usd")
    ranked = with_running_totals(
        net_billings.filter(net > 0).withColumn("negated_usd", -net),
        keys=[],
        order=["negated_usd", "customer_id"],
        measures={"customers": F.lit(1), "usd": net},
    )
    bands = [
        F.when((running_total - net) * 100 < total * threshold, band)
        for band, threshold in _ABC_BAND_THRESHOLDS.items()
    ]
    return ranked.select(
        "customer_id",
        net,
        F.col("running_customers").alias("rank"),
        safe_divide(running_total, total).alias("cumulative_share"),
        F.coalesce(*bands, F.lit(_DEFAULT_BAND)).alias("band"),
    )


def compute_mrr_distribution(paying_months: DataFrame) -> DataFrame:
    """Compute the monthly mean, exact median and exact 90th percentile of paying customers' MRR.

    Bin counts identify the bins that contain the percentiles. Only values in those bins are sorted,
    using a cumulative histogram that is distributed across tasks even when a bin is heavily skewed.
    """
    mrr = F.col("mrr_usd")
    customer_count = F.col("n_customers")
    total = F.col("total_usd")
    keys = ["month", "bin"]
    binned = paying_months.select(
        "month", mrr, F.floor(F.log1p(mrr) / _BIN_WIDTH).alias("bin")
    )
    # Safe to broadcast: at most two bins are selected per calendar month.
    percentile_bins = F.broadcast(
        _find_percentile_bins(binned).select(F.struct("*").alias("chosen"))
    )
    histogram = (
        binned.join(
            percentile_bins,
            [F.col(key).eqNullSafe(F.col("chosen")[key]) for key in keys],
        )
        .groupBy(*keys, mrr, "chosen.n_below", "chosen.n_customers", "chosen.total_usd")
        .agg(F.count("*").alias("n"))
    )
    cumulative = with_running_totals(histogram, keys, ["mrr_usd"], {"n": F.col("n")})
    cumulative_count = F.col("n_below") + F.col("running_n")
    percentiles = [
        F.min(F.when(_reaches_percentile(cumulative_count, percentile), mrr)).alias(
            name
        )
        for name, percentile in _PERCENTILES.items()
    ]
    return cumulative.groupBy("month", customer_count, total).agg(
        safe_divide(total, customer_count).alias("mean_usd"), *percentiles
    )


def _find_percentile_bins(binned: DataFrame) -> DataFrame:
    """Return bins containing a percentile, with the customer count below each and month totals."""
    bin_count = F.col("n")
    count_below = F.col("n_below")
    month_window = Window.partitionBy("month")
    contains_percentile = [
        ~_reaches_percentile(count_below, p)
        & _reaches_percentile(count_below + bin_count, p)
        for p in _PERCENTILES.values()
    ]
    return (
        binned.groupBy("month", "bin")
        .agg(F.count("*").alias("n"), F.sum("mrr_usd").alias("usd"))
        .withColumns(
            {
                "n_below": F.sum(bin_count).over(month_window.orderBy("bin"))
                - bin_count,
                "n_customers": F.sum(bin_count).over(month_window),
                "total_usd": F.sum("usd").over(month_window),
            }
        )
        .filter(reduce(or_, contains_percentile))
        .drop("n", "usd")
    )


def _reaches_percentile(cumulative_count: Column, percentile: int) -> Column:
    return cumulative_count * 100 >= F.col("n_customers") * percentile
