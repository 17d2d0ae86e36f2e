"""Compute invoice anomaly scores relative to invoices for the same product and year.

The model is a set of histograms, based on Goldstein and Dengel, "Histogram-based Outlier Score"
(2012). It suits billing data, where values cluster on a few list prices and period lengths, leaving
no dispersion to measure deviations against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.calendars import days_inclusive
from earnspan.operators.joins import flag_matches, lookup_join
from earnspan.revenue.invoices import AMOUNT_USD, END, START
from earnspan.sources.billing import Billing
from earnspan.sources.scratch import materialize

# Feature name -> (source column, bin width growth factor).
_FEATURES = {
    "amount": (AMOUNT_USD, 1.25),
    "period": ("billing_days", 1.25),
    "timing": ("issue_lag_days", 2.0),
    "term": ("days_outside_term", 2.0),
}
_PEER_GROUP_COLUMNS = ["peer_product", "peer_year", "is_credit"]
_MISSING_BIN = -(2**31)


def score_invoices(billing: Billing) -> DataFrame:
    """Return each invoice row with its features, their scores, the total and the top feature.

    The features are the amount, billing period length, lag from period start to issue date, and
    days outside the subscription term. A feature scores 0 in its peer group's modal bin; the score
    increases with a bin's rarity and distance from the mode. Nulls have a separate bin. Credit
    notes and unknown products each form their own peer groups.
    """
    features = materialize(_build_features(billing), "measures")
    bin_scores = materialize(_fit_bin_scores(features), "histograms")
    scores = {name: F.col(f"{name}_score") for name in _FEATURES}
    max_score = F.nullif(F.greatest(*scores.values()), F.lit(0.0))
    top_feature = F.coalesce(
        *[F.when(score == max_score, name) for name, score in scores.items()]
    )
    return (
        lookup_join(features, bin_scores, _PEER_GROUP_COLUMNS, "inner")
        .withColumns(
            {f"{name}_score": F.col(name)[_bin_feature(name)] for name in _FEATURES}
        )
        .withColumn("anomaly_score", sum(scores.values()))
        .withColumn("main_aspect", top_feature)
        .drop(*_PEER_GROUP_COLUMNS, *_FEATURES)
    )


def _build_features(billing: Billing) -> DataFrame:
    invoices = billing.invoices.drop("customer_id")
    terms = billing.subscriptions.groupBy("subscription_id").agg(
        F.min("start_date").alias("term_start"),
        F.max("billed_until_date").alias("term_end"),
    )
    joined = lookup_join(invoices, terms, ["subscription_id"])
    joined = flag_matches(
        joined, billing.products, "product_id", "is_listed", keyed_like=invoices
    )
    days_outside_term = F.greatest(
        F.datediff("term_start", START), F.datediff(END, "term_end")
    )
    return joined.select(
        "invoice_id",
        "subscription_id",
        "product_id",
        AMOUNT_USD,
        days_inclusive(START, END).alias("billing_days"),
        F.datediff("invoice_date", START).alias("issue_lag_days"),
        F.when(days_outside_term < 0, 0)
        .otherwise(days_outside_term)
        .alias("days_outside_term"),
        F.when(F.col("is_listed"), F.col("product_id"))
        .otherwise("")
        .alias("peer_product"),
        F.coalesce(F.year(F.coalesce(START, "invoice_date", END)), F.lit(0)).alias(
            "peer_year"
        ),
        F.coalesce(F.col(AMOUNT_USD) < 0, F.lit(False)).alias("is_credit"),
    )


def _bin_feature(feature_name: str) -> Column:
    """Return the feature's signed log-scale bin index; a few hundred bins cover all values."""
    column, growth_factor = _FEATURES[feature_name]
    value = F.col(column).cast("double")
    bin_index = F.signum(value) * F.ceil(F.log(growth_factor, F.abs(value) + 1))
    return F.coalesce(bin_index.cast("int"), F.lit(_MISSING_BIN))


def _fit_bin_scores(features: DataFrame) -> DataFrame:
    """Build a map from non-empty bin to score for each peer group and feature."""
    bins = [
        F.struct(F.lit(name).alias("aspect"), _bin_feature(name).alias("bin"))
        for name in _FEATURES
    ]
    bin_index, mode = F.col("bin"), F.col("mode")
    is_comparable = (bin_index != _MISSING_BIN) & (mode["bin"] != _MISSING_BIN)
    distance = F.when(is_comparable, F.abs(bin_index - mode["bin"])).otherwise(0)
    score_entry = F.struct(
        bin_index, F.log(mode["count"] / F.col("count")) + F.log1p(distance)
    )
    score_maps = [
        F.map_from_entries(
            F.collect_list(F.when(F.col("aspect") == name, score_entry))
        ).alias(name)
        for name in _FEATURES
    ]
    modal_bin = F.max(F.struct("count", "bin")).over(
        Window.partitionBy(*_PEER_GROUP_COLUMNS, "aspect")
    )
    return (
        features.select(*_PEER_GROUP_COLUMNS, F.inline(F.array(*bins)))
        .groupBy(*_PEER_GROUP_COLUMNS, "aspect", "bin")
        .count()
        .withColumn("mode", modal_bin)
        .groupBy(*_PEER_GROUP_COLUMNS)
        .agg(*score_maps)
    )
