"""Predict near-term cancellation risk for active subscriptions.

Most subscriptions end when a paid period expires, so the strongest signal is how much of the
horizon is already paid for. Product, payment method, use case and tenure refine the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.calendars import MEAN_MONTH_DAYS, date_literal, days_inclusive
from earnspan.operators.joins import lookup_join
from earnspan.revenue.attribution import get_school_use_cases
from earnspan.revenue.invoices import AMOUNT_USD, END, START, select_priced_periods
from earnspan.sources.billing import Billing
from earnspan.sources.scratch import materialize
from earnspan.subscriptions.usable import is_cancelled, get_valid_subscriptions

HORIZON_DAYS = 90

_FEATURE_COLUMNS = [
    "subscription_type",
    "billing_method",
    "use_case",
    "tenure",
    "product_id",
    "paid_ahead",
    "cut_short",
    "renewals",
    "recent_credit",
]
# Hashing into a fixed number of buckets bounds the model size without dropping any feature value.
_NUM_HASHED_FEATURES = 2**15
# This L2 penalty halves the coefficient of a feature value seen in about ten subscriptions.
_REGULARIZATION = 2.0
_RECENT_DAYS = 120
_PAID_AHEAD_BAND_DAYS = 30
# Tolerance for whole-month periods, whose length can vary when they start near month end.
_MONTH_END_SLACK_DAYS = 3


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on hashed features, with a base rate fallback if it cannot be fitted."""

    regression: PipelineModel | None
    base_risk: float

    @classmethod
    def fit(cls, training_data: DataFrame) -> CancellationModel:
        """Fit the model on the output of `build_labelled_features`.

        Features are categorical, so identical rows are aggregated into one weighted example.
        With fewer than two label classes, every subscription gets the same risk.
        """
        weighted_rows = materialize(
            training_data.groupBy("traits", "cancelled").count(), "cases"
        )
        label_counts = dict(weighted_rows.groupBy("cancelled").sum("count").collect())
        total = sum(label_counts.values())
        base_risk = (label_counts.get(True, 0) + 1) / (total + 2)
        if len(label_counts) < 2:
            return cls(None, base_risk)
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION / total,
            standardization=False,
            tol=1e-4,
        )
        examples = weighted_rows.withColumn("label", F.col("cancelled").cast("double"))
        return cls(Pipeline(stages=[hashing_tf, regression]).fit(examples), base_risk)

    def score(self, features: DataFrame) -> DataFrame:
        """Return the id, label and ``risk`` probability for each `build_labelled_features` row."""
        risk = F.lit(self.base_risk)
        if self.regression is not None:
            features = self.regression.transform(features)
            risk = vector_to_array(F.col("probability"))[1]
        return features.select("subscription_id", "cancelled", risk.alias("risk"))


def build_labelled_features(billing: Billing, cutoff: date) -> DataFrame:
    """Build point-in-time features (``traits``) for valid subscriptions active on ``cutoff``.

    Only the ``cancelled`` label uses future data: it flags cancellation within the horizon.
    """
    cutoff_date = date_literal(cutoff)
    ends_within_horizon = F.datediff("billed_until_date", cutoff_date) <= HORIZON_DAYS
    tenure_bucket = F.floor(
        F.log2(F.datediff(cutoff_date, "start_date") / MEAN_MONTH_DAYS + 1)
    )
    active_subscriptions = (
        get_valid_subscriptions(billing.subscriptions)
        .filter(cutoff_date.between(F.col("start_date"), F.col("billed_until_date")))
        .withColumns(
            {"cancelled": is_cancelled() & ends_within_horizon, "tenure": tenure_bucket}
        )
        .drop("status", "billed_until_date")
        .join(
            _build_invoice_features(billing.invoices, cutoff), "subscription_id", "left"
        )
    )
    use_cases = get_school_use_cases(billing.schools)
    enriched = lookup_join(
        active_subscriptions, use_cases, ["school_id"], keyed_like=billing.subscriptions
    )
    feature_tokens = F.array(
        *[F.concat_ws("=", F.lit(name), name) for name in _FEATURE_COLUMNS]
    )
    return enriched.select(
        "subscription_id", "cancelled", feature_tokens.alias("traits")
    )


def _build_invoice_features(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Build per-subscription features from invoices issued on or before ``cutoff``."""
    cutoff_date = date_literal(cutoff)
    amount = F.col(AMOUNT_USD)
    is_recent = F.datediff(cutoff_date, "invoice_date") < _RECENT_DAYS
    start = F.col(f"latest.{START}")
    end = F.col(f"latest.{END}")
    whole_months = F.round(days_inclusive(start, end) / MEAN_MONTH_DAYS).cast("int")
    residual_days = days_inclusive(F.add_months(start, whole_months), end)
    prepaid_days = F.least(
        F.greatest(F.datediff(end, cutoff_date), F.lit(0)), F.lit(HORIZON_DAYS + 1)
    )
    return (
        select_priced_periods(invoices, "subscription_id", "product_id", "invoice_date")
        .filter(F.col("invoice_date") <= cutoff_date)
        .groupBy("subscription_id")
        .agg(
            F.max(F.when(amount >= 0, F.struct(START, END, "product_id"))).alias(
                "latest"
            ),
            F.count_if(amount >= 0).alias("n_periods"),
            F.bool_or((amount < 0) & is_recent).alias("recent_credit"),
        )
        .select(
            "subscription_id",
            "latest.product_id",
            F.ceil(prepaid_days / _PAID_AHEAD_BAND_DAYS).alias("paid_ahead"),
            (F.abs(residual_days) > _MONTH_END_SLACK_DAYS).alias("cut_short"),
            F.floor(F.log2("n_periods")).alias("renewals"),
            "recent_credit",
        )
    )
