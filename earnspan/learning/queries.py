"""Named queries that train a model on a data folder and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earnspan.learning.anomalies import score_invoices
from earnspan.learning.cancellation import CancellationModel, build_labelled_features
from earnspan.learning.forecast import forecast_series
from earnspan.learning.lifetime import estimate_lifetime_values
from earnspan.learning.segments import segment_customers
from earnspan.learning.use_cases import suggest_use_cases
from earnspan.revenue.mart import compute_mart
from earnspan.sources.billing import Billing, read_staged
from earnspan.sources.scratch import materialize


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    learn_at: date = date(2025, 6, 30),
    score_at: date = date(2025, 9, 30),
) -> DataFrame:
    """Score active subscriptions' 90-day cancellation risk, training a quarter earlier by default."""
    billing = Billing.from_folder(spark, data_dir)
    model = CancellationModel.fit(build_labelled_features(billing, learn_at))
    return model.score(build_labelled_features(billing, score_at))


def mrr_forecast(
    spark: SparkSession, data_dir: str, last_known: date = date(2025, 6, 1)
) -> DataFrame:
    """Forecast six months of MRR per use case and country, alongside the actuals."""
    mart = materialize(compute_mart(Billing.from_folder(spark, data_dir)), "mart")
    return forecast_series(mart, last_known)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by invoice count, total billings and tenure."""
    return segment_customers(read_staged(spark, data_dir, "invoices"))


def use_case_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each school's use case from its name."""
    return suggest_use_cases(read_staged(spark, data_dir, "schools"))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each invoice's amount, period and timing are for its product."""
    return score_invoices(Billing.from_folder(spark, data_dir))


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    horizon_months: int = 120,
) -> DataFrame:
    """Return each customer's billings to date and expected future subscription billings."""
    return estimate_lifetime_values(
        Billing.from_folder(spark, data_dir), as_of, horizon_months
    )
