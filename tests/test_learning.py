"""Tests that models are accurate on held-out data and free of data leakage."""

from __future__ import annotations

from datetime import date, timedelta
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from earnspan.learning import queries
from earnspan.learning.anomalies import score_invoices
from earnspan.learning.cancellation import build_labelled_features
from earnspan.learning.forecast import forecast_series
from earnspan.learning.lifetime import estimate_lifetime_values
from earnspan.learning.segments import FEATURE_COLUMNS, segment_customers
from earnspan.learning.use_cases import suggest_use_cases
from earnspan.quality.rules import USE_CASES
from earnspan.revenue.mart import compute_mart
from earnspan.sources.billing import Billing
from earnspan.sources.scratch import materialize
from earnspan.sources.sql import INVOICES
from earnspan.subscriptions.sql import SUBSCRIPTION_LINEAGE, VALID_SUBSCRIPTIONS
from tests.support import assert_same_rows, make_billing, invoice, rows_of, run_sql

JUNE = date(2025, 6, 1)


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def billing(spark, data_dir) -> Billing:
    return Billing.from_folder(spark, data_dir)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positives = is_positive.sum()
    u_statistic = scores.rank()[is_positive].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / n_positives / (len(scores) - n_positives)


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (queries.cancellation_risk, "risk"),
        (queries.mrr_forecast, "forecast_usd"),
        (queries.customer_segments, "segment"),
        (queries.use_case_prediction, "predicted_use_case"),
        (queries.invoice_anomaly_scores, "anomaly_score"),
        (queries.customer_lifetime_value, "lifetime_value_usd"),
    ],
)
def test_models_handle_messy_and_empty_tables(
    spark, messy_dir, empty_dir, query, prediction
):
    predictions = to_pandas(query(spark, messy_dir))[prediction]
    assert len(predictions) > 0 and predictions.notna().all()
    assert query(spark, empty_dir).isEmpty()


class TestCancellationRisk:
    def test_meets_auc_and_calibration_thresholds_on_next_quarter(
        self, spark, data_dir
    ):
        scored = queries.cancellation_risk(spark, data_dir).toArrow()
        active_subscriptions_sql = f"""
            SELECT subscription_id,
                (status = 'cancelled' AND billed_until_date <= '2025-12-29') IS true AS cancelled
            FROM {VALID_SUBSCRIPTIONS} WHERE '2025-09-30' BETWEEN start_date AND billed_until_date"""
        assert_same_rows(
            scored.drop_columns("risk"), run_sql(data_dir, active_subscriptions_sql)
        )
        scores = scored.to_pandas()
        assert scores.risk.between(0, 1).all()
        assert compute_roc_auc(scores.risk, scores.cancelled) > 0.72
        assert abs(scores.risk.mean() - scores.cancelled.mean()) < 0.05

    def test_features_do_not_leak_post_cutoff_data(self, billing):
        cutoff = date(2025, 6, 30)
        extended_end = F.expr(
            f"if(billed_until_date >= '{cutoff}', billed_until_date + 500, NULL)"
        )
        perturbed = billing.replacing(
            invoices=billing.invoices.where(f"invoice_date <= '{cutoff}'"),
            subscriptions=billing.subscriptions.withColumns(
                {
                    "status": F.reverse("status"),
                    "billed_until_date": F.coalesce(extended_end, "billed_until_date"),
                }
            ),
        )
        assert_same_rows(
            *[
                build_labelled_features(b, cutoff).drop("cancelled")
                for b in (billing, perturbed)
            ]
        )


class TestForecast:
    @pytest.mark.parametrize(("scale", "most"), [("sf0.01", 1.25), ("sf0.1", 0.8)])
    def test_error_is_bounded_relative_to_naive_baseline(
        self, spark, sample_data, scale, most
    ):
        billing = Billing.from_folder(spark, str(sample_data / scale))
        mart = materialize(compute_mart(billing), "mart")
        june_mrr = mart.where(f"month = '{JUNE}'").drop("month")
        forecasts = to_pandas(
            forecast_series(mart, JUNE).join(june_mrr, ["use_case", "country"], "left")
        )
        actual = forecasts.actual_usd.astype(float)
        baseline = forecasts.mrr_usd.astype(float).fillna(0)
        assert (forecasts.forecast_usd - actual).abs().sum() <= most * (
            baseline - actual
        ).abs().sum()

    def test_post_cutoff_data_only_populates_actuals(self, billing):
        mart = materialize(compute_mart(billing), "mart")
        history = mart.where(f"month <= '{JUNE}'")
        forecast = forecast_series(mart, JUNE)
        history_only_forecast = forecast_series(history, JUNE)
        assert_same_rows(
            forecast.drop("actual_usd"), history_only_forecast.drop("actual_usd")
        )
        assert (
            forecast.count()
            == 6 * history.select("use_case", "country").dropna().distinct().count()
        )
        joined = forecast.join(mart, ["month", "use_case", "country"], "left")
        assert joined.where("actual_usd <> coalesce(mrr_usd, 0)").isEmpty()


class TestSegments:
    def test_clusters_are_compact_and_match_nearest_centroid(self, spark, data_dir):
        segmented = queries.customer_segments(spark, data_dir).toArrow()
        features_sql = f"""
            SELECT customer_id, count(*) AS n_invoices, sum(amount_usd) AS billed_usd,
                (max(billing_start_date) - min(billing_start_date))::INT AS tenure_days
            FROM {INVOICES}
            WHERE amount_usd > 0 AND billing_start_date IS NOT NULL AND customer_id IS NOT NULL
            GROUP BY ALL"""
        assert_same_rows(
            segmented.drop_columns("segment"), run_sql(data_dir, features_sql)
        )

        customers = segmented.to_pandas()
        log_features = np.log1p(
            customers[list(FEATURE_COLUMNS)].astype(float).to_numpy()
        )
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        centroids = np.array(
            [points[customers.segment == n].mean(axis=0) for n in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert ((points - centroids[customers.segment]) ** 2).sum() < 0.3 * (
            points**2
        ).sum()
        assert (squared_distances.argmin(axis=1) == customers.segment).mean() > 0.98
        assert list(centroids[:, 1]) == sorted(centroids[:, 1])

    def test_three_price_tiers_populate_all_five_segments(self, spark):
        amounts = [
            f"{price}.{cents:02d}" for price in (100, 1000, 9000) for cents in range(40)
        ]
        invoices = [
            invoice("2024-01-01", None, usd, customer_id=usd) for usd in amounts
        ]
        segmented = segment_customers(make_billing(spark, invoices=invoices).invoices)
        assert set(to_pandas(segmented).segment) == {0, 1, 2, 3, 4}

    def test_assigns_one_segment_per_distinct_point_when_fewer_than_k(self, spark):
        amounts = {"a": "10", "b": "10", "c": "900"}
        invoices = [
            invoice("2024-01-01", None, usd, customer_id=c)
            for c, usd in amounts.items()
        ]
        segmented = segment_customers(make_billing(spark, invoices=invoices).invoices)
        assert rows_of(segmented.select("customer_id", "segment")) == [
            ("a", 0),
            ("b", 0),
            ("c", 1),
        ]


class TestUseCases:
    def test_beats_majority_class_baseline_without_label_leakage(self, billing):
        predictions = suggest_use_cases(billing.schools)
        schools = to_pandas(predictions)
        digests = schools.school_id.map(
            lambda school_id: sha256(school_id.encode()).hexdigest()
        )
        assert (schools.held_out == (digests < "3")).all()
        held_out = schools[schools.held_out & schools.known_use_case.notna()]
        accuracy = (held_out.predicted_use_case == held_out.known_use_case).mean()
        assert (
            accuracy > held_out.known_use_case.value_counts(normalize=True).max() + 0.25
        )

        relabelled = F.expr(
            f"if(sha2(school_id, 256) < '3', '{USE_CASES[0]}', use_case)"
        )
        relabelled_predictions = suggest_use_cases(
            billing.schools.withColumn("use_case", relabelled)
        )
        assert_same_rows(
            relabelled_predictions.drop("known_use_case"),
            predictions.drop("known_use_case"),
        )

    def test_known_use_case_requires_same_accepted_label_on_all_rows(self, spark):
        first, second = USE_CASES[:2]
        labels = {
            "a": [first, first],
            "b": [first, second],
            "c": [first, None],
            "d": ["other"],
        }
        schools = [
            {"school_id": s, "use_case": label} for s in labels for label in labels[s]
        ]
        predictions = suggest_use_cases(make_billing(spark, schools=schools).schools)
        known_labels = rows_of(predictions.select("school_id", "known_use_case"))
        assert known_labels == [("a", first), ("b", None), ("c", None), ("d", None)]


@pytest.mark.parametrize(
    ("aspect", "column", "corrupted"),
    [
        ("amount", "amount_usd", "amount_usd * 30"),
        ("period", "billing_end_date", "billing_start_date - 20"),
        ("timing", "invoice_date", "invoice_date - 300"),
    ],
)
def test_injected_anomalies_score_highest_with_correct_main_aspect(
    billing, aspect, column, corrupted
):
    # Inject an anomaly into about one in 200 invoices.
    is_injected = "pmod(hash(invoice_id), 200) = 0"
    invoices = billing.invoices.withColumn(
        column, F.expr(f"if({is_injected}, {corrupted}, {column})")
    )
    scored = score_invoices(billing.replacing(invoices=invoices))
    scores = to_pandas(scored.withColumn("planted", F.expr(is_injected)))
    assert len(scores) == invoices.count()
    assert compute_roc_auc(scores.anomaly_score, scores.planted) > 0.93
    assert (scores.main_aspect[scores.planted] == aspect).mean() > 0.9


class TestLifetimeValue:
    @pytest.fixture(scope="class", params=["sf0.01", "sf0.1"])
    @staticmethod
    def scale(request) -> str:
        return request.param

    @pytest.fixture(scope="class")
    @staticmethod
    def backtest(spark, sample_data, scale) -> pd.DataFrame:
        """Return 2025 predictions as of 2024-12-31 with actual billings and a run-rate baseline."""
        data_dir = str(sample_data / scale)
        estimates = estimate_lifetime_values(
            Billing.from_folder(spark, data_dir), date(2024, 12, 31), 12
        )
        predictions = estimates.selectExpr(
            "customer_id", "double(expected_remaining_usd) AS expected"
        )
        run_rate_sql = f"""
            SELECT customer_id,
                sum(365 * amount_usd / (billing_end_date - billing_start_date + 1)) AS unchanged
            FROM {INVOICES} WHERE '2024-12-31' BETWEEN billing_start_date AND billing_end_date
            GROUP BY ALL"""
        actuals_sql = f"""
            SELECT customer_id, sum(amount_usd)::DOUBLE AS actual
            FROM {INVOICES} NATURAL JOIN ({SUBSCRIPTION_LINEAGE})
            WHERE root_start_date < '2025-01-01' AND year(billing_start_date) = 2025 GROUP BY ALL"""
        actual, baseline = (
            run_sql(data_dir, sql).to_pandas() for sql in (actuals_sql, run_rate_sql)
        )
        return (
            to_pandas(predictions)
            .merge(actual, how="left")
            .merge(baseline, how="left")
            .fillna(0)
        )

    def test_next_year_total_is_within_fifteen_percent(self, backtest):
        assert backtest.expected.sum() == pytest.approx(backtest.actual.sum(), rel=0.15)

    def test_halves_squared_error_of_run_rate_baseline(self, backtest):
        errors = (
            backtest[["expected", "unchanged"]]
            .sub(backtest.actual, axis=0)
            .pow(2)
            .sum()
        )
        assert errors.expected < 0.5 * errors.unchanged

    def test_is_robust_to_high_price_and_outlier_end_date(self, spark):
        def make_monthly_invoices(
            customer_id: str, price: str, last_end_date: str = "2024-06-30"
        ) -> list:
            end_dates = ["2024-03-31", "2024-04-30", "2024-05-31", last_end_date]
            return [
                invoice(
                    f"2024-0{month}-01",
                    end_date,
                    price,
                    customer_id=customer_id,
                    subscription_id=customer_id,
                )
                for month, end_date in enumerate(end_dates, 3)
            ]

        invoices = [
            row for n in range(20) for row in make_monthly_invoices(str(n), "100")
        ]
        invoices += make_monthly_invoices("large", "1000") + make_monthly_invoices(
            "stray", "100", "2099-12-31"
        )
        term = {
            "status": "active",
            "start_date": "2024-03-01",
            "billed_until_date": "2024-06-30",
        }
        subscriptions = [
            {"subscription_id": row["subscription_id"], **term} for row in invoices
        ]
        billing = make_billing(spark, invoices=invoices, subscriptions=subscriptions)
        estimates = to_pandas(
            estimate_lifetime_values(billing, date(2024, 6, 30))
        ).set_index("customer_id")
        assert estimates.monthly_run_rate_usd[["0", "large", "stray"]].tolist() == [
            100,
            1000,
            100,
        ]
        assert (
            estimates.lifetime_value_usd["stray"] == estimates.lifetime_value_usd["0"]
        )

    def test_churned_customer_has_no_remaining_value(self, spark):
        start_dates = [date(2024, 1, 1) + timedelta(30 * n) for n in range(6)]
        term = {"start_date": "2024-01-01", "billed_until_date": "2024-06-28"}
        statuses = ("active", "cancelled")
        billing = make_billing(
            spark,
            subscriptions=[
                {"subscription_id": s, "status": s, **term} for s in statuses
            ],
            invoices=[
                invoice(
                    str(day),
                    str(day + timedelta(29)),
                    "10",
                    customer_id=s,
                    subscription_id=s,
                )
                for s in statuses
                for day in start_dates
            ],
        )
        active, churned = sorted(
            estimate_lifetime_values(billing, date(2024, 6, 28), 12).collect()
        )
        assert (churned.running_subscriptions, churned.lifetime_value_usd) == (0, 60)
        assert (
            active.running_subscriptions == 1
            and 0 < active.expected_remaining_usd < 120
        )
