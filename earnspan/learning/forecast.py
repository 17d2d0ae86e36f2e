"""Forecast the mart's time series with a damped blend of per-series and overall recent trends."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.functions.calendars import date_literal, months_diff
from earnspan.functions.money import round_to_cents_or_zero
from earnspan.operators.rows import with_exploded_column
from earnspan.revenue.attribution import DIMENSIONS

_TREND_MONTHS = 12
# Candidate (series trend weight, damping factor) pairs evaluated by backtesting.
_PARAM_GRID = tuple(product((0.0, 0.25, 0.5, 0.75, 1.0), (0.6, 0.7, 0.8, 0.9, 0.95)))
_NUM_BACKTESTS = 6


def forecast_series(mart: DataFrame, cutoff: date, horizon: int = 6) -> DataFrame:
    """Return forecasts and actuals for the ``horizon`` months after the month of ``cutoff``.

    The model uses revenue per day to normalize for month length. Each series is extrapolated from
    its last value using its median monthly change over the past year; the median is robust to price
    increases and outlier invoices. Small series are noisy, so this trend is blended with the trend
    implied by the overall growth rate. The trend is damped for each additional month ahead.

    The blend weight and damping factor are selected by grid search to minimize absolute error in
    rolling-origin backtests, all of which end by ``cutoff``.
    """
    origin = date_literal(cutoff.replace(day=1))
    backtest_origins = F.array(
        *[F.add_months(origin, -horizon - lag) for lag in range(_NUM_BACKTESTS)]
    )
    backtest_inputs = _build_forecast_inputs(
        mart.filter(F.col("month") <= origin), backtest_origins, horizon
    )
    abs_errors = [
        F.abs(_forecast(*params) - F.col("actual_usd")) for params in _PARAM_GRID
    ]
    total_errors = [F.round(F.sum(abs_error), 2) for abs_error in abs_errors]
    _, best_params = min(
        zip(
            [error or 0 for error in backtest_inputs.agg(*total_errors).first()],
            _PARAM_GRID,
        )
    )
    return _build_forecast_inputs(mart, F.array(origin), horizon).select(
        "month",
        *DIMENSIONS,
        "actual_usd",
        _forecast(*best_params).alias("forecast_usd"),
    )


def _build_forecast_inputs(mart: DataFrame, origins: Column, horizon: int) -> DataFrame:
    """Build point-in-time model inputs and actuals for each origin, series and forecast month."""
    offset = F.col("offset")
    mrr = F.col("mrr_usd")
    rates = F.col("rates")
    daily_rate = F.coalesce(
        mrr.cast("double") / F.dayofmonth(F.last_day("month")), F.lit(0.0)
    )
    historical_rates = [
        F.sum(F.when(offset == i, daily_rate).otherwise(0))
        for i in range(-_TREND_MONTHS, 1)
    ]
    actuals = [F.max(F.when(offset == i, mrr)) for i in range(1, horizon + 1)]
    sorted_deltas = F.sort_array(
        F.array(*[rates[i + 1] - rates[i] for i in range(_TREND_MONTHS)])
    )
    median_delta = (
        sorted_deltas[(_TREND_MONTHS - 1) // 2] + sorted_deltas[_TREND_MONTHS // 2]
    ) / 2
    series = (
        with_exploded_column(mart.dropna(subset=list(DIMENSIONS)), "origin", origins)
        .withColumn("offset", months_diff(F.col("origin"), F.col("month")))
        .groupBy("origin", *DIMENSIONS)
        .agg(
            F.min(offset).alias("offset"),
            F.array(*historical_rates).alias("rates"),
            F.array(*actuals).alias("actual"),
        )
        .filter(offset <= 0)
        .withColumns({"level": rates[_TREND_MONTHS], "step": median_delta})
    )
    overall_growth = F.coalesce(
        F.try_divide(F.sum("step"), F.sum(F.abs("level"))), F.lit(0.0)
    )
    growth_by_origin = series.groupBy("origin").agg(
        overall_growth.alias("common_growth")
    )
    series_with_growth = series.join(F.broadcast(growth_by_origin), "origin")
    return with_exploded_column(
        series_with_growth, "ahead", F.sequence(F.lit(1), F.lit(horizon))
    ).withColumns(
        {
            "month": F.add_months("origin", "ahead"),
            "actual_usd": round_to_cents_or_zero(F.col("actual")[F.col("ahead") - 1]),
        }
    )


def _forecast(series_weight: float, damping: float) -> Column:
    level = F.col("level")
    trend = series_weight * F.col("step") + (1 - series_weight) * level * F.col(
        "common_growth"
    )
    damped_steps = damping * (1 - damping ** F.col("ahead")) / (1 - damping)
    daily_rate = F.greatest(level + trend * damped_steps, F.least(level, F.lit(0.0)))
    return daily_rate * F.dayofmonth(F.last_day("month"))
