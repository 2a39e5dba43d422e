"""Daily revenue forecasting from trend and weekly and yearly seasonality.

Spark aggregates the facts to one row per calendar day. Two models are fitted to that small time
series, and the one with the lower error on a holdout of the most recent days makes the forecast.
"""

import datetime
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_amounts, or_zero
from tallyhouse.workspace import materialize

HORIZON_DAYS = 92

# Maps (historical dates, historical revenue, forecast dates) to predicted revenue.
Model = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Days whose log-scale residual exceeds this are downweighted as outliers.
_HUBER_DELTA = 0.2
# Shrinks coefficients with little or no supporting history towards zero.
_RIDGE_PENALTY = 0.5
_IRLS_ITERATIONS = 30
# A day is non-trading if the 14-day window before or after it has less than `_TRADING_SHARE` of
# the typical sales count.
_FORTNIGHT_DAYS = 14
_TRADING_SHARE = 0.05
_RECENT_WEEKS = 8


def forecast_revenue(
    sales: DataFrame, trained_through: datetime.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``actual`` and ``forecast`` revenue for the ``horizon`` days after ``trained_through``.

    The forecast estimates a typical day, so it is robust to occasional outlier totals. It also
    ignores long inactive periods and isolated sales within them, such as those with a mistyped
    year. It trains only on sales up to ``trained_through``, and is 0 if there are none.
    """
    aggregates = sum_amounts("total").alias("actual"), F.count("*").alias("sales")
    daily = materialize(sales.groupBy("full_date").agg(*aggregates), "days")
    history = (
        daily.filter(F.col("full_date") <= trained_through.isoformat())
        .select("full_date", F.col("actual").cast("double"), "sales")
        .toArrow()
    )
    forecast_dates = np.datetime64(trained_through) + np.arange(1, horizon + 1)
    predicted = np.zeros(horizon)
    if history.num_rows:
        sale_dates = history["full_date"].to_numpy()
        days = np.arange(sale_dates.min(), np.datetime64(trained_through) + 1)
        day_offsets = (sale_dates - days[0]).astype(int)
        revenue, counts = (
            np.bincount(day_offsets, history[c], len(days)) for c in ("actual", "sales")
        )
        trading_mask = _is_trading(counts)
        days, revenue = days[trading_mask], revenue[trading_mask]
        predicted = _select_best_model(days, revenue, horizon)(
            days, revenue, forecast_dates
        )
    forecast = sales.sparkSession.createDataFrame(
        pa.table({"full_date": forecast_dates, "forecast": predicted})
    )
    return forecast.join(daily, "full_date", "left").select(
        "full_date", or_zero("actual").alias("actual"), "forecast"
    )


def _is_trading(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the days in active trading periods, given consecutive daily sales counts."""
    rolling_sums = np.convolve(counts, np.ones(_FORTNIGHT_DAYS))
    before = rolling_sums[: len(counts)]
    after = rolling_sums[_FORTNIGHT_DAYS - 1 :].copy()
    # Do not treat the truncated windows at the end of the history as inactivity.
    after[1 - _FORTNIGHT_DAYS :] = np.inf
    activity = np.minimum(before, after)
    median_activity = np.quantile(activity, 0.5, weights=counts, method="inverted_cdf")
    return activity >= _TRADING_SHARE * median_activity


def _select_best_model(
    days: np.ndarray, revenue: np.ndarray, holdout_days: int
) -> Model:
    """Return the model with the lowest error on a trailing holdout of at most half the history."""
    split = max(len(days) - holdout_days, (len(days) + 1) // 2)

    def compute_holdout_error(model: Model) -> float:
        return np.abs(
            model(days[:split], revenue[:split], days[split:]) - revenue[split:]
        ).sum()

    return min(
        _predict_huber_regression, _predict_weekday_median, key=compute_holdout_error
    )


def _predict_weekday_median(
    days: np.ndarray, revenue: np.ndarray, coming: np.ndarray
) -> np.ndarray:
    """Predict the median of each weekday's latest values, or of all days for an unseen weekday."""
    by_weekday = (revenue[days.astype(int) % 7 == weekday] for weekday in range(7))
    medians = [
        np.median(values[-_RECENT_WEEKS:] if len(values) else revenue)
        for values in by_weekday
    ]
    return np.array(medians)[coming.astype(int) % 7]


def _build_design_matrix(days: np.ndarray, reference_date: np.datetime64) -> np.ndarray:
    """Build one row per day: intercept, years since ``reference_date``, one-hot weekday and month."""
    years = (days - reference_date).astype(float) / 365.25
    weekday = np.eye(7)[days.astype(int) % 7]
    month = np.eye(12)[days.astype("datetime64[M]").astype(int) % 12]
    return np.column_stack([np.ones(len(days)), years, weekday, month])


def _predict_huber_regression(
    days: np.ndarray, revenue: np.ndarray, coming: np.ndarray
) -> np.ndarray:
    """Fit a Huber regression to log revenue and predict revenue for the dates in ``coming``."""
    features = _build_design_matrix(days, days[-1])
    log_revenue = np.log1p(revenue.clip(min=0))
    ridge = np.diag([0] + [_RIDGE_PENALTY] * (features.shape[1] - 1))
    weights = np.ones(len(days))
    for _ in range(_IRLS_ITERATIONS):
        weighted = features.T * weights
        coefficients = np.linalg.solve(
            weighted @ features + ridge, weighted @ log_revenue
        )
        weights = _HUBER_DELTA / np.abs(log_revenue - features @ coefficients).clip(
            min=_HUBER_DELTA
        )
    return np.expm1(
        (_build_design_matrix(coming, days[-1]) @ coefficients).clip(
            0, log_revenue.max() + 1
        )
    )
