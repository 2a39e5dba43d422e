"""Evaluate the models on held-out data."""

import datetime
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.functions.status import PAID_KEYWORDS
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.models.logistic import fit_logistic, predict_probability
from tallyhouse.models.payment_risk import PaymentRiskModel
from tallyhouse.models.segments import RFM_COLUMNS, segment_customers
from tallyhouse.plans import prediction
from tallyhouse.plans._inputs import dated_sales
from tallyhouse.plans.expected import load_expected_sql
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    collect_sorted,
    collect_tuples,
)

CUTOFF = datetime.date(2025, 9, 30)
SALES_SCHEMA = "customer_id string, full_date date, total decimal(12,2), qty int, is_unpaid boolean"


def read_stored_sales(data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_expected_sql("dated_sales")).df()


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_forecast_outperforms_training_mean_baseline(spark, large_dir):
    daily_revenue = (
        read_stored_sales(large_dir)
        .groupby("full_date")
        .amount.sum()
        .asfreq("D", fill_value=0)
    )
    result = (
        prediction.revenue_forecast(spark, large_dir)
        .toPandas()
        .sort_values("full_date")
    )
    actual = result.actual.astype(float).to_numpy()
    assert actual == pytest.approx(daily_revenue["2025-10-01":"2025-12-31"].to_numpy())
    baseline_mae = np.abs(actual - daily_revenue[:"2025-09-30"].mean()).mean()
    assert np.abs(actual - result.forecast).mean() <= 0.9 * baseline_mae


@pytest.mark.parametrize(
    "stray_day", ["2022-01-01", "2020-01-24", "2005-01-24", "1900-01-01"]
)
def test_forecast_is_robust_to_early_date_outlier(spark, large_dir, stray_day):
    daily_revenue = (
        read_stored_sales(large_dir)
        .groupby("full_date")
        .amount.sum()
        .asfreq("D", fill_value=0)
    )
    outlier_df = spark.sql(f"SELECT DATE '{stray_day}', 10.00")
    sales_df = (
        dated_sales(spark, large_dir).select("full_date", "total").union(outlier_df)
    )
    result = forecast_revenue(sales_df, CUTOFF).toPandas()
    actual = result.actual.astype(float)
    baseline_mae = np.abs(actual - daily_revenue[:"2025-09-30"].mean()).mean()
    assert np.abs(actual - result.forecast).mean() <= 0.9 * baseline_mae


def test_forecast_adapts_to_level_shift(spark):
    history = [
        ("a", CUTOFF - datetime.timedelta(n), 500 if n < 200 else 100)
        for n in range(900)
    ]
    forecast_df = forecast_revenue(make_df(spark, SALES_SCHEMA, history), CUTOFF)
    assert set(collect_tuples(forecast_df, "forecast")) == {(500,)}


def test_logistic_regression_separates_classes_on_small_scale_feature(spark):
    training_df = spark.range(200).selectExpr(
        "id % 2 = 1 AS label", "id % 2 / 100 AS x"
    )
    model = fit_logistic(
        training_df, [training_df.x], training_df.label, [([0], False), ([0], True)]
    )
    low, high = sorted(
        set(
            collect_tuples(
                training_df.select(predict_probability(model, [training_df.x]))
            )
        )
    )
    assert low[0] < 0.1 and high[0] > 0.9


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_sales(
    spark,
):
    def get_expected_revenue(day):
        return [100, 100, 100, 100, 300, 50, 0][day.weekday()]

    days = [CUTOFF - datetime.timedelta(n) for n in range(800)]
    history = [
        ("a", day, Decimal(get_expected_revenue(day)))
        for day in days
        if get_expected_revenue(day)
    ]
    history += [("a", days[5], Decimal(9_000_000_000)), ("a", days[9], None)]
    future_sales = [("a", CUTOFF + datetime.timedelta(3), Decimal(77777))]

    def run_forecast(sales):
        forecast_df = forecast_revenue(make_df(spark, SALES_SCHEMA, sales), CUTOFF)
        return collect_sorted(forecast_df, "full_date", "forecast")

    predicted = run_forecast(history)
    assert all(
        value == pytest.approx(get_expected_revenue(day), rel=0.05, abs=1)
        for day, value in predicted
    )
    assert run_forecast(history + future_sales) == predicted
    assert {value for _, value in run_forecast(future_sales)} == {0}
    assert all(
        np.isfinite(value) for _, value in run_forecast([("a", CUTOFF, Decimal(-5))])
    )


def test_payment_risk_auc_exceeds_customer_unpaid_rate_baseline(spark, medium_dir):
    sales = read_stored_sales(medium_dir).dropna(subset="status").set_index("sale_id")
    sales["unpaid"] = ~sales.status.str.lower().isin(PAID_KEYWORDS)
    train = sales[sales.full_date < "2025-07-01"]
    holdout = sales[sales.full_date >= "2025-07-01"]
    unpaid_rates = train.groupby("customer_id").unpaid.mean()
    baseline = holdout.customer_id.map(unpaid_rates).fillna(train.unpaid.mean())

    scored = (
        prediction.unpaid_risk_model(spark, medium_dir).toPandas().set_index("sale_id")
    )
    assert scored.is_unpaid.to_dict() == holdout.unpaid.to_dict()
    assert area_under_roc(scored.risk, scored.is_unpaid) > area_under_roc(
        baseline, holdout.unpaid
    )
    assert scored.risk.mean() == pytest.approx(baseline.mean(), abs=0.03)


@pytest.mark.parametrize("outcomes", [[], [True], [False] * 50])
def test_payment_risk_is_valid_probability_with_degenerate_training_data(
    spark, outcomes
):
    training_rows = [("a", CUTOFF, Decimal(5), 1, outcome) for outcome in outcomes]
    model = PaymentRiskModel.fit(make_df(spark, SALES_SCHEMA, training_rows))
    edge_cases_df = make_df(
        spark,
        SALES_SCHEMA,
        [("a", CUTOFF, Decimal("-9999999999.99"), -1), ("new",), ()],
    )
    risks = collect_tuples(model.score(edge_cases_df.drop("is_unpaid")), "risk")
    assert len(risks) == 3 and all(0 <= risk <= 1 for (risk,) in risks)


def test_segments_are_compact_and_match_nearest_centroid(spark, medium_dir):
    segmented_df = prediction.customer_segments(spark, medium_dir)
    rfm_query = f"""
        SELECT customer_id, max(max(full_date)) OVER () - max(full_date) AS recency_days,
               count(*) AS purchases, sum(amount) AS revenue
        FROM ({load_expected_sql("dated_sales")}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    assert_matches_sql(segmented_df.drop("segment"), rfm_query, medium_dir)

    customers = segmented_df.toPandas()
    features = np.log1p(
        customers[list(RFM_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = customers.segment.to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert centroids[:, 2].argmax() == 0


@pytest.mark.parametrize(
    ("totals", "segments"),
    [([5], [0]), ([5, 5, 5], [0, 0, 0]), ([-1, None, 9], [1, 1, 0])],
)
def test_customers_with_identical_features_share_a_segment(spark, totals, segments):
    sales = [
        (str(n), CUTOFF, total and Decimal(total)) for n, total in enumerate(totals)
    ]
    actual = collect_sorted(
        segment_customers(make_df(spark, SALES_SCHEMA, sales)), "customer_id", "segment"
    )
    assert [segment for _, segment in actual] == segments
