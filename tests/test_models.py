"""Model tests: compare closed-form fits with NumPy and evaluate ML models on held-out orders."""

import logging
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from starloom.model import ORDER_TIME
from starloom.models.clusters import CLUSTER_CENTRES, cluster_customers
from starloom.models.delivery import predict_shipping_days, score_late_deliveries
from starloom.models.fraud import score_fraud
from starloom.models.training import select_features
from starloom.sql_definitions import load_definition
from starloom.staging.lines import read_staged
from tests.helpers import assert_same_rows, parametrize_jobs, make_extract, run_sql

STAGED_LINES_SQL = f"({load_definition('staged_lines')})"
RECENT_LINES_SQL = f"FROM {STAGED_LINES_SQL} WHERE order_item_id IS NOT NULL AND year({ORDER_TIME}) >= 2025"

# Expected output rows for each model, excluding the score column.
SCORED_ROWS_SQL = {
    "late_delivery_model": f"""
        SELECT order_item_id, if(late_delivery_risk IN (0, 1), late_delivery_risk, NULL)
        {RECENT_LINES_SQL}""",
    "shipping_days_model": f"""
        SELECT order_item_id, days_for_shipment_scheduled, days_for_shipping_real {RECENT_LINES_SQL}""",
    "suspected_fraud_model": f"""
        SELECT order_id, count(*), CAST(bool_or(order_status = 'SUSPECTED_FRAUD') AS INTEGER)
        FROM {STAGED_LINES_SQL} WHERE order_id IS NOT NULL AND {ORDER_TIME} IS NOT NULL
        GROUP BY order_id HAVING year(min({ORDER_TIME})) >= 2025""",
}

parametrize_learnable_inputs = pytest.mark.parametrize("input_kind", ["usual", "large"])


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(predictions):
    is_positive = predictions.label == 1
    mean_negatives_below = (
        predictions.score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    )
    return mean_negatives_below / (~is_positive).sum()


@parametrize_jobs(*SCORED_ROWS_SQL)
def test_every_recent_row_gets_a_valid_score(outcome, data_dir, job):
    predictions = outcome.result.collect()
    assert_same_rows(
        [row[:-1] for row in predictions], run_sql(data_dir, SCORED_ROWS_SQL[job])[0]
    )
    max_score = np.finfo(float).max if job == "shipping_days_model" else 1
    assert all(0 <= row[-1] <= max_score for row in predictions)


@parametrize_jobs("late_delivery_model")
@parametrize_learnable_inputs
def test_late_delivery_model_meets_auc_and_calibration_thresholds(outcome):
    predictions = to_pandas(outcome.result).dropna()
    assert area_under_roc(predictions) >= 0.75
    assert abs(predictions.score.mean() - predictions.label.mean()) <= 0.05


@parametrize_jobs("suspected_fraud_model")
@parametrize_learnable_inputs
def test_fraud_model_meets_auc_threshold(outcome):
    predictions = to_pandas(outcome.result).dropna()
    assert area_under_roc(predictions) >= (
        0.78 if predictions.label.sum() >= 200 else 0.65
    )


@parametrize_jobs("shipping_days_model")
@parametrize_learnable_inputs
def test_shipping_days_model_has_lower_mae_than_schedule(outcome):
    predictions = to_pandas(outcome.result).dropna()
    model_mae = (predictions.predicted_days - predictions.real_days).abs().mean()
    assert (
        model_mae
        <= 0.78 * (predictions.scheduled_days - predictions.real_days).abs().mean()
    )


@pytest.mark.parametrize(
    "model", [score_late_deliveries, predict_shipping_days, score_fraud]
)
def test_no_target_leakage_from_scored_rows(spark, tiny_dir, warehouse, caplog, model):
    staged_df = read_staged(spark, tiny_dir)
    entity_window = Window.partitionBy(
        "order_id" if model is score_fraud else "order_item_id"
    )
    is_training_row = year(F.min(ORDER_TIME).over(entity_window)) < 2025
    target_columns = (
        "late_delivery_risk",
        "days_for_shipping_real",
        "delivery_status",
        "order_status",
    )
    masked_df = staged_df.withColumns(
        {name: when(is_training_row, col(name)) for name in target_columns}
    )
    with caplog.at_level(logging.INFO, "starloom"):
        original_scores, masked_scores = (
            {row[0]: row[-1] for row in model(warehouse, lines_df).collect()}
            for lines_df in (staged_df, masked_df)
        )
    assert (
        original_scores == pytest.approx(masked_scores, abs=1e-6)
        and caplog.text.count("converged=True") == 2
    )


def test_feature_selection_validates_on_latest_year(spark):
    history_df = spark.range(4000).selectExpr(
        "2021 + id div 1000 AS year",
        "id % 2 AS label",
        "id % 4 AS telling",
        "id % 7 AS noise",
        "if(id < 3000, id, id + 1) % 2 AS outdated",
    )
    assert select_features(history_df, ["noise", "telling", "outdated"]) == ["telling"]


def test_single_class_training_data_produces_scores(spark, warehouse):
    lines_df = make_extract(
        spark, {}, {}, {}, {ORDER_TIME: datetime(2025, 1, 1), "shipping_mode": "Kite"}
    )
    (prediction,) = score_late_deliveries(warehouse, lines_df).collect()
    assert 0 < prediction.score < 0.5


@parametrize_jobs("customer_value_clusters")
def test_customer_rfm_metrics(outcome, data_dir):
    expected, _ = run_sql(
        data_dir,
        """SELECT customer_sk, max(max(full_date)) OVER () - max(full_date),
                  count(DISTINCT order_id), coalesce(sum(sales), 0)
           FROM wh_fact_orders JOIN wh_dim_date USING (date_id)
           WHERE customer_sk IS NOT NULL GROUP BY customer_sk""",
    )
    clustered_rows = outcome.result.collect()
    assert_same_rows([row[:-1] for row in clustered_rows], expected)
    assert {row.cluster for row in clustered_rows} <= set(range(5))


@parametrize_jobs("customer_value_clusters")
@parametrize_learnable_inputs
def test_clusters_have_low_inertia_and_match_stored_centroids(outcome):
    customers = to_pandas(outcome.result)
    features = pd.DataFrame(
        {
            "log_orders": np.log1p(customers.order_count),
            "log_revenue": np.log1p(customers.revenue.astype(float).clip(lower=0)),
            "recency_days": customers.recency_days,
        }
    )

    def assign_clusters(points, centroids):
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        return centroids.index[distances.argmin(axis=1)]

    standardized = (features - features.mean()) / features.std(ddof=0)
    by_cluster = standardized.groupby(customers.cluster)
    inertia = ((standardized - by_cluster.transform("mean")) ** 2).to_numpy().sum()
    assert inertia <= 0.35 * (standardized**2).to_numpy().sum()
    assert (
        assign_clusters(standardized, by_cluster.mean()) == customers.cluster
    ).mean() >= 0.95

    stored_model = to_pandas(outcome.warehouse.read(CLUSTER_CENTRES)).pivot(
        index="cluster", columns="feature"
    )
    rescaled = (features - stored_model["mean"].iloc[0]) / stored_model[
        "deviation"
    ].iloc[0]
    assert (
        assign_clusters(rescaled, stored_model["centre"]) == customers.cluster
    ).all()


def test_identical_customers_share_a_cluster(spark, warehouse):
    customers_df = spark.range(3).selectExpr(
        "id", "0 AS recency_days", "1L AS order_count", "0.1 AS revenue"
    )
    assert {
        row.cluster for row in cluster_customers(warehouse, customers_df).collect()
    } == {0}


@parametrize_jobs("discount_margin_fit")
def test_discount_margin_fit(outcome, data_dir):
    groups, _ = run_sql(
        data_dir,
        """SELECT department_name, category_name, list([discount_rate, profit_ratio])
           FROM wh_fact_orders JOIN wh_dim_product USING (product_sk)
           WHERE profit_ratio IS NOT NULL AND discount_rate BETWEEN 0 AND 1 GROUP BY ALL""",
    )
    fits = {row[:2]: row[2:] for row in outcome.result.collect()}
    assert len(fits) == len(groups)
    for *key, points in groups:
        x, y = np.array(points, dtype=float).T
        slope = intercept = r_squared = break_even = None
        if np.ptp(x):
            slope, intercept = np.polyfit(x, y, 1)
            r_squared = np.corrcoef(x, y)[0, 1] ** 2 if np.ptp(y) else None
            break_even = -intercept / slope if slope < -1e-12 else None
        expected = np.array(
            [len(x), slope, intercept, r_squared, break_even], dtype=float
        )
        np.testing.assert_allclose(
            np.array(fits[tuple(key)], dtype=float), expected, 1e-9, 1e-9
        )


@parametrize_jobs("market_revenue_forecast")
def test_market_revenue_forecast(outcome, data_dir):
    monthly_rows, _ = run_sql(
        data_dir,
        f"""SELECT market, year(full_date) * 12 + month(full_date) - 1, coalesce(sum(sales), 0)
            FROM ({load_definition("dated_market_facts")}) GROUP BY ALL""",
    )
    revenue_by_market = defaultdict(dict)
    for market, month, revenue in monthly_rows:
        revenue_by_market[market][month] = float(revenue)
    forecasts = {row[:3]: row[3:] for row in outcome.result.collect()}
    assert len(forecasts) == 6 * len(revenue_by_market)
    for market, revenue_by_month in revenue_by_market.items():
        history = np.arange(
            min(row[1] for row in monthly_rows), max(row[1] for row in monthly_rows) + 1
        )
        design_matrix = np.column_stack(
            [history - history[0], np.eye(12)[history % 12]]
        )
        trend, *levels = np.linalg.lstsq(
            design_matrix, [revenue_by_month.get(month, 0) for month in history]
        )[0]
        for month in history[-1] + np.arange(1, 7):
            expected = (
                len(history),
                levels[month % 12] + trend * (month - history[0]),
                trend,
            )
            assert forecasts[market, month // 12, month % 12 + 1] == pytest.approx(
                expected, abs=1e-5
            )
