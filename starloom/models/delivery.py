"""Delivery outcome models that use only features available at order time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when

from starloom.model import ORDER_TIME
from starloom.models.training import (
    FIRST_SCORED_YEAR,
    evaluate_classifier,
    fit_and_save,
    predict,
    positive_class_probability,
)
from starloom.reporting import report
from starloom.runtime import pin, pin_with_metrics
from starloom.sources.warehouse import Warehouse
from starloom.staging.lines import read_staged

# Candidate features available at order time. Feature selection validates on the last training year.
ORDER_TIME_FEATURES = {
    "mode": "shipping_mode",
    "schedule": "string(days_for_shipment_scheduled)",
    "unscheduled_mode": "if(days_for_shipment_scheduled IS NULL, shipping_mode, NULL)",
    "region": "order_region",
    "country": "order_country",
    "market": "market",
    "segment": "customer_segment",
    "department": "department_name",
    "payment": "type",
    "channel": "sales_channel",
    "quarter_of_day": f"string(hour({ORDER_TIME}) div 6)",
    "month": f"string(month({ORDER_TIME}))",
    "weekday": f"string(weekday({ORDER_TIME}))",
}


def _split_train_and_score(
    staged: DataFrame, first_scored_year: int, *outcome_exprs: str
) -> tuple[DataFrame, DataFrame]:
    """Build features for lines with an order time and split them into training and scoring sets."""
    lines = pin(
        staged.filter(f"{ORDER_TIME} IS NOT NULL").selectExpr(
            "order_item_id",
            f"year({ORDER_TIME}) AS year",
            *outcome_exprs,
            *(f"{expr} AS {name}" for name, expr in ORDER_TIME_FEATURES.items()),
        )
    )
    is_scoring_year = col("year") >= first_scored_year
    return lines.filter(~is_scoring_year), lines.filter(is_scoring_year).dropna(
        subset="order_item_id"
    )


def score_late_deliveries(
    target: Warehouse, staged: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Fit and save a late-delivery logistic regression on earlier years, then score later years."""
    label_expr = "if(late_delivery_risk IN (0, 1), late_delivery_risk, NULL) AS label"
    train_df, scoring_df = _split_train_and_score(staged, first_scored_year, label_expr)
    model_path = fit_and_save(
        target, "late_delivery", LogisticRegression(), train_df, ORDER_TIME_FEATURES
    )
    scored = predict(model_path, scoring_df)
    scored = pin(
        scored.select(
            "order_item_id", "label", positive_class_probability().alias("score")
        )
    )
    report("late delivery model", stored=model_path, **evaluate_classifier(scored))
    return scored


def predict_shipping_days(
    target: Warehouse, staged: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Fit and save a shipping-days linear regression on earlier years, then score later years."""
    outcome_exprs = (
        "days_for_shipping_real AS label",
        "days_for_shipment_scheduled AS scheduled_days",
    )
    train_df, scoring_df = _split_train_and_score(
        staged, first_scored_year, *outcome_exprs
    )
    model_path = fit_and_save(
        target, "shipping_days", LinearRegression(), train_df, ORDER_TIME_FEATURES
    )
    predictions = predict(model_path, scoring_df).selectExpr(
        "order_item_id",
        "scheduled_days",
        "label AS real_days",
        "greatest(prediction, 0D) AS predicted_days",
    )
    abs_error = F.abs(col("predicted_days") - col("real_days"))
    predictions, metrics = pin_with_metrics(
        predictions,
        model_error_days=avg(when(isnotnull("scheduled_days"), abs_error)),
        schedule_error_days=F.expr("avg(abs(double(scheduled_days) - real_days))"),
    )
    report("shipping days model", stored=model_path, **metrics)
    return predictions


def late_delivery_model(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Predict the probability of late delivery for each recent order line."""
    return score_late_deliveries(
        target or Warehouse.scratch(spark), read_staged(spark, data_dir)
    )


def shipping_days_model(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Predict shipping days for each recent order line to improve on scheduled delivery dates."""
    return predict_shipping_days(
        target or Warehouse.scratch(spark), read_staged(spark, data_dir)
    )
