"""Order-level classifier for suspected fraud."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.model import ORDER_TIME
from starloom.models.training import (
    FIRST_SCORED_YEAR,
    evaluate_classifier,
    fit_and_save,
    predict,
    positive_class_probability,
)
from starloom.reporting import report
from starloom.runtime import pin
from starloom.sources.warehouse import Warehouse
from starloom.staging.lines import read_staged

FRAUD_STATUS = "SUSPECTED_FRAUD"

# Candidate features, aggregated over an order's lines. Feature selection validates on the last
# training year. The margin is binned in steps of 0.05, with negative margins clipped to zero.
ORDER_FEATURES = {
    "payment": "min(type)",
    "channel": "min(sales_channel)",
    "mode": "min(shipping_mode)",
    "market": "min(market)",
    "segment": "min(customer_segment)",
    "size": "string(least(count(*), 5))",
    "weekday": f"string(weekday(min({ORDER_TIME})))",
    "quarter_of_day": f"string(hour(min({ORDER_TIME})) div 6)",
    "margin": """
        rint(greatest(avg(if(abs(order_item_profit_ratio) <= 1, order_item_profit_ratio, NULL)), 0)
             * 20) / 2""",
}


def build_labelled_orders(staged: DataFrame) -> DataFrame:
    """Aggregate timestamped lines into orders with features, a label and the earliest line's year."""
    return (
        staged.dropna(subset=["order_id", ORDER_TIME])
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.expr(f"max(int(order_status = '{FRAUD_STATUS}')) AS label"),
            F.expr(f"year(min({ORDER_TIME})) AS year"),
            *(F.expr(expr).alias(name) for name, expr in ORDER_FEATURES.items()),
        )
    )


def score_fraud(
    target: Warehouse, staged: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Fit and save a logistic regression on earlier years' orders, then score later orders."""
    orders = pin(build_labelled_orders(staged))
    is_scoring_year = col("year") >= first_scored_year
    model_path = fit_and_save(
        target,
        "suspected_fraud",
        LogisticRegression(),
        orders.filter(~is_scoring_year),
        ORDER_FEATURES,
    )
    scored = predict(model_path, orders.filter(is_scoring_year))
    scored = pin(
        scored.select(
            "order_id",
            "line_count",
            "label",
            positive_class_probability().alias("score"),
        )
    )
    report("suspected fraud model", stored=model_path, **evaluate_classifier(scored))
    return scored


def suspected_fraud_model(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Score recent orders for suspected fraud so the highest-risk ones can be reviewed first."""
    return score_fraud(target or Warehouse.scratch(spark), read_staged(spark, data_dir))
