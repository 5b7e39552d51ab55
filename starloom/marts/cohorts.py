"""The retention mart: repeat orders by cohort, defined by each customer's first order month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.decimals import MONEY_TOTAL, money_sum_or_zero, percent
from starloom.model import CUSTOMER, DATE
from starloom.runtime import pin_with_metrics
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.schema import Star

COHORT_MART = Table("marts", "mart_customer_cohorts")


def customer_cohorts(star: Star) -> DataFrame:
    """Compute monthly activity per cohort up to the latest month overall, including inactive ones.

    Facts are pre-aggregated by customer and month, so even the largest customer has few rows.
    """
    month = "year(full_date) * 12 + month(full_date) - 1 AS month"
    facts = star.join({DATE: [month], CUSTOMER: ["customer_id"]}).dropna(
        subset="customer_id"
    )
    monthly = facts.groupBy("customer_id", "month").agg(F.sum("sales").alias("sales"))
    monthly = monthly.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    activity, latest = pin_with_metrics(
        monthly.groupBy("cohort", "month").agg(
            count("*").alias("active_customers"),
            money_sum_or_zero("sales").alias("revenue"),
        ),
        month=expr("coalesce(max(month), 0)"),
    )
    month_spine = activity.filter("month = cohort").selectExpr(
        "cohort",
        "active_customers AS cohort_size",
        f"explode(sequence(cohort, {latest['month']})) AS month",
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    return (
        month_spine.join(activity, ["cohort", "month"], "left")
        .fillna(0)
        .select(
            expr("make_date(cohort div 12, cohort % 12 + 1, 1) AS cohort_month"),
            expr("month - cohort AS months_since"),
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            "revenue",
            F.sum("revenue")
            .over(cumulative_window)
            .cast(MONEY_TOTAL)
            .alias("running_revenue"),
        )
    )


def mart_customer_cohorts(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish the mart of monthly customer retention and revenue by cohort."""
    cohorts = customer_cohorts(Star.from_folder(spark, data_dir))
    return (target or Warehouse.scratch(spark)).store(COHORT_MART, cohorts)
