"""Profiling of late-arriving order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, min_by

from starloom.functions.decimals import percent
from starloom.model import ORDER_TIME
from starloom.operators.joins import union_by_name
from starloom.sources.tables import read_extract


def arrival_lags(extract: DataFrame) -> DataFrame:
    """Count rows by days from order to arrival, separately for first and re-sent records.

    Re-sent counts are the total minus first arrivals, which avoids a join on item id and skew from
    frequently re-sent items. The windows process one row per kind and lag.
    """
    with_lag = extract.withColumn("lag_days", datediff("received_at", ORDER_TIME))
    by_item = with_lag.filter("order_item_id IS NOT NULL").groupBy("order_item_id")
    first_lags = by_item.agg(min_by("lag_days", "source_row").alias("lag_days"))
    indicators = union_by_name(
        [
            with_lag.selectExpr(
                "lag_days", "1 AS delivered", "int(order_item_id IS NULL) AS firsts"
            ),
            first_lags.selectExpr("lag_days", "1 AS firsts"),
        ]
    )
    by_lag = indicators.groupBy("lag_days").agg(
        expr("sum(firsts) AS first"), expr("sum(delivered) - sum(firsts) AS resent")
    )
    by_kind = by_lag.unpivot("lag_days", ["first", "resent"], "kind", "row_count")
    counts = by_kind.filter("row_count > 0")
    known_lag_count = "if(lag_days IS NULL, NULL, row_count)"
    cumulative = counts.selectExpr(
        "*",
        f"sum({known_lag_count}) OVER (PARTITION BY kind ORDER BY lag_days NULLS FIRST) AS arrived",
        f"sum({known_lag_count}) OVER (PARTITION BY kind) AS expected",
    )
    arrived_pct = percent("arrived", "expected", places=2).alias("arrived_pct")
    return cumulative.select("kind", "lag_days", "row_count", arrived_pct)


def profile_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag to size the lookback window for incremental loads."""
    return arrival_lags(read_extract(spark, data_dir))
