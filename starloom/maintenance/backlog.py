"""Report the incremental load backlog of each target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, expr

from starloom.operators.joins import union_by_name
from starloom.operators.ordered import Ordered, running_sum
from starloom.sources.tables import read_extract, read_table


def load_backlog(runs: DataFrame, extract: DataFrame) -> DataFrame:
    """Return each target table's watermark, unsuccessful run count and pending row count.

    Watermarks and delivery counts are sorted together, newest first, so the running sum at each
    watermark is the number of rows received after it. A table without a watermark sorts last and
    has every row pending.
    """
    watermarks = runs.groupBy("target_table").agg(
        expr("max(high_water) FILTER (WHERE run_status = 'succeeded') AS moment"),
        expr("count_if(run_status != 'succeeded') AS unfinished_runs"),
    )
    delivery_counts = extract.groupBy(col("received_at").alias("moment")).count()
    order = [desc_nulls_last("moment"), asc_nulls_last("target_table")]
    timeline = Ordered.by(
        union_by_name([watermarks, delivery_counts]).fillna(0, ["count"]), [], order
    )
    running_totals = timeline.scan(pending_rows=running_sum(col("count"))).rows
    return running_totals.filter("target_table IS NOT NULL").selectExpr(
        "target_table", "moment AS high_water", "unfinished_runs", "pending_rows"
    )


def check_load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loads have stalled and how many rows are pending for their next run."""
    runs = read_table(spark, data_dir, "load_watermarks")
    return load_backlog(runs, read_extract(spark, data_dir))
