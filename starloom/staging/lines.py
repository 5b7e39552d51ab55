"""Deduplicate a typed extract into staged lines, keeping the last delivered row per order item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from starloom.model import ORDER_TIME, UNSTAGED_COLUMNS
from starloom.operators.dedup import keep_last, keep_last_wide
from starloom.reporting import report
from starloom.runtime import pin_with_metrics
from starloom.sources.tables import read_extract


def staged_lines(extract: DataFrame) -> DataFrame:
    """Keep the last delivered row per item, regardless of date. Null item ids count as one item."""
    return keep_last(extract.drop(*UNSTAGED_COLUMNS), "order_item_id", "source_row")


def deduplicate_wide_lines(extract: DataFrame) -> DataFrame:
    """Like ``staged_lines``, for callers needing most columns: unique items skip the shuffle."""
    return keep_last_wide(
        extract.drop(*UNSTAGED_COLUMNS), "order_item_id", "source_row"
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract in ``data_dir`` and deduplicate it into staged lines."""
    return staged_lines(read_extract(spark, data_dir))


def delivery_summary(extract: DataFrame) -> DataFrame:
    """Return each item's last row, its delivery count, and whether any tracked column changed.

    Deliveries differ if and only if their min and max values differ, so a single aggregation is
    enough, and rows for a hot key are partially aggregated before the shuffle.
    """
    tracked_columns = f"{ORDER_TIME}, order_status, order_item_quantity, sales"
    items = extract.groupBy("order_item_id").agg(
        expr(
            f"max_by(struct(source_row, order_id, {tracked_columns}), source_row) AS kept"
        ),
        expr("count(*) AS times_sent"),
        expr(
            f"min(struct({tracked_columns})) < max(struct({tracked_columns})) AS changed"
        ),
    )
    return items.select("order_item_id", "kept.*", "times_sent", "changed")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last delivered row per item, distinguishing plain duplicates from corrections."""
    deduplicated, metrics = pin_with_metrics(
        delivery_summary(read_extract(spark, data_dir)),
        rows_before=expr("coalesce(sum(times_sent), 0)"),
        rows_after=count("*"),
        rows_removed=expr("coalesce(sum(times_sent - 1), 0)"),
    )
    report("deduplication", **metrics)
    return deduplicated
