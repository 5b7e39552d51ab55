"""Streaming aggregations: monthly revenue, sliding-window late rates and load monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, month, year
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.decimals import MONEY_TOTAL, percent, safe_divide
from starloom.model import ORDER_TIME
from starloom.operators.joins import filter_by_batch_keys, union_by_name
from starloom.runtime import pin
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.facts import fact_value
from starloom.streaming.runner import StreamSettings, replay_extract, start_stream
from starloom.streaming.state import (
    add_to_totals,
    append_once,
    clustered_by_id,
    journal_batch,
    signed_sum,
)

LIVE_MONTHLY_REVENUE = Table("marts", "live_monthly_revenue")
LATE_RATE_WINDOWS = Table("marts", "live_late_rate_windows")
DAILY_DELIVERIES = Table("audit", "daily_deliveries")

REVENUE_JOURNAL = clustered_by_id("state", "revenue_journal", "order_item_id")
ORDER_JOURNAL = clustered_by_id("state", "order_journal", "order_id")
LATENESS_JOURNAL = clustered_by_id("state", "lateness_journal", "order_item_id")
ARRIVAL_JOURNAL = clustered_by_id("state", "arrival_journal", "order_item_id")

WINDOW_DAYS = 7
ALERT_PERCENT = 2

# Extract columns required by each stream.
_ID_COLUMNS = ("order_item_id", "source_row")
REVENUE_SOURCE_COLUMNS = (
    *_ID_COLUMNS,
    ORDER_TIME,
    "order_id",
    "market",
    "sales",
    "order_profit_per_order",
)
LATENESS_SOURCE_COLUMNS = (
    *_ID_COLUMNS,
    ORDER_TIME,
    "shipping_mode",
    "late_delivery_risk",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
)
MONITOR_SOURCE_COLUMNS = (
    *_ID_COLUMNS,
    ORDER_TIME,
    "received_at",
    "customer_id",
    "product_card_id",
)

_MARKET_MONTH_KEYS = ("year", "month", "market")
_MODE_WINDOW_KEYS = ("window_start", "shipping_mode")


def _order_count_changes(
    target: Warehouse, changelog: DataFrame, tag: str
) -> DataFrame:
    """Return order count deltas by market and month: 1 per order added, -1 per order removed.

    Distinct counts are not additive, so the deltas are derived from per-order line counts.
    """
    group_keys = (*_MARKET_MONTH_KEYS, "order_id")
    line_deltas = (
        changelog.dropna(subset="order_id")
        .groupBy(*group_keys)
        .agg(F.sum("sign").alias("lines"))
    )
    line_deltas = pin(line_deltas.filter("lines != 0"))
    append_once(target, ORDER_JOURNAL, line_deltas, tag)
    history = filter_by_batch_keys(target.read(ORDER_JOURNAL), line_deltas, "order_id")
    orders = union_by_name(
        [history, line_deltas.withColumnRenamed("lines", "gained")]
    ).groupBy(*group_keys)
    delta_expr = (
        "int(sum(lines) > 0) - int(sum(lines) - sum(gained) > 0) AS order_change"
    )
    return orders.agg(expr(delta_expr)).drop("order_id")


def _derive_revenue_metrics(totals: DataFrame) -> DataFrame:
    return totals.filter("total_line_items > 0").selectExpr(
        "*",
        f"CAST(if(sales_count > 0, sales_sum, NULL) AS {MONEY_TOTAL}) AS total_revenue",
        f"CAST(if(profit_count > 0, profit_sum, NULL) AS {MONEY_TOTAL}) AS total_profit",
    )


def follow_monthly_revenue(
    target: Warehouse, deliveries: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Maintain revenue by month and market. A re-sent line retracts its previous version."""

    def process_batch(batch: DataFrame, tag: str) -> None:
        changelog = journal_batch(target, REVENUE_JOURNAL, batch, tag, last_wins=True)
        order_deltas = _order_count_changes(target, changelog, tag)
        dated_changes = union_by_name([changelog, order_deltas]).filter(
            "year IS NOT NULL"
        )
        monthly_deltas = dated_changes.groupBy(*_MARKET_MONTH_KEYS).agg(
            expr("coalesce(sum(order_change), 0) AS total_orders"),
            expr("coalesce(sum(sign), 0) AS total_line_items"),
            *signed_sum("sales", "sales"),
            *signed_sum("profit", "profit"),
        )
        add_to_totals(
            target,
            LIVE_MONTHLY_REVENUE,
            monthly_deltas,
            _MARKET_MONTH_KEYS,
            _derive_revenue_metrics,
            tag,
        )

    order_lines = deliveries.select(
        *_ID_COLUMNS,
        "order_id",
        year(ORDER_TIME).alias("year"),
        month(ORDER_TIME).alias("month"),
        "market",
        fact_value("sales"),
        fact_value("profit"),
    )
    return start_stream(order_lines, settings, process_batch)


def _derive_late_rate_metrics(totals: DataFrame) -> DataFrame:
    return totals.filter("line_count > 0").withColumns(
        {
            "late_lines": expr("if(late_count > 0, late_sum, NULL)"),
            "late_rate_pct": percent("late_sum", "late_count"),
            "avg_delay_days": safe_divide("delay_sum", "delay_count", places=2),
        }
    )


def follow_late_rates(
    target: Warehouse, deliveries: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Maintain late delivery rates by shipping mode over sliding seven-day windows.

    Only the first row for each item is counted. Lines are pre-aggregated by day before each day is
    exploded into its seven windows.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        changelog = journal_batch(target, LATENESS_JOURNAL, batch, tag, last_wins=False)
        daily_deltas = (
            changelog.filter("order_day IS NOT NULL")
            .groupBy("order_day", "shipping_mode")
            .agg(
                F.sum("sign").alias("line_count"),
                *signed_sum("late_delivery_risk", "late"),
                *signed_sum("delay_days", "delay"),
            )
        )
        window_deltas = (
            daily_deltas.withColumn(
                "age", expr(f"explode(sequence(0, {WINDOW_DAYS - 1}))")
            )
            .withColumn("window_start", date_sub("order_day", "age"))
            .drop("order_day", "age")
        )
        add_to_totals(
            target,
            LATE_RATE_WINDOWS,
            window_deltas,
            _MODE_WINDOW_KEYS,
            _derive_late_rate_metrics,
            tag,
        )

    order_lines = deliveries.filter("order_item_id IS NOT NULL").selectExpr(
        *_ID_COLUMNS,
        f"date({ORDER_TIME}) AS order_day",
        "shipping_mode",
        "late_delivery_risk",
        "bigint(days_for_shipping_real) - days_for_shipment_scheduled AS delay_days",
    )
    return start_stream(order_lines, settings, process_batch)


def _with_alert(totals: DataFrame) -> DataFrame:
    exceeds_threshold = (
        f"greatest(keyless_rows, undated_rows) * 100 > row_count * {ALERT_PERCENT}"
    )
    return totals.withColumn("alert", expr(exceeds_threshold))


def follow_deliveries(
    target: Warehouse, deliveries: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Maintain counts of missing-key, missing-date and re-sent rows by date received.

    A day's re-sent count is its number of rows with an item ID, minus first occurrences of an item.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        arrivals = batch.filter("order_item_id IS NOT NULL").select(
            *_ID_COLUMNS, "received_day"
        )
        changelog = journal_batch(
            target, ARRIVAL_JOURNAL, arrivals, tag, last_wins=False
        )
        daily_deltas = (
            union_by_name([batch, changelog.select("received_day", "sign")])
            .groupBy("received_day")
            .agg(
                expr("count(source_row) AS row_count"),
                expr("count_if(keyless) AS keyless_rows"),
                expr("count_if(undated) AS undated_rows"),
                expr("count(order_item_id) - coalesce(sum(sign), 0) AS resent_rows"),
            )
        )
        add_to_totals(
            target, DAILY_DELIVERIES, daily_deltas, ["received_day"], _with_alert, tag
        )

    flagged_df = deliveries.selectExpr(
        *_ID_COLUMNS,
        "date(received_at) AS received_day",
        "order_item_id IS NULL OR customer_id IS NULL OR product_card_id IS NULL AS keyless",
        f"{ORDER_TIME} IS NULL AS undated",
    )
    return start_stream(flagged_df, settings, process_batch)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an extract through the monthly revenue stream and return the final totals."""
    target = Warehouse.scratch(spark)
    extract = read_extract(spark, data_dir)
    replay_extract(
        extract.select(*REVENUE_SOURCE_COLUMNS), partial(follow_monthly_revenue, target)
    )
    return target.read(LIVE_MONTHLY_REVENUE).select(
        *_MARKET_MONTH_KEYS,
        "total_orders",
        "total_line_items",
        "total_revenue",
        "total_profit",
    )


def stream_late_delivery_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an extract through the late rate stream and return every seven-day window."""
    target = Warehouse.scratch(spark)
    extract = read_extract(spark, data_dir)
    replay_extract(
        extract.select(*LATENESS_SOURCE_COLUMNS), partial(follow_late_rates, target)
    )
    return target.read(LATE_RATE_WINDOWS).select(
        *_MODE_WINDOW_KEYS,
        "line_count",
        "late_lines",
        "late_rate_pct",
        "avg_delay_days",
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an extract through the load monitor and return daily counts with an alert flag."""
    target = Warehouse.scratch(spark)
    extract = read_extract(spark, data_dir)
    replay_extract(
        extract.select(*MONITOR_SOURCE_COLUMNS), partial(follow_deliveries, target)
    )
    return target.read(DAILY_DELIVERIES)
