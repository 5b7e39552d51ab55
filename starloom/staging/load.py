"""Load raw order files into the staging table, with one typed row per order item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.errors import DataQualityError
from starloom.model import (
    LAYERS,
    ORDER_TIME,
    REJECTED_RECORDS,
    SHIPPING_TIME,
    STAGED_ORDERS,
)
from starloom.operators.dedup import keep_last
from starloom.reporting import report
from starloom.runtime import run_concurrently, create_scratch_folder
from starloom.sources.csv_files import CsvFolder, NumberedCsvFolder
from starloom.sources.tables import read_archived_lines
from starloom.sources.warehouse import Warehouse
from starloom.staging.records import (
    IS_ACCEPTED,
    IS_REJECTED,
    OrderFiles,
    accepted,
    parse_folder,
    get_rejected_records,
)


def load_metrics(records: DataFrame, file_count: int) -> DataFrame:
    """Return one row counting files, rejects, null dates, and rows before and after deduplication."""
    item_counts = records.groupBy("order_item_id").agg(
        expr(f"count_if({IS_REJECTED}) AS rejected"),
        expr(f"count_if({IS_ACCEPTED}) AS accepted"),
        expr(f"count_if({IS_ACCEPTED} AND {ORDER_TIME} IS NULL) AS undated"),
        expr(f"count_if({IS_ACCEPTED} AND {SHIPPING_TIME} IS NULL) AS unshipped"),
    )
    return item_counts.selectExpr(
        f"{file_count}L AS file_count",
        "coalesce(sum(rejected), 0) AS rejected_records",
        "coalesce(sum(accepted), 0) AS rows_before",
        "coalesce(sum(undated), 0) AS null_order_dates",
        "coalesce(sum(unshipped), 0) AS null_shipping_dates",
        "count_if(accepted > 0) AS rows_after",
    ).selectExpr("*", "rows_before - rows_after AS rows_removed")


def load_staging(folder: CsvFolder, target: Warehouse, tag: str | None = None) -> dict:
    """Replace the staging table with the last record of each item in a folder of order files.

    Rejected records go to ``audit.rejected_records``. The table is published only if its row count
    matches an independent count of distinct items. Returns the load metrics.
    """
    for layer in LAYERS:
        target.create_layer(layer)
    file_count, records = parse_folder(folder, folder.scan(target.spark.read))
    metrics, _ = run_concurrently(
        target.spark,
        lambda: load_metrics(records, file_count).first().asDict(),
        lambda: target.replace(REJECTED_RECORDS, get_rejected_records(records)),
    )
    report("staging load", **metrics)

    def verify_row_count(stored: DataFrame) -> None:
        if (row_count := stored.count()) != metrics["rows_after"]:
            raise DataQualityError(
                f"Staged {row_count} rows for {metrics['rows_after']} items."
            )

    staged = keep_last(accepted(records), "order_item_id", *folder.delivery_order)
    target.replace(STAGED_ORDERS, staged, verify_row_count, tag)
    return metrics


def restore_files(spark: SparkSession, data_dir: str) -> NumberedCsvFolder:
    """Write the archived lines to a new landing folder as Latin-1 files."""
    folder = NumberedCsvFolder(create_scratch_folder(spark, "landing"))
    folder.land(read_archived_lines(spark, data_dir))
    return folder


def staging_load(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Restore and stage the archived order files, and return the staging table's main columns."""
    target = target or Warehouse.scratch(spark)
    load_staging(restore_files(spark, data_dir), target)
    return target.read(STAGED_ORDERS).select(
        "order_item_id",
        "order_id",
        ORDER_TIME,
        SHIPPING_TIME,
        "customer_id",
        "customer_lname",
        "customer_zipcode",
        "product_card_id",
        "product_name",
        "order_city",
        "market",
        "days_for_shipping_real",
        "order_item_quantity",
        "sales",
        "order_profit_per_order",
        "order_status",
        "order_note",
    )


def check_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the staging load metrics for the archived files without loading them."""
    files = OrderFiles.from_archive(spark, data_dir)
    records = files.records(["order_item_id", ORDER_TIME, SHIPPING_TIME])
    return load_metrics(records, files.file_count)
