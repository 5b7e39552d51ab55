"""Streaming loads for keyed tables: staging, the customer dimension and the fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from starloom.model import (
    CUSTOMER,
    FACT_ORDERS,
    FACT_VALUE_COLUMNS,
    ORDER_TIME,
    GEOGRAPHY_KEY,
    REJECTED_RECORDS,
    SHIPPING_KEY,
    STAGED_ORDERS,
)
from starloom.operators.dedup import keep_first, keep_last
from starloom.operators.joins import filter_by_batch_keys, union_by_name
from starloom.runtime import run_concurrently, pin, create_scratch_folder
from starloom.sources.csv_files import CsvFolder, NumberedCsvFolder
from starloom.sources.tables import read_archived_lines, read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.records import (
    OrderFiles,
    accepted,
    parse_folder,
    get_rejected_records,
)
from starloom.star.dimensions import (
    CUSTOMER_NAME,
    CUSTOMER_PROFILE,
    customer_profile,
    get_latest_lines,
    with_surrogate_keys,
)
from starloom.star.facts import (
    FACT_KEYS,
    fact_columns,
    rejection_reason,
    unknown_member_reason,
    with_dimension_keys,
)
from starloom.star.schema import Star
from starloom.streaming.runner import (
    StreamSettings,
    replay_extract,
    start_stream,
    split_into_batches,
)
from starloom.streaming.state import append_once, clustered_by_id

LIVE_CUSTOMERS = clustered_by_id(
    "warehouse",
    "dim_customer_live",
    "customer_id",
    maxima=("customer_sk",),
    latest="PARTITION BY customer_id ORDER BY as_of DESC NULLS FIRST, source_row DESC",
)
REJECTED_STREAM_ROWS = Table("audit", "unloadable_stream_rows")

# Extract columns required by each stream.
FACT_SOURCE_COLUMNS = (
    "source_row",
    "order_item_id",
    "order_id",
    "customer_id",
    "product_card_id",
    ORDER_TIME,
    *GEOGRAPHY_KEY,
    *SHIPPING_KEY,
    *FACT_VALUE_COLUMNS.values(),
)
CUSTOMER_SOURCE_COLUMNS = (
    "customer_id",
    "source_row",
    ORDER_TIME,
    *(f"customer_{name}" for name in ("fname", "lname", *CUSTOMER_PROFILE)),
)


def follow_order_files(
    target: Warehouse, folder: CsvFolder, settings: StreamSettings
) -> StreamingQuery:
    """Stream complete files from a folder into the staging table; they may arrive in any order.

    Each batch is deduplicated and appended without reading existing rows. The latest record for
    each item is resolved at read time (merge-on-read).
    """
    order_by = ", ".join(f"{column} DESC" for column in folder.delivery_order)
    latest_window = f"PARTITION BY order_item_id ORDER BY {order_by}"
    table_id = STAGED_ORDERS.layer, STAGED_ORDERS.name
    staging_table = clustered_by_id(*table_id, "order_item_id", latest=latest_window)

    def process_batch(batch: DataFrame, tag: str) -> None:
        _, records = parse_folder(folder, batch)
        deduplicated_df = keep_last(
            accepted(records), "order_item_id", *folder.delivery_order
        )
        run_concurrently(
            target.spark,
            lambda: append_once(target, staging_table, deduplicated_df, tag),
            lambda: append_once(
                target, REJECTED_RECORDS, get_rejected_records(records), tag
            ),
        )

    return start_stream(
        folder.scan(settings.reader(target.spark)), settings, process_batch
    )


def _upsert_customers(target: Warehouse, batch: DataFrame, tag: str) -> None:
    """Append new customers, and updates that are more recent than the stored rows."""
    if target.is_tagged(LIVE_CUSTOMERS, tag):
        return
    incoming_df = pin(get_latest_lines(batch, "customer_id", tie_break="source_row"))
    inserts_df, update_dfs = incoming_df, []
    if target.exists(LIVE_CUSTOMERS):
        existing_df = pin(
            filter_by_batch_keys(
                target.read(LIVE_CUSTOMERS), incoming_df, "customer_id"
            )
        )
        # The union has at most two rows per customer: the existing row and the batch's latest.
        combined_df = union_by_name(
            [existing_df.withColumnRenamed("as_of", ORDER_TIME), incoming_df]
        ).withColumns(
            {
                "is_offer": isnull("customer_sk"),
                "customer_sk": F.max("customer_sk").over(
                    Window.partitionBy("customer_id")
                ),
            }
        )
        latest_df = get_latest_lines(
            combined_df.dropna(subset="customer_sk"), "customer_id", "source_row"
        )
        update_dfs = [latest_df.filter("is_offer").drop("is_offer")]
        inserts_df = incoming_df.join(existing_df, "customer_id", "left_anti")
    max_key = target.greatest(LIVE_CUSTOMERS, "customer_sk") or 0
    upserts_df = union_by_name(
        [with_surrogate_keys(inserts_df, CUSTOMER, max_key), *update_dfs]
    )
    target.append(
        LIVE_CUSTOMERS, upserts_df.withColumnRenamed(ORDER_TIME, "as_of"), tag=tag
    )


def follow_customers(
    target: Warehouse, deliveries: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each customer's latest attributes, ignoring late-arriving older orders.

    The live table has its own surrogate keys, which are assigned on insert and never change.
    """
    customers_df = deliveries.select(
        "customer_id",
        "source_row",
        ORDER_TIME,
        expr(CUSTOMER_NAME).alias("customer_name"),
        *customer_profile(),
    )
    return start_stream(customers_df, settings, partial(_upsert_customers, target))


def follow_facts(
    target: Warehouse,
    deliveries: DataFrame,
    settings: StreamSettings,
    dimensions: Star | None = None,
) -> StreamingQuery:
    """Append each item's first valid row to the fact table, keeping ``source_row`` for lineage.

    Facts are immutable once written, so deliveries must arrive in order. Keys are looked up in
    ``dimensions``, which defaults to the target's dimensions, reloaded for each batch.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        star = dimensions or Star.from_warehouse(target)
        keyed_df = with_dimension_keys(batch, star, spread_by="source_row")
        reason = coalesce(rejection_reason(), unknown_member_reason())
        flagged_df = pin(keyed_df.withColumn("reason", reason))
        valid_df = flagged_df.filter("reason IS NULL").select(
            *fact_columns(), "source_row"
        )
        facts = keep_first(valid_df, "order_item_id", "source_row")
        if target.exists(FACT_ORDERS):
            existing_df = filter_by_batch_keys(
                target.read(FACT_ORDERS), valid_df, "order_item_id"
            )
            facts = facts.join(existing_df, "order_item_id", "left_anti")
        rejected_df = flagged_df.filter("reason IS NOT NULL").select(
            *batch.columns, "reason"
        )
        run_concurrently(
            target.spark,
            lambda: append_once(target, FACT_ORDERS, facts, tag),
            lambda: append_once(target, REJECTED_STREAM_ROWS, rejected_df, tag),
        )

    return start_stream(deliveries, settings, process_batch)


def stream_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files through the staging stream and return the table's main columns.

    Complete files arrive in batches and out of order, and the stream restarts between batches.
    """
    target = Warehouse.scratch(spark)
    lines = read_archived_lines(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "replay")
    landing_folder = NumberedCsvFolder(f"{scratch_dir}/inbox")
    settings = StreamSettings(f"{scratch_dir}/checkpoint")
    for batch in split_into_batches(lines, F.hash("file_name")):
        landing_folder.land(batch)
        follow_order_files(target, landing_folder, settings).awaitTermination()
    staging_exists = target.exists(STAGED_ORDERS)
    staged_df = (
        target.read(STAGED_ORDERS)
        if staging_exists
        else accepted(OrderFiles(lines).records())
    )
    return staged_df.selectExpr(
        "order_item_id",
        "_source_file AS file_name",
        "order_id",
        ORDER_TIME,
        "customer_id",
        "product_card_id",
        "order_city",
        "order_item_quantity",
        "sales",
        "order_status",
    )


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an extract through the customer stream and return the final dimension."""
    target = Warehouse.scratch(spark)
    extract = read_extract(spark, data_dir)
    replay_extract(
        extract.select(*CUSTOMER_SOURCE_COLUMNS), partial(follow_customers, target)
    )
    return target.read(LIVE_CUSTOMERS)


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an extract into a copy of the stored fact table and return the appended facts."""
    target = Warehouse.scratch(spark)
    source = Star.from_folder(spark, data_dir)
    source.copy_to(target, [FACT_ORDERS])
    extract = read_extract(spark, data_dir).select(*FACT_SOURCE_COLUMNS)
    replay_extract(extract, partial(follow_facts, target, dimensions=source))
    appended_df = target.read(FACT_ORDERS).filter("source_row IS NOT NULL")
    return appended_df.select("order_item_id", "source_row", *FACT_KEYS[2:], "sales")
