"""SCD Type 2 customer and product dimensions, and point-in-time lookups for order lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, expr

from starloom.model import ORDER_TIME, SHIPPING_TIME
from starloom.operators.dedup import first_row_per_key
from starloom.operators.history import as_of_join, verify_versions, build_scd2_versions
from starloom.runtime import run_concurrently, pin_columnar
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import read_staged
from starloom.star.dimensions import CUSTOMER_PROFILE, customer_profile, list_price

CUSTOMER_HISTORY = Table("warehouse", "dim_customer_history")
PRODUCT_HISTORY = Table("warehouse", "dim_product_history")

PRODUCT_PROFILE = ("product_price", "category_name", "department_name")


def deduplicate_observations(lines: DataFrame, key: str) -> DataFrame:
    """Keep one line per non-null key and order time, breaking ties by the highest item id."""
    valid_lines = lines.dropna(subset=[key, ORDER_TIME])
    return first_row_per_key(
        valid_lines, [key, ORDER_TIME], [desc_nulls_last("order_item_id")]
    )


def build_customer_history(staged: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer history, with a new version when segment or address changes."""
    lines = deduplicate_observations(staged, "customer_id")
    observations = lines.select("customer_id", ORDER_TIME, *customer_profile())
    return build_scd2_versions(
        observations, "customer_id", ORDER_TIME, CUSTOMER_PROFILE
    )


def build_product_history(staged: DataFrame) -> DataFrame:
    """Build SCD Type 2 product history, tracking changes to price, category and department.

    Prices are rounded to cents before comparison, so floating-point noise creates no new versions.
    """
    observations = deduplicate_observations(staged, "product_card_id").withColumns(
        {"product_id": col("product_card_id"), "product_price": list_price()}
    )
    return build_scd2_versions(observations, "product_id", ORDER_TIME, PRODUCT_PROFILE)


def _lookup_versions_as_of(
    lines: DataFrame, history: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Return each item's version at order time, and ``attribute`` at order and shipping time."""
    events = lines.filter("order_item_id IS NOT NULL").selectExpr(
        "order_item_id",
        key,
        f"stack(2, true, {ORDER_TIME}, false, {SHIPPING_TIME}) AS (at_order, moment)",
    )
    joined = as_of_join(events, history, key, "moment", ["version", attribute])
    return joined.groupBy("order_item_id").agg(
        expr("max(version) FILTER (WHERE at_order)"),
        expr(f"max({attribute}) FILTER (WHERE at_order)"),
        expr(f"max({attribute}) FILTER (WHERE NOT at_order)"),
    )


def get_effective_versions(staged: DataFrame) -> DataFrame:
    """Look up each item's customer and product versions as of its order and shipping times."""
    tracked_columns = [f"customer_{name}" for name in CUSTOMER_PROFILE] + list(
        PRODUCT_PROFILE
    )
    id_columns = ["order_item_id", "customer_id", "product_card_id"]
    lines = pin_columnar(
        staged.select(*id_columns, ORDER_TIME, SHIPPING_TIME, *tracked_columns)
    )

    def lookup_customer_versions() -> DataFrame:
        versions = _lookup_versions_as_of(
            lines, build_customer_history(lines), "customer_id", "segment"
        )
        return versions.toDF(
            "order_item_id",
            "customer_version",
            "segment_at_order",
            "segment_at_shipping",
        )

    def lookup_product_versions() -> DataFrame:
        history = build_product_history(lines).withColumnRenamed(
            "product_id", "product_card_id"
        )
        versions = _lookup_versions_as_of(
            lines, history, "product_card_id", "product_price"
        )
        return versions.toDF(
            "order_item_id", "product_version", "price_at_order", "price_at_shipping"
        )

    customers, products = run_concurrently(
        staged.sparkSession, lookup_customer_versions, lookup_product_versions
    )
    return customers.join(products, "order_item_id")


def dim_customer_history(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load the SCD Type 2 customer dimension, so past orders keep their historical segment."""
    history = build_customer_history(read_staged(spark, data_dir))
    target = target or Warehouse.scratch(spark)
    return target.store(
        CUSTOMER_HISTORY, history, partial(verify_versions, key="customer_id")
    )


def dim_product_history(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load the SCD Type 2 product dimension, so past orders keep their price and category."""
    history = build_product_history(read_staged(spark, data_dir))
    target = target or Warehouse.scratch(spark)
    return target.store(
        PRODUCT_HISTORY, history, partial(verify_versions, key="product_id")
    )


def fact_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's customer segment and product price as of its order and shipping times."""
    return get_effective_versions(read_staged(spark, data_dir))
