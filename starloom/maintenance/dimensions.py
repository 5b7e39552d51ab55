"""Update dimension tables while preserving the surrogate keys that facts reference."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct, when

from starloom.model import (
    CUSTOMER,
    DATE,
    FACT_ORDERS,
    GEOGRAPHY,
    ORDER_TIME,
    PRODUCT,
    SHIPPING,
    Dimension,
)
from starloom.operators.joins import lookup, union_by_name
from starloom.quality.constraints import require_keys
from starloom.reporting import report
from starloom.runtime import run_concurrently, pin, pin_with_metrics
from starloom.sources.warehouse import Warehouse
from starloom.staging.lines import read_staged
from starloom.star.dimensions import (
    MEMBER_BUILDERS,
    build_calendar,
    with_surrogate_keys,
)
from starloom.star.schema import Star

ACTIONS = ("inserted", "updated", "unchanged")


def get_max_surrogate_key(
    target: Warehouse, dimension: Dimension, skip_dangling: bool = True
) -> int:
    """Return the maximum surrogate key in use, or 0 if there is none.

    With ``skip_dangling``, the fact table's foreign keys are included, since reusing a dangling key
    would link a new member to unrelated orders.
    """
    tables = (dimension.table, FACT_ORDERS) if skip_dangling else (dimension.table,)
    max_keys = (target.greatest(table, dimension.key) for table in tables)
    return max((key for key in max_keys if key is not None), default=0)


def find_new_members(
    members: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose lookup key is not in ``existing``, using null-safe comparison."""
    key = struct(*dimension.lookup_key)
    existing_keys = existing.select(key.alias("_known")).distinct()
    return members.join(existing_keys, key == col("_known"), "left_anti")


def upsert_members(
    existing: DataFrame, incoming: DataFrame, dimension: Dimension, max_key: int
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` (SCD Type 1), assigning new keys after ``max_key``.

    Each returned row also has its ``action`` and its previous values in the ``before`` struct.
    """
    attributes = [name for name in incoming.columns if name not in dimension.lookup_key]
    updates = incoming.select(*dimension.lookup_key, struct(*attributes).alias("offer"))
    current = struct(*attributes)
    merged = coalesce("offer", current)
    existing_members = lookup(
        existing, updates, dimension.lookup_key, spread_by=dimension.key
    ).select(
        dimension.key,
        *dimension.lookup_key,
        *(merged[name].alias(name) for name in attributes),
        struct(*existing.columns).alias("before"),
        when(merged == current, "unchanged").otherwise("updated").alias("action"),
    )
    inserted = with_surrogate_keys(
        find_new_members(incoming, existing, dimension), dimension, max_key
    )
    return union_by_name(
        [existing_members, inserted.withColumn("action", lit("inserted"))]
    )


def upsert_dimension(
    target: Warehouse, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Update changed members and insert new ones. Returns the rows from ``upsert_members``."""
    existing = target.read(dimension.table)
    incoming = pin(MEMBER_BUILDERS[dimension](staged))
    merged, counts = pin_with_metrics(
        upsert_members(
            existing, incoming, dimension, get_max_surrogate_key(target, dimension)
        ),
        **{action: expr(f"count_if(action = '{action}')") for action in ACTIONS},
    )
    target.replace(
        dimension.table, merged.drop("before", "action"), require_keys(dimension.key)
    )
    report(f"{dimension.table.name} merge", **counts)
    return merged


def extend_dimension(
    target: Warehouse,
    lines: DataFrame,
    dimension: Dimension,
    skip_dangling: bool = True,
) -> DataFrame:
    """Append and return the missing dimension members required by ``lines``."""
    existing = target.read(dimension.table)
    if dimension == DATE:
        dates = existing.select("full_date").union(
            lines.selectExpr(f"date({ORDER_TIME})")
        )
        inserted = find_new_members(build_calendar(dates, "full_date"), existing, DATE)
    else:
        new_members = find_new_members(
            MEMBER_BUILDERS[dimension](lines), existing, dimension
        )
        max_key = get_max_surrogate_key(target, dimension, skip_dangling)
        inserted = with_surrogate_keys(new_members, dimension, max_key)
    target.append(dimension.table, inserted, audit=require_keys(dimension.key))
    return inserted


def time_span(timestamp: Column) -> Column:
    """Aggregate the min and max timestamp, as strings to avoid time zone conversion."""
    first = F.min(timestamp).cast("string")
    last = F.max(timestamp).cast("string")
    return struct(first.alias("first"), last.alias("last"))


def extend_calendar(target: Warehouse, span: tuple[str | None, str | None]) -> None:
    """Extend the date dimension to cover the orders' ``time_span`` without rescanning them."""
    timestamps = array(*(lit(timestamp).cast("timestamp_ntz") for timestamp in span))
    endpoints = target.spark.range(1, numPartitions=1).select(
        explode(timestamps).alias(ORDER_TIME)
    )
    extend_dimension(target, endpoints, DATE)


def update_dimensions(target: Warehouse, staged: DataFrame) -> None:
    """Upsert customers and products and extend the other dimensions from materialized lines."""
    run_concurrently(
        target.spark,
        *(partial(upsert_dimension, target, staged, d) for d in (CUSTOMER, PRODUCT)),
        *(
            partial(extend_dimension, target, staged, d)
            for d in (DATE, GEOGRAPHY, SHIPPING)
        ),
    )


def _ensure_dimension(
    spark: SparkSession, data_dir: str, target: Warehouse | None, dimension: Dimension
) -> Warehouse:
    """Return the target warehouse, seeding the dimension from the export if it is missing."""
    target = target or Warehouse.scratch(spark)
    Star.from_folder(spark, data_dir).copy_to(target, [dimension.table])
    return target


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Upsert an extract's customers into the customer dimension, preserving surrogate keys."""
    target = _ensure_dimension(spark, data_dir, target, CUSTOMER)
    merged = upsert_dimension(target, read_staged(spark, data_dir), CUSTOMER)
    other_columns = merged.drop("customer_sk", "before").columns
    return merged.selectExpr(
        "customer_sk", "before.customer_sk AS stored_sk", *other_columns
    )


def dim_product_upsert(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Upsert an extract's products into the product dimension, returning old and new prices."""
    target = _ensure_dimension(spark, data_dir, target, PRODUCT)
    merged = upsert_dimension(target, read_staged(spark, data_dir), PRODUCT)
    return merged.selectExpr(
        "product_sk",
        "before.product_sk AS stored_sk",
        *merged.drop("product_sk", "before", "action").columns,
        "before.product_price AS stored_price",
        "action",
    )


def dim_geography_extend(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Append an extract's new locations to the geography dimension, continuing from its max key."""
    target = _ensure_dimension(spark, data_dir, target, GEOGRAPHY)
    extend_dimension(
        target, read_staged(spark, data_dir), GEOGRAPHY, skip_dangling=False
    )
    return target.read_marking_last_load(GEOGRAPHY.table, "is_new")
