"""Build and load the five dimensions, each at the grain of its join key to the order lines."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_if,
    dayofweek,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    month,
    quarter,
    try_subtract,
    year,
)

from starloom.functions.calendar import (
    date_key,
    day_name,
    explode_date_range,
    month_name,
)
from starloom.functions.decimals import (
    overflows,
    aggregate_partial_sums,
    safe_divide,
    to_decimal,
    exact_decimal_sum,
)
from starloom.functions.text import format_plain_number
from starloom.model import (
    CUSTOMER,
    DATE,
    DECIMAL_TYPES,
    GEOGRAPHY,
    ORDER_TIME,
    GEOGRAPHY_KEY,
    PRODUCT,
    SHIPPING,
    SHIPPING_KEY,
    Dimension,
)
from starloom.operators.dedup import first_row_per_key
from starloom.operators.ordered import with_row_number
from starloom.quality.constraints import overlong_counts, require_keys
from starloom.reporting import warn_nonzero
from starloom.runtime import run_concurrently, with_observation
from starloom.sources.warehouse import Warehouse
from starloom.staging.lines import read_staged

CUSTOMER_NAME = "concat(customer_fname, ' ', customer_lname)"
CUSTOMER_PROFILE = ("segment", "city", "state", "country")
PLACE_SORT_COLUMNS = ("order_country", "order_region", "order_city")


def customer_profile() -> list[Column]:
    """Return the customer segment and address columns, aliased to the dimension's column names."""
    return [expr(f"customer_{name} AS {name}") for name in CUSTOMER_PROFILE]


def list_price() -> Column:
    """Return the list price rounded to cents, or null if it overflows the dimension's column."""
    return to_decimal("product_price", *DECIMAL_TYPES["product_price"])


def get_latest_lines(
    lines: DataFrame, key: str, tie_break: str = "order_item_id"
) -> DataFrame:
    """Return the latest order line per non-null key. A null order time counts as the latest."""
    sort_order = [desc_nulls_first(ORDER_TIME), desc_nulls_last(tie_break)]
    return first_row_per_key(lines.filter(f"{key} IS NOT NULL"), [key], sort_order)


def build_calendar(df: DataFrame, time_col: str = ORDER_TIME) -> DataFrame:
    """Build one row per day from the earliest to the latest timestamp, including days with no data."""
    bounds = df.selectExpr(
        f"date(min({time_col})) AS first_day", f"date(max({time_col})) AS last_day"
    )
    return bounds.select(
        explode_date_range("first_day", "last_day").alias("full_date")
    ).select(
        date_key("full_date").alias("date_id"),
        "full_date",
        year("full_date").alias("year"),
        month("full_date").alias("month"),
        month_name("full_date").alias("month_name"),
        quarter("full_date").alias("quarter"),
        (dayofweek("full_date") - 1).alias("day_of_week"),
        day_name("full_date").alias("day_name"),
    )


def places(lines: DataFrame) -> DataFrame:
    """Return one row per city, country and region, skipping lines where any of them is null.

    State, market and coordinates can vary within a location. They are aggregated rather than made
    part of the grain, where each variant would duplicate every fact for that location.
    """
    attributes = ("order_state", "market")
    coords = ("latitude", "longitude")
    partial_sums = aggregate_partial_sums(
        lines.dropna(subset=GEOGRAPHY_KEY), [*GEOGRAPHY_KEY, *attributes], coords
    )
    aggregated = partial_sums.groupBy(*GEOGRAPHY_KEY).agg(
        *(F.min(attribute).alias(attribute) for attribute in attributes),
        *(exact_decimal_sum(coord).alias(coord) for coord in coords),
        *(F.sum(f"{coord}_count").alias(f"{coord}_count") for coord in coords),
    )
    means = [
        safe_divide(coord, f"{coord}_count", places=4, precision=9).alias(coord)
        for coord in coords
    ]
    return aggregated.select(
        "order_city", "order_state", *GEOGRAPHY_KEY[1:], "market", *means
    )


def shipping_outcomes(lines: DataFrame) -> DataFrame:
    """Return each mode, status and day-count combination (nulls included) with its signed delay."""
    delay = try_subtract("days_for_shipping_real", "days_for_shipment_scheduled")
    return lines.select(*SHIPPING_KEY).distinct().withColumn("delay_days", delay)


def customers(lines: DataFrame) -> DataFrame:
    """Return each customer's attributes from their latest line; older lines do not fill nulls."""
    return get_latest_lines(lines, "customer_id").select(
        "customer_id",
        expr(CUSTOMER_NAME).alias("customer_name"),
        *customer_profile(),
        format_plain_number("customer_zipcode").alias("zipcode"),
    )


def _get_latest_products(lines: DataFrame) -> DataFrame:
    return get_latest_lines(lines, "product_card_id").selectExpr(
        "product_card_id AS product_id",
        "product_name",
        "category_name",
        "department_name",
        "product_price",
    )


def products(lines: DataFrame) -> DataFrame:
    """Return each product's attributes from its latest order line."""
    return _get_latest_products(lines).withColumn("product_price", list_price())


MEMBER_BUILDERS: dict[Dimension, Callable[[DataFrame], DataFrame]] = {
    CUSTOMER: customers,
    PRODUCT: products,
    GEOGRAPHY: places,
    SHIPPING: shipping_outcomes,
}


def with_surrogate_keys(
    members: DataFrame, dimension: Dimension, offset: int = 0
) -> DataFrame:
    """Assign surrogate keys in natural key order, so that the keys are deterministic."""
    sort_columns = (
        PLACE_SORT_COLUMNS if dimension == GEOGRAPHY else dimension.lookup_key
    )
    return with_row_number(members, dimension.key, sort_columns, offset)


def build_dimension(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a full dimension, including its keys, from staged lines."""
    if dimension == DATE:
        return build_calendar(staged)
    return with_surrogate_keys(MEMBER_BUILDERS[dimension](staged), dimension)


def _load_date(target: Warehouse, staged: DataFrame, tag: str | None) -> None:
    target.replace(DATE.table, build_calendar(staged), require_keys("date_id"), tag)


def _load_geography(target: Warehouse, staged: DataFrame, tag: str | None) -> None:
    dim_df = build_dimension(staged, GEOGRAPHY)
    target.replace(
        GEOGRAPHY.table, dim_df, require_keys("geography_id", GEOGRAPHY_KEY), tag
    )


def _load_shipping(target: Warehouse, staged: DataFrame, tag: str | None) -> None:
    dim_df = build_dimension(staged, SHIPPING)
    target.replace(SHIPPING.table, dim_df, require_keys("shipping_id"), tag)


def _load_customer(target: Warehouse, staged: DataFrame, tag: str | None) -> None:
    dim_df = build_dimension(staged, CUSTOMER)
    dim_df, limit_violations = with_observation(
        dim_df, **overlong_counts(dim_df.columns)
    )
    target.replace(
        CUSTOMER.table, dim_df, require_keys("customer_sk", "customer_id"), tag
    )
    warn_nonzero("dim_customer values over their limit", limit_violations.get)


def _load_product(target: Warehouse, staged: DataFrame, tag: str | None) -> None:
    latest_products = with_surrogate_keys(_get_latest_products(staged), PRODUCT)
    latest_products, limit_violations = with_observation(
        latest_products,
        product_price=count_if(
            overflows("product_price", *DECIMAL_TYPES["product_price"])
        ),
        **overlong_counts(latest_products.columns),
    )
    dim_df = latest_products.withColumn("product_price", list_price())
    target.replace(PRODUCT.table, dim_df, require_keys("product_sk", "product_id"), tag)
    warn_nonzero("dim_product values over their limit", limit_violations.get)


_LOADERS = {
    CUSTOMER: _load_customer,
    PRODUCT: _load_product,
    DATE: _load_date,
    GEOGRAPHY: _load_geography,
    SHIPPING: _load_shipping,
}


def load_dimension(
    target: Warehouse, staged: DataFrame, dimension: Dimension, tag: str | None = None
) -> None:
    """Build one dimension, verify its keys, and replace its table."""
    _LOADERS[dimension](target, staged, tag)


def load_dimensions(target: Warehouse, staged: DataFrame) -> None:
    """Load all five dimensions concurrently. Each reads ``staged``, so materialize it first."""
    run_concurrently(
        target.spark, *(partial(load_dimension, target, staged, d) for d in _LOADERS)
    )


def _load_from_extract(
    spark: SparkSession, data_dir: str, target: Warehouse | None, dimension: Dimension
) -> DataFrame:
    target = target or Warehouse.scratch(spark)
    load_dimension(target, read_staged(spark, data_dir), dimension)
    return target.read(dimension.table)


def dim_date(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load a gap-free date dimension spanning the staged order dates; Sunday is weekday 0."""
    return _load_from_extract(spark, data_dir, target, DATE)


def dim_geography(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load one row per location, so varying states and coordinates cannot cause join fan-out."""
    return _load_from_extract(spark, data_dir, target, GEOGRAPHY)


def dim_shipping(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load each staged combination of mode, status and day counts; sort output by mode and delay."""
    dim_df = _load_from_extract(spark, data_dir, target, SHIPPING)
    return dim_df.orderBy(
        *map(asc_nulls_last, ("shipping_mode", "delay_days", "shipping_id"))
    )


def dim_customer(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load one row per customer, with a surrogate key and their latest order line's attributes."""
    return _load_from_extract(spark, data_dir, target, CUSTOMER)


def dim_product(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load one row per product, with a surrogate key and its latest order line's attributes."""
    return _load_from_extract(spark, data_dir, target, PRODUCT)
