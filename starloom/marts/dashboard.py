"""Precomputed aggregates for dashboards: an exact cube and mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    first,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last,
    lit,
    row_number,
    struct,
)

from starloom.functions.decimals import money_sum
from starloom.model import CUSTOMER, DATE, GEOGRAPHY, PRODUCT
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.schema import Star

REVENUE_CUBE = Table("marts", "dashboard_revenue_cube")
MONTHLY_SKETCHES = Table("marts", "monthly_distinct_sketches")

FILTER_COLUMNS = ("year", "market", "department_name", "segment")

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def revenue_cube(star: Star) -> DataFrame:
    """Compute totals for every filter combination. Missing dimension rows give null attributes.

    ``totalled`` is the grouping id: bits 8, 4, 2 and 1 flag the rolled-up filter columns, in order.

    A distinct count over a cube would shuffle every order sixteen times. But nearly all orders have
    one year, market and segment, so their counts are additive: once per department, or once overall
    when departments are rolled up. Only the remaining "mixed" orders need a distinct count.
    """
    attributes = {
        DATE: ["year"],
        GEOGRAPHY: ["market"],
        PRODUCT: ["department_name"],
        CUSTOMER: ["segment"],
    }
    sums = [
        F.sum(name).alias(name)
        for name in ("lines", "sales", "profit", "late_delivery_risk")
    ]
    facts = star.join(attributes, how="left").withColumn("lines", lit(1))
    # Pre-aggregate to at most one row per order and cube cell, however many lines the order has.
    order_cells = facts.groupBy("order_id", *FILTER_COLUMNS).agg(*sums)

    window = Window.partitionBy("order_id").orderBy(
        "year", "market", "segment", "department_name"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_key = struct("year", "market", "segment")
    flagged = order_cells.withColumns(
        {
            "is_first": row_number().over(window) == 1,
            "is_mixed": first(group_key).over(full_window)
            != last(group_key).over(full_window),
        }
    )
    subtotals = flagged.groupBy(
        *FILTER_COLUMNS, expr("if(is_mixed, order_id, NULL) AS mixed_order")
    ).agg(
        expr("count(order_id) FILTER (WHERE NOT is_mixed) AS per_department"),
        expr("count(order_id) FILTER (WHERE NOT is_mixed AND is_first) AS in_all"),
        *sums,
    )
    additive_count = expr(
        "if(grouping(department_name) = 1, sum(in_all), sum(per_department))"
    )
    cube = subtotals.cube(*FILTER_COLUMNS).agg(
        grouping_id().cast("int").alias("totalled"),
        (additive_count + count_distinct("mixed_order")).alias("order_count"),
        F.sum("lines").alias("line_count"),
        money_sum("sales").alias("revenue"),
        money_sum("profit").alias("profit"),
        F.sum("late_delivery_risk").alias("late_lines"),
    )
    return cube.select("totalled", *cube.drop("totalled").columns)


def monthly_sketches(star: Star) -> DataFrame:
    """Compute line counts and HyperLogLog sketches of orders and customers by market and month."""
    facts = star.join({DATE: ["year", "month"], GEOGRAPHY: ["market"]})
    return facts.groupBy("market", "year", "month").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        hll_sketch_agg("customer_sk", SKETCH_BITS).alias("customers"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers from sketches by month, year, market and overall."""
    estimates = sketches.rollup("market", "year", "month").agg(
        expr(
            "elt(bit_count(grouping_id()) + 1, 'month', 'year', 'market', 'all') AS level"
        ),
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    return estimates.select("level", *estimates.drop("level").columns)


def dashboard_revenue_cube(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish exact totals for every year, market, department and segment filter of a dashboard."""
    cube = revenue_cube(Star.from_folder(spark, data_dir))
    return (target or Warehouse.scratch(spark)).store(REVENUE_CUBE, cube)


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Store monthly sketches and merge them into approximate distinct counts at coarser grains."""
    sketches = monthly_sketches(Star.from_folder(spark, data_dir))
    stored = (target or Warehouse.scratch(spark)).store(MONTHLY_SKETCHES, sketches)
    return distinct_estimates(stored)
