"""Market basket analysis of products that are ordered together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from starloom.model import PRODUCT
from starloom.operators.joins import Lookup, join_lookups
from starloom.runtime import pin, pin_with_metrics, shuffle_partitions
from starloom.star.schema import Star

# Generate pairs in slices of this many products to spread a very large basket across tasks.
_PRODUCTS_PER_SLICE = 64


def top_co_purchased_products(star: Star, top_n: int = 5) -> DataFrame:
    """Return the products most often purchased with each product, with the lift of each pair.

    Each order is reduced to a product set, bounded by the catalogue size, and identical sets are
    expanded into pairs only once. Pair counts are partially aggregated before the shuffle.
    """
    lines = (
        star.join({PRODUCT: ["product_id"]}).select("order_id", "product_id").dropna()
    )
    orders = lines.groupBy("order_id").agg(
        expr("sort_array(collect_set(product_id)) AS basket")
    )
    baskets, metrics = pin_with_metrics(
        orders.groupBy("basket").count(), orders=F.sum("count")
    )
    product_order_counts = pin(
        baskets.selectExpr("explode(basket) AS id", "count").groupBy("id").sum("count")
    )

    slice_starts_sql = (
        f"explode(sequence(1, size(basket), {_PRODUCTS_PER_SLICE})) AS start"
    )
    slices = baskets.filter("size(basket) > 1").selectExpr("*", slice_starts_sql)
    pairs = (
        slices.repartition(shuffle_partitions(lines.sparkSession), "basket", "start")
        .selectExpr(
            "*", f"explode(slice(basket, start, {_PRODUCTS_PER_SLICE})) AS product_id"
        )
        .selectExpr("product_id", "explode(basket) AS companion_id", "count")
        .filter("product_id != companion_id")
        .groupBy("product_id", "companion_id")
        .agg(F.sum("count").alias("shared_orders"))
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("shared_orders"), "companion_id"
    )
    top_pairs = pairs.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {top_n}"
    )
    order_count_lookups = [
        Lookup(
            product_order_counts.toDF(f"{prefix}_id", f"{prefix}_orders"),
            [f"{prefix}_id"],
        )
        for prefix in ("product", "companion")
    ]
    lift_sql = f"double(shared_orders) * {metrics['orders'] or 0} / product_orders / companion_orders"
    return join_lookups(
        pin(top_pairs), order_count_lookups, "product_id, place"
    ).selectExpr(
        "product_id",
        "place",
        "companion_id",
        "shared_orders",
        "product_orders",
        "companion_orders",
        f"{lift_sql} AS lift",
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top five co-purchased products, for bundling or stocking together."""
    return top_co_purchased_products(Star.from_folder(spark, data_dir))
