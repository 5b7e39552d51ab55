"""Column profiling: null counts, redundant columns, cardinality and hot keys."""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from starloom.functions.decimals import percent
from starloom.functions.text import identifier, literal
from starloom.operators.joins import union_by_name
from starloom.sources.tables import read_extract

# Maps each suspected duplicate column to its original.
SUSPECTED_DUPLICATE_COLUMNS = {
    "order_customer_id": "customer_id",
    "sales_per_customer": "order_item_total",
    "benefit_per_order": "order_profit_per_order",
    "order_item_product_price": "product_price",
}

# Join and grouping keys used by the loads.
JOIN_COLUMNS = ("customer_id", "product_card_id", "order_id", "order_city")

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

COLUMNS_PER_SCAN = 10

# Number of intermediate groups that per-partition sketches are merged into before the final merge.
SKETCH_MERGE_GROUPS = 256


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], dict[str, str]],
    *group_by: str,
) -> DataFrame:
    """Return one row per column and group, using the named SQL aggregates from ``build_metrics``.

    Columns are aggregated in batches to keep the generated code small enough to compile well.
    With columnar files, the data is still read only once overall.
    """

    def build_struct_sql(column: str) -> str:
        fields = ", ".join(
            f"{expr} AS {name}" for name, expr in build_metrics(column).items()
        )
        return f"struct({literal(column)} AS column_name, {fields})"

    summaries = union_by_name(
        df.groupBy(*group_by).agg(
            F.expr(f"array({', '.join(map(build_struct_sql, batch))}) AS columns")
        )
        for batch in batched(columns, COLUMNS_PER_SCAN)
    )
    return summaries.selectExpr("inline(columns)")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile nulls, URLs and maximum length per column, flagging those with only nulls or URLs."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}

    def build_metrics(name: str) -> dict[str, str]:
        column = identifier(name)
        is_string = name in string_columns
        is_url = f"contains({column}, '://') AND {column} RLIKE '(?i)^https?://'"
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "url_count": f"count_if({is_url})" if is_string else "bigint(NULL)",
            "max_length": f"max(length({column}))" if is_string else "int(NULL)",
        }

    return _aggregate_per_column(df, df.columns, build_metrics).select(
        "column_name",
        "row_count",
        "null_count",
        percent("null_count", "row_count").alias("null_pct"),
        "url_count",
        "max_length",
        F.expr("null_count + coalesce(url_count, 0) = row_count").alias("useless"),
    )


def compare_redundant_columns(df: DataFrame, column_pairs: dict[str, str]) -> DataFrame:
    """Count the mismatched rows for each ``{column: original}`` pair."""

    def build_metrics(name: str) -> dict[str, str]:
        column = identifier(name)
        original = identifier(column_pairs[name])
        return {
            "copy_of": literal(column_pairs[name]),
            "row_count": "count(*)",
            "one_null": f"count_if(isnull({column}) != isnull({original}))",
            "different": f"count_if({column} != {original})",
        }

    comparison = _aggregate_per_column(df, list(column_pairs), build_metrics)
    return comparison.withColumn("redundant", F.expr("one_null = 0 AND different = 0"))


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with a HyperLogLog sketch.

    Values are hashed first so that sketches support every type, including empty strings and NaN.
    """

    def build_metrics(name: str) -> dict[str, str]:
        column = identifier(name)
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return {
            "filled": f"count({column})",
            "sketch": f"hll_sketch_agg({hashed}, {SKETCH_BITS})",
        }

    # Add an all-null row so that every column appears in the result even if the input is empty.
    padded = union_by_name([df, df.sparkSession.range(0, 1, 1, 1).select()])
    merge_group = spark_partition_id() % SKETCH_MERGE_GROUPS
    partial_sketches = _aggregate_per_column(
        padded.withColumn("_merger", merge_group), df.columns, build_metrics, "_merger"
    )
    return partial_sketches.groupBy("column_name").agg(
        F.expr("sum(filled) AS value_count"),
        F.expr(
            "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(filled)) AS approx_distinct"
        ),
    )


def find_hot_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each column that account for at least ``min_share`` of all rows.

    Counting every value would shuffle one key per order. Instead, a first pass finds candidates
    with a fixed number of counters per column and no false negatives; a second counts only those.
    """
    frequent_items = df.freqItems(list(columns), support=min_share / 2).toDF(*columns)
    candidate_stack_args = ", ".join(
        f"{literal(name)}, CAST({identifier(name)} AS ARRAY<STRING>)"
        for name in columns
    )
    candidates = frequent_items.selectExpr(
        f"stack({len(columns)}, {candidate_stack_args}) AS (column_name, candidates)"
    ).selectExpr("column_name", "explode(candidates) AS key_value")

    value_stack_args = ", ".join(
        f"{literal(name)}, string({identifier(name)})" for name in columns
    )
    values = df.selectExpr(
        f"stack({len(columns)}, {value_stack_args}) AS (column_name, key_value)"
    )
    join_keys = ["column_name", "key_value"]
    # Safe to broadcast: at most 2 / min_share candidates per column, regardless of table size.
    counts = (
        values.join(broadcast(candidates), join_keys, "left_semi")
        .groupBy(*join_keys)
        .count()
    )
    total_rows = df.select(count("*")).scalar()
    frequencies = counts.select(
        *join_keys, col("count").alias("approx_rows"), total_rows.alias("total_rows")
    )
    return frequencies.filter(f"approx_rows >= total_rows * {min_share:f}")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extract column to find those that are not worth staging."""
    return column_profile(read_extract(spark, data_dir))


def profile_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which suspected duplicate columns are redundant before dropping them from the model."""
    return compare_redundant_columns(
        read_extract(spark, data_dir), SUSPECTED_DUPLICATE_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each extract column's cardinality to size dimensions and identify candidate keys."""
    return estimate_column_cardinality(read_extract(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products, orders and cities that account for at least 1% of extract rows."""
    return find_hot_values(read_extract(spark, data_dir), JOIN_COLUMNS)
