"""Queries that validate primary, unique and foreign key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.decimals import money_sum
from starloom.model import DIMENSIONS
from starloom.operators.joins import union_by_name
from starloom.quality.constraints import IS_ORPHAN, is_dangling
from starloom.sources.tables import read_table
from starloom.star.schema import Star

# The columns of each input table that must be non-null and unique.
UNIQUE_COLUMNS = {
    "order_extract": ("order_item_id",),
    "wh_fact_orders": ("order_item_id",),
    "wh_dim_customer": ("customer_sk", "customer_id"),
    "wh_dim_product": ("product_sk", "product_id"),
    "wh_dim_geography": ("geography_id",),
    "wh_dim_shipping": ("shipping_id",),
    "wh_dim_date": ("date_id",),
}


def check_key_validity(tables_by_key: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Count nulls and duplicates in integer keys, given as {(table name, column name): DataFrame}.

    All keys share two shuffles, in which a compact integer index replaces the key's name.
    """
    key_values = union_by_name(
        df.selectExpr(f"{key_index} AS key", f"bigint({column}) AS value")
        for key_index, ((_, column), df) in enumerate(tables_by_key.items())
    )
    value_counts = key_values.groupBy("key", "value").count()
    metrics = value_counts.groupBy("key").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_keys"),
        expr("count_if(value IS NOT NULL AND count > 1) AS repeated_keys"),
        expr("sum(if(value IS NULL, 0, count - 1)) AS surplus_rows"),
    )
    values_sql = ", ".join(
        f"({i}, '{table}', '{column}')"
        for i, (table, column) in enumerate(tables_by_key)
    )
    key_names = key_values.sparkSession.sql(
        f"VALUES {values_sql} AS names(key, table_name, column_name)"
    )
    summary = key_names.join(metrics, "key", "left").drop("key").fillna(0)
    return summary.withColumn("passed", expr("null_keys = 0 AND repeated_keys = 0"))


def find_dangling_keys(star: Star) -> DataFrame:
    """Return foreign keys with no dimension row, with the affected fact count and revenue."""
    facts = star.with_found_flags(DIMENSIONS).filter(
        " OR ".join(map(is_dangling, DIMENSIONS))
    )
    stack_args = ", ".join(
        f"'{d.key}', if({is_dangling(d)}, {d.key}, NULL)" for d in DIMENSIONS
    )
    dangling_keys = facts.selectExpr(
        "order_item_id",
        "sales",
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (key_column, key_value)",
    ).filter("key_value IS NOT NULL")
    return dangling_keys.groupBy("key_column", "key_value").agg(
        count("*").alias("fact_count"),
        F.min("order_item_id").alias("first_item_id"),
        money_sum("sales").alias("revenue"),
    )


def find_orphaned_facts(facts: DataFrame) -> DataFrame:
    """Return facts with a null customer or product key, flagging which key is missing."""
    return facts.filter(IS_ORPHAN).selectExpr(
        "order_item_id",
        "order_id",
        "customer_sk IS NULL AS lacks_customer",
        "product_sk IS NULL AS lacks_product",
        "sales",
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the keys of the extract and every warehouse table are non-null and unique."""
    tables = {name: read_table(spark, data_dir, name) for name in UNIQUE_COLUMNS}
    return check_key_validity(
        {
            (name, column): tables[name]
            for name in tables
            for column in UNIQUE_COLUMNS[name]
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no dimension row; inner joins would silently drop their revenue."""
    return find_dangling_keys(Star.from_folder(spark, data_dir))


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored facts that are missing a required key; a valid load produces none."""
    return find_orphaned_facts(Star.from_folder(spark, data_dir).facts)
