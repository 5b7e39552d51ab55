"""Fact table copies partitioned and clustered for queries by date and product, or by one key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starloom.errors import DataQualityError
from starloom.functions.decimals import money_sum, money_sum_or_zero
from starloom.model import DATE
from starloom.operators.joins import union_by_name
from starloom.quality.constraints import require_keys
from starloom.runtime import run_concurrently
from starloom.sources.warehouse import NULL_PARTITION, Audit, Table, Warehouse
from starloom.star.schema import Star

FACTS_BY_YEAR = Table(
    "warehouse",
    "fact_orders_by_year",
    partition="year",
    cluster=("date_id", "product_sk"),
    gather_by="date_id",
)

DRILLDOWN_KEYS = ("customer_sk", "geography_id", "shipping_id")
DRILLDOWN_PARTITIONS = 16
NUM_WORST_KEYS = 10


def _require_each_fact_once(facts: DataFrame) -> Audit:
    def audit(copy_df: DataFrame) -> None:
        expected_count, actual_count, _ = run_concurrently(
            facts.sparkSession,
            facts.count,
            copy_df.count,
            lambda: require_keys("order_item_id")(copy_df),
        )
        if actual_count != expected_count:
            raise DataQualityError(
                f"The copy holds {actual_count} of {expected_count} facts."
            )

    return audit


def store_by_year(target: Warehouse, star: Star) -> int | None:
    """Write the facts partitioned by calendar year and return the latest year, if any.

    Facts without a year go to the null partition. Files are sorted by date and product, so a date
    range query benefits from partition pruning and row group skipping in place of an index.
    """
    facts = star.join({DATE: ["year"]}, how="left").select(*star.facts.columns, "year")
    target.replace(FACTS_BY_YEAR, facts, _require_each_fact_once(star.facts))
    return max(
        map(int, target.partitions(FACTS_BY_YEAR) - {NULL_PARTITION}), default=None
    )


def daily_product_sales(facts: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by day and product."""
    return facts.groupBy("year", "date_id", "product_sk").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        money_sum("sales").alias("revenue"),
    )


def fact_partitioned_read(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Partition the facts by year and compute daily sales from the latest partition only."""
    target = target or Warehouse.scratch(spark)
    latest_year = store_by_year(target, Star.from_folder(spark, data_dir))
    years = [] if latest_year is None else [str(latest_year)]
    return daily_product_sales(target.read_partitions(FACTS_BY_YEAR, years))


def facts_table_for_key(key: str) -> Table:
    """Return the definition of the fact table copy partitioned by one of ``DRILLDOWN_KEYS``."""
    if key not in DRILLDOWN_KEYS:
        raise ValueError(f"Facts can be fetched by {', '.join(DRILLDOWN_KEYS)}.")
    return Table(
        "warehouse",
        f"fact_orders_by_{key}",
        f"pmod({key}, {DRILLDOWN_PARTITIONS})",
        (key,),
    )


def store_by_key(target: Warehouse, facts: DataFrame, key: str) -> None:
    """Write the facts so that a lookup by ``key`` reads only a few files in one partition.

    Range partitions are evenly sized, so a hot key spans several files.
    """
    table = facts_table_for_key(key)
    partitioned_df = facts.repartitionByRange(
        expr(table.partition), key, "order_item_id"
    )
    target.replace(table, partitioned_df, _require_each_fact_once(facts))


def fetch_facts(target: Warehouse, key: str, values: Sequence[int]) -> DataFrame:
    """Read the facts for the given key values from the copy last written by ``store_by_key``."""
    partitions = [str(value % DRILLDOWN_PARTITIONS) for value in values]
    return target.read_partitions(facts_table_for_key(key), partitions).filter(
        col(key).isin(list(values))
    )


def fact_drill_through(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write a copy per drill-down key and return the facts for its ten least profitable values."""
    target, facts = (
        target or Warehouse.scratch(spark),
        Star.from_folder(spark, data_dir).facts,
    )

    def drill_down(key: str) -> DataFrame:
        store_by_key(target, facts, key)
        total_profit = money_sum_or_zero("profit").alias("total")
        profit_by_key = facts.dropna(subset=key).groupBy(key).agg(total_profit)
        worst_keys = [
            row[key] for row in profit_by_key.orderBy("total", key).take(NUM_WORST_KEYS)
        ]
        key_literals = ", ".join(f"{value}L" for value in worst_keys) or "bigint(NULL)"
        return fetch_facts(target, key, worst_keys).selectExpr(
            f"'{key}' AS key_column",
            f"{key} AS key_value",
            f"int(array_position(array({key_literals}), {key})) AS place",
            *("order_item_id", "order_id", "product_sk", "date_id"),
            *("sales", "profit", "order_status"),
        )

    return union_by_name(
        run_concurrently(spark, *(partial(drill_down, key) for key in DRILLDOWN_KEYS))
    )
