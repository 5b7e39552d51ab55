"""Repair of a geography dimension that contains duplicate locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from starloom.errors import DataQualityError
from starloom.functions.decimals import mean
from starloom.model import FACT_ORDERS, GEOGRAPHY, GEOGRAPHY_KEY
from starloom.operators.joins import lookup
from starloom.quality.constraints import require_keys
from starloom.runtime import run_concurrently, pin
from starloom.sources.warehouse import Warehouse
from starloom.star.schema import Star


def deduplicate_geography(geography: DataFrame) -> DataFrame:
    """Merge duplicate locations, keeping the lowest id. Rows with a null key column never merge."""
    has_null_key = " OR ".join(f"{column} IS NULL" for column in GEOGRAPHY_KEY)
    null_key_id = expr(f"if({has_null_key}, geography_id, NULL)")
    merged = geography.groupBy(*GEOGRAPHY_KEY, null_key_id).agg(
        F.min("geography_id").alias("geography_id"),
        F.min("order_state").alias("order_state"),
        F.min("market").alias("market"),
        mean("latitude", places=4, precision=9).alias("latitude"),
        mean("longitude", places=4, precision=9).alias("longitude"),
        count("*").alias("merged_rows"),
    )
    return merged.select(*geography.columns, "merged_rows")


def _build_key_mapping(geography: DataFrame, deduped: DataFrame) -> DataFrame:
    """Map each duplicate ``geography_id`` to its surviving id, ``moved_to``."""
    merged = deduped.filter("merged_rows > 1").selectExpr(
        *GEOGRAPHY_KEY, "geography_id AS moved_to"
    )
    matched = lookup(geography, merged, GEOGRAPHY_KEY, "geography_id", "inner")
    return matched.filter("geography_id != moved_to").select("geography_id", "moved_to")


def _collect_control_totals(facts: DataFrame) -> dict:
    return (
        facts.selectExpr("count(*) AS facts", "sum(sales) AS revenue").first().asDict()
    )


def repair_geography(target: Warehouse, star: Star | None = None) -> DataFrame:
    """Write the deduplicated geography and remapped facts of ``star`` (default: the target's).

    The facts are published first. Their new keys also exist in the old dimension, so a failure
    between the two writes leaves no orphaned facts. Returns the locations with their fact counts.
    """
    star = star or Star.from_warehouse(target)
    geography = star.dimension(GEOGRAPHY)
    deduped, before = run_concurrently(
        target.spark,
        lambda: pin(deduplicate_geography(geography)),
        lambda: _collect_control_totals(star.facts),
    )
    facts = lookup(
        star.facts,
        _build_key_mapping(geography, deduped),
        ["geography_id"],
        "order_item_id",
    )
    facts = facts.withColumn("geography_id", coalesce("moved_to", "geography_id"))

    def verify_totals(stored: DataFrame) -> None:
        if (after := _collect_control_totals(stored)) != before:
            raise DataQualityError(
                f"The repair would change the facts from {before} to {after}."
            )

    target.replace(FACT_ORDERS, facts.select(*star.facts.columns), verify_totals)
    target.replace(
        GEOGRAPHY.table,
        deduped.drop("merged_rows"),
        lambda stored: require_keys(GEOGRAPHY_KEY)(stored.dropna(subset=GEOGRAPHY_KEY)),
    )
    fact_counts = facts.groupBy("geography_id").agg(
        count("*").alias("fact_count"), count("moved_to").alias("moved_facts")
    )
    return deduped.join(fact_counts, "geography_id", "left").fillna(
        0, ["fact_count", "moved_facts"]
    )


def geography_fanout_repair(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the geography dimension by lookup key and remap facts to the surviving rows."""
    return repair_geography(
        target or Warehouse.scratch(spark), Star.from_folder(spark, data_dir)
    )
