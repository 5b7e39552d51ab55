"""Dimension grain profiling: functional dependencies on lookup keys, and join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from starloom.model import GEOGRAPHY_KEY
from starloom.operators.joins import union_by_name
from starloom.runtime import pin_columnar
from starloom.staging.lines import read_staged

# Each candidate's lookup key, and the columns that it would add to the dimension's grain.
GRAIN_CANDIDATES = {
    "geography_key": (GEOGRAPHY_KEY, ()),
    "geography_state": (GEOGRAPHY_KEY, ("order_state", "market")),
    "geography_coordinates": (GEOGRAPHY_KEY, ("latitude", "longitude")),
    "customer_distinct": (
        ("customer_id",),
        ("customer_segment", "customer_city", "customer_zipcode"),
    ),
    "product_distinct": (("product_card_id",), ("category_name", "product_price")),
}


def find_ambiguous_places(staged: DataFrame) -> DataFrame:
    """Return the geography keys that map to more than one state or market."""
    variants = (
        staged.dropna(subset=GEOGRAPHY_KEY)
        .groupBy(*GEOGRAPHY_KEY, "order_state", "market")
        .count()
    )
    places = variants.groupBy(*GEOGRAPHY_KEY).agg(
        F.sum("count").alias("line_count"),
        count_distinct("order_state").alias("state_count"),
        count_distinct("market").alias("market_count"),
        F.min("order_state").alias("least_state"),
        F.max("order_state").alias("greatest_state"),
    )
    return places.filter("state_count > 1 OR market_count > 1")


def measure_grain_fanout(
    lines: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row of join fan-out metrics for a dimension distinct on ``key`` and ``attributes``.

    The join size is computed per key as lines times matches, without running the join.
    """
    dimension = lines.dropna(subset=key).groupBy(*key, *attributes).count()
    key_counts = dimension.groupBy(*key).agg(
        count("*").alias("matches"), F.sum("count").alias("lines")
    )
    return key_counts.selectExpr(
        "sum(matches) AS dimension_rows",
        "count(*) AS lookup_keys",
        "count_if(matches > 1) AS repeated_keys",
        "max(matches) AS max_matches",
        "sum(matches * lines) AS joined_rows",
    ).fillna(0)


def profile_key_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the geography keys that do not uniquely determine state or market."""
    return find_ambiguous_places(read_staged(spark, data_dir))


def profile_dimension_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the join fan-out of candidate grains before building any dimension."""
    required_columns = {
        column
        for key, attributes in GRAIN_CANDIDATES.values()
        for column in (*key, *attributes)
    }
    lines = pin_columnar(read_staged(spark, data_dir).select(*sorted(required_columns)))
    return union_by_name(
        measure_grain_fanout(lines, key, attributes).select(
            lit(candidate).alias("candidate"), "*"
        )
        for candidate, (key, attributes) in GRAIN_CANDIDATES.items()
    )
