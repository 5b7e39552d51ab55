"""Entity resolution for place names and customer ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, nullif, trim

from starloom.functions.text import ascii_lower
from starloom.operators.components import group_by_shared_tokens
from starloom.operators.joins import lookup
from starloom.operators.ordered import with_row_number
from starloom.runtime import pin
from starloom.sources.tables import read_extract
from starloom.star.dimensions import PLACE_SORT_COLUMNS


def _floor_to_hundredths(degrees: str) -> str:
    """Return SQL flooring a coordinate to hundredths; ``floor(x * 100)`` is off by one for 0.29."""
    rounded = f"rint({degrees} * 100)"
    return f"(int({rounded}) - int({degrees} < {rounded} / 100))"


def find_place_aliases(lines: DataFrame) -> DataFrame:
    """Group places within a country that share a 0.01 degree grid cell, directly or transitively.

    Places are numbered by descending row count, so a group's lowest number is its canonical place.
    """
    has_valid_coords = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    cell_sql = f"if({has_valid_coords}, {_floor_to_hundredths('latitude')} * 100000L + {_floor_to_hundredths('longitude')}, NULL)"
    lines_with_cell = lines.dropna(subset=PLACE_SORT_COLUMNS).withColumn(
        "cell", expr(cell_sql)
    )
    cell_counts = pin(lines_with_cell.groupBy(*PLACE_SORT_COLUMNS, "cell").count())
    place_counts = cell_counts.groupBy(*PLACE_SORT_COLUMNS).agg(
        F.sum("count").alias("row_count")
    )
    places = with_row_number(
        place_counts, "place", [desc("row_count"), *PLACE_SORT_COLUMNS]
    )

    cells = lookup(
        cell_counts.dropna(subset="cell"), places, PLACE_SORT_COLUMNS, "cell", "inner"
    )
    groups = group_by_shared_tokens(
        places, pin(cells.select("place", "order_country", "cell")), "place"
    )
    canonical_places = places.selectExpr(
        "place AS group_id", "order_region AS main_region", "order_city AS main_city"
    )
    return lookup(groups, canonical_places, ["group_id"], "place").select(
        *PLACE_SORT_COLUMNS, "row_count", "main_region", "main_city", "group_size"
    )


def resolve_customer_identities(lines: DataFrame) -> DataFrame:
    """Group customer ids that share an email or a loyalty card, directly or transitively."""
    raw_contacts = lines.dropna(subset="customer_id").unpivot(
        "customer_id", ["customer_email", "loyalty_card"], "kind", "written"
    )
    normalised_value = nullif(ascii_lower(trim("written")), lit("")).alias("value")
    contacts = pin(
        raw_contacts.distinct().select("customer_id", "kind", normalised_value)
    )
    customers = contacts.select("customer_id").distinct()
    groups = group_by_shared_tokens(customers, contacts.dropna(), "customer_id")
    return groups.withColumnRenamed("group_id", "master_id")


def geography_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group geography keys that are spelling variants or suburbs, and pick a canonical key."""
    return find_place_aliases(read_extract(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct ids that belong to the same customer, which a duplicate key check would miss."""
    return resolve_customer_identities(read_extract(spark, data_dir))
