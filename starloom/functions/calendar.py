"""Calendar expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, element_at, expr, lit, month

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()


def date_key(date_col: str) -> Column:
    """Convert a date or ``timestamp_ntz`` to a YYYYMMDD integer key."""
    return expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def month_name(date_col: str) -> Column:
    """Return the full English month name."""
    return element_at(lit(MONTH_NAMES), month(date_col))


def day_name(date_col: str) -> Column:
    """Return the full English weekday name."""
    return element_at(lit(DAY_NAMES), dayofweek(date_col))


def explode_date_range(start: str, end: str) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if either is null."""
    offsets = f"sequence(0, datediff({end}, {start}))"
    return expr(f"explode(transform({offsets}, offset -> date_add({start}, offset)))")
