"""Exact monetary arithmetic. Every result is rounded once, half away from zero (HALF_UP).

``avg`` is not accurate enough for published figures: over integers it returns a double, so 23 late
lines out of 80 come out as 28.7%, and over decimals it rounds to four extra digits before the
caller rounds again. Arguments are column names or SQL expressions.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MONEY_TOTAL = "decimal(22,2)"


def to_decimal(value: str, precision: int, scale: int) -> Column:
    """Cast a double to decimal, rounding its string representation (2.675 becomes 2.68).

    Returns null for non-finite values and on overflow.
    """
    return expr(f"try_cast({value} AS DECIMAL({precision}, {scale}))")


def overflows(value: str, precision: int, scale: int) -> Column:
    """Check whether a double would overflow in ``to_decimal``; false for null.

    Comparing against the smallest value that rounds out of range is much cheaper than casting.
    Spark orders NaN above infinity, so the same comparison catches non-finite values.
    """
    limit = Decimal(10) ** (precision - scale) - Decimal(5).scaleb(-scale - 1)
    return expr(f"coalesce(abs({value}) >= {limit}D, false)")


def money_sum(value: str) -> Column:
    """Return the exact sum of an amount, or null if there are no values."""
    return expr(f"CAST(sum({value}) AS {MONEY_TOTAL})")


def money_sum_or_zero(value: str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no values."""
    return expr(f"CAST(coalesce(sum({value}), 0) AS {MONEY_TOTAL})")


def safe_divide(
    dividend: str, divisor: str, places: int, precision: int = 18
) -> Column:
    """Divide integers or decimals and round, returning null on division by zero or overflow.

    Integer division truncates the exact quotient to a multiple of half a unit in the last place.
    That is enough to determine the rounding direction, which avoids double rounding.
    """
    step = f"{Decimal(5).scaleb(-places - 1):f}"
    return expr(f"""
        CASE WHEN abs(double({dividend})) < abs(double({divisor})) * 2e{18 - places}
             THEN try_cast((({dividend}) div (({divisor}) * {step})) * {step}
                           AS DECIMAL({precision}, {places}))
        END""")


def percent(part: str, total: str, places: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return safe_divide(part, f"({total}) * 0.01", places)


def mean(value: str, places: int, precision: int = 18) -> Column:
    """Return the mean of an integer or decimal column, ignoring nulls."""
    return safe_divide(f"sum({value})", f"count({value})", places, precision)


def mean_percent(value: str) -> Column:
    """Return the mean of a flag or ratio as a percentage, rounded to one decimal place."""
    return percent(f"sum({value})", f"count({value})")


def aggregate_partial_sums(
    df: DataFrame,
    keys: Sequence[str | Column],
    double_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the partial sums for ``exact_decimal_sum``, along with any extra aggregates.

    No decimal type can represent every double. Spark uses scientific notation for magnitudes below
    0.001 or of at least ten million, so their mantissas are summed in one extra group per exponent.
    """
    exponents, partial_aggs = [], []
    for name in double_cols:
        has_exponent = f"""{name} != 0 AND abs({name}) < 1e-3
                           OR abs({name}) >= 1e7 AND abs({name}) < double('Infinity')"""
        exponent = f"int(substring_index(string({name}), 'E', -1))"
        mantissa = (
            f"try_cast(substring_index(string({name}), 'E', 1) AS DECIMAL(28, 19))"
        )
        exponents.append(expr(f"if({has_exponent}, {exponent}, 0) AS {name}_exponent"))
        partial_aggs.append(expr(f"sum({mantissa}) AS {name}_total"))
        partial_aggs.append(
            expr(f"count_if(abs({name}) < double('Infinity')) AS {name}_count")
        )
    return df.groupBy(*keys, *exponents).agg(*partial_aggs, *extra_aggs)


def _truncate_with_sticky_digit(value: str, places: int) -> str:
    """Floor a decimal to ``places`` decimal places and append a sticky digit of 5 if inexact.

    The result compares the same as the exact value against any number with that many places.
    """
    data_type = f"DECIMAL(35, {places + 1})"
    floor = f"floor(exact, {places})"
    truncated = (
        f"CAST({floor} AS {data_type}) + if({floor} = exact, 0, 5e-{places + 1}BD)"
    )
    return f"transform(array({value}), exact -> CAST({truncated} AS {data_type}))[0]"


def exact_decimal_sum(name: str) -> Column:
    """Combine ``aggregate_partial_sums`` output into the sum of a column's finite values.

    Values are summed by their decimal string representation. The result is exact when rounded to
    fewer than ten places, either directly or after dividing by ``sum(<name>_count)``. Groups with
    an exponent are rescaled one digit at a time, starting from the lowest and highest exponents.
    """
    exponent = f"{name}_exponent"
    total = f"{name}_total"
    groups = f"collect_list(if({exponent} = 0, NULL, struct({exponent} AS e, {total} AS total)))"
    step_sum = f"""aggregate(filter({groups}, g -> g.e = step), CAST(0 AS DECIMAL(32, 17)),
                            (so_far, g) -> CAST(so_far + CAST(g.total AS DECIMAL(32, 17))
                                                AS DECIMAL(32, 17)))"""
    small_sum = f"""aggregate(sequence(least(min({exponent}), -1), -1), CAST(0 AS DECIMAL(35, 20)),
                          (lower, step) -> {_truncate_with_sticky_digit(f"(lower + {step_sum}) * 0.1", 19)})"""
    large_sum = f"""aggregate(sequence(greatest(max({exponent}), 7), 7), CAST(0 AS DECIMAL(34, 17)),
                          (upper, step) -> try_cast(upper * 10 + {step_sum} AS DECIMAL(34, 17)))"""
    plain_sum = f"try_sum(if({exponent} = 0, coalesce({total}, 0), 0))"
    high_part = f"CAST({large_sum} * 10000000 AS DECIMAL(35, 11)) + floor({plain_sum})"
    low_part = _truncate_with_sticky_digit(f"pmod({plain_sum}, 1) + {small_sum}", 10)
    return expr(f"if(sum({name}_count) > 0, {high_part} + {low_part}, NULL)")
