"""Test exact arithmetic and text expressions, using Python's decimal module as the reference."""

import math
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import reduce

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions import decimals
from starloom.functions.text import format_plain_number
from starloom.runtime import create_metrics_df

EXACT_DECIMAL_CONTEXT = Context(prec=800, rounding=ROUND_HALF_UP)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)

half_cents = st.integers(-(10**13), 10**13).map(
    lambda n: float(Decimal(n * 5).scaleb(-3))
)


def round_to_decimal(value, precision, scale):
    if not value.is_finite():
        return None
    result = value.quantize(Decimal(1).scaleb(-scale), context=EXACT_DECIMAL_CONTEXT)
    return result if abs(result) < 10 ** (precision - scale) else None


@few_examples
@given(st.lists(st.floats() | half_cents, min_size=100, max_size=200))
@example(
    [2.675, -1.005, 1.0049999999999997, 9999999999.994999, 9999999999.995, 0.005, -0.0]
)
def test_doubles_round_using_decimal_representation(spark, values):
    df = create_metrics_df(spark, [(value,) for value in values], "x double")
    results = df.select(
        decimals.to_decimal("x", 12, 2), decimals.overflows("x", 12, 2)
    ).collect()
    expected = [round_to_decimal(Decimal(repr(value)), 12, 2) for value in values]
    assert results == [(amount, amount is None) for amount in expected]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(-999, 10**6)),
        min_size=100,
    )
)
@example(
    [(10000, 20001), (1, 2), (-1, 2), (1, -2), (5, 0), (10**21, 1), (499999999, 10**9)]
)
@example([(10**18 - 1, 1), (2 * 10**18 - 3, 2), (2 * 10**18 - 1, 2)])
def test_safe_divide_rounds_only_once(spark, pairs):
    operands = [(Decimal(cents).scaleb(-2), count) for cents, count in pairs]
    df = create_metrics_df(spark, operands, "total decimal(22,2), count bigint")
    results = [
        value
        for (value,) in df.select(decimals.safe_divide("total", "count", 2)).collect()
    ]
    assert results == [
        round_to_decimal(EXACT_DECIMAL_CONTEXT.divide(a, b), 18, 2) if b else None
        for a, b in operands
    ]


def test_mean_percent_rounds_half_up(spark):
    assert spark.range(80).agg(decimals.mean_percent("int(id < 23)")).first()[
        0
    ] == Decimal("28.8")


NEAR_TIES = [
    0.005,
    -0.005,
    5e-5,
    1e-19,
    -1e-19,
    3e-300,
    -2e-300,
    -1e-300,
    1e7,
    3e30,
    -2e30,
    -1e30,
]
summands = st.lists(st.sampled_from(NEAR_TIES) | st.floats(-9e14, 9e14), min_size=1)


@few_examples
@given(st.lists(summands, min_size=60))
@example(
    [
        [0.1, 0.7, 0.005, math.nan, math.inf],
        [1e300, 1.0],
        [1e300, 1.0, -1e300],
        [math.nan],
    ]
)
@example([[4.9999999999999996e-05], [0.005, -1e-19], [0.005, -5e-324]])
@example([[9e19, 0.005], NEAR_TIES[2:]])
def test_doubles_sum_exactly_using_decimal_representation(spark, groups):
    rows = [
        (group_id, value)
        for group_id, group in enumerate(groups)
        for value in (*group, None)
    ]
    partial_sums_df = decimals.aggregate_partial_sums(
        create_metrics_df(spark, rows, "id int, x double"), ["id"], ["x"]
    )
    sum_expr = decimals.exact_decimal_sum("x").alias("x")
    totals_df = partial_sums_df.groupBy("id").agg(sum_expr, F.sum("x_count").alias("n"))
    rounded_total = col("x").try_cast("decimal(22,2)")
    result_df = totals_df.select("id", rounded_total, decimals.safe_divide("x", "n", 4))
    for (_, total, mean), group in zip(
        sorted(result_df.collect()), groups, strict=True
    ):
        decimal_values = [Decimal(repr(x)) for x in group if math.isfinite(x)] or [
            Decimal("NaN")
        ]
        exact_sum = reduce(EXACT_DECIMAL_CONTEXT.add, decimal_values)
        assert total == round_to_decimal(exact_sum, 22, 2)
        assert mean == round_to_decimal(
            EXACT_DECIMAL_CONTEXT.divide(exact_sum, len(decimal_values)), 18, 4
        )


def test_format_plain_number_omits_exponent_and_zero_fraction(spark):
    cases = {
        725.0: "725",
        -0.0: "0",
        12345678.5: "12345678.5",
        1e22: "1" + "0" * 22,
        float("inf"): None,
    }
    df = create_metrics_df(spark, [(value,) for value in cases], "x double")
    assert [text for (text,) in df.select(format_plain_number("x")).collect()] == list(
        cases.values()
    )
