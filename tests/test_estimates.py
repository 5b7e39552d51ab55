"""Test that approximate jobs stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from starloom.marts.dashboard import MONTHLY_SKETCHES, distinct_estimates
from starloom.profiling.columns import (
    JOIN_COLUMNS,
    estimate_column_cardinality,
    find_hot_values,
)
from starloom.reports.distribution import QUANTILES
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    parametrize_jobs,
    run_sql,
    table_rows,
)


def is_close(estimate, truth):
    return abs(estimate - truth) <= max(0.05 * truth, 2) and (estimate == 0) == (
        truth == 0
    )


@parametrize_jobs("approx_distinct_orders")
def test_distinct_counts_roll_up_from_stored_sketches(outcome, data_dir):
    exact_rows, _ = run_sql(
        data_dir,
        """
        SELECT CASE grouping(market, year, month)
                   WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'market' ELSE 'all' END,
               market, year, month, count(*), count(DISTINCT order_id), count(DISTINCT customer_sk)
        FROM wh_fact_orders JOIN wh_dim_date USING (date_id)
        JOIN wh_dim_geography USING (geography_id)
        GROUP BY ROLLUP (market, year, month) HAVING count(*) > 0""",
    )
    exact_counts = {row[:5]: row[5:] for row in exact_rows}
    estimates = outcome.result.collect()
    assert_same_rows([row[:5] for row in estimates], exact_counts)
    assert all(all(map(is_close, row[5:], exact_counts[row[:5]])) for row in estimates)
    stored_estimates = distinct_estimates(
        outcome.warehouse.read(MONTHLY_SKETCHES)
    ).collect()
    assert_same_rows([row[:5] for row in stored_estimates], exact_counts)


@parametrize_jobs("approx_column_cardinality")
def test_column_cardinality(outcome, data_dir):
    rows = table_rows(data_dir, "order_extract")
    estimates = outcome.result.collect()
    assert len(estimates) == 55
    for column, value_count, estimate in estimates:
        values = to_multiset([row[column]] for row in rows if row[column] is not None)
        assert estimate <= value_count == values.total()
        assert is_close(estimate, len(values)), column


def test_cardinality_counts_empty_strings_and_normalizes_signed_zeros(spark):
    df = spark.sql(
        "VALUES ('', 0D, double('NaN')), ('', -0D, double('NaN')) AS t(a, b, c)"
    )
    assert_same_rows(
        estimate_column_cardinality(df), [("a", 2, 1), ("b", 2, 1), ("c", 2, 1)]
    )


@parametrize_jobs("approx_hot_keys")
def test_hot_keys(outcome, data_dir):
    rows = table_rows(data_dir, "order_extract")
    counts = Counter(
        (c, str(row[c])) for row in rows for c in JOIN_COLUMNS if row[c] is not None
    )
    expected = [
        (*key, n, len(rows)) for key, n in counts.items() if n * 100 >= len(rows)
    ]
    assert_same_rows(outcome.result, expected)


def test_finds_hot_value_at_exact_threshold_in_high_cardinality_column(spark):
    df = spark.range(0, 50_000, 1, 7).selectExpr("if(id % 100 = 0, -1, id) AS key")
    assert_same_rows(find_hot_values(df, ["key"]), [("key", "-1", 500, 50_000)])


@parametrize_jobs("approx_profit_quantiles")
def test_profit_quantiles(outcome, data_dir):
    groups, _ = run_sql(
        data_dir,
        """SELECT department_name, category_name, count(*), list(profit ORDER BY profit)
           FROM wh_fact_orders JOIN wh_dim_product USING (product_sk)
           WHERE profit IS NOT NULL GROUP BY ALL""",
    )
    profits_by_group = {group[:3]: group[3] for group in groups}
    estimates = outcome.result.collect()
    assert_same_rows([row[:3] for row in estimates], profits_by_group)
    for row in estimates:
        values = profits_by_group[row[:3]]
        rank_tolerance = 0.01 * row.line_count + 1
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * row.line_count
                <= max_rank + rank_tolerance
            )
