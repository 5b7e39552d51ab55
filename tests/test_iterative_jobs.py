"""Test connected components and iterative outlier removal against brute-force references."""

import math
import string
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import mean, variance

import pytest

from starloom.model import FACT_ORDERS, PRODUCT
from starloom.reports.distribution import PROFIT_OUTLIERS, profit_outliers
from starloom.star.schema import Star
from tests.helpers import assert_same_rows, parametrize_jobs, run_sql, table_rows


def groups_by_shared_tokens(tokens_by_node):
    """Map each node to its connected component, linking nodes that share a token."""
    group_by_node = {node: {node} for node in tokens_by_node}
    first_node_by_token = {}
    for node, tokens in tokens_by_node.items():
        for token in tokens:
            merged = (
                group_by_node[node]
                | group_by_node[first_node_by_token.setdefault(token, node)]
            )
            group_by_node.update(dict.fromkeys(merged, merged))
    return group_by_node


@parametrize_jobs("customer_identity_groups")
def test_customer_identity_groups(outcome, data_dir):
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokens_by_customer = defaultdict(set)
    for row in table_rows(data_dir, "order_extract"):
        if row["customer_id"] is not None:
            identifiers = {
                c: (row[c] or "").strip(" ") for c in ("customer_email", "loyalty_card")
            }
            tokens_by_customer[row["customer_id"]] |= {
                (c, v.translate(lowercase_map)) for c, v in identifiers.items() if v
            }
    expected = [
        (key, min(group), len(group))
        for key, group in groups_by_shared_tokens(tokens_by_customer).items()
    ]
    assert_same_rows(outcome.result, expected)


@parametrize_jobs("geography_alias_groups")
def test_geography_alias_groups(outcome, data_dir):
    cells_by_location = defaultdict(set)
    row_counts = Counter()
    for row in table_rows(data_dir, "order_extract"):
        location = row["order_country"], row["order_region"], row["order_city"]
        point = row["latitude"], row["longitude"]
        if None not in location:
            row_counts[location] += 1
            grid_cells = cells_by_location[location]
            if None not in point and abs(point[0]) <= 90 and abs(point[1]) <= 180:
                grid_cells.add(
                    (location[0], *(math.floor(Decimal(repr(x)) * 100) for x in point))
                )
    expected = [
        (
            *location,
            row_counts[location],
            *min(group, key=lambda loc: (-row_counts[loc], loc))[1:],
            len(group),
        )
        for location, group in groups_by_shared_tokens(cells_by_location).items()
    ]
    assert_same_rows(outcome.result, expected)


def reference_clipped_summary(profits):
    """Summarize one category's profits after iterative 3-sigma clipping, using exact fractions."""
    remaining, clip_rounds, low_count, high_count = (
        list(map(Fraction, profits)),
        0,
        0,
        0,
    )
    while clip_rounds < 10 and len(remaining) > 1:
        sample_mean, sample_variance = mean(remaining), variance(remaining)
        outliers = [
            profit
            for profit in remaining
            if (profit - sample_mean) ** 2 > 9 * sample_variance
        ]
        if not outliers:
            break
        clip_rounds += 1
        low_count += sum(profit < sample_mean for profit in outliers)
        high_count += sum(profit > sample_mean for profit in outliers)
        remaining = [profit for profit in remaining if profit not in outliers]
    stats = (
        (Decimal(value.numerator) / value.denominator).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        for value in (min(remaining), max(remaining), mean(remaining))
    )
    return len(profits), clip_rounds, low_count, high_count, *stats


@parametrize_jobs("profit_outlier_limits")
def test_profit_outlier_limits(outcome, data_dir):
    groups, _ = run_sql(
        data_dir,
        """SELECT category_name, list(profit)
           FROM wh_fact_orders JOIN wh_dim_product USING (product_sk)
           WHERE profit IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (category, *reference_clipped_summary(profits)) for category, profits in groups
    ]
    assert_same_rows(outcome.result, expected)
    assert outcome.warehouse.read(PROFIT_OUTLIERS).count() == sum(
        row[3] + row[4] for row in expected
    )


@pytest.mark.parametrize(
    "profits",
    [
        pytest.param(
            [Decimal("0.10")] * 17 + [Decimal("-0.20"), Decimal("0.40")],
            id="on the limit",
        ),
        pytest.param(
            [Decimal(0)] * 9 + [Decimal(5) ** power for power in range(14)],
            id="endless",
        ),
    ],
)
def test_outlier_edge_cases(spark, profits):
    fact_rows = [(item_id, 1, profit) for item_id, profit in enumerate(profits)]
    tables = {
        FACT_ORDERS: spark.createDataFrame(
            fact_rows, "order_item_id bigint, product_sk bigint, profit decimal(12,2)"
        ),
        PRODUCT.table: spark.sql(
            "SELECT 1L AS product_sk, string(NULL) AS category_name"
        ),
    }
    summary_df, _ = profit_outliers(Star(tables.get))
    assert_same_rows(summary_df, [(None, *reference_clipped_summary(profits))])
