"""Test that the generic operators match their naive equivalents and mitigate key skew."""

import random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from starloom import DataQualityError
from starloom.operators.components import connected_components
from starloom.operators.dedup import keep_last
from starloom.operators.history import verify_versions
from starloom.operators.joins import (
    _sketch_frequent_values,
    fits_broadcast,
    find_hot_keys,
    lookup,
    filter_by_batch_keys,
)
from starloom.operators.ordered import (
    Ordered,
    lead_value,
    last_non_null,
    with_row_number,
    lag_value,
    running_count,
    running_sum,
)
from starloom.runtime import pin, pin_columnar
from tests.helpers import assert_same_rows, physical_plan, session_settings


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where two thirds share one key and some have a null key."""
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 30 > 0 THEN id % 41 END AS key",
        "if(id % 1100 = 1, id, NULL) AS sparse",
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(
    spark, cluster_plans, skewed, how
):
    lookup_df = spark.range(30).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup(skewed, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        max_partition_fraction(joined_df)
        < 0.6
        < max_partition_fraction(skewed.join(lookup_df, "key", how))
    )


def test_fits_broadcast_respects_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert fits_broadcast(spark.range(1000))
        assert not fits_broadcast(spark.range(2000))
        assert fits_broadcast(spark.range(10**6).filter("id % 5000 = 0"))


def test_large_compressible_table_is_not_broadcast(spark, skewed):
    lookup_df = pin_columnar(
        spark.range(0, 500, 1, 1).selectExpr("id AS key", "space(9000) AS text")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined_df = lookup(skewed, lookup_df, ["key"], "id")
        assert len(joined_df.collect()) == 3000 and "Broadcast" not in physical_plan(
            joined_df
        )


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, [["key"], ["id"]])) == 1
    assert not find_hot_keys(skewed.selectExpr("id % 100 AS key"), [["key"]])
    assert not find_hot_keys(skewed.filter("id < 0"), [["key"]])


def test_frequency_sketch_excludes_rare_values(spark):
    hashes_df = spark.range(40_000).selectExpr(
        "id div 2000 AS part", "if(id % 4 = 0, -1, id) AS hash"
    )
    assert_same_rows(
        _sketch_frequent_values(hashes_df, 160), [(-1, 500), (None, 2000)] * 20
    )


@pytest.mark.parametrize("limit", ["-1", "1m"])
def test_batch_key_filter_pushes_down_key_ranges(spark, limit):
    stored_df = pin_columnar(
        spark.range(-1, 50_000).selectExpr("nullif(id, -1) AS key")
    )
    keys = [None, -(2**63), 2**63 - 1, 7, 7, *range(1000, 49_000, 700)]
    batch_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_same_rows(
            filter_by_batch_keys(stored_df, batch_df, "key"),
            [(key,) for key in (None, *keys[4:])],
        )
        plan = physical_plan(
            filter_by_batch_keys(stored_df, batch_df.filter("key IN (7, 1000)"), "key")
        )
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(key,7),LessThanOrEqual(key,7))"
        in plan
    )


def test_partial_deduplication_runs_before_shuffle(skewed):
    plan = physical_plan(keep_last(skewed, "key", "id"))
    assert plan.index("Exchange") < plan.index("Partial")


def test_scan_matches_window_functions(cluster_plans, skewed):
    ordered = Ordered.by(skewed, ["key"], ["id"])
    scanned = ordered.scan(
        number=running_count(),
        total=running_sum(col("id")),
        before=lag_value(col("id")),
        after=lead_value(col("id")),
        filled=last_non_null(col("sparse")),
    )
    functions = ("row_number()", "sum(id)", "lag(id)", "lead(id)", "last(sparse, true)")
    window_exprs = [
        f"{function} OVER (PARTITION BY key ORDER BY id)" for function in functions
    ]
    assert_same_rows(scanned.rows, skewed.selectExpr("*", *window_exprs))
    assert max_partition_fraction(pin(scanned.rows)) < 0.3


def test_scan_shuffles_only_summaries_and_leaves_catalog_unchanged(
    spark, cluster_plans, skewed
):
    tables_before = spark.catalog.listTables()
    ordered = Ordered.by(skewed, ["key"], ["id"]).keep("id % 2 = 0")
    plan = physical_plan(ordered.scan(number=running_count()).rows)
    row_plan, summary_plan = plan.split("BroadcastExchange")
    assert "Window" in row_plan and "Exchange" not in row_plan
    assert summary_plan.count("Exchange") == 1
    assert spark.catalog.listTables() == tables_before


def test_scan_skips_slices_emptied_by_filter(cluster_plans, skewed):
    filtered = Ordered.by(skewed, ["key"], ["id"]).keep("id IN (1, 2999)")
    scanned_df = filtered.scan(before=lag_value(col("id")), number=running_count()).rows
    assert_same_rows(
        scanned_df.select("id", "before", "number"), [(1, None, 1), (2999, 1, 2)]
    )


def test_row_numbers_are_consecutive_across_partitions(cluster_plans, skewed):
    numbered_df = with_row_number(
        skewed.repartition(7), "number", [desc("id")], after=10
    )
    assert_same_rows(
        numbered_df.select("number", "id"),
        [(3010 - row_id, row_id) for row_id in range(3000)],
    )


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1)], "a bigint, b bigint")
    ).isEmpty()


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(-100, 400), 300)
    star = [(999, leaf) for leaf in range(500, 700)]
    edges = [*zip(chain, chain[1:]), *star, (1001, 1000), (5000, 5000)]
    expected = [(node, min(chain)) for node in chain]
    expected += [(node, 500) for node in (999, *range(500, 700))]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(components_df, [*expected, (1000, 1000), (1001, 1000)])


@pytest.mark.parametrize(
    "periods",
    [
        pytest.param([(1, 0, 6), (2, 5, None)], id="overlap"),
        pytest.param([(1, 0, 4), (2, 5, None)], id="gap"),
        pytest.param([(1, 0, None), (2, 5, None)], id="two current"),
        pytest.param([(1, 0, 5)], id="none current"),
        pytest.param([(1, 9, 5), (2, 5, None)], id="backwards"),
    ],
)
def test_invalid_scd2_history_is_rejected(spark, periods):
    history_df = spark.createDataFrame(
        periods, "version int, valid_from int, valid_to int"
    )
    with pytest.raises(DataQualityError):
        verify_versions(
            history_df.selectExpr("1 AS id", "*", "valid_to IS NULL AS is_current"),
            "id",
        )
