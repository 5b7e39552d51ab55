"""Test that bitmap-based operators match a plain join, including when keys collide on a slot."""

import pytest

from starloom.operators.bitmaps import BITMAP_SLOTS, with_label
from starloom.operators.dedup import keep_last, keep_last_wide
from starloom.operators.joins import filter_by_batch_keys
from starloom.runtime import create_metrics_df
from tests.helpers import assert_same_rows, session_settings

KEYS = [
    None,
    0,
    -1,
    63,
    64,
    5,
    5 + BITMAP_SLOTS,
    5 - BITMAP_SLOTS,
    BITMAP_SLOTS,
    -(2**63),
    2**63 - 1,
]


@pytest.fixture(autouse=True, params=["-1", "1b"])
def no_table_fits(request, spark):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def create_keys_df(spark, keys):
    return create_metrics_df(spark, list(enumerate(keys)), "id bigint, key bigint")


def test_keep_last_wide_matches_keep_last(spark):
    df = create_keys_df(spark, [*KEYS, None, 5, 63]).union(
        create_keys_df(spark, KEYS[:2])
    )
    assert_same_rows(keep_last_wide(df, "key", "id"), keep_last(df, "key", "id"))


def test_with_label_assigns_correct_label_to_each_row(spark):
    labels = ("a", None, "b")
    df = create_keys_df(spark, KEYS)
    labelled_df = df.selectExpr("*", "array('a', NULL, 'b')[int(id % 3)] AS label")
    assert_same_rows(with_label(df, labelled_df, "key", "label", labels), labelled_df)


@pytest.mark.parametrize(
    "wanted",
    [[-1, 5, 63], [None, 5, BITMAP_SLOTS], [-1, 63, 5 + BITMAP_SLOTS], [None], []],
)
def test_filter_by_batch_keys_keeps_only_matching_keys(spark, wanted):
    filtered_df = filter_by_batch_keys(
        create_keys_df(spark, KEYS), create_keys_df(spark, wanted), "key"
    )
    assert_same_rows(filtered_df.select("key"), [(key,) for key in wanted])
