"""Tests for atomic table publishing: readers see the old or new version, never a partial write."""

from datetime import timedelta
from pathlib import Path

import pytest

from starloom import DataQualityError, Warehouse
from starloom.errors import ConcurrentChangeError
from starloom.quality.constraints import require_keys
from starloom.runtime import create_scratch_folder, get_shared_folder
from starloom.sources import warehouse as publishing
from starloom.sources.warehouse import COMPACTION_THRESHOLD, Table

UNPARTITIONED_TABLE = Table("warehouse", "numbers")
PARTITIONED_TABLE = Table("warehouse", "numbers", "nullif(id div 10, 2)", ("id",))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_published_table_is_queryable_with_sql(spark, warehouse):
    assert warehouse.replace(PARTITIONED_TABLE, spark.range(25)) == 25
    df = spark.sql(f"SELECT * FROM {warehouse.prefix}warehouse.numbers")
    assert (df.columns, ids(df)) == (["id"], list(range(25)))


@pytest.mark.parametrize("change", ["replace", "append"])
def test_failed_write_or_audit_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, change
):
    write = getattr(warehouse, change)
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(3))
    with pytest.raises(Exception, match="lost"):
        write(
            UNPARTITIONED_TABLE,
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
        )
    with pytest.raises(DataQualityError):
        write(
            UNPARTITIONED_TABLE,
            spark.range(2).selectExpr("7L AS id"),
            audit=require_keys("id"),
        )
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 1, 2]

    write(UNPARTITIONED_TABLE, spark.range(7, 8))
    assert (
        ids(warehouse.read(UNPARTITIONED_TABLE))
        == {"replace": [7], "append": [0, 1, 2, 7]}[change]
    )


def test_table_can_be_replaced_from_itself_and_expired_versions_are_removed(
    spark, warehouse
):
    warehouse.retention = timedelta(0)
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    for step in range(3):
        previous_df = warehouse.read(UNPARTITIONED_TABLE)
        warehouse.replace(UNPARTITIONED_TABLE, previous_df.selectExpr("id + 1 AS id"))
        assert (ids(previous_df), ids(warehouse.read(UNPARTITIONED_TABLE))) == (
            [step],
            [step + 1],
        )
    assert len(warehouse.catalog_entries("warehouse")) == 3


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.retention = timedelta(0)
    warehouse.replace(PARTITIONED_TABLE, spark.range(30))
    partition_0_files = {
        file for file in warehouse.data_files(PARTITIONED_TABLE) if "_part=0" in file
    }
    warehouse.append(PARTITIONED_TABLE, spark.range(15, 16), replacing=["1", "none"])
    assert warehouse.partitions(PARTITIONED_TABLE) == {"0", "1"}
    warehouse.append(PARTITIONED_TABLE, spark.range(40, 41))

    assert ids(warehouse.read(PARTITIONED_TABLE)) == [*range(10), 15, 40]
    assert ids(warehouse.read_partitions(PARTITIONED_TABLE, ["1", "4"])) == [15, 40]
    assert partition_0_files < set(warehouse.data_files(PARTITIONED_TABLE))
    assert not [
        file for file in warehouse.data_files(PARTITIONED_TABLE) if "_part=none" in file
    ]


@pytest.mark.parametrize("change", ["replace", "append"])
def test_old_versions_remain_readable_during_retention_period(
    spark, warehouse, monkeypatch, change
):
    start_ms, versions = publishing._now(), []
    for step in range(12):
        monkeypatch.setattr(publishing, "_now", lambda: start_ms + step * 25 * 60_000)
        options = {"replacing": ["0"]} if change == "append" else {}
        getattr(warehouse, change)(
            PARTITIONED_TABLE, spark.range(step % 10, step % 10 + 1), **options
        )
        versions.append(warehouse.read(PARTITIONED_TABLE))
        assert ids(versions[max(step - 3, 0)]) == [max(step - 3, 0)]
    assert len(warehouse.data_files(PARTITIONED_TABLE)) < 10


def test_write_is_rejected_after_concurrent_commit(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    concurrent_df = spark.range(5, 6)
    with pytest.raises(ConcurrentChangeError):
        warehouse.replace(
            UNPARTITIONED_TABLE,
            spark.range(9),
            lambda _: warehouse.append(UNPARTITIONED_TABLE, concurrent_df),
        )
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 5]


def test_transaction_commits_all_changes_or_none(spark, warehouse):
    other_table = Table("marts", "other")

    def stage_changes(transaction):
        transaction.append(UNPARTITIONED_TABLE, spark.range(1, 2))
        transaction.append(UNPARTITIONED_TABLE, spark.range(2, 3))
        transaction.replace(other_table, transaction.read(UNPARTITIONED_TABLE))
        assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0] and not warehouse.exists(
            other_table
        )

    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    with pytest.raises(KeyboardInterrupt), warehouse.together() as transaction:
        stage_changes(transaction)
        raise KeyboardInterrupt
    with warehouse.together() as transaction:
        stage_changes(transaction)
    assert (
        ids(warehouse.read(UNPARTITIONED_TABLE))
        == ids(warehouse.read(other_table))
        == [0, 1, 2]
    )


def test_small_upserts_are_compacted_without_rewriting_large_load(spark, warehouse):
    warehouse.retention = timedelta(0)
    keyed_table = Table(
        "state", "keyed", maxima=("step",), latest="PARTITION BY id ORDER BY step DESC"
    )
    warehouse.replace(keyed_table, spark.range(500).selectExpr("id", "0 AS step"))
    initial_files = set(warehouse.data_files(keyed_table))
    for step in range(1, 25):
        warehouse.append(
            keyed_table, spark.sql(f"SELECT {step % 5}L AS id, {step} AS step")
        )
    files = set(warehouse.data_files(keyed_table))
    assert (
        initial_files < files
        and len({Path(file).parent for file in files}) <= COMPACTION_THRESHOLD + 1
    )
    expected = dict.fromkeys(range(500), 0) | {step % 5: step for step in range(25)}
    assert sorted(warehouse.read(keyed_table).collect()) == list(expected.items())
    assert warehouse.greatest(keyed_table, "step") == 24


def test_table_supports_partition_and_schema_evolution(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(12))
    assert ids(warehouse.read_partitions(PARTITIONED_TABLE, ["1"])) == [10, 11]
    assert (
        warehouse.append(
            PARTITIONED_TABLE,
            warehouse.read(UNPARTITIONED_TABLE).filter("id = 5"),
            replacing=["0"],
        )
        == 1
    )
    warehouse.append(PARTITIONED_TABLE, spark.sql("SELECT 'new' AS `a.b`, 6L AS id"))
    assert dict(warehouse.read(PARTITIONED_TABLE).collect()) == {
        5: None,
        6: "new",
        10: None,
        11: None,
    }


def test_drop_preserves_tables_with_similar_names(spark, warehouse):
    similar_table = Table("warehouse", "numbers__backup")
    for table in (UNPARTITIONED_TABLE, similar_table):
        warehouse.replace(table, spark.range(2))
    warehouse.drop(UNPARTITIONED_TABLE)
    assert not warehouse.exists(UNPARTITIONED_TABLE) and not warehouse.data_files(
        UNPARTITIONED_TABLE
    )
    assert ids(warehouse.read(similar_table)) == [0, 1]


def test_database_prefix_cannot_be_reused_at_another_location(
    spark, warehouse, tmp_path
):
    warehouse_path = str(tmp_path / "data warehouse")
    Warehouse(spark, warehouse_path, warehouse.prefix).replace(
        UNPARTITIONED_TABLE, spark.range(2)
    )
    assert ids(
        Warehouse(spark, f"file:{warehouse_path}/", warehouse.prefix).read(
            UNPARTITIONED_TABLE
        )
    ) == [0, 1]
    with pytest.raises(ValueError, match="prefix of its own"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.prefix)


def test_view_with_missing_storage_table_can_be_dropped(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    spark.sql(f"DROP TABLE {warehouse.publication(UNPARTITIONED_TABLE).storage}")
    warehouse.drop(UNPARTITIONED_TABLE)
    assert warehouse.catalog_entries(UNPARTITIONED_TABLE.layer) == []


def test_write_leaves_session_config_unchanged(spark, warehouse):
    original_conf = spark.conf.getAll
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    assert spark.conf.getAll == original_conf


def test_scratch_folder_is_created_in_shared_folder(spark):
    assert Path(create_scratch_folder(spark, "test")).parent == Path(
        get_shared_folder(spark)
    )
