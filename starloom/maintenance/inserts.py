"""Idempotent inserts that skip existing keys, so a load can safely be rerun."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json, xxhash64

from starloom.functions.text import identifier
from starloom.operators.dedup import keep_first
from starloom.operators.joins import filter_by_batch_keys
from starloom.reporting import report
from starloom.runtime import run_concurrently, pin
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.facts import fact_value
from starloom.star.schema import Star

ORDER_ITEMS = Table("warehouse", "fact_order_items")

_ITEM_VALUE_COLUMNS = ("quantity", "sales", "order_status")


def get_null_key_table(table: Table) -> Table:
    """Return the audit table where ``insert_missing`` quarantines rows with a null key."""
    return Table("audit", f"{table.name}_keyless")


def line_hash(lines: DataFrame) -> Column:
    """Hash a line's contents to distinguish lines at the same position in different extracts."""
    return xxhash64(to_json(struct(*map(identifier, sorted(lines.columns)))))


def quarantine_once(
    target: Warehouse, table: Table, rows: DataFrame, position: str
) -> int:
    """Append rows to a quarantine table, skipping any written by an earlier attempt."""
    rows = rows.withColumn("line_hash", line_hash(rows))
    if target.exists(table):
        rows = pin(rows)
        existing_rows = filter_by_batch_keys(target.read(table), rows, position)
        rows = rows.join(existing_rows, [position, "line_hash"], "left_anti")
    return target.append(table, rows)


def insert_missing(
    target: Warehouse, table: Table, batch: DataFrame, key: str, position: str
) -> dict[str, int]:
    """Insert the first row for each key not already in the table. Existing rows are never updated.

    ``batch`` has the table's columns and a unique ``position``. Returns the number of rows
    inserted, skipped, and quarantined for a null key.
    """
    valid_rows = batch.filter(f"{key} IS NOT NULL")
    null_key_rows = batch.filter(f"{key} IS NULL")
    new_rows = keep_first(valid_rows, key, position).join(
        target.read(table), key, "left_anti"
    )
    inserted, (valid_count, null_count), _ = run_concurrently(
        target.spark,
        lambda: target.append(table, new_rows.drop(position)),
        batch.selectExpr(f"count({key})", f"count(*) - count({key})").first,
        lambda: quarantine_once(
            target, get_null_key_table(table), null_key_rows, position
        ),
    )
    metrics = {
        "inserted": inserted,
        "skipped": valid_count - inserted,
        "without_key": null_count,
    }
    report(f"{table.name} insert", **metrics)
    return metrics


def insert_skip_conflicts(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Insert the extract into a narrow order items table, skipping key conflicts; flag new rows."""
    target = target or Warehouse.scratch(spark)
    id_columns = ("order_item_id", "order_id")
    if not target.exists(ORDER_ITEMS):
        facts = Star.from_folder(spark, data_dir).facts
        target.replace(ORDER_ITEMS, facts.select(*id_columns, *_ITEM_VALUE_COLUMNS))
    batch = read_extract(spark, data_dir).select(
        *id_columns, *map(fact_value, _ITEM_VALUE_COLUMNS), "source_row"
    )
    insert_missing(target, ORDER_ITEMS, batch, "order_item_id", "source_row")
    return target.read_marking_last_load(ORDER_ITEMS, "inserted")
