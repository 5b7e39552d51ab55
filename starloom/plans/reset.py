"""Drop a warehouse's tables before a full reload."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import DataQualityError
from starloom.marts.core import MART_BUILDERS
from starloom.model import CORE_TABLES, LAYERS, LOAD_WATERMARKS, STAGED_ORDERS
from starloom.reporting import report
from starloom.runtime import run_concurrently, create_metrics_df
from starloom.sources.tables import read_extract, read_table
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.star.schema import Star


def _list_owned_tables(target: Warehouse, layer: str) -> list[Table]:
    """List this library's tables in a layer, with dimensions after the tables that reference them."""
    names = {
        table.name
        for table in (*target.tables(layer), *CORE_TABLES)
        if table.layer == layer
    }
    return [
        Table(layer, name)
        for name in sorted(names, key=lambda n: (n.startswith("dim_"), n))
    ]


def require_no_foreign_tables(target: Warehouse) -> None:
    """Raise if any of ``LAYERS`` contains a table that this library does not own."""
    foreign_tables = []
    for layer in LAYERS:
        owned_names = {
            name
            for table in _list_owned_tables(target, layer)
            for name in target.catalog_names(table)
        }
        foreign_tables += [
            f"{layer}.{name}"
            for name in target.catalog_entries(layer)
            if name not in owned_names
        ]
    if foreign_tables:
        raise DataQualityError(
            f"The layers hold tables of others: {', '.join(foreign_tables)}."
        )


def reset_warehouse(target: Warehouse) -> None:
    """Drop all marts, then facts, dimensions and staging, ignoring missing tables.

    This order ensures that an interrupted reset never leaves a table without its dependencies.
    Streaming journals are dropped along with their aggregates. Tables in ``LAYERS`` that this
    library does not own are preserved, but cause the final check to raise.
    """
    for layer in (*reversed(LAYERS), "state"):
        for table in _list_owned_tables(target, layer):
            target.drop(table)
    if remaining := [
        f"{layer}.{name}" for layer in LAYERS for name in target.catalog_entries(layer)
    ]:
        raise DataQualityError(
            f"After the reset, the layers still hold {', '.join(remaining)}."
        )
    report("reset", tables_left=0)


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a reset on a scratch copy of the warehouse and report which tables it drops."""
    target, source = Warehouse.scratch(spark), Star.from_folder(spark, data_dir)
    source = source.with_table(
        STAGED_ORDERS, deduplicate_wide_lines(read_extract(spark, data_dir))
    )
    source = source.with_table(
        LOAD_WATERMARKS, read_table(spark, data_dir, "load_watermarks")
    )

    def write_table(table: Table) -> int:
        df = (
            MART_BUILDERS[table](source)
            if table in MART_BUILDERS
            else source.read(table)
        )
        return target.replace(table, df)

    tables = (*CORE_TABLES, LOAD_WATERMARKS)
    rows_before = run_concurrently(
        spark, *(partial(write_table, table) for table in tables)
    )
    reset_warehouse(target)
    results = [
        (table.name, count, target.exists(table) or bool(target.data_files(table)))
        for table, count in zip(tables, rows_before)
    ]
    return create_metrics_df(
        spark, results, "table_name string, rows_before bigint, present_after boolean"
    )
