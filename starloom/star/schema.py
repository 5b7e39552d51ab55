"""Storage-independent access to a loaded star schema."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, when

from starloom.model import CUSTOMER, DIMENSIONS, FACT_ORDERS, Dimension
from starloom.operators.bitmaps import bit_position
from starloom.operators.joins import Lookup, find_hot_keys, join_lookups
from starloom.runtime import run_concurrently
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Table, Warehouse


class Star:
    """The fact table and its dimensions. Each is opened lazily, and that snapshot is reused."""

    def __init__(self, table_reader: Callable[[Table], DataFrame]):
        self.read = cache(table_reader)
        self._hot_keys = cache(
            lambda: find_hot_keys(self.facts, [[d.key] for d in DIMENSIONS])
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Load a star schema from exported ``wh_<table>.parquet`` datasets."""
        return cls(lambda table: read_table(spark, data_dir, export_name(table)))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Star":
        """Load a star schema from a warehouse's published tables."""
        return cls(warehouse.read)

    @property
    def facts(self) -> DataFrame:
        """The fact table, with one row per order line."""
        return self.read(FACT_ORDERS)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table."""
        return self.read(dimension.table)

    def with_table(self, table: Table, df: DataFrame) -> "Star":
        """Return a copy of this star schema with ``table`` replaced by ``df``."""
        return Star(
            lambda requested: df if requested == table else self.read(requested)
        )

    def join(
        self, attributes: dict[Dimension, Sequence[str]], how: str = "inner"
    ) -> DataFrame:
        """Join the facts to dimension attributes, given as SQL expressions.

        An inner join drops facts with a null or orphaned foreign key; a left join keeps them with
        null attributes.
        """
        lookups = [
            Lookup(
                self.dimension(dimension).selectExpr(dimension.key, *exprs),
                [dimension.key],
                how,
            )
            for dimension, exprs in attributes.items()
        ]
        return join_lookups(self.facts, lookups, "order_item_id", self._hot_keys)

    def with_found_flags(self, dimensions: Iterable[Dimension]) -> DataFrame:
        """Add ``<key>_found`` to the facts for each dimension: true if the key exists, else null.

        The customer dimension grows with the facts, so its keys are packed into 64-bit bitmap
        words. This allows far more keys to be broadcast before the facts have to be shuffled.
        """
        flag_exprs = {d: [f"true AS {d.key}_found"] for d in dimensions}
        if not flag_exprs.pop(CUSTOMER, None):
            return self.join(flag_exprs, how="left")
        word_index, bit_mask = bit_position(CUSTOMER.key)
        customers_by_word = self.dimension(CUSTOMER).groupBy(word_index.alias("_word"))
        lookups = [
            Lookup(customers_by_word.agg(bit_or(bit_mask).alias("_bits")), ["_word"]),
            *(
                Lookup(self.dimension(d).selectExpr(d.key, *flag_exprs[d]), [d.key])
                for d in flag_exprs
            ),
        ]
        facts = join_lookups(
            self.facts.withColumn("_word", word_index), lookups, "order_item_id"
        )
        found = when(col("_bits").bitwiseAND(bit_mask) != 0, True)
        return facts.withColumn(f"{CUSTOMER.key}_found", found).drop("_word", "_bits")

    def copy_to(self, target: Warehouse, tables: Iterable[Table]) -> None:
        """Copy the given tables to ``target``, skipping any that already exist there."""

        def copy_if_missing(table: Table) -> None:
            if not target.exists(table):
                target.replace(table, self.read(table))

        run_concurrently(
            target.spark, *(partial(copy_if_missing, table) for table in tables)
        )


def export_name(table: Table) -> str:
    """Return the dataset name of a warehouse table in an input directory."""
    return f"wh_{table.name}"
