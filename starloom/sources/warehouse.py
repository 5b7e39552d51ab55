"""Warehouse tables in the session catalog, updated with the write-audit-publish pattern.

Readers query a view such as ``warehouse.dim_customer``, backed by a managed Parquet table
partitioned by load ID. Each update writes an unpublished load, audits it, and then redefines the
view. Only that last statement is visible to readers, so a job that fails at any point leaves the
previous version readable. An update is rejected if another was published while it ran (optimistic
concurrency control). Superseded data is kept for a retention period so running queries can finish.

The catalog manages the files: they are deleted only through ``DROP TABLE`` and ``DROP PARTITION``.
"""

import atexit
import copy
import json
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from starloom.errors import ConcurrentChangeError
from starloom.functions.text import identifier, literal
from starloom.reporting import report
from starloom.runtime import (
    absolute_path,
    with_observation,
    create_scratch_folder,
    tuned_for_wide_rows,
)

Audit = Callable[[DataFrame], object]

# Partition value for rows whose partition expression is null.
NULL_PARTITION = "none"

RETENTION = timedelta(hours=1)
# Once a table has this many loads, an append first compacts the most recent ones.
COMPACTION_THRESHOLD = 8

_LAYERS = ("staging", "warehouse", "marts", "audit", "state")

# Partition columns of the managed tables, excluded from the views.
_LOAD_COLUMN = "starloom_load"
_PARTITION_COLUMN = "starloom_part"
# A managed table's name is its view name followed by its first load ID in hex.
_STORAGE_SUFFIX = "__[0-9a-f]{12}"


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout.

    ``partition`` is a SQL expression that defines partitions, which can be read and overwritten
    independently. ``cluster`` lists the sort columns within each file, enabling data skipping with
    Parquet statistics. ``gather_by`` is a SQL expression to rebalance on before writing, producing
    fewer files with narrower value ranges. ``maxima`` lists columns whose maximum values are
    recorded at write time. These settings are transparent to readers.

    ``latest`` is a SQL window spec such as ``PARTITION BY id ORDER BY version DESC``. Reads are
    deduplicated to the first row per key (merge-on-read), so an upsert only appends changed rows.
    """

    layer: str
    name: str
    partition: str | None = None
    cluster: tuple[str, ...] = ()
    gather_by: str | None = None
    maxima: tuple[str, ...] = ()
    latest: str | None = None

    def partition_value(self) -> Column:
        """Return each row's partition value as a string column."""
        return expr(f"coalesce(string({self.partition}), '{NULL_PARTITION}')")


@dataclass(frozen=True)
class Publication:
    """Metadata for a table version, embedded in the view definition so both update atomically.

    The view exposes the listed ``loads`` of the managed table ``storage``; ``sizes`` holds their
    row counts as written. ``since`` maps overwritten partitions to their earliest valid load ID.
    ``tag`` is set by the last writer. Load IDs and ``published_at`` are epoch milliseconds. Once
    the ``earlier`` version is older than the retention period, data it superseded can be dropped.
    """

    storage: str
    partition: str | None
    latest: str | None = None
    loads: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    since: dict[str, int] = field(default_factory=dict)
    maxima: dict[str, int] = field(default_factory=dict)
    tag: str | None = None
    published_at: int = 0
    earlier: dict | None = None

    @property
    def rows(self) -> int:
        """The number of rows written by the latest load."""
        return self.sizes[-1]

    def query(self, partition_filter: str = "true", columns: str = "") -> str:
        """Build SQL for the published rows matching a partition filter, plus any extra columns."""
        predicates = [
            partition_filter,
            f"{_LOAD_COLUMN} IN ({', '.join(map(str, self.loads))})",
        ]
        for load_id, partitions in groupby(
            sorted(self.since, key=self.since.get), self.since.get
        ):
            predicates.append(
                f"({_LOAD_COLUMN} >= {load_id} OR NOT {_partition_predicate(partitions)})"
            )
        source_sql = f"{self.storage} WHERE {' AND '.join(predicates)}"
        excluded_cols = (
            f"{_LOAD_COLUMN}, {_PARTITION_COLUMN}" if self.partition else _LOAD_COLUMN
        )
        if self.latest:
            ranked_sql = f"SELECT *, row_number() OVER ({self.latest}) AS _rank FROM {source_sql}"
            source_sql = f"({ranked_sql}) WHERE _rank = 1"
            excluded_cols = f"{excluded_cols}, _rank"
        return f"SELECT * EXCEPT ({excluded_cols}){columns} FROM {source_sql}"

    def shows(self, spec: dict[str, str]) -> bool:
        """Return whether this version includes the partition with the given partition spec."""
        load_id = int(spec[_LOAD_COLUMN])
        return load_id in self.loads and load_id >= self.since.get(
            spec.get(_PARTITION_COLUMN), 0
        )


def _now() -> int:
    return time.time_ns() // 1_000_000


def _next_load_id(current: Publication | None) -> int:
    """Return a timestamp-based load ID, so a retry does not reuse a partially written partition."""
    return max(_now(), current.loads[-1] + 1 if current else 0)


def _partition_predicate(partitions: Iterable[str]) -> str:
    values_sql = ", ".join(literal(partition) for partition in partitions)
    return f"{_PARTITION_COLUMN} IN ({values_sql})" if values_sql else "false"


class Warehouse:
    """One database per layer, such as ``staging`` or ``marts``, all stored under one folder.

    ``prefix`` is prepended to each database name, so that one catalog can hold several warehouses.
    Superseded data is kept for at least ``retention``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.location = absolute_path(spark, location)
        self.prefix = prefix
        self.retention = retention
        # Inside `together`, maps each view name to (table, published version, pending version).
        self._drafts: (
            dict[str, tuple[Table, Publication | None, Publication]] | None
        ) = None
        # Tables are resolved by name, so a wrong location would modify another warehouse's tables.
        for layer in filter(self._has_layer, _LAYERS):
            db_location = unquote(
                spark.catalog.getDatabase(self.database(layer)).locationUri
            )
            if db_location != f"{self.location}/{layer}":
                raise ValueError(
                    f"The database {self.database(layer)} lies in {db_location}, not under "
                    f"{self.location}. Give this warehouse a prefix of its own."
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that is deleted on application exit."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"), prefix)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._unregister)
        return warehouse

    def database(self, layer: str) -> str:
        """Return a layer's database name."""
        return identifier(self.prefix + layer)

    def view(self, table: Table) -> str:
        """Return the qualified view name used to query a table."""
        return f"{self.database(table.layer)}.{table.name}"

    def create_layer(self, layer: str) -> None:
        """Create a layer's database if it does not exist."""
        db_location = literal(f"{self.location}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {db_location}"
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has a published or pending version."""
        return bool(self._draft(table)) or self.spark.catalog.tableExists(
            self.view(table)
        )

    def publication(self, table: Table) -> Publication | None:
        """Return the metadata of the table's latest version, or None if it does not exist."""
        if self._draft(table) or not self.exists(table):
            return self._draft(table)
        (view_info,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.view(table)} AS JSON"
        ).collect()
        metadata = (
            json.loads(view_info[0])["view_text"].split("/* ", 1)[1].split(" */", 1)[0]
        )
        return Publication(**json.loads(unquote(metadata)))

    def is_tagged(self, table: Table, tag: str) -> bool:
        """Return whether the latest version has ``tag``, so a restarted job can skip that step."""
        current = self.publication(table)
        return current is not None and current.tag == tag

    def greatest(self, table: Table, column: str) -> int | None:
        """Return the maximum value written to a ``maxima`` column, without scanning the table."""
        current = self.publication(table)
        return current.maxima.get(column) if current else None

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table; later writes do not affect the returned DataFrame."""
        draft = self._draft(table)
        return (
            self.spark.sql(draft.query())
            if draft
            else self.spark.table(self.view(table))
        )

    def partitions(self, table: Table) -> set[str]:
        """Return the values of the table's non-empty partitions, using catalog metadata."""
        current = self.publication(table)
        return {
            spec[_PARTITION_COLUMN]
            for spec in self._folders(current)
            if current.shows(spec)
        }

    def read_partitions(self, table: Table, partitions: list[str]) -> DataFrame:
        """Read the given partitions, using partition pruning if the stored layout matches."""
        current = self.publication(table)
        if current.partition != table.partition:
            return self.read(table).filter(table.partition_value().isin(partitions))
        return self.spark.sql(current.query(_partition_predicate(partitions)))

    def read_marking_last_load(self, table: Table, flag_col: str) -> DataFrame:
        """Read the table with a boolean column that flags rows from the latest load."""
        current = self.publication(table)
        return self.spark.sql(
            current.query(
                columns=f", {_LOAD_COLUMN} = {current.loads[-1]} AS {flag_col}"
            )
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        audit: Audit | None = None,
        tag: str | None = None,
    ) -> int:
        """Overwrite the entire table and return the number of rows written.

        ``audit`` receives the stored rows before they are published, and raises to reject them.
        """
        return self._replace(table, self.publication(table), rows, audit, tag).rows

    def append(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Iterable[str] = (),
        audit: Audit | None = None,
        tag: str | None = None,
    ) -> int:
        """Append rows, atomically overwriting the partitions in ``replacing``.

        Other files are rewritten only if the partitioning has changed or small loads need
        compaction. Creates the table if it does not exist and adds any new columns to its schema.
        Returns the number of rows written.
        """
        current = self.publication(table)
        if current is None:
            return self._replace(table, None, rows, audit, tag).rows
        if current.partition != table.partition:
            current = self.compact(table)
        current = self._merge_latest_loads(table, current)
        load_id = _next_load_id(current)
        retained = replace(
            current, since=current.since | dict.fromkeys(replacing, load_id), tag=tag
        )
        new_version = self._write(
            table, retained, self._aligned(current.storage, rows), load_id
        )
        return self._publish(table, current, new_version, audit).rows

    def compact(self, table: Table) -> Publication:
        """Compact appended files by rewriting the table as one load in its declared layout."""
        current = self.publication(table)
        return self._replace(
            table, current, self.spark.sql(current.query()), None, current.tag
        )

    def store(
        self, table: Table, rows: DataFrame, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, rows, audit)
        return self.read(table)

    @contextmanager
    def together(self) -> Iterator["Warehouse"]:
        """Yield a warehouse whose writes are visible only to itself until the block exits.

        If the block raises, nothing is published. Otherwise the views are updated sequentially, in
        the order in which their tables were first modified.
        """
        if self._drafts is not None:
            yield self
            return
        draft_warehouse = copy.copy(self)
        draft_warehouse._drafts = drafts = {}
        yield draft_warehouse
        draft_warehouse._drafts = None
        for table, base, _ in drafts.values():
            self._require_unchanged(table, base)
        for table, base, new_version in drafts.values():
            self._publish(table, base, new_version, None)

    def drop(self, table: Table) -> None:
        """Drop the table and all its loads. Safe to call on a missing or partly dropped table."""
        if self.exists(table):
            self.spark.sql(f"DROP VIEW {self.view(table)}")
        for storage_table in self._storages(table):
            self.spark.sql(f"DROP TABLE {storage_table}")

    def tables(self, layer: str) -> list[Table]:
        """List a layer's tables that have stored data, published or not, omitting their layouts."""
        storage_tables = self.catalog_entries(layer, f".+{_STORAGE_SUFFIX}")
        return [
            Table(layer, name)
            for name in sorted({s.rpartition("__")[0] for s in storage_tables})
        ]

    def catalog_entries(self, layer: str, pattern: str = ".*") -> list[str]:
        """List the names of a layer's views and tables that match a regular expression."""
        if not self._has_layer(layer):
            return []
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.database(layer)}")
        # SHOW TABLES includes temporary views, and one being dropped is not flagged as temporary.
        exists = self.spark.catalog.tableExists
        database = self.database(layer)
        names = [
            row.tableName
            for row in tables_df.collect()
            if re.fullmatch(pattern, row.tableName)
        ]
        return [name for name in names if exists(f"{database}.{identifier(name)}")]

    def catalog_names(self, table: Table) -> list[str]:
        """List the names of the table's view and storage tables."""
        return self.catalog_entries(table.layer, f"{table.name}({_STORAGE_SUFFIX})?")

    def data_files(self, table: Table) -> list[str]:
        """List the table's files in its layer's folder, including any not tracked by the catalog."""
        if not self._has_layer(table.layer):
            return []
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(f"{self.location}/{table.layer}").inputFiles()
        return [
            file
            for file in files
            if re.search(f"/{table.name}{_STORAGE_SUFFIX}/", file)
        ]

    def _has_layer(self, layer: str) -> bool:
        return self.spark.catalog.databaseExists(self.database(layer))

    def _draft(self, table: Table) -> Publication | None:
        draft_entry = (self._drafts or {}).get(self.view(table))
        return draft_entry and draft_entry[-1]

    def _storages(self, table: Table) -> list[str]:
        names = self.catalog_entries(table.layer, table.name + _STORAGE_SUFFIX)
        return [f"{self.database(table.layer)}.{name}" for name in names]

    def _replace(
        self,
        table: Table,
        current: Publication | None,
        rows: DataFrame,
        audit: Audit | None,
        tag: str | None,
    ) -> Publication:
        self.create_layer(table.layer)
        load_id = _next_load_id(current)
        storage_table = f"{self.view(table)}__{load_id:012x}"
        partition_ddl = (
            f"{_LOAD_COLUMN} BIGINT, {_PARTITION_COLUMN} STRING"
            if table.partition
            else f"{_LOAD_COLUMN} BIGINT"
        )
        self.spark.sql(
            f"CREATE TABLE {storage_table} ({rows.schema.toNullable().toDDL()}) "
            f"USING parquet PARTITIONED BY ({partition_ddl})"
        )
        new_version = self._write(
            table, Publication(storage_table, table.partition, tag=tag), rows, load_id
        )
        return self._publish(table, current, new_version, audit)

    def _merge_latest_loads(self, table: Table, current: Publication) -> Publication:
        """Compact loads, starting at the oldest that is no larger than all later loads combined.

        This keeps both the rewrites per row and the number of remaining loads logarithmic.
        """
        sizes = current.sizes
        candidate_indices = [
            i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if len(sizes) < COMPACTION_THRESHOLD or not candidate_indices:
            return current
        start = candidate_indices[0]
        rows = self.spark.sql(
            current.query(f"{_LOAD_COLUMN} >= {current.loads[start]}")
        )
        retained = replace(current, loads=current.loads[:start], sizes=sizes[:start])
        compacted = self._write(table, retained, rows, _next_load_id(current))
        return self._publish(table, current, compacted, None)

    def _aligned(self, storage_table: str, rows: DataFrame) -> DataFrame:
        """Add any new columns to the storage table, then align ``rows`` with its schema."""
        existing_cols = self.spark.table(storage_table).columns
        new_fields = StructType(
            [column for column in rows.schema if column.name not in existing_cols]
        )
        if new_fields.names:
            self.spark.sql(
                f"ALTER TABLE {storage_table} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
            )
        empty_df = (
            self.spark.table(storage_table)
            .filter("false")
            .drop(_LOAD_COLUMN, _PARTITION_COLUMN)
        )
        return empty_df.unionByName(rows, allowMissingColumns=True)

    def _write(
        self, table: Table, kept: Publication, rows: DataFrame, load_id: int
    ) -> Publication:
        """Write an unpublished load and return a new version that appends it to ``kept``."""
        if table.gather_by:
            # Rebalancing splits skewed partitions across tasks and coalesces small ones.
            keyed_df = rows.withColumn("_group", expr(table.gather_by))
            rows = keyed_df.hint("rebalance", "_group").drop("_group")
        if table.partition:
            rows = rows.withColumn(_PARTITION_COLUMN, table.partition_value())
            rows = rows.sortWithinPartitions(_PARTITION_COLUMN, *table.cluster)
        elif table.cluster:
            rows = rows.sortWithinPartitions(*table.cluster)
        max_exprs = {
            column: F.max(column) for column in table.maxima if column in rows.columns
        }
        rows, observation = with_observation(rows, _count=count("*"), **max_exprs)
        spec_sql = (
            f"{_LOAD_COLUMN} = {load_id}, {_PARTITION_COLUMN}"
            if table.partition
            else f"{_LOAD_COLUMN} = {load_id}"
        )
        with tuned_for_wide_rows(rows.sparkSession):
            insert_sql = (
                f"INSERT INTO {kept.storage} PARTITION ({spec_sql}) TABLE {{rows}}"
            )
            rows.sparkSession.sql(insert_sql, rows=rows)
        metrics = {
            name: value for name, value in observation.get.items() if value is not None
        }
        return replace(
            kept,
            latest=table.latest,
            loads=[*kept.loads, load_id],
            sizes=[*kept.sizes, metrics.pop("_count")],
            maxima=kept.maxima
            | {
                c: max(value, kept.maxima.get(c, value)) for c, value in metrics.items()
            },
        )

    def _require_unchanged(self, table: Table, base: Publication | None) -> None:
        if self.publication(table) != base:
            raise ConcurrentChangeError(
                f"Another job has changed {self.view(table)} meanwhile."
            )

    def _publish(
        self,
        table: Table,
        base: Publication | None,
        new_version: Publication,
        audit: Audit | None,
    ) -> Publication:
        if audit:
            audit(self.spark.sql(new_version.query()))
        view = self.view(table)
        if self._drafts is not None:
            self._drafts[view] = (
                table,
                self._drafts.get(view, (table, base))[1],
                new_version,
            )
            return new_version
        cleanup_version = self._drop_expired(table, base) if base else None
        new_version = replace(new_version, published_at=_now(), earlier=cleanup_version)
        metadata = quote(json.dumps(asdict(new_version)), safe=' {}[]":,')
        query = new_version.query().replace("SELECT", f"SELECT /* {metadata} */", 1)
        self._require_unchanged(table, base)
        self.spark.sql(f"{'ALTER' if base else 'CREATE'} VIEW {view} AS {query}")
        report(f"{table.layer}.{table.name}", rows_written=new_version.rows)
        return new_version

    def _folders(self, current: Publication) -> list[dict[str, str]]:
        """Return the storage table's partition specs as column-to-value mappings."""
        paths = self.spark.sql(f"SHOW PARTITIONS {current.storage}").collect()
        parsed_paths = (
            [segment.split("=") for segment in path.split("/")] for (path,) in paths
        )
        return [
            {column: unquote(value) for column, value in pairs}
            for pairs in parsed_paths
        ]

    def _drop_expired(self, table: Table, current: Publication) -> dict | None:
        """Drop superseded data past its retention period; return the next cleanup's version, if any.

        Partitions are listed about once per retention period, regardless of write frequency. Loads
        started after the cleanup version are skipped, since they may still be in progress.
        """
        cutoff_ms = _now() - self.retention / timedelta(milliseconds=1)
        current_metadata = asdict(replace(current, earlier=None))
        is_past_retention = current.published_at <= cutoff_ms
        cleanup_version = (
            current
            if is_past_retention
            else Publication(**(current.earlier or current_metadata))
        )
        if cleanup_version.published_at > cutoff_ms:
            return asdict(cleanup_version)
        for storage_table in self._storages(table):
            if (
                storage_table != cleanup_version.storage
                and int(storage_table[-12:], 16) < cleanup_version.loads[-1]
            ):
                self.spark.sql(f"DROP TABLE {storage_table}")
        for spec in self._folders(cleanup_version):
            if int(spec[_LOAD_COLUMN]) < cleanup_version.loads[
                -1
            ] and not cleanup_version.shows(spec):
                spec_sql = ", ".join(
                    f"{name} = {literal(value)}" for name, value in spec.items()
                )
                self.spark.sql(
                    f"ALTER TABLE {cleanup_version.storage} DROP PARTITION ({spec_sql})"
                )
        return None if is_past_retention else current_metadata

    def _unregister(self) -> None:
        """Drop a scratch warehouse's databases from a persistent metastore."""
        if SparkSession.getActiveSession() is not None:
            for layer in _LAYERS:
                self.spark.sql(
                    f"DROP DATABASE IF EXISTS {self.database(layer)} CASCADE"
                )
