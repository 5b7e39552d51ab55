"""Utilities for Spark sessions, shared scratch storage, checkpointing and concurrent jobs."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

MAX_FUSED_COLUMNS = 36

_setup_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()


def build_session(
    app_name: str = "starloom", settings: dict | None = None
) -> SparkSession:
    """Create a session; master, memory and partition counts come from ``settings`` or Spark."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset; they fall back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder shared by all executors."
                )
            folder = tempfile.mkdtemp(prefix="starloom-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def absolute_path(spark: SparkSession, location: str) -> str:
    """Fully qualify a path as Spark's file readers do; the catalog may resolve it differently."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/starloom-{label}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def write_single_file(rows: DataFrame, location: str) -> None:
    """Write a summary as one Parquet file, keeping row order and overwriting any existing file."""
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'file')}/rows"
    rows.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(folder)
    scratch_fs, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*")
    (part_file,) = scratch_fs.globStatus(pattern)
    target_fs, target_path = _resolve_hadoop_path(spark, location)
    streams = scratch_fs.open(part_file.getPath()), target_fs.create(target_path)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        *streams, spark._jsc.hadoopConfiguration()
    )


@contextmanager
def tuned_for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Disable whole-stage code generation for operators on wide rows during a write.

    Fusing around 40 columns generates a method that is very slow for the JVM to compile; full order
    lines are processed 2-5x faster without it. A user-configured limit is left unchanged, and the
    session config is restored after the last concurrent write finishes.
    """
    config_key = "spark.sql.codegen.maxFields"
    with _setup_lock:
        should_override = (
            spark in _active_writes or spark.conf.get(config_key, None) is None
        )
        if should_override:
            _active_writes[spark] += 1
            spark.conf.set(config_key, MAX_FUSED_COLUMNS)
    try:
        yield
    finally:
        if should_override:
            with _setup_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(config_key)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    with tuned_for_wide_rows(rows.sparkSession):
        return rows.checkpoint()


def pin_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up its shuffle files without waiting for garbage collection."""
    rows = rows.select("*")
    checkpointed_df = pin(rows)
    rdd = rows._jdf.queryExecution().toRdd()
    # Traverse the lineage first: Spark only cleans up dependencies it has already resolved.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(True)
    return checkpointed_df


def pin_columnar(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as scratch Parquet files, so readers benefit from column pruning."""
    folder = f"{create_scratch_folder(rows.sparkSession, 'pinned')}/rows"
    with tuned_for_wide_rows(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def pin_bucketed(rows: DataFrame, column: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` as Parquet bucketed by ``column``, so grouping by it needs no shuffle.

    Bucketing requires catalog metadata, so the files are briefly registered as an external table.
    """
    spark = rows.sparkSession
    table_name = f"starloom_pinned_{uuid.uuid4().hex}"
    folder = absolute_path(spark, f"{create_scratch_folder(spark, 'pinned')}/rows")
    try:
        with tuned_for_wide_rows(spark):
            rows.write.bucketBy(num_buckets, column).saveAsTable(
                table_name, "parquet", path=folder
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def with_observation(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on ``rows``."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


def pin_with_metrics(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass."""
    rows, observation = with_observation(rows, **aggregates)
    return pin(rows), observation.get


def pin_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = pin_with_metrics(rows, count=count("*"))
    return checkpointed_df, metrics["count"]


def pin_parquet_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` as Parquet files and count them in the same pass."""
    rows, observation = with_observation(rows, count=count("*"))
    return pin_columnar(rows), observation.get["count"]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; a non-positive value means disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently, so that small jobs do not leave the cluster idle.

    Returns results in input order. Any exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_metrics_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of run metrics without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
