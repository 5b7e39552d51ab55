"""Exactly-once streaming into warehouse tables, and replay of stored data as a stream.

Corrections can arrive arbitrarily late, so no watermark could safely expire state. State is
therefore kept in warehouse tables, which grow on shared storage rather than in executors. Spark
replays an unfinished micro-batch after a restart, so writes are idempotent: each carries the batch
tag and is skipped if the table already has that tag.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starloom.runtime import create_scratch_folder, tuned_for_wide_rows

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location, micro-batch size limit and trigger interval for a stream.

    Without an ``interval`` such as "5 minutes", the stream processes all available files and stops.
    """

    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger, if set."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)


def start_stream(
    source: DataFrame,
    settings: StreamSettings,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a replay-stable tag."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"stream {query_id} batch {batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = source.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    # A streaming query runs in a cloned session, which captures the configuration at start.
    with tuned_for_wide_rows(source.sparkSession):
        return writer.option("checkpointLocation", settings.checkpoint).start()


def split_into_batches(
    df: DataFrame, split_col: Column, num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into roughly equal batches by ascending ranges of a numeric column."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    remaining_df = df
    for boundary in map(
        int, df.select(split_col.alias("at")).approxQuantile("at", probabilities, 0.01)
    ):
        yield remaining_df.filter(split_col <= boundary)
        remaining_df = df.filter(split_col > boundary)
    yield remaining_df


def replay_extract(
    extract: DataFrame,
    start_query: Callable[[DataFrame, StreamSettings], StreamingQuery],
) -> None:
    """Replay a stored extract through a stream in delivery order, like a scheduled backfill.

    Each batch is written to a landing directory. The stream then resumes from its checkpoint,
    processes the new files as one micro-batch, and stops.
    """
    spark = extract.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    landing_dir = f"{scratch_dir}/inbox"
    settings = StreamSettings(f"{scratch_dir}/checkpoint")
    for batch in split_into_batches(extract, col("source_row")):
        with tuned_for_wide_rows(spark):
            batch.write.mode("append").parquet(landing_dir)
        deliveries = settings.reader(spark).schema(extract.schema).parquet(landing_dir)
        start_query(deliveries, settings).awaitTermination()
