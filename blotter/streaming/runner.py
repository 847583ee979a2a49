"""Read a table as a stream, deduplicate redelivered rows and write each micro-batch to a sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.staging import materialize
from blotter.session import run_concurrently
from blotter.sources.tables import stream_table
from blotter.sources.workspace import Workspace
from blotter.streaming.sinks import HourlyLog

# Callback that takes a micro-batch and its batch ID. It must be idempotent.
BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a streaming job.

    `files_per_batch` limits the size of a batch. If `poll_interval` is set, e.g. "10 seconds", the job keeps
    running instead of returning once all available data is processed.
    """

    files_per_batch: int = 1_000
    poll_interval: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint, state and tables in a dedicated workspace."""

    workspace: Workspace
    options: StreamOptions

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, out_dir: str | None, options: StreamOptions
    ) -> "StreamJob":
        return cls(Workspace(spark, Workspace.open(spark, out_dir).path(name)), options)

    def read(self, data_dir: str, table: str) -> DataFrame:
        read_options = {
            "maxFilesPerTrigger": str(self.options.files_per_batch),
            "maxFileAge": "36500d",
        }
        return stream_table(self.workspace.spark, data_dir, table, read_options)

    def run(self, stream: DataFrame, write_batch: BatchWriter) -> None:
        """Run the streaming query, calling `write_batch` for each micro-batch."""
        interval = self.options.poll_interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=self.workspace.path("checkpoint"))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_once_each(
        self, stream: DataFrame, key: str, event_time: str, write_batch: BatchWriter
    ) -> None:
        """Like `run`, but deduplicate by `key` across batches. Rows with the same key must be exact duplicates.

        Duplicates share an `event_time`, so seen keys are partitioned by event hour and each batch is checked only
        against the hours it contains. The cost does not grow with the age of the stream, and late data is never dropped.
        """
        seen_keys = HourlyLog(self.workspace, "seen", event_time)

        def deduplicate_and_write(batch_df: DataFrame, batch_id: int) -> None:
            distinct_df = materialize(batch_df.distinct())
            batch_keys = distinct_df.select(
                key, event_time, F.lit(batch_id).cast("bigint").alias("batch")
            )
            hours = seen_keys.hours_of(batch_keys)
            # Ignore keys logged by a failed attempt at this same batch.
            previous_keys = seen_keys.read_hours_of(batch_keys, hours).filter(
                F.col("batch") < batch_id
            )
            unseen_df = distinct_df.join(previous_keys, key, "anti")
            run_concurrently(
                batch_df.sparkSession,
                lambda: seen_keys.append(batch_keys, hours),
                lambda: write_batch(unseen_df, batch_id),
            )

        self.run(stream, deduplicate_and_write)
