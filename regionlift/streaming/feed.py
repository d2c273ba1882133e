"""File source, trigger and checkpoint configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from regionlift.task_sizes import limit_task_size, scale_shuffle_partitions


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by an append-only directory of Parquet files.

    With a trigger `interval` such as "5 minutes", the stream keeps running. Without one, it processes
    all available files and stops, which suits scheduled jobs.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start a streaming query, resuming from the checkpoint under `checkpoint_dir` if there is one."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", f"{checkpoint_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self, df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint_dir: str
    ) -> StreamingQuery:
        """Like `start`, but call `fn` with each micro-batch and its id. Tasks stay small for any backlog size."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The batch uses the stream's cloned session, while the tables it is combined with use the original.
            for session in (batch_df.sparkSession, df.sparkSession):
                scale_shuffle_partitions(session, batch_df.rdd.getNumPartitions())
            fn(batch_df, batch_id)

        limit_task_size(df.sparkSession)
        return self.start(df.writeStream.foreachBatch(process_batch), checkpoint_dir)


def checkpoint_location(root: str, stream_name: str) -> str:
    """Return the checkpoint directory for a stream that writes under `root`."""
    return f"{root}/_streams/{stream_name}"
