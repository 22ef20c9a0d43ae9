"""Base class for streaming jobs: checkpointing, triggers and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskmart.runtime import scratch_scope


def format_batch_label(batch_id: int) -> str:
    """Return the commit label for a micro-batch's table writes."""
    return f"batch-{batch_id}"


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``folder``; reuse the folder on restart.

    Spark replays the unfinished micro-batch after a restart, so ``apply`` must be idempotent.
    """

    output_mode = "append"

    # Tables that every batch appends to are compacted after this many batches.
    batches_per_compaction = 64

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of ``prepare``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. "1 minute"), or else ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
