"""Hourly data quality metrics for the raw payment feed, aggregated in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from riskmart.functions.clock import as_instant, as_wall_clock
from riskmart.functions.money import total
from riskmart.schemas import MONEY_TOTAL_TYPE, Relation
from riskmart.sources.messages import parse_messages
from riskmart.sources.tables import KeyedTable
from riskmart.streaming.job import StreamJob, format_batch_label

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

MESSAGE_QUALITY = Relation(
    "message_quality",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(
            ("messages", "malformed", "invalid", "accepted", "late"), "bigint"
        ),
        "accepted_amount": MONEY_TOTAL_TYPE,
    },
)


def _deduplicate_map_side(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle.

    Streaming deduplication has no map-side step of its own, so mass redeliveries of a single
    message would otherwise all go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


class MessageQuality(StreamJob):
    """Counts distinct messages by status per hour of receipt, and those over a day late.

    By default duplicates are detected however late they arrive, so message ids are never evicted.
    They are kept off-heap in RocksDB unless the session configures another state store. With
    ``max_lateness``, such as "7 days", a watermark bounds the state and older rows are dropped.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.hours = KeyedTable(
            spark, f"{folder}/hours", MESSAGE_QUALITY, ["hour_start"]
        )
        self.max_lateness = max_lateness

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Parse first so that raw payloads are never shuffled.
        parsed_df = parse_messages(stream_df).select(
            "message_id",
            as_instant("received_at").alias("event_time"),
            "status",
            "amount",
            expr("received_at > transaction_date + INTERVAL 24 HOURS AS is_late"),
        )
        parsed_df = _deduplicate_map_side(parsed_df, "message_id")
        if self.max_lateness:
            parsed_df = parsed_df.withWatermark("event_time", self.max_lateness)
        return (
            parsed_df.dropDuplicates(["message_id", "event_time"])
            .groupBy(window("event_time", "1 hour"))
            .agg(
                expr("count(*) AS messages"),
                expr("count_if(status = 'MALFORMED') AS malformed"),
                expr("count_if(status = 'INVALID') AS invalid"),
                expr("count_if(status = 'ACCEPTED') AS accepted"),
                expr("count_if(is_late) AS late"),
                total("amount").alias("accepted_amount"),
            )
            .withColumn("hour_start", as_wall_clock("window.start"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update mode emits full totals, so replaying a batch is idempotent.
        self.hours.upsert(batch_df, format_batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.hours.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return super().start(stream_df, trigger_interval)
        # A query copies the session config when it starts.
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return super().start(stream_df, trigger_interval)
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
