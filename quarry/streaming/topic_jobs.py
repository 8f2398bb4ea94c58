"""Structured Streaming jobs over the message topic.

Every job reads the topic as a stream with a fixed schema, keeps only the subscribed topic,
lands each ``(partition, offset)`` once, and hands the landed records of each micro-batch to a
sink. Checkpoint and tables lie under one root: a later call on the same root goes on where
the last one stopped.

``run_until_caught_up`` drives a query over everything available now
(``availableNow`` trigger) and returns when it is done; ``start_live`` runs with
2-second processing-time micro-batches until stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.topic import batch_of, read_topic_stream, slice_of, subscribed
from quarry.streaming.sliced import SlicedTable

LIVE_TRIGGER = "2 seconds"
# Files of a replayed topic that one micro-batch reads, so that a backlog is not taken at once.
FILES_PER_TRIGGER = 1000

BatchFunction = Callable[[DataFrame, int], None]


def topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Subscribed records of a replayed topic folder, as delivered."""
    return subscribed(read_topic_stream(spark, path, max_files_per_trigger))


class LandedMessages:
    """The subscribed records, each ``(partition, offset)`` once, however late it comes.

    A record that is delivered again has the time of the first delivery. So a micro-batch is
    compared only with landed records of the slices that it touches, and of these only with
    the files whose offsets overlap with its own.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = SlicedTable(
            spark, root, "partition int, offset bigint, ts timestamp, value string, batch_id bigint"
        )

    def land(self, records: DataFrame, micro_batch: int) -> DataFrame:
        """Append the new records of a micro-batch and return them as landed."""
        placed = records.select("partition", "offset", "ts", "value", batch_of("ts").alias("batch_id"))
        placed = placed.withColumn("slice", slice_of("batch_id"))
        span = placed.agg(F.collect_set("slice"), F.min("offset"), F.max("offset")).first()
        slices, low, high = sorted(span[0]), span[1], span[2]
        # A micro-batch that is replayed must not be compared with its own first attempt.
        seen = self.table.all_attempts(slices).where(
            (F.col("micro_batch") != micro_batch) & F.col("offset").between(low, high)
        )
        new = placed.distinct().join(
            seen.select("slice", "partition", "offset"), ["slice", "partition", "offset"], "left_anti"
        )
        attempt = self.table.append(new, micro_batch)
        written = self.table.all_attempts(slices)
        return written.where((F.col("micro_batch") == micro_batch) & (F.col("attempt") == attempt))

    def read(self) -> DataFrame:
        return self.table.read().select("partition", "offset", "ts", "value", "batch_id")


def landing(landed: LandedMessages, sink: BatchFunction | None = None) -> BatchFunction:
    """A ``foreachBatch`` function that lands the records and gives the new ones to ``sink``."""

    def step(records: DataFrame, micro_batch: int) -> None:
        new = landed.land(records, micro_batch)
        if sink is not None:
            sink(new, micro_batch)

    return step


def run_until_caught_up(stream: DataFrame, sink: BatchFunction, checkpoint: str, name: str | None = None) -> None:
    """Process everything available through ``sink`` (a foreachBatch function), then stop."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_live(
    stream: DataFrame, sink: BatchFunction, checkpoint: str, interval: str = LIVE_TRIGGER
) -> StreamingQuery:
    """Start the query with processing-time micro-batches cut by the wall clock."""
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
