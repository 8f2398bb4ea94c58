"""Sinks that keep results over the messages of a topic up to date as the stream runs.

Each is a :class:`~quarry.streaming.sliced.SlicedSink`: it equals its batch form in
``quarry.plans.messages`` after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import message_tokens
from quarry.operators.fold import halving_parts, join_halving_parts
from quarry.plans.messages import ARRIVAL, arrived_pairs, bursts, join_minute_parts, minute_parts, minute_rows
from quarry.sinks.parts import PartTable
from quarry.sources.topic import batch_of, slice_of
from quarry.streaming.sliced import SlicedSink


class MessageSink(SlicedSink):
    """A sink whose slices are cut by record time."""

    def slice_column(self, micro_batch: int) -> Column:
        return slice_of(batch_of("ts"))


class TokenTotalsSink(MessageSink):
    """Every token's cumulative count (``word, n``)."""

    entry_schema = summary_schema = table_schema = "word string, n bigint"
    key = "word"

    def entries(self, records: DataFrame, micro_batch: int) -> DataFrame:
        rows = records.select(
            self.slice_column(micro_batch).alias("slice"), F.explode(message_tokens("value")).alias("word")
        )
        return rows.groupBy("slice", "word").agg(F.count(F.lit(1)).alias("n"))

    def summarise(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("slice", "word").agg(F.sum("n").alias("n"))

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("word").agg(F.sum("n").alias("n"))


class RunningMeanSink(MessageSink):
    """The number and mean of the pair values per key (``key, n, mean``)."""

    entry_schema = summary_schema = "key string, n bigint, total bigint"
    table_schema = "key string, n bigint, mean double"
    key = "key"

    def entries(self, records: DataFrame, micro_batch: int) -> DataFrame:
        pairs = arrived_pairs(records).select(self.slice_column(micro_batch).alias("slice"), "key", "v")
        return pairs.groupBy("slice", "key").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("v").cast("bigint")).alias("total")
        )

    def summarise(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("slice", "key").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def combine(self, summaries: DataFrame) -> DataFrame:
        sums = summaries.groupBy("key").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        return sums.select("key", "n", (F.col("total") / F.col("n")).alias("mean"))


class BatchSink(SlicedSink):
    """A sink whose entries are each token's counts in each batch.

    ``batch`` gives a record its batch (default: the 2-second interval of ``ts``).
    """

    entry_schema = "batch_id bigint, word string, n bigint"
    key = "word"

    def __init__(self, spark: SparkSession, root: str, batch: Column | None = None, view: str | None = None):
        super().__init__(spark, root, view)
        self.batch = batch if batch is not None else batch_of("ts")

    def batch_column(self, micro_batch: int) -> Column:
        return self.batch

    def slice_column(self, micro_batch: int) -> Column:
        return slice_of(self.batch_column(micro_batch))

    def entries(self, records: DataFrame, micro_batch: int) -> DataFrame:
        rows = records.select(
            self.batch_column(micro_batch).alias("batch_id"), F.explode(message_tokens("value")).alias("word")
        )
        counts = rows.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n"))
        return counts.withColumn("slice", slice_of("batch_id"))

    def _whole_batches(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("slice", "batch_id", "word").agg(F.sum("n").alias("n"))


class BatchCountsSink(BatchSink):
    """Each token's count in each batch (``batch_id, word, n``), one row for both.

    A record that comes late adds to the row that is there. The summaries of the slices are
    the served table itself.
    """

    summary_schema = table_schema = BatchSink.entry_schema

    def summarise(self, entries: DataFrame) -> DataFrame:
        return self._whole_batches(entries)

    def serve(self, new: DataFrame, slices: list[int]) -> None:
        pass

    def serving(self) -> DataFrame:
        return self.summary_table.read().select("batch_id", "word", "n")


class SmoothedCountsSink(BatchSink):
    """Each token's count, smoothed by halving over the batches that hold it (``word, count``)."""

    summary_schema = "word string, values bigint, first double, folded double"
    table_schema = "word string, count double"

    def summarise(self, entries: DataFrame) -> DataFrame:
        return halving_parts(self._whole_batches(entries), "word", ["batch_id"], "n")

    def combine(self, summaries: DataFrame) -> DataFrame:
        return join_halving_parts(summaries, "word", "count")


class LiveSmoothedCountsSink(SmoothedCountsSink):
    """Smoothed counts whose batches are the micro-batches as the wall clock cuts them."""

    def batch_column(self, micro_batch: int) -> Column:
        return F.lit(micro_batch).cast("bigint")


class HalvingMeanSink(MessageSink):
    """Pair values per key, folded by halving in the order of arrival (``key, halved``)."""

    entry_schema = "ts timestamp, partition int, offset bigint, pos int, key string, v int"
    summary_schema = "key string, values bigint, first double, folded double"
    table_schema = "key string, halved double"
    key = "key"

    def entries(self, records: DataFrame, micro_batch: int) -> DataFrame:
        return arrived_pairs(records).withColumn("slice", self.slice_column(micro_batch))

    def summarise(self, entries: DataFrame) -> DataFrame:
        return halving_parts(entries, "key", ARRIVAL, "v")

    def combine(self, summaries: DataFrame) -> DataFrame:
        return join_halving_parts(summaries, "key")


class BurstAlertsSink(SmoothedCountsSink):
    """Batches in which a token occurs far more often than its smoothed count before them
    (``batch_id, word, n, expected``).

    The alerts lie in parts by slice. A record that comes late changes what is expected in
    all later batches of its token, so their alerts are withdrawn and raised anew.
    """

    alert_schema = "batch_id bigint, word string, n bigint, expected double"

    def __init__(self, spark: SparkSession, root: str, batch: Column | None = None):
        super().__init__(spark, root, batch)
        self.alert_table = PartTable(spark, f"{root}/alerts", self.alert_schema)

    def serve(self, new: DataFrame, slices: list[int]) -> None:
        words = new.select("word").distinct()
        later = [s for s in self.summary_table.parts() if s >= min(slices)]
        counts = self._whole_batches(self.entry_table.read(later)).join(words, "word", "left_semi")
        parts = self.summary_table.read().join(words, "word", "left_semi")
        others = self.alert_table.read(later).join(words, "word", "left_anti")
        alerts = bursts(counts, parts).unionByName(others)
        self.alert_table.replace(alerts.withColumn("part", slice_of("batch_id")), later)

    def serving(self) -> DataFrame:
        return self.alert_table.read()


class MinuteSummarySink(MessageSink):
    """First, last, least, greatest and mean pair value of each key in each minute
    (``minute, key, n, first_v, last_v, min_v, max_v, mean``).

    Minutes lie within slices, so a micro-batch writes the minutes of its own slices anew and
    leaves the rest of the table as it is.
    """

    _PLACE = "struct<ts: timestamp, partition: int, offset: bigint, pos: int, v: int>"
    entry_schema = summary_schema = (
        f"minute timestamp, key string, n bigint, total bigint, min_v int, max_v int, first {_PLACE}, last {_PLACE}"
    )
    table_schema = (
        "minute timestamp, key string, n bigint, first_v int, last_v int, min_v int, max_v int, mean double"
    )
    key = "key"

    def __init__(self, spark: SparkSession, root: str, view: str | None = None):
        super().__init__(spark, root)
        self.table = PartTable(spark, f"{root}/table", self.table_schema)
        self.view = view

    def entries(self, records: DataFrame, micro_batch: int) -> DataFrame:
        return minute_parts(arrived_pairs(records).withColumn("slice", self.slice_column(micro_batch)), "slice")

    def summarise(self, entries: DataFrame) -> DataFrame:
        return join_minute_parts(entries, "slice")

    def serve(self, new: DataFrame, slices: list[int]) -> None:
        rows = minute_rows(self.summary_table.read(slices))
        self.table.replace(rows.withColumn("part", slice_of(batch_of("minute"))), slices)
        if self.view is not None:
            self.table.publish(self.view)
