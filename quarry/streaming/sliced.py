"""Tables that a stream appends to, in folders by slice of record time.

A micro-batch adds its rows under its own number and never rewrites older ones, so its cost
depends on the slices it touches and not on the age of the stream. A record may come at any
time: it goes to the slice of its own time. A micro-batch that is replayed after a failure
is written as a new attempt, and readers take the latest attempt of each micro-batch.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sinks.keyed import KeyedTable
from quarry.sinks.parts import PartTable

PLACE = "slice bigint, micro_batch bigint, attempt bigint"


def touched_slices(rows: DataFrame, slice_of: Column) -> list[int]:
    """The slices that the records of a micro-batch belong to."""
    return sorted(r[0] for r in rows.select(slice_of.alias("slice")).distinct().collect())


class SlicedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = f"{schema}, {PLACE}"

    def _existing(self, paths: Sequence[str]) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpaths = [jvm.org.apache.hadoop.fs.Path(p) for p in paths]
        return [p for p, h in zip(paths, hpaths) if h.getFileSystem(conf).exists(h)]

    def require_checkpoint(self, checkpoint: str) -> None:
        """Refuse to start anew over rows that a stream with another checkpoint wrote: its
        micro-batches would be taken for those of the new one."""
        if self._existing([self.root]) and not self._existing([checkpoint]):
            raise RuntimeError(f"{self.root} holds rows, but its checkpoint {checkpoint} is gone")

    def all_attempts(self, slices: Sequence[int] | None = None) -> DataFrame:
        """The rows of the given slices (of all, by default), those of failed attempts too."""
        wanted = [self.root] if slices is None else [f"{self.root}/slice={s}" for s in slices]
        paths = self._existing(wanted)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)

    def read(self, slices: Sequence[int] | None = None) -> DataFrame:
        """The rows of the given slices (of all, by default), each micro-batch once."""
        rows = self.all_attempts(slices)
        # Only folder names are read for this, no columns.
        latest = rows.groupBy("micro_batch").agg(F.max("attempt").alias("attempt"))
        # One small row per micro-batch goes to all tasks. A shuffle would bring all rows of a
        # micro-batch, which may be a whole backlog, to one task.
        return rows.join(F.broadcast(latest), latest.columns, "left_semi")

    def append(self, rows: DataFrame, micro_batch: int) -> int:
        """Add ``rows``, which have a column ``slice``; returns the number of this attempt."""
        attempt = time.time_ns()
        placed = rows.withColumns(
            {"micro_batch": F.lit(micro_batch).cast("bigint"), "attempt": F.lit(attempt).cast("bigint")}
        )
        # Rebalancing gives few files per slice and splits a slice that holds most rows.
        placed.hint("rebalance", "slice").write.mode("append").partitionBy(
            "slice", "micro_batch", "attempt"
        ).parquet(self.root)
        return attempt


class SlicedSink:
    """``foreachBatch`` sink for a keyed table that slices of record time can be summarised for.

    Subclasses give three steps. ``entries`` reduces the records of a micro-batch; they are
    added to the entries of their slices. ``summarise`` turns all entries of the touched
    slices into their new summaries, which take the place of the old ones. ``combine`` makes
    rows of the served table of all summaries of a key; this is done for the keys of the
    micro-batch, which are then upserted. The table is the same however the stream is cut,
    and however late or often a micro-batch comes.

    Entries, summaries and the table lie under ``root``. Each micro-batch is one commit of
    the table (see :mod:`quarry.sinks.parts`), so readers see all of it or nothing.
    """

    entry_schema: str
    summary_schema: str
    table_schema: str
    key: str

    def __init__(self, spark: SparkSession, root: str, view: str | None = None):
        self.entry_table = SlicedTable(spark, f"{root}/entries", self.entry_schema)
        self.summary_table = PartTable(spark, f"{root}/summaries", f"slice bigint, {self.summary_schema}")
        self.table = KeyedTable(spark, f"{root}/table", self.table_schema, self.key, view=view)

    def slice_column(self, micro_batch: int) -> Column:
        raise NotImplementedError

    def entries(self, records: DataFrame, micro_batch: int) -> DataFrame:
        raise NotImplementedError

    def summarise(self, entries: DataFrame) -> DataFrame:
        raise NotImplementedError

    def combine(self, summaries: DataFrame) -> DataFrame:
        raise NotImplementedError

    def __call__(self, records: DataFrame, micro_batch: int) -> None:
        slices = touched_slices(records, self.slice_column(micro_batch))
        if not slices:
            return
        attempt = self.entry_table.append(self.entries(records, micro_batch), micro_batch)
        entries = self.entry_table.read(slices)
        self.summary_table.replace(self.summarise(entries).withColumn("part", F.col("slice")), slices)
        self.serve(entries.where((F.col("micro_batch") == micro_batch) & (F.col("attempt") == attempt)), slices)

    def serve(self, new: DataFrame, slices: list[int]) -> None:
        """Bring the table up to date with the ``new`` entries, which lie in ``slices``."""
        changed = self.summary_table.read().join(new.select(self.key).distinct(), self.key, "left_semi")
        self.table.upsert(self.combine(changed))

    def serving(self) -> DataFrame:
        """The served table as of now."""
        return self.table.read()
