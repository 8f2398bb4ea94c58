"""Message-topic sources, batch and streaming.

Records carry ``topic, partition, offset, ts, key, value``. Locally a topic is
replayed from an exported folder of Parquet files; against a broker the same
columns come from Spark's Kafka source (``value`` cast to string), which needs the
Kafka connector on the classpath and is not exercised by the tests here.

A record delivered twice has the same ``(partition, offset)``; consumers keep it
once. Batches are the aligned 2-second intervals of the broker append time:
``batch_id = floor(epoch microseconds / 2_000_000)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key string, value string"
SUBSCRIBED_TOPIC = "avg"
BATCH_MICROS = 2_000_000
# Batches that are kept and summarised together: five minutes of them.
SLICE_BATCHES = 150


def batch_of(ts: Column | str = "ts", micros: int = BATCH_MICROS) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(micros)).cast("bigint")


def slice_of(batch: Column | str) -> Column:
    """The slice that a batch belongs to; batches without a time share slice -1."""
    col = F.col(batch) if isinstance(batch, str) else batch
    return F.coalesce(F.floor(col / F.lit(SLICE_BATCHES)).cast("bigint"), F.lit(-1).cast("bigint"))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """An exported topic as a batch DataFrame with a fixed schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """An exported topic folder (or single file) replayed as a stream, files in arrival order."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        # The file source lists a folder or a glob; a single exported file is named
        # by a one-alternative glob so its folder is the base path.
        path = f"{hpath.getParent().toString()}/{{{hpath.getName()}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str = SUBSCRIBED_TOPIC, options: dict[str, str] | None = None
) -> DataFrame:
    """The same columns from a Kafka broker (requires the Kafka connector).

    ``options`` go to the reader as they are, such as ``startingOffsets`` and
    ``maxOffsetsPerTrigger``.
    """
    raw = (
        spark.readStream.format("kafka")
        .options(**(options or {}))
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def subscribed(records: DataFrame, topic: str = SUBSCRIBED_TOPIC) -> DataFrame:
    """Records of the subscribed topic, key dropped."""
    return records.where(F.col("topic") == topic).select("partition", "offset", "ts", "value")


def delivered_once(records: DataFrame) -> DataFrame:
    """Each ``(partition, offset)`` once. Re-deliveries are exact copies, so whole rows are
    compared, which hashes them instead of sorting."""
    return records.distinct()
