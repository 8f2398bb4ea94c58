"""Table-level entry points for the message-topic jobs in batch form (``topic_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import table_path
from quarry.plans import messages
from quarry.sources.topic import delivered_once, read_topic, subscribed

TABLE = "topic_records"


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribed records, each (partition, offset) once."""
    return delivered_once(subscribed(read_topic(spark, table_path(tables_dir, TABLE))))


def _simple(plan):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(topic_messages(spark, tables_dir))

    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


message_tokens = _simple(messages.message_tokens)
message_pairs = _simple(messages.message_pairs)
rejected_message_pairs = _simple(messages.rejected_message_pairs)
batch_token_counts = _simple(messages.batch_token_counts)
smoothed_counts_batch = _simple(messages.smoothed_counts_batch)
running_mean_by_key = _simple(messages.running_mean_by_key)
halving_mean_by_key = _simple(messages.halving_mean_by_key)


def missing_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that the export lacks, of all topics, as ranges of offsets."""
    return messages.missing_offset_ranges(read_topic(spark, table_path(tables_dir, TABLE)))
