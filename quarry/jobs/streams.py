"""Table-level entry points for the streaming jobs over ``topic_records``.

Each function replays the exported topic as a stream, runs the job until it has caught up
with everything available, and returns the job's table as it stands then. Checkpoint and
tables lie under ``root``: a later call on the same root reads only what is new. Without a
root, a job takes a fresh folder of the session's shared work folder.

``stream`` takes the place of the export: any streaming DataFrame with a topic's columns, such
as ``read_kafka_stream(spark, servers, options={"startingOffsets": ...})``. ``view`` names a
view in Spark's catalog that shows the served table after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import table_path
from quarry.session import run_folder
from quarry.sources.topic import subscribed
from quarry.streaming.sliced import SlicedSink
from quarry.streaming.topic_jobs import (
    LandedMessages,
    landing,
    run_until_caught_up,
    start_live,
    topic_stream,
)
from quarry.streaming.totals import (
    BatchCountsSink,
    BurstAlertsSink,
    HalvingMeanSink,
    LiveSmoothedCountsSink,
    MinuteSummarySink,
    RunningMeanSink,
    SmoothedCountsSink,
    TokenTotalsSink,
)

TABLE = "topic_records"


def _landed(spark: SparkSession, out: str) -> LandedMessages:
    landed = LandedMessages(spark, f"{out}/landed")
    landed.table.require_checkpoint(f"{out}/checkpoint")
    return landed


def _caught_up(
    spark: SparkSession, tables_dir: str, kind: type[SlicedSink], name: str, root: str | None,
    stream: DataFrame | None, **options: str | None,
) -> DataFrame:
    out = root or run_folder(spark, name)
    sink = kind(spark, f"{out}/serving", **options)
    records = topic_stream(spark, table_path(tables_dir, TABLE)) if stream is None else subscribed(stream)
    run_until_caught_up(records, landing(_landed(spark, out), sink), f"{out}/checkpoint")
    return sink.serving()


def stream_smoothed_counts(
    spark: SparkSession, tables_dir: str, root: str | None = None, stream: DataFrame | None = None, view: str | None = None
) -> DataFrame:
    """Serving table of halving-smoothed per-batch token counts."""
    return _caught_up(spark, tables_dir, SmoothedCountsSink, "stream_smoothed_counts", root, stream, view=view)


def stream_token_totals(
    spark: SparkSession, tables_dir: str, root: str | None = None, stream: DataFrame | None = None, view: str | None = None
) -> DataFrame:
    """Serving table of every token's cumulative count."""
    return _caught_up(spark, tables_dir, TokenTotalsSink, "stream_token_totals", root, stream, view=view)


def stream_running_mean_by_key(
    spark: SparkSession, tables_dir: str, root: str | None = None, stream: DataFrame | None = None, view: str | None = None
) -> DataFrame:
    """Serving table of the mean pair value per key."""
    return _caught_up(spark, tables_dir, RunningMeanSink, "stream_running_mean_by_key", root, stream, view=view)


def stream_batch_token_counts(
    spark: SparkSession, tables_dir: str, root: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Per-batch token counts, one row for each batch and token."""
    return _caught_up(spark, tables_dir, BatchCountsSink, "stream_batch_token_counts", root, stream)


def stream_halving_mean_by_key(
    spark: SparkSession, tables_dir: str, root: str | None = None, stream: DataFrame | None = None, view: str | None = None
) -> DataFrame:
    """Serving table of the pair values per key, folded by halving in the order of arrival."""
    return _caught_up(spark, tables_dir, HalvingMeanSink, "stream_halving_mean_by_key", root, stream, view=view)


def stream_burst_alerts(
    spark: SparkSession, tables_dir: str, root: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Batches in which a token occurs more than three times as often as expected."""
    return _caught_up(spark, tables_dir, BurstAlertsSink, "stream_burst_alerts", root, stream)


def stream_minute_summary(
    spark: SparkSession, tables_dir: str, root: str | None = None, stream: DataFrame | None = None, view: str | None = None
) -> DataFrame:
    """Minute-by-minute history of each key's pair values, for live charts."""
    return _caught_up(spark, tables_dir, MinuteSummarySink, "stream_minute_summary", root, stream, view=view)


def live_stream_smoothed_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The smoothing job with 2-second processing-time micro-batches as its batches."""
    out = root or run_folder(spark, "live_stream_smoothed_counts")
    sink = LiveSmoothedCountsSink(spark, f"{out}/serving")
    step = landing(_landed(spark, out), sink)
    query = start_live(topic_stream(spark, table_path(tables_dir, TABLE)), step, f"{out}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return sink.serving()


def ingest_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land each subscribed record once, tagged with its 2-second batch."""
    out = root or run_folder(spark, "ingest_messages")
    landed = _landed(spark, out)
    run_until_caught_up(topic_stream(spark, table_path(tables_dir, TABLE)), landing(landed), f"{out}/checkpoint")
    return landed.read()
