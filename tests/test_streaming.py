"""Streaming jobs: each equals its batch form however the stream is cut, also with records
that come late or again, after restarts and after replayed micro-batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.jobs import messages as batch_jobs
from quarry.jobs import streams
from quarry.plans.messages_sql import BURST_ALERTS_SQL
from quarry.session import run_folder
from quarry.streaming.sliced import SlicedTable
from quarry.streaming.topic_jobs import LandedMessages, landing, run_until_caught_up
from quarry.streaming.totals import SmoothedCountsSink, TokenTotalsSink
from quarry.sources.topic import TOPIC_SCHEMA
from tests.conftest import rows_match

JOBS = {
    "smoothed": (streams.stream_smoothed_counts, batch_jobs.smoothed_counts_batch),
    "batch counts": (streams.stream_batch_token_counts, batch_jobs.batch_token_counts),
    "means": (streams.stream_running_mean_by_key, batch_jobs.running_mean_by_key),
    "halving means": (streams.stream_halving_mean_by_key, batch_jobs.halving_mean_by_key),
}


def _records(minute: int, first_offset: int, values: list[str | None]) -> list[tuple]:
    start = dt.datetime(2026, 11, 2, 8, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return [
        ("avg", 0, first_offset + i, start + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)
    ]


# Made-up deliveries: the second brings records an hour older than the first, one of them in
# a batch that the third adds to, and both repeat records.
FIRST = _records(75, 100, ["a,1 b,2", "a,1", None, "", "a,7 q", "a,-3"])
LATE = _records(15, 0, ["a,5", "a,5 a,1", "b,9", "  "]) + FIRST[:2]
AGAIN = _records(15, 50, ["a,5", "c,1"]) + LATE[:3] + _records(80, 200, ["a,1", "b,x"])


def _deliver(spark, tables_dir, rows):
    frame = spark.createDataFrame(rows, TOPIC_SCHEMA)
    frame.coalesce(1).write.mode("append").parquet(f"{tables_dir}/topic_records.parquet")


@pytest.mark.parametrize("name", JOBS)
def test_late_and_repeated_records_count_once_across_calls(spark, name):
    stream_job, batch_job = JOBS[name]
    out = run_folder(spark, "test_stream")
    for rows in (FIRST, LATE, AGAIN):
        _deliver(spark, f"{out}/tables", rows)
        got = stream_job(spark, f"{out}/tables", root=f"{out}/job")
        expected = batch_job(spark, f"{out}/tables").select(got.columns)
        assert rows_match(got.collect(), expected.collect())
    # Nothing new: the table stays as it is.
    again = stream_job(spark, f"{out}/tables", root=f"{out}/job")
    assert rows_match(again.collect(), expected.collect())


def test_landing_keeps_each_record_once(spark):
    out = run_folder(spark, "test_landing")
    for rows in (FIRST, LATE, AGAIN):
        _deliver(spark, f"{out}/tables", rows)
        landed = streams.ingest_messages(spark, f"{out}/tables", root=f"{out}/job")
    offsets = sorted(r["offset"] for r in landed.collect())
    assert offsets == sorted({r[2] for r in FIRST + LATE + AGAIN})


def test_replayed_micro_batches_change_nothing(spark):
    out = run_folder(spark, "test_replay")
    sink = SmoothedCountsSink(spark, f"{out}/serving")
    step = landing(LandedMessages(spark, f"{out}/landed"), sink)
    batches = [spark.createDataFrame(rows, TOPIC_SCHEMA) for rows in (FIRST, LATE)]
    for i, batch in enumerate(batches):
        step(batch, i)
    before = sink.serving().collect()
    step(batches[1], 1)
    assert rows_match(sink.serving().collect(), before)
    assert LandedMessages(spark, f"{out}/landed").read().count() == len(FIRST) + len(LATE) - 2


def test_tables_without_their_checkpoint_are_refused(spark):
    out = run_folder(spark, "test_no_checkpoint")
    _deliver(spark, f"{out}/tables", FIRST)
    LandedMessages(spark, f"{out}/job/landed").land(spark.createDataFrame(FIRST, TOPIC_SCHEMA), 0)
    with pytest.raises(RuntimeError, match="checkpoint"):
        streams.stream_token_totals(spark, f"{out}/tables", root=f"{out}/job")


def test_plain_spark_reads_the_served_table_by_its_log(spark):
    out = run_folder(spark, "test_served")
    view = "served_by_name"
    for n, rows in enumerate((FIRST, LATE), 1):
        _deliver(spark, f"{out}/tables", rows)
        got = streams.stream_smoothed_counts(spark, f"{out}/tables", root=f"{out}/job", view=view)
        table = f"{out}/job/serving/table"
        log = spark.read.text(f"{table}/log/{n - 1:012d}").collect()
        plain = spark.read.parquet(*[f"{table}/{r.value.split(chr(9))[1]}" for r in log])
        assert plain.columns == ["word", "count"]
        assert rows_match(plain.collect(), got.collect())
        assert rows_match(spark.newSession().table(f"default.{view}").collect(), got.collect())
    spark.sql(f"DROP VIEW {view}")


def test_bursts_are_withdrawn_and_raised_by_late_records(spark, duck):
    out = run_folder(spark, "test_bursts")
    # Made-up deliveries: a burst at minute 20, then late records that make it expected, and
    # some that make one of a later slice. All are delivered again at the end.
    burst = _records(20, 100, ["a a a a a a a a", "b"]) + _records(31, 120, ["b b b b", "a"])
    calm = _records(5, 0, ["a b", "c"])
    late = _records(19, 50, ["a a a a a a"]) + _records(25, 60, ["b", "a a a a a a a a a a a a a a a a a a a a a a a a a a a a"])
    seen = []
    for rows in (calm, burst, late, burst + calm):
        _deliver(spark, f"{out}/tables", rows)
        got = [tuple(r) for r in streams.stream_burst_alerts(spark, f"{out}/tables", root=f"{out}/job").collect()]
        con = duck.cursor()
        con.sql(f"CREATE OR REPLACE TEMP VIEW topic_records AS SELECT * FROM '{out}/tables/topic_records.parquet/*.parquet'")
        assert rows_match(got, con.sql(BURST_ALERTS_SQL).fetchall())
        seen.append({(b, w) for b, w, _, _ in got})
    assert seen[1] - seen[2] and seen[2] - seen[1] and seen[2] == seen[3]


def test_a_stream_with_reader_options_takes_the_place_of_the_export(spark):
    out = run_folder(spark, "test_source")
    _deliver(spark, f"{out}/tables", FIRST)
    _deliver(spark, f"{out}/tables", LATE)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{out}/tables/topic_records.parquet")
    got = streams.stream_token_totals(spark, "", root=f"{out}/job", stream=stream)
    assert rows_match(got.collect(), streams.stream_token_totals(spark, f"{out}/tables").collect())


def test_a_micro_batch_reads_only_the_slices_it_touches(spark):
    table = SlicedTable(spark, f"{run_folder(spark, 'test_slices')}/t", "x int")
    for i in range(6):
        table.append(spark.createDataFrame([(i, i)], "slice bigint, x int"), i)
    assert [r.x for r in table.read([4]).collect()] == [4]
    assert all("slice=4" in f for f in table.all_attempts([4]).inputFiles())
    assert table.read([77]).count() == 0


def test_the_exported_topic_cut_into_files(spark, sf01):
    out = run_folder(spark, "test_topic")
    spark.read.parquet(f"{sf01}/topic_records.parquet").repartition(3).write.parquet(f"{out}/topic")
    stream = (
        spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{out}/topic")
    ).where("topic = 'avg'")
    smoothed = SmoothedCountsSink(spark, f"{out}/smoothed")
    totals = TokenTotalsSink(spark, f"{out}/totals")

    def both(records, micro_batch):
        smoothed(records, micro_batch)
        totals(records, micro_batch)

    run_until_caught_up(stream, landing(LandedMessages(spark, f"{out}/landed"), both), f"{out}/checkpoint")
    assert rows_match(
        smoothed.serving().collect(), batch_jobs.smoothed_counts_batch(spark, sf01).collect()
    )
    tokens = batch_jobs.message_tokens(spark, sf01).groupBy("word").agg(F.count("*").alias("n"))
    assert rows_match(totals.serving().collect(), tokens.collect())


def test_live_batches_hold_every_token(spark, sf01):
    live = streams.live_stream_smoothed_counts(spark, sf01)
    tokens = batch_jobs.message_tokens(spark, sf01).select("word").distinct()
    assert {r.word for r in live.collect()} == {r.word for r in tokens.collect()}


def test_batches_given_by_a_column(spark):
    out = run_folder(spark, "test_file_batches")
    golden = [["a,1", "a,1", "a,1", "b,2"], ["a,1", "a,5"], ["a,1", "a,1", "a,1", "a,1", "b,2", "b,2"]]
    sink = SmoothedCountsSink(spark, f"{out}/serving", batch=F.col("batch_id"))
    for b, values in enumerate(golden):
        sink(spark.createDataFrame([(b, v) for v in values], "batch_id bigint, value string"), b)
    assert {r.word: r["count"] for r in sink.serving().collect()} == {"a,1": 3.0, "a,5": 1.0, "b,2": 1.5}
