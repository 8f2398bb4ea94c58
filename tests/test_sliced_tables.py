"""Reading a stream's tables leaves the rows where they are."""

from __future__ import annotations

from quarry.session import run_folder
from quarry.streaming.sliced import SlicedTable
from quarry.streaming.totals import HalvingMeanSink


def test_a_backlog_in_one_micro_batch_is_not_read_by_one_task(spark):
    table = SlicedTable(spark, run_folder(spark, "test_sliced"), "x bigint")
    rows = spark.range(100).selectExpr("id AS x", "id % 3 AS slice")
    table.append(rows, 0)
    table.append(rows, 0)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with a table whose micro-batches Spark takes for too many to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = table.read()
        assert "Exchange hashpartitioning(micro_batch#" not in _join_sides(read)
        assert sorted(r.x for r in read.collect()) == list(range(100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_halving_means_read_their_entries_where_they_are(spark):
    records = spark.range(50).selectExpr(
        "0 AS partition", "id AS offset", "timestamp_seconds(id * 20) AS ts", "concat('k,', id) AS value"
    )
    sink = HalvingMeanSink(spark, run_folder(spark, "test_halving_entries"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sink(records, 0)
        assert "Exchange hashpartitioning(micro_batch#" not in _join_sides(sink.entry_table.read())
        halved = 0.0
        for v in range(1, 50):
            halved = (halved + v) / 2
        assert [(r.key, round(r.halved, 9)) for r in sink.serving().collect()] == [("k", round(halved, 9))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def _join_sides(rows) -> str:
    """The plan without what is under the broadcast, which has one row per micro-batch."""
    return rows._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
