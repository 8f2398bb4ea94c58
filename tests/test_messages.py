"""Message jobs in batch form: tokens, pairs, folds and means against goldens and SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.jobs import messages as jobs
from quarry.operators.fold import halving_fold
from quarry.plans import messages, messages_sql
from tests.conftest import assert_matches_sql

BASE = dt.datetime(2026, 11, 2, 8, 0, 0)


def _messages(spark, batches):
    """``batches``: list of message lists; batch i is placed in the i-th 2-second interval."""
    rows = []
    offset = 0
    for i, batch in enumerate(batches):
        for j, value in enumerate(batch):
            rows.append((0, offset, BASE + dt.timedelta(seconds=2 * i, milliseconds=j), value))
            offset += 1
    return spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp, value string")


GOLDEN = [["a,1", "a,1", "a,1", "b,2"], ["a,1", "a,5"], ["a,1", "a,1", "a,1", "a,1", "b,2", "b,2"]]


def test_smoothed_golden(spark):
    got = {r.word: r["count"] for r in messages.smoothed_counts_batch(_messages(spark, GOLDEN)).collect()}
    assert got == {"a,1": 3.0, "a,5": 1.0, "b,2": 1.5}


def test_means_golden(spark):
    df = _messages(spark, GOLDEN)
    means = {r.key: (r.n, r.mean) for r in messages.running_mean_by_key(df).collect()}
    assert means == {"a": (9, 13 / 9), "b": (3, 2.0)}


def test_tokens_and_pairs(spark):
    # Made-up messages covering every tokenizer rule.
    values = ["", "   ", None, "c,2 ", " g,5", "d,1  f,9", "h,2\tz,1", "Q,3", "k,1.5", "m,", "a,01", "x,1,2", "7"]
    df = _messages(spark, [values])
    tokens = [(r.offset, r.pos, r.word) for r in messages.message_tokens(df).collect()]
    assert sorted(tokens) == sorted(
        [
            (0, 0, ""),
            (3, 0, "c,2"),
            (4, 0, ""),
            (4, 1, "g,5"),
            (5, 0, "d,1"),
            (5, 1, ""),
            (5, 2, "f,9"),
            (6, 0, "h,2\tz,1"),
            (7, 0, "Q,3"),
            (8, 0, "k,1.5"),
            (9, 0, "m,"),
            (10, 0, "a,01"),
            (11, 0, "x,1,2"),
            (12, 0, "7"),
        ]
    )
    pairs = {(r.offset, r.pos): (r.key, r.v) for r in messages.message_pairs(df).collect()}
    rejected = {(r.offset, r.pos): r.reason for r in messages.rejected_message_pairs(df).collect()}
    assert pairs[(10, 0)] == ("a", 1) and pairs[(11, 0)] == ("x", 1) and pairs[(7, 0)] == ("Q", 3)
    assert rejected[(8, 0)] == "bad_value" and rejected[(9, 0)] == "bad_value"
    assert rejected[(12, 0)] == "no_comma" and rejected[(0, 0)] == "no_comma"
    assert set(pairs) | set(rejected) == {(o, p) for o, p, _ in tokens}
    assert not set(pairs) & set(rejected)


def test_fold_long_history_matches_loop(spark):
    # More values than the fold's tail: older values must vanish exactly as in a loop.
    values = [(i % 26) * 1.0 for i in range(3000)]
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "key string, i bigint, x double")
    state = None
    for v in values:
        state = v if state is None else (state + v) / 2
    got = halving_fold(df.repartition(7), "key", "i", "x", F.floor(F.col("i") / 7)).first()["halved"]
    assert got == state


@pytest.mark.parametrize(
    "name",
    [
        "message_tokens",
        "message_pairs",
        "rejected_message_pairs",
        "batch_token_counts",
        "smoothed_counts_batch",
        "running_mean_by_key",
        "halving_mean_by_key",
    ],
)
def test_matches_reference_sql(spark, sf01, duck, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), duck, getattr(messages_sql, name.upper() + "_SQL"))


def test_halving_fold_counts_values_far_back(spark):
    df = spark.createDataFrame([("k", i, 7.0 if i == 0 else 0.0) for i in range(1021)], "key string, i int, x double")
    assert halving_fold(df, "key", "i", "x", F.floor(F.col("i") / 100)).first()["halved"] == 7.0 * 2.0**-1020
