"""Keyed tables on files: upserts touch only their buckets, and readers never see half a commit."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sinks.keyed import KeyedTable
from quarry.sinks.parts import PartTable

SCHEMA = "k string, x bigint, note string"


def _files(root: str) -> set[str]:
    return {f for f in glob.glob(f"{root}/data/*/part=*/*.parquet")}


def test_one_changed_key_leaves_all_other_buckets_alone(spark):
    root = run_folder(spark, "test_buckets")
    table = KeyedTable(spark, root, SCHEMA, "k", buckets=16)
    table.create_if_missing(spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("x"), F.lit("old").alias("note")))
    before, parts = _files(root), table.files.parts()
    got = {r.k: (r.x, r.note) for r in table.upsert(spark.createDataFrame([("7", 70)], "k string, x int")).collect()}
    assert got == {str(i): (70 if i == 7 else i, "old") for i in range(1000)}
    now = table.files.parts()
    assert sum(parts[b] != now[b] for b in parts) == 1 and parts.keys() == now.keys()
    written = sum(spark.read.parquet(f).count() for f in _files(root) - before)
    assert before < _files(root) and written < 150


def test_new_keys_and_columns_that_an_update_lacks(spark):
    table = KeyedTable(spark, run_folder(spark, "test_upsert"), SCHEMA, "k")
    assert table.read().count() == 0
    table.upsert(spark.createDataFrame([("a", 1, "one"), ("b", 2, None)], SCHEMA))
    table.upsert(spark.createDataFrame([("b", "two"), ("c", None)], "k string, note string"))
    table.upsert(spark.createDataFrame([("a", None)], "k string, x bigint"))
    assert sorted(map(tuple, table.read().collect())) == [("a", None, "one"), ("b", 2, "two"), ("c", None, None)]
    commits = table.files.commits()
    table.upsert(spark.createDataFrame([], "k string, x bigint"))
    assert table.files.commits() == commits == 3


def test_readers_keep_what_they_saw_and_unfinished_commits_do_not_show(spark):
    table = PartTable(spark, run_folder(spark, "test_commits"), "x bigint")
    for n in range(9):
        table.replace(spark.createDataFrame([(n, n % 3)], "x bigint, part int"), [n % 3])
        assert table.commits() == n + 1
    seen = table.read()
    # A writer that died after its files and before its log entry.
    os.makedirs(f"{table.root}/data/left-behind/part=0")
    table.replace(spark.createDataFrame([], "x bigint, part int"), [0, 1])
    assert sorted(r.x for r in seen.collect()) == [6, 7, 8]
    assert [r.x for r in table.read().collect()] == [8]


def test_a_second_writer_is_refused(spark, monkeypatch):
    table = PartTable(spark, run_folder(spark, "test_writers"), "x bigint")
    rows = spark.createDataFrame([(1, 0)], "x bigint, part int")
    table.replace(rows, [0])
    other = PartTable(spark, table.root, "x bigint")
    monkeypatch.setattr(other, "commits", lambda: 0)
    with pytest.raises(RuntimeError, match="another writer"):
        other.replace(rows, [0])
    assert table.commits() == 1
