"""Result folders and sketches with unusual characters, made up for the tests."""

from __future__ import annotations

from quarry.jobs.catalog import top_uploaders_by_avg_views
from quarry.plans.catalog import approx_distinct_uploaders_by_category
from quarry.session import run_folder
from quarry.sinks.text import read_kv_folder, write_kv_text


def test_keys_with_line_separators_survive(spark):
    keys = ["a\rb", "a\u0085b", "a\u2028b", "a\u2029b", "plain", "tab\tinside"]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, n long")
    folder = write_kv_text(rows, "k", "n", run_folder(spark, "odd-keys"))
    assert {tuple(r) for r in read_kv_folder(spark, folder, "k", "n", "long").collect()} == {(k, i) for i, k in enumerate(keys)}


def test_an_empty_uploader_counts(spark):
    lines = [(f"id{i}\t{u}\t12\tMusic\t100\t2000\t4.5\t7",) for i, u in enumerate(["", "ann", "ann"])]
    got = approx_distinct_uploaders_by_category(spark.createDataFrame(lines, "value string")).collect()
    assert [tuple(r) for r in got] == [("Music", 2.0)]


def test_top_uploaders_by_mean_views_need_ten_lines(spark, tmp_path):
    views = {"few": (9, 9000), "low": (10, 100), "high": (12, 500), "tie": (10, 500)}
    lines = [(f"id\t{u}\t12\tMusic\t100\t{v}\t4.5",) for u, (n, v) in views.items() for _ in range(n)]
    spark.createDataFrame(lines, "value string").write.parquet(str(tmp_path / "video_rows.parquet"))
    got = [tuple(r) for r in top_uploaders_by_avg_views(spark, str(tmp_path)).collect()]
    assert got == [("tie", 10, 500.0), ("high", 12, 500.0), ("low", 10, 100.0)]
