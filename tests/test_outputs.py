"""Jobs that write to a named output: a later run replaces or resumes the earlier one."""

from __future__ import annotations

import math

import pytest

from quarry.jobs import catalog, receipts, users
from quarry.jobs.words import file_keywords
from quarry.session import run_folder
from quarry.sinks.text import read_kv_text
from quarry.sinks.versions import latest_version
from tests.conftest import rows_match


def _catalog(spark, folder, rows):
    """Made-up catalog lines: (category, views)."""
    lines = [(f"id\tann\t12\t{c}\t100\t{v}\t4.5",) for c, v in rows] + [("short\tline",), ("id\tann\t12\tX\t1\t12abc",)]
    spark.createDataFrame(lines, "value string").write.parquet(f"{folder}/video_rows.parquet")
    return folder


def test_a_second_report_replaces_the_first(spark):
    out = run_folder(spark, "test_report")
    for n, rows in enumerate(([("Music", 100), ("News", 50)], [("Sport", 70)])):
        catalog.top_categories_by_avg_views(spark, _catalog(spark, f"{out}/in{n}", rows), root=f"{out}/report")
    written = read_kv_text(spark, f"{out}/report/result", "category", "avg_views", "double").collect()
    assert [tuple(r) for r in written] == [("Sport", 70.0)]


@pytest.mark.parametrize(
    "job, reasons",
    [(catalog.top_categories_by_avg_views, {"short", "bad_number"}), (catalog.uploads_by_category, {"short"})],
)
def test_rejects_of_a_report(spark, job, reasons):
    out = run_folder(spark, "test_rejects")
    job(spark, _catalog(spark, f"{out}/in", [("Music", 100)]), root=f"{out}/report")
    _, path = latest_version(spark, f"{out}/report/rejects")
    assert {r.reason for r in spark.read.parquet(path).collect()} == reasons


def test_repeated_upserts_leave_the_table_as_it_is(spark, sf01):
    out = run_folder(spark, "test_upserts")
    for name, job in (("days", receipts.upsert_day_totals), ("board", users.upsert_rep_board)):
        first = job(spark, sf01, root=f"{out}/{name}").collect()
        assert rows_match(job(spark, sf01, root=f"{out}/{name}").collect(), first)


def test_old_versions_cost_no_calls(spark, tmp_path, monkeypatch):
    from quarry.sinks import versions

    for n in range(40):
        (tmp_path / f"v={n:015d}-x").mkdir()
        (tmp_path / f"v={n:015d}-x" / "_SUCCESS").touch()
    calls = []
    fs, root, jvm = versions._fs(spark, str(tmp_path))

    class Counted:
        def exists(self, path):
            calls.append(path)
            return fs.exists(path)

        def listStatus(self, path):
            calls.append(path)
            return fs.listStatus(path)

    monkeypatch.setattr(versions, "_fs", lambda *_: (Counted(), root, jvm))
    assert latest_version(spark, str(tmp_path))[0] == 39
    assert len(calls) == 3


def test_keywords_of_plain_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("the cat the cat\nthe end\n")
    (tmp_path / "b.txt").write_text("the dog\n\n")
    (tmp_path / "c.txt").write_text("\n")
    (tmp_path / "empty.txt").touch()
    got = file_keywords(spark, "", text_folder=str(tmp_path)).collect()
    assert math.isclose(next(r.score for r in got if r.word == "cat"), 2 * math.log(4))
    found = {(r.path.rsplit("/", 1)[1], r["rank"], r.word, r.n) for r in got}
    assert found == {
        ("a.txt", 1, "cat", 2), ("a.txt", 2, "the", 3), ("a.txt", 3, "end", 1), ("b.txt", 1, "dog", 1), ("b.txt", 2, "the", 1),
    }
