"""Text-corpus jobs: the shipped golden, separator rules, result folders, sketches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.jobs import words as jobs
from quarry.plans import words, words_sql
from quarry.session import run_folder
from quarry.sinks.text import read_kv_text, write_kv_text
from tests.conftest import assert_matches_sql


def _lines(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, line_no bigint, value string")


def test_word_count_golden(spark):
    lines = _lines(spark, ["Hello World Bye World", "Hello Hadoop Goodbye Hadoop"])
    got = {r.word: r.n for r in words.word_count(lines).collect()}
    assert got == {"Bye": 1, "Goodbye": 1, "Hadoop": 2, "Hello": 2, "World": 2}


def test_separators(spark):
    lines = _lines(
        spark,
        ["", "   ", "\tThe the  the,\fthe", "a\u000bb c d e　f g h", " lead trail "],
    )
    got = {r.word: r.n for r in words.word_count(lines).collect()}
    assert got == {
        "The": 1,
        "the": 2,
        "the,": 1,
        "a\u000bb": 1,
        "c d": 1,
        "e　f": 1,
        "g h": 1,
        "lead": 1,
        "trail": 1,
    }
    positions = [(r.line_no, r.pos, r.word) for r in words.line_tokens(lines).where("line_no = 3").collect()]
    assert sorted(positions) == [(3, 0, "The"), (3, 1, "the"), (3, 2, "the,"), (3, 3, "the")]


def test_result_folder_round_trip(spark):
    lines = _lines(spark, ["b a b", "c\tc c"])
    root = f"{run_folder(spark, 'test_kv')}/result"
    counts = words.word_count(lines)
    write_kv_text(counts, "word", "n", root)
    write_kv_text(counts.where("word <> 'a'"), "word", "n", root)
    back = read_kv_text(spark, root, "word", "n", "bigint")
    assert sorted(tuple(r) for r in back.collect()) == [("b", 2), ("c", 3)]
    text = spark.read.text(back.inputFiles()).collect()
    assert [r.value for r in text] == ["b\t2", "c\t3"]


@pytest.mark.parametrize(
    "name",
    ["word_count", "word_count_result_file", "top_words", "word_count_per_file", "word_count_documents", "line_tokens", "file_keywords"],
)
def test_matches_reference_sql(spark, sf01, duck, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), duck, getattr(words_sql, name.upper() + "_SQL"))


def test_approx_top_words_bounds(spark, sf01):
    lines = jobs.corpus(spark, sf01)
    exact = {r.word: r.n for r in words.word_count(lines).collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c21 = ranked[20] if len(ranked) > 20 else 0
    approx = {r.word: r.approx_n for r in words.approx_top_words(lines).collect()}
    assert len(approx) <= 20
    for w, a in approx.items():
        assert abs(a - exact[w]) <= 0.001 * total
    for w, c in exact.items():
        if c > c21 + 0.002 * total:
            assert w in approx


def test_approx_distinct_words(spark, sf01):
    lines = jobs.corpus(spark, sf01)
    exact = words.word_rows(lines).agg(F.countDistinct("word")).first()[0]
    doubled = lines.unionByName(lines)
    for df in (lines, doubled):
        approx = words.approx_distinct_words(df).first()[0]
        assert abs(approx - exact) <= 0.02 * exact
