"""Periodic runs against a plain search, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from quarry.llm import runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
    return sorted((s, length, q) for (s, length), q in found.items())


def plain_collapse(words: list[str], found: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in found))


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    out: list[str | None] = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a\xa0a " * 7, "b a a a a a a b", "A a " * 9]
    for _ in range(500):
        words: list[str] = []
        for _ in range(rng.randint(1, 6)):
            part = rng.choices("abc" if rng.random() < 0.5 else [f"w{i}" for i in range(200)], k=rng.randint(1, 12))
            words += (part * rng.choice([1, 1, 2, 4, 5, 9]))[: rng.randint(1, 90)]
        out.append(rng.choice([" ", "\t ", "\x0b"]).join(words))
    # Nested runs, a long period, and a run of one word in a long text.
    out.append(" ".join((["x"] * 7 + ["y"]) * 6))
    long = [f"n{rng.randrange(10**6)}" for _ in range(3000)]
    out += [" ".join(long * 5), " ".join(long + ["z"] * 4000 + long)]
    return out


def test_runs_and_collapsed_texts_equal_plain_ones(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = rows.select("doc_id", runs.periodic_runs(rows.text).alias("found")).select("doc_id", "found.*").collect()
    with_runs = 0
    for row in got:
        words = re.findall("[^\x20\x09-\x0d]+", texts[row.doc_id] or "")
        expected = plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected, texts[row.doc_id]
        assert row.collapsed == plain_collapse(words, expected)
        with_runs += bool(expected)
    assert with_runs > 200 and len(got) == len(texts)


def test_texts_searched_together_do_not_mix():
    numbers = runs.WordNumbers()
    texts = [b"a a a", b"a a a a", b"a a a a a a a", b"a"]
    found = runs.find_runs([runs.np.array([numbers[w] for w in t.split()], runs.np.uint64) for t in texts])
    assert found == [[], [], [(0, 7, 1)], []]


def test_an_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    assert rows.select(runs.periodic_runs(rows.text)).count() == 0
