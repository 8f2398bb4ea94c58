"""SimHash fingerprints and groups against plain recomputation, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from quarry.llm import simhash

WORDS = ["alpha", "Beta", "gamma", "delta", "stone", "river", "cloud", "lamp", "ñandú", "straße", "noon", "seven"]


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints: list[int]) -> list[int]:
    """For each fingerprint, the first one that links of at most three bits lead to."""
    first = list(range(len(fingerprints)))

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for i, a in enumerate(fingerprints):
        for j in range(i):
            if (a ^ fingerprints[j]).bit_count() <= 3:
                x, y = root(i), root(j)
                first[max(x, y)] = min(x, y)
    return [root(i) for i in range(len(fingerprints))]


def texts() -> list[str | None]:
    rng = random.Random(2)
    out = [None, "", " \t\n", "one", "One", "two words", "two\x0bwords", "x y z", "a\xa0b c d"]
    for _ in range(60):
        words = rng.choices(WORDS, k=rng.randint(1, 400))
        out.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            out.append("  ".join(words))
    return out


def test_fingerprints_and_groups_equal_plain_ones(spark):
    rows = [(100 - i, t, "kept") for i, t in enumerate(texts())] + [(100, None, "again")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, fingerprint string")
    got = sorted(tuple(r) for r in simhash.near_copies_by_simhash(documents).collect())
    rows.sort(key=lambda r: r[0])
    plain = [plain_fingerprint(r[1]) for r in rows]
    groups = plain_groups(plain)
    assert [g[1] % 2**64 for g in got] == plain
    assert [(g[0], g[2]) for g in got] == [(r[0], rows[i][0]) for r, i in zip(rows, groups, strict=True)]
    assert len(set(groups)) < len(set(plain)) < len(rows)


def test_crowded_groups_are_dealt_again_and_cut_without_loss(spark):
    rng = random.Random(5)
    # Many fingerprints near one centre, which no choice of bits tells apart, and others.
    values = {rng.getrandbits(64) for _ in range(40)} | {0}
    for _ in range(300):
        x = 0
        for b in rng.sample(range(64), rng.randint(1, 4)):
            x |= 1 << b
        values.add(x)
    values = sorted(values, key=lambda v: v - 2**64 if v >> 63 else v)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for most in (16, 10_000):
        links = simhash.near_fingerprints(distinct, most).collect()
        first = {v: v for v in signed}

        def root(v):
            while first[v] != v:
                v = first[v]
            return v

        for a, b in links:
            x, y = root(a), root(b)
            first[max(x, y)] = min(x, y)
        assert [root(v) for v in signed] == [signed[i] for i in plain_groups(values)]


def test_bit_planes_find_each_pair_within_the_radius():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 32, dtype=np.uint64)
    values = np.concatenate([centres, centres ^ np.uint64(0b1011), centres ^ np.uint64(0b1111), ~centres])
    i, j = simhash.near_in_tiles(simhash._bit_planes(values), values, np.array([0, 0, 1]), np.array([0, 1, 1]))
    far = np.bitwise_count(values[:, None] ^ values[None, :])
    expected = {(a, b) for a, b in zip(*np.nonzero(far <= 3), strict=True) if a // 64 <= b // 64}
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == expected


def test_an_empty_table_gives_no_rows(spark):
    assert simhash.near_copies_by_simhash(spark.createDataFrame([], "doc_id long, text string")).count() == 0
