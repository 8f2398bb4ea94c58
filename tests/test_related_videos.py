"""Ranking of videos by related-video links against a dense solution."""

from __future__ import annotations

import random

import numpy as np

from quarry.plans.catalog import related_video_rank

HEAD = "{}\tann\t12\tMusic\t100\t1000\t4.5\t3\t1"


def dense(lines: list[str]) -> dict[str, tuple[int, float]]:
    fields = [f for line in lines if len(f := line.rstrip("\t").split("\t")) >= 6]
    ids = sorted({f[0] for f in fields})
    at = {v: i for i, v in enumerate(ids)}
    links = np.zeros((len(ids), len(ids)))
    for f in fields:
        for b in f[9:]:
            if b in at and b != f[0]:
                links[at[f[0]], at[b]] = 1
    out = links.sum(1, keepdims=True)
    share = np.where(out > 0, links / np.maximum(out, 1), 1 / len(ids))
    rank = np.linalg.solve(np.eye(len(ids)) - 0.85 * share.T, np.full(len(ids), 0.15 / len(ids)))
    return {v: (int(links[:, i].sum()), rank[i]) for v, i in at.items()}


def made_up_lines() -> list[str]:
    rng = random.Random(6)
    ids = [f"v{i}" for i in range(60)]
    lines = ["lone", "short\ta\tb\tc", "six\ta\t1\tc\t2\t3", "trailing\ta\t1\tc\t2\t3\t\t\t\t"]
    for i, v in enumerate(ids[:50]):
        named = rng.choices(ids + [v, "unknown", ""], k=0 if i % 7 == 0 else rng.randint(1, 12))
        lines.append("\t".join([HEAD.format(v), *named]))
    # One video that most others name, and repeated lines.
    lines += ["\t".join([HEAD.format(v), "v3", "v3"]) for v in ids[10:40]] + lines[5:9]
    return lines


def test_ranks_are_those_of_the_dense_solution(spark):
    lines = made_up_lines()
    got = related_video_rank(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    expected = dense(lines)
    assert {r.video_id: r.links_in for r in got} == {v: n for v, (n, _) in expected.items()}
    assert all(abs(r["rank"] / expected[r.video_id][1] - 1) < 0.001 for r in got)
    assert abs(sum(r["rank"] for r in got) - 1) < 1e-9


def test_a_chain_and_a_circle_settle_too(spark):
    ring = [f"{HEAD.format(f'r{i}')}\tr{(i + 1) % 9}" for i in range(9)] + [f"{HEAD.format('tail')}\tr0"]
    got = {r.video_id: r["rank"] for r in related_video_rank(spark.createDataFrame([(x,) for x in ring], "value string")).collect()}
    assert all(abs(got[v] / rank - 1) < 0.001 for v, (_, rank) in dense(ring).items())


def test_a_catalog_without_videos(spark):
    assert related_video_rank(spark.createDataFrame([("lone",)], "value string")).count() == 0
