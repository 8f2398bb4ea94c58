"""Rankings, histories and audits over whole tables, against reference SQL and worked examples."""

from __future__ import annotations

import random
from collections import deque

import pytest

from quarry.jobs import messages, receipts, streams, users, words
from quarry.plans import messages_sql, receipts_sql, users_sql, words_sql
from quarry.plans.catalog import clicks_from_top_videos
from quarry.plans.messages import missing_offset_ranges
from quarry.plans.users import reputation_percentiles
from quarry.session import run_folder
from tests.conftest import assert_matches_sql
from tests.test_related_videos import made_up_lines


@pytest.mark.parametrize(
    "job, sql",
    [
        (messages.missing_offset_ranges, messages_sql.MISSING_OFFSET_RANGES_SQL),
        (receipts.store_monthly_ranking, receipts_sql.STORE_MONTHLY_RANKING_SQL),
        (streams.stream_minute_summary, messages_sql.MINUTE_SUMMARY_SQL),
        (users.reputation_percentiles, users_sql.REPUTATION_PERCENTILES_SQL),
        (words.word_collocations, words_sql.WORD_COLLOCATIONS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, sf01, duck, job, sql):
    assert_matches_sql(job(spark, sf01), duck, sql)


def test_gaps_within_and_across_blocks_of_offsets(spark):
    rng = random.Random(4)
    kept = {p: sorted(rng.sample(range(5, 300), k)) for p, k in ((0, 250), (1, 12), (2, 1))}
    rows = [("t", p, o) for p, offsets in kept.items() for o in offsets for _ in range(rng.randint(1, 3))]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint").selectExpr("*", "timestamp_seconds(offset) ts")
    expected = [(p, a + 1, b - 1, b - a - 1) for p, at in kept.items() for a, b in zip(at, at[1:]) if b > a + 1]
    for bits in (0, 3, 20):
        got = missing_offset_ranges(frame, bits).selectExpr(
            "partition", "first_offset", "last_offset", "missing", "unix_seconds(before_ts) + 1", "unix_seconds(after_ts) - 1"
        ).collect()
        assert sorted(map(tuple, got)) == sorted((*r, r[1], r[2]) for r in expected)


def test_percentiles_of_few_users_and_of_none(spark):
    def of(reputations):
        rows = [(f'<row Id="{i}" Reputation="{r}" />',) for i, r in enumerate(reputations)] + [("<users>",)]
        return sorted(map(tuple, reputation_percentiles(spark.createDataFrame(rows, "value string")).collect()))

    assert of([]) == []
    got = of([50_000, 30_000, 20_000])
    assert [r[0] for r in got] == list(range(1, 101))
    assert got[32] == (33, 1, 50_000, 0.5) and got[33] == (34, 2, 30_000, 0.8) and got[99] == (100, 3, 20_000, 1.0)
    assert {r[3] for r in of([5, -5])} == {None}


def test_clicks_are_those_of_a_breadth_first_search(spark):
    lines = made_up_lines() + [f"chain{i}\ta\t1\tc\t2\t3\t4\t5\t6\tchain{i + 1}" for i in range(6)]
    # Two videos that are viewed most; one of them leads into the chain.
    lines += ["top1\ta\t12\tc\t2\t99999\t4\t5\t6\tchain2", "top2\ta\t12\tc\t2\t99998"]
    fields = [f for line in lines if len(f := line.rstrip("\t").split("\t")) >= 6]
    links = {f[0]: set() for f in fields}
    for f in fields:
        links[f[0]] |= {b for b in f[9:] if b in links}
    expected = dict.fromkeys(links) | {"top1": 0, "top2": 0}
    waiting = deque(["top1", "top2"])
    while waiting:
        for b in links[a := waiting.popleft()]:
            if expected[b] is None:
                expected[b] = expected[a] + 1
                waiting.append(b)
    got = clicks_from_top_videos(spark.createDataFrame([(x,) for x in lines], "value string"), k=2)
    assert {r.video_id: r.clicks for r in got.collect()} == expected
    assert expected["chain5"] == 4 and expected["chain0"] is None


def test_tables_are_read_by_name_and_a_repeated_run_changes_nothing(spark, sf01):
    out = run_folder(spark, "test_named")
    first = receipts.store_monthly_ranking(spark, sf01, f"{out}/stores", "test_store_months").collect()
    receipts.store_monthly_ranking(spark, sf01, f"{out}/stores", "test_store_months")
    receipts.upsert_day_totals(spark, sf01, f"{out}/days", "test_day_totals")
    users.upsert_rep_board(spark, sf01, f"{out}/board", "test_rep_board")
    streams.stream_minute_summary(spark, sf01, f"{out}/minutes", view="test_minutes")
    other = spark.newSession()
    assert sorted(other.table("test_store_months").collect()) == sorted(first)
    assert other.table("test_day_totals").columns == ["day", "total", "checked_by"]
    assert other.sql("SELECT max(reputation) FROM test_rep_board").first()[0] > 0
    assert other.table("test_minutes").count() > 100
    for name in ("test_store_months", "test_day_totals", "test_rep_board", "test_minutes"):
        spark.sql(f"DROP VIEW {name}")


def test_every_cell_row_is_accepted_or_rejected(spark, sf01):
    checked = receipts.receipts.checked_store_sales(receipts.store_sales(spark, sf01))
    reasons = {r.reason: r["count"] for r in checked.groupBy("reason").count().collect()}
    assert {"bad_day", "missing_amount", "bad_amount"} <= reasons.keys()
    assert sum(reasons.values()) == receipts.sales_cells(spark, sf01).count()


def test_collocations_of_a_text_folder(spark):
    out = run_folder(spark, "test_pairs")
    spark.createDataFrame([("new york is new york",)] * 6 + [("a b",), ("",)], "value string").write.text(f"{out}/texts")
    got = words.word_collocations(spark, "", f"{out}/job", f"{out}/texts").collect()
    assert (got[0].first, got[0].second, got[0].n) == ("new", "york", 12)
    assert {(r.first, r.second) for r in got} == {("new", "york"), ("york", "is"), ("is", "new")}
