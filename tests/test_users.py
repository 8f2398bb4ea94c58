"""User-dump jobs: the XML golden, tie collapse, rejects, board upsert, reference SQL."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from quarry.jobs import users as jobs
from quarry.plans import users, users_sql
from quarry.session import run_folder
from quarry.sinks.keyed import KeyedTable
from tests.conftest import assert_matches_sql, rows_match

# Made-up dump lines: wrapper lines, entities, a repeated attribute, bad values.
DUMP = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    '  <row Id="-1" Reputation="1" DisplayName="Community" />',
    '  <row Id="2" Reputation="101" DisplayName="A &amp; B" />',
    '  <row AccountId="77" Id="3" Reputation="101" />',
    '  <row Id="4" Reputation="2500" />',
    '  <row Reputation="9999" />',
    '  <row Id="6" Reputation="high" />',
    '  <row Id="7" Reputation="50" Reputation="60" />',
    '  <row Id="u8" Reputation="40" />',
    '  <row Id="9" />',
    '  <row Id=" 10 " Reputation="" AboutMe="&lt;p&gt;caf&#233;&lt;/p&gt;&#xA;" />   ',
    "",
    "</users>",
]


@pytest.fixture()
def dump(spark):
    return spark.createDataFrame([(s,) for s in DUMP], "value string")


def test_top_ten_golden(dump):
    got = [tuple(r) for r in users.top_users_by_reputation(dump).collect()]
    assert got == [(2500, 4), (101, 3), (1, -1)]


def test_all_rows_keeps_ties(dump):
    got = [tuple(r) for r in users.top_users_all_rows(dump).collect()]
    assert got == [(2500, 4), (101, 3), (101, 2), (1, -1)]


def test_rejects_with_reasons(dump):
    got = {r.value.strip(): r.reason for r in users.rejected_user_rows(dump).collect()}
    assert got == {
        '<row Reputation="9999" />': "missing_id",
        '<row Id="6" Reputation="high" />': "bad_reputation",
        '<row Id="7" Reputation="50" Reputation="60" />': "repeated_attribute",
        '<row Id="u8" Reputation="40" />': "bad_id",
        '<row Id="9" />': "missing_reputation",
        '<row Id=" 10 " Reputation="" AboutMe="&lt;p&gt;caf&#233;&lt;/p&gt;&#xA;" />': "bad_reputation",
    }
    assert users.parse_user_rows(dump).count() + len(got) == 10


def test_attributes_decoded(dump):
    rows = {r.id: r for r in users.user_attributes(dump).collect() if r.id is not None}
    assert rows[2].display_name == "A & B"
    assert rows[10].about_me == "<p>café</p>" and rows[10].reputation is None


def test_collapse_is_order_free(spark, dump):
    for parts in (1, 5):
        got = users.one_user_per_reputation(dump.repartition(parts)).collect()
        assert sorted(tuple(r) for r in got) == [(1, -1), (101, 3), (2500, 4)]


def test_board_upsert_keeps_other_rows_and_is_idempotent(spark, dump):
    root = f"{run_folder(spark, 'test_board')}/board"
    board = KeyedTable(spark, root, users.BOARD_SCHEMA, "reputation")
    old = spark.createDataFrame([(101, (1, 101)), (7, (7, 7))], users.BOARD_SCHEMA)
    board.create_if_missing(old)
    top = users.top_users_by_reputation(dump)
    first = board.upsert(users.board_rows(top)).collect()
    second = board.upsert(users.board_rows(top)).collect()
    assert rows_match(first, second)
    got = {r.reputation: (r.info.id, r.info.rep) for r in first}
    assert got == {2500: (4, 2500), 101: (3, 101), 1: (-1, 1), 7: (7, 7)}
    assert board.files.commits() == 3


@pytest.mark.parametrize(
    "name",
    [
        "parse_user_rows",
        "rejected_user_rows",
        "one_user_per_reputation",
        "top_users_by_reputation",
        "top_users_all_rows",
        "reputation_histogram",
        "upsert_rep_board",
        "signup_cohorts",
    ],
)
def test_matches_reference_sql(spark, sf01, duck, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), duck, getattr(users_sql, name.upper() + "_SQL"))


def test_signup_cohorts_take_first_creation_and_last_access(spark):
    # Made-up users: one listed twice, one seen exactly 30 days later, one with no access date.
    row = '<row Id="{}" CreationDate="{}T00:00:00.000" LastAccessDate="{}" />'
    rows = [
        row.format(1, "2020-02-10", "2020-02-11T00:00:00.000"),
        row.format(1, "2020-01-10", "2021-01-09T00:00:00.000"),
        row.format(2, "2020-01-31", "2020-03-01T00:00:00.000"),
        row.format(3, "2020-03-01", "soon"),
        row.format("x", "2020-03-01", "2021-03-01T00:00:00.000"),
    ]
    got = users.signup_cohorts(spark.createDataFrame([(r,) for r in rows], "value string")).collect()
    assert sorted(tuple(r) for r in got) == [("2020-01", 2, 2, 1), ("2020-03", 1, 0, 0)]


def test_user_attributes_has_every_attribute(spark):
    # A made-up user with all attributes, and one with few.
    rows = [
        '<row Id="5" Reputation="12" CreationDate="2012-01-31T10:20:30.456" DisplayName="A &amp; B"'
        ' LastAccessDate="2013-01-01T00:00:00.000" Location="Bergen" AboutMe="&lt;p&gt;hi&lt;/p&gt;"'
        ' Views="3" UpVotes="4" DownVotes="1" AccountId="77" />',
        '<row Id="6" Reputation="high" Views="1.5" />',
    ]
    table = users.user_attributes(spark.createDataFrame([(r,) for r in rows], "value string"))
    got = {r.id: r for r in table.withColumn("creation_date", F.unix_millis("creation_date")).collect()}
    assert tuple(got[5]) == (5, 12, "A & B", 1328005230456, "Bergen", "<p>hi</p>", 3, 4, 1, 77)
    assert tuple(got[6]) == (6, *[None] * 9)
