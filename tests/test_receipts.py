"""Keyed sales-cell jobs: golden cells, rejects law, nested pruning, upserts, reference SQL."""

from __future__ import annotations

import pytest

from quarry.jobs import receipts as jobs
from quarry.plans import receipts, receipts_sql
from quarry.session import run_folder
from quarry.sinks.keyed import KeyedTable
from tests.conftest import assert_matches_sql, rows_match

CELLS = [
    ("20240101#a", "100"),
    ("20240101#b", "110"),
    ("20240102#a", "200"),
    ("20240102#b", "n/a"),
    ("20240102#c", None),
    ("20240102#d", " 5"),
    ("20240103", "-7"),
    ("#x", "9"),
    ("20240104#a", "+7"),
    ("20240104#b", "007"),
    ("20240104#c", "2147483648"),
    ("20240104#d", "-2147483648"),
    ("2024-01-05#a", "١٢"),
]


@pytest.fixture()
def cells(spark):
    return spark.createDataFrame(CELLS, "row_key string, sales string")


def test_sales_by_day_golden(cells):
    got = {r.day: r.total for r in receipts.sales_by_day(cells).collect()}
    assert got == {"20240101": 210, "20240102": 200, "20240103": -7, "20240104": 14 - 2147483648}


def test_rejects_cover_the_rest(cells):
    rejected = {r.row_key: r.reason for r in receipts.rejected_receipt_cells(cells).collect()}
    assert rejected == {
        "20240102#b": "bad_amount",
        "20240102#c": "missing_amount",
        "20240102#d": "bad_amount",
        "#x": "empty_day",
        "20240104#c": "bad_amount",
        "2024-01-05#a": "bad_amount",
    }
    assert receipts.valid_receipt_amounts(cells).count() + len(rejected) == len(CELLS)


def test_month_rollup(cells):
    got = {r.month: r.total for r in receipts.sales_by_month(cells).collect()}
    assert got == {"202401": 210 + 200 - 7 + 14 - 2147483648}


def test_upsert_keeps_days_and_columns(spark, cells):
    root = f"{run_folder(spark, 'test_totals')}/day_totals"
    table = KeyedTable(spark, root, receipts.DAY_TOTALS_SCHEMA, "day")
    table.create_if_missing(
        spark.createDataFrame([("20231231", 5, "manual"), ("20240101", 1, "nightly")], receipts.DAY_TOTALS_SCHEMA)
    )
    per_day = receipts.sales_by_day(cells)
    first = table.upsert(per_day).collect()
    second = table.upsert(per_day).collect()
    assert rows_match(first, second)
    got = {r.day: (r.total, r.checked_by) for r in first}
    assert got["20231231"] == (5, "manual")
    assert got["20240101"] == (210, "nightly")
    assert got["20240103"] == (-7, None)


def test_family_scan_reads_one_family(spark, sf01):
    plan = jobs.scan_receipt_family(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "meta" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name",
    [
        "receipt_day_keys",
        "scan_receipt_family",
        "valid_receipt_amounts",
        "rejected_receipt_cells",
        "sales_by_day",
        "sales_by_month",
        "upsert_day_totals",
        "reconcile_day_totals",
    ],
)
def test_matches_reference_sql(spark, sf01, duck, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), duck, getattr(receipts_sql, name.upper() + "_SQL"))
