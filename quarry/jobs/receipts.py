"""Table-level entry points for the keyed sales-cell jobs (``receipt_cells``, ``day_totals``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import table_path
from quarry.plans import receipts
from quarry.session import run_folder
from quarry.sinks.keyed import KeyedTable
from quarry.sinks.parts import PartTable
from quarry.sinks.versions import write_version
from quarry.sources.keyed import scan_family

TABLE = "receipt_cells"
TOTALS = "day_totals"
FAMILY = "cf"
CELLS = ("sales", "units")


def sales_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_key, sales``: only the ``cf:sales`` cell is read."""
    return scan_family(spark, table_path(tables_dir, TABLE), FAMILY, ["sales"])


def scan_receipt_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row key and the cells of family ``cf``, flattened; family ``meta`` is not read."""
    return scan_family(spark, table_path(tables_dir, TABLE), FAMILY, CELLS)


def receipt_day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = spark.read.parquet(table_path(tables_dir, TABLE)).select("row_key")
    return receipts.receipt_day_keys(keys)


def valid_receipt_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.valid_receipt_amounts(sales_cells(spark, tables_dir))


def rejected_receipt_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.rejected_receipt_cells(sales_cells(spark, tables_dir))


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.sales_by_month(sales_cells(spark, tables_dir))


def totals_table(spark: SparkSession, tables_dir: str, root: str, view: str | None = None) -> KeyedTable:
    """The per-day totals table at ``root``, created from the current rows when missing; with
    ``view``, SQL reads it under that name."""
    table = KeyedTable(spark, root, receipts.DAY_TOTALS_SCHEMA, "day", view=view)
    table.create_if_missing(
        spark.read.schema(receipts.DAY_TOTALS_SCHEMA).parquet(table_path(tables_dir, TOTALS))
    )
    return table


def run_sales_by_day(
    spark: SparkSession, cells: DataFrame, totals: KeyedTable, out: str
) -> tuple[DataFrame, DataFrame]:
    """The per-day sales job: report rejects, sum per day, upsert the totals table.

    Totals are written once under ``<out>/totals``; the upsert sets ``total`` and keeps
    ``checked_by`` and every other day. Returns ``(totals, new_table)``.
    """
    write_version(receipts.rejected_receipt_cells(cells), f"{out}/rejects")
    per_day = write_version(receipts.sales_by_day(cells), f"{out}/totals")
    return per_day, totals.upsert(per_day)


def sales_by_day(
    spark: SparkSession, tables_dir: str, root: str | None = None, view: str | None = None
) -> DataFrame:
    """Sum of accepted amounts per day, upserted into the per-day totals table under ``root``."""
    out = root or run_folder(spark, "sales_by_day")
    totals = totals_table(spark, tables_dir, f"{out}/day_totals", view)
    per_day, _ = run_sales_by_day(spark, sales_cells(spark, tables_dir), totals, out)
    return per_day


def upsert_day_totals(
    spark: SparkSession, tables_dir: str, root: str | None = None, view: str | None = None
) -> DataFrame:
    """State of the per-day totals table under ``root`` after the job upserts its results."""
    out = root or run_folder(spark, "day_totals")
    totals = totals_table(spark, tables_dir, f"{out}/day_totals", view)
    _, table = run_sales_by_day(spark, sales_cells(spark, tables_dir), totals, out)
    return table.select("day", "total", F.col("checked_by"))


def reconcile_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored per-day totals beside the sums of the cells, with what sets them apart."""
    stored = spark.read.schema(receipts.DAY_TOTALS_SCHEMA).parquet(table_path(tables_dir, TOTALS))
    return receipts.reconcile_day_totals(sales_cells(spark, tables_dir), stored)


def store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_key, sales, store``: only these cells of the two families are read."""
    cells = spark.read.schema("row_key string, cf struct<sales: string>, meta struct<store: string>")
    return cells.parquet(table_path(tables_dir, TABLE)).select("row_key", "cf.sales", "meta.store")


def store_monthly_ranking(
    spark: SparkSession, tables_dir: str, root: str | None = None, view: str = "store_monthly_ranking"
) -> DataFrame:
    """Each store's sales per month, its place among the stores and the change from the month before.

    Rejected rows go to ``<root>/rejects``. The table lies in parts by month under
    ``<root>/ranking``; SQL in any session of the same catalog reads it as ``view``. Each run
    puts its months in place of all that were there.
    """
    out = root or run_folder(spark, "store_monthly_ranking")
    cells = store_sales(spark, tables_dir)
    rejects = receipts.checked_store_sales(cells).where(F.col("reason").isNotNull())
    write_version(rejects.select("row_key", "reason"), f"{out}/rejects")
    ranking = write_version(receipts.store_monthly_ranking(cells), f"{out}/ranked")
    table = PartTable(spark, f"{out}/ranking", receipts.STORE_MONTHS_SCHEMA)
    month = F.col("month").cast("bigint")
    months = {r[0] for r in ranking.select(month).distinct().collect()}
    table.replace(ranking.withColumn("part", month), months | table.parts().keys())
    table.publish(view)
    return table.read()
