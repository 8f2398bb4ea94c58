"""Keyed sales-cell jobs: totals per day, where the day is the row-key prefix.

``day`` is the row key up to its first ``#`` (the whole key when there is none),
kept as text and not checked as a date. A row is accepted when the day is non-empty
and ``cf.sales`` is an optional sign plus ASCII digits within a signed 32-bit
integer; sums are 64-bit, so they never wrap. Rejected rows carry the first reason
that applies: ``empty_day``, ``missing_amount``, ``bad_amount``.

The per-day sum is a partial aggregate by day: a day holding a large share of the
rows is combined on the map side, and the shuffle carries one row per day per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import int32_or_null
from quarry.operators.aggregates import sum_by_key

DAY_TOTALS_SCHEMA = "day string, total bigint, checked_by string"
STORE_MONTHS_SCHEMA = "store string, month string, total bigint, place int, previous bigint, change bigint"
MONTH_PREFIX = 6


def day_of(row_key: Column | str = "row_key") -> Column:
    """Row key up to the first ``#``; null when that prefix is empty."""
    col = F.col(row_key) if isinstance(row_key, str) else row_key
    prefix = F.substring_index(col, "#", 1)
    return F.when(prefix != "", prefix)


def receipt_day_keys(keys: DataFrame) -> DataFrame:
    return keys.select("row_key", day_of().alias("day"))


def checked_cells(cells: DataFrame) -> DataFrame:
    """``row_key, day, amount, reason`` for every row (``cells``: row_key, sales)."""
    day = day_of()
    amount = int32_or_null("sales")
    reason = (
        F.when(day.isNull(), F.lit("empty_day"))
        .when(F.col("sales").isNull(), F.lit("missing_amount"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    return cells.select("row_key", day.alias("day"), amount.alias("amount"), reason.alias("reason"))


def valid_receipt_amounts(cells: DataFrame) -> DataFrame:
    return checked_cells(cells).where(F.col("reason").isNull()).select("row_key", "day", "amount")


def rejected_receipt_cells(cells: DataFrame) -> DataFrame:
    return checked_cells(cells).where(F.col("reason").isNotNull()).select("row_key", "reason")


def sales_by_day(cells: DataFrame) -> DataFrame:
    """One row per day with an accepted row: the 64-bit sum of its amounts."""
    return sum_by_key(valid_receipt_amounts(cells), "day", "amount")


def sales_by_month(cells: DataFrame, prefix: int = MONTH_PREFIX) -> DataFrame:
    """Roll the per-day rows up by a shorter key prefix (six characters: a month)."""
    rows = valid_receipt_amounts(cells).select(
        F.substring("day", 1, prefix).alias("month"), F.col("amount").cast("bigint").alias("amount")
    )
    return rows.groupBy("month").agg(F.sum("amount").alias("total"))


def reconcile_day_totals(cells: DataFrame, stored: DataFrame) -> DataFrame:
    """``day, stored_total, sales_total, checked_by, status`` of every day on either side.

    ``status`` is ``unstored`` (no stored row), ``unsupported`` (no accepted amount),
    ``same``, or ``changed`` (the totals differ, or none is stored for the day's row).
    """
    sums = sales_by_day(cells).select("day", F.col("total").alias("sales_total"))
    kept = stored.select("day", F.col("total").alias("stored_total"), "checked_by", F.lit(True).alias("_stored"))
    status = (
        F.when(F.col("_stored").isNull(), "unstored")
        .when(F.col("sales_total").isNull(), "unsupported")
        .when(F.col("stored_total") == F.col("sales_total"), "same")
        .otherwise("changed")
    )
    return kept.join(sums, "day", "full_outer").select(
        "day", "stored_total", "sales_total", "checked_by", status.alias("status")
    )


def checked_store_sales(cells: DataFrame) -> DataFrame:
    """``row_key, store, month, amount, reason`` for every row (``cells``: row_key, sales, store).

    The day must be a date written as YYYYMMDD here, since months are compared with the one
    before. Reasons, the first that applies: ``bad_day``, ``missing_amount``, ``bad_amount``,
    ``missing_store``.
    """
    day = F.substring_index("row_key", "#", 1)
    # Year 0 passes as a date, but there was none.
    dated = day.rlike("^[0-9]{8}\\z") & (day >= "00010101") & F.try_to_timestamp(day, F.lit("yyyyMMdd")).isNotNull()
    amount = int32_or_null("sales")
    reason = (
        F.when(~F.coalesce(dated, F.lit(False)), F.lit("bad_day"))
        .when(F.col("sales").isNull(), F.lit("missing_amount"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .when(F.col("store").isNull(), F.lit("missing_store"))
    )
    return cells.select(
        "row_key", "store", F.substring(day, 1, MONTH_PREFIX).alias("month"), amount.alias("amount"), reason.alias("reason")
    )


def store_monthly_ranking(cells: DataFrame) -> DataFrame:
    """``store, month, total, place, previous, change``: each store's sales per month beside those
    of the other stores and of the month before.

    Stores with equal totals share a place. ``previous`` and ``change`` are null if the store has
    no sales in the calendar month before.
    """
    sales = checked_store_sales(cells).where(F.col("reason").isNull())
    totals = sum_by_key(sales, ["store", "month"], "amount")
    months = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 5, 2).cast("int")
    history = Window.partitionBy("store").orderBy("month")
    beside = totals.withColumn("_months", months).withColumn("_last", F.lag(F.struct("_months", "total")).over(history))
    previous = F.when(F.col("_last._months") == F.col("_months") - 1, F.col("_last.total"))
    place = F.rank().over(Window.partitionBy("month").orderBy(F.desc("total")))
    ranked = beside.select("store", "month", "total", place.alias("place"), previous.alias("previous"))
    return ranked.withColumn("change", F.col("total") - F.col("previous"))
