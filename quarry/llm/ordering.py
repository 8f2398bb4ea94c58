"""Numbering rows in a global order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_folder


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder of the shared work root and read back.

    Later steps read the files, so a lost executor costs no earlier work.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def numbered(rows: DataFrame, by: list[str], into: str = "position") -> DataFrame:
    """``rows`` with their place (0, 1, 2, ...) in the order of columns ``by``.

    The rows are dealt out by range and sorted in each partition. Only the partitions'
    row counts meet in one task. ``by`` should tell all rows apart.
    """
    ordered = saved(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()),
        "ordered-rows",
    )
    part, inside = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy(part.alias("_part"))
        .count()
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(into, F.col("_offset") + inside)
        .drop("_part", "_offset", "_row")
    )
