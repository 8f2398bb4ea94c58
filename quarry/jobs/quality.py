"""Data-quality summary across the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs import catalog, receipts, users


def rejected_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected line or row occurrences per (source, reason) for the catalog, the user
    dump and the sales cells, each under its own job's rules."""
    parts = [
        catalog.rejected_video_rows(spark, tables_dir).select(F.lit("video_rows").alias("source"), "reason"),
        users.rejected_user_rows(spark, tables_dir).select(F.lit("user_rows").alias("source"), "reason"),
        receipts.rejected_receipt_cells(spark, tables_dir).select(
            F.lit("receipt_cells").alias("source"), "reason"
        ),
    ]
    rejected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
