"""Helpers shared by the table-level entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.lines import read_lines


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lines_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A one-line-per-row table (column ``value``) with a fixed schema."""
    return read_lines(spark, table_path(tables_dir, name), fmt="parquet")
