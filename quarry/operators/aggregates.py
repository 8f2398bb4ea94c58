"""Keyed aggregates.

All of them are built-in aggregate functions, so Spark plans a partial aggregate on
the map side and shuffles one row per key per partition. A key that holds a large
share of the rows (a hot uploader, a busy day) is therefore combined before the
shuffle and never floods a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key, as ``bigint``."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Sum per key as ``bigint`` (integer input is widened, so sums never wrap)."""
    return df.groupBy(*_keys(key)).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def mean_by_key(df: DataFrame, key: str | Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """True mean per key: total sum over total count, whatever the partitioning."""
    return df.groupBy(*_keys(key)).agg(F.avg(F.col(value).cast("double")).alias(name))


def one_row_per_score(df: DataFrame, score: str, tie_break: str) -> DataFrame:
    """One row per distinct score: the greatest ``tie_break`` value holding it."""
    return df.groupBy(score).agg(F.max(tie_break).alias(tie_break))
