"""Reader for keyed wide-column tables: a unique row key plus one struct per family.

A family is a nullable struct column (``cf struct<sales, units>``); a cell is one of
its fields. Selecting one family lets Parquet's nested column pruning read only
that family's leaves, so other families cost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_family(
    spark: SparkSession,
    path: str,
    family: str,
    cells: Sequence[str],
    key: str = "row_key",
    fmt: str = "parquet",
) -> DataFrame:
    """Row key plus the named cells of one family, flattened to columns.

    A cell is null when it is missing or when the whole family is null for that row.
    """
    df = spark.read.format(fmt).load(path)
    return df.select(F.col(key), *[F.col(f"{family}.{c}").alias(c) for c in cells])
