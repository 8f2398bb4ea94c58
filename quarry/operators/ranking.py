"""Ordering operators: global top-k and key order.

A global top-k written as ``orderBy(...).limit(k)`` is planned as
``TakeOrderedAndProject``: every partition keeps its own k best rows and only those
reach the final merge, so the cost does not grow with the number of groups.
Every ranking here has a total order (metric, then key) so ties are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    metric: str | Sequence[str],
    key: str | Sequence[str],
    k: int,
    descending_key: bool = True,
) -> DataFrame:
    """The k rows with the highest metric; ties go to the key greater in code-point order.

    String comparison in Spark is by UTF-8 bytes, which orders like code points.
    """
    metrics = [metric] if isinstance(metric, str) else list(metric)
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(m).desc_nulls_last() for m in metrics]
    order += [F.col(c).desc() if descending_key else F.col(c).asc() for c in keys]
    return df.orderBy(*order).limit(k)


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Total order by key (range-partitioned sort), as a reduce-sorted result file is."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(c).asc() for c in keys])
