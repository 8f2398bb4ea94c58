"""The halving fold: per key, in order, ``s = x1`` then ``s = (s + x) / 2``.

This is a weighted sum: a value with r later values has the weight 2^-(r+1), and the first
value twice that. So the values of a key need not be folded one by one. They are cut into
slices of the order; each slice gives its number of values, its first value and its own
weighted sum, and slices combine by the number of values in later ones. Every value counts,
however many follow it, and a key that holds most rows is spread over its slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pow2(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent)


def halving_parts(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """``slice, <key>, values, first, folded``: what each slice adds to the fold of its key.

    ``df`` has a column ``slice`` that grows with ``order``, which tells a key's rows apart.
    """
    latest_first = Window.partitionBy("slice", key).orderBy(*[F.col(c).desc() for c in order])
    placed = df.select("slice", key, *order, F.col(value).cast("double").alias("_x")).select(
        "slice",
        key,
        "_x",
        F.row_number().over(latest_first).alias("_place"),
        F.lead(F.lit(1)).over(latest_first).isNull().alias("_first"),
    )
    return placed.groupBy("slice", key).agg(
        F.count(F.lit(1)).alias("values"),
        F.max(F.when(F.col("_first"), F.col("_x"))).alias("first"),
        F.sum(F.col("_x") * _pow2(-F.col("_place"))).alias("folded"),
    )


def join_halving_parts(parts: DataFrame, key: str, out: str = "halved") -> DataFrame:
    """One row per key: the fold over all its slices."""
    latest_first = Window.partitionBy(key).orderBy(F.col("slice").desc())
    later = F.coalesce(
        F.sum("values").over(latest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    placed = parts.select(
        key, "values", "first", "folded", later.alias("_later"),
        F.lead(F.lit(1)).over(latest_first).isNull().alias("_oldest"),
    )
    first = F.when(F.col("_oldest"), F.col("first") * _pow2(-(F.col("_later") + F.col("values"))))
    return placed.groupBy(key).agg(
        F.sum(F.col("folded") * _pow2(-F.col("_later")) + F.coalesce(first, F.lit(0.0))).alias(out)
    )


def halving_fold(
    df: DataFrame, key: str, order: str | Sequence[str], value: str, slice_of: Column, out: str = "halved"
) -> DataFrame:
    """One row per key: the halving fold of ``value`` in ascending ``order``.

    ``slice_of`` cuts the order into slices, such as the minutes of a time.
    """
    orders = [order] if isinstance(order, str) else list(order)
    sliced = df.select(slice_of.alias("slice"), key, *orders, value)
    return join_halving_parts(halving_parts(sliced, key, orders, value), key, out)
