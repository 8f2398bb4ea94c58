"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordering import saved


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked id can reach, as columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b`` (long); direction and repeats don't matter. Ids
    without a link to another, and null ids, are left out. In turns, every id hands its
    greater and then its smaller neighbours on to the least one it knows, which keeps the
    number of links from growing and ends after a few turns that grow with the logarithm
    of the longest chain.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        before = state
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = up.union(links.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = saved(down.where("a <> b").distinct(), "links")
