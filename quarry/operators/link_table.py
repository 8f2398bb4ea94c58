"""Links between the nodes of a graph, stored so that following them moves no link again."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered_links(nodes: DataFrame, named: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The nodes as ``id, node``, stored in ``folder``, and the links between them as ``source, target``.

    ``nodes`` has a column ``id``, each once. ``named`` has ``source``, an id, and ``targets``,
    an array of the ids that it names. A node links to each other node that any of its rows
    names, as often as they name it; names that are no node are ignored.

    ``node``, ``source`` and ``target`` are numbers in place of the ids, which may be long
    texts.
    """
    spark = nodes.sparkSession
    numbered = nodes.select("id", F.monotonically_increasing_id().alias("node"))
    numbered.write.parquet(f"{folder}/nodes")
    numbered = spark.read.schema(numbered.schema).parquet(f"{folder}/nodes")
    # Whole arrays are moved to get the number of their source, single names only once.
    sources = numbered.select(F.col("id").alias("source"), F.col("node").alias("_source"))
    pairs = named.join(sources, "source").select(F.col("_source").alias("source"), F.explode("targets").alias("id"))
    links = pairs.join(numbered, "id").select("source", F.col("node").alias("target")).where("source <> target")
    return numbered, links


def buckets(rows: DataFrame) -> int:
    """How many buckets ``stored_by`` makes."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def stored_by(key: str, rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``rows`` in buckets by ``key``, so that joins and groups on the key leave them where they are.

    They should come partitioned by the key, into as many parts as there are ``buckets``. The
    files lie in ``folder``; they can be read within the context.
    """
    spark = rows.sparkSession
    name = f"links_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets(rows), key).sortBy(key).option("path", folder).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        # The files stay; only the name goes.
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def stored_links(nodes: DataFrame, named: DataFrame, folder: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``numbered_links``, each link once and stored by its source."""
    numbered, links = numbered_links(nodes, named, folder)
    links = links.repartition(buckets(links), "source").distinct()
    with stored_by("source", links, f"{folder}/links") as stored:
        yield numbered, stored
