"""Rank the nodes of a graph by the links that lead to them, directly and through others.

Nodes lie in blocks of up to 65,536 with neighbouring numbers, and ranks are arrays, one for
each block. The links from one block to another are one row, so what their sources share out
travels as an array too: one 4-byte number for each node that gets something, in an order
that the receiving block knows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.link_table import buckets, numbered_links, stored_by
from quarry.session import run_folder

BLOCK_BITS = 16
#: Links from ``block`` to ``target_block``, ordered by target: their ``sources``, each of their
#: ``targets`` once, and how many links lead to it. ``sharing`` nodes of the block have links.
_LINKS = (
    "block bigint, target_block bigint, sources array<smallint>, targets array<smallint>, counts array<int>, sharing int"
)
_SHARES = "block bigint, source_block bigint, shares array<float>"
_RANKS = "block bigint, ranks array<double>, change double, loose double, total double"


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _places(nodes: np.ndarray) -> np.ndarray:
    """Places of nodes in their blocks, as the signed numbers that Spark has."""
    return nodes.astype(np.uint16).view(np.int16)


def _packed(links: pa.Table) -> pa.Table:
    """The links out of a block, each once in ``links``, by the blocks that they lead to."""
    source, target = links["source"].to_numpy(), links["target"].to_numpy()
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    first = np.flatnonzero(np.diff(target, prepend=-1))
    named = target[first]
    edges = np.flatnonzero(np.diff(named >> BLOCK_BITS, prepend=-1))
    return pa.table(
        {
            "block": np.full(len(edges), source[0] >> BLOCK_BITS),
            "target_block": named[edges] >> BLOCK_BITS,
            "sources": _lists(first[edges], _places(source)),
            "targets": _lists(edges, _places(named)),
            "counts": _lists(edges, np.diff(first, append=len(source)).astype(np.int32)),
            "sharing": np.full(len(edges), len(np.unique(source)), np.int32),
        }
    )


def _shared(links: pa.Table, ranks: pa.Table) -> pa.Table:
    """What the nodes of a block give to each other block.

    One more row, from block -1, tells the block its own ranks; those of nodes without links
    are negative there.
    """
    block, rank = ranks["block"].to_numpy(), _flat(ranks["ranks"])
    sources, counts = _flat(links["sources"]).view(np.uint16), _flat(links["counts"])
    links_out = np.bincount(sources, minlength=len(rank))
    given = (rank / np.maximum(links_out, 1))[sources]
    if len(given):
        given = np.add.reduceat(given, _starts(counts))
    starts = _starts(pc.list_value_length(links["counts"]).to_numpy())
    own = np.where(links_out > 0, rank, -rank)
    return pa.table(
        {
            "block": np.append(links["target_block"].to_numpy(), block),
            "source_block": np.append(np.repeat(block, len(starts)), -1),
            "shares": _lists(np.append(starts, len(given)), np.append(given, own).astype(np.float32)),
        }
    )


def _links_in(into: pa.Table) -> pa.Table:
    """How many links lead to each node of a block, up to the last that has any."""
    counted = np.bincount(_flat(into["targets"]).view(np.uint16), _flat(into["counts"])).astype(np.int64)
    return pa.table({"block": into["block"][:1], "links_in": _lists(np.zeros(1, np.int64), counted)})


def link_rank(nodes: DataFrame, named: DataFrame, follow: float = 0.85, within: float = 0.0005) -> DataFrame:
    """One row for each node: ``id``, ``links_in`` and ``rank``; ranks sum to 1.

    ``nodes`` has a column ``id``, each once; ``named`` has ``source`` and ``targets``, the ids
    that it links to. A node shares the part ``follow`` of its rank out over its links, or over
    all nodes if it has none. All nodes share the rest.

    Ranks are improved in turns. A turn moves the ranks and one number for each node that a
    block links to; links stay where they are stored. What a turn changes in all shrinks at
    least by the factor ``follow``, so the turns end when the last change, carried on at that
    rate, is within the share ``within`` of every rank. ``within`` is at least 0.00001, since
    shares have seven digits. Each turn is written to the shared work folder, where a lost
    executor can't take it away.
    """
    if within < 1e-5:
        raise ValueError("within must be at least 0.00001")
    spark = nodes.sparkSession
    folder = run_folder(spark, "link_rank")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def improved(base: float):
        def improve(shares: pa.Table, into: pa.Table) -> pa.Table:
            # Both have a row for each block that links to this one; block -1 comes first.
            shares, into = shares.sort_by("source_block"), into.sort_by("source_block")
            own, given = _flat(shares["shares"][:1]), _flat(shares["shares"][1:])
            given = np.bincount(_flat(into["targets"]).view(np.uint16), given, minlength=len(own))
            new = base + follow * given
            return pa.table(
                {
                    "block": shares["block"][:1],
                    "ranks": _lists(np.zeros(1, np.int64), new),
                    "change": [np.max(np.abs(new - np.abs(own)) / new)],
                    "loose": [new[own < 0].sum()],
                    "total": [new.sum()],
                }
            )

        return improve

    numbered, links = numbered_links(nodes, named, folder)
    links = links.select(F.shiftright("source", BLOCK_BITS).alias("block"), "source", "target")
    links = links.repartition(buckets(links), "block").distinct().groupBy("block").applyInArrow(_packed, _LINKS)
    with stored_by("block", links, f"{folder}/links") as links:
        into = links.select(F.col("target_block").alias("block"), F.col("block").alias("source_block"), "targets", "counts")
        with stored_by("block", into.repartition(buckets(into), "block"), f"{folder}/into") as into:
            sizes = numbered.groupBy(F.shiftright("node", BLOCK_BITS).alias("block")).agg(F.count("*").cast("int").alias("size"))
            n = sizes.agg(F.sum("size")).first()[0] or 0
            sharing = links.groupBy("block").agg(F.max("sharing").alias("sharing")).agg(F.sum("sharing")).first()[0] or 0
            ranks = sizes.select("block", F.array_repeat(F.lit(1.0 / max(n, 1)), F.col("size")).alias("ranks"))
            change, loose, total, turn = 1.0, 1 - sharing / max(n, 1), 1.0, 0
            while n and change * follow / (1 - follow) > within:
                shares = links.groupBy("block").cogroup(ranks.select("block", "ranks").groupBy("block")).applyInArrow(_shared, _SHARES)
                improve = improved((1 - follow + follow * loose) / n)
                turn += 1
                ranks = kept(shares.groupBy("block").cogroup(into.groupBy("block")).applyInArrow(improve, _RANKS), f"turn-{turn}")
                change, loose, total = ranks.agg(F.max("change"), F.sum("loose"), F.sum("total")).first()
            links_in = kept(into.groupBy("block").applyInArrow(_links_in, "block bigint, links_in array<bigint>"), "links-in")
    arrays = ranks.join(links_in, "block", "left").withColumn("links_in", F.coalesce("links_in", F.expr("cast(array() as array<bigint>)")))
    ranked = arrays.select("block", F.posexplode(F.arrays_zip("ranks", "links_in")).alias("place", "of")).select(
        (F.shiftleft("block", BLOCK_BITS) + F.col("place")).alias("node"),
        F.coalesce("of.links_in", F.lit(0).cast("bigint")).alias("links_in"),
        # Rounded shares leave the sum a little off.
        (F.col("of.ranks") / total).alias("rank"),
    )
    return numbered.join(ranked, "node").select("id", "links_in", "rank")
