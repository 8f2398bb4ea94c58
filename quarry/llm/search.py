"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors of whole numbers are stored in shards. In a shard, like vectors stand together in
blocks, and each block keeps the greatest and least value of every component. For a query,
the sum of its components times those values bounds the score of any vector in the block.
Blocks are scored from the highest bound down until the next bound falls below the k-th
best score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.ordering import saved

BLOCK_ROWS = 128
#: Bytes of vectors in a shard and in a group of queries that meet in a task.
SHARD_BYTES = 8 << 20
QUERY_BYTES = 1 << 20
PACKED = "width int, ids binary, vectors binary"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as ``array<long>``; null if the vector, or a
    component, is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale))))


def _packed(rows: DataFrame, most_bytes: int, name: str) -> DataFrame:
    """Rows (id, vector) packed into one row for each shard of vectors of equal width."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, bytes]]] = {}

        def shard(width: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(width), strict=True)
            columns = [width], [np.array(ids, np.int64).tobytes()], [b"".join(vectors)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                ["width", "ids", "vectors"],
            )

        for batch in batches:
            values = batch.column(1).values.to_numpy(zero_copy_only=False)
            ends = batch.column(1).offsets.to_numpy()
            for i, key in enumerate(batch.column(0).to_pylist()):
                vector = values[ends[i] : ends[i + 1]].astype(np.int64)
                held.setdefault(len(vector), []).append((key, vector.tobytes()))
                if len(held[len(vector)]) * 8 * max(1, len(vector)) >= most_bytes:
                    yield shard(len(vector))
        for width in list(held):
            yield shard(width)

    return saved(rows.mapInArrow(pack, PACKED), name)


class Shard:
    """Vectors in blocks of like ones, with the bounds of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        pivots = vectors[:: max(1, len(vectors) // 32)][:32]
        near = np.lexsort((ids, (vectors @ pivots.T).argmax(1)))
        self.ids, self.vectors = ids[near], vectors[near]
        self.starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.most = np.maximum.reduceat(self.vectors, self.starts)
        self.least = np.minimum.reduceat(self.vectors, self.starts)

    def top(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, id and score of each query's ``k`` best vectors but itself."""
        bounds = np.maximum(queries, 0) @ self.most.T + np.minimum(queries, 0) @ self.least.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(own), k), -np.inf)
        found = np.full((len(own), k), np.iinfo(np.int64).max)
        active = np.arange(len(own))
        for turn in range(len(self.starts)):
            block = order[active, turn]
            # An equal bound may still bring a smaller id.
            going = bounds[active, block] >= scores[active, k - 1]
            active, block = active[going], block[going]
            if not len(active):
                break
            by_block = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[by_block])) + 1
            for rows in np.split(by_block, cuts):
                at, start = active[rows], self.starts[block[rows[0]]]
                ids = self.ids[start : start + BLOCK_ROWS]
                new = queries[at] @ self.vectors[start : start + BLOCK_ROWS].T
                new[own[at][:, None] == ids] = -np.inf
                both = np.concatenate([scores[at], new], 1)
                names = np.concatenate([found[at], np.broadcast_to(ids, new.shape)], 1)
                best = np.lexsort((names, -both), axis=1)[:, :k]
                scores[at], found[at] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        row, place = np.nonzero(scores > -np.inf)
        return row, found[row, place], scores[row, place]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query.

    Both inputs have the columns ``id`` (long, telling rows apart) and ``vector``
    (``array<long>``, with scores below 2^53). A query does not find the vector with its
    own id. Equal scores go to the smaller id. Null vectors take no part, and only vectors
    of equal length are compared. Returns query_id, rank (from 1), id and score.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[bytes, Shard] | None = None
        for batch in batches:
            for width, ids, data, own, asked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, own = np.frombuffer(ids, np.int64), np.frombuffer(own, np.int64)
                if kept is None or kept[0] != data:
                    kept = data, Shard(ids, np.frombuffer(data, np.int64).reshape(len(ids), width).astype(np.float64))
                asked = np.frombuffer(asked, np.int64).reshape(len(own), width).astype(np.float64)
                row, found, scores = kept[1].top(own, asked, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[row]), pa.array(found), pa.array(scores.astype(np.int64))], ["query_id", "id", "score"]
                )

    shards = _packed(vectors.select("id", "vector").where("vector is not null"), SHARD_BYTES, "vector-shards")
    groups = _packed(queries.select("id", "vector").where("vector is not null"), QUERY_BYTES, "query-groups")
    groups = groups.select(F.col("width").alias("_width"), F.col("ids").alias("_own"), F.col("vectors").alias("_asked"))
    # Every group of queries meets every shard: whole blocks are paired here, not rows.
    met = shards.repartition(F.xxhash64("ids")).crossJoin(groups).where("width - _width = 0")
    hits = met.select("width", "ids", "vectors", "_own", "_asked").mapInArrow(score, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
