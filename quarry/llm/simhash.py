"""Find near copies of documents by 64-bit SimHash fingerprints.

1. Each bit of a fingerprint is the majority of that bit among the hashes of a text's word
   shingles, so texts that differ in a few words differ in a few bits. Equal fingerprints
   are one from here on.
2. Fingerprints within the radius differ in at most three of four quarters, so they agree
   in one: each is dealt to four groups, one for each quarter. Groups that are too large are
   dealt again by a quarter of the bits that are left, and what stays large after that is
   compared block against block. No pair within the radius is left out.
3. In a group, fingerprints are stored as bit planes: a machine word holds one bit of 64
   fingerprints. Carry-save counters add up the differences of 64 pairs at once, and a
   block is abandoned when all its pairs exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quarry.llm.graph import components
from quarry.llm.ordering import saved

#: The bitwise counters tell up to three differences from more.
RADIUS = 3
SEED = 42
#: Fingerprints of a group that are compared by one task.
GROUP_ROWS = 32_768
#: Pairs of 64 by 64 fingerprints that are compared at once.
BLOCKS = 512
#: Shingles that are hashed at once.
STRETCH = 1 << 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes | None, width: int = 3) -> int:
    """The fingerprint of a UTF-8 text: bit b is 1 if it is in over half the shingle hashes.

    Words are what stands between spaces and the characters U+0009 to U+000D; A-Z count as
    a-z. Shingles count as often as they occur. A text of fewer words is one shingle; one
    without words, and null, have the fingerprint 0.
    """
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - width + 1]
    ends = ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), STRETCH):
        spans = zip(starts[at : at + STRETCH].tolist(), ends[at : at + STRETCH].tolist(), strict=True)
        hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        # Sums of up to 255 bits fit into a byte, which adds up fastest.
        whole = len(bits) // 255 * 255
        ones += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        ones += bits[whole:].sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """For each tile of 64 fingerprints, 64 words that hold one bit of all of them."""
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64, 64)
    packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def near_in_tiles(planes: np.ndarray, fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of fingerprints within the radius, i in a tile of ``left`` and j in that of ``right``.

    A counter of differences is spread over three words for 64 pairs: ones, twos, and
    ``over`` for four and more.
    """
    asking = fingerprints.reshape(-1, 64)[left]
    tiles = planes[right]
    ones = np.zeros(asking.shape, np.uint64)
    twos, over = ones.copy(), ones.copy()
    kept = np.arange(len(left))
    for bit in range(0, 64, 2):
        first = tiles[:, bit, None] ^ -(asking >> np.uint64(bit) & np.uint64(1))
        second = tiles[:, bit + 1, None] ^ -(asking >> np.uint64(bit + 1) & np.uint64(1))
        half = ones ^ first
        carry = ones & first | half & second
        ones = half ^ second
        over |= twos & carry
        twos ^= carry
        if bit % 8 == 6:
            open_blocks = (over != _ALL).any(1)
            if not open_blocks.any():
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
            if not open_blocks.all():
                asking, tiles, kept = asking[open_blocks], tiles[open_blocks], kept[open_blocks]
                ones, twos, over = ones[open_blocks], twos[open_blocks], over[open_blocks]
    near = np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(len(kept), 64, 64)
    block, row, lane = np.nonzero(near)
    return left[kept][block] * 64 + row, right[kept][block] * 64 + lane


def linked(fingerprints: np.ndarray, group_ends: np.ndarray) -> np.ndarray:
    """For each of the fingerprints, sorted by group, the first one that links lead to.

    ``group_ends`` is the end of each one's group. Pairs of a group within the radius are
    links; others may be found besides.
    """
    n = len(fingerprints)
    label = np.arange(-(-n // 64) * 64)
    padded = np.resize(fingerprints.astype(np.uint64), len(label)) if n else np.zeros(0, np.uint64)
    planes = _bit_planes(padded)
    last = np.minimum(np.arange(64, len(label) + 64, 64), n) - 1
    reach = (group_ends[last] - 1) // 64 - np.arange(len(last)) + 1
    left = np.repeat(np.arange(len(last)), reach)
    right = left + np.arange(len(left)) - np.repeat(np.cumsum(reach) - reach, reach)
    for at in range(0, len(left), BLOCKS):
        a, b = left[at : at + BLOCKS], right[at : at + BLOCKS]
        tiles = label.reshape(-1, 64)
        low, high = tiles.min(1), tiles.max(1)
        apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        i, j = near_in_tiles(planes, padded, a[apart], b[apart])
        inside = (i < n) & (j < n)
        i, j = i[inside], j[inside]
        while True:
            x, y = label[i], label[j]
            differ = x != y
            if not differ.any():
                break
            i, j = i[differ], j[differ]
            np.minimum.at(label, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
            while (label != label[label]).any():
                label = label[label]
    return label[:n]


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the fingerprints of equal ``place``, which follow each other."""
    held: list[pa.RecordBatch] = []

    def found(places: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate([places[1:] != places[:-1], [True]])) + 1
        label = linked(fingerprints, np.repeat(edges, np.diff(edges, prepend=0)))
        moved = np.flatnonzero(label != np.arange(len(label)))
        pairs = [pa.array(fingerprints[moved]), pa.array(fingerprints[label[moved]])]
        return pa.RecordBatch.from_arrays(pairs, ["a", "b"])

    places, fingerprints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < GROUP_ROWS:
            continue
        places = np.concatenate([places, *[b.column("place").to_numpy() for b in held]])
        fingerprints = np.concatenate([fingerprints, *[b.column("fingerprint").to_numpy() for b in held]])
        held = []
        done = int(np.searchsorted(places, places[-1]))
        if done:
            yield found(places[:done], fingerprints[:done])
            places, fingerprints = places[done:], fingerprints[done:]
    places = np.concatenate([places, *[b.column("place").to_numpy() for b in held]])
    fingerprints = np.concatenate([fingerprints, *[b.column("fingerprint").to_numpy() for b in held]])
    if len(places):
        yield found(places, fingerprints)


def _quarters(mask: int) -> list[int]:
    """Four masks that split the bits outside ``mask``, each joined to it."""
    rest = [b for b in range(64) if not mask >> b & 1]
    cuts = [len(rest) * i // 4 for i in range(5)]
    return [mask | sum(1 << b for b in rest[a:z]) for a, z in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(distinct: DataFrame, most: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that join the column ``fingerprint`` of ``distinct`` as all pairs within
    the radius would. Groups of over ``most`` fingerprints are dealt again, then cut."""
    waiting = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, parts = [0], []
    for level in range(3):
        finer = {m: _quarters(m) for m in masks}
        options = F.create_map(*[x for m, q in finer.items() for x in (F.lit(_signed(m)), F.lit([_signed(f) for f in q]))])
        dealt = waiting.select("fingerprint", F.explode(options[F.col("mask")]).alias("mask"))
        dealt = dealt.withColumn("agreed", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = dealt.groupBy("mask", "agreed").agg(F.count("*").alias("rows"))
        crowded = saved(sizes.where(F.col("rows") > most), "crowded-groups")
        masks = [m for q in finer.values() for m in q]
        if crowded.isEmpty():
            parts.append(dealt.select("fingerprint", F.xxhash64("mask", "agreed").alias("place")))
            break
        parts.append(
            dealt.join(crowded, ["mask", "agreed"], "left_anti").select("fingerprint", F.xxhash64("mask", "agreed").alias("place"))
        )
        waiting = saved(dealt.join(crowded, ["mask", "agreed"]), "crowded-fingerprints")
    else:
        # Each fingerprint meets all blocks of its group.
        blocks = F.ceil(2 * F.col("rows") / most).cast("int")
        own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
        met = waiting.select("fingerprint", "mask", "agreed", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        place = F.xxhash64("mask", "agreed", F.least("own", "other"), F.greatest("own", "other"))
        parts.append(met.select("fingerprint", place.alias("place")))
    placed = parts[0]
    for more in parts[1:]:
        placed = placed.union(more)
    sorted_groups = placed.repartition("place").sortWithinPartitions("place")
    return sorted_groups.select("place", "fingerprint").mapInArrow(_group_links, "a long, b long")


def near_copies_by_simhash(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, most: int = GROUP_ROWS
) -> DataFrame:
    """One row for each row of ``documents``: its key, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most three bits are linked; ``component_id`` is
    the least key that links lead to, the document's own included. Whole texts count. Texts
    without words have the fingerprint 0 and are linked like others. Repeated rows stay
    repeated. A row without a key is linked too, but gives no ``component_id``, which is
    null only where no linked row has a key.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(t.as_py(), width) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "fingerprint"])

    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    known = saved(texts.mapInArrow(described, "id long, fingerprint long"), "fingerprints")
    distinct = saved(known.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    joined = components(near_fingerprints(distinct, most)).withColumnRenamed("id", "fingerprint")
    groups = distinct.join(joined, "fingerprint").select("fingerprint", "component", "least")
    roots = distinct.join(joined.select(F.col("component").alias("fingerprint")).distinct(), "fingerprint").select(
        "fingerprint", F.col("fingerprint").alias("component"), "least"
    )
    groups = groups.unionByName(roots).distinct()
    least = groups.groupBy("component").agg(F.min("least").alias("first"))
    labels = groups.join(least, "component").select("fingerprint", "first").distinct()
    labels = distinct.join(labels, "fingerprint", "left").select("fingerprint", F.coalesce("first", "least").alias("component_id"))
    return known.join(saved(labels, "fingerprint-groups"), "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
